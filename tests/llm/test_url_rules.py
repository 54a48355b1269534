"""URL verdicts against testing every rule on every URL."""

import random
import re

from churnflow.llm.url_rules import judge_urls


def brute_force(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1], m[2]) if m else ("", "")
    host = "".join(c.lower() if c < "\x7f" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "none"))
    return host, path, best[2], best[3]


def test_same_verdicts_as_testing_every_rule(spark):
    rng = random.Random(4)
    hosts = ["org", "a.org", "b.a.org", "x.b.a.org", "com", "a.com", "B.com", "borg", "", "org.", "a..org", "é.com"]
    paths = ["", "/", "/e", "/en", "/en/", "/en/1", "/en/12/x", "/fr/é"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts[:7] + ["b.com"] for p in paths[1:7] if h.islower() and rng.random() < 0.5]
    rules.append(("a.org", "", "allow"))
    urls = [rng.choice(["http://", "HTTPS://", "", "x"]) + rng.choice(hosts) + rng.choice(paths) + rng.choice(["", "?a=://b/c", "#t/"]) for _ in range(900)]
    rows = [(i // 2, u) for i, u in enumerate(urls)] + [(None, None), (7, None), (7, None), (8, "http://a.org/en/" + "y" * 20_000)] + [(9, "http://a.org/en/")] * 300
    pages = spark.createDataFrame([(*r, "v", 1) for r in rows], "page_id long, url string, verdict string, keys int")
    rule_rows = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    found = judge_urls(pages, rule_rows, default="none").collect()
    text = lambda rows: sorted(map(str, rows))
    assert text(map(tuple, found)) == text((i, *brute_force(u, rules)) for i, u in rows)
    assert judge_urls(pages.limit(0), rule_rows).count() == 0
    assert {r.verdict for r in judge_urls(pages, rule_rows.limit(0)).collect()} == {"allow"}


def test_very_long_paths(spark):
    pages = spark.createDataFrame([(1, "http://a.org/" + "x" * 200_000), (2, "http://a.org/es/")], "page_id long, url string")
    rules = spark.createDataFrame([("org", "/x", "block")], "host string, path string, verdict string")
    assert {(r.page_id, r.verdict) for r in judge_urls(pages, rules).collect()} == {(1, "block"), (2, "allow")}
