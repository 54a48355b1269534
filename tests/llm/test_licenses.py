"""Licence places against a plain scan of the words; changed licence texts by hand."""

import random
import re

from churnflow.llm.licenses import PHRASES, TEXTS, find_licenses


def scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_are_found_wherever_a_plain_scan_finds_them(spark):
    rng = random.Random(6)
    bits = ["under the MIT License", "Apache License, Version 2.0", "CC-BY NC", "under", "the", "mit", "license", "cc", "by", "\n", "é", "verKsion", "x1"]
    rows = [(i // 2, " ".join(rng.choice(bits) for _ in range(rng.randint(0, 30)))) for i in range(500)] + [(None, None), (1, ""), (2, "cc by nc " * 9000)]
    docs = spark.createDataFrame([(*r, "z", 3) for r in rows], "doc_id long, text string, label string, size int").repartition(4)
    found = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in find_licenses(docs).collect()]
    assert sorted(map(str, found)) == sorted(str((i, *scan(t))) for i, t in rows)
    assert find_licenses(docs.limit(0)).count() == 0


def test_changed_licence_texts_are_found(spark):
    permission = next(t for t in TEXTS if t.startswith("permission")).split()
    changed = [*permission[:9], "whatsoever", *permission[9:14], *permission[15:]]
    docs = spark.createDataFrame([(1, "intro " + " ".join(changed)), (2, " ".join(permission[:8])), (3, "All rights reserved.")], "doc_id long, text string")
    got = {r.doc_id: r for r in find_licenses(docs).collect()}
    assert got[1].labels == "mit" and got[1].base_labels == "" and 0.6 <= got[1].score < 1 and got[1].spans[0].first_word == 1
    assert got[2].labels == "" and got[3].labels == "all-rights-reserved"


def test_a_short_text_twice_in_a_row_is_found(spark):
    docs = spark.createDataFrame([(1, "All rights reserved. All rights reserved."), (2, "All rights reserved.")], "doc_id long, text string")
    twice, once = sorted(find_licenses(docs).collect(), key=lambda r: -r.doc_id)[::-1]
    assert twice.labels == once.labels != "" and twice.score == once.score == 1.0
