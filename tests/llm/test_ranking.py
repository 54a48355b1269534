"""Ranked search against all scores computed in full."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from churnflow.llm import ranking
from churnflow.llm.ranking import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def brute_force(docs, items, k):
    held = [(i, Counter(terms(text))) for i, text in docs]
    held = [(i, c) for i, c in held if c]
    total, df = sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 75 + 25 * c.total() * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            scores += [(-score, doc)] if score else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("bundle", [256, 3])
def test_equals_brute_force(spark, monkeypatch, bundle):
    monkeypatch.setattr(ranking, "_BUNDLE", bundle)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Éa", "x9"]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(50)]  # ties
    docs += [(2000, None), (2001, ""), (2002, " ,;- "), (2003, text(30000)), (2004, "W3-w5_W5")]
    items = [(i, text(rng.randint(1, 12))) for i in range(20)] + [(50, None), (51, ""), (52, "unknown"), (53, docs[7][1]), (54, "w9 w9 W9")]
    given = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item string").repartition(4)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items + items[:3]], "item_id long, text string, score int")
    assert sorted(map(tuple, rank_documents(given, asked, k=7).collect())) == brute_force(docs, items, 7)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (4, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (1, "a"), (1, "b")], "item_id long, text string")
    found = sorted(map(tuple, rank_documents(docs, items).select("item_id", "rank", "doc_id").collect()), key=str)
    assert found == sorted([(i, rank, doc) for i in (None, 1) for rank, doc in enumerate((3, 3, None), 1)], key=str)
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_stored_tables_match_the_sql(spark, medium):
    docs, items = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "benchmark"))
    db = duckdb.connect()
    for name in ("documents", "benchmark"):
        db.execute(f"create view {name} as select * from '{medium}/{name}.parquet'")
    sql = Path(ranking.__file__).with_name("ranked_documents.sql").read_text()
    assert sorted(map(tuple, rank_documents(docs, items).collect())) == sorted(db.execute(sql).fetchall())
