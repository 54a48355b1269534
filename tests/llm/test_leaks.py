"""Benchmark passages in made-up documents: whole, reordered, partial and absent."""

import random

from churnflow.llm.leaks import find_leaks, tiles


def test_longest_matches_first_and_none_overlap():
    doc, item = list("abcdefgh-abcxyz"), list("abcdefghxyz")
    seeds = [(d, i) for d in range(len(doc) - 2) for i in range(len(item) - 2) if doc[d : d + 3] == item[i : i + 3]]
    assert tiles(seeds, 3) == [(0, 0, 8), (12, 8, 3)]


def test_reordered_passages_are_caught_and_clean_texts_left(spark):
    rng = random.Random(3)
    words = lambda n: ["w" + str(rng.randrange(10**6)) for _ in range(n)]
    items = [(i, words(30)) for i in range(20)]
    docs, want = [], set()
    for d in range(100):
        text, (i, item) = words(rng.randrange(200)), rng.choice(items)
        if d % 4 == 0:  # two halves, swapped and apart
            text = [*text, *item[15:], *words(9), *item[:15]]
            want.add((d, i, 1.0))
        elif d % 4 == 1:
            text = [*text, *item[:10], *words(3)]
        docs.append((d, "; ".join(text).upper(), "x"))
    docs += [(100, None, "x"), (101, "", "x"), docs[0]]
    items += [(50, ["tiny"]), (None, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(i, " ".join(w) if w else None) for i, w in items], "item_id long, text string")
    found = find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == sorted(want)
    assert find_leaks(docs, items.limit(0)).count() == 0 == find_leaks(docs.limit(0), items).count()


def test_different_texts_under_one_item_id_are_not_mixed(spark):
    one, two = [[f"{name}{i}" for i in range(20)] for name in "ab"]
    items = spark.createDataFrame([(1, " ".join(one)), (1, " ".join(two))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(one[:5] + ["x"] + two[:5])), (2, " ".join(two[:11]))], "doc_id long, text string")
    assert [(r.doc_id, r.coverage) for r in find_leaks(docs, items).collect()] == [(2, 0.55)]
