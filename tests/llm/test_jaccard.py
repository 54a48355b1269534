"""Similarity groups against a brute-force comparison of all pairs."""

import random
from itertools import product

import numpy as np

from churnflow.llm.jaccard import _least_shared, similar_groups


def brute_force(rows, k=5, percent=80):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c < "\x7f" else c for c in text or "").split()
        runs = {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))}
        sets.append(runs if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


def invented_texts(seed):
    """Texts made up for the test: families of edited copies, shared passages, short and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \t", "One", "one", "one two", "a b c d e", "A b c\nd e"]
    for _ in range(6):
        base = [word() for _ in range(rng.randint(5, 120))]
        for _ in range(rng.choice([1, 3, 40])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 20))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            if rng.random() < 0.3:
                texts.append(" ".join(copy + passage))
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


def test_same_groups_as_comparing_all_pairs(spark):
    for seed in range(3):
        rows = invented_texts(seed)
        docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, sig string, n int").repartition(3)
        assert sorted(map(tuple, similar_groups(docs).collect())) == brute_force(rows)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (1, "a b c"), (2, None)], "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(docs).collect())) == [(1, 1, 1), (2, 0, 2), (3, 1, 1), (3, 1, 1)]
    assert similar_groups(docs.limit(0)).collect() == []


def test_groups_need_no_more_shared_tokens_than_any_two_of_their_sets():
    def need(a, b, percent):
        small, large = sorted((a, b))
        if 100 * small < percent * large:
            return None
        overlap = next(o for o in range(small + 1) if 100 * o >= percent * (small + large - o))
        return max(1, overlap - -(-percent * large // 100) + 1)

    ranges = [(lo, lo + more) for lo in range(1, 45) for more in (0, 1, 2, 5)]
    assert ((17, 17), (19, 20)) in set(product(ranges, ranges))
    for percent in (50, 80, 90):
        exact = {(a, b): need(a, b, percent) for a in range(1, 51) for b in range(1, 51)}
        pairs = list(product(ranges, ranges))
        least = _least_shared(*np.array([(*a, *b) for a, b in pairs]).T, percent)
        for (a, b), found in zip(pairs, least):
            wanted = [n for x in range(a[0], a[1] + 1) for y in range(b[0], b[1] + 1) if (n := exact[x, y])]
            assert 0 < found <= min(wanted) if wanted else found >= 0, (percent, a, b)
