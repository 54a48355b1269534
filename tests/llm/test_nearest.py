"""Nearest vectors against brute force: exact when all lists are probed, recall otherwise."""

import numpy as np

from churnflow.llm.nearest import _lengthen, nearest_vectors, scan


def brute_force(rows, k):
    sound = {(i, tuple(v)) for i, v in rows if i is not None and v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)}
    ids, x = np.array([i for i, _ in sound]), np.array([v for _, v in sound])
    for q, v in zip(ids, x):
        if q % 20 == 0:
            score = (x * v).sum(1)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:k]
            yield int(q), [int(ids[j]) for j in order], [float(score[j]) for j in order]


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 24)) * rng.uniform(0.2, 2, size=(3000, 1))
    x[::3] = x[0]  # a third of all vectors are the same
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    bad = [(4000, None), (4020, [0.0] * 24), (4040, [None] + [1.0] * 23), (4060, [float("nan")] * 24), (4080, [float("inf")] * 24), (None, x[1].tolist()), (4100, [1.0]), rows[20]]
    vectors = spark.createDataFrame([(*r, 1.0) for r in rows + bad], "vec_id long, embedding array<double>, score double")
    want = {q: (ids, scores) for q, ids, scores in brute_force(rows + bad, 20)}
    for probed, least in ((1.0, 0.99), (0.65, 0.9)):
        got = {}
        for r in sorted(nearest_vectors(vectors, "vec_id % 20 = 0", probed=probed).collect(), key=lambda r: (r.query_id, r.rank)):
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
        assert np.mean([len({i for i, _ in got[q]} & set(want[q][0])) / 20 for q in want]) >= least
        assert got[0] == [(i, s) for i, s in zip(*want[0])] or probed < 1


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<float>")
    got = sorted(map(tuple, nearest_vectors(vectors, "vec_id = 0").collect()))
    assert got == [(0, 1, 2, 2.0), (0, 2, 1, 0.5)]
    assert nearest_vectors(vectors.limit(0), "vec_id = 0").count() == 0


def test_most_candidates_are_given_up_early():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 64)) + 0.8 * rng.normal(size=(30, 64))[rng.integers(0, 30, 3000)]
    longest = np.sqrt((x**2).sum(1).max())
    turn = np.linalg.qr(rng.normal(size=(65, 65)))[0]
    vectors, early, found = _lengthen(x, longest) @ turn, 0, 0
    for q in range(50):
        score = x @ x[q]
        best = np.argsort(-score)[:20]
        bound = (x[q] ** 2).sum() + longest**2 - 2 * score[best[-1]]
        rows, _, given_up = scan(np.append(x[q], 0) @ turn, vectors, x, x[q], 20, bound)
        early, found = early + given_up, found + len(set(rows) & set(best))
    assert early > 0.5 * 50 * len(x) and found >= 0.95 * 50 * 20
