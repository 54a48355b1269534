"""Clusters against a plain computation of all distances."""

import hashlib
import math

import numpy as np

from churnflow.llm.clusters import cluster_vectors, nearest_centroids, neighbours


def brute_force(vectors, clusters, rounds):
    """Plain k-means with whole numbers of any size."""
    x = {i: [math.floor(256 * c) for c in v] for i, v in vectors}
    ids = sorted(x, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = [x[i] for i in ids]
    far = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    assign = lambda: {i: min((far(v, c), n) for n, c in enumerate(centroids)) for i, v in x.items()}
    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            own = [x[i] for i in x if near[i][1] == n]
            if own:
                centroids[n] = [sum(c) // len(own) for c in zip(*own)]
    near = assign()
    total = sum(d for d, _ in near.values())
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, n, d, sum(e for e, m in near.values() if m == n), total, digest[n]) for i, (d, n) in near.items()}


def test_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(c) for c in rng.integers(-3, 4, 6) / 256]) for i in range(300)]  # coarse, so that distances tie
    rows += [(1000 + i, rows[0][1]) for i in range(100)]
    odd = [(2000, None), (2001, [1.0]), (2002, [1.0] * 5 + [None]), (2003, [math.nan] * 6), (2004, [math.inf] * 6), (2005, [1e300] * 6), (2006, [])]
    given = spark.createDataFrame([(i, v, 7) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(5)
    found = cluster_vectors(given, clusters=12, rounds=3, width=6)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 12, 3)


def test_few_or_no_vectors(spark):
    given = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (None, [3.0, 0.0])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.distance) for r in cluster_vectors(given, width=2).collect()} == {(1, 0), (2, 0), (None, 0)}
    assert cluster_vectors(given.limit(0), width=2).count() == 0


def test_far_centroids_are_not_measured():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (30, 3))
    x = centroids[rng.integers(0, 30, 2000)] + rng.integers(-40, 40, (2000, 3))
    near, distance, measured = nearest_centroids(x, centroids, *neighbours(centroids))
    all_distances = ((x[:, None] - centroids[None]) ** 2).sum(2)
    assert (near == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()
    assert measured < all_distances.size / 2
