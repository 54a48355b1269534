"""Centroid clustering in whole numbers, with Orchard's search for the nearest centroid.

Every centroid has a list of the others, nearest first. A vector starts at some
centroid and walks down its list. As soon as it finds a closer centroid, it goes on
in that one's list; centroids already visited are not measured again. By the
triangle inequality it can stop where the list is more than twice as far away as
the closest centroid found. All distances are whole numbers, so ties are exact and
the result doesn't depend on the layout of the data.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.storage import stored

_ROWS = 4096


def neighbours(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each centroid's list of all centroids, nearest first (itself included), and their squared distances."""
    apart = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(2)
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, 1)


def nearest_centroids(x: np.ndarray, centroids: np.ndarray, order: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of each vector's nearest centroid (of equally near ones the smallest), its squared
    distance, and how many distances were computed."""
    near = np.zeros(len(x), np.int64)
    distance = ((x - centroids[0]) ** 2).sum(1)
    visited = np.zeros((len(x), len(centroids)), bool)
    visited[:, 0] = True
    at = np.zeros(len(x), np.int64)
    walking, measured = np.arange(len(x)), len(x)
    while len(walking):
        place = near[walking], at[walking]
        # Strictly beyond twice the distance: an equally near centroid may lie at exactly twice.
        goes_on = apart[place] <= 4 * distance[walking]
        walking, other = walking[goes_on], order[place][goes_on]
        at[walking] += 1
        new = ~visited[walking, other]
        row, other = walking[new], other[new]
        visited[row, other] = True
        measured += len(row)
        far = ((x[row] - centroids[other]) ** 2).sum(1)
        closer = (far < distance[row]) | ((far == distance[row]) & (other < near[row]))
        row = row[closer]
        near[row], distance[row], at[row] = other[closer], far[closer], 0
        walking = walking[at[walking] < len(centroids)]
    return near, distance, measured


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _assign(centroids: np.ndarray):
    order, apart = neighbours(centroids)

    def run(batches):
        for batch in batches:
            for lo in range(0, len(batch), _ROWS):
                part = batch.slice(lo, _ROWS)
                near, distance, _ = nearest_centroids(_matrix(part.column(1), centroids.shape[1]), centroids, order, apart)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(near), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return run


def _sums(centroids: np.ndarray):
    """Per task, each centroid's vectors counted and summed up by component."""
    order, apart = neighbours(centroids)

    def run(batches):
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            for lo in range(0, len(batch), _ROWS):
                x = _matrix(batch.column(1).slice(lo, _ROWS), centroids.shape[1])
                near, _, _ = nearest_centroids(x, centroids, order, apart)
                by = np.argsort(near, kind="stable")
                found, first = np.unique(near[by], return_index=True)
                total[found] += np.add.reduceat(x[by], first)
                count += np.bincount(near, minlength=len(centroids))
        number, part = np.indices(centroids.shape).reshape(2, -1)
        columns = [number, part, total.ravel(), count[number]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "part", "total", "count"])

    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: str = "2", id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's cluster after ``rounds`` of moving the centroids to their vectors' means.

    Components are taken as ``floor(scale * x)``. The first centroids are the
    vectors whose ``sha256('<seed>:<id>')`` is smallest. A mean is rounded down, a
    centroid without vectors stays where it is, and of equally near centroids a
    vector takes the smallest number. Returns vec_id, cluster, distance
    (squared), cluster_inertia and inertia (distances summed up over the cluster
    and over all) and centroid_sha256 (of the centroid's components, joined by
    commas).

    Left out are vectors that are NULL, have another number of components than
    ``width``, or hold a NULL or non-finite component, or one beyond 2**26 after
    scaling, whose squared distances would not fit 64 bits. Each row is a vector,
    also if its id is repeated or NULL. With fewer vectors than clusters, each
    is a first centroid. The driver holds the centroids and nothing else.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = f"size(v) = {width} and forall(v, x -> x is not null and not isnan(x) and abs({scale} * x) < {1 << 26})"
    rows = stored(rows.where(sound).select("vec_id", F.expr(f"transform(v, x -> cast(floor({scale} * x) as long))").alias("v")), "whole-vectors")

    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(by_hash, "v").limit(clusters).select("v").toArrow().column("v").combine_chunks()
    if not len(first):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = _matrix(first, width).copy()
    for _ in range(rounds):
        sums = rows.mapInArrow(_sums(centroids), "cluster long, part long, total long, count long")
        sums = sums.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("count"))
        moved = centroids.copy()
        for cluster, part, total, count in sums.collect():  # one row for each component of a centroid
            if count:
                moved[cluster, part] = int(total) // count
        centroids = moved

    found = stored(rows.mapInArrow(_assign(centroids), "vec_id long, cluster long, distance long"), "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    each = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    each = each.join(spark.createDataFrame(digests, "cluster long, centroid_sha256 string"), "cluster")
    each = each.crossJoin(F.broadcast(found.agg(F.sum("distance").alias("inertia"))))  # one row
    out = found.join(F.broadcast(each), "cluster")  # one row for each cluster
    return out.select("vec_id", F.col("cluster").cast("int"), "distance", "cluster_inertia", "inertia", "centroid_sha256")
