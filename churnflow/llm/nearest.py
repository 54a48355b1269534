"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are dealt into lists around centres. A query looks into the lists with
the nearest centres, first into the nearest one: the distance of the k-th vector
found there is its bound for all others. In each list, vectors are compared a block
of dimensions at a time after a random rotation, which spreads every vector's length
evenly over the dimensions; so a partial distance tells the whole one within known
errors. Candidates that are too far by that test are given up early, and nearer ones
tighten the bound. Those that remain are scored exactly, in double precision, on the
original vectors.

An extra dimension makes all vectors equally long, and the nearest of them are
then those with the largest inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.storage import stored

_SAMPLE = 20_000
_BLOCK = 4096
_STEP = 16
#: Candidates compared before the bound is tightened.
_ROWS = 512
#: Standard errors by which a partial distance must exceed the bound; larger finds more.
_DOUBT = 1.25


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _lengthen(x: np.ndarray, longest: float) -> np.ndarray:
    return np.hstack([x, np.sqrt(np.maximum(longest**2 - (x**2).sum(1), 0))[:, None]])


def _centres(x: np.ndarray, lists: int) -> np.ndarray:
    """Plain k-means over a sample, from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, lists).astype(int)]
    for _ in range(8):
        near = ((centres**2).sum(1)[None, :] - 2 * x @ centres.T).argmin(1)
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        count = np.bincount(near, minlength=lists)[:, None]
        centres = np.where(count > 0, total / np.maximum(count, 1), centres)
    return centres


def scan(query: np.ndarray, vectors: np.ndarray, original: np.ndarray, raw: np.ndarray, k: int, bound: float = np.inf) -> tuple[np.ndarray, np.ndarray, int]:
    """Rows and inner products of the ``k`` vectors nearest to a query, as far as the tests keep them,
    and how many candidates were given up before their last dimensions.

    ``query`` and ``vectors`` are lengthened and rotated, ``raw`` and
    ``original`` are the vectors as given. ``bound`` is a squared distance that
    ``k`` vectors elsewhere are known to keep.
    """
    rows, far, width, given_up = np.zeros(0, np.int64), np.zeros(0), vectors.shape[1], 0
    for first in range(0, len(vectors), _ROWS):
        left = np.arange(first, min(first + _ROWS, len(vectors)))
        partial = np.zeros(len(left))
        for lo in range(0, width, _STEP):
            partial = partial + ((vectors[left, lo : lo + _STEP] - query[lo : lo + _STEP]) ** 2).sum(1)
            seen = min(lo + _STEP, width)
            doubt = 1 + _DOUBT / np.sqrt(seen) if seen < width else 1 + 1e-9
            kept = partial * (width / seen) <= bound * doubt**2
            given_up += len(left) - int(kept.sum()) if seen < width else 0
            left, partial = left[kept], partial[kept]
        rows, far = np.concatenate([rows, left]), np.concatenate([far, partial])
        if len(rows) >= k:
            bound = min(bound, np.partition(far, k - 1)[k - 1])
            near = far <= bound * (1 + 1e-9)
            rows, far = rows[near], far[near]
    score = (original[rows] * raw).sum(1)
    best = np.argsort(-score, kind="stable")[:k]
    return rows[best], score[best], given_up


def _search(k: int, rotation: np.ndarray, longest: float):
    """Top k of each query in each block of a list. Rows come sorted: a block's vectors, then its queries."""
    turn = lambda x, size: _lengthen(x, size) @ rotation

    def run(batches):
        at, ids, vectors, turned = None, [], [], None
        for batch in batches:
            cell = np.stack([np.asarray(batch.column(i)) for i in range(3)], 1)
            cuts = np.concatenate([[0], np.flatnonzero((cell[1:] != cell[:-1]).any(1)) + 1, [len(cell)]]) if len(cell) else []
            out = []
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                key, some = tuple(cell[lo][:2]), _matrix(batch.column(4).slice(lo, hi - lo))
                own = np.asarray(batch.column(3).slice(lo, hi - lo))
                if key != at:
                    at, ids, vectors, turned = key, [], [], None
                if cell[lo][2] == 0:
                    ids.append(own)
                    vectors.append(some)
                    continue
                if not ids:
                    continue
                if turned is None:
                    names, original = np.concatenate(ids), np.concatenate(vectors)
                    turned = turn(original, longest)
                asked = np.hstack([some, np.zeros((len(some), 1))]) @ rotation
                # A k-th inner product known from another list, as the distance of lengthened vectors.
                known = batch.column(5).slice(lo, hi - lo).fill_null(-np.inf).to_numpy(zero_copy_only=False)
                bounds = (some**2).sum(1) + longest**2 - 2 * known
                for q, raw, query, bound in zip(own, some, asked, bounds):
                    rows, near, _ = scan(query, turned, original, raw, k, bound)
                    out.append((np.full(len(rows), q), names[rows], near))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query", "found", "score"])

    return run


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, probed: float = 0.8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of each query row: (query_id, rank, vec_id, score).

    ``is_query`` is an SQL condition on ``vec_id``; every row but the query's
    own is a candidate. Nearest first, by inner product; ties go to the smaller
    id. Fewer candidates give fewer rows. Rows that are repeated count once.
    Left out are rows without an id, and vectors that are NULL or zero, hold a
    NULL or non-finite number, or differ in length from most others.
    ``probed`` is the share of lists that a query looks into. The centres come
    from a sample of at most 20,000 vectors; every vector is in a list.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = "vec_id is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)"
    rows = rows.where(sound).withColumn("key", F.xxhash64("v"))
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == size[0])

    # Of equal vectors, only the k + 1 smallest ids can be among a query's nearest.
    by_id = Window.partitionBy("key").orderBy("vec_id")
    ids = stored(rows.select("key", "vec_id").distinct().withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1).drop("n"), "vector-ids")
    different = stored(rows.groupBy("key").agg(F.first("v").alias("v"), F.max(F.expr(is_query)).alias("asks")), "vectors")
    count, longest = different.agg(F.count("*"), F.max(F.sqrt(F.expr("aggregate(v, 0d, (s, x) -> s + x * x)")))).first()
    lists = max(1, int(count**0.5 / 4))
    sample = _matrix(different.orderBy(F.xxhash64("key")).limit(_SAMPLE).select("v").toArrow().column("v").combine_chunks())
    lists = min(lists, len(sample), 4096)
    centres = _centres(_lengthen(sample, longest), lists)
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(size[0] + 1, size[0] + 1)))[0]
    probes = max(1, round(lists * probed))

    def deal(batches):
        """Each vector's list; each query's lists."""
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            far = (centres**2).sum(1)[None, :] - 2 * _lengthen(x, longest) @ centres.T
            yield pa.RecordBatch.from_arrays([pa.array(far.argmin(1)), pa.array(np.zeros(len(x), np.int64)), *batch.columns[:2]], names=["list", "asks", "key", "v"])
            asks = np.flatnonzero(np.asarray(batch.column(2)))
            near = (centres**2).sum(1)[None, :] - 2 * np.hstack([x[asks], np.zeros((len(asks), 1))]) @ centres.T
            near = np.argsort(near, axis=1, kind="stable")[:, :probes]
            turn = np.minimum(np.arange(probes), 1) + 1  # the nearest list, then all others
            for lo in range(0, len(asks), 500):
                some = pa.array(np.repeat(asks[lo : lo + 500], probes))
                yield pa.RecordBatch.from_arrays([pa.array(near[lo : lo + 500].ravel()), pa.array(np.resize(turn, len(some))), batch.column(0).take(some), batch.column(1).take(some)], names=["list", "asks", "key", "v"])

    dealt = stored(different.select("key", "v", F.coalesce("asks", F.lit(False)).alias("asks")).mapInArrow(deal, "list long, asks long, key long, v array<double>"), "lists")
    # A long list is cut into blocks; its queries look into each of them. One row per list.
    blocks = F.broadcast(dealt.where("asks = 0").groupBy("list").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks")))
    block = F.when(F.col("asks") == 0, F.array(F.pmod("key", "blocks"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = dealt.join(blocks, "list").select("list", F.explode(block).alias("block"), "asks", "key", "v")

    def search(queries):
        """Queries with a ``known`` k-th inner product, each in its list."""
        both = cells.where("asks = 0").withColumn("known", F.lit(None).cast("double")).unionByName(queries)
        both = both.repartition("list", "block").sortWithinPartitions("list", "block", "asks")
        return both.mapInArrow(_search(k + 1, rotation, longest), "query long, found long, score double")

    best = lambda by, last: F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), last))
    first = stored(search(cells.where("asks = 1").withColumn("known", F.lit(None).cast("double"))), "nearest-lists")
    known = first.withColumn("n", best("query", "found")).where(F.col("n") == k + 1).select(F.col("query").alias("key"), F.col("score").alias("known"))
    found = first.union(search(cells.where("asks = 2").join(known, "key", "left").select("list", "block", "asks", "key", "v", "known")))

    found = found.withColumn("n", best("query", "found")).where(F.col("n") <= 4 * (k + 1)).drop("n")
    found = found.join(ids.withColumnRenamed("key", "found"), "found").withColumn("n", best("query", "vec_id")).where(F.col("n") <= k + 1)
    found = stored(found.select(F.col("query").alias("key"), "vec_id", "score"), "nearest")
    queries = rows.where(is_query).select("key", F.col("vec_id").alias("query_id")).distinct()
    ranked = queries.join(found, "key").where("vec_id <> query_id").withColumn("rank", best("query_id", "vec_id")).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
