"""Ranked lexical search: items travel through the owners of their terms.

Documents are indexed in shards of a few megabytes of text: a row per shard and
term lists the documents that hold the term, and how often. Terms are dealt to
owners by how common they are. Items go in bundles from the owners of rare terms
to those of common ones. At each stop a bundle's accumulators, the scores of
documents so far, meet the owner's lists in a cogroup, shard by shard, and grow by
whole numbers. Most documents never get an accumulator that is carried on: a
document is given up once its score and all that the remaining owners can add stay
below the score that the best ``k`` documents have already. So the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.storage import stored
from churnflow.llm.words import ALPHANUMERIC, U, slices, word_hashes

#: Each owner's terms are in at most this share of the documents (and in more than the share before).
OWNERS = (0.004, 0.05, 1.0)
#: Items that travel together.
_BUNDLE = 256
#: Slots of the table that keeps most words that nobody asks for out of the index.
_SLOTS = 1 << 20
#: In place of a term: the row of a shard that holds its documents' ids and lengths.
_LENGTHS = 0

_INDEX = "shard long, term long, at array<int>, tf array<int>, ids array<long>"
_STATE = "shard long, bundle long, item long, at array<int>, score array<long>"


def _lists(ends: np.ndarray, values: np.ndarray | pa.Array, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values).cast(kind))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each item's text, repeats included."""
    for batch in batches:
        for lo, hi, part in slices(batch.column(1)):
            terms, begin = word_hashes(part, ALPHANUMERIC)
            item = batch.column(0).slice(lo, hi - lo).take(pa.array(np.repeat(np.arange(hi - lo), np.diff(begin))))
            yield pa.RecordBatch.from_arrays([item, pa.array(terms.view(np.int64))], names=["item", "term"])


def _index(asked: np.ndarray):
    """Lists of the documents that hold each term, in shards; ``asked`` marks the slots of wanted terms."""

    def run(batches):
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo, hi, part in slices(batch.column(1)):
                # Ascending ids within the shard: of equal scores, the first document wins.
                by_id = pc.sort_indices(batch.column(0).slice(lo, hi - lo), null_placement="at_end")
                ids = batch.column(0).slice(lo, hi - lo).take(by_id)
                terms, begin = word_hashes(part.take(by_id), ALPHANUMERIC)
                length, size = np.diff(begin), hi - lo
                wanted = np.flatnonzero(asked[terms % U(_SLOTS)])
                names, number = np.unique(terms[wanted], return_inverse=True)
                held, tf = np.unique(number * size + np.repeat(np.arange(size), length)[wanted], return_counts=True)
                ends = np.concatenate([[0], size + np.searchsorted(held, np.arange(len(names) + 1) * size)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(names) + 1, shard)),
                        pa.array(np.concatenate([[_LENGTHS], names.view(np.int64)])),
                        _lists(ends, np.concatenate([np.arange(size), held % size]), pa.int32()),
                        _lists(ends, np.concatenate([length, tf]), pa.int32()),
                        _lists(np.where(ends > 0, size, 0), ids, pa.int64()),
                    ],
                    names=["shard", "term", "at", "tf", "ids"],
                )
                shard += 1

    return run


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each row's values begin (one more than rows)."""
    column = column.combine_chunks()
    sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)])


def _visit(k: int, documents: int, words: int):
    """One bundle at one owner, in one shard: add the owner's terms to the accumulators."""

    def run(key, carried: pa.Table, lists: pa.Table) -> pa.Table:
        term = lists.column("term").to_numpy()
        (at, ends), (tf, _) = _flat(lists.column("at")), _flat(lists.column("tf"))
        (item, item_ends), (weight, _) = _flat(lists.column("items")), _flat(lists.column("weights"))
        first = int(np.flatnonzero(term == _LENGTHS)[0])
        here = slice(item_ends[first], item_ends[first + 1])
        names, least = item[here], weight[here]
        rest = _flat(lists.column("rest"))[0]
        length = tf[ends[first] : ends[first + 1]].astype(np.int64)
        norm = 100 - 25 + 25 * length * documents // max(words, 1)
        tf = tf.astype(np.int64)
        gain = 1_000_000_000 * tf // np.maximum(1000 * tf + 12 * norm[at], 1)

        total = np.zeros((len(names), len(length)), np.int64)
        (old_at, old_ends), (old, _) = _flat(carried.column("at")), _flat(carried.column("score"))
        row = np.searchsorted(names, carried.column("item").to_numpy())
        total[np.repeat(row, np.diff(old_ends)), old_at] = old
        row = np.searchsorted(names, item)
        for i in np.flatnonzero(term != _LENGTHS):
            a, b, c, d = ends[i], ends[i + 1], item_ends[i], item_ends[i + 1]
            total[row[c:d, None], at[a:b]] += weight[c:d, None] * gain[a:b]

        if len(length) >= k:
            least = np.maximum(least, np.partition(total, len(length) - k, axis=1)[:, len(length) - k] - rest)
        row, at = np.nonzero(total >= np.maximum(least, 1)[:, None])
        left = np.unique(row)
        ends = np.searchsorted(row, np.append(left, len(names)))
        return pa.table(
            {
                "shard": pa.array(np.full(len(left), key[0].as_py())),
                "bundle": pa.array(np.full(len(left), key[1].as_py())),
                "item": pa.array(names[left]),
                "at": _lists(ends, at, pa.int32()),
                "score": _lists(ends, total[row, at], pa.int64()),
            }
        )

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores for each item: (item_id, rank, doc_id, score).

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; A-Z counts as a-z. With N documents that have a term, L terms in
    all of them and df documents that hold a term, the term weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of n terms that holds it
    tf times scores the weight times ``10**9 * tf div (1000 * tf + 12 * m)``, where m
    is ``75 + 25 * n * N div L``; an item's repeated terms count each time. Scores
    are whole numbers; equal ones rank by ascending id.

    Only scores above 0 are returned, so an item without a known term, or with a
    NULL or empty text, has no row. Each row of ``docs`` is a document, also if
    its id is repeated or NULL (ranked last). Repeated rows of ``items`` count
    once; different texts under one id are one item with the terms of all.
    """
    spark = docs.sparkSession
    known = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct().withColumn("item", F.xxhash64("item_id"))
    terms = known.select("item", "text").mapInArrow(_item_terms, "item long, term long").groupBy("item", "term").agg(F.count("*").alias("times"))
    terms = stored(terms, "item-terms")
    slots = terms.select(F.expr(f"term & {_SLOTS - 1}").alias("slot")).distinct().toArrow().column("slot").to_numpy()
    asked = np.zeros(_SLOTS, bool)
    asked[slots] = True

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    index = stored(texts.mapInArrow(_index(asked), _INDEX), "term-lists")
    counts = index.where(F.col("term") == _LENGTHS).select(F.explode("tf").alias("n")).where("n > 0").agg(F.count("*"), F.sum("n")).first()
    documents, words = counts[0], counts[1] or 0

    spread = index.where(F.col("term") != _LENGTHS).groupBy("term").agg(F.sum(F.size("at")).alias("df"), F.max(F.array_max("tf")).cast("long").alias("tf"))
    owner = F.lit(len(OWNERS) - 1)
    for number in reversed(range(len(OWNERS) - 1)):
        owner = F.when(F.col("df") <= OWNERS[number] * documents, number).otherwise(owner)
    weight = F.floor(1000 * F.ln((2.0 * documents + 2) / (2 * F.col("df") + 1))) * F.col("times")
    # No document gains more from a term than a short one with the highest count would.
    most = F.expr("weight * (1000000000 * tf div (1000 * tf + 900))")
    bundles = F.lit(max(1, -(-known.select("item").distinct().count() // _BUNDLE)))
    weighed = terms.join(spread, "term").select("item", F.pmod("item", bundles).alias("bundle"), "term", owner.alias("owner"), weight.alias("weight"), "tf")
    weighed = stored(weighed.withColumn("most", most), "term-weights")

    state = spark.createDataFrame([], _STATE)
    for number in range(len(OWNERS)):
        scores = state.select("item", F.explode(F.slice(F.sort_array("score", False), 1, k)).alias("reached"))
        by_score = Window.partitionBy("item").orderBy(F.desc("reached"))
        reached = scores.withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= k).where(F.col("n") == k).drop("n")
        ahead = weighed.groupBy("bundle", "item").agg(F.sum(F.when(F.col("owner") > number, F.col("most")).otherwise(0)).alias("rest"))
        least = ahead.join(reached, "item", "left").withColumn("least", F.coalesce("reached", F.lit(0)) - F.col("rest"))
        least = least.groupBy("bundle").agg(F.sort_array(F.collect_list(F.struct("item", "least", "rest"))).alias("of"))
        wanted = weighed.where(F.col("owner") == number).groupBy("bundle", "term").agg(F.collect_list(F.struct("item", "weight")).alias("of"))
        wanted = wanted.select("bundle", "term", F.col("of.item").alias("items"), F.col("of.weight").alias("weights"), F.lit(None).cast("array<long>").alias("rest"))
        wanted = wanted.union(least.select("bundle", F.lit(_LENGTHS).cast("long"), "of.item", "of.least", "of.rest"))
        lists = index.drop("ids").join(wanted, "term")
        visit = _visit(k, documents, words)
        state = stored(state.groupBy("shard", "bundle").cogroup(lists.groupBy("shard", "bundle")).applyInArrow(visit, _STATE), "accumulators")

    ids = index.where(F.col("term") == _LENGTHS).select("shard", "ids")
    best = state.join(ids, "shard").select("item", F.explode(F.expr("transform(arrays_zip(at, score), x -> struct(ids[x.at] as doc_id, x.score as score))")).alias("of"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("of.score"), F.asc_nulls_last("of.doc_id")))
    best = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return known.select("item", "item_id").distinct().join(best, "item").select("item_id", "rank", "of.doc_id", "of.score")
