"""Finds benchmark passages in documents by greedy string tiling.

Hashes of all runs of ``k`` words roll over documents and benchmark items. Runs
that both share are the seeds; seeds in line form matches, and the longest
match of words not yet covered is marked again and again. Because matches may
come in any order, a passage whose sentences were moved is found as well. The
share of an item's words that its tiles cover decides.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.storage import stored
from churnflow.llm.words import ALPHANUMERIC, U, mix, shingle_hashes, slices, word_hashes

_FILTER_BITS = 1 << 24


def tiles(seeds: list[tuple[int, int]], k: int) -> list[tuple[int, int, int]]:
    """Non-overlapping matches (place in document, place in item, words), longest first.

    ``seeds`` are pairs of places where the same ``k`` words begin.
    """
    runs: list[list[int]] = []
    for shift, place in sorted({(d - i, i) for d, i in seeds}):
        if runs and runs[-1][0] == shift and runs[-1][1] + runs[-1][2] - k + 1 == place:
            runs[-1][2] += 1
        else:
            runs.append([shift, place, k])
    heap = [(-n, place + shift, place) for shift, place, n in runs]
    heapq.heapify(heap)
    taken_doc, taken_item, found = set(), set(), []
    while heap:
        n, doc, item = heapq.heappop(heap)
        free = [doc + j not in taken_doc and item + j not in taken_item for j in range(-n)]
        if all(free):
            found.append((doc, item, -n))
            taken_doc.update(range(doc, doc - n))
            taken_item.update(range(item, item - n))
            continue
        start = None
        for j, ok in enumerate([*free, False]):  # what is left of the match competes again
            if ok and start is None:
                start = j
            elif not ok and start is not None:
                if j - start >= k:
                    heapq.heappush(heap, (start - j, doc + start, item + start))
                start = None
    return found


def _runs(k: int, filter_of=None):
    """Rows (id, text, gram, place, words) of all runs of ``k`` words that pass the filter."""

    def run(batches):
        bits = None if filter_of is None else filter_of.value
        for batch in batches:
            for lo, _, part in slices(batch.column(1)):
                words, at = word_hashes(part, ALPHANUMERIC)
                grams, ends = shingle_hashes(words, at, k)
                row = np.repeat(np.arange(len(part)), np.diff(ends))
                place = np.arange(len(grams)) - ends[row]
                count = np.diff(at)
                full = np.flatnonzero(count)
                text = np.zeros(len(part), U)
                text[full] = np.add.reduceat(mix(words + mix(np.arange(len(words)).astype(U) - np.repeat(at[:-1], count).astype(U))), at[:-1][full]) if len(full) else 0
                keep = count[row] >= k
                if bits is not None:
                    slot = (grams % U(_FILTER_BITS)).astype(np.int64)
                    keep &= (bits[slot >> 6] >> (slot & 63).astype(U)) & U(1) == 1
                row, place, grams = row[keep], place[keep], grams[keep]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + lo)), pa.array(text[row].view(np.int64)), pa.array(grams.view(np.int64)), pa.array(place.astype(np.int32)), pa.array(count[row].astype(np.int32))],
                    names=["id", "text", "gram", "place", "words"],
                )

    return run


def _tile(k: int, coverage: float):
    def run(batches):
        for batch in batches:
            out = []
            for doc, item, words, seeds in zip(*(c.to_pylist() for c in batch.columns)):
                found = tiles([(s["d"], s["i"]) for s in seeds], k)
                share = sum(n for _, _, n in found) / words
                if share >= coverage:
                    out.append({"doc_id": doc, "item_id": item, "coverage": share, "tiles": [dict(zip(("doc_word", "item_word", "words"), t)) for t in found]})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=_FOUND)

    return run


_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())])))])


def find_leaks(docs: DataFrame, items: DataFrame, k: int = 5, coverage: float = 0.5) -> DataFrame:
    """Documents that hold ``coverage`` or more of an item's words in tiles of ``k`` words or more.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored. Words are letters and digits, whatever their case. Returns
    (doc_id, item_id, coverage, tiles), one row per document and item, places
    counted in words from 0. NULL and empty texts and items of fewer than ``k``
    words match nothing. Repeated rows are reported once; different texts under
    one id are judged apart and may give a row each.
    """
    spark = docs.sparkSession
    shape = "id long, text long, gram long, place int, words int"
    wanted = stored(items.select(F.col("item_id").cast("long"), "text").mapInArrow(_runs(k), shape), "item-runs")
    # A bit map of fixed size keeps most runs out of the join; the join itself is exact.
    slot = F.expr(f"cast(gram & {_FILTER_BITS - 1} as int)")
    parts = wanted.select((slot / 64).cast("int").alias("part"), F.expr(f"shiftleft(1L, cast(gram & 63 as int))").alias("bit")).groupBy("part").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(_FILTER_BITS // 64, np.int64)
    bits[parts.column("part").to_numpy()] = parts.column("bits").to_numpy()
    shared = spark.sparkContext.broadcast(bits.view(U))

    hits = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_runs(k, shared), shape)
    seeds = hits.select(F.col("id").alias("doc_id"), "text", "gram", F.col("place").alias("d")).join(
        wanted.select(F.col("id").alias("item_id"), F.col("text").alias("item_text"), "gram", F.col("place").alias("i"), "words"), "gram"
    )
    pairs = seeds.groupBy("doc_id", "text", "item_id", "item_text", "words").agg(F.collect_set(F.struct("d", "i")).alias("seeds"))
    return pairs.select("doc_id", "item_id", "words", "seeds").mapInArrow(_tile(k, coverage), "doc_id long, item_id long, coverage double, tiles array<struct<doc_word:int,item_word:int,words:int>>")
