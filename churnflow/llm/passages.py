"""Finds passages that repeat across documents, small changes included, by collinear chaining.

Every text gives seeds: of any ``_WINDOW`` runs of ``_K`` words in a row, the
one with the smallest hash. Equal passages so have equal seeds, at most a few
words from their ends. Each seed is linked to its first occurrence in the
corpus, and so is the longer stretch of text that begins with it, since parts of
a passage may occur earlier than the whole. That makes two links at most,
however often a passage repeats.

Per pair of documents, the links that keep their order are chained; gaps cost, and
each link continues the best chain that ends within the widest gap, which a Fenwick
tree finds. A chain aligns a passage with its first occurrence. Last, the words next
to both ends are compared, which gives the exact length.

The first occurrence of a stretch may hold less of the passage than a later one. All
windows of the wanted length that reach over an end of a run of linked stretches are
therefore compared with each other, and each is linked to its own first occurrence.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.storage import stored
from churnflow.llm.words import ALPHANUMERIC, U, mix, shingle_hashes, slices, word_hashes

_K = 8
_WINDOW = 8
_GAP_COST = 0.25
_WIDEST_GAP = 30
#: Source places of one tree: as many as a piece's predecessors can end in.
_SPAN = _WIDEST_GAP + _K + 1


def _sliding(values: np.ndarray, pick, width: int, ahead: bool) -> np.ndarray:
    """Smallest or largest of each ``width`` (a power of two) values, from or up to each place."""
    step = 1
    while step < width:
        moved = values.copy()
        if ahead:
            moved[:-step] = pick(values[:-step], values[step:])
        else:
            moved[step:] = pick(values[step:], values[:-step])
        values, step = moved, 2 * step
    return values


def _steps(length: int) -> list[int]:
    """Where the runs of ``_K`` words begin that together make up ``length`` words."""
    return [*range(0, length - _K, _K), length - _K]


def _seeds(length: int):
    """Seeds with their places and the hash of the ``length`` words from there on, if the text has as many."""
    steps = _steps(length)

    def run(batches):
        for batch in batches:
            for lo, _, part in slices(batch.column(1)):
                words, at = word_hashes(part, ALPHANUMERIC)
                grams, ends = shingle_hashes(words, at, _K)
                row = np.repeat(np.arange(len(part)), np.diff(ends))
                least = _sliding(grams, np.minimum, _WINDOW, True)
                seed = np.flatnonzero((_sliding(least, np.maximum, _WINDOW, False) == grams) & (np.diff(at)[row] >= _K))
                place = (seed - ends[row[seed]]).astype(np.int64)
                whole = seed + steps[-1] < ends[row[seed] + 1]
                stretch = np.zeros(len(seed), U)
                for step in steps:
                    stretch[whole] = mix(stretch[whole] * U(3) + grams[seed[whole] + step])
                columns = [pa.array(grams[seed].view(np.int64)), pa.array(stretch.view(np.int64), mask=~whole), batch.column(0).take(pa.array(row[seed] + lo)), pa.array(place)]
                yield pa.RecordBatch.from_arrays(columns, names=["seed", "stretch", "doc", "at"])

    return run


class Ends:
    """Ends of chains in a block of source places, in two Fenwick trees of the best scores: up to a place, and from it on.

    Ends that the sweep over the text has left behind by more than the widest gap are
    taken out when they come up.
    """

    def __init__(self):
        self.up_to = [[] for _ in range(_SPAN + 1)]
        self.from_on = [[] for _ in range(_SPAN + 1)]

    def add(self, place: int, score: float, at: int, chain: int) -> None:
        for tree, node in ((self.up_to, place + 1), (self.from_on, _SPAN - place)):
            while node <= _SPAN:
                heappush(tree[node], (-score, at, chain))
                node += node & -node

    def best(self, lo: int, hi: int, oldest: int) -> tuple[float, int]:
        """Best score and its chain among ends from ``lo`` to ``hi``, one of which is outside of the block."""
        tree, node = (self.from_on, _SPAN - lo) if lo > 0 else (self.up_to, hi + 1)
        found = (0.0, -1)
        while node > 0:
            heap = tree[node]
            while heap and heap[0][1] < oldest:
                heappop(heap)
            if heap:
                found = max(found, (-heap[0][0], heap[0][2]))
            node -= node & -node
        return found


def chains(links: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Best chains of links (place, place in source, words): (first, words, source first, source words, matched)."""
    links = np.unique(links, axis=0)
    shift = links[:, 0] - links[:, 1]
    by = np.lexsort((links[:, 0], shift))
    links, shift = links[by], shift[by]
    # How far the links of the same shift reach up to each one.
    other = np.concatenate([[0], np.cumsum(np.diff(shift) != 0)]) * (links[:, 0].max() + links[:, 2].max() + 1)
    reach = np.maximum.accumulate(links[:, 0] + links[:, 2] + other) - other
    new = np.ones(len(links), bool)
    new[1:] = (np.diff(shift) != 0) | (links[1:, 0] - reach[:-1] > _WINDOW - _K)
    start = links[new, :2]
    size = reach[np.append(np.flatnonzero(new)[1:], len(links)) - 1] - start[:, 0]
    order = np.lexsort((start[:, 1], start[:, 0]))
    pieces = [(int(a), int(b), int(n)) for (a, b), n in zip(start[order], size[order])]
    if len(pieces) == 1:
        a, b, n = pieces[0]
        return [(a, n, b, n, n)]

    score, before, trees, ended = [], [], {}, []
    for i, (a, b, n) in enumerate(pieces):
        while ended and ended[0][0] <= a + _K:  # an overlap of one seed is no overlap of passages
            at, source, j = heappop(ended)
            trees.setdefault(source // _SPAN, Ends()).add(source % _SPAN, score[j] + _GAP_COST * (at + source), at, j)
        # Ends from the widest gap before to one seed behind lie in two blocks at most.
        lo, hi = b - _WIDEST_GAP, b + _K
        known = [trees[block].best(lo - block * _SPAN, hi - block * _SPAN, a - _WIDEST_GAP) for block in (lo // _SPAN, hi // _SPAN) if block in trees]
        best, j = max(known, default=(0.0, -1))
        best -= _GAP_COST * (a + b)
        score.append(n + max(best, 0.0))
        before.append(j if best > 0 else -1)
        heappush(ended, (a + n, b + n, i))
    used, found = set(), []
    for i in sorted(range(len(pieces)), key=lambda i: -score[i]):
        path = []
        while i >= 0 and i not in used:
            used.add(i)
            path.append(pieces[i])
            i = before[i]
        if path:
            (a, b, _), (c, d, n) = path[-1], path[0]
            found.append((a, c + n - a, b, d + n - b, min(c + n - a, sum(p[2] for p in path))))
    return found


def _distinct(found: list[tuple]) -> list[tuple]:
    """Passages without those that others cover: inside a longer one, or the same source words shifted along a repeating text."""
    kept: list[tuple] = []
    for new in sorted(found, key=lambda p: (p[0], -p[1])):
        if kept and new[0] + new[1] <= kept[-1][0] + kept[-1][1]:
            continue
        while len(kept) > 1 and kept[-1][2] == new[2] and new[0] <= kept[-2][0] + kept[-2][1]:
            kept.pop()
        kept.append(new)
    return kept


def _run_ends(links: np.ndarray, length: int) -> np.ndarray:
    """First and last places of the stretches of ``length`` words that touch each other along one source."""
    links = links[links[:, 2] == length]
    shift = links[:, 0] - links[:, 1]
    by = np.lexsort((links[:, 0], shift))
    at, shift = links[by, 0], shift[by]
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(shift) != 0) | (np.diff(at) > length)
    return np.unique(np.concatenate([at[new[:-1]], at[new[1:]]]))


def _align(least: int, length: int | None = None):
    """Passages of linked texts; with ``length``, also the ends of runs of such stretches, as rows of 0 words."""

    def run(batches):
        for batch in batches:
            out = []
            for doc, source, links in zip(*(c.to_pylist() for c in batch.columns)):
                links = np.array([(x["at"], x["source_at"], x["words"]) for x in links])
                found = chains(links)
                if length:
                    out += [(doc, int(place), 0, None, None, None, None) for place in _run_ends(links, length)]
                for first, words, source_first, source_words, matched in _distinct([p for p in found if p[1] >= least]):
                    out.append((doc, first, words, source, source_first, source_words, matched))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=_NAMES)

    return run


def _near(words: int, length: int):
    """The words before and after the asked places of each text, nearest first; NULL beyond its ends.

    For ends of runs, also the hashes of all windows of ``words`` words whose first
    seed can be there, the last window first.
    """
    back = np.arange(max(words - length + 1, 0))

    def run(batches):
        for batch in batches:
            for lo, hi, part in slices(batch.column(1)):
                hashes, begin = word_hashes(part, ALPHANUMERIC)
                asked = batch.column(2).slice(lo, hi - lo)
                row = np.repeat(np.arange(hi - lo), np.diff(asked.offsets))
                place = asked.flatten().to_numpy()
                sides = []
                for at in ((begin[row] + place)[:, None] - 1 - np.arange(_WINDOW), (begin[row] + place)[:, None] + np.arange(_WINDOW)):
                    inside = (at >= begin[row][:, None]) & (at < begin[row + 1][:, None])
                    values = hashes.view(np.int64)[np.where(inside, at, 0)] if len(hashes) else np.zeros(at.shape, np.int64)
                    sides.append(_lists(values, inside, np.ones(len(row), bool)))
                is_end = batch.column(3).slice(lo, hi - lo).flatten().to_numpy(zero_copy_only=False)
                end_row = row[is_end]
                start = place[is_end][:, None] - back
                # Windows that an end shortly before gives already are left to it.
                by = np.lexsort((place[is_end], end_row))
                earlier = np.full(len(by), -1)
                earlier[by[1:]] = np.where(np.diff(end_row[by]) == 0, place[is_end][by[:-1]], -1)
                inside = (start > earlier[:, None]) & (start + words <= np.diff(begin)[end_row][:, None])
                window = np.zeros(start.shape, U)
                if inside.any():
                    grams, first = shingle_hashes(hashes, begin, _K)
                    at = (first[end_row][:, None] + start)[inside]
                    whole = np.zeros(len(at), U)
                    for step in _steps(words):
                        whole = mix(whole * U(3) + grams[at + step])
                    window[inside] = whole
                sides.append(_lists(window.view(np.int64), inside, is_end))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo).take(pa.array(row)), pa.array(place), pa.array(is_end), *sides], names=["doc", "place", "run_end", "before", "after", "windows"])

    return run


def _lists(values: np.ndarray, valid: np.ndarray, filled: np.ndarray) -> pa.ListArray:
    """Rows of a matrix as lists, in the places that are ``filled``; the others are empty."""
    ends = np.concatenate([[0], np.cumsum(filled * values.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(values.ravel(), mask=~valid.ravel()))


def _surroundings(found: DataFrame, run_ends: DataFrame, texts: DataFrame, words: int, length: int) -> DataFrame:
    """What :func:`_near` gives for both ends of all passages, in the text and its source, and for the ends of runs."""
    at = lambda doc, place: F.struct(F.col(doc).alias("doc"), F.expr(place).alias("place"))
    places = F.array(at("doc_id", "first_word"), at("doc_id", "first_word + words"), at("source_id", "source_first"), at("source_id", "source_first + source_words"))
    # Different places only, so a source of many passages is asked no more than its length.
    asked = found.select(F.explode(places).alias("at")).select("at.*", F.lit(False)).union(run_ends.select("doc_id", "first_word", F.lit(True))).toDF("doc", "place", "run_end").distinct()
    asked = asked.groupBy("doc").agg(F.collect_list("place").alias("places"), F.collect_list("run_end").alias("run_ends"))
    near = texts.join(asked, "doc").select("doc", "text", "places", "run_ends")
    near = near.mapInArrow(_near(words, length), "doc long, place long, run_end boolean, before array<long>, after array<long>, windows array<long>")
    return stored(near.dropDuplicates(["doc", "place", "run_end"]), "passage-ends")


def _with_whole_ends(found: DataFrame, near: DataFrame) -> DataFrame:
    """Passages extended by the equal words next to them, which their seeds didn't reach."""
    end = lambda start, *places: F.struct(F.lit(start).alias("start"), *[p.alias(n) for p, n in zip(places, ("place", "source_place"))])
    first, last = ((F.col("first_word"), F.col("source_first")), (F.col("first_word") + F.col("words"), F.col("source_first") + F.col("source_words")))
    ends = found.select(*_NAMES, F.explode(F.array(end(True, *first), end(False, *last))).alias("end")).select(*_NAMES, "end.*")
    near = near.where("not run_end").select("doc", "place", "before", "after")
    words = F.when(F.col("start"), F.col("before")).otherwise(F.col("after"))
    here = ends.join(near.withColumnRenamed("doc", "doc_id"), ["doc_id", "place"]).select(*ends.columns, words.alias("own"))
    there = here.join(near.toDF("source_id", "source_place", "before", "after"), ["source_id", "source_place"])
    there = there.select(*_NAMES, "start", F.zip_with("own", words, lambda x, y: F.coalesce(x == y, F.lit(False))).alias("same"))
    more = F.when(F.array_position("same", False) > 0, F.array_position("same", False) - 1).otherwise(_WINDOW)
    sides = there.groupBy(*_NAMES).agg(F.max(F.when(F.col("start"), more)).alias("left"), F.max(F.when(~F.col("start"), more)).alias("right"))
    moved = {"first_word": -F.col("left"), "source_first": -F.col("left")} | dict.fromkeys(("words", "source_words", "matched"), F.col("left") + F.col("right"))
    return sides.select(*[(F.col(n) + moved[n]).alias(n) if n in moved else F.col(n) for n in _NAMES])


def _repeated_windows(near: DataFrame, words: int) -> DataFrame:
    """Passages made of the windows at ends of runs that occur earlier at such an end, whole."""
    windows = near.where("run_end").select("doc", "place", F.posexplode("windows").alias("back", "window")).where("window is not null")
    here = windows.select("window", "doc", (F.col("place") - F.col("back")).alias("at"))
    first = here.withColumn("source", F.min(F.struct("doc", "at")).over(Window.partitionBy("window")))
    links = first.where(f"source.doc <> doc or source.at + {words} <= at")
    link = F.struct("at", F.col("source.at").alias("source_at"), F.lit(words).alias("words"))
    links = links.groupBy("doc", F.col("source.doc").alias("source_id")).agg(F.collect_set(link).alias("links"))
    return links.mapInArrow(_align(words), _SCHEMA)


def _with_uncovered(found: DataFrame, more: DataFrame) -> DataFrame:
    """``found``, and those passages of ``more`` that are not inside one of them."""
    both = found.withColumn("_more", F.lit(False)).unionByName(more.withColumn("_more", F.lit(True)))
    end = F.col("first_word") + F.col("words")
    before = Window.partitionBy("doc_id").orderBy("first_word", "_more").rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_end", F.max(F.when(~F.col("_more"), end)).over(before))
    return both.where(~F.col("_more") | F.col("_end").isNull() | (end > F.col("_end"))).select(*_NAMES)


_NAMES = ["doc_id", "first_word", "words", "source_id", "source_first", "source_words", "matched"]
_SCHEMA = ", ".join(f"{n} long" for n in _NAMES)


def repeated_passages(docs: DataFrame, words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``words`` or more words that occur earlier in the corpus.

    Returns doc_id, first_word and words of the passage, the same of its first
    occurrence (source_id, source_first, source_words; smallest id, then place),
    and how many words match. Places count from 0. Every exact repeat of the wanted
    length is found. A shorter row only continues the one before it, as in a long run of one word. Where parts of that length occur in different earlier documents, each gives a row. A changed passage is
    missed if its unchanged parts are all more than 14 words shorter and first occur in
    different documents. A passage that repeats within a document is reported too. Words are letters and digits, whatever their case.
    Texts that are NULL or short and rows without an id have none; repeated rows
    count once. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    least = words - 2 * (_WINDOW - 1)
    length = max(words - _WINDOW + 1, _K)  # as much as any passage has behind its first seed
    seeds = texts.mapInArrow(_seeds(length), "seed long, stretch long, doc long, at long")
    # Equal stretches have equal seeds, so one exchange by seed serves both.
    here, seed = F.struct("doc", "at"), Window.partitionBy("seed")
    first = seeds.select("doc", "at", "stretch", F.min(here).over(seed).alias("part"), F.min(here).over(Window.partitionBy("seed", "stretch")).alias("whole"))
    first = first.where(F.col("part") != here)
    # A run of one repeated word is no repeat of itself, moved by a few words.
    apart = F.expr(f"stretch is not null and (whole.doc <> doc or whole.at + {length} <= at)")
    sources = F.array(F.struct("part.*", F.lit(_K).alias("words")), F.when(apart, F.struct("whole.*", F.lit(length).alias("words"))))
    links = first.select("doc", F.col("at").alias("place"), F.explode(sources).alias("source")).where("source is not null and (source.doc <> doc or source.at <> place)")
    links = links.groupBy("doc", F.col("source.doc").alias("source_id")).agg(F.collect_list(F.struct(F.col("place").alias("at"), F.col("source.at").alias("source_at"), "source.words")).alias("links"))
    found = stored(links.mapInArrow(_align(least, length), _SCHEMA), "passages")
    run_ends, found = found.where("words = 0"), found.where("words > 0")
    near = _surroundings(found, run_ends, texts, words, length)
    before = Window.partitionBy("doc_id", "source_id").orderBy("first_word").rowsBetween(Window.unboundedPreceding, -1)
    found = _with_whole_ends(found, near).withColumn("_end", F.max(F.col("first_word") + F.col("words")).over(before))
    found = found.where((F.col("words") >= words) | (F.col("first_word") <= F.col("_end"))).drop("_end")
    return _with_uncovered(found, _repeated_windows(near, words))
