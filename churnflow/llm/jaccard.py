"""Exact similarity join of documents on their word shingles, by token-group matrix.

Sets that look alike are put into groups. A matrix holds, for each token, the
groups in whose union of leading tokens it occurs, so thousands of variants of
one text take one entry per token. From the matrix comes an upper bound of how
much two groups can overlap; only groups that reach the needed overlap are
opened and compared set by set.

* The leading tokens of a set of n are its n - ceil(t n) + 1 rarest ones, in an
  order that all sets share. Two sets with a Jaccard similarity of t or more
  must share leading tokens, and how many follows from their sizes.
* The order comes from token counts over all documents in 65,536 buckets. It
  decides speed only: any common order gives the same links.
* A group is a set of variants with the same pair of smallest hashes, kept for
  the frequent pairs only (at most 4 x 65,536, so the list can be broadcast),
  and cut into blocks. Every other set is a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.components import components
from churnflow.llm.storage import stored
from churnflow.llm.words import NON_SPACE, U, mix, shingle_hashes, slices, word_hashes

BUCKETS = 1 << 16
BLOCK = 1024
KEYS = 4
_SEEDS = [U(2 * int(x) + 1) for x in np.random.default_rng(7).integers(1 << 62, size=2 * KEYS)]


def _sets(texts: pa.Array, k: int, order: np.ndarray | None = None) -> Iterator[tuple]:
    """Per slice of texts: first row, rows that have words, their sets joined, set starts and sizes.

    A set is sorted and holds each token once. ``order`` renumbers the tokens
    (one to one) by the rank of their bucket.
    """
    for lo, hi, part in slices(texts):
        tokens, at = shingle_hashes(*word_hashes(part, NON_SPACE), k)
        if order is not None:
            tokens = (order[(tokens & U(BUCKETS - 1)).astype(np.int64)] << U(48)) | (tokens >> U(16))
        full = np.flatnonzero(np.diff(at))
        for row in full:
            tokens[at[row] : at[row + 1]].sort()
        new = np.ones(len(tokens), bool)
        new[1:] = tokens[1:] != tokens[:-1]
        new[at[full]] = True
        sizes = np.add.reduceat(new.astype(np.int64), at[full]) if len(full) else full
        yield lo, hi, full, tokens[new], np.cumsum(sizes) - sizes, sizes


def _describe(tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signature of each set (one number for equal sets) and its pairs of smallest hashes."""
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros((0, KEYS), np.int64)
    total = np.add.reduceat(mix(tokens ^ U(0x5851F42D4C957F2D)), starts)
    sign = (mix(total + sizes.astype(U)) >> U(1)).view(np.int64)
    least = [np.minimum.reduceat(tokens * seed, starts) for seed in _SEEDS]
    pairs = [mix(least[2 * i] * U(3) + mix(least[2 * i + 1]) + U(i)).view(np.int64) for i in range(KEYS)]
    return sign, np.stack(pairs, 1)


def _summaries(k: int):
    """Per document: set size, signature and smallest-hash pairs; per task: token counts."""

    def run(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for lo, hi, full, tokens, starts, sizes in _sets(batch.column(1), k):
                n, sig, pairs = np.zeros(hi - lo, np.int32), np.zeros(hi - lo, np.int64), np.zeros((hi - lo, KEYS), np.int64)
                n[full] = sizes
                sig[full], pairs[full] = _describe(tokens, starts, sizes)
                counts += np.bincount((tokens & U(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
                none = pa.nulls(hi - lo, pa.int64())
                columns = [batch.column(0).slice(lo, hi - lo), pa.array(n), pa.array(sig), *map(pa.array, pairs.T.copy())]
                yield pa.RecordBatch.from_arrays([*columns, none, none], names=_NAMES)
        used = np.flatnonzero(counts)
        if len(used):
            blank = [pa.nulls(len(used), t) for t in (pa.int64(), pa.int32(), *[pa.int64()] * (KEYS + 1))]
            yield pa.RecordBatch.from_arrays([*blank, pa.array(used), pa.array(counts[used])], names=_NAMES)

    return run


_NAMES = ["doc_id", "n", "sig", *(f"k{i}" for i in range(KEYS)), "bucket", "times"]
_SUMMARY = "doc_id long, n int, sig long, " + "".join(f"k{i} long, " for i in range(KEYS)) + "bucket long, times long"


class _Groups:
    """Which group a set belongs to; group ids are odd for groups of many sets."""

    def __init__(self, rows):
        rows = sorted((r["k"], r["c"], r["lo"], r["hi"]) for r in rows)
        self.key, self.count, self.lo, self.hi = (np.array([r[i] for r in rows], np.int64) for i in range(4))

    def of(self, sig: np.ndarray, n: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group ids and packed size ranges (smallest << 32 | largest)."""
        group, sizes = sig & ~np.int64(1), (n.astype(np.int64) << 32) | n
        if len(self.key):
            at = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
            weight = np.where(self.key[at] == keys, self.count[at], 0)
            best = weight.argmax(1)
            at, weight = at[np.arange(len(best)), best], weight.max(1)
            block = (sig >> 1) % np.maximum(1, -(-weight // BLOCK))
            many = mix(self.key[at].view(U) + block.astype(U)).view(np.int64) | 1
            group = np.where(weight > 0, many, group)
            sizes = np.where(weight > 0, (self.lo[at] << 32) | self.hi[at], sizes)
        return group, sizes


def _ceil_share(n, percent):
    return -(-n * percent // 100)


def _least_shared(lo_a, hi_a, lo_b, hi_b, percent):
    """Leading tokens that sets of these sizes must share to be similar; 0: they can't be."""

    def bound(small, least, large):
        need = -(-percent * (small + large) // (100 + percent)) - _ceil_share(large, percent) + 1
        # Rounding can make a smaller size of the range need one token less than its end.
        ranged = percent * (100 * small - percent * large) // (100 * (100 + percent)) + 1
        return np.where(100 * small >= percent * large, np.maximum(np.where(least == large, need, ranged), 1), 1)

    fits = (100 * hi_a >= percent * lo_b) & (100 * hi_b >= percent * lo_a)
    return np.where(fits, np.minimum(bound(lo_a, lo_b, hi_b), bound(lo_b, lo_a, hi_a)), 0)


def _leading(k: int, percent: int, shared):
    """Rows (token, grp, sizes) of the token-group matrix."""

    def run(batches):
        order, bucket_of, groups = shared.value
        seen: set[int] = set()
        for batch in batches:
            for _, _, _, tokens, starts, n in _sets(batch.column(0), k, order):
                plain = (tokens << U(16)) | bucket_of[(tokens >> U(48)).astype(np.int64)]
                sign, keys = _describe(plain, starts, n)
                fresh = np.array([s not in seen and not seen.add(s) for s in sign.tolist()], bool)
                group, sizes = groups.of(sign, n, keys)
                place = np.arange(len(tokens)) - np.repeat(starts, n)
                lead = place < np.repeat(np.where(fresh, n - _ceil_share(n, percent) + 1, 0), n)
                token, group, sizes = tokens[lead].view(np.int64), np.repeat(group, n)[lead], np.repeat(sizes, n)[lead]
                many = np.flatnonzero(group & 1)
                by = many[np.lexsort((token[many], group[many]))]
                again = by[1:][(token[by][1:] == token[by][:-1]) & (group[by][1:] == group[by][:-1])]
                once = np.ones(len(token), bool)
                once[again] = False
                yield pa.RecordBatch.from_arrays([pa.array(x[once]) for x in (token, group, sizes)], names=["token", "grp", "sizes"])

    return run


def _meetings(percent: int):
    """Pairs of groups that share a token, with the number of tokens they must share.

    Takes matrix rows sorted by (token, grp). Rows of a token that continues in
    the next batch are carried over.
    """

    def emit(token, group, sizes):
        keep = np.ones(len(token), bool)
        keep[1:] = (token[1:] != token[:-1]) | (group[1:] != group[:-1])
        token, group, sizes = token[keep], group[keep], sizes[keep]
        at, step = np.arange(len(token)), 1
        while True:
            at = at[at + step < len(token)]
            at = at[token[at] == token[at + step]]
            if not len(at):
                return
            a, b = at, at + step
            swap = (group[b] & 1) > (group[a] & 1)  # groups of many sets are the ones to open
            a, b = np.where(swap, b, a), np.where(swap, a, b)
            least = _least_shared(sizes[a] >> 32, sizes[a] & 0xFFFFFFFF, sizes[b] >> 32, sizes[b] & 0xFFFFFFFF, percent)
            ok = least > 0
            if ok.any():
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (group[a][ok], group[b][ok], least[ok])], names=["cell", "grp", "least"])
            step += 1

    def run(batches):
        rest = None
        for batch in batches:
            rows = [np.asarray(c) for c in batch.columns]
            if rest is not None:
                rows = [np.concatenate(x) for x in zip(rest, rows)]
            if not len(rows[0]):
                continue
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            yield from emit(*(x[:last] for x in rows))
            rest = [x[last:].copy() for x in rows]
        if rest is not None:
            yield from emit(*rest)

    return run


def _cell_sets(k: int):
    """Token sets of the chosen documents, one row for each cell that opens them."""

    def run(batches):
        for batch in batches:
            cells = batch.column(1)
            for lo, _, full, tokens, starts, n in _sets(batch.column(0), k):
                sign, _ = _describe(tokens, starts, n)
                rows = [(c["cell"], c["part"], s, c["own"], tokens[a : a + m].tobytes()) for r, s, a, m in zip(full.tolist(), sign.tolist(), starts.tolist(), n.tolist()) for c in cells[lo + r].as_py() if c["sig"] == s]
                for i in range(0, len(rows), 2000):
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows[i : i + 2000]), _CELL_TYPES)], names=_CELL_NAMES)

    return run


_CELL_NAMES = ["cell", "part", "sig", "own", "tokens"]
_CELL_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]


def _overlaps(sets: list[np.ndarray], own: int) -> np.ndarray:
    """Sizes of the intersections of the first ``own`` sets with all sets."""
    if len(sets) == 2:
        both = np.sort(np.concatenate(sets))
        met = int((both[1:] == both[:-1]).sum())
        return np.array([[len(sets[0]), met], [met, len(sets[1])]])[:own]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    tokens = np.concatenate(sets)
    by = np.argsort(tokens, kind="stable")
    tokens, row = tokens[by], row[by]
    first = np.concatenate([[True], tokens[1:] != tokens[:-1]])
    column, times = np.cumsum(first) - 1, np.diff(np.append(np.flatnonzero(first), len(tokens)))
    kept = times[column] > 1
    column, row = np.cumsum(times > 1)[column[kept]] - 1, row[kept]
    met, width = np.zeros((own, len(sets)), np.float32), 2048
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [lo, lo + width])
        has = np.zeros((len(sets), width), np.float32)
        has[row[a:b], column[a:b] - lo] = 1
        met += has[:own] @ has.T
    return met.astype(np.int64)


def _open(percent: int):
    """Links between the sets of each cell: enough of them to connect whatever is linked."""

    def links(sign, own, sets):
        first = np.argsort(~np.array(own), kind="stable")
        sign, sets = np.array(sign)[first], [sets[i] for i in first]
        size, owned = np.array([len(s) for s in sets]), int(sum(own))
        if not owned or len(sets) < 2:
            return []
        met = _overlaps(sets, owned)
        linked = 100 * met >= percent * (size[:owned, None] + size[None, :] - met)
        root = np.arange(len(sets))
        while True:  # smallest index within reach, over both directions of each link
            low = np.where(linked, root[None, :], len(sets)).min(1)
            new = root.copy()
            new[:owned] = np.minimum(new[:owned], low)
            new = np.minimum(new, np.where(linked, new[:owned, None], len(sets)).min(0))
            new = new[new]
            if (new == root).all():
                break
            root = new
        return [(int(sign[i]), int(sign[r])) for i, r in enumerate(root) if i != r]

    def run(batches):
        key, rows, out = None, [], []
        for batch in batches:
            for cell, part, sig, own, raw in zip(*(c.to_pylist() for c in batch.columns)):
                if (cell, part) != key:
                    out += links(*zip(*rows)) if rows else []
                    key, rows = (cell, part), []
                if not rows or rows[-1][0] != sig:
                    rows.append((sig, own, np.frombuffer(raw, U)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=["a", "b"])
                out = []
        out += links(*zip(*rows)) if rows else []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=["a", "b"])

    return run


def similar_groups(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents linked by similar texts: (doc_id, n_shingles, component_id).

    A document's set holds its distinct runs of ``k`` words (white space
    separates words, A-Z counts as a-z); a shorter text gives its whole word
    sequence as one. Two documents link when their sets have a Jaccard
    similarity of ``percent`` per cent or more; ``component_id`` is the smallest
    id that links reach. One row per input row, repeated rows and NULL ids
    included. NULL, empty and blank texts have 0 shingles and no links. Sets
    are told apart by 64-bit hashes. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    seen = stored(rows.mapInArrow(_summaries(k), _SUMMARY), "summaries")
    papers = seen.where("bucket is null").select("doc_id", "n", "sig", *(f"k{i}" for i in range(KEYS)))

    # Each different set once, with the smallest id that has it.
    sets = papers.where("n > 0").groupBy("sig").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), *(F.first(f"k{i}").alias(f"k{i}") for i in range(KEYS)))
    sets = stored(sets, "sets")
    frequent = max(8, sets.count() // BUCKETS)
    keys = sets.select("n", F.explode(F.array(*(f"k{i}" for i in range(KEYS)))).alias("k"))
    heavy = keys.groupBy("k").agg(F.count("*").alias("c"), F.min("n").alias("lo"), F.max("n").alias("hi")).where(F.col("c") >= frequent)
    groups = _Groups(heavy.collect())

    times = np.zeros(BUCKETS, np.int64)
    for bucket, total in seen.where("bucket is not null").groupBy("bucket").agg(F.sum("times")).collect():
        times[bucket] = total
    bucket_of = np.argsort(times, kind="stable").astype(U)
    order = np.empty(BUCKETS, U)
    order[bucket_of.astype(np.int64)] = np.arange(BUCKETS, dtype=U)
    shared = spark.sparkContext.broadcast((order, bucket_of, groups))

    matrix = rows.select("text").mapInArrow(_leading(k, percent, shared), "token long, grp long, sizes long")
    met = matrix.repartition("token").sortWithinPartitions("token", "grp").mapInArrow(_meetings(percent), "cell long, grp long, least long")
    met = met.groupBy("cell", "grp").agg(F.count("*").alias("met"), F.max("least").alias("least")).where("met >= least")
    guests = stored(met.select("cell", "grp"), "meetings")

    def grouped(batches):
        for batch in batches:
            sig, n, doc, *pairs = (np.asarray(c) for c in batch.columns)
            yield pa.RecordBatch.from_arrays([pa.array(sig), batch.column(2), pa.array(shared.value[2].of(sig, n, np.stack(pairs, 1))[0])], names=["sig", "doc_id", "grp"])

    members = stored(sets.select("sig", "n", "doc_id", *(f"k{i}" for i in range(KEYS))).mapInArrow(grouped, "sig long, doc_id long, grp long"), "members")
    visits = guests.join(members, "grp").select("cell", "sig", "doc_id")
    parts = visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    own = members.withColumnRenamed("grp", "cell").join(parts, "cell", "left").where("parts is not null or cell % 2 <> 0")
    own = own.select("cell", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"), "sig", "doc_id", F.lit(True).alias("own"))
    visits = visits.join(parts, "cell").select("cell", F.pmod(F.xxhash64("sig"), "parts").cast("int").alias("part"), "sig", "doc_id", F.lit(False).alias("own"))
    wanted = own.union(visits).groupBy("doc_id").agg(F.collect_list(F.struct("cell", "part", "sig", "own")).alias("cells"))
    wanted = stored(wanted, "cells")
    # The chosen documents grow with the table, so they are never broadcast.
    opened = rows.join(wanted.hint("merge"), "doc_id").select("text", "cells").mapInArrow(_cell_sets(k), "cell long, part int, sig long, own boolean, tokens binary")
    links = opened.repartition("cell", "part").sortWithinPartitions("cell", "part", "sig").mapInArrow(_open(percent), "a long, b long")

    reach = components(links)
    label = sets.select("sig", "doc_id").join(reach, F.col("sig") == F.col("node"), "left").select("sig", "doc_id", F.coalesce("root", "sig").alias("root"))
    least = label.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    label = stored(label.join(least, "root").select("sig", "component_id"), "labels")
    found = papers.join(label, "sig", "left")
    return found.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
