"""Vectorised word and shingle hashes of whole texts, for use inside Spark tasks.

A word class says which bytes belong to words; A-Z counts as a-z. All bytes of
non-ASCII characters are word bytes in both classes below, so cutting UTF-8
bytes gives the same words as cutting characters. Words become 64-bit hashes;
memory is bounded by working through a text a few megabytes at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
_STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 4 << 20


def word_class(is_word: Callable[[int], bool]) -> np.ndarray:
    """Per byte: 0 outside words, else the lower-cased byte plus one."""
    lower = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return np.array([lower[b] + 1 if is_word(b) else 0 for b in range(256)], dtype=np.uint16)


#: Everything but ASCII white space.
NON_SPACE = word_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: ASCII letters and digits, and everything that is not ASCII.
ALPHANUMERIC = word_class(lambda b: b >= 0x80 or chr(b).isalnum())
#: Runs of ASCII punctuation.
PUNCTUATION = word_class(lambda b: 0x20 < b < 0x7F and not chr(b).isalnum())


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _TABLES or len(_TABLES["up"]) < n:
        _TABLES["up"] = _powers(_BASE, n)
        _TABLES["down"] = _powers(pow(_BASE, -1, 1 << 64), n)
    return _TABLES["up"], _TABLES["down"]


def slices(texts: pa.Array) -> Iterator[tuple[int, int, pa.Array]]:
    """Row ranges of a text column that hold a few megabytes each (or one long text)."""
    size = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    lo = 0
    while lo < len(texts):
        before = size[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(size, before + _SLICE_BYTES, side="right")))
        yield lo, hi, texts.slice(lo, hi - lo)
        lo = hi


def word_hashes(texts: pa.Array, table: np.ndarray, head: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more than texts).

    With ``head``, only the first bytes of a word count, up to that number.
    """
    column = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if ends[0] == ends[-1]:
        return np.empty(0, U), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    bounds = ends - ends[0]
    found, starts, lo = [], [], 0
    while lo < len(data):
        hi = min(lo + _STEP, len(data))
        while hi < len(data) and table[data[hi]]:  # never cut inside a word
            gap = np.flatnonzero(table[data[hi : hi + _STEP]] == 0)
            hi = hi + int(gap[0]) if len(gap) else min(hi + _STEP, len(data))
        value = table[data[lo:hi]]
        inside = value > 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = bounds[np.searchsorted(bounds, lo) : np.searchsorted(bounds, hi)] - lo
        first[cuts] = inside[cuts]  # texts touch each other without a gap
        cuts = cuts[cuts > 0] - 1
        last[cuts] = inside[cuts]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        if head:
            end = np.minimum(end, begin + head)
        up, down = _tables(hi - lo + 1)
        total = np.zeros(hi - lo + 1, U)
        np.cumsum(value.astype(U) * up[: hi - lo], out=total[1:])
        found.append(mix((total[end] - total[begin]) * down[begin]))
        starts.append(begin + lo)
        lo = hi
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), bounds)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k consecutive words of each text, and where each text's hashes begin.

    A text of 1 to k-1 words gives one hash of its whole word sequence.
    """
    counts = np.diff(offsets)
    weights = _powers(0xC2B2AE3D27D4EB4F, k)
    padded = np.concatenate([words, np.zeros(k, U)])
    total = np.zeros(len(words), U)
    for j in range(k):
        total += padded[j : j + len(words)] * weights[j]
    short = np.flatnonzero((counts > 0) & (counts < k))
    for j in range(k - 1):  # a short text leaves out the words that follow it
        rows = short[counts[short] > j]
        first = offsets[short] if j == 0 else first
        if j == 0:
            total[first] = counts[short].astype(U)
        total[offsets[rows]] += words[offsets[rows] + j] * weights[j]
    keep = np.ones(len(words), bool)
    for j in range(1, k):
        ends = offsets[1:][counts >= j] - j
        keep[ends] = False
    keep[offsets[:-1][short]] = True
    made = np.where(counts >= k, counts - k + 1, (counts > 0).astype(np.int64))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(made)])
