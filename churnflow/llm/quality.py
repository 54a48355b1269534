"""Ordinal quality model: one weight vector over hashed text, ordered thresholds.

P(grade > g) = sigmoid(score - threshold_g), where a text's score is the sum of
the weights of the marks it holds. All grades share the weights; the thresholds
rise with the grade. Features are hashed words, word beginnings, runs of
punctuation and the share of immediately repeated words.

One mark counts the same in a short and in a very long text. So that length
alone adds nothing, a feature becomes a mark only if good texts hardly ever have
it and chance can't explain that, however many features were looked at.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from churnflow.llm.words import ALPHANUMERIC, PUNCTUATION, U, mix, slices, word_hashes

#: Words that are scored together.
PIECE = 1000
#: Slots of the table that sorts out most features before they are looked up.
_SLOTS = 1 << 20
#: A mark is so many times as frequent among texts of lower grades, at least.
_TIMES = 10
#: Probability that chance makes any mark at all.
_CHANCE = 0.01


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature hashes, the piece each belongs to, and where each text's pieces begin (one more than texts)."""
    words, at = word_hashes(texts, ALPHANUMERIC)
    pieces = np.maximum(1, -(-np.diff(at) // PIECE))
    begin = np.concatenate([[0], np.cumsum(pieces)])
    text = np.repeat(np.arange(len(pieces)), pieces)

    def piece_of(at):
        """Pieces of things counted within each text, dealt evenly in their order."""
        count = np.diff(at)
        row = np.repeat(np.arange(len(count)), count)
        return begin[row] + (np.arange(len(row)) - at[row]) * pieces[row] // count[row]

    piece = piece_of(at)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (piece[1:] == piece[:-1])
    repeats = np.bincount(piece[again], minlength=len(text)) * 10 // np.maximum(np.bincount(piece, minlength=len(text)), 1)
    row, step = np.nonzero(repeats[:, None] >= np.arange(11))  # one feature for each tenth reached
    numbers, rows = [step.astype(U), mix(words + U(2))], [row, piece]
    for i, (table, head) in enumerate(((ALPHANUMERIC, 5), (PUNCTUATION, 0))):
        hashes, at = word_hashes(texts, table, head)
        numbers.append(mix(hashes + U(i)))
        rows.append(piece_of(at))
    return np.concatenate(numbers), np.concatenate(rows), begin


def _present(row: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature of a text once, however often it occurs."""
    by = np.lexsort((number, row))
    row, number = row[by], number[by]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (number[1:] != number[:-1])
    return row[new], number[new]


@dataclass(frozen=True)
class OrdinalModel:
    """Hashes of the marks in rising order, their weights, and the rising thresholds between grades."""

    marks: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade > g) for every text (rows) and threshold g (columns)."""
        number, row, begin = _features(texts)
        used = np.zeros(_SLOTS, bool)
        used[self.marks % U(_SLOTS)] = True
        telling = np.flatnonzero(used[number % U(_SLOTS)])
        telling = telling[np.isin(number[telling], self.marks)]
        row, number = _present(row[telling], number[telling])
        score = np.bincount(row, self.weights[np.searchsorted(self.marks, number)], begin[-1])
        score = np.minimum.reduceat(score, begin[:-1]) if len(texts) else score
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -60, 60)))


def _marks(low: np.ndarray, high: np.ndarray, lows: int, highs: int) -> np.ndarray:
    """Which features, in ``low`` of ``lows`` lower texts and ``high`` of ``highs`` top ones, are marks of lower grades.

    The Chernoff bound of the binomial tail holds for small counts too; it is
    divided among all features.
    """
    both, share = low + high, lows / (lows + highs)
    part = low / both
    surprise = low * np.log(part / share, where=low > 0, out=np.zeros(len(low))) + high * np.log((1 - part) / (1 - share), where=high > 0, out=np.zeros(len(low)))
    return (low * highs >= _TIMES * high * lows) & (surprise >= np.log(len(low) / _CHANCE))


def _fit(row: np.ndarray, number: np.ndarray, grade: np.ndarray, grades: int, steps: int = 100) -> OrdinalModel:
    """Maximum likelihood by Adam over all rows of the bounded training sample.

    ``row`` and ``number`` say which text has which feature. A feature enters
    with the log ratio of its share among texts of the top grade and others,
    less two standard errors in size. Only marks of lower grades enter: ordinary
    words must not make up for them.
    """
    top = grade == grades - 1
    row, number = _present(row, number)
    names, number = np.unique(number, return_inverse=True)
    seen = [np.bincount(number[top[row] == side], minlength=len(names)) for side in (True, False)]
    ratio = np.log((seen[0] + 1.0) / (top.sum() + 2)) - np.log((seen[1] + 1.0) / ((~top).sum() + 2))
    doubt = 2 * np.sqrt(1 / (seen[0] + 1.0) + 1 / (seen[1] + 1.0))
    ratio = np.where(_marks(seen[1], seen[0], int((~top).sum()), int(top.sum())), np.minimum(ratio + doubt, 0), 0)
    kept = ratio[number] != 0
    row, number = row[kept], number[kept]
    value = ratio[number]
    used, column = np.unique(number, return_inverse=True)
    size = len(used)
    p = np.concatenate([np.ones(size), np.full(grades - 1, 1.5)])
    p[size] = 2 - 4.5 * (grades - 1)  # wide enough for texts with several marks
    m, v = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        score = np.bincount(row, p[column] * value, len(grade))
        # The first threshold is free, every next one adds a positive gap.
        gaps = np.exp(p[size + 1 :])
        theta = p[size] + np.concatenate([[0.0], np.cumsum(gaps)])
        s = 1 / (1 + np.exp(np.clip(theta[None, :] - score[:, None], -60, 60)))
        tail = np.hstack([np.ones((len(grade), 1)), s, np.zeros((len(grade), 1))])
        at = np.arange(len(grade))
        likely = np.maximum(tail[at, grade] - tail[at, grade + 1], 1e-9)
        slope = np.hstack([np.zeros((len(grade), 1)), s * (1 - s), np.zeros((len(grade), 1))])
        low, high = slope[at, grade] / likely, slope[at, grade + 1] / likely
        by_score = -(low - high) / len(grade)
        by_theta = np.zeros((len(grade), grades + 1))
        by_theta[at, grade] += low
        by_theta[at, grade + 1] -= high
        by_theta = by_theta[:, 1:-1].sum(0) / len(grade)
        g = np.empty_like(p)
        g[:size] = np.bincount(column, by_score[row] * value, size) + 1e-4 * (p[:size] - 1)
        g[size] = by_theta.sum()
        g[size + 1 :] = np.cumsum(by_theta[::-1])[::-1][1:] * gaps
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p -= 0.2 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return OrdinalModel(names[used], p[:size] * ratio[used], p[size] + np.concatenate([[0.0], np.cumsum(np.exp(p[size + 1 :]))]))


def fit_quality(docs: DataFrame, grades: DataFrame, sample: int = 8000, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade") -> OrdinalModel:
    """Fit the model on at most ``sample`` graded documents, chosen by a hash of their id.

    ``grades`` holds ids and whole grades from 0 (worst). A document graded
    more than once counts with its lowest grade; NULL ids and grades and ids
    without a document are left out. The sample is the only data that reaches
    the driver. Without two different grades there is nothing to learn, and
    every text gets the highest grade.
    """
    chosen = grades.where(F.col(id_col).isNotNull() & F.col(grade_col).isNotNull()).groupBy(F.col(id_col).alias("doc_id")).agg(F.min(grade_col).cast("int").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def features(batches):
        for batch in batches:
            for lo, hi, part in slices(batch.column(1)):
                number, piece, begin = _features(part)
                row, number = _present(np.searchsorted(begin, piece, side="right") - 1, number)
                ends = np.searchsorted(row, np.arange(hi - lo + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(number.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), lists], names=["grade", "numbers"])

    # The sample has a fixed size, so it may go to every executor.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("grade", "text").mapInArrow(features, "grade int, numbers array<long>").toArrow()
    grade = rows.column("grade").to_numpy().astype(np.int64)
    if len(np.unique(grade)) < 2:
        return OrdinalModel(np.zeros(0, U), np.zeros(0), np.full(max(1, int(grade.max(initial=1))), -60.0))
    lists = rows.column("numbers").combine_chunks()
    row = np.repeat(np.arange(len(grade)), pc.list_value_length(lists).to_numpy())
    return _fit(row, lists.flatten().to_numpy().view(U), grade, int(grade.max()) + 1)


def rate_quality(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``expected_grade`` and ``top_probability`` (of the highest grade).

    NULL and empty texts show no marks of a low grade and are rated like a text
    without any. Columns of ``docs`` with the added names are replaced.
    """
    docs = docs.drop("expected_grade", "top_probability")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            for lo, hi, part in slices(batch.column(at)):
                tails = shared.value.tails(part)
                yield pa.RecordBatch.from_arrays([*(c.slice(lo, hi - lo) for c in batch.columns), pa.array(tails.sum(1)), pa.array(tails[:, -1])], names=[*batch.schema.names, "expected_grade", "top_probability"])

    added = [StructField(name, DoubleType()) for name in ("expected_grade", "top_probability")]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))
