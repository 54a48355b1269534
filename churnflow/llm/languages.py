"""Language identification with a string kernel.

Two pieces of text are alike as far as they hold the same byte sequences of one to
three bytes, however often (a blended spectrum kernel on presence). A few labelled
pieces serve as landmarks: by Nyström's method, a piece is described by its kernel
with each of them. On that, kernel ridge regression learns one output for each
language against the rest. Batches are scored by two matrix products: presence
times landmarks, and kernel times coefficients.

A text is scored piece by piece, so a long one is like a short one, and its
outputs are the means over all its pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from churnflow.llm.words import slices

#: Result for texts without a letter.
UNKNOWN = "und"
#: Bytes of text that are compared with the landmarks at once.
PIECE = 1500
_PIECES = 256
#: Slots for the sequences of one, two and three bytes; the longer ones are hashed.
_SLOTS = (1 << 8, 1 << 13, 1 << 15)
_STARTS = np.concatenate([[0], np.cumsum(_SLOTS)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def presence(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Which slots each piece of ``data`` has; ``begin`` holds where pieces begin, and the end."""
    piece = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    out = np.zeros((len(begin) - 1, _STARTS[-1]), np.uint8)
    code = np.zeros(len(data), np.uint32)
    for n, slots in enumerate(_SLOTS):
        code = code[: len(data) - n] * np.uint32(256) + data[n:]
        whole = piece[: len(code)] == piece[n:]
        slot = code if n == 0 else (code * np.uint32(0x9E3779B1)) >> np.uint32(33 - slots.bit_length())
        out[piece[: len(code)][whole], _STARTS[n] + slot[whole]] = 1
    return out


@dataclass(frozen=True)
class LanguageModel:
    """``slots`` are those that any landmark has, ``landmarks`` their presence there, weighed by
    length of sequence; ``coefficients`` and ``offset`` turn kernels into one output per language."""

    languages: list[str]
    slots: np.ndarray
    landmarks: np.ndarray
    coefficients: np.ndarray
    offset: np.ndarray

    def outputs(self, held: np.ndarray) -> np.ndarray:
        return kernel(held, self.slots, self.landmarks) @ self.coefficients + self.offset


def _weights(held: np.ndarray) -> np.ndarray:
    """One over the root of the number of sequences, for each piece and length."""
    counts = np.stack([held[:, a:b].sum(1) for a, b in zip(_STARTS[:-1], _STARTS[1:])], 1)
    return (1 / np.sqrt(np.maximum(counts, 1) * len(_SLOTS))).astype(np.float32)


def kernel(held: np.ndarray, slots: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Mean over the lengths of the cosine between each piece's sequences and each landmark's."""
    length = np.searchsorted(_STARTS, slots, side="right") - 1
    return (held[:, slots] * _weights(held)[:, length]) @ landmarks.T


def _pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, where pieces begin (and the end), and each piece's text."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = _LOWER[np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
    size = np.diff(ends)
    count = np.maximum(1, -(-size // PIECE))
    row = np.repeat(np.arange(len(size)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return data, np.append((ends - ends[0])[row] + number * size[row] // count[row], len(data)), row


def _fit(pieces: pa.Array, language: np.ndarray, languages: list[str], landmarks: int, ridge: float) -> LanguageModel:
    data, begin, _ = _pieces(pieces)
    blocks = [(lo, min(lo + _PIECES, len(pieces))) for lo in range(0, len(pieces), _PIECES)]
    held = lambda lo, hi: presence(data[begin[lo] : begin[hi]], begin[lo : hi + 1] - begin[lo])
    by_language = np.argsort(language, kind="stable")
    number = np.arange(len(language)) - np.searchsorted(language[by_language], language[by_language])
    chosen = by_language[np.argsort(number, kind="stable")][:landmarks]  # one of each language, then the next of each
    marks = np.concatenate([held(i, i + 1) for i in chosen])
    slots = np.flatnonzero(marks.any(0))
    length = np.searchsorted(_STARTS, slots, side="right") - 1
    marks = marks[:, slots] * _weights(marks)[:, length]

    # Nyström: in the basis of the landmarks' own kernel, the kernel is a plain inner product.
    value, vector = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    sound = value > 1e-6 * value[-1]
    basis = vector[:, sound] / np.sqrt(value[sound])
    x = np.concatenate([kernel(held(lo, hi), slots, marks) for lo, hi in blocks]) @ basis
    y = np.eye(len(languages))[language]
    middle, offset = x.mean(0), y.mean(0)
    x = x - middle
    weight = np.linalg.solve(x.T @ x + ridge * np.eye(x.shape[1]), x.T @ (y - offset))
    return LanguageModel(languages, slots, marks, (basis @ weight).astype(np.float32), offset - middle @ weight)


def fit_languages(docs: DataFrame, sample: int = 4000, landmarks: int = 128, ridge: float = 0.1, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from one piece each of at most ``sample`` labelled documents.

    Languages get equal shares of the sample as far as they have documents;
    these and their pieces are chosen by a hash of the id. Rows without id, text,
    letter or language are left out; without any other there is no model (None).
    The sample is the only data that reaches the driver.
    """
    labelled = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    labelled = labelled.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.regexp_like("text", F.lit(r"\p{L}")))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("lang", "doc_id").distinct().withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= sample)
    chosen = chosen.orderBy("n", "lang").limit(sample).select("doc_id", "lang")

    def piece(batches):
        for batch in batches:
            for lo, hi, part in slices(batch.column(2)):
                data, begin, row = _pieces(part)
                first, count = np.searchsorted(row, np.arange(hi - lo)), np.bincount(row, minlength=hi - lo)
                key = batch.column(0).slice(lo, hi - lo).to_numpy(zero_copy_only=False)
                texts = [data[begin[i] : begin[i + 1]].tobytes() for i in first + key % count]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo), pa.array(texts, pa.binary())], names=["key", "lang", "piece"])

    # The sample has a fixed size, so it may go to every executor.
    rows = labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).select(F.xxhash64("doc_id", "text"), "lang", "text")
    rows = rows.mapInArrow(piece, "key long, lang string, piece binary").orderBy("key", "lang").limit(sample).toArrow()
    if not len(rows):
        return None
    languages, language = np.unique(rows.column("lang").to_numpy().astype(str), return_inverse=True)
    return _fit(rows.column("piece").combine_chunks(), language, languages.tolist(), landmarks, ridge)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score``, the mean output for that language (0 to 1).

    Only the text is looked at. A text that is NULL or has no letter is ``und``
    with score 0, and so is every text without a model. Columns of ``docs`` with the
    added names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    marked = docs.withColumn("lang_pred", F.coalesce(F.regexp_like(text_col, F.lit(r"\p{L}")), F.lit(False)))
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            for lo, hi, part in slices(batch.column(at)):
                data, begin, row = _pieces(part)
                mean = np.zeros((hi - lo, len(model.languages) if model else 1))
                for a in range(0, len(row) if model else 0, _PIECES):
                    b = min(a + _PIECES, len(row))
                    held = presence(data[begin[a] : begin[b]], begin[a : b + 1] - begin[a])
                    np.add.at(mean, row[a:b], np.clip(model.outputs(held), 0, 1))
                mean /= np.bincount(row, minlength=hi - lo)[:, None]
                known = batch.column(len(batch.columns) - 1).slice(lo, hi - lo).to_numpy(zero_copy_only=False).astype(bool) & (model is not None)
                names = np.array(model.languages if model else [UNKNOWN], object)[mean.argmax(1)]
                names[~known] = UNKNOWN
                kept = [c.slice(lo, hi - lo) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(np.where(known, mean.max(1), 0.0))], names=[*batch.schema.names[:-1], "lang_pred", "score"])

    return marked.mapInArrow(run, StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
