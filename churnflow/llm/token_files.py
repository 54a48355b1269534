"""Token ids of documents in flat binary files that readers can map into memory.

A folder holds, for each part, ``NAME.ids`` (all token ids one after another,
little-endian unsigned 16-bit integers where the vocabulary allows it, else
32-bit) and ``NAME.docs`` (little-endian 64-bit integers: all document ids, then
where each document begins within the part, and the part's length). The table
``manifest`` names the parts in order, each with the number of documents and
ids before it, so any document is found without reading others. Ids of 2^63 - 1
less than zero stand for NULL.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.llm.words import slices

_NO_ID = -(1 << 63)
#: A single blank between two other characters: no token reaches across its left side.
_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Texts without these are cut at every blank.
_WIDE_GAP = r"^ | $| [\s\p{Z}\x0b\x1c-\x1f\x85]|[\s\p{Z}\x0b\x1c-\x1f\x85] "
#: Pieces remembered between slices of text; beyond that, those that came only once are forgotten.
_KEPT_PIECES = 200_000
#: Byte-level vocabularies write these bytes as the characters of the same number, and all others as those from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
_WRITTEN = dict(zip(_HIDDEN, range(256, 512)))


class _Encoder:
    """Encodes texts piece by piece, each different piece of a slice of text once.

    A piece has one blank before it unless it begins its text. Its key is the
    piece without that blank, or, at the beginning of a text, with a blank added.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids
        parts = json.loads(tokenizer_json)
        before = parts.get("pre_tokenizer") or {}
        # A blank and letters then make one unit of the model, which needs no further preparation.
        self.takes_words = (
            parts["model"].get("type") == "BPE"
            and not parts.get("normalizer")
            and (before.get("type"), before.get("add_prefix_space"), before.get("use_regex", True)) == ("ByteLevel", False, True)
            and not any(token["content"].strip().isalpha() for token in parts.get("added_tokens", []))
        )
        self.marks = {mark: self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in ",."}
        self.place: dict[str, int] = {}
        self.values, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.again = np.zeros(0, bool)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words that have only letters, with a blank before each."""
        blank, model = chr(_WRITTEN[32]), self.tokenizer.model
        written = [word if word.isascii() else word.encode().decode("latin-1").translate(_WRITTEN) for word in words]
        return [[token.id for token in model.tokenize(blank + word)] for word in written]

    def _encode_lines(self, pieces: list[str]) -> list[list[int]]:
        """Ids of pieces without white space inside, encoded as lines of one text,
        which is faster than one by one; if line ends merge with pieces, one by one."""
        text = "".join(piece + "\n" for piece in pieces)
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        ends = [i for i, token in enumerate(ids) if token == self.line_end[0]] if len(self.line_end) == 1 else []
        if len(ends) != len(pieces):
            return self._encode_each(pieces)
        return [ids[a + 1 : b] for a, b in zip([-1, *ends], ends)]

    def _encode_each(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _learn(self, keys: list[str]) -> None:
        """Encode new pieces, each by the quickest way that fits it, and remember them."""
        groups = []
        if self.takes_words:
            words = [key for key in keys if key.isalpha()]
            ended = [key for key in keys if key[-1:] in self.marks and key[:-1].isalpha()]
            stems = list({key[:-1] for key in ended}.difference(words))
            ids = self._encode_words(words + stems)
            known = dict(zip(words + stems, ids))
            groups = [(words, ids[: len(words)]), (ended, [known[key[:-1]] + self.marks[key[-1]] for key in ended])]
            keys = list(set(keys).difference(words, ended))
        # Only pieces without white space can stand as lines.
        lines = [key for key in keys if key.isprintable() and key.rfind(" ") <= 0 and key != " "]
        each = list(set(keys).difference(lines))
        for group, encode in ((lines, self._encode_lines), (each, self._encode_each)):
            for lo in range(0, len(group), 20_000):
                some = group[lo : lo + 20_000]
                groups.append((some, encode([key[1:] if key[:1] == " " else " " + key for key in some])))
        ids = list(chain.from_iterable(ids for _, ids in groups))
        self.place.update(zip(chain.from_iterable(group for group, _ in groups), count(len(self.place))))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))])
        self.values = np.concatenate([self.values, np.fromiter(chain.from_iterable(ids), np.uint32)])
        self.again = np.concatenate([self.again, np.zeros(len(ids), bool)])

    def _ids_of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces at these places, one after another, and where each piece begins (one more than pieces)."""
        lengths = self.ends[at + 1] - self.ends[at]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self.values[np.repeat(self.ends[at] - total[:-1], lengths) + np.arange(total[-1])], total

    def _forget(self) -> None:
        """Keep the pieces that came again in a later slice, or none if even those are many.

        Most different pieces of a large corpus come only once, and they would fill the memory.
        """
        kept = np.flatnonzero(self.again)
        if len(kept) > _KEPT_PIECES // 2:
            kept = kept[:0]
        pieces = list(self.place)  # in the order of their places
        self.values, self.ends = self._ids_of(kept)
        self.place = {pieces[old]: new for new, old in enumerate(kept.tolist())}
        self.again = np.zeros(len(kept), bool)

    def _places(self, keys: list[str]) -> np.ndarray:
        places = list(map(self.place.get, keys))
        self.again[[place for place in places if place is not None]] = True
        if None in places:
            self._learn(list(dict.fromkeys(key for key, place in zip(keys, places) if place is None)))
            places = list(map(self.place.get, keys))
        return np.array(places, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        if len(self.place) > _KEPT_PIECES:
            self._forget()
        pieces = pc.split_pattern(texts, " ")
        wide = np.flatnonzero(pc.match_substring_regex(texts, _WIDE_GAP))
        if len(wide):
            cut = pa.array([_CUT.split(text) for text in texts.take(pa.array(wide)).to_pylist()], pieces.type)
            row = np.arange(len(texts))
            row[wide] = len(texts) + np.arange(len(wide))
            pieces = pa.concat_arrays([pieces, cut]).take(pa.array(row))
        last = np.cumsum(pc.list_value_length(pieces), dtype=np.int64)
        first = np.concatenate([[0], last[:-1]])
        pieces = pieces.flatten()
        begins = self._places([" " + piece for piece in pieces.take(pa.array(first)).to_pylist()])
        different = pieces.dictionary_encode()
        at = self._places(different.dictionary.to_numpy(zero_copy_only=False).tolist())[different.indices]
        at[first] = begins
        ids, total = self._ids_of(at)
        return ids, total[last] - total[first]


_ENCODERS: dict[int, _Encoder] = {}


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, end it with ``end_id``, and write all in ascending order of id.

    NULL ids come first. A NULL or empty text gives its end id alone. Repeated
    rows are written each time; equal ids are ordered by a hash of their text.
    ``folder`` must be new and reachable by all executors. A task that runs
    again writes new files, and the manifest names only those of finished tasks.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    width = "<u2" if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(tokenizer_json)
    key = zlib.crc32(tokenizer_json.encode())
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def write(batches):
        if key not in _ENCODERS:
            _ENCODERS[key] = _Encoder(shared.value)
        encoder = _ENCODERS[key]
        store, root = _store(folder)
        store.create_dir(f"{root}/parts", recursive=True)
        part = TaskContext.get().partitionId()
        name = f"parts/{part:07d}-{uuid.uuid4().hex}"
        ids, ends, total = [], [np.zeros(1, np.int64)], 0
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                for lo, hi, texts in slices(batch.column(1)):
                    found, counts = encoder.encode(texts)
                    last = np.cumsum(counts)
                    out.write(np.insert(found, last, end_id).astype(width).tobytes())
                    ends.append(total + last + np.arange(1, len(last) + 1))
                    total = int(ends[-1][-1])
                    ids.append(batch.column(0).slice(lo, hi - lo).fill_null(_NO_ID).to_numpy())
        with store.open_output_stream(f"{root}/{name}.docs") as out:
            out.write(np.concatenate([*ids, *ends]).astype("<i8").tobytes())
        count = sum(map(len, ids))
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "width": [width], "docs": [count], "ids": [total]})

    parts = rows.select("doc_id", "text").mapInArrow(write, "part long, name string, width string, docs long, ids long")
    parts.write.parquet(f"{folder}/written")
    # One row per part: the bases of all parts are prefix sums over this short list.
    written = sorted(spark.read.parquet(f"{folder}/written").where("docs > 0").collect())
    before, manifest = (0, 0), []
    for row in written:
        manifest.append((*row, *before))
        before = (before[0] + row.docs, before[1] + row.ids)
    spark.createDataFrame(manifest, "part long, name string, width string, docs long, ids long, first_doc long, first_id long").write.parquet(f"{folder}/manifest")


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(store, fs.LocalFileSystem) else store), root


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What the files hold: (doc_id, start, n_tokens, ids_crc32), one row per document.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the document's ids as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read(batches):
        store, root = _store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['name']}.docs") as file:
                    index = np.frombuffer(file.read_buffer(), "<i8")
                doc, ends = index[: row["docs"]], index[row["docs"] :]
                with store.open_input_file(f"{root}/{row['name']}.ids") as file:
                    size = np.dtype(row["width"]).itemsize
                    for lo in range(0, len(doc), 1000):
                        cut = ends[lo : lo + 1001]
                        file.seek(int(cut[0]) * size)
                        ids = np.frombuffer(file.read_buffer(int(cut[-1] - cut[0]) * size), row["width"]).astype("<u4")
                        sums = [zlib.crc32(ids[a:b]) for a, b in zip(cut[:-1] - cut[0], cut[1:] - cut[0])]
                        own = doc[lo : lo + 1000]
                        yield pa.RecordBatch.from_arrays([pa.array(own, mask=own == _NO_ID), pa.array(cut[:-1] + row["first_id"]), pa.array(np.diff(cut)), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = manifest.repartition(spark.sparkContext.defaultParallelism * 4, "name")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
