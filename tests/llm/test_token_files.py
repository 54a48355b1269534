"""Token files read back against encoding each whole text at once."""

import os
import random
import struct
import zlib

import pyarrow as pa
import pytest

from churnflow.llm import token_files
from churnflow.llm.token_files import read_token_files, write_token_files
from churnflow.sources.workspace import new_folder


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_round_trip_equals_encoding_whole_texts(spark, tokenizer_json):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    odd = ["  ", " a", "a ", "it's", " ", "　x", "\t\n", "\x1c", "\x85", "don 't", "<|endoftext|>", "12 3", "é", "漢字", "!? ", "\r\n", "word", " ", " ", " ", "​"]
    rows = [(i * 37 % 1009, "".join(rng.choice(odd) for _ in range(rng.randint(0, 40)))) for i in range(400)]
    rows += [(None, "lost id"), (5000, None), (5001, "long " * 50_000)]
    folder = new_folder(spark, "token-test")
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, tie int").repartition(5)
    write_token_files(docs, tokenizer_json, folder)
    found = sorted(map(tuple, read_token_files(spark, folder).collect()), key=lambda r: r[1])
    tokenizer, want, start = Tokenizer.from_str(tokenizer_json), [], 0
    for doc, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert found == want


def test_no_documents(spark, tokenizer_json):
    folder = new_folder(spark, "token-test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json, folder)
    assert read_token_files(spark, folder).count() == 0


def test_encoder_forgets_only_pieces_that_came_once(tokenizer_json, monkeypatch):
    """The words are made up for the test."""
    encoder = token_files._Encoder(tokenizer_json)
    monkeypatch.setattr(token_files, "_KEPT_PIECES", 100)
    for i in range(20):
        text = "begin often " + " ".join(f"once{i}x{j}" for j in range(60)) + " often"
        ids, counts = encoder.encode(pa.array([text, ""]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids and counts.tolist() == [len(ids), 0]
        assert len(encoder.place) <= 100 + 70
        assert i == 0 or "often" in encoder.place
    encoder._forget()
    assert "often" in encoder.place and "once19x3" not in encoder.place
