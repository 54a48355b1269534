"""The language model on made-up texts, half of them held out."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnflow.llm import languages
from churnflow.llm.languages import fit_languages, identify_languages

#: Made-up languages: syllables that words are put together from.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ter"], "bb": ["ko", "la", "me", "tir"], "çç": ["çu", "ñel", "ôm", "ka"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        lang = rng.choice(["aa", "aa", "aa", "aa", "bb", "çç"])
        rows.append((i, text(rng, lang, rng.randint(4, 300)), lang, "x", 1))
    rows += [(1000, text(rng, "bb", 60000), "bb", "x", 1), (1002, None, "aa", "x", 1), (1004, "", None, "x", 1), (1006, "12 - 3!", "bb", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, score int").repartition(3).cache()


def test_held_out_accuracy_and_odd_rows(docs):
    model = fit_languages(docs.where("doc_id % 2 = 1"), sample=300, landmarks=20)
    assert model.languages == ["aa", "bb", "çç"]
    found = identify_languages(docs, model)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"] and found.count() == docs.count()
    held = found.where("doc_id % 2 = 0 and doc_id <= 1000").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert held[0] > 0.98 and held[1] >= 0 and held[2] <= 1
    odd = {r.doc_id: (r.lang_pred, r.score) for r in found.where("doc_id >= 1000").collect()}
    assert odd[1000][0] == "bb" and {odd[i] for i in (1002, 1004, 1006)} == {("und", 0.0)}


def test_only_the_text_counts(docs):
    model = fit_languages(docs, sample=100, landmarks=10)
    blank = docs.select((F.col("doc_id") + 5).alias("doc_id"), "text", F.lit("zz").alias("lang"))
    rows = lambda found: {(r.text, r.lang_pred, r.score) for r in found.collect()}
    assert rows(identify_languages(blank, model)) == rows(identify_languages(docs, model))


def test_nothing_to_learn_from(docs):
    assert fit_languages(docs.limit(0)) is None
    assert fit_languages(docs.where("doc_id in (1002, 1004, 1006)")) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    one = fit_languages(docs.where("doc_id = 1"))
    assert identify_languages(docs.where("doc_id = 1"), one).first()["lang_pred"] == one.languages[0]
    assert identify_languages(docs.limit(0), one).count() == 0


def test_kernel_counts_shared_sequences():
    data, begin, _ = languages._pieces(pa.array(["abab", "ABc", "xyz"]))
    held = languages.presence(data, begin)
    slots = np.flatnonzero(held.any(0))
    length = np.searchsorted(languages._STARTS, slots, side="right") - 1
    found = languages.kernel(held, slots, held[:, slots] * languages._weights(held)[:, length])
    shared = (2 / 6**0.5 + 1 / 2 + 0) / 3  # a, b of 2 and 3; ab of 2 and 2; no three bytes
    assert np.allclose(found, [[1, shared, 0], [shared, 1, 0], [0, 0, 1]], atol=1e-6)
