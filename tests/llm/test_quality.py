"""The ordinal model on made-up graded texts, half of them held out."""

import random

from pyspark.sql import functions as F

from churnflow.llm.quality import fit_quality, rate_quality


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ter", "san"]) for _ in range(rng.randint(1, 3)))
    rows = []
    for i in range(1200):  # made-up texts: rude words are worst, symbol noise is poor
        words, grade = [word() for _ in range(rng.randint(5, 200))], rng.choice([0, 1, 2, 2])
        if grade == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["grumblefink", "nastyword"]))
        elif grade == 1:
            words = [w + "##" for w in words]
        rows.append((i, " ".join(words), grade, 0.5))
    rows += [(2000, None, None, 0.5), (2001, "", 2, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int, expected_grade double")
    model = fit_quality(docs, docs.where("doc_id % 2 = 0 or grade is null").unionByName(docs.limit(5)))
    rated = rate_quality(docs, model)
    assert rated.columns == ["doc_id", "text", "grade", "expected_grade", "top_probability"] and rated.count() == len(rows)
    held = rated.where("doc_id % 2 = 1").select(F.avg(((F.col("top_probability") >= 0.5) == (F.col("grade") == 2)).cast("int")), F.corr("expected_grade", "grade")).first()
    assert held[0] > 0.97 and held[1] > 0.8
    assert rated.where("doc_id >= 2000 and top_probability >= 0.5").count() == 2


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", 1)], "doc_id long, text string, grade int")
    model = fit_quality(docs, docs.limit(0))
    assert rate_quality(docs, model).first()["top_probability"] > 0.9
    assert rate_quality(docs.limit(0), model).count() == 0


def test_length_alone_does_not_lower_a_grade(spark):
    rng = random.Random(8)
    common = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(4000)]
    text = lambda n: [rng.choice(common) for _ in range(n)]
    rows = []
    for i in range(1500):  # made-up texts: one rude word makes a text toxic
        grade = rng.choice([0, 2, 2])
        rows.append((i, " ".join(text(rng.randint(20, 200)) + ["nastyword"] * (grade == 0)), grade))
    model = fit_quality(*[spark.createDataFrame(rows, "doc_id long, text string, grade int")] * 2)
    clean = [text(n) for n in (100, 5000, 50000, 200000)]
    toxic = [[*t[: len(t) // 2], "nastyword", *t[len(t) // 2 :]] for t in clean]
    held = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(clean + toxic)], "doc_id long, text string")
    kept = {r.doc_id for r in rate_quality(held, model).where("top_probability >= 0.3").collect()}
    assert kept == {0, 1, 2, 3}
