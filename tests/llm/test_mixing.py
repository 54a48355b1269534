"""Budgets worked out by hand, and the selection's word counts on made-up documents."""

from pyspark.sql import functions as F

from churnflow.llm.mixing import mix_sources, share_budget, word_count


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "x", 100), ("b", "z", 5)], "d string, s string, supply long")
    got = {(r.d, r.s): round(r.budget, 6) for r in share_budget(leaves, ["d", "s"], 120, 1, {("a",): 3.0, ("b",): 1.0}).collect()}
    # a gets 90: x is full at 10, y takes the other 80. b gets 30: z is full at 5.
    assert got == {("a", "x"): 10, ("a", "y"): 80, ("b", "x"): 25, ("b", "z"): 5}
    got = {(r.d, r.s): round(r.budget, 6) for r in share_budget(leaves, ["d", "s"], 190, 1, {("a",): 9.0}).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 75, ("b", "z"): 5}  # a is full at 110
    got = {(r.d, r.s): round(r.budget, 6) for r in share_budget(leaves, ["d", "s"], 50, 1, {("a",): 0.0, ("b", "x"): 4.0}).collect()}
    assert got == {("b", "x"): 45, ("b", "z"): 5}


def test_leaves_take_their_budget_over_epochs(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), "hot" if i % 3 else "rare" if i % 2 else None, 1) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, "hot", 1), (9999, "", "hot", 1)], "doc_id long, text string, source string, words int")
    mixed = mix_sources(docs, {"source": "source"}, {("hot",): 1.0, ("rare",): 2.0, ("unknown",): 1.0}, total=8000, epochs=3)
    again = {r.mix_source: r for r in mixed.groupBy("mix_source").agg(F.sum("mix_words").alias("w"), F.max("mix_epoch").alias("e")).collect()}
    assert {k: -7 < r.w - want <= 0 for (k, r), want in zip(sorted(again.items()), (2000, 4000, 2000))} == dict.fromkeys(("hot", "rare", "unknown"), True)
    assert again["rare"].e == 2 and again["hot"].e == 0
    assert mixed.columns[:4] == docs.columns
    whole = mix_sources(docs, {"source": "source"}, {}, epochs=1)
    assert whole.count() == 3000
    assert mix_sources(docs.limit(0), {"source": "source"}, {}).count() == 0


def test_word_count(spark):
    texts = spark.createDataFrame([("a b\nc",), ("",), (None,), ("a",)], "t string")
    assert [r[0] for r in texts.select(word_count(F.col("t"))).collect()] == [3, 0, 0, 1]
