"""Finds licence texts in documents by diagonal voting, with built-in functions only.

Every three consecutive words of a text are hashed and joined to the places
where licence texts have them. A match votes for its diagonal: its place in the
document less its place in the licence. An exact copy puts all votes on one
diagonal; inserted or missing words spread them over neighbouring ones, which
are merged. A span counts when enough of the licence's words voted for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 3
#: Short phrases that name a licence; every exact occurrence counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening or naming sentences of common licences; small changes are accepted.
TEXTS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that": "bsd",
    "licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _grams(df: DataFrame, words: str, *keep: str) -> DataFrame:
    """One row per word: its place and the K words from there on; one row for no words."""
    shifted = [F.slice(words, j + 1, F.size(words)).alias(f"w{j}") for j in range(K)]
    return df.select(*keep, F.posexplode_outer(F.arrays_zip(*shifted)).alias("place", "gram")).select(*keep, "place", "gram.*")


def _hash() -> Column:
    return F.xxhash64(*(F.lower(f"w{j}") for j in range(K)))


def _templates(spark: SparkSession) -> DataFrame:
    entries = [(text, label, exact) for kind, exact in ((PHRASES, True), (TEXTS, False)) for text, label in kind.items()]
    rows = F.explode(F.array(*(F.struct(F.lit(i).alias("template"), F.lit(t).alias("t"), F.lit(label).alias("label"), F.lit(e).alias("exact")) for i, (t, label, e) in enumerate(entries))))
    table = spark.range(1).select(rows.alias("r")).select("r.*").withColumn("words", F.split("t", " "))
    grams = _grams(table.withColumn("size", F.size("words")), "words", "template", "label", "exact", "size", "words").where(F.col("place") <= F.col("size") - K)
    return grams.select("template", "label", "exact", "size", F.col("place").alias("at"), _hash().alias("hash"), F.array(*(f"w{j}" for j in range(K))).alias("own"))


def find_licenses(docs: DataFrame, share: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named or quoted in each text, one row per input row.

    Returns doc_id, n_words, n_base (exact places of all phrases), first_word
    and last_word (the first and last word at which such a place begins, from
    0; NULL without one), base_labels and labels (sorted, comma-joined; labels
    add licence texts of which ``share`` or more is found), score (the largest
    share found, 1 for a phrase) and spans (label, first_word, words, share).
    Words are letters, digits and non-ASCII characters; A-Z counts as a-z. NULL
    and empty texts have no words and empty labels. Other columns are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(f"({_WORD})"), F.lit(1)).alias("words"))
    grams = _grams(texts.withColumn("n_words", F.size("words").cast("long")), "words", "row", "doc_id", "n_words")
    # The list of licences is fixed, so it may go to every executor.
    votes = grams.withColumn("hash", _hash()).join(F.broadcast(_templates(docs.sparkSession)), "hash", "left")
    same = F.array(*(F.translate(f"w{j}", _UPPER, _LOWER) for j in range(K))) == F.col("own")
    votes = votes.where("template is not null or coalesce(place, 0) = 0").withColumn("template", F.when(same, F.col("template")))
    votes = votes.select("row", "doc_id", "n_words", "template", "label", "exact", "size", "place", (F.col("place") - F.col("at")).alias("diagonal")).repartition("row")

    document = ["row", "doc_id", "n_words"]
    licence = ["template", "label", "exact", "size"]
    lines = votes.groupBy(*document, *licence, "diagonal").agg(F.count("template").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"))
    order = Window.partitionBy("row", "template").orderBy("first", "diagonal")
    shift = F.abs(F.col("diagonal") - F.lag("diagonal").over(order))
    # Diagonals a whole text apart are two copies in a row.
    apart = F.col("exact") | (shift > 3) | (shift >= F.col("size")) | (F.col("first") - F.lag("last").over(order) > K + 3)
    lines = lines.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
    spans = lines.groupBy(*document, *licence, "span").agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    found = F.least(F.lit(1.0), F.col("votes") / (F.col("size") - K + 1))
    spans = spans.withColumn("share", F.when(F.col("exact"), F.when(found >= 1, 1.0)).when(F.col("last") - F.col("first") + K <= 1.5 * F.col("size"), found))
    spans = spans.withColumn("base", F.col("exact") & (F.col("share") == 1)).withColumn("good", F.col("share") >= share)
    labels = lambda kept: F.array_join(F.array_sort(F.collect_set(F.when(kept, F.col("label")))), ",")
    result = spans.groupBy(*document).agg(
        F.count(F.when(F.col("base"), 1)).alias("n_base"),
        F.min(F.when(F.col("base"), F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("first"))).cast("long").alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("good")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.collect_list(F.when(F.col("good"), F.struct("label", F.col("first").alias("first_word"), (F.col("last") - F.col("first") + K).alias("words"), "share"))).alias("spans"),
    )
    return result.drop("row")
