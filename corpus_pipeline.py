"""Turns raw documents into token files.

Each stage works on all documents that the stage before it kept. Its result is
stored as Parquet in the session's shared folder before the next stage begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.llm import jobs
from churnflow.llm.jaccard import similar_groups
from churnflow.llm.leaks import find_leaks
from churnflow.llm.mixing import mix_sources
from churnflow.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model holds for toxic or poor."""
    rated = jobs.rated_documents(spark, sf_dir, docs)
    return rated.where(F.col("top_probability") >= jobs.KEPT_FROM).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies. Rows are told apart by
    numbers of their own, since ids may be missing or repeated."""
    rows = stored(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered-rows")
    groups = similar_groups(rows, id_col="row_number")
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_number"))
    return rows.join(stored(others, "near-copies"), "row_number", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold half or more of a benchmark item."""
    leaks = find_leaks(docs, jobs.table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(stored(leaks, "leaks"), F.col("doc_id").eqNullSafe(F.col("leak")), "left_anti")


def target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents so that domains, languages and sources near their weights, each at most once,
    up to nine tenths of all words."""
    return mix_sources(docs, jobs.LEVELS, jobs.WEIGHTS, share=0.9).select(*docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and returns each document's place, length and checksum."""
    return jobs.tokenized(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", target_mix),
    ("token-ID output", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, in order, from the stored documents to the index of the token files."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
