"""Jobs over a data folder: each reads whole stored tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.llm.clusters import cluster_vectors
from churnflow.llm.jaccard import similar_groups
from churnflow.llm.languages import fit_languages, identify_languages
from churnflow.llm.leaks import find_leaks
from churnflow.llm.licenses import find_licenses
from churnflow.llm.mixing import mix_sources
from churnflow.llm.nearest import nearest_vectors
from churnflow.llm.passages import repeated_passages
from churnflow.llm.quality import fit_quality, rate_quality
from churnflow.llm.ranking import rank_documents
from churnflow.llm.token_files import read_token_files, write_token_files
from churnflow.llm.url_rules import judge_urls
from churnflow.sources.workspace import new_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id among the near copies it is linked to."""
    return similar_groups(table(spark, data_dir, "documents"), k=5, percent=80)


def graded(labels: DataFrame) -> DataFrame:
    """Reviewers' labels as one grade: 0 toxic, 1 poor, 2 good. Rows without a label have none."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def rated_documents(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Documents with their expected grade and the probability of the highest one."""
    stored = table(spark, data_dir, "documents")
    return rate_quality(stored if docs is None else docs, fit_quality(stored, graded(table(spark, data_dir, "labels"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, probability of being good, and whether it is kept."""
    rated = rated_documents(spark, data_dir)
    return rated.select("doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= KEPT_FROM).alias("kept"))


#: Good documents have a probability near 1; doubtful ones are kept.
KEPT_FROM = 0.3


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold half or more of a benchmark item, with the matching tiles."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


#: Curated sources get three fifths of the words, and English half of each domain's.
LEVELS = {"domain": "if(source = 'src0', 'crawl', 'curated')", "lang": "lang", "source": "source"}
WEIGHTS = {("crawl",): 2.0, ("curated",): 3.0, ("crawl", "en"): 3.0, ("curated", "en"): 3.0}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the target mix takes, in which epoch, and their leaf of the source tree."""
    return mix_sources(table(spark, data_dir, "documents"), LEVELS, WEIGHTS, epochs=2).drop("text")


def tokenized(docs: DataFrame) -> DataFrame:
    """Write documents as token files in the shared folder and return what the files hold."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer, folder)
    return read_token_files(docs.sparkSession, folder)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files."""
    return tokenized(table(spark, data_dir, "documents"))


#: Hosts with their subdomains, beginnings of paths, and what becomes of such pages.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, data_dir, "pages"), rules, default="allow")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return find_licenses(table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has as well."""
    return repeated_passages(table(spark, data_dir, "documents"), words=50)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones; the rest is held out for tests."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by their words."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=20)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster among 40, with the spread of its cluster and of all."""
    return cluster_vectors(table(spark, data_dir, "embeddings"), clusters=40, rounds=5)
