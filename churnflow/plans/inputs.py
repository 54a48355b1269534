"""Loading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators.events import clean_events
from churnflow.schema import TABLE_SCHEMA, check_feature_pages
from churnflow.sources.files import read_dataset
from churnflow.sources.table import save_table
from churnflow.sources.workspace import new_folder, unique_name


def table_path(data_dir: str, name: str) -> str:
    """Path of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event table (``listen_log``), its file listing refreshed first."""
    path = table_path(data_dir, "listen_log")
    spark.catalog.refreshByPath(path)
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events of a known user and session."""
    return clean_events(stored_events(spark, data_dir))


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the event topic."""
    return read_dataset(spark, data_dir, "topic_records")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored churn scores of users by several models."""
    return read_dataset(spark, data_dir, "churn_predictions")


def feature_pages(spark: SparkSession, data_dir: str) -> list[str]:
    """Pages of kind ``feature`` in the page list, ordered by name.

    The page list is a fixed dimension table of a few dozen rows; its names
    become feature columns, so they are read into the Spark driver.
    """
    kinds = read_dataset(spark, data_dir, "page_kinds")
    rows = kinds.where(F.col("kind") == F.lit("feature")).select("page").distinct().collect()
    return check_feature_pages(sorted(r["page"] for r in rows))


def stored_result(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared workspace and scan it back,
    so that jobs reading it several times compute it once."""
    return save_table(df, unique_name(name), new_folder(df.sparkSession, name))
