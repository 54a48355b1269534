"""Reading stored datasets and JSON-lines event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.sources.topic import decode_value


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_event_files(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Scan JSON-lines event files (plain or gzip) into the 18 stored event columns.

    Lines are read as text and parsed with the declared wire schema, never an
    inferred one. Each non-blank line gives one row: a line that is not one JSON
    object gives 18 NULLs and a mistyped field is NULL on its own. Blank lines
    give no row. Files are split across tasks like any text source, and gzip
    files are decompressed transparently.
    """
    if streaming:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines = reader.load(path)
    else:
        lines = spark.read.format("text").load(path)
    non_blank = lines.where(F.regexp_like(F.col("value"), F.lit(r"\S")))
    return decode_value(non_blank, F.col("value"))
