"""Comparing the stored event table with the topic, as two multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.schema import EVENT_COLUMNS, PARTITION_COLUMN


def audit_events(topic: DataFrame, table: DataFrame) -> DataFrame:
    """Per day, how many rows of the topic the table lacks, and how many it has too often.

    Both inputs hold the 18 event columns and ``part_date``. Rows are the same if
    all event columns are equal, NULL equal to NULL. For each different row, the
    times that one side has it more often than the other count as ``missing`` or
    ``surplus``, so ``table_rows = topic_rows - missing + surplus``.

    Nothing is joined: each row becomes a 128-bit fingerprint with a count for its
    side, and the counts are added up before anything is shuffled. So a row that is
    repeated a million times reaches the next task as a few numbers.
    """
    # A NULL doesn't change a hash, so the fingerprint also covers which columns are NULL.
    cells = [*map(F.col, EVENT_COLUMNS), *[F.isnull(c) for c in EVENT_COLUMNS]]
    mark = [F.xxhash64(*cells).alias("_a"), F.xxhash64(F.lit("second"), *cells).alias("_b")]
    side = lambda df, topic, table: df.select(PARTITION_COLUMN, *mark, F.lit(topic).alias("_topic"), F.lit(table).alias("_table"))
    rows = side(topic, 1, 0).union(side(table, 0, 1))
    rows = rows.groupBy(PARTITION_COLUMN, "_a", "_b").agg(F.sum("_topic").alias("_topic"), F.sum("_table").alias("_table"))
    more = F.col("_topic") - F.col("_table")
    return rows.groupBy(PARTITION_COLUMN).agg(
        F.sum("_topic").alias("topic_rows"),
        F.sum("_table").alias("table_rows"),
        F.sum(F.greatest(more, F.lit(0))).alias("missing"),
        F.sum(F.greatest(-more, F.lit(0))).alias("surplus"),
    )
