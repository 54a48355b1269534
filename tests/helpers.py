"""Building small event tables for tests."""

from churnflow.schema import EVENT_COLUMNS, EVENT_SCHEMA, TABLE_SCHEMA


def events(spark, rows, with_partition=False):
    """Rows given as dicts of stored column -> value; other columns are NULL."""
    cols = EVENT_COLUMNS + (["part_date"] if with_partition else [])
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, TABLE_SCHEMA if with_partition else EVENT_SCHEMA)
