"""Scalar column functions on edge cases."""

import datetime as dt

from helpers import events
from pyspark.sql import functions as F

from churnflow import functions as fn


def _one(spark, col, value, dtype):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(col(F.col("x")).alias("y")).first()["y"]


def test_partition_date_uses_calendar_year(spark):
    assert _one(spark, fn.partition_date, 1546128000000, "bigint") == "20181230"
    assert _one(spark, fn.partition_date, None, "bigint") is None


def test_event_time_truncates_to_seconds(spark):
    got = _one(spark, fn.event_time, 1543621857999, "bigint")
    assert got == dt.datetime(2018, 11, 30, 23, 50, 57)
    assert _one(spark, fn.event_date, 1543621857999, "bigint") == dt.date(2018, 11, 30)


def test_location_region(spark):
    assert _one(spark, fn.location_region, "A-B, NY-NJ", "string") == "NY-NJ"
    assert _one(spark, fn.location_region, "x", "string") is None
    assert _one(spark, fn.location_region, "A,  B C ,D", "string") == "B C"


def test_device_family(spark):
    cases = {
        "M/5 (Windows NT 6.1; W)": "Windows",
        "M/5 (Macintosh; I)": "Macintosh",
        "M (compatible; MSIE)": "compatible",
        "M (X11)": "X11)",
        "curl/8": None,
        "M (": None,
        None: None,
    }
    for ua, want in cases.items():
        assert _one(spark, fn.device_family, ua, "string") == want, ua


def test_days_between_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(0, 12 * 3600 * 1000), (86_400_000 * 3 + 5, 0), (0, 86_400_000 * 2 + 1)], "a bigint, b bigint"
    )
    got = [r[0] for r in df.select(fn.days_between("a", "b")).collect()]
    assert got == [0, 3, -2]


def test_churn_flag(spark):
    rows = [{"page": p} for p in ["Cancellation Confirmation", "Cancel", "cancellation confirmation", None]]
    got = [r[0] for r in events(spark, rows).select(fn.churn_flag("page")).collect()]
    assert got == [1, 0, 0, 0]


def test_times_outside_the_calendar_are_null(spark):
    from churnflow.functions.expressions import days_between, event_date, event_time, partition_date

    df = spark.createDataFrame([(1760000000000000000,), (-(2**63),), (2**63 - 1,)], "ts long")
    for r in df.select(event_time("ts"), event_date("ts"), partition_date("ts"), days_between("ts", F.lit(0))).collect():
        assert list(r) == [None] * 4
