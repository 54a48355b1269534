"""Scalar column functions.

Every function takes and returns a ``Column`` built from native Spark
expressions, so they stay inside whole-stage code generation and never call
Python per row. Times are epoch milliseconds; days are UTC days computed by
integer arithmetic, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnflow.schema import CHURN_PAGE, DAY_MS

# First token after the first "(", skipping blanks and ";" (e.g. "Windows", "Macintosh").
DEVICE_PATTERN = r"^[^(]*\([\s;]*([^\s;(]+)"
# 0001-01-01 and the end of 9999-12-31, UTC.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_calendar(ts: Column | str) -> Column:
    """Epoch milliseconds within the years 1 to 9999; NULL for any other number."""
    c = _col(ts)
    return F.when(c.between(FIRST_MS, LAST_MS), c)


def event_time(ts: Column | str) -> Column:
    """Epoch milliseconds -> timestamp truncated to whole seconds (an instant).
    NULL outside the years 1 to 9999, as in every function of times here."""
    c = _in_calendar(ts)
    seconds = ((c - F.pmod(c, F.lit(1000))).cast("long") / F.lit(1000)).cast("long")
    return F.timestamp_seconds(seconds)


def event_date(ts: Column | str) -> Column:
    """Epoch milliseconds -> UTC calendar date."""
    c = _in_calendar(ts)
    days = ((c - F.pmod(c, F.lit(DAY_MS))).cast("long") / F.lit(DAY_MS)).cast("int")
    return F.date_from_unix_date(days)


def partition_date(ts: Column | str) -> Column:
    """Epoch milliseconds -> 8-digit ``yyyyMMdd`` UTC day key (calendar year)."""
    return F.date_format(event_date(ts), "yyyyMMdd")


def location_region(location: Column | str) -> Column:
    """Text between the first and second comma of a location, trimmed; NULL without a comma."""
    return F.trim(F.get(F.split(_col(location), ",", -1), 1))


def device_family(useragent: Column | str) -> Column:
    """Device or platform token of a user agent; NULL when there is none."""
    return F.nullif(F.regexp_extract(_col(useragent), DEVICE_PATTERN, 1), F.lit(""))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` (epoch ms), truncated toward zero."""
    diff = (_in_calendar(later) - _in_calendar(earlier)).cast("long")
    # "%" keeps the dividend's sign, so this subtracts toward zero and divides exactly.
    whole = (diff - diff % F.lit(DAY_MS)) / F.lit(DAY_MS)
    return whole.cast("int")


def churn_flag(page: Column | str) -> Column:
    """1 when the page confirms a cancellation, else 0 (also for NULL)."""
    return F.when(_col(page) == F.lit(CHURN_PAGE), F.lit(1)).otherwise(F.lit(0))
