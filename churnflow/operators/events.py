"""Event-grain operators: cleaning, lookups, per-user state attached to events.

Per-user values (last event, last level, churn label) are computed with a
grouped aggregation, which combines map-side, and joined back on ``userid``.
This replaces a window partitioned by user, which would pull every event of a
heavy user (a shared account can hold a large share of the log) into one task.
The join is a plain equi-join: adaptive execution turns it into a broadcast
when the per-user side turns out small at run time, and otherwise splits the
partition of a heavy user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.functions import churn_flag, days_between, event_date, event_time
from churnflow.schema import CHURN_PAGE, EVENT_COLUMNS, PARTITION_COLUMN
from churnflow.sources.workspace import stored


def is_clean() -> Column:
    """Events that belong to a known user and session."""
    return (
        F.col("userid").isNotNull()
        & (F.col("userid") != F.lit(""))
        & F.col("sessionid").isNotNull()
    )


def clean_events(df: DataFrame) -> DataFrame:
    """Keep events with a non-NULL, non-empty ``userid`` and a non-NULL
    ``sessionid``; drop the partition column. The filter reaches the Parquet scan."""
    out = df.where(is_clean())
    if PARTITION_COLUMN in out.columns:
        out = out.drop(PARTITION_COLUMN)
    return out


def find_events(ev: DataFrame, userid: str | None = None, page: str | None = None) -> DataFrame:
    """Equality lookups: one user's history and/or all events of one page."""
    out = ev
    if userid is not None:
        out = out.where(F.col("userid") == F.lit(userid))
    if page is not None:
        out = out.where(F.col("page") == F.lit(page))
    return out


def dedup_events(df: DataFrame) -> DataFrame:
    """Remove redelivered events: rows identical in every column (NULLs equal)."""
    return df.dropDuplicates()


def last_level_expr() -> Column:
    """Level of the latest event, by ts, then iteminsession, then level (NULLs lowest)."""
    return F.max_by(F.col("level"), F.struct("ts", "iteminsession", "level"))


def user_state(ev: DataFrame) -> DataFrame:
    """One row per user: last event time, last level, greatest registration,
    churn label and number of events."""
    return ev.groupBy("userid").agg(
        F.max("ts").alias("last_event"),
        last_level_expr().alias("last_level"),
        F.max("registration").alias("_registration"),
        F.max(churn_flag("page")).alias("churn_user"),
        F.count(F.lit(1)).alias("user_events"),
    )


def user_activity(ev: DataFrame) -> DataFrame:
    """One row per user: number of events and latest ``ts``."""
    return ev.groupBy("userid").agg(
        F.count(F.lit(1)).alias("user_events"), F.max("ts").alias("last_event")
    )


def last_event(ev: DataFrame) -> DataFrame:
    """Latest ``ts`` of each user."""
    return ev.groupBy("userid").agg(F.max("ts").alias("last_event"))


def last_level(ev: DataFrame) -> DataFrame:
    """Subscription level at each user's latest event, ties broken deterministically."""
    return ev.groupBy("userid").agg(last_level_expr().alias("last_level"))


def user_churn(ev: DataFrame) -> DataFrame:
    """1 for users with any cancellation confirmation, else 0."""
    return ev.groupBy("userid").agg(F.max(churn_flag("page")).alias("churn_user"))


def attach_user_features(ev: DataFrame, per_user: DataFrame) -> DataFrame:
    """Left equi-join of a one-row-per-user table onto events; keeps every event.

    The per-user table is stored first. Spark splits the events of a heavy user
    over several tasks only if both sides of the join come straight from a
    shuffle, not from an aggregation.
    """
    return ev.join(stored(per_user, "per-user"), on="userid", how="left")


def label_churn(ev: DataFrame) -> DataFrame:
    """``churn_user`` = 1 on all events of a user who ever confirmed a cancellation."""
    return attach_user_features(ev, user_churn(ev))


def churned_so_far(ev: DataFrame) -> DataFrame:
    """Running churn flag: 1 from the user's first cancellation confirmation onward,
    rows with an equal ``ts`` being peers. A NULL ``ts`` row gets 1 only when the
    user has a cancellation with NULL ``ts``."""
    is_cancel = F.col("page") == F.lit(CHURN_PAGE)
    first = ev.groupBy("userid").agg(
        F.min(F.when(is_cancel, F.col("ts"))).alias("_first_cancel"),
        F.max(is_cancel & F.col("ts").isNull()).alias("_null_cancel"),
    )
    flag = (
        F.when(F.col("ts").isNull(), F.coalesce(F.col("_null_cancel"), F.lit(False)))
        .otherwise(F.coalesce(F.col("ts") >= F.col("_first_cancel"), F.lit(False)))
        .cast("int")
    )
    return (
        attach_user_features(ev, first)
        .withColumn("churned", flag)
        .drop("_first_cancel", "_null_cancel")
    )


def enrich_events(ev: DataFrame) -> DataFrame:
    """Add ``event_ts``, ``date``, ``last_event``, ``last_level``, ``registered_days``
    and ``churn_user`` to each cleaned event; ``location`` and ``part_date`` are dropped."""
    state = user_state(ev).select(
        "userid",
        "last_event",
        "last_level",
        days_between(F.col("last_event"), F.col("_registration")).alias("registered_days"),
        F.col("churn_user").cast("int").alias("churn_user"),
    )
    base = ev.drop("location", PARTITION_COLUMN).select(
        "*", event_time("ts").alias("event_ts"), event_date("ts").alias("date")
    )
    out = attach_user_features(base, state)
    cols = [c for c in EVENT_COLUMNS if c != "location"]
    return out.select(
        *cols, "event_ts", "date", "last_event", "last_level", "registered_days", "churn_user"
    )


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """First ``n`` rows under a total order (NULLs first), numbered from 1 in ``rn``.

    ``orderBy().limit()`` runs as a distributed top-k: each task keeps its own
    best ``n`` rows and only those reach the final merge.
    """
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*keys).limit(n)
    # The window sees at most n rows.
    numbered = top.withColumn(
        "rn", F.row_number().over(Window.orderBy(*keys)).cast("int")
    )
    return numbered.select("rn", *df.columns)
