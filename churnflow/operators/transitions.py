"""Subscription level changes between a user's consecutive events.

Counting changes needs each user's events in order, which a window
partitioned by user would put in one task however many events the user has.
Instead the events are range-partitioned on the full ordering key
``(userid, ts, iteminsession, level)``, so a heavy account is spread over
several ranges, and each range is sorted. Every task counts the changes
inside its range and reports, per user, the first and last level it saw.
The changes across range boundaries come from a window over those fragments,
which holds at most one row per range for a user.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["userid", "ts", "iteminsession", "level"]
FRAGMENT_SCHEMA = (
    "userid string, part int, first_level string, last_level string, upgrades long, downgrades long"
)


def level_changes(ev: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per user: upgrades (free to paid) and downgrades (paid to free) between
    consecutive events ordered by ``ts``, then ``iteminsession``, then ``level``.

    Events with a NULL level are skipped. ``ranges`` sets the number of sorted
    ranges (by default the session's shuffle partitions).
    """
    # Defined here so that it travels to the Python workers by value.
    def _fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per user within one sorted range: first and last level and the changes between them."""
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        df = pd.concat(frames, ignore_index=True)
        same_user = df["userid"].eq(df["userid"].shift())
        prev = df["level"].shift()
        up = same_user & prev.eq("free") & df["level"].eq("paid")
        down = same_user & prev.eq("paid") & df["level"].eq("free")
        grouped = df.assign(up=up.astype("int64"), down=down.astype("int64")).groupby("userid", sort=False)
        out = pd.DataFrame(
            {
                "first_level": grouped["level"].first(),
                "last_level": grouped["level"].last(),
                "upgrades": grouped["up"].sum(),
                "downgrades": grouped["down"].sum(),
            }
        ).reset_index()
        out.insert(1, "part", int(df["_part"].iloc[0]))
        yield out[["userid", "part", "first_level", "last_level", "upgrades", "downgrades"]]

    spark = ev.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = ev.select(*ORDER).where(F.col("level").isNotNull())
    ordered = keyed.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in ORDER]).sortWithinPartitions(
        *[F.col(c).asc_nulls_first() for c in ORDER]
    )
    pieces = ordered.withColumn("_part", F.spark_partition_id()).mapInPandas(_fragments, FRAGMENT_SCHEMA)
    # A user has at most one fragment per range, so this window stays small.
    by_range = Window.partitionBy("userid").orderBy("part")
    prev_last = F.lag("last_level").over(by_range)
    stitched = pieces.select(
        "userid",
        "upgrades",
        "downgrades",
        ((prev_last == "free") & (F.col("first_level") == "paid")).cast("int").alias("_up"),
        ((prev_last == "paid") & (F.col("first_level") == "free")).cast("int").alias("_down"),
    )
    return stitched.groupBy("userid").agg(
        (F.sum("upgrades") + F.coalesce(F.sum("_up"), F.lit(0))).cast("bigint").alias("upgrades"),
        (F.sum("downgrades") + F.coalesce(F.sum("_down"), F.lit(0))).cast("bigint").alias("downgrades"),
    )


def gap_sessions(ev: DataFrame, gap_minutes: float = 30.0, ranges: int | None = None) -> DataFrame:
    """Per user: sessions rebuilt from gaps, i.e. runs of events in ``ts`` order
    where no two consecutive events are more than ``gap_minutes`` apart, next to
    the number of distinct session ids the service assigned.

    Uses the same range-sorted layout as :func:`level_changes`: each task counts
    session starts inside its range, and a start at a range boundary is taken
    back when the previous range's last event of that user is within the gap.
    Events with a NULL ``ts`` are skipped.
    """
    gap_ms = int(gap_minutes * 60_000)
    schema = "userid string, part int, first_ts long, last_ts long, starts long, events long"

    def fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        df = pd.concat(frames, ignore_index=True)
        new_user = df["userid"].ne(df["userid"].shift())
        start = new_user | (df["ts"] - df["ts"].shift()).gt(gap_ms)
        grouped = df.assign(start=start.astype("int64")).groupby("userid", sort=False)
        out = pd.DataFrame(
            {
                "first_ts": grouped["ts"].first(),
                "last_ts": grouped["ts"].last(),
                "starts": grouped["start"].sum(),
                "events": grouped["ts"].size(),
            }
        ).reset_index()
        out.insert(1, "part", int(df["_part"].iloc[0]))
        yield out[["userid", "part", "first_ts", "last_ts", "starts", "events"]]

    spark = ev.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = ev.select("userid", "ts").where(F.col("ts").isNotNull())
    ordered = keyed.repartitionByRange(n, "userid", "ts").sortWithinPartitions("userid", "ts")
    pieces = ordered.withColumn("_part", F.spark_partition_id()).mapInPandas(fragments, schema)
    # A user has at most one fragment per range, so this window stays small.
    by_range = Window.partitionBy("userid").orderBy("part")
    joined = (F.col("first_ts") - F.lag("last_ts").over(by_range)) <= F.lit(gap_ms)
    stitched = pieces.select("userid", "starts", "events", F.coalesce(joined, F.lit(False)).cast("int").alias("_merge"))
    rebuilt = stitched.groupBy("userid").agg(
        (F.sum("starts") - F.sum("_merge")).cast("bigint").alias("gap_sessions"),
        F.sum("events").cast("bigint").alias("events"),
    )
    per_session = ev.groupBy("userid", "sessionid").agg(F.count(F.lit(1)).alias("_n"))
    assigned = per_session.groupBy("userid").agg(F.count("sessionid").alias("service_sessions"))
    return rebuilt.join(assigned, on="userid", how="full_outer").select(
        "userid",
        F.coalesce("gap_sessions", F.lit(0)).cast("bigint").alias("gap_sessions"),
        F.coalesce("service_sessions", F.lit(0)).cast("bigint").alias("service_sessions"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
    )
