"""Keeping the saved feature table up to date without reading old events again.

Beside the feature table stands its history: one row per user, day and session and
update, with counts, sums and greatest values that can be merged. An update reads
the new events only, adds their rows to the history, and makes the feature table
anew from it. A record of the loads counted goes with each update; rows without
such a record, from an update that failed, are not read and are written again.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators.events import clean_events
from churnflow.operators.features import features_of_sessions, merge_session_days, session_days
from churnflow.plans.inputs import feature_pages, stored_events, topic_records
from churnflow.schema import FEATURE_PAGES, check_feature_pages
from churnflow.sources.table import load_family, read_written_loads, save_table, table_location, written_loads
from churnflow.sources.topic import decode_events
from churnflow.sources.workspace import new_folder, unique_name


def counted_loads(spark: SparkSession, history: str) -> dict[str, str]:
    """The loads that the history covers, and the update that counted each."""
    try:
        rows = spark.read.schema("load string, update string").parquet(f"{history}/counted/*").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["load"]: r["update"] for r in rows}


def update_features(new: DataFrame, loads: list[str], history: str, table: str, location: str | None = None, pages: list[str] = FEATURE_PAGES) -> DataFrame:
    """Count ``new`` events in the feature table ``table`` and return a scan of it.

    ``loads`` names what ``new`` holds; the same names must stand for the same
    events. If all are counted already, the events count no second time, and the
    table is just made again. Events without user, session or ``ts`` are left out.
    The history must always be used with the same ``pages``.
    """
    spark, history = new.sparkSession, history.rstrip("/")
    check_feature_pages(pages)
    counted = counted_loads(spark, history)
    again = set(loads) & set(counted)
    if again and again != set(loads):
        raise ValueError(f"these loads are counted already, and others with them are not: {sorted(again)[:5]}")
    if loads and not again:
        update = hashlib.sha256("\n".join(sorted(loads)).encode()).hexdigest()[:32]
        rows = session_days(clean_events(new).where(F.col("ts").isNotNull()), pages)
        rows.write.mode("overwrite").parquet(f"{history}/days/update={update}")
        record = spark.createDataFrame([(load, update) for load in sorted(set(loads))], "load string, update string")
        record.coalesce(1).write.mode("overwrite").parquet(f"{history}/counted/{update}")
        counted |= dict.fromkeys(loads, update)
    if not counted:
        return save_table(features_of_sessions(session_days(clean_events(new).limit(0), pages), pages), table, location)
    days = spark.read.parquet(*[f"{history}/days/update={update}" for update in sorted(set(counted.values()))])
    return save_table(features_of_sessions(merge_session_days(days, pages), pages), table, location)


def refresh_feature_table(spark: SparkSession, events: str, history: str, table: str, location: str | None = None, pages: list[str] = FEATURE_PAGES) -> DataFrame:
    """Count all loads of the event table ``events`` that the history lacks.

    Merging files and repairing days change no feature: merged loads hold events of
    loads that are counted by their own names, and repaired rows belong to the load
    that they came from. Clean up replaced folders only after a refresh.
    """
    path = table_location(spark, events) if "/" not in events else events
    counted = counted_loads(spark, history.rstrip("/"))
    new = [load for load in written_loads(spark, path) if load_family(load) not in counted]
    return update_features(read_written_loads(spark, path, new), sorted(set(map(load_family, new))), history, table, location, pages)


def refresh_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of the stored log, brought up to date with the topic's events in two updates."""
    pages, history = feature_pages(spark, data_dir), new_folder(spark, "feature-history")
    table, location = unique_name("user_features"), new_folder(spark, "user-features")
    update_features(stored_events(spark, data_dir), ["log"], history, table, location, pages)
    for part in (0, 1):
        records = topic_records(spark, data_dir).where(F.pmod("partition", F.lit(2)) == part)
        out = update_features(decode_events(records), [f"topic-{part}"], history, table, location, pages)
    return out
