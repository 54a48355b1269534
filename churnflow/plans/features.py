"""Feature jobs: the saved per-user feature table and its single features."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from churnflow.operators import features as feat
from churnflow.operators.events import clean_events
from churnflow.operators.snapshots import snapshot_features
from churnflow.plans.inputs import cleaned_events, feature_pages
from churnflow.schema import FEATURE_PAGES
from churnflow.sources.table import read_event_path, read_event_table, save_table
from churnflow.sources.workspace import new_folder, unique_name


def build_feature_table(
    spark: SparkSession,
    events: str,
    features_table: str,
    location: str | None = None,
    pages: list[str] = FEATURE_PAGES,
) -> DataFrame:
    """Refresh and read the stored event table (a catalog name or a folder),
    drop events without user or session, build the per-user features and
    overwrite the saved feature table. Returns a scan of the saved table."""
    if "/" in events:
        stored = read_event_path(spark, events)
    else:
        stored = read_event_table(spark, events)
    ft = feat.user_features(clean_events(stored), pages)
    return save_table(ft, features_table, location)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user feature table of a data folder, saved to the workspace."""
    pages = feature_pages(spark, data_dir)
    ft = feat.user_features(cleaned_events(spark, data_dir), pages)
    return save_table(ft, unique_name("user_features"), new_folder(spark, "user-features"))


def build_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the one-row-per-user churn feature table from the event log."""
    pages = feature_pages(spark, data_dir)
    return build_feature_table(
        spark,
        f"{data_dir.rstrip('/')}/listen_log.parquet",
        unique_name("user_features"),
        new_folder(spark, "user-features"),
        pages,
    )


#: Mondays on which users' features are kept as training data.
SNAPSHOT_DATES = [date(2025, 10, 13) + timedelta(weeks=i) for i in range(8)]


def snapshot_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' features as of eight Mondays, labelled by whether they cancelled in the next 30 days."""
    return snapshot_features(cleaned_events(spark, data_dir), SNAPSHOT_DATES, feature_pages(spark, data_dir))


def avg_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean track length per user."""
    return feat.avg_length(cleaned_events(spark, data_dir))


def avg_daily_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over active days of the day's highest item counter, per user."""
    return feat.avg_daily_items(cleaned_events(spark, data_dir))


def avg_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of distinct sessions per active day, per user."""
    return feat.avg_daily_sessions(cleaned_events(spark, data_dir))


def session_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end and duration of every session on every day it touches."""
    return feat.session_spans(cleaned_events(spark, data_dir))


def avg_daily_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over active days of the day's mean session duration, per user."""
    return feat.avg_daily_session_duration(cleaned_events(spark, data_dir))


def avg_daily_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily visits of each feature page, per user."""
    pages = feature_pages(spark, data_dir)
    return feat.avg_daily_pages(cleaned_events(spark, data_dir), pages)
