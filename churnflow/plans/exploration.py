"""Event lookups, profiles and churn exploration over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions import (
    churn_flag as churn_flag_expr,
    days_between,
    device_family as device_expr,
    event_date,
    event_time,
    location_region as region_expr,
    partition_date as partition_date_expr,
)
from churnflow.operators import events as E
from churnflow.operators import explore as X
from churnflow.operators import profile as P
from churnflow.plans.features import feature_table
from churnflow.plans.inputs import cleaned_events, feature_pages, stored_events, stored_result
from churnflow.schema import (
    CATEGORICAL_EVENT_COLUMNS,
    CHURN_PAGE,
    EVENT_COLUMNS,
    NUMERIC_EVENT_COLUMNS,
)

BUSIEST_ACCOUNT = "1000077"
PREVIEW_ROWS = 20
PREVIEW_ORDER = ["userid", "ts", "sessionid", "iteminsession", "page"] + [
    c for c in EVENT_COLUMNS if c not in ("userid", "ts", "sessionid", "iteminsession", "page")
]

# --- event operators -------------------------------------------------------


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of a known user and session, without the partition column."""
    return cleaned_events(spark, data_dir)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored events with redelivered copies removed."""
    return E.dedup_events(stored_events(spark, data_dir))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events with time, day and per-user state attached."""
    return E.enrich_events(cleaned_events(spark, data_dir))


def find_user_events(spark: SparkSession, data_dir: str, userid: str = BUSIEST_ACCOUNT) -> DataFrame:
    """One user's full event history."""
    return E.find_events(cleaned_events(spark, data_dir), userid=userid)


def find_cancellations(spark: SparkSession, data_dir: str, page: str = CHURN_PAGE) -> DataFrame:
    """All cancellation confirmations."""
    return E.find_events(cleaned_events(spark, data_dir), page=page)


def last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event time of each user."""
    return E.last_event(cleaned_events(spark, data_dir))


def last_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription level at each user's latest event."""
    return E.last_level(cleaned_events(spark, data_dir))


def label_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned event with its user's churn label."""
    ev = cleaned_events(spark, data_dir).select("userid", "ts", "sessionid", "iteminsession", "page")
    return E.label_churn(ev).select(
        "userid", "ts", "sessionid", "iteminsession", "page", F.col("churn_user").cast("int")
    )


def churned_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned event with a running churn flag, set from the cancellation on."""
    ev = cleaned_events(spark, data_dir).select("userid", "ts", "sessionid", "iteminsession", "page")
    return E.churned_so_far(ev)


def attach_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user event count and last event attached to every event."""
    ev = cleaned_events(spark, data_dir).select("userid", "ts", "sessionid", "iteminsession", "page")
    per_user = E.user_activity(ev)
    return E.attach_user_features(ev, per_user).select(
        "userid", "ts", "sessionid", "iteminsession", "page", "user_events", "last_event"
    )


def preview_events(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """First n cleaned events under a total order, numbered."""
    return E.preview(cleaned_events(spark, data_dir), n, PREVIEW_ORDER)


# --- scalar functions over the stored table --------------------------------


def registered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from sign-up to each stored event."""
    return stored_events(spark, data_dir).select(
        "userid", "ts", "registration", days_between("ts", "registration").alias("days")
    )


def churn_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag of each stored event that confirms a cancellation."""
    return stored_events(spark, data_dir).select(
        "userid", "ts", "page", churn_flag_expr("page").alias("churn")
    )


def partition_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day partition key of each distinct event time, next to the stored one."""
    pairs = stored_events(spark, data_dir).select("ts", "part_date").distinct()
    return pairs.select("ts", "part_date", partition_date_expr("ts").alias("day_key"))


def event_time_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-second timestamp and UTC date of each distinct event time."""
    ts = stored_events(spark, data_dir).select("ts").where(F.col("ts").isNotNull()).distinct()
    return ts.select("ts", event_time("ts").alias("event_ts"), event_date("ts").alias("date"))


def location_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of each distinct location string."""
    loc = stored_events(spark, data_dir).select("location").distinct()
    return loc.select("location", region_expr("location").alias("region"))


def device_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device or platform token of each distinct user agent."""
    ua = stored_events(spark, data_dir).select("useragent").distinct()
    return ua.select("useragent", device_expr("useragent").alias("device"))


# --- profiles --------------------------------------------------------------


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, and rows left after cleaning."""
    return P.row_count(stored_events(spark, data_dir))


def rows_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored day partition and how many are filed under the wrong day."""
    return P.rows_per_partition(stored_events(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or empty values per stored column."""
    return P.missing_profile(stored_events(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the numeric event columns."""
    return P.numeric_summary(cleaned_events(spark, data_dir), NUMERIC_EVENT_COLUMNS)


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each categorical event column."""
    return P.category_values(cleaned_events(spark, data_dir), CATEGORICAL_EVENT_COLUMNS)


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values and ranges of every column of the feature table."""
    return P.feature_table_profile(feature_table(spark, data_dir))


# --- exploration -----------------------------------------------------------


def users_by_level_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per subscription level and churn label."""
    return X.users_by_level_churn(cleaned_events(spark, data_dir))


def users_by_gender_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per gender and subscription level."""
    return X.users_by_gender_level(cleaned_events(spark, data_dir))


def users_by_device_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per device family and subscription level."""
    return X.users_by_device_level(cleaned_events(spark, data_dir))


def users_by_region_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per location region and churn label."""
    return X.users_by_region_churn(cleaned_events(spark, data_dir))


def approx_users_by_level_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per level and churn label (HyperLogLog++)."""
    return X.approx_users_by_level_churn(cleaned_events(spark, data_dir))


def user_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per level, one column per churn label."""
    counts = X.users_by_level_churn(cleaned_events(spark, data_dir))
    return X.user_crosstab(counts, "level", "churn_user", [0, 1], prefix="churn_")


def tenure_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, churn label and days from sign-up to the last event."""
    return X.tenure_by_churn(cleaned_events(spark, data_dir))


def sessions_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, churn label and number of distinct sessions."""
    return X.sessions_by_churn(cleaned_events(spark, data_dir))


def items_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, churn label and mean item-in-session counter."""
    return X.items_by_churn(cleaned_events(spark, data_dir))


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, zero-filled counts of each feature page and of cancellations."""
    return X.page_counts(cleaned_events(spark, data_dir), feature_pages(spark, data_dir))


def churn_group_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of tenure, sessions and mean items, churned versus retained users."""
    stats = stored_result(X.per_user_churn_stats(cleaned_events(spark, data_dir)), "user-churn-stats")
    return X.churn_group_histogram(stats)


def page_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers of per-user page counts, churned versus retained users."""
    pages = feature_pages(spark, data_dir)
    counts = stored_result(X.page_counts(cleaned_events(spark, data_dir), pages), "page-counts")
    return X.page_box_stats(counts, pages)


def approx_page_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of per-user page counts with bounded rank error."""
    return X.approx_page_box_stats(cleaned_events(spark, data_dir), feature_pages(spark, data_dir))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, churned users and their share."""
    return X.churn_rate(cleaned_events(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric user features."""
    pages = feature_pages(spark, data_dir)
    ft = feature_table(spark, data_dir)
    return X.feature_correlation(ft, X.numeric_feature_columns(ft, pages))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users, paid users, sessions, events and cancellations per UTC day."""
    return X.daily_activity(cleaned_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per sign-up week still active n weeks later."""
    return X.retention_cohorts(cleaned_events(spark, data_dir))


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, upgrades and downgrades between consecutive events."""
    from churnflow.operators.transitions import level_changes as changes

    return changes(cleaned_events(spark, data_dir))


def sessions_by_gap(spark: SparkSession, data_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    """Per user, sessions rebuilt from 30-minute gaps next to the service's session ids."""
    from churnflow.operators.transitions import gap_sessions

    return gap_sessions(cleaned_events(spark, data_dir), gap_minutes)
