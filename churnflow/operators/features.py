"""Per-user behaviour features for churn models.

The feature table is built by three stacked grouped aggregations over the
cleaned events, with no joins:

1. session-day ``(userid, date, sessionid)``: first and last ``ts``, highest
   ``iteminsession``, length sum and count, one count per feature page, churn
   flag, the latest ``(ts, iteminsession, level)``, gender and registration;
2. user-day ``(userid, date)``: sessions, mean session duration, highest item,
   page counts rolled up;
3. user: daily means and the user attributes.

Every level is an ordinary hash aggregation with a map-side partial step, so a
heavy user or a long session is combined inside each map task before any
shuffle; no task ever receives all events of one user. Each level shrinks the
data (events -> session-days -> user-days -> users).

"Daily" means are taken over the days on which the user was active. Features
describe a user's whole history up to the label, so models trained on them are
retrospective.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.functions import churn_flag, days_between, event_date
from churnflow.schema import FEATURE_PAGES, check_feature_pages, page_token

SESSION_DAY_KEYS = ["userid", "date", "sessionid"]
USER_DAY_KEYS = ["userid", "date"]


def page_column(page: str, prefix: str = "avg_daily_") -> str:
    """Feature column name of a page, e.g. ``avg_daily_ThumbsUp``."""
    return f"{prefix}{page_token(page)}"


def _page_counts(pages: list[str]) -> list[Column]:
    return [
        F.count_if(F.col("page") == F.lit(p)).alias(f"_n{i}") for i, p in enumerate(pages)
    ]


def with_date(ev: DataFrame) -> DataFrame:
    """Events with their UTC ``date``."""
    return ev.withColumn("date", event_date("ts"))


def session_days(ev: DataFrame, pages: list[str] = FEATURE_PAGES) -> DataFrame:
    """Level 1: one row per user, UTC day and session."""
    return with_date(ev).groupBy(*SESSION_DAY_KEYS).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.max("iteminsession").alias("_max_item"),
        F.sum("length").alias("_len_sum"),
        F.count("length").alias("_len_n"),
        F.max(churn_flag("page")).alias("_churn"),
        F.max(F.struct("ts", "iteminsession", "level")).alias("_last"),
        F.max("gender").alias("_gender"),
        F.max("registration").alias("_registration"),
        *_page_counts(pages),
    )


def _duration(start: Column, end: Column) -> Column:
    return (end - start) / F.lit(1000.0)


def user_days(sd: DataFrame, pages: list[str] = FEATURE_PAGES) -> DataFrame:
    """Level 2: one row per user and UTC day."""
    return sd.groupBy(*USER_DAY_KEYS).agg(
        F.coalesce(F.max("_max_item"), F.lit(0)).alias("_day_max_item"),
        F.count(F.lit(1)).alias("_day_sessions"),
        F.avg(_duration(F.col("start_ts"), F.col("end_ts"))).alias("_day_mean_dur"),
        F.sum("_len_sum").alias("_len_sum"),
        F.sum("_len_n").alias("_len_n"),
        F.max("_churn").alias("_churn"),
        F.max("_last").alias("_last"),
        F.max("_gender").alias("_gender"),
        F.max("_registration").alias("_registration"),
        F.max("end_ts").alias("_last_ts"),
        *[F.sum(f"_n{i}").alias(f"_n{i}") for i in range(len(pages))],
    )


def _daily_page_mean(i: int, zero_days: bool) -> Column:
    n = F.col(f"_n{i}")
    mean = F.avg(n) if zero_days else F.avg(F.nullif(n, F.lit(0)))
    return F.coalesce(mean.cast("double"), F.lit(0.0))


def merge_session_days(sd: DataFrame, pages: list[str] = FEATURE_PAGES) -> DataFrame:
    """One row per user, day and session from several that each cover a part of its events."""
    sums = ["_len_sum", "_len_n", *[f"_n{i}" for i in range(len(pages))]]
    most = ["end_ts", "_max_item", "_churn", "_last", "_gender", "_registration"]
    return sd.groupBy(*SESSION_DAY_KEYS).agg(
        F.min("start_ts").alias("start_ts"),
        *[F.max(c).alias(c) for c in most],
        *[F.sum(c).alias(c) for c in sums],
    )


def period_totals(ud: DataFrame, keys: list[str], pages: list[str] = FEATURE_PAGES) -> DataFrame:
    """User-days added up by ``keys``: all that the features of a user over any period need."""
    return ud.groupBy(*keys).agg(
        F.max("_gender").alias("_gender"),
        F.max("_last").alias("_last"),
        F.max("_last_ts").alias("_last_ts"),
        F.max("_registration").alias("_registration"),
        F.max("_churn").alias("_churn"),
        F.min(F.when(F.col("_churn") == 1, F.col("date"))).alias("_left"),
        F.count(F.lit(1)).alias("_days"),
        F.sum("_len_sum").alias("_len_sum"),
        F.sum("_len_n").alias("_len_n"),
        F.sum("_day_max_item").alias("_items"),
        F.sum("_day_sessions").alias("_sessions"),
        F.sum("_day_mean_dur").alias("_duration"),
        F.count("_day_mean_dur").alias("_timed"),
        *[F.sum(f"_n{i}").alias(f"_n{i}") for i in range(len(pages))],
        *[F.count_if(F.col(f"_n{i}") > 0).alias(f"_d{i}") for i in range(len(pages))],
    )


def merge_periods(totals: DataFrame, keys: list[str], pages: list[str] = FEATURE_PAGES) -> DataFrame:
    """Totals of several periods as those of one period that spans them."""
    sums = ["_days", "_len_sum", "_len_n", "_items", "_sessions", "_duration", "_timed", *[f"_{k}{i}" for k in "nd" for i in range(len(pages))]]
    most = ["_gender", "_last", "_last_ts", "_registration", "_churn"]
    return totals.groupBy(*keys).agg(*[F.max(c).alias(c) for c in most], *[F.sum(c).alias(c) for c in sums])


def features_of(totals: DataFrame, keys: list[str], pages: list[str] = FEATURE_PAGES, zero_days: bool = False) -> DataFrame:
    """The feature columns of :func:`user_features` from the totals of a period."""
    mean = lambda total: F.col(total) / F.col("_days")
    page = lambda i: mean(f"_n{i}") if zero_days else F.coalesce(F.try_divide(F.col(f"_n{i}"), F.col(f"_d{i}")), F.lit(0.0))
    return totals.select(
        *keys,
        F.col("_gender").alias("gender"),
        F.col("_last.level").alias("last_level"),
        days_between(F.col("_last_ts"), F.col("_registration")).alias("registered_days"),
        F.col("_churn").cast("double").alias("label"),
        F.coalesce(F.try_divide(F.col("_len_sum"), F.col("_len_n")), F.lit(0.0)).alias("avg_length"),
        mean("_items").alias("avg_daily_session"),
        mean("_sessions").alias("avg_daily_sess_cnt"),
        F.try_divide(F.col("_duration"), F.col("_timed")).alias("avg_daily_sess_dur"),
        *[page(i).alias(page_column(p)) for i, p in enumerate(pages)],
    )


def user_features(
    ev: DataFrame, pages: list[str] = FEATURE_PAGES, zero_days: bool = False
) -> DataFrame:
    """The one-row-per-user churn feature table.

    Columns: ``userid``, ``gender`` (greatest non-NULL), ``last_level``,
    ``registered_days``, ``label`` (1.0 for a cancellation confirmation),
    ``avg_length``, ``avg_daily_session`` (mean daily highest item counter),
    ``avg_daily_sess_cnt``, ``avg_daily_sess_dur`` (seconds) and one
    ``avg_daily_<Page>`` per feature page: the mean daily count over days with
    that page (over all active days with ``zero_days``), 0 if never visited.
    The input is not deduplicated; apply :func:`dedup_events` first if needed.
    """
    return features_of_sessions(session_days(ev, check_feature_pages(pages)), pages, zero_days)


def features_of_sessions(sd: DataFrame, pages: list[str] = FEATURE_PAGES, zero_days: bool = False) -> DataFrame:
    """:func:`user_features` from one row per user, day and session."""
    return features_of(period_totals(user_days(sd, pages), ["userid"], pages), ["userid"], pages, zero_days)


def avg_length(ev: DataFrame) -> DataFrame:
    """Mean non-NULL track length per user; 0.0 when the user has none."""
    return ev.groupBy("userid").agg(
        F.coalesce(F.avg("length"), F.lit(0.0)).alias("avg_length")
    )


def avg_daily_items(ev: DataFrame) -> DataFrame:
    """Mean over active days of the day's highest ``iteminsession`` (NULL day -> 0).
    The column keeps its established name, ``avg_daily_session``."""
    days = with_date(ev).groupBy(*USER_DAY_KEYS).agg(
        F.coalesce(F.max("iteminsession"), F.lit(0)).alias("_m")
    )
    return days.groupBy("userid").agg(F.avg("_m").alias("avg_daily_session"))


def avg_daily_sessions(ev: DataFrame) -> DataFrame:
    """Mean over active days of the number of distinct sessions that day."""
    sd = with_date(ev).groupBy(*SESSION_DAY_KEYS).agg(F.count(F.lit(1)).alias("_events"))
    days = sd.groupBy(*USER_DAY_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    return days.groupBy("userid").agg(F.avg("_n").alias("avg_daily_sess_cnt"))


def session_spans(ev: DataFrame) -> DataFrame:
    """Start, end and duration (seconds) of each session on each UTC day it touches."""
    spans = with_date(ev).groupBy(*SESSION_DAY_KEYS).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")
    )
    return spans.select(
        *SESSION_DAY_KEYS,
        "start_ts",
        "end_ts",
        _duration(F.col("start_ts"), F.col("end_ts")).alias("duration_s"),
    )


def avg_daily_session_duration(ev: DataFrame) -> DataFrame:
    """Mean over active days of the day's mean session duration in seconds."""
    days = session_spans(ev).groupBy(*USER_DAY_KEYS).agg(F.avg("duration_s").alias("_d"))
    return days.groupBy("userid").agg(F.avg("_d").alias("avg_daily_sess_dur"))


def avg_daily_pages(
    ev: DataFrame, pages: list[str] = FEATURE_PAGES, zero_days: bool = False
) -> DataFrame:
    """Per feature page, the mean daily count of visits (see :func:`user_features`)."""
    pages = check_feature_pages(pages)
    days = with_date(ev).groupBy(*USER_DAY_KEYS).agg(*_page_counts(pages))
    return days.groupBy("userid").agg(
        *[_daily_page_mean(i, zero_days).alias(page_column(p)) for i, p in enumerate(pages)]
    )
