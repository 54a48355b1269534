"""Users' features as they were on past dates, labelled by what happened next.

All dates are served by one pass over the events. User-days are added up into the
periods between the dates, at most one row per user and period, and each date's
features are the merged totals of the periods before it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.operators.features import features_of, merge_periods, period_totals, session_days, user_days
from churnflow.schema import FEATURE_PAGES, check_feature_pages

#: A user's label on a date says whether they cancel within so many days from it.
HORIZON_DAYS = 30


def snapshot_features(ev: DataFrame, cutoffs: list[date], pages: list[str] = FEATURE_PAGES, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The features of :func:`churnflow.operators.features.user_features` as of each cutoff.

    One row per cutoff and user with an event before it (00:00 UTC) and no
    confirmed cancellation before it. ``label`` is 1.0 if the user cancels at the
    cutoff or less than ``horizon`` days after it. Events from the cutoff on change
    nothing but the label. Events without ``ts`` are left out.
    """
    check_feature_pages(pages)
    dates = F.array(*[F.lit(d) for d in sorted(set(cutoffs))])
    days = user_days(session_days(ev.where(F.col("ts").isNotNull()), pages), pages)
    days = days.withColumn("_period", F.size(F.filter(dates, lambda d: d <= F.col("date"))))
    # At most one row for each user and period from here on.
    totals = period_totals(days, ["userid", "_period"], pages).withColumn("_left", F.min("_left").over(Window.partitionBy("userid")))
    later = F.filter(dates, lambda d, i: i >= F.col("_period"))
    totals = totals.withColumn("cutoff", F.explode(later)).where(F.col("_left").isNull() | (F.col("_left") >= F.col("cutoff")))
    keys = ["cutoff", "userid", "_left"]
    out = features_of(merge_periods(totals, keys, pages), keys, pages)
    label = F.coalesce(F.col("_left") < F.date_add("cutoff", horizon), F.lit(False)).cast("double")
    return out.withColumn("label", label).drop("_left")
