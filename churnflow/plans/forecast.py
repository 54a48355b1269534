"""Forecasting which users cancel in the next 30 days.

A model may learn only from what was known on the day it scores. So it is trained on
snapshots of past dates whose 30 days have ended by then, first for a past date, on
which the forecast can be tested, and then for the next one.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators import ml
from churnflow.operators.metrics import area_under_roc, classification_metrics
from churnflow.operators.snapshots import HORIZON_DAYS, snapshot_features
from churnflow.plans.features import SNAPSHOT_DATES
from churnflow.plans.inputs import cleaned_events, feature_pages, stored_result
from churnflow.schema import FEATURE_PAGES
from churnflow.sources.table import save_table
from churnflow.sources.workspace import new_folder, unique_name

TEST_DATE, FORECAST_DATE = date(2025, 12, 1), date(2026, 1, 1)


def _forecast(snapshots: DataFrame, learned: list[date], day: date, model_path: str | None, seed: int) -> DataFrame:
    """Scores of all users listed at ``day`` by a forest that learned from the snapshots ended by then."""
    ended = [d for d in learned if d + timedelta(days=HORIZON_DAYS) <= day]
    train = snapshots.where(F.col("cutoff").isin(ended)).drop("cutoff")
    users = snapshots.where(F.col("cutoff") == F.lit(day)).drop("cutoff")
    share = train.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):  # nothing to tell apart
        scores = users.select("userid", "label", F.lit(share).alias("probability"), F.lit(share).alias("prediction"))
    else:
        model = ml.train_rf(train, seed)
        if model_path:
            ml.save_model(model, model_path)
        scores = ml.score_users(model, users)
    return scores.select(F.lit(day).alias("cutoff"), "userid", "label", "probability", "prediction")


def forecast_job(
    events: DataFrame,
    scores_table: str,
    location: str | None,
    model_path: str,
    dates: list[date],
    test_date: date,
    forecast_date: date,
    pages: list[str] = FEATURE_PAGES,
    seed: int = ml.DEFAULT_SEED,
) -> DataFrame:
    """Test a forecast on ``test_date``, make the one of ``forecast_date``, and replace the scores table.

    ``dates`` are the past dates to learn from. Each of the two forecasts covers all
    users who had been active before its date and had not cancelled. The label of
    the later one is NULL, since nobody knows it yet. Weighted F1, churn F1 and the
    area under the ROC curve of the test go to ``<model_path>-metrics``, the later
    model with its encoders to ``model_path``. If all training labels are equal,
    the probability is that label (0 without any), and no model is saved.
    """
    snapshots = stored_result(snapshot_features(events, [*dates, test_date, forecast_date], pages), "snapshots")
    test = _forecast(snapshots, dates, test_date, None, seed)
    ahead = _forecast(snapshots, dates, forecast_date, model_path, seed).withColumn("label", F.lit(None).cast("double"))
    scores = save_table(test.unionByName(ahead), scores_table, location)
    tested = scores.where(F.col("cutoff") == F.lit(test_date))
    quality = classification_metrics(tested, ["cutoff"]).join(area_under_roc(tested, ["cutoff"]), "cutoff", "left")
    save_table(quality.select("cutoff", "n", "weighted_f1", "churn_f1", "auc"), unique_name("forecast_metrics"), f"{model_path}-metrics")
    return scores


def forecast_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's probability of cancelling within 30 days, as of a past date and of the next one."""
    return forecast_job(
        cleaned_events(spark, data_dir),
        unique_name("churn_forecast"),
        new_folder(spark, "churn-forecast"),
        new_folder(spark, "forecast-model"),
        SNAPSHOT_DATES,
        TEST_DATE,
        FORECAST_DATE,
        feature_pages(spark, data_dir),
    )
