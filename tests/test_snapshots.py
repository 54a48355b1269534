"""Snapshots against features made from the events before each date; the forecast's laws."""

from datetime import date, datetime, timedelta, timezone

from helpers import events
from pyspark.sql import functions as F

from churnflow.operators.features import user_features
from churnflow.operators.snapshots import snapshot_features
from churnflow.plans.features import SNAPSHOT_DATES
from churnflow.plans.forecast import forecast_job
from churnflow.plans.inputs import cleaned_events
from churnflow.schema import CHURN_PAGE
from churnflow.sources.workspace import new_folder, unique_name


def start(day):
    return int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp() * 1000)


def rows(df):
    doubles = [name for name, kind in df.dtypes if kind == "double"]
    return sorted(map(tuple, df.withColumns({c: F.round(c, 6) for c in doubles}).collect()), key=str)


def test_each_date_sees_only_earlier_events(spark, medium):
    log = cleaned_events(spark, medium).where("ts is not null").cache()
    found = snapshot_features(log, SNAPSHOT_DATES).cache()
    for day in (SNAPSHOT_DATES[0], SNAPSHOT_DATES[5]):
        cut = start(day)
        gone = log.where((F.col("page") == CHURN_PAGE) & (F.col("ts") < cut)).select("userid")
        soon = log.where((F.col("page") == CHURN_PAGE) & F.col("ts").between(cut, cut + 30 * 86_400_000 - 1)).select("userid").distinct()
        want = user_features(log.where(F.col("ts") < cut)).join(gone, "userid", "left_anti").drop("label")
        here = found.where(F.col("cutoff") == F.lit(day))
        assert rows(here.drop("cutoff", "label")) == rows(want)
        assert rows(here.where("label = 1").select("userid")) == rows(want.join(soon, "userid", "left_semi").select("userid"))
    one = snapshot_features(log, [SNAPSHOT_DATES[5]])
    assert rows(one) == rows(found.where(F.col("cutoff") == F.lit(SNAPSHOT_DATES[5])))


def test_label_by_hand(spark):
    day = date(2025, 11, 3)
    cancels = {"at once": 0, "last moment": 30 * 86_400_000 - 1, "later": 30 * 86_400_000, "before": -1}
    made = [{"userid": u, "sessionid": 1, "ts": start(day) - 5000, "page": "Home"} for u in [*cancels, "stays"]]
    made += [{"userid": u, "sessionid": 2, "ts": start(day) + ms, "page": CHURN_PAGE} for u, ms in cancels.items()]
    made += [{"userid": "new", "sessionid": 1, "ts": start(day), "page": "Home"}, {"userid": "stays", "sessionid": 1, "ts": None, "page": CHURN_PAGE}]
    found = {r["userid"]: r["label"] for r in snapshot_features(events(spark, made), [day]).collect()}
    assert found == {"at once": 1.0, "last moment": 1.0, "later": 0.0, "stays": 0.0}


def forecast(spark, log, dates):
    path = new_folder(spark, "model")
    scores = forecast_job(log, unique_name("forecast"), new_folder(spark, "forecast"), path, dates, date(2025, 12, 1), date(2026, 1, 1))
    return scores, path


def test_forecast(spark, medium):
    log = cleaned_events(spark, medium)
    scores, path = forecast(spark, log, SNAPSHOT_DATES)
    listed = snapshot_features(log, [date(2025, 12, 1), date(2026, 1, 1)])
    assert rows(scores.select("cutoff", "userid")) == rows(listed.select("cutoff", "userid"))
    assert scores.where("probability between 0 and 1 and prediction = cast(probability > 0.5 as double)").count() == scores.count()
    assert scores.where("cutoff = '2026-01-01' and label is not null or cutoff < '2026-01-01' and label is null").count() == 0
    assert set(spark.read.parquet(f"{path}-metrics").columns) == {"cutoff", "n", "weighted_f1", "churn_f1", "auc"}
    # Later events and another layout change no score of the earlier date.
    cut = start(date(2025, 12, 1))
    again, _ = forecast(spark, log.where(F.col("ts") < cut).repartition(5, "song"), SNAPSHOT_DATES[:3])
    earlier = lambda df: rows(df.where("cutoff = '2025-12-01'").select("userid", "probability"))
    assert earlier(again) == earlier(scores)


def test_forecast_with_equal_labels_and_missing_features(spark):
    days = [date(2025, 10, 13) + timedelta(weeks=i) for i in range(3)]
    log = [{"userid": u, "sessionid": 1, "ts": start(days[0]) - 1000} for u in "ab"]
    scores, _ = forecast(spark, events(spark, log), days)
    assert {(str(r["cutoff"]), r["userid"], r["probability"]) for r in scores.collect()} == {(d, u, 0.0) for d in ("2025-12-01", "2026-01-01") for u in "ab"}
