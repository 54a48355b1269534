"""Approximate aggregates stay within their stated error bounds."""

from pyspark.sql import functions as F

from churnflow.operators import explore as X
from churnflow.plans.inputs import cleaned_events, feature_pages


def test_approx_users_within_bounds(spark, medium):
    ev = cleaned_events(spark, medium)
    exact = {(r["level"], r["churn_user"]): r["users"] for r in X.users_by_level_churn(ev).collect()}
    approx = {(r["level"], r["churn_user"]): r["users"] for r in X.approx_users_by_level_churn(ev).collect()}
    assert set(exact) == set(approx)
    close = sum(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact) and all(v >= 1 for v in approx.values())


def test_approx_quartiles_have_bounded_rank_error(spark, medium):
    ev = cleaned_events(spark, medium)
    pages = feature_pages(spark, medium)
    long = X._page_count_long(X.page_counts(ev, pages), pages)
    groups = {}
    for r in long.collect():
        groups.setdefault((r["page"], r["churn_user"]), []).append(r["cnt"])
    for r in X.approx_page_box_stats(ev, pages).collect():
        values = sorted(groups[(r["page"], r["churn_user"])])
        n = len(values)
        assert r["n"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert q in values
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_histogram_counts_every_value_once(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [0, 1, 2, 3, 10, 10]] + [("h", 5.0)] * 3,
                               "grp string, value double")
    h = X.histogram(df, ["grp"], 10)
    counts = {r["grp"]: r["count"] for r in h.groupBy("grp").agg(F.sum("count").alias("count")).collect()}
    assert counts == {"g": 6, "h": 3}
    assert h.where("grp = 'h'").count() == 1
    assert h.where("grp = 'g' AND bin = 10").first()["count"] == 2


def test_events_without_a_time_belong_to_no_day_or_week(spark):
    from helpers import events

    from churnflow.operators.explore import daily_activity, retention_cohorts

    day = 86_400_000
    ev = events(spark, [
        {"userid": "1", "sessionid": 1, "ts": 4 * day, "registration": 4 * day, "level": "paid"},
        {"userid": "1", "sessionid": 1, "ts": 12 * day, "registration": 4 * day, "level": "free"},
        {"userid": "1", "sessionid": 2, "ts": None, "registration": 4 * day, "level": "free"},
    ])
    # 1970-01-05, a Monday, and 1970-01-13.
    got = sorted((str(r.date), r.active_users, r.paid_users, r.sessions, r.events) for r in daily_activity(ev).collect())
    assert got == [("1970-01-05", 1, 1, 1, 1), ("1970-01-13", 1, 0, 1, 1)]
    got = sorted((str(r.cohort_week), r.weeks_since, r.cohort_users, r.users, r.retention) for r in retention_cohorts(ev).collect())
    assert got == [("1970-01-05", 0, 1, 1, 1.0), ("1970-01-05", 1, 1, 1, 1.0)]
