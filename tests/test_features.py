"""Per-user features on a hand-computed log, and agreement between single
features and the feature table."""

import pytest
from helpers import events
from pyspark.sql import functions as F

from churnflow.operators import features as feat
from churnflow.operators.events import clean_events, dedup_events

DAY1 = 1538352000000
REG_A = 1537488000000
REG_B = 1538308800000


def _log(spark):
    rows = [
        (1538388000000, "a", 1, 0, "NextSong", "free", 200.0, REG_A),
        (1538388300000, "a", 1, 1, "NextSong", "free", 100.0, REG_A),
        (1538388600000, "a", 1, 2, "Thumbs Up", "free", None, REG_A),
        (1538437800000, "a", 2, 0, "NextSong", "paid", 300.0, REG_A),
        (1538439000000, "a", 2, 1, "Home", "paid", None, REG_A),
        (1538380800000, "b", 1, 0, "Roll Advert", "free", None, REG_B),
        (1538380860000, "b", 1, 1, "Cancel", "free", None, REG_B),
        (1538380920000, "b", 1, 2, "Cancellation Confirmation", "free", None, REG_B),
        (1538384400000, "", 3, 0, "Home", "free", None, None),
        (1538384460000, None, 3, 1, "Help", "free", None, None),
        (1538442000000, "a", None, 0, "NextSong", "free", 999.0, REG_A),
    ]
    keys = ["ts", "userid", "sessionid", "iteminsession", "page", "level", "length", "registration"]
    return events(spark, [dict(zip(keys, r)) for r in rows])


def test_cleaning_drops_unknown_users_and_sessions(spark):
    assert clean_events(_log(spark)).count() == 8


def test_hand_computed_features(spark):
    ft = {r["userid"]: r for r in feat.user_features(clean_events(_log(spark))).collect()}
    a, b = ft["a"], ft["b"]
    assert (a["label"], b["label"]) == (0.0, 1.0)
    assert (a["last_level"], b["last_level"]) == ("paid", "free")
    assert (a["registered_days"], b["registered_days"]) == (11, 0)
    assert (a["avg_length"], b["avg_length"]) == (200.0, 0.0)
    assert (a["avg_daily_session"], b["avg_daily_session"]) == (1.5, 2.0)
    assert (a["avg_daily_sess_cnt"], b["avg_daily_sess_cnt"]) == (1.5, 1.0)
    assert (a["avg_daily_sess_dur"], b["avg_daily_sess_dur"]) == (150.0, 120.0)
    assert (a["avg_daily_NextSong"], b["avg_daily_NextSong"]) == (3.0, 0.0)


def test_zero_days_averages_over_all_active_days(spark):
    ft = feat.user_features(clean_events(_log(spark)), zero_days=True)
    a = ft.where("userid = 'a'").first()
    assert a["avg_daily_NextSong"] == 1.5


def test_single_features_equal_feature_table(spark, medium):
    from churnflow.plans.inputs import cleaned_events

    ev = cleaned_events(spark, medium)
    ft = feat.user_features(ev)
    singles = [
        feat.avg_length(ev),
        feat.avg_daily_items(ev),
        feat.avg_daily_sessions(ev),
        feat.avg_daily_session_duration(ev),
        feat.avg_daily_pages(ev),
    ]
    for single in singles:
        name = [c for c in single.columns if c != "userid"]
        joined = single.alias("s").join(ft.alias("f"), "userid", "full_outer")
        for c in name:
            diff = joined.where(F.abs(F.col(f"s.{c}") - F.col(f"f.{c}")) > 1e-9).count()
            missing = joined.where(F.col(f"s.{c}").isNull() != F.col(f"f.{c}").isNull()).count()
            assert diff == 0 and missing == 0, c


def test_features_do_not_depend_on_partitioning_or_time_zone(spark, medium):
    from churnflow.plans.inputs import cleaned_events

    ev = cleaned_events(spark, medium)
    base = sorted(feat.user_features(ev).collect())
    shuffled = sorted(feat.user_features(ev.repartition(3, "ts")).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other_zone = sorted(feat.user_features(ev).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for other in (shuffled, other_zone):
        assert len(other) == len(base)
        for a, b in zip(base, other):
            assert _same(a, b), (a, b)


def _same(a, b):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > 1e-9 * max(1.0, abs(x)):
                return False
        elif x != y:
            return False
    return True


def test_redelivered_rows_count_until_deduplicated(spark):
    log = _log(spark)
    doubled = clean_events(log.unionByName(log.where("userid = 'a' AND page = 'NextSong'")))
    plain = feat.user_features(clean_events(log)).where("userid = 'a'").first()
    inflated = feat.user_features(doubled).where("userid = 'a'").first()
    fixed = feat.user_features(dedup_events(doubled)).where("userid = 'a'").first()
    assert inflated["avg_daily_NextSong"] > plain["avg_daily_NextSong"]
    assert fixed == plain


def test_colliding_or_cancel_pages_are_rejected(spark):
    with pytest.raises(ValueError):
        feat.user_features(_log(spark), pages=["Cancel"])
    with pytest.raises(ValueError):
        feat.user_features(_log(spark), pages=["Thumbs Up", "ThumbsUp"])
