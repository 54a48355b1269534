"""Event operators: ties, running flags, joins that keep every event, previews."""

from helpers import events

from churnflow.operators import events as E


def test_last_level_breaks_ties_by_item_then_level(spark):
    rows = [
        {"userid": "u", "sessionid": 1, "ts": 10, "iteminsession": 1, "level": "paid"},
        {"userid": "u", "sessionid": 1, "ts": 10, "iteminsession": 2, "level": "free"},
        {"userid": "v", "sessionid": 1, "ts": 10, "iteminsession": 1, "level": "free"},
        {"userid": "v", "sessionid": 1, "ts": 10, "iteminsession": 1, "level": "paid"},
        {"userid": "w", "sessionid": 1, "ts": None, "iteminsession": 9, "level": "paid"},
        {"userid": "w", "sessionid": 1, "ts": 5, "iteminsession": None, "level": "free"},
    ]
    ev = events(spark, rows)
    got = {r["userid"]: r["last_level"] for r in E.last_level(ev).collect()}
    assert got == {"u": "free", "v": "paid", "w": "free"}
    again = {r["userid"]: r["last_level"] for r in E.last_level(ev.repartition(5)).collect()}
    assert again == got


def test_churned_so_far_marks_peers_and_later_events(spark):
    cc = "Cancellation Confirmation"
    rows = [
        {"userid": "u", "sessionid": 1, "ts": 1, "page": "Home"},
        {"userid": "u", "sessionid": 1, "ts": 2, "page": "Home"},
        {"userid": "u", "sessionid": 1, "ts": 2, "page": cc},
        {"userid": "u", "sessionid": 1, "ts": 3, "page": "NextSong"},
        {"userid": "v", "sessionid": 1, "ts": 1, "page": "Home"},
    ]
    got = sorted((r["userid"], r["ts"], r["page"], r["churned"]) for r in E.churned_so_far(events(spark, rows)).collect())
    assert [g[3] for g in got] == [0, 1, 1, 1, 0]
    labelled = {(r["userid"], r["ts"]): r["churn_user"] for r in E.label_churn(events(spark, rows)).collect()}
    assert labelled[("u", 1)] == 1 and labelled[("v", 1)] == 0


def test_attach_keeps_every_event(spark, medium):
    from churnflow.plans.inputs import cleaned_events

    ev = cleaned_events(spark, medium)
    per_user = E.user_activity(ev).where("userid <> '1000077'")
    out = E.attach_user_features(ev, per_user)
    assert out.count() == ev.count()
    assert out.where("userid = '1000077' AND user_events IS NULL").count() == ev.where("userid = '1000077'").count()


def test_enrich_matches_per_user_state(spark):
    rows = [
        {"userid": "u", "sessionid": 1, "ts": 86_400_000 * 3, "registration": 0, "level": "free", "location": "x, Y"},
        {"userid": "u", "sessionid": 1, "ts": 86_400_000 * 5 - 1, "registration": 0, "level": "paid", "page": "Cancellation Confirmation"},
    ]
    out = E.enrich_events(events(spark, rows)).collect()
    assert len(out) == 2 and "location" not in out[0].asDict()
    assert {r["registered_days"] for r in out} == {4}
    assert {r["churn_user"] for r in out} == {1}
    assert {r["last_level"] for r in out} == {"paid"}


def test_preview_is_ordered_and_numbered(spark, medium):
    from churnflow.plans.exploration import preview_events

    rows = preview_events(spark, medium, n=7).collect()
    assert [r["rn"] for r in rows] == list(range(1, 8))
    keys = [(r["userid"], r["ts"]) for r in rows]
    assert keys == sorted(keys)


def test_dedup_is_idempotent(spark, odd):
    from churnflow.plans.inputs import stored_events

    once = E.dedup_events(stored_events(spark, odd))
    assert once.count() == E.dedup_events(once).count() == once.distinct().count()


def test_attached_features_match_plain_join(spark, medium):
    from pyspark.sql import functions as F

    from churnflow.plans.inputs import cleaned_events

    base = cleaned_events(spark, medium).select("userid", "ts", "sessionid", "iteminsession", "page")
    # Made-up skew: a third of the events moved onto one account.
    ev = base.withColumn("userid", F.when(F.xxhash64("ts", "page") % 3 == 0, F.lit("hot")).otherwise(F.col("userid")))
    per_user = E.user_activity(ev)
    plain = ev.join(per_user, "userid", "left")
    attached = E.attach_user_features(ev, per_user)
    assert attached.count() == ev.count()
    assert attached.exceptAll(plain).count() == 0 and plain.exceptAll(attached).count() == 0
