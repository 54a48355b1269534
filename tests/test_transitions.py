"""Level changes against a brute-force count over each user's ordered events."""

import pandas as pd
from helpers import events
from pyspark.sql import functions as F

from churnflow.operators.transitions import level_changes


def brute_force(pdf):
    pdf = pdf[pdf["level"].notna()].sort_values(["userid", "ts", "iteminsession", "level"], na_position="first",
                                                 kind="mergesort")
    out = {}
    for user, g in pdf.groupby("userid"):
        lv = list(g["level"])
        out[user] = (sum(a == "free" and b == "paid" for a, b in zip(lv, lv[1:])),
                     sum(a == "paid" and b == "free" for a, b in zip(lv, lv[1:])))
    return out


def test_matches_brute_force_on_made_up_rows(spark):
    # Made-up rows: a heavy user switching often, ties on ts, NULL levels and items.
    rows = []
    for i in range(3000):
        rows.append({"userid": "heavy", "sessionid": 1, "ts": i // 3, "iteminsession": i % 2,
                     "level": "paid" if (i // 7) % 2 else "free"})
    rows += [
        {"userid": "a", "sessionid": 1, "ts": 5, "iteminsession": None, "level": "paid"},
        {"userid": "a", "sessionid": 1, "ts": 5, "iteminsession": 1, "level": "free"},
        {"userid": "a", "sessionid": 1, "ts": 6, "iteminsession": 0, "level": None},
        {"userid": "a", "sessionid": 1, "ts": 7, "iteminsession": 0, "level": "paid"},
        {"userid": "b", "sessionid": 1, "ts": 1, "iteminsession": 0, "level": "free"},
    ]
    ev = events(spark, rows).repartition(5)
    want = brute_force(pd.DataFrame(rows))
    for ranges in (1, 4, 13):
        got = {r["userid"]: (r["upgrades"], r["downgrades"]) for r in level_changes(ev, ranges).collect()}
        assert got == want, ranges


def test_matches_brute_force_on_the_log(spark, medium):
    from churnflow.plans.inputs import cleaned_events

    ev = cleaned_events(spark, medium)
    got = {r["userid"]: (r["upgrades"], r["downgrades"]) for r in level_changes(ev).collect()}
    want = brute_force(ev.select("userid", "ts", "iteminsession", "level").toPandas())
    assert got == want
    assert sum(u + d for u, d in got.values()) > 0 or ev.where(F.col("level") == "paid").count() == 0


def brute_force_sessions(pdf, gap_ms):
    pdf = pdf[pdf["ts"].notna()].sort_values(["userid", "ts"], kind="mergesort")
    out = {}
    for user, g in pdf.groupby("userid"):
        ts = list(g["ts"])
        out[user] = 1 + sum(b - a > gap_ms for a, b in zip(ts, ts[1:]))
    return out


def test_gap_sessions_match_brute_force(spark, medium):
    from churnflow.operators.transitions import gap_sessions
    from churnflow.plans.inputs import cleaned_events

    ev = cleaned_events(spark, medium)
    pdf = ev.select("userid", "ts", "sessionid").toPandas()
    want = brute_force_sessions(pdf, 30 * 60_000)
    for ranges in (1, 7, 19):
        rows = gap_sessions(ev, 30.0, ranges).collect()
        assert {r["userid"]: r["gap_sessions"] for r in rows} == want, ranges
    service = pdf.groupby("userid")["sessionid"].nunique().to_dict()
    assert {r["userid"]: r["service_sessions"] for r in rows} == service
    assert sum(r["events"] for r in rows) == len(pdf)


def test_gap_sessions_split_at_range_boundaries(spark):
    from churnflow.operators.transitions import gap_sessions

    # Made-up rows: one heavy user with evenly spaced events and one long pause.
    rows = [{"userid": "heavy", "sessionid": 1, "ts": i * 60_000} for i in range(2000)]
    rows.append({"userid": "heavy", "sessionid": 2, "ts": 10**9})
    ev = events(spark, rows)
    for ranges in (1, 3, 11):
        got = {r["userid"]: r["gap_sessions"] for r in gap_sessions(ev, 30.0, ranges).collect()}
        assert got == {"heavy": 2}, ranges
