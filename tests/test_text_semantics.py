"""Exact-text semantics: no trimming, no case folding, NULL as its own value."""

from helpers import events

from churnflow.operators import events as E


def _rows(spark):
    # Made-up rows with blank, cased and NULL values for the test.
    return events(
        spark,
        [
            {"userid": "  ", "sessionid": 1, "page": "Home", "ts": 1},
            {"userid": "", "sessionid": 1, "page": "Home", "ts": 2},
            {"userid": None, "sessionid": 1, "page": "Home", "ts": 3},
            {"userid": "7", "sessionid": None, "page": "Home", "ts": 4},
            {"userid": "7", "sessionid": 2, "page": "cancellation confirmation", "ts": 5},
            {"userid": "7 ", "sessionid": 2, "page": "Cancellation Confirmation", "ts": 6},
            {"userid": "7", "sessionid": 2, "page": None, "ts": 7, "gender": " "},
        ],
        with_partition=True,
    )


def test_cleaning_keeps_blank_only_users(spark):
    kept = E.clean_events(_rows(spark)).select("userid").collect()
    assert sorted(r["userid"] for r in kept) == ["  ", "7", "7", "7 "]
    assert "part_date" not in E.clean_events(_rows(spark)).columns


def test_lookups_match_exactly(spark):
    ev = E.clean_events(_rows(spark))
    assert E.find_events(ev, userid="7").count() == 2
    assert [r["userid"] for r in E.find_events(ev, page="Cancellation Confirmation").collect()] == ["7 "]
