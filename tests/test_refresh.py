"""Feature table updates against features made from all events at once."""

import pytest
from helpers import events
from pyspark.sql import functions as F

from churnflow.operators.events import clean_events
from churnflow.operators.features import user_features
from churnflow.plans.inputs import stored_events
from churnflow.plans.refresh import counted_loads, update_features
from churnflow.sources.compaction import compact_event_table
from churnflow.sources.workspace import new_folder, unique_name


@pytest.fixture
def table(spark):
    """History, name and place of a new feature table."""
    return new_folder(spark, "history"), unique_name("features"), new_folder(spark, "features")


def rows(df):
    """Doubles are sums in another order."""
    doubles = [name for name, kind in df.dtypes if kind == "double"]
    return sorted(map(tuple, df.withColumns({c: F.round(c, 6) for c in doubles}).collect()))


def whole(df):
    return user_features(clean_events(df).where("ts is not null"))


def test_any_split_and_repeated_updates(spark, odd, table):
    log = stored_events(spark, odd)
    part = F.pmod(F.xxhash64("ts", "song"), F.lit(3))
    parts = [log.where(part == i) for i in range(3)]
    update_features(parts[0], ["a"], *table)
    out = update_features(parts[1].union(parts[1].limit(40)), ["b", "c"], *table)
    assert rows(out) == rows(whole(parts[0].union(parts[1]).union(parts[1].limit(40))))
    parts[1] = parts[1].union(parts[1].limit(40))
    update_features(parts[2], ["d"], *table)
    found = rows(update_features(parts[1], ["c", "b"], *table))  # runs again
    assert found == rows(whole(parts[0].union(parts[1]).union(parts[2])))
    assert rows(update_features(log.limit(0), ["e"], *table)) == found
    with pytest.raises(ValueError):
        update_features(parts[2], ["d", "f"], *table)


def test_stopped_update_counts_once(spark, table, monkeypatch):
    first, second = events(spark, [{"ts": 1, "userid": "a", "sessionid": 1}]), events(spark, [{"ts": 9000, "userid": "a", "sessionid": 1}])
    update_features(first, ["1"], *table)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(type(spark), "createDataFrame", stop)  # after the days, before the record
    with pytest.raises(KeyboardInterrupt):
        update_features(second, ["2"], *table)
    monkeypatch.undo()
    assert set(counted_loads(spark, table[0])) == {"1"}
    assert update_features(second, ["2"], *table).first()["avg_daily_sess_dur"] == pytest.approx(8.999)


def test_empty_start(spark, table):
    assert update_features(events(spark, []), [], *table).count() == 0
