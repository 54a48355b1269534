"""The audit against planted losses and doubles."""

from helpers import events
from pyspark.sql import functions as F

from churnflow.operators.audit import audit_events
from churnflow.sources.table import to_storage_layout

DAY = 86_400_000


def test_losses_and_doubles_are_counted_exactly(spark):
    a, b = {"ts": 1, "song": "x", "artist": None}, {"ts": 1, "song": None, "artist": "x"}
    late, gone, new, empty = {"ts": DAY, "length": 0.5}, {"ts": 2 * DAY}, {"ts": 3 * DAY, "page": ""}, {}
    topic = to_storage_layout(events(spark, [a, a, a, b, late, gone, empty, empty]))
    table = to_storage_layout(events(spark, [a, b, b, late, new, {"ts": 3 * DAY, "page": None}, empty, empty, empty]))
    found = {r[0]: tuple(r)[1:] for r in audit_events(topic, table).collect()}
    assert found == {"19700101": (4, 3, 2, 1), "19700102": (1, 1, 0, 0), "19700103": (1, 0, 1, 0), "19700104": (0, 2, 0, 2), None: (2, 3, 0, 1)}
    assert audit_events(topic.limit(0), table.limit(0)).count() == 0


def test_repeated_rows_are_added_up_before_the_shuffle(spark):
    one = to_storage_layout(events(spark, [{"ts": 7, "userid": "1"}]))
    many = one.crossJoin(spark.range(200_000).select(F.lit(1).alias("n"))).drop("n")
    assert tuple(audit_events(many, one).first()) == ("19700101", 200_000, 1, 199_999, 0)
    plan = audit_events(many, one)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan.split("Union")[0] and "partial_sum" in plan
