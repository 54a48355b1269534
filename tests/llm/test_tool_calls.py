"""Tool calls of made-up conversations, with each kind of fault."""

import json

from churnflow.llm.tool_calls import chat_messages

TOOLS = {"search": {"query": ("string", True), "limit": ("integer", False)}, "now": {}}


def test_links_order_and_faults(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hé\n"), (1, 9, "assistant", None), (None, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    good = '{"query": "a",  "limit": 3}'
    calls = [
        (1, 1, "c", "search", good, "b"), (1, 2, "b", "now", "{}", "a"), (1, 3, "a", "search", good, "gone"), (1, 3, "a", "search", good, "gone"),
        (1, 4, "x", "now", "{}", "y"), (1, 4, "y", "now", "{}", "x"),
        (2, 1, "p", "search", '{"limit": 1}', None), (2, 1, "q", "search", '{"query": 1}', None), (2, 1, "r", "search", "{oops", None),
        (2, 1, "s", "search", '{"query": "a", "z": 1}', None), (2, 1, "t", "fly", "{}", None), (2, 1, "u", "now", "[]", None), (2, 1, "v", "now", None, None), (2, 1, None, "now", "{}", None),
    ]
    calls = spark.createDataFrame([(*c, 1) for c in calls], "conv_id long, turn long, call_id string, name string, arguments string, after string, depth int")
    results = spark.createDataFrame([(1, 5, "a", "ra"), (1, 4, "b", "rb"), (1, 6, "c", None), (1, 2, "lost", "?")], "conv_id long, turn long, call_id string, content string")
    rows = chat_messages(turns, calls, results, TOOLS).collect()
    assert len(rows) == 3 + 13 + 4
    order = [(r.call_id, r.kind) for r in sorted((r for r in rows if r.conv_id == 1), key=lambda r: (r.at, r.depth, r.call_id or "", r.kind))]
    chain = [x for x in order if x[0] in ("a", "b", "c")]
    assert chain == [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("c", 1), ("c", 2)] and order[0] == (None, 0) and order[-1] == (None, 0)
    status = {(r.conv_id, r.call_id, r.kind): r.status for r in rows}
    assert status[1, "x", 1] == status[1, "y", 1] == "cyclic" and status[1, "lost", 2] == "no call" and status[1, "a", 1] == "ok"
    assert [status[2, c, 1] for c in "pqrstuv"] == ["missing query", "query is not string", "not JSON", "unknown parameter", "unknown tool", "not an object", "not JSON"]
    assert status[2, None, 1] == "no id"
    message = next(r for r in rows if (r.call_id, r.kind) == ("a", 1))
    assert message.message == '{"arguments":{"limit":3,"query":"a"},"call_id":"a","name":"search","role":"tool_call"}' and message.repeats == 1
    assert all(json.loads(r.message)["role"] for r in rows)
    assert chat_messages(turns.limit(0), calls.limit(0), results.limit(0), TOOLS).count() == 0
