"""Chat records with tool calls: linked, ordered, validated and written as canonical JSON.

Calls and their results are joined by identifier. A call may name an earlier
call whose result it uses; following these references, twice as far in every
round, gives each call its place after all that it depends on. Everything is
built-in functions, and no conversation is gathered in one place: the result
has one row per message, with the columns to sort by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.storage import stored

#: JSON types by the names that Spark gives to parsed values.
_TYPES = {"string": r"STRING", "integer": r"BIGINT", "number": r"BIGINT|DOUBLE|DECIMAL.*", "boolean": r"BOOLEAN", "object": r"OBJECT.*", "array": r"ARRAY.*"}
Tools = dict[str, dict[str, tuple[str, bool]]]


def fault(name: Column, arguments: Column, tools: Tools) -> Column:
    """Why a call's arguments don't fit the tool's parameters; NULL if they do."""
    value = F.try_parse_json(arguments)
    checks = F.when(name.isNull() | ~name.isin(*tools), "unknown tool").when(value.isNull(), "not JSON").when(~F.schema_of_variant(value).startswith("OBJECT"), "not an object")
    for tool, parameters in tools.items():
        unknown = F.array_except(F.json_object_keys(arguments), F.array(*map(F.lit, parameters)).cast("array<string>"))
        checks = checks.when((name == tool) & (F.size(unknown) > 0), "unknown parameter")
        for parameter, (kind, required) in parameters.items():
            given = F.schema_of_variant(F.try_variant_get(value, f"$['{parameter}']", "variant"))
            missing = given.isNull() if required else F.lit(False)
            checks = checks.when((name == tool) & missing, f"missing {parameter}").when((name == tool) & ~given.rlike(f"^({_TYPES[kind]})$"), f"{parameter} is not {kind}")
    return checks


def _places(calls: DataFrame) -> DataFrame:
    """Adds ``at`` (the latest turn among a call and all it depends on), ``depth`` and ``cyclic``."""
    found = calls.select("conv_id", "call_id", F.col("after").alias("up"), F.col("turn").alias("at"), F.col("after").isNotNull().cast("int").alias("depth"))
    most = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(most.bit_length()):
        found = stored(found, "call-places")
        if found.where("up is not null").isEmpty():
            break
        above = found.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("at").alias("up_at"), F.col("depth").alias("up_depth"))
        found = found.join(above, ["conv_id", "up"], "left").select("conv_id", "call_id", F.col("next").alias("up"), F.greatest("at", "up_at").alias("at"), (F.col("depth") + F.coalesce("up_depth", F.lit(0))).alias("depth"))
    return calls.join(found.select("conv_id", "call_id", "at", "depth", F.col("up").isNotNull().alias("cyclic")), ["conv_id", "call_id"])


def chat_messages(turns: DataFrame, calls: DataFrame, results: DataFrame, tools: Tools) -> DataFrame:
    """One row per message: (conv_id, at, depth, call_id, kind, status, repeats, message).

    ``turns`` has conv_id, turn, role, text; ``calls`` conv_id, turn, call_id,
    name, arguments (JSON) and after (the call whose result it uses, or NULL);
    ``results`` conv_id, turn, call_id, content. Within a conversation, sorting
    by at, depth, call_id and kind puts every call after those it depends on
    and every result behind its call. ``message`` is JSON without blanks, keys
    in order. ``status`` is ``ok``, ``no result``, ``no call``, ``cyclic``, or
    what is wrong with the arguments.

    Of several calls (or results) with one id the earliest counts, and
    ``repeats`` tells how many more there were. Calls and results without a
    conversation or id can't be linked: each gives a message with the status
    ``no id``. A reference to a missing call is ignored. NULL texts give
    messages without text. Other columns are ignored.
    """
    key = ["conv_id", "call_id"]
    linked = "conv_id is not null and call_id is not null"
    first = lambda df, *columns: df.where(linked).groupBy(*key).agg(F.min(F.struct("turn", *columns)).alias("first"), (F.count("*") - 1).alias("repeats")).select(*key, "first.*", "repeats")
    asked = _places(stored(first(calls, "name", "arguments", "after"), "calls"))
    given = first(results, "content").select(*key, F.col("turn").alias("given_turn"), "content", F.col("repeats").alias("given_repeats"), F.lit(True).alias("given"))
    pairs = stored(asked.join(given, key, "full"), "linked-calls")

    value = F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant"))
    call_json = F.to_json(F.struct(value.alias("arguments"), "call_id", "name", F.lit("tool_call").alias("role")))
    result_json = F.to_json(F.struct("call_id", "content", F.lit("tool_result").alias("role")))
    row = lambda at, depth, call_id, kind, status, repeats, message: [F.col("conv_id"), at.cast("long").alias("at"), F.lit(depth).cast("int").alias("depth") if isinstance(depth, int) else depth.cast("int").alias("depth"), call_id.cast("string").alias("call_id"), F.lit(kind).alias("kind"), status.alias("status"), repeats.cast("long").alias("repeats"), message.alias("message")]
    none, ok = F.lit(None), F.lit("ok")
    status = F.when(F.col("cyclic"), "cyclic").otherwise(F.coalesce(fault(F.col("name"), F.col("arguments"), tools), F.when(F.col("given").isNull(), "no result"), ok))
    said = turns.select(*row(F.col("turn"), -1, none, 0, ok, F.lit(0), F.to_json(F.struct("role", F.col("text")))))
    called = pairs.where("cyclic is not null").select(*row(F.col("at"), F.col("depth"), F.col("call_id"), 1, status, F.col("repeats"), call_json))
    answered = pairs.where("given").select(*row(F.coalesce("at", "given_turn"), F.coalesce("depth", F.lit(0)), F.col("call_id"), 2, F.when(F.col("cyclic").isNull(), "no call").otherwise(ok), F.col("given_repeats"), result_json))
    loose = [df.where(f"not ({linked})").select(*row(F.col("turn"), 0, F.col("call_id"), kind, F.lit("no id"), F.lit(0), message)) for df, kind, message in ((calls, 1, call_json), (results, 2, result_json))]
    return said.unionAll(called).unionAll(answered).unionAll(loose[0]).unionAll(loose[1])
