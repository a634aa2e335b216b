"""Link tool calls with their results and write them as canonical JSON.

Chat logs hold calls and results as separate messages, in the order they were
logged. Training needs each call next to its result, after the calls it builds
on, with arguments that fit the tool's schema. Calls and results are joined by
identifier. A call's place is the number of calls it builds on, found by
pointer doubling: each round a call looks twice as far back, so a chain of a
million calls takes twenty joins and no conversation is gathered in one task.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplewatch.session import checkpoint_root

KEY = ["conv_id", "call_id"]

# JSON Schema types by the name Spark gives a parsed value's type.
JSON_TYPES = {
    "string": "^STRING$",
    "integer": "^(BIGINT|DECIMAL\\(\\d+,0\\))$",
    "number": "^(BIGINT|DECIMAL.*|DOUBLE|FLOAT)$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY<.*",
    "object": "^OBJECT<.*",
}


def calls_before(calls: DataFrame) -> DataFrame:
    """``depth`` of each call: how many calls it builds on, one after the other.
    A call that builds on a missing one starts a chain. Null for calls in a
    circle or behind one."""
    checkpoint_root(calls.sparkSession)
    known = calls.select("conv_id", F.col("call_id").alias("after"))
    linked = calls.where("after is not null").select(*KEY, "after").join(known, ["conv_id", "after"])
    linked = calls.select(*KEY).join(linked, KEY, "left").withColumn("depth", F.when(F.col("after").isNull(), 0).otherwise(1))
    linked = linked.select(*KEY, "after", F.col("depth").cast("long")).checkpoint()
    waiting = linked.where("after is not null").count()
    while waiting:
        ahead = linked.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("next"), F.col("depth").alias("more"))
        done = linked.where("after is null").select(*KEY, "after", "depth")
        moved = linked.where("after is not null").join(ahead, ["conv_id", "after"])
        moved = moved.select(*KEY, F.col("next").alias("after"), (F.col("depth") + F.col("more")).alias("depth"))
        linked = done.unionByName(moved).checkpoint()
        left = linked.where("after is not null").count()
        if left == waiting:  # every round ends some chain, so what is left runs in circles
            break
        waiting = left
    return linked.select(*KEY, F.when(F.col("after").isNull(), F.col("depth")).alias("depth"))


def _problems(parsed: Column, parameters: Column) -> Column:
    """What keeps parsed arguments from fitting a tool's parameters."""
    given = parsed.try_cast("map<string,variant>")
    kind = lambda p: F.schema_of_variant(F.element_at(given, p["name"]))
    fits = lambda p: F.coalesce(
        *(F.when(p["type"] == name, kind(p).rlike(pattern)) for name, pattern in JSON_TYPES.items()), F.lit(True)
    )
    names = F.map_keys(given)
    declared = F.transform(parameters, lambda p: p["name"])
    missing = F.filter(parameters, lambda p: F.coalesce(p["required"], F.lit(False)) & ~F.array_contains(names, p["name"]))
    wrong = F.filter(parameters, lambda p: F.array_contains(names, p["name"]) & ~fits(p))
    listed = F.concat(
        F.transform(missing, lambda p: F.concat(F.lit("missing "), p["name"])),
        F.transform(wrong, lambda p: F.concat(F.lit("type of "), p["name"])),
        F.transform(F.array_except(names, declared), lambda n: F.concat(F.lit("unknown "), n)),
    )
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are not an object")))
        .otherwise(F.array_sort(listed))
    )


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call or unclaimed result of every conversation.

    ``messages`` has ``conv_id``, ``turn``, ``text``, ``tool_calls`` (array of
    ``id``, ``name``, ``arguments`` as JSON text and ``after``, the id of a call
    it builds on) and ``tool_call_id`` (on results); other columns are ignored.
    ``schemas`` has ``name`` and ``parameters`` (array of ``name``, ``type``,
    ``required``).

    The result has ``conv_id``, ``call_id``, ``depth``, ``turn``, ``name``,
    ``status`` (``linked``, ``unanswered``, ``orphan`` for a result without a
    call, ``circular``), ``problems`` (empty if the arguments fit) and ``line``:
    canonical JSON with sorted keys and no spaces. Sorting a conversation by
    ``depth``, ``turn``, ``call_id`` puts every call after what it builds on.
    Of calls, results or schemas with one identifier the earliest counts, so
    repeated rows change nothing. Identifiers that are null link with nothing
    and are left out; so are messages with neither calls nor results.
    """
    calls = messages.select("conv_id", "turn", F.explode("tool_calls").alias("call")).where("call.id is not null")
    calls = (
        calls.groupBy("conv_id", F.col("call.id").alias("call_id"))
        .agg(F.min(F.struct("turn", "call.name", "call.arguments", "call.after")).alias("call"))
        .select(*KEY, "call.*")
        .where("conv_id is not null")
        .checkpoint()
    )
    results = (
        messages.where("tool_call_id is not null and conv_id is not null")
        .groupBy("conv_id", F.col("tool_call_id").alias("call_id"))
        .agg(F.min(F.struct(F.col("turn").alias("answered"), F.col("text").alias("result"))).alias("answer"))
        .select(*KEY, "answer.*")
    )
    tools = schemas.where("name is not null").groupBy("name").agg(F.min("parameters").alias("parameters"))
    asked = calls.join(calls_before(calls), KEY).withColumn("asked", F.lit(True))
    linked = (
        asked.join(results, KEY, "full").join(tools, "name", "left").withColumn("parsed", F.try_parse_json("arguments"))
    )
    status = (
        F.when(F.col("asked").isNull(), "orphan")
        .when(F.col("depth").isNull(), "circular")
        .when(F.col("answered").isNull(), "unanswered")
        .otherwise("linked")
    )
    call = F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name")
    line = F.to_json(F.struct(F.when(F.col("asked"), call).alias("call"), F.col("conv_id").alias("conversation"), "result"))
    problems = F.when(F.col("asked"), _problems(F.col("parsed"), F.col("parameters"))).otherwise(F.array().cast("array<string>"))
    return linked.select(
        *KEY, "depth", F.coalesce("turn", "answered").alias("turn"), "name", status.alias("status"), problems.alias("problems"), line.alias("line")
    )
