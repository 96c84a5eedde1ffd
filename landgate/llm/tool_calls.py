"""Tool calls for chat training data: linked to their results, ordered, validated and serialised.

Calls and results arrive as separate events that name the event they follow. Each call is joined with its
result by identifier. Events are put in topological order by their distance from the start of the
conversation, found by pointer jumping, so a chain of n events takes log(n) rounds. Arguments are
checked against the tool's declared parameters, and every event is written as canonical JSON: keys
sorted, no white space.

Everything here is built from DataFrame functions. Every event gives one row, and what is odd about it is
named in ``problems``: a call without a result, a result without a call, an unknown tool, broken JSON, an identifier
that other events have too, or none. Rows equal in every column count once. An event that follows a missing
event starts a chain; events on a cycle, or without a conversation or identifier, have a null ``depth``.
Events that share an identifier share a place: behind the smallest of the events they name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landgate.session import bounded_broadcast, materialize

ID = ["conv_id", "event_id"]
# Declared parameter types and the variant types that satisfy them.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY<.*", "object": "OBJECT<.*"}


def places(events: DataFrame) -> DataFrame:
    """One row per conversation and event identifier: what it ``follows`` and how many events have it."""
    known = events.where("conv_id is not null and event_id is not null")
    return known.groupBy(*ID).agg(F.min("follows").alias("follows"), F.count("*").alias("n_events"))


def depths(events: DataFrame) -> DataFrame:
    """(conv_id, event_id, depth): how many of the ``places`` each one follows, directly or not.

    Every round doubles the distance that each event's pointer spans. Pointers that are still
    open after as many rounds as the longest possible chain needs lie on a cycle.
    """
    known = events.select(*ID, F.lit(True).alias("known"))
    ahead = events.select(*ID, F.col("follows").alias("up"))
    starts = known.select(F.col("conv_id"), F.col("event_id").alias("up"), "known")
    state = ahead.join(starts, ["conv_id", "up"], "left").select(
        *ID, F.when(F.col("known"), F.col("up")).alias("up"))
    state = materialize(state.withColumn("depth", F.when(F.col("up").isNull(), 0).otherwise(1).cast("long")))
    rounds = state.count().bit_length()
    for _ in range(rounds):
        if state.where("up is not null").isEmpty():
            break
        target = state.select("conv_id", F.col("event_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        done, open_ = state.where("up is null"), state.where("up is not null")
        moved = open_.join(target, ["conv_id", "up"]).select(*ID, F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"))
        state = materialize(done.unionByName(moved))
    return state.select(*ID, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, as sorted texts.

    ``parameters`` is an array of (name, type, required) structs; ``arguments`` a map of variants.
    """
    names = F.transform(parameters, lambda p: p["name"])
    given = F.map_keys(arguments)
    unknown = F.transform(F.array_except(given, names), lambda n: F.concat(F.lit("unknown argument "), n))
    absent = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.array_contains(given, p["name"])),
                         lambda p: F.concat(F.lit("missing argument "), p["name"]))
    allowed = F.create_map([F.lit(x) for pair in TYPES.items() for x in pair])

    def mistyped(p: Column) -> Column:
        fits = F.regexp_like(F.schema_of_variant(arguments[p["name"]]), F.concat(F.lit("^("), allowed[p["type"]], F.lit(")$")))
        return F.array_contains(given, p["name"]) & ~F.coalesce(fits, F.lit(False))

    wrong = F.transform(F.filter(parameters, mistyped), lambda p: F.concat(F.lit("argument "), p["name"], F.lit(" is not "), p["type"]))
    return F.array_sort(F.concat(unknown, absent, wrong))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call or result, with its place in the conversation and its canonical JSON.

    ``calls``: conv_id, event_id, follows, call_id, name, arguments (JSON text). ``results``: conv_id,
    event_id, follows, call_id, content. ``tools``: name, parameter, type, required (a row without a
    parameter declares a tool that takes none).

    Returns conv_id, ``depth`` (sort a conversation by it, then by event_id), event_id, ``kind``, call_id,
    ``linked``, ``problems`` and ``json``.
    """
    calls = materialize(calls.select(*ID, "follows", "call_id", "name", "arguments").distinct())
    results = materialize(results.select(*ID, "follows", "call_id", "content").distinct())
    parameter = F.when(F.col("parameter").isNotNull(), F.struct(
        F.col("parameter").alias("name"), "type", F.coalesce("required", F.lit(False)).alias("required")))
    declared = tools.groupBy("name").agg(F.array_sort(F.collect_set(parameter)).alias("parameters"))

    pair = ["conv_id", "call_id"]
    answered = results.where("call_id is not null").select(*pair).distinct().withColumn("linked", F.lit(True))
    asked = calls.where("call_id is not null").select(*pair).distinct().withColumn("linked", F.lit(True))
    parsed = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT<"), F.lit(False))
    checked = calls.join(answered.hint("shuffle_hash"), pair, "left").join(bounded_broadcast(declared), "name", "left")
    checked = checked.withColumn("value", F.when(is_object, parsed))
    problems = F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool"))) \
        .when(F.col("value").isNull(), F.array(F.lit("arguments are no JSON object"))) \
        .otherwise(argument_problems(F.col("value").cast("map<string,variant>"), F.col("parameters")))
    linked = F.coalesce("linked", F.lit(False))
    call_json = F.concat(F.lit('{"arguments":'), F.coalesce(F.to_json("value"), F.lit("null")), F.lit(',"id":'), _json("call_id"),
                         F.lit(',"name":'), _json("name"), F.lit(',"type":"tool_call"}'))
    result_json = F.concat(F.lit('{"content":'), _json("content"), F.lit(',"id":'), _json("call_id"), F.lit(',"type":"tool_result"}'))
    one = checked.select(*ID, "follows", F.lit("call").alias("kind"), "call_id", linked.alias("linked"),
                         F.array_append(problems, F.when(~linked, F.lit("no result"))).alias("problems"), call_json.alias("json"))
    two = results.join(asked.hint("shuffle_hash"), pair, "left").select(
        *ID, "follows", F.lit("result").alias("kind"), "call_id", linked.alias("linked"),
        F.array(F.when(~linked, F.lit("no call"))).alias("problems"), result_json.alias("json"))
    events = materialize(one.unionByName(two))
    each = materialize(places(events))
    events = events.drop("follows").join(each.join(depths(each), ID), ID, "left")
    identifier = F.when(F.col("n_events").isNull(), "no identifier").when(F.col("n_events") > 1, "shared identifier")
    events = events.withColumn("problems", F.array_compact(F.array_append("problems", identifier)))
    return events.select("conv_id", "depth", "event_id", "kind", "call_id", "linked", "problems", "json")


def _json(column: str) -> Column:
    """A text column as a JSON string, or ``null``."""
    whole = F.to_json(F.array(column))
    return F.substring(whole, F.lit(2), F.length(whole) - 2)
