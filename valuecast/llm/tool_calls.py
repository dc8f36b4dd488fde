"""Tool calls of chat logs, linked to their results and written as JSON.

Logs hold calls and results as separate messages, in the order of delivery.
Each call is joined to its result, placed after the calls whose results it uses,
checked against the tool's parameters and written in one canonical form.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecast.llm.storage import stored

#: A tool's parameters: name, and type with a trailing ``?`` if optional.
Schema = Mapping[str, str]

_TYPES = {"string": "^STRING", "integer": "^BIGINT", "number": "^(BIGINT|DECIMAL|DOUBLE)",
          "boolean": "^BOOLEAN", "array": "^ARRAY", "object": "^OBJECT"}


def _problems(schemas: Mapping[str, Schema], name: Column, text: Column,
              parsed: Column) -> Column:
    """What is wrong with a call's arguments, as an array of short messages."""
    found = F.array(F.concat(F.lit("unknown tool "), F.coalesce(name, F.lit("null"))))
    for tool, schema in schemas.items():
        checks = []
        for parameter, kind in schema.items():
            has = F.schema_of_variant(F.variant_get(parsed, f"$['{parameter}']", "variant"))
            absent = has.isNull() | (has == "VOID")
            if not kind.endswith("?"):
                checks.append(F.when(absent, f"missing {parameter}"))
            checks.append(F.when(~absent & ~has.rlike(_TYPES[kind.rstrip("?")]),
                                 f"{parameter} is no {kind.rstrip('?')}"))
        unknown = F.array_except(F.json_object_keys(text), F.array(*map(F.lit, schema)))
        extra = F.transform(F.coalesce(unknown, F.array().cast("array<string>")),
                            lambda key: F.concat(F.lit("unknown "), key))
        of_tool = F.concat(F.array_compact(F.array(*checks, F.lit(None).cast("string"))), extra)
        found = F.when(name == tool, of_tool).otherwise(found)
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    return F.when(F.coalesce(is_object, F.lit(False)), found).otherwise(
        F.array(F.lit("arguments are no JSON object")))


def _steps(calls: DataFrame) -> DataFrame:
    """How many calls stand before each one on the way to its first ancestor.

    Every turn doubles the distance that a call looks back, so a chain of n
    calls takes log2(n) turns.  Calls on a circle never reach a first ancestor;
    their ``step`` is null."""
    known = calls.select("conv_id", F.col("call_id").alias("up"))
    linked = (calls.select("conv_id", "call_id", F.col("parent_id").alias("up"))
              .join(known.withColumn("known", F.lit(True)), ["conv_id", "up"], "left")
              .select("conv_id", "call_id", F.when(F.col("known"), F.col("up")).alias("up"),
                      F.col("known").isNotNull().cast("long").alias("step")))
    linked, total, reach = stored(linked, "steps"), calls.count(), 1
    while reach < 2 * total and not linked.where("up is not null").isEmpty():
        above = linked.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("top"),
                              F.col("step").alias("more"))
        linked = stored(
            linked.join(above, ["conv_id", "up"], "left")
            .select("conv_id", "call_id", F.col("top").alias("up"),
                    (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")), "steps")
        reach *= 2
    return linked.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("step"))
                         .alias("step"))


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Schema]) -> DataFrame:
    """One row per tool call in ``messages``, with its result.

    ``messages`` needs ``conv_id``, ``turn``, ``role`` (``call`` or ``result``;
    others are ignored), ``call_id``, ``parent_id`` (the call whose result this
    one uses, if any), ``name`` and ``content`` (a call's arguments as JSON, or
    a result's text).

    Returns ``conv_id``, ``call_id``, ``turn``, ``step`` (sorting a conversation
    by step, turn and id puts every call after those it depends on; null on a
    circle of calls), ``problems`` (array of strings, empty if the arguments fit
    the schema) and ``json``: the call with its result, keys sorted at all
    levels, without white space.  Of several calls, or results, with the same
    identifier in a conversation the first turn counts.  Results without a call
    are returned too, with a null ``step`` and the problem ``no call``.  Calls and
    results without a ``conv_id`` or ``call_id`` can't be linked: each one is a row of
    its own, with a null ``step`` and the problem ``no conversation`` or ``no
    identifier``.  A null ``turn`` becomes -1, before all others.
    """
    key = ["conv_id", "call_id"]
    rows = messages.where("role in ('call', 'result')").select(
        F.col("conv_id").cast("string").alias("conv_id"), F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
        "role", F.col("call_id").cast("string").alias("call_id"), "parent_id", "name", "content")
    linkable = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    known = rows.where(linkable)
    first = F.min(F.struct("turn", "name", "content", "parent_id")).alias("first")
    calls = stored(known.where("role = 'call'").groupBy(key).agg(first)
                   .select(*key, "first.*"), "calls")
    results = (known.where("role = 'result'").groupBy(key).agg(first)
               .select(*key, F.col("first.turn").alias("result_turn"),
                       F.col("first.content").alias("result")))
    linked = (calls.join(results.hint("shuffle_hash"), key, "left").join(_steps(calls), key)
              .withColumn("arguments", F.try_parse_json("content")))
    linked = linked.withColumn("problems", _problems(
        schemas, F.col("name"), F.col("content"), F.col("arguments")))
    orphans = (results.join(calls.select(key), key, "left_anti")
               .select(*key, F.col("result_turn").alias("turn"), F.lit(None).cast("long").alias("step"),
                       F.array(F.lit("no call")).alias("problems"), F.lit(None).cast("string").alias("name"),
                       F.try_parse_json(F.lit(None).cast("string")).alias("arguments"), "result"))
    is_call = F.col("role") == "call"
    alone = rows.where(~linkable).withColumn("arguments", F.try_parse_json(F.when(is_call, F.col("content"))))
    unlinked = F.array_compact(F.array(F.when(F.col("conv_id").isNull(), "no conversation"),
                                       F.when(F.col("call_id").isNull(), "no identifier")))
    alone = (alone.withColumn("problems", F.when(is_call, F.concat(unlinked, _problems(
        schemas, F.col("name"), F.col("content"), F.col("arguments")))).otherwise(unlinked))
        .withColumn("step", F.lit(None).cast("long")).withColumn("result", F.when(~is_call, F.col("content"))))
    columns = [*key, "turn", "step", "problems", "name", "arguments", "result"]
    record = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name", "result"))
    return (linked.select(columns).union(orphans.select(columns)).union(alone.select(columns))
            .select(*key, "turn", "step", "problems", record.alias("json")))
