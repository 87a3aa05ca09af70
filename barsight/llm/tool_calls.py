"""Link tool calls in chats with their results and write them as training lines.

Calls and results arrive as separate rows that name each other by identifier, and a
call may wait for the result of another.  Calls are joined to results, put in an
order in which every call follows the one it waits for, checked against the schema
of their tool, and written as JSON whose keys are always in the same order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsight.sources.staging import stage

# What the type of a JSON value must start with, by the schema's type name.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DECIMAL|DOUBLE)",
              "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}


def _depths(calls: DataFrame) -> DataFrame:
    """(chat, id, depth, stuck): how many calls each call waits for, one after another.

    Each round doubles the stretch of the waiting chain that a row has covered, so
    the rounds grow with the logarithm of the longest chain.  Calls still going after
    that wait for each other in a circle and are ``stuck``.
    """
    ahead = calls.select("chat", "id", F.col("waits_for").alias("next"))
    known = calls.select(F.col("chat").alias("c"), F.col("id").alias("i"))
    links = stage(ahead.join(known, (F.col("chat") == F.col("c")) & (F.col("next") == F.col("i")),
                             "left")
                  .select("chat", "id", F.col("i").alias("next"),
                          F.when(F.col("i").isNull(), 0).otherwise(1).cast("long").alias("depth")),
                  "tool-order")
    most = links.count()
    covered = 1
    while covered <= most and not links.filter("next IS NOT NULL").isEmpty():
        jump = links.select(F.col("chat").alias("c"), F.col("id").alias("i"),
                            F.col("next").alias("further"), F.col("depth").alias("more"))
        links = stage(links.join(jump, (F.col("chat") == F.col("c")) & (F.col("next") == F.col("i")),
                                 "left")
                      .select("chat", "id", F.col("further").alias("next"),
                              (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")),
                      "tool-order")
        covered *= 2
    stuck = F.col("next").isNotNull()
    return links.select("chat", "id", F.when(~stuck, F.col("depth")).alias("depth"),
                        stuck.alias("stuck"))


def _fits(arguments: Column, tool: Column, schemas: Mapping[str, Mapping[str, str]]) -> Column:
    """Whether the arguments are an object with just the schema's keys and types."""
    kinds = F.transform_values(F.expr("try_cast(args AS map<string, variant>)"),
                               lambda _, v: F.schema_of_variant(v))
    fits = F.lit(False)
    for name, fields in schemas.items():
        right = F.size(kinds) == len(fields)
        for field, kind in fields.items():
            right = right & F.coalesce(F.element_at(kinds, field).rlike("^" + JSON_TYPES[kind]),
                                       F.lit(False))
        fits = F.when(tool == name, right).otherwise(fits)
    return F.coalesce(fits & F.schema_of_variant(arguments).startswith("OBJECT"), F.lit(False))


def link_tool_calls(calls: DataFrame, results: DataFrame,
                    schemas: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One row per call, and per result without a call, with its canonical JSON line.

    ``calls`` has conv_id, turn, call_id, tool, arguments (JSON text) and waits_for (a
    call_id or null); ``results`` has conv_id, turn, call_id and content.  Other
    columns are ignored.  Rows without conv_id or call_id cannot be linked and are
    left out.  Of repeated identifiers the first by turn counts, then the smaller
    text.  ``depth`` is the number of calls that must come before; ordering a chat by
    depth, turn and call_id puts every call after the one it waits for.  ``status``
    is ok, or the first problem found: no_call, circular, bad_arguments, no_result.
    """
    key = [F.col("conv_id").alias("chat"), F.col("call_id").alias("id")]
    linked = "conv_id IS NOT NULL AND call_id IS NOT NULL"
    one_call = stage(calls.filter(linked).groupBy(*key).agg(
        F.min(F.struct("turn", "tool", "arguments", "waits_for")).alias("call"))
        .select("chat", "id", "call.*"), "tool-calls")
    one_result = results.filter(linked).groupBy(*key).agg(
        F.min(F.struct("turn", "content")).alias("result"))
    joined = (one_call.withColumn("called", F.lit(True)).join(_depths(one_call), ["chat", "id"])
              .join(one_result, ["chat", "id"], "full")
              .withColumn("args", F.try_parse_json("arguments")))
    status = (F.when(F.col("called").isNull(), "no_call").when(F.col("stuck"), "circular")
              .when(~_fits(F.col("args"), F.col("tool"), schemas), "bad_arguments")
              .when(F.col("result").isNull(), "no_result").otherwise("ok"))
    line = F.to_json(F.struct(
        F.col("args").alias("arguments"), F.col("id").alias("id"), F.col("tool").alias("name"),
        F.col("result.content").alias("result"), F.col("waits_for").alias("waits_for")))
    return joined.select(
        F.col("chat").alias("conv_id"), F.col("id").alias("call_id"),
        F.coalesce("turn", "result.turn").alias("turn"), "depth", "tool", status.alias("status"),
        line.alias("line"))
