"""Linking of tool calls and results in chat logs, serialised as canonical JSON.

Calls and results are hash-joined by identifier, ordered so that a call follows every
call whose result it uses, checked against the tools' parameter schemas, and written as
JSON with sorted keys, no blanks and one form per number. Each output row is one call with its result, so a
conversation of any length is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.common import broadcast_counted, stored

# JSON types of a schema and the canonical values that satisfy them.
TYPE_PATTERNS = {
    "string": '^"',
    "integer": "^-?[0-9]+$",
    "number": "^-?[0-9]",
    "boolean": "^(true|false)$",
    "object": r"^\{",
    "array": r"^\[",
}
# A string, a number or what stands between them. Possessive, so that long strings need no stack.
JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'
NUMBER = r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$"


def canonical_number(token: Column) -> Column:
    """A JSON number written out: no exponent, no needless zero, no minus before zero."""
    part = lambda k: F.regexp_extract(token, NUMBER, k)
    digits, point = F.concat(part(2), part(3)), F.length(part(2)) + F.coalesce(part(4).try_cast("int"), F.lit(0))
    # Zeros on both sides put the decimal point inside the digits.
    before, after = F.greatest(-point, F.lit(0)), F.greatest(point - F.length(digits), F.lit(0))
    padded = F.concat(F.repeat(F.lit("0"), before), digits, F.repeat(F.lit("0"), after))
    whole = F.regexp_replace(F.left(padded, point + before), "^0+", "")
    fraction = F.regexp_replace(F.substring(padded, point + before + 1, F.length(padded)), "0+$", "")
    number = F.concat(F.when(whole == "", "0").otherwise(whole), F.when(fraction == "", "").otherwise(F.concat(F.lit("."), fraction)))
    return F.when(number == "0", number).otherwise(F.concat(part(1), number))


def canonical_json(value: Column) -> Column:
    """A variant as JSON text with sorted keys, no blanks and canonical numbers.

    Numbers of up to 38 digits without an exponent are exact; others are read as doubles.
    """
    tokens = F.regexp_extract_all(F.to_json(value), F.lit(JSON_TOKEN), F.lit(0))
    return F.array_join(F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]+[.eE]|^-0"), canonical_number(t)).otherwise(t)), "")


def order_calls(calls: DataFrame) -> DataFrame:
    """Add ``step``: 0 for calls that need no other, else 1 more than their latest need.

    ``calls`` has conv_id, call_id and ``needs`` (array of call ids of the conversation).
    Calls that need a missing call or each other in a circle get a null step. Each round
    replaces a need that has at most one open need itself by what that one needs, so a
    chain takes a number of rounds that grows with the logarithm of its length.
    """
    key = ["conv_id", "call_id"]
    needs = F.array_distinct(F.filter("needs", lambda need: need.isNotNull()))
    # A path without a need is closed: its length is a lower bound of the call's step.
    paths = calls.select(*key, F.explode_outer(needs).alias("need")).distinct()
    paths, done = stored(paths.withColumn("length", F.col("need").isNotNull().cast("long")), "call-paths"), -1
    while True:
        state = stored(paths.groupBy(key).agg(F.count("need").alias("open"), F.max("length").alias("step")), "call-steps")
        placed = state.where("open = 0")
        if (count := placed.count()) == done:
            return calls.join(placed.select(*key, F.col("step").cast("int")), key, "left")
        done = count
        onward = paths.join(state.where("open <= 1"), key, "left_semi").select("conv_id", F.col("call_id").alias("need"), F.col("need").alias("next"), F.col("length").alias("more"))
        joined = paths.join(onward, ["conv_id", "need"], "left")
        need = F.when(F.col("more").isNull(), F.col("need")).otherwise(F.col("next"))
        # Paths in a circle would double their length for ever.
        length = F.least(F.col("length") + F.coalesce("more", F.lit(0)), F.lit(1 << 40))
        paths = stored(joined.select(*key, need.alias("need"), length.alias("length")).groupBy(*key, "need").agg(F.max("length").alias("length")), "call-paths")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One canonical JSON line per tool call, with its result.

    ``calls``: conv_id, turn, call_id, tool, arguments (JSON text), needs (array of call ids).
    ``results``: conv_id, call_id, content; of repeated results the smallest text counts.
    ``schemas``: tool, parameter, type, required.
    Returns conv_id, turn, step, call_id, status and message. ``status`` is the first that
    holds of: invalid_json, unknown_tool, missing_argument, unknown_argument, wrong_type,
    unordered (a need that is missing or circular), no_result, ok. Rows whose conv_id or
    call_id is null are dropped, as nothing can be linked to them; equal rows count once.
    Whole numbers pass as integers in any form and size (``1e2``, ``1.0``). Without calls the
    result is empty.
    Sort by conv_id, turn, step and call_id to read a conversation in order.
    """
    calls = calls.where("conv_id is not null and call_id is not null").select("conv_id", "turn", "call_id", "tool", "arguments", "needs").distinct()
    answers = results.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    tools = schemas.where("tool is not null").groupBy("tool").agg(
        F.map_from_entries(F.collect_set(F.struct("parameter", "type"))).alias("types"),
        F.collect_set(F.when(F.col("required"), F.col("parameter"))).alias("required"),
    )
    tools = broadcast_counted(stored(tools, "tool-schemas"))
    linked = (
        order_calls(calls)
        .join(answers, ["conv_id", "call_id"], "left")
        .join(tools, "tool", "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("given", F.expr("try_cast(parsed as map<string, variant>)"))
    )
    pattern = F.create_map(*[F.lit(x) for pair in TYPE_PATTERNS.items() for x in pair])
    names = F.map_keys("given")
    wrong = F.exists(
        F.map_entries("given"),
        lambda e: ~F.coalesce(F.regexp(canonical_json(e["value"]), F.element_at(pattern, F.element_at(F.col("types"), e["key"]))), F.lit(False)),
    )
    status = (
        F.when(F.col("given").isNull(), "invalid_json")
        .when(F.col("types").isNull(), "unknown_tool")
        .when(F.size(F.array_except("required", names)) > 0, "missing_argument")
        .when(F.size(F.array_except(names, F.map_keys("types"))) > 0, "unknown_argument")
        .when(wrong, "wrong_type")
        .when(F.col("step").isNull(), "unordered")
        .when(F.col("answered").isNull(), "no_result")
        .otherwise("ok")
    )
    # The keys "arguments", "id", "name" and "result" are in order; null values are left out.
    rest = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("content").alias("result")))
    arguments = F.when(F.col("given").isNotNull(), F.concat(F.lit('"arguments":'), canonical_json(F.col("parsed")), F.lit(",")))
    message = F.concat(F.lit("{"), F.coalesce(arguments, F.lit("")), F.substring(rest, 2, 2**31 - 1))
    return linked.select("conv_id", "turn", "step", "call_id", status.alias("status"), message.alias("message"))
