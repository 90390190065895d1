"""Chat records with linked tool calls, as canonical JSON lines.

A conversation's assistant messages may call tools, and tool messages answer by a call's identifier. Calls are
joined to their results, ordered so that a call comes after all calls whose results it uses, and checked against
the tools' argument lists. Everything is DataFrame expressions and joins by conversation and call.

One line is made for each message and each call, never one for a whole conversation, so long ones stay divided.

Defined cases: a null text is empty. A call whose arguments are no JSON object, lack a required argument, hold
an unknown one or one of a wrong type, or name an unknown tool, is kept with its ``problem``. So is a call that
waits for itself through others (``cycle``), or uses a call that the conversation lacks up to its turn (``missing
call``). Identifiers may come again: a result answers the latest turn that called by its identifier, and ``${id}``
means the latest such call. Later calls with a known identifier are marked ``repeated identifier``, those without
one ``no identifier``. Results without a call are dropped as they answer nothing, as are null entries of ``calls``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.llm.working import kept

REFERENCE = "\\$\\{([^}]+)\\}"


def canonical_json(text):
    """JSON text with its keys in order and without white space; null if it is no valid JSON."""
    return F.to_json(F.try_parse_json(text))


def checked_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Add canonical ``arguments`` and ``problem`` (null if valid) to calls.

    ``tools`` has name and ``parameters``, an array of structs (name, type, required). Types are those of JSON:
    string, integer, number, boolean, object, array.
    """
    parsed = F.try_variant_get(F.try_parse_json("arguments"), "$", "map<string,variant>")
    given = calls.withColumn("_given", parsed).join(
        tools.select(F.col("name").alias("_tool"), "parameters"), F.col("name") == F.col("_tool"), "left")
    kinds = F.transform_values("_given", lambda _, value: F.schema_of_variant(value))
    given = given.withColumn("_kinds", kinds)

    def fits(kind, wanted):
        return (F.when(wanted == "string", kind == "STRING").when(wanted == "integer", kind == "BIGINT")
                .when(wanted == "number", kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")).when(wanted == "boolean", kind == "BOOLEAN")
                .when(wanted == "object", kind.startswith("OBJECT")).when(wanted == "array", kind.startswith("ARRAY")))

    lacks = F.exists("parameters", lambda p: p["required"] & ~F.map_contains_key("_given", p["name"]))
    wrong = F.exists("parameters", lambda p: ~F.coalesce(fits(F.element_at("_kinds", p["name"]), p["type"]), F.lit(True)))
    unknown = F.size(F.array_except(F.map_keys("_given"), F.col("parameters")["name"])) > 0
    problem = (F.when(F.col("_tool").isNull(), "unknown tool").when(F.col("_given").isNull(), "arguments are no object")
               .when(lacks, "missing argument").when(unknown, "unknown argument").when(wrong, "wrong type"))
    return given.withColumn("problem", problem).withColumn(
        "arguments", F.coalesce(canonical_json(F.col("arguments")), "arguments")).drop("_given", "_tool", "_kinds", "parameters")


def ordered_calls(calls: DataFrame) -> DataFrame:
    """Add a ``key`` for every call, ``depth`` and ``lacking``.

    A call uses another when its arguments hold ``${identifier}``. ``depth`` is 0 for calls that use no result, else
    one more than the deepest call they use. Calls in or behind a cycle, and those that use a call the conversation
    lacks (``lacking``), never get a depth.
    """
    uses = F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))
    calls = kept(calls.withColumns({"uses": F.coalesce(uses, F.array().cast("array<string>")), "key": F.monotonically_increasing_id()}))
    # Uses stand among the calls of the identifier they name, and each takes the latest call up to its turn.
    named = calls.where("call_id is not null").select(
        "conv_id", "call_id", "turn", F.struct("turn", "place", "key").alias("call"), F.lit(None).cast("long").alias("user"))
    using = calls.select("conv_id", F.explode("uses").alias("call_id"), "turn", F.lit(None).cast(named.schema["call"].dataType).alias("call"),
                         F.col("key").alias("user"))
    latest = F.max("call").over(Window.partitionBy("conv_id", "call_id").orderBy("turn"))
    edges = kept(named.unionByName(using).withColumn("used", latest["key"]).where("user is not null").select(F.col("user").alias("key"), "used"))
    done = kept(calls.where(F.size("uses") == 0).select("key", F.lit(0).alias("depth")))
    waiting = kept(edges.select("key").distinct())
    depth = 0
    while not waiting.isEmpty():
        depth += 1
        known = done.select(F.col("key").alias("used"), F.lit(1).alias("known"))
        open_calls = edges.join(waiting, "key").join(known, "used", "left")
        ready = open_calls.groupBy("key").agg(F.count("*").alias("n"), F.count("known").alias("known"))
        ready = kept(ready.where("n = known").select("key", F.lit(depth).alias("depth")))
        if ready.isEmpty():
            break
        done = kept(done.unionByName(ready))
        waiting = kept(waiting.join(ready, "key", "left_anti"))
    lacking = edges.where("used is null").select("key", F.lit(True).alias("lacking")).distinct()
    return calls.join(done, "key", "left").join(lacking, "key", "left")


def answered_calls(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Add ``result`` and ``repeated`` to calls; ``results`` has conv_id, turn, call_id and result.

    Results belong to the latest turn that called by their identifier. Where it did so several times, they go to
    these calls in turn.
    """
    call = F.struct(*[c for c in calls.columns if c not in ("conv_id", "turn", "call_id")])
    asked = calls.select("conv_id", "turn", "call_id", F.when(F.col("call_id").isNull(), F.col("key")).alias("own"), call.alias("call"),
                         F.lit(None).cast("string").alias("result"), F.lit(0).alias("kind"), F.struct("place", "key").alias("place"))
    given = results.select("conv_id", "turn", "call_id", F.lit(None).cast("long").alias("own"), F.lit(None).cast(asked.schema["call"].dataType).alias("call"),
                           "result", F.lit(1).alias("kind"), F.lit(None).cast(asked.schema["place"].dataType).alias("place"))
    group = ["conv_id", "call_id", "own"]
    order = Window.partitionBy(*group).orderBy("turn", "kind", "place", "result")
    events = asked.unionByName(given).withColumns({
        "called": F.max(F.when(F.col("kind") == 0, F.col("turn"))).over(order),
        "repeated": F.count("call").over(order.rowsBetween(Window.unboundedPreceding, -1)) > 0})
    nth = F.row_number().over(Window.partitionBy(*group, "called", "kind").orderBy("turn", "place", "result"))
    pairs = events.withColumn("nth", nth).groupBy(*group, "called", "nth").agg(
        F.first("call", ignorenulls=True).alias("call"), F.first("result", ignorenulls=True).alias("result"),
        F.first(F.when(F.col("kind") == 0, F.col("repeated")), ignorenulls=True).alias("repeated"))
    return pairs.where("call is not null").select("conv_id", F.col("called").alias("turn"), "call_id", "call.*", "result", "repeated")


def chat_lines(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Canonical JSON lines of conversations, in the order of conv_id, turn, step and call_id.

    ``messages`` has conv_id, turn, role, text, ``calls`` (an array of structs call_id, name, arguments) and
    ``answers`` (the identifier that a tool message answers). A message has step 0; its calls follow, each with
    its result, from step 1 on by depth.
    """
    text = F.coalesce("text", F.lit(""))
    spoken = messages.where(F.col("role").isNull() | (F.col("role") != "tool"))
    lines = spoken.select("conv_id", "turn", F.lit(0).alias("step"), F.lit(None).cast("string").alias("call_id"),
                          F.lit(None).cast("string").alias("problem"),
                          F.to_json(F.struct(text.alias("content"), "role")).alias("line"))
    calls = messages.select("conv_id", "turn", F.posexplode("calls").alias("place", "call"))
    calls = calls.where("call is not null").select("conv_id", "turn", "place", "call.call_id", "call.name", "call.arguments")
    results = messages.where((F.col("role") == "tool") & F.col("answers").isNotNull()).select(
        "conv_id", "turn", F.col("answers").alias("call_id"), text.alias("result"))
    linked = answered_calls(ordered_calls(checked_calls(calls, tools)), results)
    named = F.col("call_id").isNotNull()
    problem = F.coalesce("problem", F.when(F.col("lacking"), "missing call").when(F.col("depth").isNull(), "cycle")
                         .when(named & F.col("result").isNull(), "no result"))
    identifier = F.when(~named, "no identifier").when(F.col("repeated"), "repeated identifier")
    problem = F.nullif(F.concat_ws(", ", problem, identifier), F.lit(""))
    line = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name", "result"))
    return lines.unionByName(linked.select("conv_id", "turn", (F.coalesce("depth", F.lit(0)) + 1).alias("step"), "call_id",
                                           problem.alias("problem"), line.alias("line")))
