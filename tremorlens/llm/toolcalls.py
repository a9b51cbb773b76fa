"""Linking tool calls with their results in chat transcripts.

Chats may use a call id again, so calls and what refers to them are put in one
order by conversation, id and turn, and meet through the number of calls before
them. A call may name an earlier call whose result it uses; its place is the
length of that chain, found by pointer doubling, so calls sort after what they
depend on.
Arguments are checked against the tool's schema, and call and result leave as
one canonical JSON text: sorted keys, no spaces, no escapes beyond need.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.llm.running import running_totals
from tremorlens.llm.scratch import stored

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list,
          "object": dict, "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces; NaN and infinities are errors."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _no_repeats(pairs: list[tuple[str, object]]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("a key occurs twice")
    return found


def schema_error(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first breach of a JSON schema's type, enum, required, properties and items rules."""
    names = schema.get("type", list(_TYPES))
    names = [names] if isinstance(names, str) else names
    fits = any(isinstance(value, _TYPES[n]) and (n == "boolean" or not isinstance(value, bool))
               for n in names)
    if not fits:
        return f"{at} must be {' or '.join(names)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not one of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties", True) is False:
                return f"{at}.{name} is not known"
            if name in known and (found := schema_error(value[name], known[name], f"{at}.{name}")):
                return found
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            if found := schema_error(item, schema["items"], f"{at}[{i}]"):
                return found
    return None


@lru_cache(maxsize=4)
def _schemas(text: str) -> dict:
    return json.loads(text)


def _serialised(call_id: str | None, tool: str | None, arguments: str | None, result: str | None,
                schemas: dict) -> tuple[str | None, str | None]:
    """Canonical JSON and error; the JSON is null if the arguments can't be read."""
    try:
        value = json.loads(arguments or "{}", object_pairs_hook=_no_repeats)
        text = canonical({"id": call_id, "name": tool, "arguments": value, "result": result})
        text.encode()
    except (ValueError, RecursionError) as e:
        return None, f"arguments are not JSON: {type(e).__name__}"
    if tool not in schemas:
        return text, "unknown tool"
    return text, schema_error(value, schemas[tool])


# Order of the marks that share a conversation, an id and a turn. A call that names its own id means an earlier call.
_OWN_ID, _CALL, _AFTER, _RESULT = range(4)
_ID = ["conv_id", "call_id"]


def _marks(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Calls, mentions of calls and results by the id they bear, with ``before``: the calls ahead of each."""
    after = calls.where("after IS NOT NULL").select(
        "conv_id", F.col("after").alias("call_id"), "turn",
        F.when(F.col("after") == F.col("call_id"), _OWN_ID).otherwise(_AFTER).alias("kind"),
        F.col("row").alias("tie"), "row")
    answers = results.where("conv_id IS NOT NULL AND call_id IS NOT NULL AND turn IS NOT NULL").select(
        *_ID, "turn", F.lit(_RESULT).alias("kind"), F.xxhash64("result").alias("tie"), "result")
    marks = (calls.select(*_ID, "turn", F.lit(_CALL).alias("kind"),
                          F.xxhash64("tool", "arguments", "after").alias("tie"), "row")
             .unionByName(after).unionByName(answers, allowMissingColumns=True)
             .withColumn("one", (F.col("kind") == _CALL).cast("long")))
    order = [F.col(c) for c in (*_ID, "turn", "kind", "tie")]
    return stored(running_totals(marks, order, {"before": "one"}), "marks")


def _depths(own: DataFrame, marks: DataFrame) -> DataFrame:
    """``row, depth``: how many calls must come first; null within or after a cycle."""
    named = marks.where(F.col("kind").isin(_OWN_ID, _AFTER)).select(
        *_ID, F.col("row").alias("of"), "before", (F.col("before") - 1).alias("last"))
    last = own.select(*_ID, F.col("number").alias("last"), F.col("row").alias("earlier"))
    following = own.select(*_ID, F.col("number").alias("before"), F.col("row").alias("later"))
    ups = (named.join(last, [*_ID, "last"], "left").join(following, [*_ID, "before"], "left")
           .select(F.col("of").alias("row"), F.coalesce("earlier", "later").alias("up")))
    at = stored(own.select("row").join(ups, "row", "left").select(
        "row", "up", F.col("up").isNotNull().cast("long").alias("depth")), "depths")
    left, longest = at.where("up IS NOT NULL").count(), 1
    total = left
    while left and longest <= total:  # a chain without a cycle is at most as long as all links
        above = at.select(F.col("row").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        at = stored(at.join(above, "up", "left").select(
            "row", F.col("next").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "depths")
        left, longest = at.where("up IS NOT NULL").count(), 2 * longest
    return at.select("row", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Per call: its result, its place, whether its arguments are valid, and canonical JSON.

    ``calls`` has ``conv_id, turn, call_id, tool, arguments`` (JSON text) and
    ``after`` (the id of a call it depends on, or null); ``results`` has ``conv_id,
    turn, call_id, result``. ``schemas`` maps tool names to JSON schemas.

    Returns ``conv_id, call_id, turn, result_turn, depth, position, error, json``.
    ``position`` counts a conversation's calls from 0 by depth, then turn, then
    id. Every call gives one row. Its result is the first at or after its turn and
    before the next call with its id; a call without one has a null result and error
    ``no result``. Of calls that share id and turn one takes the result, the same on
    every run; the others have error ``repeated id`` unless their arguments have one.
    ``after`` means the latest call with that id up to the call's turn, or else the
    next one. Calls without an id can't be linked and keep error ``no id``. A call in
    a dependency cycle, or behind one, has error ``cycle`` and sorts last. An unknown
    ``after`` is no dependency.
    """
    calls = calls.select("conv_id", "turn", "call_id", "tool", "arguments", "after")
    named = stored(calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
                   .withColumn("row", F.monotonically_increasing_id()), "calls")
    marks = _marks(named, results)
    own = marks.where(F.col("kind") == _CALL).select(*_ID, "turn", "row", F.col("before").alias("number"))
    answers = (marks.where(F.col("kind") == _RESULT)
               .select(*_ID, F.col("turn").alias("answered"), "result", (F.col("before") - 1).alias("number"))
               .join(own.where("turn IS NOT NULL"), [*_ID, "number"])
               .groupBy("row").agg(F.min(F.struct(F.col("answered").alias("turn"), "result")).alias("answer")))
    # The last call of a turn takes the result; one that another follows in the same turn is a repeat.
    follower = own.select(*_ID, "turn", (F.col("number") - 1).alias("number"), F.lit(True).alias("repeated"))
    repeats = own.join(follower, [*_ID, "turn", "number"]).select("row", "repeated")
    linked = (named.join(answers, "row", "left").join(_depths(own, marks), "row", "left")
              .join(repeats, "row", "left").drop("row"))
    unnamed = calls.where("conv_id IS NULL OR call_id IS NULL").select(
        "conv_id", "call_id", "turn", "tool", "arguments", "after",
        F.lit(None).cast(answers.schema["answer"].dataType).alias("answer"),
        F.lit(0).cast("long").alias("depth"), F.lit(None).cast("boolean").alias("repeated"))
    text = canonical(schemas)

    def serialise(ids: pa.Array, tools: pa.Array, arguments: pa.Array, answers: pa.Array) -> pa.Array:
        rows = [_serialised(*(x.as_py() for x in row), _schemas(text))
                for row in zip(ids, tools, arguments, answers)]
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["json", "error"])
    made = F.arrow_udf(serialise, "json string, error string")(
        "call_id", "tool", "arguments", F.col("answer.result"))
    error = (F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "no id")
             .when(F.col("depth").isNull(), "cycle")
             .when(F.col("made.error").isNotNull(), F.col("made.error"))
             .when(F.col("repeated"), "repeated id")
             .when(F.col("answer").isNull(), "no result"))
    found = linked.unionByName(unnamed).withColumn("made", made).select(
        "conv_id", "call_id", "turn", F.col("answer.turn").alias("result_turn"), "depth",
        error.alias("error"), F.col("made.json").alias("json"))
    return _numbered(found)


def _numbered(found: DataFrame) -> DataFrame:
    """Number a conversation's calls, also where one conversation holds much of the table."""
    order = [F.col("conv_id").asc_nulls_last(), F.col("depth").asc_nulls_last(), F.col("turn"),
             F.col("call_id"), F.xxhash64("json", "error")]
    rows = running_totals(found.withColumn("one", F.lit(1)), order, {"position": "one"})
    starts = rows.groupBy("conv_id").agg(F.min("position").alias("start"))
    return (rows.join(starts.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")))
            .withColumn("position", F.col("position") - F.col("start"))
            .select("conv_id", "call_id", "turn", "result_turn", "depth", "position", "error", "json"))
