"""Links tool calls to their results and writes them as canonical JSON records for chat training data.

Calls and results meet in a hash join on the conversation and the call's identifier. A call may use the
result of another one; its ``step`` is the number of calls it has to wait for in a row, so ordering a
conversation by (``step``, ``turn``, ``call_id``) is a topological order. Arguments are checked against the
tool's schema.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.texts import per_text
from tillpoint.session import work_root

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
         "null": type(None)}
ID = ["conv_id", "call_id"]
REST = ["turn", "name", "arguments", "after", "content"]


def canonical_json(value) -> str:
    """Sorted names, no blanks, characters as they are: equal values give equal texts. Halves of a character
    pair, which no text can hold, stay escaped."""
    return _escape_halves(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _escape_halves(text: str) -> str:
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def schema_fault(value, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which a value departs from a JSON schema (``type``, ``enum``, ``minimum``,
    ``maximum``, ``required``, ``properties``, ``additionalProperties``, ``items``), or None."""
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind != "boolean"):
        return f"{at}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not one of the allowed values"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if missing := [name for name in schema.get("required", ()) if name not in value]:
            return f"{at}.{missing[0]}: missing"
        if schema.get("additionalProperties") is False and (more := sorted(set(value) - set(known))):
            return f"{at}.{more[0]}: unknown"
        parts = ((f"{at}.{name}", value[name], own) for name, own in known.items() if name in value)
    elif isinstance(value, list) and "items" in schema:
        parts = ((f"{at}[{i}]", item, schema["items"]) for i, item in enumerate(value))
    else:
        return None
    return next((fault for name, item, own in parts if (fault := schema_fault(item, own, name))), None)


def _check_record(schemas: dict[str, dict]):
    def check(record: bytes) -> tuple:
        call = json.loads(record)
        try:
            arguments = json.loads(call.get("arguments") or "{}", parse_constant=_no_number)
            canonical_json(arguments)
        except (ValueError, RecursionError):  # no JSON, a number out of range, or nested too deeply
            fault = "arguments: not JSON"
        else:
            call["arguments"] = arguments
            schema = schemas.get(call.get("name"))
            fault = "name: unknown tool" if schema is None else schema_fault(call["arguments"], schema)
        return fault and _escape_halves(fault), canonical_json(call)

    return per_text("fault string, record string", check)


def _no_number(text: str):
    raise ValueError(text)


def call_steps(calls: DataFrame) -> DataFrame:
    """``calls`` (``conv_id``, ``call_id``, ``after``) with ``step``: how many calls come before one in a row.

    Each round doubles the distance that a call looks back, so a chain of n calls takes log n rounds. Calls
    on a circle, or behind one, have a null ``step``; an ``after`` that names no call counts as none.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    state = calls.select(*ID, "after").join(known, ["conv_id", "after"], "left").select(
        *ID, F.expr("if(known, after, null)").alias("back"),
        F.expr("if(known, 1L, 0L)").alias("step")).checkpoint()
    total, rounds = state.count(), 0
    while (1 << rounds) <= total and not state.where("back is not null").isEmpty():
        ahead = state.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("further"),
                             F.col("step").alias("more"))
        state = state.join(ahead, ["conv_id", "back"], "left").select(
            *ID, F.col("further").alias("back"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")).checkpoint()
        rounds += 1
    return state.select(*ID, F.expr("if(back is null, step, null)").alias("step"))


def _awaited(calls: DataFrame) -> DataFrame:
    """Calls as ``call_steps`` takes them, where identifier and number ``nth`` together name a call.

    An ``after`` means the latest call with that identifier at an earlier turn, or its first without one.
    """
    call = F.struct("call_id", "nth")
    nothing = F.lit(None).cast("struct<call_id: string, nth: int>")
    named = calls.select("conv_id", F.col("call_id").alias("named"), "turn", F.lit(1).alias("place"), "nth", nothing.alias("call"))
    uses = calls.where("after is not null").select(
        "conv_id", F.col("after").alias("named"), "turn", F.lit(0).alias("place"), F.lit(None).cast("int").alias("nth"), call.alias("call"))
    before = Window.partitionBy("conv_id", "named").orderBy("turn", "place").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.coalesce(F.last("nth", ignorenulls=True).over(before), F.lit(1))
    found = named.union(uses).withColumn("latest", latest).where("call is not null").select(
        "conv_id", F.col("call").alias("call_id"), F.struct(F.col("named").alias("call_id"), F.col("latest").alias("nth")).alias("after"))
    return found.union(calls.where("after is null").select("conv_id", call, nothing))


def link_tool_calls(events: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call or stray result of ``events``.

    ``events``: ``conv_id``, ``turn``, ``kind`` (``call`` or ``result``), ``call_id``, ``name``,
    ``arguments`` (JSON text), ``after`` (the call whose result this one uses) and ``content`` (of a result).
    The rows have ``status`` (``linked``, ``unanswered`` or ``orphan``, a result without a call), ``step``,
    ``fault`` (null when the arguments keep the schema) and the canonical ``record``. Where a conversation uses
    an identifier again, its nth call by turn meets its nth result; repeated rows count once. Events without
    conversation or identifier have the status ``unidentified`` and no step. Events of another kind are left out.
    """
    work_root(events.sparkSession)
    events = events.where("kind in ('call', 'result')").select(*ID, "kind", *REST)
    known = events.dropna(subset=ID).repartition(*ID).distinct()
    known = known.withColumn("nth", F.row_number().over(Window.partitionBy(*ID, "kind").orderBy(*REST)))
    calls = known.where("kind = 'call'").select(*ID, "nth", *REST[:-1], F.lit(True).alias("called")).checkpoint()
    results = known.where("kind = 'result'").select(*ID, "nth", F.struct("turn", "content").alias("result"))
    steps = call_steps(_awaited(calls)).select("conv_id", "call_id.*", "step")
    status = F.when(F.col("called").isNull(), "orphan").when(F.col("result").isNull(), "unanswered").otherwise("linked")
    linked = calls.join(steps, [*ID, "nth"]).join(results.hint("shuffle_hash"), [*ID, "nth"], "full").select(
        *ID, F.coalesce("turn", "result.turn").alias("turn"), "step", *REST[1:-1], "result.content",
        F.coalesce("called", F.lit(False)).alias("called"), status.alias("status"))
    loose = events.where("conv_id is null or call_id is null").select(
        *ID, "turn", F.lit(None).cast("long").alias("step"), *REST[1:], (F.col("kind") == "call").alias("called"),
        F.lit("unidentified").alias("status"))
    record = F.to_json(F.struct(F.col("call_id").alias("id"), "name", "arguments", "after", F.col("content").alias("result")))
    return linked.union(loose).select(
        *ID, "turn", "step", "name", "status", "called", _check_record(schemas)(record).alias("checked"),
    ).select(*ID, "turn", "step", "name", "status", F.expr("if(called, checked.fault, null)").alias("fault"), "checked.record")
