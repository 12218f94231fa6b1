"""Chat turns with tool calls, linked to their results and written as canonical JSON.

Calls and results meet in a hash join on (conv_id, call_id).  A call may name
the call whose result it uses (``after_id``).  Its depth, the number of calls before it,
orders calls so that none precedes what it uses; depths come from pointer
doubling, whose rounds grow with the logarithm of the longest chain.
Arguments are validated against the tool's schema, and every message is
serialised with sorted keys and no optional white space.

One result row per call keeps a conversation of any length out of a single
task: sorted by (depth, turn, call_id), the rows are the conversation's
tool trace.  Turns that are neither call nor result are rows of their own, so
the rows together hold the whole conversation.

Defined results for odd input: a call without a result has status ``no_result``, a
result without a call ``no_call``; of a repeated id the first call and the
first result by turn, then text, are linked, and every other one is a row of its
own with status ``repeated_id``; calls and results whose conv_id or call_id is
null match nothing and have status ``no_id``; a call that uses an unknown call has
depth 0; one in a circle of calls, or not linked, has a null depth.
"""

from __future__ import annotations

import json
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.arrow import map_rows
from tickflow.sources.tables import materialize

_TYPES = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool,
    "object": dict, "array": list, "null": type(None),
}


def schema_errors(value, schema: dict, at: str = "$") -> list[str]:
    """Where ``value`` breaks a JSON schema: type, enum, minimum, maximum, required, properties, items."""
    kinds = schema.get("type")
    if kinds:
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if not any(isinstance(value, _TYPES[k]) and not (isinstance(value, bool) and k in ("integer", "number")) for k in kinds):
            return [f"{at}: not of type {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{at}: not one of the allowed values")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", -math.inf) or value > schema.get("maximum", math.inf):
            errors.append(f"{at}: out of range")
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in properties:
                errors += schema_errors(value[name], properties[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{at}[{i}]")
    return errors


def canonical(value) -> str:
    """JSON with sorted keys, no optional white space and unescaped Unicode, but for lone surrogates."""
    return _storable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _storable(text: str) -> str:
    """``text`` with lone surrogates, which UTF-8 can't hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", text)


def _finite(text: str) -> float:
    if math.isinf(value := float(text)):
        raise ValueError(f"{text} is too large")
    return value


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def checked_arguments(text: str | None, schema: dict | None) -> tuple[object, list[str]]:
    """Arguments parsed from JSON text, and what is wrong with them.

    Text that is no JSON (NaN and numbers beyond a double included), or too
    deeply nested to be checked, comes back as it is.
    """
    try:
        value = json.loads(text or "", parse_constant=_no_constant, parse_float=_finite)
        canonical(value)
        return value, ["$: unknown tool"] if schema is None else [_storable(e) for e in schema_errors(value, schema)]
    except ValueError:
        return text, ["$: not JSON"]
    except RecursionError:
        return text, ["$: nested too deeply"]


def depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth) of calls (conv_id, call_id, after_id), ids unique within a conversation.

    Each round doubles how far back every call looks.  A call still looking
    after more steps than there are calls goes in circles.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after_id"), F.lit(True).alias("known"))
    state = materialize(
        calls.join(known, ["conv_id", "after_id"], "left").select(
            "conv_id",
            "call_id",
            F.when(F.col("known"), F.col("after_id")).alias("back"),
            F.when(F.col("known"), 1).otherwise(0).cast("bigint").alias("depth"),
        )
    )
    total, reach = state.count(), 1
    while reach <= 2 * total and state.where("back is not null").limit(1).count():
        before = state.select(
            "conv_id", F.col("call_id").alias("back"), F.col("back").alias("further"), F.col("depth").alias("more")
        )
        state = materialize(
            state.join(before, ["conv_id", "back"], "left").select(
                "conv_id", "call_id", F.col("further").alias("back"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            )
        )
        reach *= 2
    return state.select("conv_id", "call_id", F.when(F.col("back").isNull(), F.col("depth")).alias("depth"))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a lasting ``row_id``, which tells equal rows apart."""
    return materialize(rows.withColumn("row_id", F.monotonically_increasing_id()))


def _first(rows: DataFrame, *columns: str) -> DataFrame:
    """The first row of every (conv_id, call_id), by turn and ``columns``; null ids have none."""
    named = rows.where("conv_id is not null and call_id is not null")
    first = F.min(F.struct("turn", *columns, "row_id")).alias("row")
    return named.groupBy("conv_id", "call_id").agg(first).select("conv_id", "call_id", "row.*")


def _placed(rows: DataFrame, first: DataFrame, side: int) -> DataFrame:
    """``rows`` with ``slot``: 0 for the ``first`` of an id, else a number that no other row has.

    Joined on the slot too, rows that are not linked match nothing and spread
    over all tasks, however many share an id or have none.
    """
    marked = rows.join(first.withColumn("first", F.lit(True)), "row_id", "left")
    return marked.withColumn("slot", F.when(F.col("first"), 0).otherwise(side * (F.col("row_id") + 1))).drop("row_id", "first")


def linked_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict], others: DataFrame | None = None) -> DataFrame:
    """Tool calls with their results: (conv_id, call_id, depth, turn, status, errors, message).

    ``calls`` has conv_id, turn, call_id, after_id, tool, arguments (JSON text);
    ``results`` has conv_id, turn, call_id, content; ``others``, the plain
    messages, conv_id, turn, role, content.  ``status`` is ok, invalid,
    no_result, no_call, repeated_id, no_id or, for plain messages, message;
    ``errors`` says what is wrong with the arguments.
    """
    calls, results = _numbered(calls), _numbered(results)
    first = materialize(_first(calls, "after_id", "tool", "arguments").select("conv_id", "call_id", "after_id", "row_id"))
    known = first.join(depths(first), ["conv_id", "call_id"]).select("row_id", "depth")
    answers = _placed(results, _first(results, "content").select("row_id"), -1)
    joined = (
        _placed(calls, known, 1)
        .withColumn("called", F.lit(True))
        .join(answers.withColumnRenamed("turn", "result_turn").withColumn("answered", F.lit(True)).hint("shuffle_hash"), ["conv_id", "call_id", "slot"], "full")
        .select(
            "conv_id", "call_id", F.col("depth").cast("bigint"), F.coalesce("turn", "result_turn").cast("bigint").alias("turn"),
            F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "no_id").when(F.col("slot") != 0, "repeated_id").alias("apart"),
            F.coalesce("called", F.lit(False)).alias("called"), F.coalesce("answered", F.lit(False)).alias("answered"),
            "tool", "arguments", "content", F.lit(None).cast("string").alias("role"),
        )
    )
    if others is not None:
        plain = others.select("conv_id", F.col("turn").cast("bigint"), "role", "content", F.lit(False).alias("called"), F.lit(False).alias("answered"))
        joined = joined.unionByName(plain, allowMissingColumns=True)

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            status, errors, messages = [], [], []
            for row in batch.select(["call_id", "called", "answered", "tool", "arguments", "content", "role", "apart"]).to_pylist():
                if not row["called"] and not row["answered"]:
                    status.append("message")
                    errors.append([])
                    messages.append(canonical({"role": row["role"], "content": row["content"]}))
                    continue
                wrong, arguments = [], None
                if row["called"]:
                    arguments, wrong = checked_arguments(row["arguments"], schemas.get(row["tool"]))
                message = {"id": row["call_id"]}
                if row["called"]:
                    message["call"] = {"name": row["tool"], "arguments": arguments}
                if row["answered"]:
                    message["result"] = row["content"]
                status.append(
                    row["apart"]
                    or ("no_call" if not row["called"] else "invalid" if wrong else "ok" if row["answered"] else "no_result")
                )
                errors.append(wrong)
                messages.append(canonical(message))
            return pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("conv_id", "call_id", "depth", "turn")],
                 pa.array(status, pa.string()), pa.array(errors, pa.list_(pa.string())), pa.array(messages, pa.string())],
                ["conv_id", "call_id", "depth", "turn", "status", "errors", "message"],
            )

        return work

    conv = joined.schema["conv_id"].dataType.simpleString()
    return map_rows(
        joined, make,
        f"conv_id {conv}, call_id string, depth bigint, turn bigint, status string, errors array<string>, message string",
    )
