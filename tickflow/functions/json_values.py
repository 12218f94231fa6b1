"""Strict JSON reading with Spark's VARIANT type.

``try_parse_json`` parses one JSON value and silently ignores text after it,
and Spark's typed getters coerce (``"12"`` reads as a long).  Message
validation needs neither: a frame with trailing text is invalid, and a field
must carry the JSON type the schema names.  The helpers below add those two
checks while staying in JVM expressions.

They work on DataFrames in stages (``with_strict_json``, then
``with_json_fields``) so each parse and each ``schema_of_variant`` runs once
per row and later expressions refer to its column.  Nesting them inside one
expression would let the optimizer copy them into every branch that uses
them, which multiplies the work and overflows generated code.  Expressions
are written as SQL text: one projection is then one call into the JVM,
however many columns it computes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Closing element appended after the text; a text parses strictly when the
# wrapper array holds exactly the text's value and this marker.
_END_MARK = "~tickflow:end-of-text~"


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return f"`{name}`"


def with_strict_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add VARIANT column ``out``: ``text`` when it is exactly one JSON value, else null.

    The text is parsed inside ``[text, marker]``.  Trailing characters after
    the first value make that array invalid or cut it short, so only a
    complete, single JSON value passes.  Blank and null text give null.  Of a
    repeated key the last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = f"""try_parse_json(concat('[', {q(text)}, ' ,"{_END_MARK}"]'))"""
    staged = df.selectExpr("*", f"{wrapped} AS __wrapped")
    closed = (
        f"try_variant_get(__wrapped, '$[1]', 'string') = '{_END_MARK}' "
        "AND try_variant_get(__wrapped, '$[2]', 'variant') IS NULL"
    )
    return staged.selectExpr(
        *[q(c) for c in df.columns],
        f"CASE WHEN {q(text)} IS NOT NULL AND {closed} "
        f"THEN try_variant_get(__wrapped, '$[0]', 'variant') END AS {q(out)}",
    )


def with_json_fields(
    df: DataFrame, v: str, keys: Sequence[str], prefix: str = "__j"
) -> DataFrame:
    """Add, per key, the VARIANT under the key (case-sensitive) and its
    ``schema_of_variant`` text (null when absent), plus ``{prefix}_type`` for
    the value itself.  ``json_field(prefix, keys, key)`` names the columns.

    Columns are named by position: Spark column names ignore case, and
    JSON keys such as ``e`` and ``E`` must stay apart.
    """
    staged = df.selectExpr(
        "*",
        *[
            f"try_variant_get({q(v)}, '$.{k}', 'variant') AS {prefix}_{i}"
            for i, k in enumerate(keys)
        ],
    )
    return staged.selectExpr(
        "*",
        f"schema_of_variant({q(v)}) AS {prefix}_type",
        *[f"schema_of_variant({prefix}_{i}) AS {prefix}_{i}_type" for i in range(len(keys))],
    )


def json_field(prefix: str, keys: Sequence[str], key: str) -> tuple[str, str]:
    """(value, type) column names that ``with_json_fields`` added for ``key``."""
    i = list(keys).index(key)
    return f"{prefix}_{i}", f"{prefix}_{i}_type"


def is_object(type_col: str) -> str:
    return f"coalesce(startswith({type_col}, 'OBJECT'), false)"


def is_number(type_col: str) -> str:
    return (
        f"coalesce({type_col} IN ('BIGINT', 'DOUBLE', 'FLOAT') "
        f"OR startswith({type_col}, 'DECIMAL'), false)"
    )


def is_string(type_col: str) -> str:
    return f"coalesce({type_col} = 'STRING', false)"


def is_boolean(type_col: str) -> str:
    return f"coalesce({type_col} = 'BOOLEAN', false)"


def get_string(x: str, type_col: str) -> str:
    """String value of a JSON string; null for any other JSON type."""
    return f"CASE WHEN {is_string(type_col)} THEN try_variant_get({x}, '$', 'string') END"


def get_boolean(x: str, type_col: str) -> str:
    """Boolean value of JSON true/false; null for any other JSON type."""
    return f"CASE WHEN {is_boolean(type_col)} THEN try_variant_get({x}, '$', 'boolean') END"


def get_long(x: str, type_col: str) -> str:
    """JSON number cut toward zero to a 64-bit integer; null if not a number or out of range."""
    return f"CASE WHEN {is_number(type_col)} THEN try_variant_get({x}, '$', 'bigint') END"


def get_double(x: str, type_col: str) -> str:
    """JSON number as a double (integers allowed); null for any other JSON type."""
    return f"CASE WHEN {is_number(type_col)} THEN try_variant_get({x}, '$', 'double') END"


def first_failing(checks: list[tuple[str, str]]) -> str:
    """SQL: name of the first check (in list order) whose condition is not true, else null."""
    branches = " ".join(f"WHEN NOT coalesce({ok}, false) THEN '{name}'" for name, ok in checks)
    return f"CASE {branches} END"
