"""Feed frames: classify, type, dead-letter and count.

A captured frame is one text message from the exchange subscription.  It is

* ``rejected`` - null, or not exactly one valid JSON value (trailing text
  included), or an aggregate-trade object whose fields are missing or
  mistyped;
* ``ignored`` - valid JSON that is not an object, has no ``e`` key, or
  whose ``e`` is not the string ``aggTrade`` (subscription replies, other
  event types);
* ``accepted`` - an aggregate trade with every field present and typed.

Field rules, checked in this order: ``E`` number, ``s`` string, ``a``
number, ``p`` string with a number prefix, ``q`` likewise, ``f``, ``l``,
``T`` numbers, ``m`` boolean.  Numbers are cut toward zero and must fit 64
bits; prices and quantities are read with ``with_number_prefix``.  Keys
are case-sensitive (``e`` and ``E`` differ) and extra keys are ignored.

Everything is JVM expressions over Spark's VARIANT type; no Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import json_values as J
from tickflow.functions.numbers import with_number_prefix
from tickflow.functions.metrics import observe_counts

FIELD_ORDER = ["E", "s", "a", "p", "q", "f", "l", "T", "m"]
TRADE_KEYS = {
    "event_time": "E",
    "symbol": "s",
    "agg_trade_id": "a",
    "price": "p",
    "quantity": "q",
    "first_trade_id": "f",
    "last_trade_id": "l",
    "trade_time": "T",
    "buyer_is_market_maker": "m",
}
TRADE_COLUMNS = [
    "event_type",
    "event_time",
    "symbol",
    "agg_trade_id",
    "price",
    "quantity",
    "first_trade_id",
    "last_trade_id",
    "trade_time",
    "buyer_is_market_maker",
]
STATUSES = ["accepted", "ignored", "rejected"]


def classify_frames(frames: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add status, reason, field and the ten typed trade columns (null unless accepted).

    reason is 'invalid_json' (field null) or 'bad_field' (field = first
    offending key) for rejected frames, null otherwise.
    """
    keep = keep if keep is not None else list(frames.columns)
    kept = [J.q(c) for c in keep]
    staged = J.with_strict_json(frames.select(*keep), "value", "__v")
    keys = ["e", *FIELD_ORDER]
    staged = J.with_json_fields(staged, "__v", keys, prefix="__j")

    def x(k: str) -> tuple[str, str]:
        return J.json_field("__j", keys, k)

    staged = staged.selectExpr(
        *kept,
        "__v IS NULL AS __invalid",
        f"{J.is_object('__j_type')} AND coalesce({J.get_string(*x('e'))} = 'aggTrade', false)"
        " AS __trade",
        f"{J.get_long(*x('E'))} AS __E",
        f"{J.get_string(*x('s'))} AS __s",
        f"{J.get_long(*x('a'))} AS __a",
        f"{J.get_string(*x('p'))} AS __p_text",
        f"{J.get_string(*x('q'))} AS __q_text",
        f"{J.get_long(*x('f'))} AS __f",
        f"{J.get_long(*x('l'))} AS __l",
        f"{J.get_long(*x('T'))} AS __T",
        f"{J.get_boolean(*x('m'))} AS __m",
    )
    staged = with_number_prefix(staged, "__p_text", "__p")
    staged = with_number_prefix(staged, "__q_text", "__q")
    bad = J.first_failing([(k, f"__{k} IS NOT NULL") for k in FIELD_ORDER])
    staged = staged.selectExpr(
        "*", f"CASE WHEN NOT __invalid AND __trade THEN {bad} END AS __bad"
    )
    staged = staged.selectExpr(
        "*",
        "CASE WHEN __invalid THEN 'rejected' WHEN NOT __trade THEN 'ignored' "
        "WHEN __bad IS NOT NULL THEN 'rejected' ELSE 'accepted' END AS status",
        "CASE WHEN __invalid THEN 'invalid_json' WHEN __bad IS NOT NULL THEN 'bad_field' END"
        " AS reason",
    )
    staged = observe_counts(staged, "frame_status", "status", STATUSES)
    typed = [
        f"CASE WHEN status = 'accepted' THEN __{TRADE_KEYS[c]} END AS {c}" for c in TRADE_COLUMNS[1:]
    ]
    return staged.selectExpr(
        *kept,
        "status",
        "reason",
        "__bad AS field",
        "CASE WHEN status = 'accepted' THEN 'aggTrade' END AS event_type",
        *typed,
    )


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per (source, seq): capture rows stored twice are whole copies.

    Copies agree in every column, so a plain ``distinct`` over the projected
    columns removes them; it plans as a hash aggregate with map-side
    partial aggregation (``dropDuplicates`` on a key would keep ``first``
    of each string column, which plans as a sort-based aggregate).
    """
    return frames.distinct()


def status_counts(classified: DataFrame) -> DataFrame:
    """Exactly one row per status with its frame count, zero when none.

    One global aggregate counts all three statuses (partial counts per task,
    one tiny final merge); ``stack`` turns the three columns into rows.
    """
    counts = classified.agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES]
    )
    pairs = ", ".join(f"'{s}', {s}" for s in STATUSES)
    return counts.select(F.expr(f"stack({len(STATUSES)}, {pairs}) as (status, frames)"))


def status_counts_from(counts: DataFrame) -> DataFrame:
    """Complete a (status, frames) table with zero rows for missing statuses."""
    totals = counts.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("status") == s, F.col("frames"))), F.lit(0))
            .cast("long")
            .alias(s)
            for s in STATUSES
        ]
    )
    pairs = ", ".join(f"'{s}', {s}" for s in STATUSES)
    return totals.select(F.expr(f"stack({len(STATUSES)}, {pairs}) as (status, frames)"))


def accepted_trades(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "accepted")
