"""The candle log's JSON messages: encode, decode with reasons, pick winners.

A message is one JSON object with exactly the keys symbol, window_start,
window_end, vwap, volume, trade_count, open, high, low, close.  Bounds are
UTC text ``yyyy-MM-dd HH:mm:ss.SSS``; a zero-volume candle's vwap is the
string ``"NaN"``, which the table writer refuses.

Decoding is strict (see ``tickflow.functions.json_values``): the text must
be valid UTF-8 and exactly one JSON object, every key must hold the right
JSON type, and both bounds must read as UTC date-times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import json_values as J
from tickflow.functions.metrics import observe_counts
from tickflow.functions.time import floor_to, format_utc_millis, parse_utc_datetime
from tickflow.operators.sequence import scan
from tickflow.sources.tables import CANDLE_COLUMNS

STRING_KEYS = ["symbol", "window_start", "window_end"]
DOUBLE_KEYS = ["vwap", "volume", "open", "high", "low", "close"]


def encode_candles(candles: DataFrame) -> DataFrame:
    """symbol, window_start and ``value``: the candle as a JSON message."""
    body = F.struct(
        F.col("symbol").alias("symbol"),
        format_utc_millis("window_start").alias("window_start"),
        format_utc_millis("window_end").alias("window_end"),
        F.col("vwap").alias("vwap"),
        F.col("volume").alias("volume"),
        F.col("trade_count").alias("trade_count"),
        F.col("open").alias("open"),
        F.col("high").alias("high"),
        F.col("low").alias("low"),
        F.col("close").alias("close"),
    )
    return candles.select(
        "symbol",
        "window_start",
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


def decode_candle_messages(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode every message: ``keep`` columns, text, status, reason, field and candle columns.

    status is 'accepted' or 'rejected'.  reason is 'invalid_json' (not UTF-8,
    not JSON, not an object), 'bad_field' (first key, in column order, that
    is missing or has the wrong JSON type) or 'bad_timestamp' (a bound that
    does not read as a date-time; window_start is named first).  Candle
    columns are null unless accepted.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    kept = [J.q(c) for c in keep]
    staged = log.selectExpr(
        *kept,
        "CASE WHEN is_valid_utf8(CAST(value AS STRING)) THEN CAST(value AS STRING) END AS text",
    )
    staged = J.with_strict_json(staged, "text", "__v")
    staged = J.with_json_fields(staged, "__v", CANDLE_COLUMNS, prefix="__j")

    def x(k: str) -> tuple[str, str]:
        return J.json_field("__j", CANDLE_COLUMNS, k)

    staged = staged.selectExpr(
        *kept,
        "text",
        f"{J.is_object('__j_type')} AS __object",
        *[f"{J.get_string(*x(k))} AS __{k}_text" for k in STRING_KEYS],
        *[f"{J.get_double(*x(k))} AS {k}" for k in DOUBLE_KEYS],
        f"{J.get_long(*x('trade_count'))} AS trade_count",
    )
    bad = J.first_failing(
        [(k, f"{'__' + k + '_text' if k in STRING_KEYS else k} IS NOT NULL") for k in CANDLE_COLUMNS]
    )
    staged = staged.select(
        "*",
        F.expr(bad).alias("__bad"),
        parse_utc_datetime(F.col("__window_start_text")).alias("window_start"),
        parse_utc_datetime(F.col("__window_end_text")).alias("window_end"),
    )
    staged = staged.selectExpr(
        "*",
        "__symbol_text AS symbol",
        "CASE WHEN NOT __object THEN 'invalid_json' WHEN __bad IS NOT NULL THEN 'bad_field' "
        "WHEN window_start IS NULL OR window_end IS NULL THEN 'bad_timestamp' END AS reason",
        "CASE WHEN NOT __object THEN CAST(NULL AS STRING) WHEN __bad IS NOT NULL THEN __bad "
        "WHEN window_start IS NULL THEN 'window_start' WHEN window_end IS NULL THEN 'window_end' "
        "END AS field",
    )
    staged = staged.selectExpr(
        "*", "CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status"
    )
    staged = observe_counts(staged, "candle_status", "status", ["accepted", "rejected"])
    return staged.selectExpr(
        *kept,
        "text",
        "status",
        "reason",
        "field",
        *[f"CASE WHEN status = 'accepted' THEN {c} END AS {c}" for c in CANDLE_COLUMNS],
    )


MESSAGE_SCHEMA = (
    "symbol string, window_start string, window_end string, vwap double, volume double, "
    "trade_count bigint, open double, high double, low double, close double"
)


def read_written_candles(messages: DataFrame) -> DataFrame:
    """Candles back from messages this library wrote (``encode_candles``).

    Unlike ``decode_candle_messages`` this trusts the writer: a ``"NaN"``
    vwap reads back as NaN instead of rejecting the message.
    """
    body = F.from_json(F.col("value").cast("string"), MESSAGE_SCHEMA).alias("m")
    rows = messages.select(body)
    return rows.select(
        F.col("m.symbol").alias("symbol"),
        parse_utc_datetime(F.col("m.window_start")).alias("window_start"),
        parse_utc_datetime(F.col("m.window_end")).alias("window_end"),
        *[F.col(f"m.{c}").alias(c) for c in CANDLE_COLUMNS[3:]],
    )


def accepted_candles(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == "accepted")


def rejected_candles(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == "rejected")


def latest_per_key(
    accepted: DataFrame,
    columns: list[str] | None = None,
    keys: tuple[str, ...] = ("symbol", "window_start"),
    count_versions: bool = True,
) -> DataFrame:
    """The newest version of each key: highest offset, ties by higher partition.

    An aggregate, not a window: one ``max_by`` per column over a packed
    DECIMAL version key keeps every buffer fixed-width, so Spark plans a
    hash aggregate with map-side partial aggregation and a key with many
    versions never gathers in one place.  Returns keys, ``columns``,
    partition, offset and, when asked, ``versions``.
    """
    columns = columns if columns is not None else [
        c for c in CANDLE_COLUMNS if c not in keys
    ]
    # offset * 2^32 + (partition + 2^31) orders by (offset, partition) exactly.
    packed = F.col("offset").cast("decimal(38,0)") * F.lit(4294967296).cast(
        "decimal(38,0)"
    ) + (F.col("partition").cast("decimal(38,0)") + F.lit(2147483648).cast("decimal(38,0)"))
    aggs = [F.max_by(c, packed).alias(c) for c in [*columns, "partition", "offset"]]
    if count_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    return accepted.groupBy(*keys).agg(*aggs)


def candle_versions(accepted: DataFrame, chunk_offsets: int = 100_000) -> DataFrame:
    """Every version of each candle, with the time it was current.

    ``accepted`` needs partition, offset, timestamp and the candle columns.  Per
    (symbol, window_start), messages count by offset, then partition.  One that
    repeats the values before it starts no version; a return to older values
    does.  ``valid_to`` is null for the newest version.  Chunked scans spread a
    candle with very many messages over several tasks.
    """
    keys = ["symbol", "window_start"]
    order = ["offset", "partition"]
    chunk = floor_to(F.col("offset"), chunk_offsets)
    values = F.struct(*[c for c in CANDLE_COLUMNS if c not in keys])
    seen = scan(accepted, keys, order, chunk, [("before", "prev", values)])
    starts = seen.where(~values.eqNullSafe(F.col("before"))).drop("before")
    numbered = scan(starts, keys, order, chunk, [("version", "sum", F.lit(1).cast("bigint"))])
    backwards = [F.desc(c) for c in order]
    ended = scan(numbered, keys, backwards, -chunk, [("valid_to", "prev", "timestamp")])
    return ended.select(*CANDLE_COLUMNS, "version", F.col("timestamp").alias("valid_from"), "valid_to")


def candle_law_violations(candles: DataFrame, window_us: int = 10_000_000) -> DataFrame:
    """One row per candle and broken law: symbol, window_start, rule."""
    low, high = F.col("low"), F.col("high")

    def outside(c: str) -> Column:
        return (F.col(c) < low) | (F.col(c) > high)

    start_us = F.unix_micros("window_start")
    rules = [
        ("open_range", outside("open")),
        ("close_range", outside("close")),
        ("vwap_range", outside("vwap")),
        ("volume", F.col("volume") <= 0),
        ("count", F.col("trade_count") < 1),
        ("width", (F.unix_micros("window_end") - start_us) != F.lit(window_us)),
        ("alignment", F.pmod(start_us, F.lit(window_us)) != 0),
    ]
    broken = F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    )
    return candles.select(
        "symbol", "window_start", F.explode(broken).alias("rule")
    )
