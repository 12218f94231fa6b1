"""OHLC / VWAP candles from trades, and roll-ups of stored candles.

One definition serves batch jobs and Structured Streaming: the input is any
DataFrame of trades with ``symbol``, ``price``, ``quantity``, ``trade_time``
(epoch milliseconds) and ``agg_trade_id``.

Windows are epoch-aligned and half-open, ``[start, start + size)``, computed
on the millisecond ``trade_time`` with integer arithmetic.  Open and close
are the first and last price by an order key:

* ``"trade"`` (default): ``(trade_time, agg_trade_id)``.  Because a window
  bounds ``trade_time``, the key packs exactly into one DECIMAL(38,0)
  (offset inside the window times 2^64 plus the biased id), which keeps the
  aggregate a hash aggregate with map-side partial aggregation.
* any list of columns: a lexicographic struct key, for example the log
  order ``(timestamp, partition, offset)``.  Struct keys make Spark plan a
  sort-based aggregate, so they are reserved for the arrival-order views.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.time import floor_to, millis_to_timestamp

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

_TWO_64 = "18446744073709551616"
_TWO_63 = "9223372036854775808"


def trade_order_key(window_start_ms: Column) -> Column:
    """Exact DECIMAL(38,0) key ordering trades by (trade_time, agg_trade_id) in a window."""
    offset = (F.col("trade_time") - window_start_ms).cast("decimal(38,0)")
    biased_id = F.col("agg_trade_id").cast("decimal(38,0)") + F.expr(
        f"cast('{_TWO_63}' as decimal(38,0))"
    )
    return offset * F.expr(f"cast('{_TWO_64}' as decimal(38,0))") + biased_id


def vwap(notional: Column, volume: Column) -> Column:
    """sum(price * quantity) / sum(quantity); NaN when the volume is zero."""
    return F.when(volume == 0, F.lit(float("nan"))).otherwise(notional / volume)


def candles(
    trades: DataFrame,
    window_ms: int = 10 * SECOND_MS,
    order_by: str | Sequence[str | Column] = "trade",
) -> DataFrame:
    """One candle per symbol and window holding at least one trade.

    Columns: symbol, window_start, window_end, vwap, volume, trade_count,
    open, high, low, close.  Every input row counts, repeats included.
    """
    start_ms = floor_to(F.col("trade_time"), window_ms)
    with_start = trades.withColumn("__start_ms", start_ms)
    if order_by == "trade":
        key = trade_order_key(F.col("__start_ms"))
    else:
        key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    agg = with_start.groupBy("symbol", "__start_ms").agg(
        F.sum(F.col("price") * F.col("quantity")).alias("__notional"),
        F.sum("quantity").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
    )
    return agg.select(
        "symbol",
        millis_to_timestamp("__start_ms").alias("window_start"),
        millis_to_timestamp(F.try_add("__start_ms", F.lit(window_ms))).alias("window_end"),
        vwap(F.col("__notional"), F.col("volume")).alias("vwap"),
        "volume",
        "trade_count",
        "open",
        "high",
        "low",
        "close",
    )


def streaming_candles(
    trades: DataFrame,
    window: str = "10 seconds",
    delay: str = "5 seconds",
    order_by: Sequence[str | Column] = ("timestamp", "partition", "offset"),
) -> DataFrame:
    """Candles of a trade stream, emitted once the watermark passes the window end.

    The watermark trails the largest ``rowtime`` seen by ``delay``; trades
    whose window has closed are dropped by Spark.  Use with
    ``outputMode("append")``.  Open and close follow ``order_by`` (arrival
    order by default, as the stream sees trades).
    """
    key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    agg = (
        trades.withWatermark("rowtime", delay)
        .groupBy("symbol", F.window("rowtime", window).alias("__w"))
        .agg(
            F.sum(F.col("price") * F.col("quantity")).alias("__notional"),
            F.sum("quantity").alias("volume"),
            F.count(F.lit(1)).alias("trade_count"),
            F.min_by("price", key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", key).alias("close"),
        )
    )
    return agg.select(
        "symbol",
        F.col("__w.start").alias("window_start"),
        F.col("__w.end").alias("window_end"),
        vwap(F.col("__notional"), F.col("volume")).alias("vwap"),
        "volume",
        "trade_count",
        "open",
        "high",
        "low",
        "close",
    )


def rollup_candles(stored: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """Roll stored candles up into coarser windows without going back to trades.

    open/close come from the earliest/latest stored window, high/low are the
    extremes, volume and trade_count add up, and vwap is re-weighted by
    volume: sum(vwap * volume) / sum(volume).
    """
    start_ms = floor_to(F.unix_millis("window_start"), window_ms)
    agg = stored.withColumn("__start_ms", start_ms).groupBy("symbol", "__start_ms").agg(
        F.sum(F.col("vwap") * F.col("volume")).alias("__notional"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
        F.min_by("open", F.unix_micros("window_start")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.unix_micros("window_start")).alias("close"),
    )
    return agg.select(
        "symbol",
        millis_to_timestamp("__start_ms").alias("window_start"),
        millis_to_timestamp(F.try_add("__start_ms", F.lit(window_ms))).alias("window_end"),
        vwap(F.col("__notional"), F.col("volume")).alias("vwap"),
        "volume",
        "trade_count",
        "open",
        "high",
        "low",
        "close",
    )


def with_direction(stored: DataFrame) -> DataFrame:
    """Add ``direction``: 'up' when close >= open (unchanged counts as up), else 'down'."""
    return stored.withColumn(
        "direction",
        F.when(F.col("close") >= F.col("open"), F.lit("up")).otherwise(F.lit("down")),
    )
