"""Trade-log operators: decode, corruption, repeated trades, late trades.

The trade log is a Kafka-shaped table (partition, offset, timestamp, key,
value) whose values are proto3 ``Trade`` messages.  Decoding happens per
Arrow batch (``mapInArrow``) on the columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.protobuf import decode_trade_batches
from tickflow.functions.time import floor_to, millis_to_timestamp
from tickflow.operators.sequence import scan

LOG_ORDER = ["timestamp", "partition", "offset"]
# Epoch milliseconds of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def usable_time(millis: str) -> Column:
    """A trade time in epoch milliseconds, null outside the years 1 to 9999.

    One record with a time far ahead would close every window of a stream.
    """
    return F.when(F.col(millis).between(FIRST_MS, LAST_MS), F.col(millis))


def decode_records(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode every record: ``keep`` columns, the ten trade fields and ``corrupt``.

    ``corrupt`` is null for a null value, true when the bytes do not parse.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    return decode_trade_batches(log, keep)


def decode_trade_log(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Trades of every record that decodes, with ``rowtime`` from ``trade_time``.

    Null and corrupt records are left out; records repeated at other offsets
    each give a row.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    return (
        decode_records(log, keep)
        .where(F.col("corrupt") == F.lit(False))
        .drop("corrupt")
        .withColumn("rowtime", millis_to_timestamp("trade_time"))
    )


def corrupt_records(log: DataFrame) -> DataFrame:
    """Records whose non-null value does not decode: partition, offset, timestamp, length."""
    return (
        decode_records(log, ["partition", "offset", "timestamp", "value"])
        .where(F.col("corrupt"))
        .select(
            "partition",
            "offset",
            "timestamp",
            F.length("value").cast("int").alias("length"),
        )
    )


def repeated_trades(trades: DataFrame) -> DataFrame:
    """(symbol, agg_trade_id) held by more than one record, with copies and byte variants.

    ``trades`` needs symbol, agg_trade_id, value and timestamp.  Identical
    copies collapse in the map-side partial aggregate of the first step, so
    a hot key (such as the empty record) does not flood one reducer.
    """
    per_variant = trades.groupBy("symbol", "agg_trade_id", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_offset_time"),
        F.max("timestamp").alias("last_offset_time"),
    )
    return (
        per_variant.groupBy("symbol", "agg_trade_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count(F.lit(1)).alias("variants"),
            F.min("first_offset_time").alias("first_offset_time"),
            F.max("last_offset_time").alias("last_offset_time"),
        )
        .where(F.col("copies") > 1)
    )


def late_trades(
    trades: DataFrame,
    window_ms: int = 10_000,
    delay_ms: int = 5_000,
    chunk_us: int = 60_000_000,
) -> DataFrame:
    """Trades that reach the log after their window closed under the watermark.

    In log order (timestamp, partition, offset), ``M`` is the largest
    trade_time of all earlier trades and the watermark is ``M - delay``.  A
    trade is late when its window end is at or before the watermark.  The
    running maximum is a chunked scan: chunks are ``chunk_us`` slices of the
    log's append time, so no task holds the whole log.
    """
    chunk = floor_to(F.unix_micros("timestamp"), chunk_us)
    scanned = scan(
        trades.select("partition", "offset", "timestamp", "symbol", "trade_time"),
        keys=[],
        order=LOG_ORDER,
        chunk=chunk,
        specs=[("__m", "max", "trade_time")],
        inclusive=False,
    )
    end_ms = F.try_add(floor_to(F.col("trade_time"), window_ms), F.lit(window_ms))
    watermark_ms = F.try_subtract(F.col("__m"), F.lit(delay_ms))
    return scanned.where(F.col("__m").isNotNull() & (end_ms <= watermark_ms)).select(
        "partition",
        "offset",
        "symbol",
        "trade_time",
        millis_to_timestamp(end_ms).alias("window_end"),
        millis_to_timestamp(watermark_ms).alias("watermark"),
        F.try_subtract(F.col("__m"), F.col("trade_time")).alias("behind_ms"),
    )


def trades_of_late_windows(trades: DataFrame, window_ms: int = 10_000) -> DataFrame:
    """All trades, late and on time, of every (symbol, window) that has a late trade."""
    window = floor_to(F.col("trade_time"), window_ms)
    late = late_trades(trades, window_ms).select("symbol", window.alias("window")).distinct()
    return trades.withColumn("window", window).join(late, ["symbol", "window"], "left_semi").drop("window")


def missing_trade_ids(trades: DataFrame, chunk_ids: int = 1_000_000) -> DataFrame:
    """Runs of trade ids that no record covers, per symbol, with the trades beside them.

    A record covers ``first_trade_id`` to ``last_trade_id``; a symbol's ids have
    no gaps at the exchange.  Records that start below 1 or end before they
    start cover nothing.  In order of first id, a run is missing where a record
    starts beyond all that earlier ones reach.  The running reach is a
    chunked scan over ranges of ids, so a busy symbol spreads over many tasks.
    """
    starts = (
        trades.where("first_trade_id >= 1 and last_trade_id >= first_trade_id")
        .groupBy("symbol", "first_trade_id")
        .agg(
            F.max(F.struct("last_trade_id", "trade_time")).alias("reach"),
            F.max("trade_time").alias("after_time"),
        )
    )
    scanned = scan(
        starts,
        keys=["symbol"],
        order=["first_trade_id"],
        chunk=floor_to(F.col("first_trade_id"), chunk_ids),
        specs=[("before", "max", "reach")],
        inclusive=False,
    )
    last = F.col("before.last_trade_id")
    return scanned.where(last < F.col("first_trade_id") - 1).select(
        "symbol",
        (last + 1).alias("missing_from"),
        (F.col("first_trade_id") - 1).alias("missing_to"),
        (F.col("first_trade_id") - 1 - last).alias("missing"),
        F.col("before.trade_time").alias("before_time"),
        "after_time",
    )
