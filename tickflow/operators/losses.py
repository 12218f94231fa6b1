"""Where the records of a trade log end up when a stream builds candles from it.

Every record has one fate: ``corrupt`` (it does not decode), ``untimed`` (no
usable trade time), ``emitted`` (counted in an emitted candle), ``open`` (its
window has not closed yet) or ``late`` (its window had closed before it came).

The stream tallies the records it reads by window.  Only the watermark decides
which windows are still open, so the tallies and the trades counted in candles
give all five numbers, without a look at the stream's state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.protobuf import decode_trade_batches
from tickflow.operators.trades import usable_time

TALLY = "fate string, closes_ms bigint, records bigint, latest_ms bigint"


def tally_records(log: DataFrame, window: str = "10 seconds") -> DataFrame:
    """Records of a trade log by ``fate`` (corrupt, untimed or timed) and end of their window.

    ``latest_ms`` is the largest trade time among them.  Works on a stream
    without state: every batch of records gives a few rows.
    """
    time_ms = usable_time("trade_time")
    fate = (
        F.when(~F.col("corrupt").eqNullSafe(False), "corrupt").when(time_ms.isNull(), "untimed").otherwise("timed")
    )
    rowtime = F.timestamp_millis(F.coalesce(time_ms, F.lit(0)))
    records = decode_trade_batches(log, []).select(fate.alias("fate"), time_ms.alias("latest_ms"), rowtime.alias("rowtime"))
    windows = records.select(
        "fate", F.when(F.col("fate") == "timed", F.unix_millis(F.window("rowtime", window)["end"])).alias("closes_ms"), "latest_ms"
    )

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(["fate", "closes_ms"])
            counts = groups.aggregate([([], "count_all"), ("latest_ms", "max")])
            columns = counts.select(["fate", "closes_ms", "count_all", "latest_ms_max"])
            yield from columns.rename_columns(["fate", "closes_ms", "records", "latest_ms"]).to_batches()

    return windows.mapInArrow(tally, TALLY)


def batch_tallies(tallies: DataFrame, candles: DataFrame) -> DataFrame:
    """What a micro-batch adds to the stored table: its tallies and the trades of its candles (always one row)."""
    emitted = candles.agg(F.coalesce(F.sum("trade_count"), F.lit(0)).alias("records")).select(
        F.lit("emitted").alias("fate"), F.lit(None).cast("bigint").alias("closes_ms"), "records",
        F.lit(None).cast("bigint").alias("latest_ms"),
    )
    read = tallies.groupBy("fate", "closes_ms").agg(F.sum("records").alias("records"), F.max("latest_ms").alias("latest_ms"))
    return read.unionByName(emitted)


def record_fates(stored: DataFrame, delay_ms: int = 5_000) -> DataFrame:
    """Five rows (fate, records) from the stored tallies (``batch_id`` and the columns of ``TALLY``).

    A micro-batch closes windows by the watermark of the batches before it, so
    the tallies before the last one tell which windows are still open.
    """
    last = stored.agg(F.max("batch_id")).first()[0]
    latest = stored.where(F.col("batch_id") < F.lit(last)).agg(F.max("latest_ms")).first()[0]
    watermark = max(latest - delay_ms, 0) if latest is not None else 0

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("records"))), F.lit(0))

    timed = F.col("fate") == "timed"
    sums = stored.agg(
        *[total(F.col("fate") == f).alias(f) for f in ("corrupt", "untimed", "emitted")],
        total(timed & (F.col("closes_ms") > watermark)).alias("open"),
        total(timed).alias("timed"),
    ).withColumn("late", F.col("timed") - F.col("open") - F.col("emitted"))
    fates = [F.struct(F.lit(f).alias("fate"), F.col(f).alias("records")) for f in ("corrupt", "untimed", "open", "late", "emitted")]
    return sums.select(F.inline(F.array(*fates)))
