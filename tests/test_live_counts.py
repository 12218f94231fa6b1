"""The fates of all records of a candle stream and live counter rates, on made-up records and against the batch jobs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tickflow.functions.protobuf import encode_trade
from tickflow.operators import candle_log as CL
from tickflow.plans import health, trades
from tickflow.sources.tables import MESSAGE_LOG, METRIC_SAMPLES, read_table
from tickflow.streaming import jobs as J

AT = datetime(2024, 1, 1, tzinfo=timezone.utc)
T0 = 1704067200000  # AT in ms


def _record(offset, ms):
    value = ms if isinstance(ms, bytes) else encode_trade(("aggTrade", 0, "BTCUSDT", offset, 5.0, 1.0, offset, offset, ms, False))
    return (0, offset, AT + timedelta(seconds=offset), None, value)


def _fates(spark, scratch):
    return {r.fate: r.records for r in J.read_stream_losses(spark, f"{scratch}/losses").collect()}


def test_every_record_has_one_fate_across_restarts(spark, scratch):
    pieces = [
        [T0 + 1_000, T0 + 12_000, b"\x0a\xff"],
        [T0 + 31_000, 1 << 62, 400_000_000_000_000, T0 + 13_000],
        [T0 + 2_000, T0 + 32_000, T0 + 21_000, b"\xff"],
    ]
    seen, offset = [], 0
    for k, piece in enumerate(pieces):
        rows = [_record(offset + i, ms) for i, ms in enumerate(piece)]
        offset += len(piece)
        spark.createDataFrame(rows, MESSAGE_LOG).write.parquet(f"{scratch}/log/{k}")
        for _ in range(2):  # the second start finds nothing new
            stream = spark.readStream.schema(MESSAGE_LOG).parquet(f"{scratch}/log/*")
            J.run_aggregate_trade_log(spark, stream, f"{scratch}/candles", f"{scratch}/checkpoint", losses=f"{scratch}/losses")
            seen.append(_fates(spark, scratch))
    # Watermarks after the pieces: 7 s, 26 s and 27 s.
    assert seen[0] == seen[1] == {"corrupt": 1, "untimed": 0, "open": 2, "late": 0, "emitted": 0}
    assert seen[2] == seen[3] == {"corrupt": 1, "untimed": 2, "open": 1, "late": 0, "emitted": 3}
    assert seen[4] == seen[5] == {"corrupt": 2, "untimed": 2, "open": 3, "late": 1, "emitted": 3}
    written = CL.read_written_candles(spark.read.schema("key binary, value binary").parquet(f"{scratch}/candles"))
    assert written.agg(F.sum("trade_count")).first()[0] == 3


def test_fates_of_a_whole_log(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = str(data_dir / folder)
        got = {r.fate: r.records for r in J.candle_stream_losses(spark, root).collect()}
        log = read_table(spark, root, "trade_log")
        assert sorted(got) == ["corrupt", "emitted", "late", "open", "untimed"] and sum(got.values()) == log.count()
        assert got["corrupt"] == log.count() - trades.decode_trade_log(spark, root).count()
        assert 0 <= got["late"] <= trades.late_trades(spark, root).count()


def test_live_rates_equal_the_batch_rates(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    samples = read_table(spark, root, "metric_samples").where("metric like '%\\_total'")
    low, high = samples.agg(F.min("ts"), F.max("ts")).first()
    cuts = [low + (high - low) * k / 3 for k in range(4)]
    for k in range(3):
        # Pieces in time order; each repeats the last seconds of the one before.
        piece = samples.where(F.col("ts").between(cuts[k] - timedelta(seconds=4), cuts[k + 1]))
        piece.write.parquet(f"{scratch}/samples/{k}")
        stream = spark.readStream.schema(samples.schema).parquet(f"{scratch}/samples/*")
        J.run_counter_rates(spark, stream, f"{scratch}/rates", f"{scratch}/checkpoint")
    key = ("metric", "instance", "ts")
    live = spark.read.parquet(f"{scratch}/rates").collect()
    got = {tuple(r[c] for c in key): r.rate for r in live}
    assert len(got) == len(live)
    want = {tuple(r[c] for c in key): r.rate for r in health.counter_rate(spark, root).collect()}
    due = high.replace(tzinfo=None) - timedelta(seconds=60)
    assert set(got) <= set(want) and {k for k in want if k[2] < due} <= set(got)
    assert all(abs(got[k] - want[k]) <= 1e-9 * max(1, abs(want[k])) for k in got)


def test_live_rate_adds_back_a_reset(spark, scratch):
    # made-up scrapes every 15 s; the counter restarts after the second
    values = [(10, 100.0), (25, 130.0), (40, 5.0), (55, 35.0), (55, 35.0), (200, 1.0)]
    names = {"metric": "x_total", "job": "producer", "service": "producer", "instance": "a:1", "le": None}
    rows = [{**names, "ts": AT + timedelta(seconds=s), "value": v} for s, v in values]
    spark.createDataFrame(rows, METRIC_SAMPLES).write.parquet(f"{scratch}/samples")
    stream = spark.readStream.schema(METRIC_SAMPLES).parquet(f"{scratch}/samples")
    J.run_counter_rates(spark, stream, f"{scratch}/rates", f"{scratch}/checkpoint")
    # 65 more in 45 s, stretched by 10 s and 5 s to the edges of the minute
    assert [r.rate for r in spark.read.parquet(f"{scratch}/rates").collect()] == [65 * 60 / 45 / 60]
