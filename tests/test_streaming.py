"""Streaming jobs: closed windows only, late trades, restarts from checkpoints."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tickflow.functions.protobuf import encode_trade
from tickflow.operators import candle_log as CL
from tickflow.sources.tables import FEED_FRAMES, MESSAGE_LOG
from tickflow.streaming import jobs as S

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in ms


def _trade_record(offset, ms, price, append_s):
    value = encode_trade(("aggTrade", T0 + ms, "BTCUSDT", offset, price, 1.0, offset, offset, T0 + ms, False))
    ts = datetime.fromtimestamp(T0 / 1000 + append_s, tz=timezone.utc)
    return (0, offset, ts, None, value)


def test_trade_log_stream_emits_closed_windows_once(spark, scratch):
    # one record per file, files read in order, one file per micro-batch
    files = [(1000, 100.0), (14000, 101.0), (2000, 102.0), (15000, 103.0), (3000, 104.0), (40000, 105.0)]
    for i, (ms, price) in enumerate(files):
        spark.createDataFrame([_trade_record(i, ms, price, i)], MESSAGE_LOG).write.parquet(
            str(scratch / "log" / f"part-{i:03d}")
        )
    stream = spark.readStream.schema(MESSAGE_LOG).option("maxFilesPerTrigger", 1).parquet(
        str(scratch / "log" / "*")
    )
    S.run_aggregate_trade_log(spark, stream, str(scratch / "candles"), str(scratch / "ck"))
    written = spark.read.schema("key binary, value binary").parquet(str(scratch / "candles"))
    got = {r.window_start.second: r for r in CL.read_written_candles(written).collect()}
    # 30-40 s never closes (final watermark 35 s); 0-10 and 10-20 close once each
    assert sorted(got) == [0, 10]
    first, second = got[0], got[10]
    assert (second.trade_count, second.open, second.close) == (2, 101.0, 103.0)
    # on-time trades of 0-10 s are 1000 and 2000 ms; 3000 ms arrived after the window closed
    assert 2 <= first.trade_count <= 3
    assert first.open == 100.0 and first.low <= first.close <= first.high


def _frame(seq, trade_id, price, source="feed-t"):
    # made-up aggregate-trade frame for the test
    text = (
        f'{{"e":"aggTrade","E":{T0 + seq},"s":"BTCUSDT","a":{trade_id},"p":"{price}","q":"1.0",'
        f'"f":1,"l":1,"T":{T0 + seq * 1000},"m":false}}'
    )
    return (source, seq, datetime.fromtimestamp(T0 / 1000 + seq, tz=timezone.utc), text)


def test_frame_counts_survive_restart_without_double_counting(spark, scratch):
    first = [_frame(1, 1, 10.0), _frame(2, 2, 11.0), ("feed-t", 3, datetime(2024, 1, 1, tzinfo=timezone.utc), "ping")]
    spark.createDataFrame(first, FEED_FRAMES).write.parquet(str(scratch / "frames" / "a"))
    frames = spark.readStream.schema(FEED_FRAMES).parquet(str(scratch / "frames" / "*"))
    S.run_frame_status_counts(spark, frames, str(scratch / "counts"), str(scratch / "ck"))
    # a restarted job sees a new file holding a stored copy of seq 2 and a new frame
    second = [_frame(2, 2, 11.0), _frame(4, 4, 12.0)]
    spark.createDataFrame(second, FEED_FRAMES).write.parquet(str(scratch / "frames" / "b"))
    frames = spark.readStream.schema(FEED_FRAMES).parquet(str(scratch / "frames" / "*"))
    S.run_frame_status_counts(spark, frames, str(scratch / "counts"), str(scratch / "ck"))
    counts = {r.status: r.frames for r in spark.read.parquet(str(scratch / "counts")).collect()}
    assert counts == {"accepted": 3, "rejected": 1}


def test_stream_jobs_agree_with_batch_jobs(spark, data_dir):
    from tickflow.plans import frames as PF
    from tickflow.plans import store as PS
    from tickflow.plans import trades as PT

    root = str(data_dir / "sf0.01")
    streamed = {r.status: r.frames for r in S.stream_frame_status_counts(spark, root).collect()}
    batch = {r.status: r.frames for r in PF.frame_status_counts(spark, root).collect()}
    assert streamed == batch
    stored = S.store_candle_log(spark, root)
    upserted = PS.upsert_candles(spark, root)
    assert stored.exceptAll(upserted).count() == 0 and upserted.exceptAll(stored).count() == 0
    emitted = S.aggregate_trade_log(spark, root).select("symbol", "window_start")
    batch_candles = PT.candles_10s(spark, root)
    # one data batch: every trade counts, and the final watermark closes every
    # window ending at or before the largest trade time minus 5 s
    last_ms = PT.decode_trade_log(spark, root).agg({"trade_time": "max"}).collect()[0][0]
    closed = batch_candles.where(F.unix_millis("window_end") <= F.lit(last_ms - 5000))
    assert sorted(emitted.collect()) == sorted(closed.select("symbol", "window_start").collect())
    ingested = S.ingest_frames(spark, root).select("source", "seq", "value")
    encoded = PF.encode_trades(spark, root)
    assert ingested.exceptAll(encoded).count() == 0 and encoded.exceptAll(ingested).count() == 0


def test_bounded_dedup_counts_copies_once(spark, scratch):
    rows = [_frame(1, 1, 10.0), _frame(2, 2, 11.0), _frame(2, 2, 11.0)]
    spark.createDataFrame(rows, FEED_FRAMES).write.parquet(str(scratch / "frames" / "a"))
    frames = spark.readStream.schema(FEED_FRAMES).parquet(str(scratch / "frames" / "*"))
    S.run_frame_status_counts(
        spark, frames, str(scratch / "counts"), str(scratch / "ck"), dedup_within="1 hour"
    )
    counts = {r.status: r.frames for r in spark.read.parquet(str(scratch / "counts")).collect()}
    assert counts == {"accepted": 2}
