"""Stream jobs over split logs, in a chain, and after crashes; extreme values in batch jobs."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from tickflow.functions.protobuf import encode_trade
from tickflow.operators import candle_log as CL
from tickflow.operators import candles as C
from tickflow.operators import frames as FR
from tickflow.operators import trades as TR
from tickflow.plans import store as PS
from tickflow.plans import trades as PT
from tickflow.sources.tables import FEED_FRAMES, MESSAGE_LOG
from tickflow.streaming import jobs as S

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in ms


def _at(seconds: float) -> datetime:
    return datetime.fromtimestamp(T0 / 1000 + seconds, tz=timezone.utc)


def _trade(partition, offset, second, price, trade_time=None):
    time_ms = T0 + second * 1000 if trade_time is None else trade_time
    value = encode_trade(("aggTrade", 0, "BTCUSDT", offset, price, 1.0, offset, offset, time_ms, False))
    return (partition, offset, _at(second), None, value)


def _frame(seq, second, price, extra=""):
    # made-up aggregate-trade frame for the test
    text = (
        f'{{"e":"aggTrade","E":{T0},"s":"BTCUSDT","a":{seq},"p":"{price}","q":"1.0",'
        f'"f":1,"l":1,"T":{T0 + second * 1000},"m":false{extra}}}'
    )
    return ("feed-t", seq, _at(second), text)


def test_candles_do_not_depend_on_how_the_log_is_split(spark, scratch):
    rows = [_trade(i % 3, i, i, 100.0 + i) for i in range(60)]
    layouts = {
        "one": [rows],
        "by_partition": [[r for r in rows if r[0] == p] for p in range(3)],
        "mixed": [rows[k::5] for k in range(5)],
    }
    found = {}
    for name, files in layouts.items():
        for k, part in enumerate(files):
            spark.createDataFrame(part, MESSAGE_LOG).coalesce(1).write.parquet(str(scratch / name / f"part-{k}"))
        stream = spark.readStream.schema(MESSAGE_LOG).parquet(str(scratch / name / "*"))
        out = str(scratch / f"{name}-candles")
        S.run_aggregate_trade_log(spark, stream, out, str(scratch / f"{name}-ck"))
        found[name] = sorted(map(tuple, CL.read_written_candles(spark.read.parquet(out).select("key", "value")).collect()))
    # windows 0-10 to 40-50 s close at a watermark of 54 s
    assert [r[5] for r in found["one"]] == [10] * 5
    assert found["one"] == found["by_partition"] == found["mixed"]


def _message(offset, close, symbol="X"):
    text = (
        f'{{"symbol":"{symbol}","window_start":"2024-01-01 00:00:00","window_end":"2024-01-01 00:00:10",'
        f'"vwap":1.0,"volume":1.0,"trade_count":1,"open":1.0,"high":9.0,"low":0.5,"close":{close}}}'
    )
    return (0, offset, _at(0), None, text.encode())


def test_extreme_trade_times_leave_other_rows_alone(spark):
    extremes = [-(1 << 63), (1 << 63) - 1, 10**18]
    rows = [_trade(0, 1, 1, 5.0)] + [_trade(0, 2 + i, 2, 6.0, t) for i, t in enumerate(extremes)]
    trades = TR.decode_trade_log(spark.createDataFrame(rows, MESSAGE_LOG), ["partition", "offset", "timestamp"])
    candles = [r for r in C.candles(trades).collect() if r.window_start is not None]
    assert [(r.trade_count, r.close) for r in candles] == [(1, 5.0)]
    assert TR.late_trades(trades).count() >= 0


def test_extreme_trade_times_in_daily_jobs(spark, scratch):
    rows = [_trade(0, 1, 1, 5.0)] + [_trade(0, 2 + i, 2, 6.0, t) for i, t in enumerate((-(1 << 63), (1 << 63) - 1, 10**18))]
    spark.createDataFrame(rows, MESSAGE_LOG).write.parquet(str(scratch / "trade_log.parquet"))
    for job in (PT.top_symbols_by_notional, PT.approx_distinct_trades, PT.taker_flow, PT.candles_1d, PT.candles_arrival_order):
        assert job(spark, str(scratch)).count() >= 1


@pytest.mark.parametrize(
    "text, value",
    [
        ("0x123456789abcdef01", float.fromhex("0x123456789abcdef01")),
        ("0x0.00000000000001", float.fromhex("0x0.00000000000001")),
        ("0x1.00000000000008000000000000001", float.fromhex("0x1.00000000000008000000000000001")),
        ("0x1.8p3", 12.0),
        ("0x0p99999", 0.0),
        ("-0xffp-2", -63.75),
    ],
)
def test_long_hexadecimal_prices(spark, text, value):
    frames = spark.createDataFrame([_frame(1, 1, text)], FEED_FRAMES)
    assert FR.classify_frames(frames).first().price == value


def test_a_repeated_key_counts_with_its_last_value(spark):
    frames = spark.createDataFrame([_frame(1, 1, 5.0, extra=',"p":"7.5"')], FEED_FRAMES)
    row = FR.classify_frames(frames).first()
    assert (row.status, row.price) == ("accepted", 7.5)


def test_bounds_with_a_trailing_newline_are_rejected(spark):
    good, bad = _message(1, 1.0), _message(2, 1.0)
    bad = (*bad[:4], bad[4].replace(b"00:00:10", b"00:00:10\\n"))
    decoded = CL.decode_candle_messages(spark.createDataFrame([good, bad], MESSAGE_LOG))
    assert {r.offset: r.status for r in decoded.collect()} == {1: "accepted", 2: "rejected"}


def test_consumer_lag_by_minute(spark, scratch):
    def at(minute, second=0):
        return _at(minute * 60 + second)

    log = [(0, o, at(m), None, b"") for o, m in ((5, 0), (6, 0), (9, 2))]
    commits = [("w", 1, 0, None, at(0, 30)), ("w", 2, 0, 6, at(1)), ("v", 1, 0, 4, at(2, 5)), ("w", 3, 1, 3, at(0)), ("w", 3, 0, 12, at(3))]
    spark.createDataFrame(log, MESSAGE_LOG).write.parquet(str(scratch / "candle_log.parquet"))
    spark.createDataFrame(commits, "sink string, commit_seq bigint, partition int, last_offset bigint, ts timestamp").write.parquet(
        str(scratch / "commit_log.parquet")
    )
    got = {(r.partition, int((r.minute - at(0).replace(tzinfo=None)).total_seconds()) // 60): (r.newest_offset, r.committed_offset, r.lag)
           for r in PS.stream_consumer_lag(spark, str(scratch)).collect()}
    assert got == {(0, 0): (6, None, 2), (0, 1): (6, 6, 0), (0, 2): (9, 6, 3), (0, 3): (9, 12, 0), (1, 0): (None, 3, 0)}
