"""Candle aggregation: fixed cases, laws, order keys, roll-ups."""

from __future__ import annotations

import math
import random
from datetime import datetime, timezone

from tickflow.operators import candles as C
from tickflow.operators.trades import late_trades

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in ms

TRADES = [
    # agg_trade_id, symbol, offset ms, price, quantity
    (1, "BTCUSDT", 1000, 100.0, 1.0),
    (2, "BTCUSDT", 4000, 104.0, 2.0),
    (3, "BTCUSDT", 500, 98.0, 1.0),
    (4, "ETHUSDT", 2000, 10.0, 4.0),
    (5, "BTCUSDT", 9999, 102.0, 4.0),
    (6, "BTCUSDT", 10000, 103.0, 1.0),
    (7, "BTCUSDT", 10000, 105.0, 3.0),
    (8, "ETHUSDT", 12000, 11.0, 0.0),
    (9, "BTCUSDT", 35000, 110.0, 2.0),
]
SCHEMA = "agg_trade_id long, symbol string, trade_time long, price double, quantity double, offset long"


def _trades(spark, rows=TRADES):
    return spark.createDataFrame(
        [(i, s, T0 + ms, p, q, i) for i, s, ms, p, q in rows], SCHEMA
    )


def _by_key(rows):
    return {(r.symbol, r.window_start): r for r in rows}


def _ts(seconds):
    return datetime.fromtimestamp(T0 / 1000 + seconds, tz=timezone.utc).replace(tzinfo=None)


def test_ten_second_candles(spark):
    got = _by_key(C.candles(_trades(spark), 10_000).collect())
    want = {
        ("BTCUSDT", 0): (101.75, 8.0, 4, 98.0, 104.0, 98.0, 102.0),
        ("BTCUSDT", 10): (104.5, 4.0, 2, 103.0, 105.0, 103.0, 105.0),
        ("BTCUSDT", 30): (110.0, 2.0, 1, 110.0, 110.0, 110.0, 110.0),
        ("ETHUSDT", 0): (10.0, 4.0, 1, 10.0, 10.0, 10.0, 10.0),
        ("ETHUSDT", 10): (float("nan"), 0.0, 1, 11.0, 11.0, 11.0, 11.0),
    }
    assert len(got) == len(want)
    for (sym, start), (vwap, vol, n, o, h, lo, c) in want.items():
        r = got[(sym, _ts(start))]
        assert r.window_end == _ts(start + 10)
        assert (math.isnan(r.vwap) and math.isnan(vwap)) or math.isclose(r.vwap, vwap)
        assert (r.volume, r.trade_count, r.open, r.high, r.low, r.close) == (vol, n, o, h, lo, c)


def test_arrival_order_changes_only_open_and_close(spark):
    got = _by_key(C.candles(_trades(spark), 10_000, order_by=["offset"]).collect())
    first = got[("BTCUSDT", _ts(0))]
    assert first.open == 100.0 and first.close == 102.0
    by_trade = _by_key(C.candles(_trades(spark), 10_000).collect())
    for key, r in got.items():
        other = by_trade[key]
        assert (r.trade_count, r.volume, r.high, r.low) == (
            other.trade_count,
            other.volume,
            other.high,
            other.low,
        )


def test_order_key_handles_negative_and_large_ids(spark):
    rows = [
        (-(2**62), "X", 5, 1.0, 1.0),
        (2**62, "X", 5, 2.0, 1.0),
        (0, "X", 5, 3.0, 1.0),
        (7, "X", 4, 4.0, 1.0),
    ]
    r = C.candles(_trades(spark, rows), 10_000).collect()[0]
    assert r.open == 4.0  # earliest time first
    assert r.close == 2.0  # latest time, largest id


def test_laws_on_random_trades(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        sym = rng.choice(["A", "B", "a", " A", ""])
        rows.append((rng.randint(-5, 10**6), sym, rng.randint(-30_000, 3_600_000), rng.choice([1.0, 2.5, 3.25, 100.0]), rng.choice([0.0, 1.0, 2.0])))
    df = _trades(spark, rows)
    ten = C.candles(df, 10_000).collect()
    hour = C.candles(df, C.HOUR_MS).collect()
    assert sum(r.trade_count for r in ten) == len(rows)
    for r in ten + hour:
        assert r.low <= r.open <= r.high and r.low <= r.close <= r.high
    # brute-force open/close by (trade_time, agg_trade_id)
    groups = {}
    for i, s, ms, p, q in rows:
        t = T0 + ms
        groups.setdefault((s, (t - t % 10_000)), []).append(((t, i), p))
    got = {(r.symbol, int(r.window_start.replace(tzinfo=timezone.utc).timestamp() * 1000)): r for r in ten}
    for key, items in groups.items():
        items.sort()
        r = got[key]
        first_key, last_key = items[0][0], items[-1][0]
        assert r.open in [p for k, p in items if k == first_key]
        assert r.close in [p for k, p in items if k == last_key]
    # the hour's trade_count is the sum of its 10-second candles
    sums = {}
    for r in ten:
        h = r.window_start.replace(minute=0, second=0)
        sums[(r.symbol, h)] = sums.get((r.symbol, h), 0) + r.trade_count
    assert {(r.symbol, r.window_start): r.trade_count for r in hour} == sums


def test_result_does_not_depend_on_partitioning(spark):
    df = _trades(spark)
    a = sorted(map(tuple, C.candles(df, 10_000).fillna(-1.0).collect()))
    b = sorted(map(tuple, C.candles(df.repartition(7), 10_000).fillna(-1.0).collect()))
    assert a == b


def test_rollup_of_stored_candles(spark):
    stored = C.candles(_trades(spark), 10_000).where("volume > 0")
    r = C.rollup_candles(stored, C.HOUR_MS).where("symbol = 'BTCUSDT'").collect()[0]
    assert (r.open, r.close, r.high, r.low, r.trade_count, r.volume) == (98.0, 110.0, 110.0, 98.0, 7, 14.0)
    assert math.isclose(r.vwap, (101.75 * 8 + 104.5 * 4 + 110 * 2) / 14)


def test_direction_counts_unchanged_as_up(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (2.0, 1.0)], "open double, close double")
    assert [r.direction for r in C.with_direction(df).collect()] == ["up", "up", "down"]


def test_late_trades_in_log_order(spark):
    # (partition, offset, append second, trade_time ms)
    rows = [(0, 1, 1, 1000), (0, 2, 2, 14000), (0, 3, 3, 2000), (0, 4, 4, 15000), (0, 5, 5, 3000), (1, 1, 5, 0)]
    df = spark.createDataFrame(
        [(p, o, datetime.fromtimestamp(1_700_000_000 + s, tz=timezone.utc), "S", t) for p, o, s, t in rows],
        "partition int, offset long, timestamp timestamp, symbol string, trade_time long",
    )
    got = {(r.partition, r.offset): r.behind_ms for r in late_trades(df, chunk_us=2_000_000).collect()}
    assert got == {(0, 5): 12000, (1, 1): 15000}
