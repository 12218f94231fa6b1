"""Missing trade ids, candle versions and repaired late candles, on rows worked out by hand and by brute force."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tickflow.operators import candle_log as CL
from tickflow.operators import trades as TR
from tickflow.plans import store, trades

CANDLE = (
    "partition int, offset bigint, timestamp timestamp, symbol string, window_start timestamp, window_end timestamp, "
    "vwap double, volume double, trade_count bigint, open double, high double, low double, close double"
)


def test_missing_trade_ids_match_a_walk_over_all_ids(spark):
    rng = random.Random(3)
    rows = [("A", 0, 0, 5), ("A", 9, 7, 5), ("ONE", 4, 4, 1), ("ONE", 2**63 - 1, 2**63 - 1, 2)]
    for symbol in "AB":
        for _ in range(60):
            first = rng.randrange(1, 400)
            rows.append((symbol, first, first + rng.randrange(0, 5), rng.randrange(1000)))
    rows += rows[:20]
    df = spark.createDataFrame(rows, "symbol string, first_trade_id bigint, last_trade_id bigint, trade_time bigint")
    want = {("ONE", 5, 2**63 - 2, 2**63 - 6, 1, 2)}
    for symbol in "AB":
        held = [r for r in rows if r[0] == symbol and 1 <= r[1] <= r[2]]
        covered = {i for r in held for i in range(r[1], r[2] + 1)}
        for end in sorted(covered):
            following = [i for i in covered if i > end]
            if following and min(following) > end + 1:
                start = min(following)
                want.add((
                    symbol, end + 1, start - 1, start - end - 1,
                    max(r[3] for r in held if r[2] == end), max(r[3] for r in held if r[1] == start),
                ))
    for width in (16, 1_000_000):
        got = [tuple(r) for r in TR.missing_trade_ids(df, width).collect()]
        assert len(got) == len(want) and set(got) == want


def test_candle_versions(spark):
    start = datetime(2024, 5, 6, 21)

    def message(offset, close, partition=0):
        at = start + timedelta(seconds=offset)
        return (partition, offset, at, "A", start, start + timedelta(seconds=10), 1.0, 1.0, 1, 1.0, 9.0, 1.0, close)

    rows = [message(1, 2.0), message(5, 2.0), message(7, 3.0), message(7, 4.0, 1), message(30, 2.0), message(31, 2.0)]
    want = [(1, 1, 7, 2.0), (2, 7, 7, 3.0), (3, 7, 30, 4.0), (4, 30, None, 2.0)]
    for width in (3, 100_000):
        got = CL.candle_versions(spark.createDataFrame(rows[::-1], CANDLE), width).orderBy("version").collect()
        assert [
            (r.version, (r.valid_from - start).seconds, r.valid_to and (r.valid_to - start).seconds, r.close) for r in got
        ] == want


def test_newest_versions_are_the_latest_candles(spark, data_dir):
    root = str(data_dir / "odd")
    newest = store.candle_history(spark, root).where("valid_to is null").select("symbol", "window_start", "close", "vwap")
    latest = store.latest_candle_per_key(spark, root).select("symbol", "window_start", "close", "vwap")
    assert sorted(map(str, newest.collect())) == sorted(map(str, latest.collect()))


def test_repair_replaces_only_windows_with_late_trades(spark, data_dir):
    root = str(data_dir / "sf0.001")
    late = {(r.symbol, r.window_end) for r in trades.late_trades(spark, root).collect()}
    full = {(r.symbol, r.window_end): r for r in trades.candles_10s(spark, root).collect()}
    want = {(r.symbol, r.window_end): r for r in store.read_table(spark, root, "candle_store").collect()}
    want |= {k: full[k] for k in late if full[k].volume > 0}
    got = store.repair_late_candles(spark, root).collect()
    assert late and len(got) == len(want)
    for r in got:
        w = want[r.symbol, r.window_end]
        assert (r.trade_count, r.open, r.close, r.high, r.low) == (w.trade_count, w.open, w.close, w.high, w.low)
        assert abs(r.vwap - w.vwap) <= 1e-9 * abs(w.vwap)
