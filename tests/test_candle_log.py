"""Candle-log messages: strict decoding, encoding round trip, winners and laws."""

from __future__ import annotations

import json
import math
from datetime import datetime

from tickflow.operators import candle_log as CL
from tickflow.operators import candles as C

# A made-up candle message used as the base of the cases below.
BASE = {
    "symbol": "BTCUSDT",
    "window_start": "2024-01-01 00:00:00.000",
    "window_end": "2024-01-01 00:00:10.000",
    "vwap": 101.75,
    "volume": 8.0,
    "trade_count": 4,
    "open": 98.0,
    "high": 104.0,
    "low": 98.0,
    "close": 102.0,
}


def _with(**kw):
    m = dict(BASE)
    for k, v in kw.items():
        if v is ...:
            m.pop(k)
        else:
            m[k] = v
    return json.dumps(m)


CASES = [
    (json.dumps(BASE), ("accepted", None, None)),
    (_with(extra="x"), ("accepted", None, None)),
    (json.dumps(BASE).replace('"volume": 8.0', '"volume": 8'), ("accepted", None, None)),
    (_with(trade_count=4.9), ("accepted", None, None)),
    (_with(window_start="2024-01-01 00:00:00"), ("accepted", None, None)),
    (_with(window_start="2024-01-01 00:00:00.123456"), ("accepted", None, None)),
    (_with(close=...), ("rejected", "bad_field", "close")),
    (_with(vwap=None), ("rejected", "bad_field", "vwap")),
    (_with(vwap="NaN"), ("rejected", "bad_field", "vwap")),
    (_with(trade_count="4"), ("rejected", "bad_field", "trade_count")),
    (_with(symbol=5, close=...), ("rejected", "bad_field", "symbol")),
    (_with(window_start="nope"), ("rejected", "bad_timestamp", "window_start")),
    (_with(window_end="2024-02-30 00:00:00"), ("rejected", "bad_timestamp", "window_end")),
    (_with(window_start=""), ("rejected", "bad_timestamp", "window_start")),
    (json.dumps(BASE)[:-5], ("rejected", "invalid_json", None)),
    ("[1]", ("rejected", "invalid_json", None)),
    (json.dumps(BASE) + " x", ("rejected", "invalid_json", None)),
]


def _log(spark, texts):
    rows = [(0, i, None if t is None else t.encode()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_decode_cases(spark):
    decoded = CL.decode_candle_messages(_log(spark, [t for t, _ in CASES])).orderBy("offset").collect()
    assert [(r.status, r.reason, r.field) for r in decoded] == [want for _, want in CASES]
    first = decoded[0]
    assert first.window_start == datetime(2024, 1, 1, 0, 0, 0)
    assert first.trade_count == 4 and first.vwap == 101.75
    assert decoded[3].trade_count == 4
    assert decoded[5].window_start == datetime(2024, 1, 1, 0, 0, 0, 123456)


def test_invalid_utf8_is_invalid_json(spark):
    df = spark.createDataFrame([(0, 0, b'{"symbol":"\xff"}')], "partition int, offset long, value binary")
    r = CL.decode_candle_messages(df).collect()[0]
    assert (r.status, r.reason) == ("rejected", "invalid_json")


def test_encode_round_trip(spark):
    trades = spark.createDataFrame(
        [(1, "BTC", 1704067201000, 100.5, 2.0), (2, "BTC", 1704067202000, 101.0, 1.0), (3, "E", 1704067203000, 5.0, 0.0)],
        "agg_trade_id long, symbol string, trade_time long, price double, quantity double",
    )
    candles = C.candles(trades, 10_000)
    messages = CL.encode_candles(candles)
    texts = {r.symbol: json.loads(r.value) for r in messages.collect()}
    assert texts["BTC"]["window_start"] == "2024-01-01 00:00:00.000"
    assert texts["BTC"]["window_end"] == "2024-01-01 00:00:10.000"
    assert isinstance(texts["BTC"]["trade_count"], int)
    assert texts["E"]["vwap"] == "NaN"
    assert set(texts["BTC"]) == set(BASE)
    back = CL.decode_candle_messages(
        messages.select("value", "symbol").selectExpr("0 as partition", "0L as offset", "cast(value as binary) as value")
    )
    accepted = {r.symbol: r for r in back.where("status = 'accepted'").collect()}
    original = {r.symbol: r for r in candles.collect()}
    assert set(accepted) == {"BTC"}
    for c in ["window_start", "window_end", "vwap", "volume", "trade_count", "open", "high", "low", "close"]:
        assert accepted["BTC"][c] == original["BTC"][c]
    written = {r.symbol: r for r in CL.read_written_candles(messages).collect()}
    assert math.isnan(written["E"].vwap) and written["E"].window_start == original["E"].window_start


def test_latest_per_key_prefers_offset_then_partition(spark):
    rows = [
        (0, 10, "S", 1.0),
        (1, 10, "S", 2.0),
        (0, 9, "S", 3.0),
        (0, 5, "T", 4.0),
        (2, 1, "s", 5.0),
    ]
    df = spark.createDataFrame(rows, "partition int, offset long, symbol string, close double").withColumn(
        "window_start", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(datetime(2024, 1, 1))
    )
    got = {r.symbol: (r.close, r.partition, r.offset, r.versions) for r in CL.latest_per_key(df, columns=["close"]).collect()}
    assert got == {"S": (2.0, 1, 10, 3), "T": (4.0, 0, 5, 1), "s": (5.0, 2, 1, 1)}


def test_law_violations(spark):
    rows = [
        ("ok", datetime(2024, 1, 1, 0, 0, 0), datetime(2024, 1, 1, 0, 0, 10), 5.0, 1.0, 1, 5.0, 6.0, 4.0, 5.0),
        ("bad", datetime(2024, 1, 1, 0, 0, 3), datetime(2024, 1, 1, 0, 0, 20), 9.0, 0.0, 0, 7.0, 6.0, 4.0, 3.0),
    ]
    df = spark.createDataFrame(
        rows,
        "symbol string, window_start timestamp, window_end timestamp, vwap double, volume double, "
        "trade_count long, open double, high double, low double, close double",
    )
    got = sorted((r.symbol, r.rule) for r in CL.candle_law_violations(df).collect())
    assert got == [
        ("bad", "alignment"),
        ("bad", "close_range"),
        ("bad", "count"),
        ("bad", "open_range"),
        ("bad", "volume"),
        ("bad", "vwap_range"),
        ("bad", "width"),
    ]
