"""Feed-frame classification, typing and number prefixes."""

from __future__ import annotations

import math

import pytest

from tickflow.functions.numbers import with_number_prefix
from tickflow.operators import frames as FR

# Frames below are made up for the tests: a base aggregate-trade frame and variants.
BASE = (
    '{"e":"aggTrade","E":1704067201005,"s":"BTCUSDT","a":1,"p":"100.0","q":"1.0",'
    '"f":10,"l":12,"T":1704067201000,"m":false}'
)


def _frames(spark, values):
    rows = [("feed-test", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source string, seq long, value string")


def _classify(spark, values):
    out = FR.classify_frames(_frames(spark, values)).orderBy("seq").collect()
    return [(r.status, r.reason, r.field) for r in out], out


CASES = [
    (BASE, ("accepted", None, None)),
    (BASE, ("accepted", None, None)),
    (BASE[:-1] + ',"M":true}', ("accepted", None, None)),
    ('{"result":null,"id":1}', ("ignored", None, None)),
    (BASE.replace('"aggTrade"', '"trade"'), ("ignored", None, None)),
    ("[1]", ("ignored", None, None)),
    ('{"e":', ("rejected", "invalid_json", None)),
    (BASE.replace(',"q":"1.0"', ""), ("rejected", "bad_field", "q")),
    (BASE.replace('"p":"100.0"', '"p":100.0'), ("rejected", "bad_field", "p")),
    (BASE.replace('"p":"100.0"', '"p":"abc"'), ("rejected", "bad_field", "p")),
    (BASE.replace('"T":1704067201000', '"T":"1704067201000"'), ("rejected", "bad_field", "T")),
    (BASE.replace('"m":false', '"m":"false"'), ("rejected", "bad_field", "m")),
    (BASE.replace('"p":"100.0"', '"p":"12.5abc"'), ("accepted", None, None)),
    (BASE + " trailing", ("rejected", "invalid_json", None)),
    (BASE + "}", ("rejected", "invalid_json", None)),
    (BASE + "]", ("rejected", "invalid_json", None)),
    ("", ("rejected", "invalid_json", None)),
    (None, ("rejected", "invalid_json", None)),
    ("null", ("ignored", None, None)),
    ("ping", ("rejected", "invalid_json", None)),
    (BASE.replace('"q":"1.0"', '"q":null'), ("rejected", "bad_field", "q")),
    (BASE.replace('"q":"1.0"', '"q":"1e999"'), ("rejected", "bad_field", "q")),
    (BASE.replace('"E":1704067201005', '"E":1e300'), ("rejected", "bad_field", "E")),
    (BASE.replace('"a":1', '"a":99999999999999999999'), ("rejected", "bad_field", "a")),
    (BASE.replace('"E":1704067201005,', '').replace('"s":"BTCUSDT"', '"s":5'), ("rejected", "bad_field", "E")),
    (BASE.replace('"s":"BTCUSDT"', '"s":5'), ("rejected", "bad_field", "s")),
]


def test_classification_cases(spark):
    got, _ = _classify(spark, [v for v, _ in CASES])
    assert got == [want for _, want in CASES]


def test_typed_fields(spark):
    values = [
        BASE,
        BASE.replace('"p":"100.0"', '"p":" 7.5"').replace('"T":1704067201000', '"T":1704067201000.9'),
        BASE.replace('"p":"100.0"', '"p":"0x1A"').replace('"s":"BTCUSDT"', '"s":" btcusdt "'),
        BASE.replace('"q":"1.0"', '"q":"nan"').replace('"m":false', '"m":true'),
        BASE.replace('"q":"1.0"', '"q":"-INF"'),
    ]
    _, rows = _classify(spark, values)
    assert [r.status for r in rows] == ["accepted"] * 5
    assert rows[0].price == 100.0 and rows[0].quantity == 1.0 and rows[0].buyer_is_market_maker is False
    assert rows[0].event_type == "aggTrade" and rows[0].symbol == "BTCUSDT"
    assert rows[1].price == 7.5 and rows[1].trade_time == 1704067201000
    assert rows[2].price == 26.0 and rows[2].symbol == " btcusdt "
    assert math.isnan(rows[3].quantity) and rows[3].buyer_is_market_maker is True
    assert rows[4].quantity == float("-inf")


def test_fields_are_null_unless_accepted(spark):
    _, rows = _classify(spark, ['{"result":null,"id":1}', '{"e":'])
    for r in rows:
        assert r.price is None and r.symbol is None and r.event_type is None


@pytest.mark.parametrize(
    "text,want",
    [
        ("1.", 1.0),
        (".5", 0.5),
        ("  -2.5e3xyz", -2500.0),
        ("1e", 1.0),
        ("1e+", 1.0),
        ("+.5e-1", 0.05),
        ("0x10", 16.0),
        ("0x1.8p1", 3.0),
        ("-0x.8", -0.5),
        ("0xZ", 0.0),
        ("inf", float("inf")),
        ("Infinity", float("inf")),
        ("-infinite", float("-inf")),
        ("1e999", None),
        ("-1e999", None),
        ("abc", None),
        ("-", None),
        ("", None),
        (".", None),
        (None, None),
    ],
)
def test_number_prefix(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    got = with_number_prefix(df, "t", "v").collect()[0].v
    assert got == want


def test_nan_prefix(spark):
    df = spark.createDataFrame([("nan",), ("-NaN(1)",)], "t string")
    assert all(math.isnan(r.v) for r in with_number_prefix(df, "t", "v").collect())


def test_status_counts_include_zero_rows(spark):
    classified = FR.classify_frames(_frames(spark, [BASE, BASE]))
    counts = {r.status: r.frames for r in FR.status_counts(classified).collect()}
    assert counts == {"accepted": 2, "ignored": 0, "rejected": 0}


def test_mixed_frame_totals(spark):
    values = [v for v, _ in CASES[:13]]
    classified = FR.classify_frames(_frames(spark, values))
    counts = {r.status: r.frames for r in FR.status_counts(classified).collect()}
    assert counts == {"accepted": 4, "ignored": 3, "rejected": 6}
