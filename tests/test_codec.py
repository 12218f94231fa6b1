"""The proto3 Trade codec: fixed vectors, corruption, round trips, and Spark UDFs."""

from __future__ import annotations

import math
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickflow.functions.protobuf import (
    CorruptRecord,
    decode_records,
    decode_trade,
    decode_trade_column,
    encode_records,
    encode_trade,
    encode_trade_columns,
    TRADE_COLUMNS,
)

BASE = ("aggTrade", 1704067201005, "BTCUSDT", 1, 100.0, 1.0, 10, 12, 1704067201000, False)
BASE_HEX = (
    "0a08616767547261646510edefc792cc311a0742544355534454200129000000000000594031"
    "000000000000f03f380a400c48e8efc792cc31"
)


def test_base_trade_encodes_to_known_bytes():
    assert encode_trade(BASE).hex() == BASE_HEX
    assert decode_trade(bytes.fromhex(BASE_HEX)) == BASE


def test_false_flag_is_absent_and_decodes_false():
    assert decode_trade(encode_trade(BASE))[9] is False


def test_truncated_record_is_corrupt():
    with pytest.raises(CorruptRecord):
        decode_trade(bytes.fromhex(BASE_HEX)[:-1])


def test_empty_record_decodes_to_defaults():
    assert decode_trade(b"") == ("", 0, "", 0, 0.0, 0.0, 0, 0, 0, False)


@pytest.mark.parametrize(
    "raw",
    [
        b"\x0e",  # wire type 6
        b"\x0f",  # wire type 7
        b"\x0c",  # end group without start
        b"\x00\x01",  # field number 0
        b"\x0a\x05abc",  # length past the end
        b"\x0a\x02\xff\xfe",  # string is not UTF-8
        b"\x29\x00\x00",  # truncated double
    ],
)
def test_malformed_records_are_corrupt(raw):
    with pytest.raises(CorruptRecord):
        decode_trade(raw)


def test_unknown_and_mistyped_fields_are_skipped():
    # field 11 (unknown, varint) and field 1 sent as a varint are both skipped
    raw = b"\x58\x05" + b"\x08\x07" + encode_trade(BASE)
    assert decode_trade(raw) == BASE


def test_last_occurrence_wins():
    raw = encode_trade(BASE) + b"\x20\x05"  # agg_trade_id = 5 again at the end
    assert decode_trade(raw)[3] == 5


def test_negative_ints_take_ten_bytes():
    values = ("", -1, "", 0, 0.0, 0.0, 0, 0, 0, False)
    raw = encode_trade(values)
    assert raw == b"\x10" + b"\xff" * 9 + b"\x01"
    assert decode_trade(raw) == values


def test_negative_zero_price_is_written():
    values = ("", 0, "", 0, -0.0, 0.0, 0, 0, 0, False)
    raw = encode_trade(values)
    assert raw == b"\x29" + struct.pack("<d", -0.0)


longs = st.integers(min_value=-(2**63), max_value=2**63 - 1)
doubles = st.floats(allow_nan=True, allow_infinity=True)
texts = st.text(max_size=20)


trades = st.tuples(texts, longs, texts, longs, doubles, doubles, longs, longs, longs, st.booleans())


@settings(max_examples=300, deadline=None)
@given(trades)
def test_round_trip(values):
    back = decode_trade(encode_trade(values))
    for a, b in zip(values, back):
        if isinstance(a, float) and math.isnan(a):
            assert math.isnan(b)
        else:
            assert a == b


@settings(max_examples=200, deadline=None)
@given(trades)
def test_matches_google_protobuf_runtime(values):
    pb = pytest.importorskip("google.protobuf")
    assert pb is not None
    message = _google_trade_class()()
    names = TRADE_COLUMNS
    for name, v in zip(names, values):
        setattr(message, name, v)
    raw = message.SerializeToString()
    assert decode_trade(raw)[:4] == tuple(values[:4])
    if not any(isinstance(v, float) and math.isnan(v) for v in values):
        assert encode_trade(values) == raw


_TRADE_CLASS = []


def _google_trade_class():
    if _TRADE_CLASS:
        return _TRADE_CLASS[0]
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    f = descriptor_pb2.FileDescriptorProto(name="trade_test.proto", package="t", syntax="proto3")
    m = f.message_type.add(name="Trade")
    T = descriptor_pb2.FieldDescriptorProto
    kinds = [T.TYPE_STRING, T.TYPE_INT64, T.TYPE_STRING, T.TYPE_INT64, T.TYPE_DOUBLE,
             T.TYPE_DOUBLE, T.TYPE_INT64, T.TYPE_INT64, T.TYPE_INT64, T.TYPE_BOOL]
    for number, (name, kind) in enumerate(zip(TRADE_COLUMNS, kinds), start=1):
        m.field.add(name=name, number=number, type=kind, label=T.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(f)
    cls = message_factory.GetMessageClass(pool.FindMessageTypeByName("t.Trade"))
    _TRADE_CLASS.append(cls)
    return cls


def test_udfs_round_trip_in_spark(spark):
    rows = [BASE, ("", 0, "", 0, 0.0, 0.0, 0, 0, 0, False), ("aggTrade", -5, "ÄÖ", 2**62, float("nan"), -0.0, 1, 2, 3, True)]
    df = spark.createDataFrame(
        rows,
        "event_type string, event_time long, symbol string, agg_trade_id long, price double, "
        "quantity double, first_trade_id long, last_trade_id long, trade_time long, "
        "buyer_is_market_maker boolean",
    )
    encoded = df.select(encode_trade_columns(*TRADE_COLUMNS).alias("value"))
    decoded = encoded.select(decode_trade_column("value").alias("t")).select("t.*").collect()
    for want, got in zip(rows, decoded):
        assert got["corrupt"] is False
        for name, v in zip(TRADE_COLUMNS, want):
            g = got[name]
            assert (math.isnan(v) and math.isnan(g)) if isinstance(v, float) and math.isnan(v) else g == v


def test_bulk_and_single_readers_agree():
    good = encode_trade(BASE)
    wide = encode_trade((*BASE[:1], -5, "ÄÖ", 1 << 62, float("nan"), -0.0, *BASE[6:]))
    # made-up odd and corrupt records
    records = [
        good, None, b"", good[:-1], good + good, b"\x00", b"\x0a\xff", wide, b"\x08" + b"\xff" * 11,
        b"\x22\x03abc" + good, good + b"\x50\x00", b"\x1a\x02\xff\xfe", b"\x29\x01", b"\x1a\x80\x80\x80\x80\x80\x80\x80\x80\x80\x01",
    ]
    for values in (pa.array(records, pa.binary()), pa.array([b"x", *records], pa.binary())[1:], pa.array([], pa.binary())):
        for record, row in zip(values.to_pylist(), decode_records(values).to_pylist()):
            if record is None:
                assert set(row.values()) == {None}
                continue
            try:
                want = (*decode_trade(record), False)
            except CorruptRecord:
                want = (*[None] * 10, True)
            assert repr(tuple(row.values())) == repr(want)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(*[st.one_of(st.none(), s) for s in (texts, longs, texts, longs, doubles, doubles, longs, longs, longs, st.booleans())]) | trades))
def test_bulk_writer_gives_the_same_bytes(rows):
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    rows = [BASE, *rows, (BASE[0] * 40, *BASE[1:])]
    columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
    want = [None if None in r else encode_trade(r) for r in rows]
    assert encode_records(*columns).to_pylist() == want
    assert encode_records(*[c[1:] for c in columns]).to_pylist() == want[1:]
    assert encode_records(*[c[:0] for c in columns]).to_pylist() == []
