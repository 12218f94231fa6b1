"""The trade log's record format: proto3 message ``Trade``, and its Arrow UDFs.

Message fields, by number::

    1 event_type (string)   2 event_time (int64)    3 symbol (string)
    4 agg_trade_id (int64)  5 price (double)        6 quantity (double)
    7 first_trade_id (int64) 8 last_trade_id (int64) 9 trade_time (int64)
    10 buyer_is_market_maker (bool)

The image has no ``spark-protobuf`` package, so the wire format is read and
written here, per Arrow batch: Spark ships only the columns a job needs to
the Python worker and partitions the work like any other projection.  Reading
and writing go field by field over all records of a batch at once; only unusual
records are read one by one.
On a cluster that has ``spark-protobuf``, ``from_protobuf`` / ``to_protobuf``
with a descriptor file does the same in the JVM.

Decoding follows proto3 rules: absent fields take their defaults, unknown
fields (and known fields sent with another wire type) are skipped, the last
occurrence of a field wins, and a record is corrupt when it is truncated,
uses wire type 6 or 7, ends a group it never started, has field number 0,
or holds a string that is not valid UTF-8.
"""

from __future__ import annotations

import struct
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRADE_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_type", T.StringType()),
    ("event_time", T.LongType()),
    ("symbol", T.StringType()),
    ("agg_trade_id", T.LongType()),
    ("price", T.DoubleType()),
    ("quantity", T.DoubleType()),
    ("first_trade_id", T.LongType()),
    ("last_trade_id", T.LongType()),
    ("trade_time", T.LongType()),
    ("buyer_is_market_maker", T.BooleanType()),
]
TRADE_COLUMNS = [name for name, _ in TRADE_FIELDS]

# Field number -> (position in TRADE_FIELDS, wire type, kind)
_STRING, _INT64, _DOUBLE, _BOOL = "string", "int64", "double", "bool"
_FIELDS = {
    1: (0, 2, _STRING),
    2: (1, 0, _INT64),
    3: (2, 2, _STRING),
    4: (3, 0, _INT64),
    5: (4, 1, _DOUBLE),
    6: (5, 1, _DOUBLE),
    7: (6, 0, _INT64),
    8: (7, 0, _INT64),
    9: (8, 0, _INT64),
    10: (9, 0, _BOOL),
}
_DEFAULTS = ("", 0, "", 0, 0.0, 0.0, 0, 0, 0, False)
# Ship this module's code with each UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MASK64 = (1 << 64) - 1
_SIGN64 = 1 << 63


class CorruptRecord(ValueError):
    """The bytes are not a complete, valid proto3 message."""


def _read_varint(buf: bytes, i: int, n: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if i >= n:
            raise CorruptRecord("truncated varint")
        b = buf[i]
        i += 1
        if shift < 64:
            result |= (b & 0x7F) << shift
        if b < 0x80:
            return result & _MASK64, i
        shift += 7
        if shift >= 70:
            raise CorruptRecord("varint longer than ten bytes")


def _skip_group(buf: bytes, i: int, n: int, number: int) -> int:
    while True:
        tag, i = _read_varint(buf, i, n)
        wire = tag & 7
        if tag >> 3 == 0 or tag > 0xFFFFFFFF:
            raise CorruptRecord("bad tag")
        if wire == 4:
            if tag >> 3 != number:
                raise CorruptRecord("unmatched end group")
            return i
        i = _skip_value(buf, i, n, wire, tag >> 3)


def _skip_value(buf: bytes, i: int, n: int, wire: int, number: int) -> int:
    if wire == 0:
        return _read_varint(buf, i, n)[1]
    if wire == 1:
        if i + 8 > n:
            raise CorruptRecord("truncated fixed64")
        return i + 8
    if wire == 2:
        length, i = _read_varint(buf, i, n)
        if length > n - i:
            raise CorruptRecord("length past the end")
        return i + length
    if wire == 5:
        if i + 4 > n:
            raise CorruptRecord("truncated fixed32")
        return i + 4
    if wire == 3:
        return _skip_group(buf, i, n, number)
    raise CorruptRecord("bad wire type")


def decode_trade(buf: bytes) -> tuple:
    """Decode one ``Trade`` message into a tuple in ``TRADE_COLUMNS`` order.

    This is the full rule set, for records that ``decode_records`` cannot read
    in bulk.
    """
    event_type, event_time, symbol, agg_trade_id = "", 0, "", 0
    price, quantity, first_id, last_id, trade_time, maker = 0.0, 0.0, 0, 0, 0, False
    n = len(buf)
    i = 0
    while i < n:
        tag = buf[i]
        i += 1
        if tag >= 0x80:
            tag, i = _read_varint(buf, i - 1, n)
            if tag > 0xFFFFFFFF:
                raise CorruptRecord("tag out of range")
        number = tag >> 3
        wire = tag & 7
        if number == 0:
            raise CorruptRecord("field number 0")
        if wire == 0 and number in (2, 4, 7, 8, 9, 10):
            if i >= n:
                raise CorruptRecord("truncated varint")
            b = buf[i]
            i += 1
            if b < 0x80:
                raw = b
            else:
                raw = b & 0x7F
                shift = 7
                while True:
                    if i >= n:
                        raise CorruptRecord("truncated varint")
                    b = buf[i]
                    i += 1
                    if shift < 64:
                        raw |= (b & 0x7F) << shift
                    if b < 0x80:
                        break
                    shift += 7
                    if shift >= 70:
                        raise CorruptRecord("varint longer than ten bytes")
                raw &= _MASK64
            if number == 10:
                maker = raw != 0
                continue
            value = raw - (1 << 64) if raw & _SIGN64 else raw
            if number == 9:
                trade_time = value
            elif number == 4:
                agg_trade_id = value
            elif number == 2:
                event_time = value
            elif number == 7:
                first_id = value
            else:
                last_id = value
        elif wire == 1 and (number == 5 or number == 6):
            if i + 8 > n:
                raise CorruptRecord("truncated double")
            if number == 5:
                price = struct.unpack_from("<d", buf, i)[0]
            else:
                quantity = struct.unpack_from("<d", buf, i)[0]
            i += 8
        elif wire == 2 and (number == 1 or number == 3):
            if i >= n:
                raise CorruptRecord("truncated varint")
            length = buf[i]
            if length < 0x80:
                i += 1
            else:
                length, i = _read_varint(buf, i, n)
            if length > n - i:
                raise CorruptRecord("length past the end")
            try:
                text = bytes(buf[i : i + length]).decode("utf-8")
            except UnicodeDecodeError as exc:
                raise CorruptRecord("string is not UTF-8") from exc
            i += length
            if number == 1:
                event_type = text
            else:
                symbol = text
        else:
            if wire == 4:
                raise CorruptRecord("end group without start")
            i = _skip_value(buf, i, n, wire, number)
    return (
        event_type, event_time, symbol, agg_trade_id, price,
        quantity, first_id, last_id, trade_time, maker,
    )


def _varint(value: int) -> bytes:
    value &= _MASK64
    out = bytearray()
    while value >= 0x80:
        out.append((value & 0x7F) | 0x80)
        value >>= 7
    out.append(value)
    return bytes(out)


def encode_trade(values: tuple) -> bytes:
    """Encode a tuple in ``TRADE_COLUMNS`` order; fields at their default are left out."""
    out = bytearray()
    for number in range(1, 11):
        pos, wire, kind = _FIELDS[number]
        v = values[pos]
        if kind == _STRING:
            if v:
                data = v.encode("utf-8")
                out += _varint(number << 3 | wire) + _varint(len(data)) + data
        elif kind == _INT64:
            if v:
                out += _varint(number << 3 | wire) + _varint(int(v))
        elif kind == _DOUBLE:
            packed = struct.pack("<d", float(v))
            if packed != b"\x00" * 8:
                out += _varint(number << 3 | wire) + packed
        elif v:
            out += _varint(number << 3 | wire) + b"\x01"
    return bytes(out)


DECODED_TYPE = T.StructType(
    [T.StructField(name, dtype) for name, dtype in TRADE_FIELDS]
    + [T.StructField("corrupt", T.BooleanType())]
)

_ARROW_TYPES = {
    T.StringType: pa.string(),
    T.LongType: pa.int64(),
    T.DoubleType: pa.float64(),
    T.BooleanType: pa.bool_(),
}


class _Batch:
    """Reads the ordinary records of an Arrow batch field by field, all records at once.

    ``data`` holds the bytes of all records, ``at`` the next unread byte of each
    and ``end`` its end.  A record that is not plainly a list of known fields,
    in order, each at most once and in at most eight bytes, is marked ``odd`` and left to
    ``decode_trade``.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, end: np.ndarray):
        # Padding lets every read run past the last record; ``end`` tells.
        self.data = np.concatenate([data, np.zeros(16, np.uint8)])
        self.at, self.end = at.copy(), end
        self.odd = np.zeros(len(at), bool)

    def words(self, rows: np.ndarray, kind: str) -> np.ndarray:
        """The next eight bytes of each row as one number."""
        overlapping = np.ndarray(len(self.data) - 7, kind, self.data, strides=(1,))
        return overlapping[np.minimum(self.at[rows], len(overlapping) - 1)]

    def varints(self, rows: np.ndarray) -> np.ndarray:
        word = self.words(rows, "<u8")
        # The lowest clear top bit marks the last byte.
        last = ~word & np.uint64(0x8080808080808080)
        last &= ~last + np.uint64(1)
        self.odd[rows[last == 0]] = True
        self.at[rows] += np.frexp(last.astype(np.float64))[1] // 8
        word &= (last - np.uint64(1)) & np.uint64(0x7F7F7F7F7F7F7F7F)
        # Close the gaps between the groups of 7, 14 and 28 bits.
        for gap, low in ((1, 0x007F007F007F007F), (2, 0x00003FFF00003FFF), (4, 0x000000000FFFFFFF)):
            low = np.uint64(low)
            word = (word & low) | ((word & ~low) >> np.uint64(gap))
        return word

    def read(self) -> list[np.ndarray]:
        """One array per field; strings as pairs (start, length)."""
        n = len(self.at)
        kinds = {_STRING: np.int64, _INT64: np.uint64, _DOUBLE: np.float64, _BOOL: bool}
        fields = [np.zeros((n, 2) if kind == _STRING else n, kinds[kind]) for _, _, kind in _FIELDS.values()]
        for number, (place, wire, kind) in _FIELDS.items():
            tags = self.data[np.minimum(self.at, len(self.data) - 1)]
            rows = np.flatnonzero((tags == (number << 3 | wire)) & (self.at < self.end) & ~self.odd)
            self.at[rows] += 1
            if kind == _DOUBLE:
                fields[place][rows] = self.words(rows, "<f8")
                self.at[rows] += 8
                continue
            value = self.varints(rows)
            if kind == _STRING:
                length = np.minimum(value, np.uint64(len(self.data))).astype(np.int64)
                fields[place][rows] = np.stack([self.at[rows], length], 1)
                self.at[rows] += length
            else:
                fields[place][rows] = value != 0 if kind == _BOOL else value
        self.odd |= self.at != self.end
        return fields

    def strings(self, spans: np.ndarray) -> pa.Array:
        """Texts of (start, length) spans; records with other than ASCII text become odd."""
        lengths = np.where(self.odd, 0, spans[:, 1])
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        index = np.repeat(spans[:, 0] - offsets[:-1], lengths) + np.arange(offsets[-1])
        text = self.data[index]
        if (text >= 0x80).any():
            self.odd[np.searchsorted(offsets, np.flatnonzero(text >= 0x80), "right") - 1] = True
            return self.strings(spans)
        return pa.LargeStringArray.from_buffers(
            len(spans), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)
        ).cast(pa.string())


def decode_records(values: pa.Array) -> pa.Array:
    """Structs of the ten trade fields and ``corrupt`` for an array of binary records.

    A null record gives nulls, a corrupt one nulls and ``corrupt`` = true.
    """
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    present = values.is_valid().to_numpy(zero_copy_only=False)
    batch = _Batch(np.frombuffer(data or b"", np.uint8), offsets[:-1], np.where(present, offsets[1:], offsets[:-1]))
    fields = batch.read()
    texts = [batch.strings(f) if f.ndim == 2 else None for f in fields]
    # A text may have made a record odd after another text was read; odd rows are replaced anyway.
    rows = np.flatnonzero(batch.odd & present)
    odd, corrupt = [], np.zeros(len(values), bool)
    for i in rows.tolist():
        try:
            odd.append(decode_trade(values[i].as_py()))
        except CorruptRecord:
            corrupt[i] = True
            odd.append(_DEFAULTS)
    missing = pa.array(corrupt | ~present)
    arrays = []
    for k, (_, dtype) in enumerate(TRADE_FIELDS):
        kind = _ARROW_TYPES[type(dtype)]
        column = texts[k] if texts[k] is not None else pa.array(fields[k].view(np.int64) if kind == pa.int64() else fields[k], kind)
        if odd:
            column = pc.replace_with_mask(column, pa.array(batch.odd & present), pa.array([o[k] for o in odd], kind))
        arrays.append(pc.if_else(missing, pa.scalar(None, kind), column))
    arrays.append(pa.array(corrupt, mask=~present))
    return pa.StructArray.from_arrays(arrays, names=[*TRADE_COLUMNS, "corrupt"])


# Arrow-native UDFs: NaN prices stay NaN (a pandas round trip would turn them into nulls).
_decode_udf = F.arrow_udf(decode_records, DECODED_TYPE)


def decode_trade_column(value: Column | str) -> Column:
    """Struct of the ten trade fields plus ``corrupt`` (null for a null value)."""
    return _decode_udf(F.col(value) if isinstance(value, str) else value)


def decode_trade_batches(df, keep: list[str], value: str = "value"):
    """Decode ``value`` per Arrow batch with ``mapInArrow``: ``keep`` columns,
    the ten trade fields and ``corrupt``.

    A map-in-Arrow node decodes every record exactly once; later filters on
    the decoded columns stay above it instead of being pushed down into a
    second evaluation of the decoder.
    """
    in_schema = df.select(*keep).schema
    out_schema = T.StructType(list(in_schema.fields) + list(DECODED_TYPE.fields))
    names = [f.name for f in out_schema.fields]

    def decode(batches):
        for batch in batches:
            decoded = decode_records(batch.column(value))
            arrays = [batch.column(k) for k in keep]
            arrays += [decoded.field(i) for i in range(decoded.type.num_fields)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    columns = list(dict.fromkeys([*keep, value]))
    return df.select(*columns).mapInArrow(decode, out_schema)


def _varint_sizes(values: np.ndarray) -> np.ndarray:
    """Bytes that each unsigned value takes as a varint."""
    sizes = np.ones(len(values), np.int64)
    for shift in range(7, 64, 7):
        sizes += values >= np.uint64(1 << shift)
    return sizes


def _write_varints(out: np.ndarray, at: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> None:
    for k in range(int(sizes.max(initial=0))):
        rows = np.flatnonzero(sizes > k)
        low = (values[rows] >> np.uint64(7 * k)).astype(np.uint8) & 0x7F
        out[at[rows] + k] = low | np.where(sizes[rows] > k + 1, 0x80, 0).astype(np.uint8)


def encode_records(*columns: pa.Array) -> pa.Array:
    """``Trade`` messages of ten columns in ``TRADE_COLUMNS`` order; a row with a null gives null.

    The lengths of all fields give every field its place in one buffer, into
    which the fields are then written, each for all records at once.
    """
    n = len(columns[0])
    if not n:
        return pa.array([], pa.binary())
    present = np.logical_and.reduce([c.is_valid().to_numpy(zero_copy_only=False) for c in columns])
    fields, lengths = [], np.zeros(n, np.int64)
    for number, (pos, wire, kind) in _FIELDS.items():
        column, text = columns[pos], None
        if kind == _STRING:
            column = column.cast(pa.large_binary())
            edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
            text, values = (column.buffers()[2], edges), np.diff(edges).view(np.uint64)
        elif kind == _BOOL:
            values = column.fill_null(False).to_numpy(zero_copy_only=False).astype(np.uint64)
        else:
            values = column.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
        rows = np.flatnonzero(present & (values != 0))
        values = values[rows]
        sizes = np.full(len(rows), 8) if kind == _DOUBLE else _varint_sizes(values)
        fields.append((number << 3 | wire, kind, rows, values, sizes, text))
        lengths[rows] += 1 + sizes + (values.view(np.int64) if text else 0)

    offsets = np.concatenate([[0], np.cumsum(lengths)])
    out, place = np.empty(offsets[-1], np.uint8), offsets[:-1].copy()
    for tag, kind, rows, values, sizes, text in fields:
        at = place[rows]
        out[at] = tag
        at += 1
        if kind == _DOUBLE:
            out[at[:, None] + np.arange(8)] = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        else:
            _write_varints(out, at, values, sizes)
        at += sizes
        if text and len(rows):
            data, edges = text
            size = values.view(np.int64)
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            out[np.repeat(at, size) + within] = np.frombuffer(data, np.uint8)[np.repeat(edges[rows], size) + within]
            at += size
        place[rows] = at
    messages = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), n, [pa.array(present).buffers()[1], pa.py_buffer(offsets), pa.py_buffer(out)]
    )
    return messages.cast(pa.binary())


_encode_udf = F.arrow_udf(encode_records, T.BinaryType())


def encode_trade_columns(*cols: Column | str) -> Column:
    """Binary ``Trade`` message from the ten trade columns in ``TRADE_COLUMNS`` order."""
    return _encode_udf(*[F.col(c) if isinstance(c, str) else c for c in cols])
