"""Spark jobs against plain-Python brute force over the sample tables."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from tickflow.functions.protobuf import CorruptRecord, decode_trade
from tickflow.plans import frames as PF
from tickflow.plans import trades as PT

INT64 = (-(2**63), 2**63 - 1)
HEX = re.compile(r"\s*([+-]?)0[xX]([0-9a-fA-F]*)(?:\.([0-9a-fA-F]*))?(?:[pP]([+-]?\d+))?")
SPECIAL = re.compile(r"\s*([+-]?)(infinity|inf|nan)", re.IGNORECASE)
DECIMAL = re.compile(r"\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)")


def _prefix_number(text):
    m = HEX.match(text)
    if m and (m.group(2) or m.group(3)):
        whole = int(m.group(2) or "0", 16)
        frac_digits = (m.group(3) or "")[:13]
        frac = int(frac_digits, 16) / 16 ** len(frac_digits) if frac_digits else 0.0
        v = (whole + frac) * 2.0 ** int(m.group(4) or 0)
        return -v if m.group(1) == "-" else v
    m = SPECIAL.match(text)
    if m:
        if m.group(2).lower() == "nan":
            return float("nan")
        return float("-inf") if m.group(1) == "-" else float("inf")
    m = DECIMAL.match(text)
    if not m:
        return None
    v = float(m.group(1))
    return None if math.isinf(v) else v


def _reject_constant(name):
    raise ValueError(name)


def _classify(text):
    status, fields, _ = _classify_with_field(text)
    return status, fields


def _classify_with_field(text):
    if text is None:
        return "rejected", None, None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "rejected", None, None
    if not isinstance(obj, dict) or obj.get("e") != "aggTrade":
        return "ignored", None, None

    def number(v):
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return None
        if isinstance(v, float) and (math.isinf(v) or math.isnan(v)):
            return None
        n = int(v)
        return n if INT64[0] <= n <= INT64[1] else None

    fields = {}
    for key in ["E", "s", "a", "p", "q", "f", "l", "T", "m"]:
        v = obj.get(key)
        if key == "s":
            ok = v if isinstance(v, str) else None
        elif key in "pq":
            ok = _prefix_number(v) if isinstance(v, str) else None
        elif key == "m":
            ok = v if isinstance(v, bool) else None
        else:
            ok = number(v)
        if ok is None:
            return "rejected", None, key
        fields[key] = ok
    return "accepted", fields, None


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b or math.isclose(a, b, rel_tol=1e-9)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_frames_matches_plain_python(spark, data_dir, scale):
    table = pq.read_table(data_dir / scale / "feed_frames.parquet").to_pylist()
    want = {}
    for row in table:
        want[(row["source"], row["seq"])] = _classify(row["value"])
    got = {(r.source, r.seq): r for r in PF.parse_frames(spark, str(data_dir / scale)).collect()}
    assert set(got) == set(want)
    keys = {"event_time": "E", "symbol": "s", "agg_trade_id": "a", "price": "p", "quantity": "q",
            "first_trade_id": "f", "last_trade_id": "l", "trade_time": "T", "buyer_is_market_maker": "m"}
    for k, (status, fields) in want.items():
        r = got[k]
        assert r.status == status, (k, r.status, status)
        if fields:
            for col, key in keys.items():
                assert _same(r[col], fields[key]), (k, col, r[col], fields[key])


def _decoded_trades(path):
    rows = []
    for rec in pq.read_table(path, columns=["value"]).to_pylist():
        if rec["value"] is None:
            continue
        try:
            rows.append(decode_trade(rec["value"]))
        except CorruptRecord:
            continue
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("window_ms", [10_000, 3_600_000])
def test_candles_match_plain_python(spark, data_dir, scale, window_ms):
    groups = defaultdict(list)
    for t in _decoded_trades(data_dir / scale / "trade_log.parquet"):
        _, _, symbol, agg_id, price, qty, _, _, trade_time, _ = t
        groups[(symbol, trade_time - trade_time % window_ms)].append((trade_time, agg_id, price, qty))
    job = PT.candles_10s if window_ms == 10_000 else PT.candles_1h
    got = {}
    for r in job(spark, str(data_dir / scale)).collect():
        start = r.window_start.replace(tzinfo=timezone.utc)
        got[(r.symbol, round(start.timestamp() * 1000))] = r
    assert set(got) == set(groups)
    for key, trades in groups.items():
        r = got[key]
        trades.sort(key=lambda x: (x[0], x[1]))
        volume = sum(q for _, _, _, q in trades)
        notional = sum(p * q for _, _, p, q in trades)
        vwap = float("nan") if volume == 0 else notional / volume
        prices = [p for _, _, p, _ in trades]
        finite = [p for p in prices if not math.isnan(p)]
        # NaN orders above every number, as Spark compares doubles
        high = float("nan") if len(finite) < len(prices) else max(prices)
        low = min(finite) if finite else float("nan")
        assert r.trade_count == len(trades)
        assert _same(r.volume, volume)
        assert _same(r.vwap, vwap)
        assert _same(r.high, high) and _same(r.low, low)
        first, last = trades[0][:2], trades[-1][:2]
        assert any(_same(r.open, p) for t, i, p, _ in trades if (t, i) == first)
        assert any(_same(r.close, p) for t, i, p, _ in trades if (t, i) == last)


def _log_records(path):
    out = []
    for rec in pq.read_table(path).to_pylist():
        if rec["value"] is None:
            continue
        try:
            out.append((rec, decode_trade(rec["value"])))
        except CorruptRecord:
            out.append((rec, None))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trade_log_reports_match_plain_python(spark, data_dir, scale):
    root = str(data_dir / scale)
    records = _log_records(data_dir / scale / "trade_log.parquet")
    # corrupt records
    want_corrupt = {(r["partition"], r["offset"]): len(r["value"]) for r, t in records if t is None}
    got_corrupt = {(r.partition, r.offset): r.length for r in PT.trade_log_corrupt(spark, root).collect()}
    assert got_corrupt == want_corrupt
    # repeated trades
    keyed = defaultdict(list)
    for r, t in records:
        if t is not None:
            keyed[(t[2], t[3])].append(r)
    want_rep = {k: (len(v), len({x["value"] for x in v})) for k, v in keyed.items() if len(v) > 1}
    got_rep = {(r.symbol, r.agg_trade_id): (r.copies, r.variants) for r in PT.repeated_trades(spark, root).collect()}
    assert got_rep == want_rep
    # late trades, judged record by record in log order
    ordered = sorted(
        ((r["timestamp"], r["partition"], r["offset"], t) for r, t in records if t is not None),
        key=lambda x: x[:3],
    )
    want_late, top = {}, None
    for ts, p, o, t in ordered:
        trade_time = t[8]
        if top is not None:
            end = (trade_time - trade_time % 10_000) + 10_000
            if end <= top - 5_000:
                want_late[(p, o)] = top - trade_time
        top = trade_time if top is None else max(top, trade_time)
    got_late = {(r.partition, r.offset): r.behind_ms for r in PT.late_trades(spark, root).collect()}
    assert got_late == want_late


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_symbols_match_plain_python(spark, data_dir, scale):
    per_day = defaultdict(lambda: defaultdict(float))
    for t in _decoded_trades(data_dir / scale / "trade_log.parquet"):
        day = t[8] // 86_400_000
        per_day[day][t[2]] += t[4] * t[5]
    got = {(r.day.toordinal(), r.rank): (r.symbol, r.notional) for r in PT.top_symbols_by_notional(spark, str(data_dir / scale)).collect()}
    epoch = __import__("datetime").date(1970, 1, 1).toordinal()
    for day, sums in per_day.items():
        ranked = sorted(sums.items(), key=lambda kv: (-kv[1] if not math.isnan(kv[1]) else float("-inf"), kv[0].encode()))[:10]
        for rank, (symbol, notional) in enumerate(ranked, start=1):
            g_symbol, g_notional = got[(epoch + day, rank)]
            assert g_symbol == symbol and _same(g_notional, notional)


CANDLE_KEYS = ["symbol", "window_start", "window_end", "vwap", "volume", "trade_count", "open", "high", "low", "close"]


def _decode_message(raw):
    try:
        text = raw.decode("utf-8")
        obj = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return "rejected"
    if not isinstance(obj, dict):
        return "rejected"
    for k in CANDLE_KEYS:
        v = obj.get(k)
        if k in ("symbol", "window_start", "window_end"):
            if not isinstance(v, str):
                return "rejected"
        elif isinstance(v, bool) or not isinstance(v, (int, float)):
            return "rejected"
    for k in ("window_start", "window_end"):
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?", obj[k]):
            return "rejected"
        try:
            __import__("datetime").datetime.strptime(obj[k][:19], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return "rejected"
    return "accepted"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_candle_log_decoding_matches_plain_python(spark, data_dir, scale):
    from tickflow.plans import store as PS

    rows = pq.read_table(data_dir / scale / "candle_log.parquet").to_pylist()
    want = {(r["partition"], r["offset"]): _decode_message(r["value"]) for r in rows}
    got = {(r.partition, r.offset): r.status for r in PS.decode_candle_log(spark, str(data_dir / scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_matches_plain_python(spark, data_dir, scale):
    from tickflow.plans import store as PS

    root = str(data_dir / scale)
    table = {(r["symbol"], r["window_start"]): r["close"] for r in pq.read_table(data_dir / scale / "candle_store.parquet").to_pylist()}
    winners = {}
    for r in sorted(pq.read_table(data_dir / scale / "candle_log.parquet").to_pylist(), key=lambda r: (r["offset"], r["partition"])):
        if _decode_message(r["value"]) != "accepted":
            continue
        m = json.loads(r["value"])
        start = __import__("datetime").datetime.strptime(m["window_start"][:19], "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
        frac = m["window_start"][20:]
        start = start.replace(microsecond=int((frac + "000000")[:6]) if frac else 0)
        winners[(m["symbol"], start)] = float(m["close"])
    table.update(winners)
    got = {}
    for r in PS.upsert_candles(spark, root).collect():
        got[(r.symbol, r.window_start.replace(tzinfo=timezone.utc))] = r.close
    assert got == table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frame_rejects_match_plain_python(spark, data_dir, scale):
    want = {}
    for row in pq.read_table(data_dir / scale / "feed_frames.parquet").to_pylist():
        status, _, field = _classify_with_field(row["value"])
        if status == "rejected":
            reason = "bad_field" if field else "invalid_json"
            want[(row["source"], row["seq"])] = (row["value"], reason, field)
    got = {(r.source, r.seq): (r.value, r.reason, r.field) for r in PF.frame_rejects(spark, str(data_dir / scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_bound(spark, data_dir, scale):
    ids = defaultdict(set)
    records = defaultdict(int)
    for t in _decoded_trades(data_dir / scale / "trade_log.parquet"):
        key = (t[2], t[8] // 86_400_000)
        ids[key].add(t[3])
        records[key] += 1
    epoch = __import__("datetime").date(1970, 1, 1).toordinal()
    got = PT.approx_distinct_trades(spark, str(data_dir / scale)).collect()
    assert len(got) == len(ids)
    for r in got:
        key = (r.symbol, r.day.toordinal() - epoch)
        true = len(ids[key])
        assert r.records == records[key]
        assert abs(r.distinct_ids - true) <= 0.02 * true + 1 and r.distinct_ids <= r.records


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frame_trades_match_plain_python(spark, data_dir, scale):
    from tickflow.functions.protobuf import encode_trade

    rows = {}
    for row in pq.read_table(data_dir / scale / "feed_frames.parquet").to_pylist():
        rows[(row["source"], row["seq"])] = row
    accepted = {}
    for key, row in rows.items():
        status, f = _classify(row["value"])
        if status == "accepted":
            accepted[key] = (row, f)
    # proto3 records of accepted frames
    want_bytes = {
        k: encode_trade(("aggTrade", f["E"], f["s"], f["a"], f["p"], f["q"], f["f"], f["l"], f["T"], f["m"]))
        for k, (_, f) in accepted.items()
    }
    got_bytes = {(r.source, r.seq): bytes(r.value) for r in PF.encode_trades(spark, str(data_dir / scale)).collect()}
    assert got_bytes == want_bytes
    # candles straight from frames, open/close by (T, a, received_at, source, seq)
    groups = defaultdict(list)
    for (source, seq), (row, f) in accepted.items():
        start = f["T"] - f["T"] % 10_000
        groups[(f["s"], start)].append(((f["T"], f["a"], row["received_at"], source, seq), f["p"], f["q"]))
    got = {}
    for r in PF.candles_from_frames(spark, str(data_dir / scale)).collect():
        got[(r.symbol, round(r.window_start.replace(tzinfo=timezone.utc).timestamp() * 1000))] = r
    assert set(got) == set(groups)
    for key, items in groups.items():
        items.sort(key=lambda x: x[0])
        r = got[key]
        assert r.trade_count == len(items)
        assert _same(r.open, items[0][1]) and _same(r.close, items[-1][1])
        volume = sum(q for _, _, q in items)
        assert _same(r.volume, volume)


def test_candle_messages_round_trip_on_sample(spark, data_dir):
    from pyspark.sql import functions as F

    from tickflow.operators import candle_log as CL

    root = str(data_dir / "sf0.01")
    candles = PT.candles_10s(spark, root)
    messages = PT.encode_candle_log(spark, root).select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.col("value").cast("binary").alias("value"),
    )
    decoded = CL.decode_candle_messages(messages)
    back = CL.accepted_candles(decoded).select(*CANDLE_KEYS)
    kept = candles.where(~F.isnan("vwap"))
    assert back.exceptAll(kept).count() == 0 and kept.exceptAll(back).count() == 0
    assert CL.rejected_candles(decoded).count() == candles.where(F.isnan("vwap")).count()


def test_approx_flush_quantiles_within_bound_on_sample(spark, data_dir):
    from tickflow.plans import health as PH

    rows = pq.read_table(data_dir / "sf0.1" / "flush_log.parquet").to_pylist()
    per_sink = defaultdict(dict)
    for r in rows:
        if r["ok"] and r["duration_s"] is not None:
            per_sink[r["sink"]][r["batch_seq"]] = r["duration_s"]
    for r in PH.flush_duration_quantiles_approx(spark, str(data_dir / "sf0.1")).collect():
        values = sorted(per_sink[r.sink].values())
        n = len(values)
        rank = sum(1 for v in values if v <= r.value)
        assert r.n == n and values[0] <= r.value <= values[-1]
        assert abs(rank - r.quantile * n) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frames_to_store_matches_plain_python(spark, data_dir, scale):
    from tickflow.streaming import jobs as S

    rows = {}
    for row in pq.read_table(data_dir / scale / "feed_frames.parquet").to_pylist():
        rows[(row["source"], row["seq"])] = row
    trades = []
    for (source, seq), row in rows.items():
        status, f = _classify(row["value"])
        if status == "accepted" and INT64[0] // 1000 <= f["T"] <= INT64[1] // 1000:
            trades.append(((row["received_at"], source, seq), f))
    # one micro-batch: every trade counts; the final watermark closes windows
    watermark = max(f["T"] for _, f in trades) - 5_000
    groups = defaultdict(list)
    for key, f in trades:
        start = f["T"] - f["T"] % 10_000
        if start + 10_000 <= watermark:
            groups[(f["s"], start)].append((key, f["p"], f["q"]))
    want = {}
    for (symbol, start), items in groups.items():
        items.sort(key=lambda x: x[0])
        volume = sum(q for _, _, q in items)
        if volume == 0 or math.isnan(volume):
            continue
        vwap = sum(p * q for _, p, q in items) / volume
        if math.isnan(vwap):
            continue
        want[(symbol, start)] = (len(items), items[0][1], items[-1][1])
    stored = {}
    for r in pq.read_table(data_dir / scale / "candle_store.parquet").to_pylist():
        key = (r["symbol"], round(r["window_start"].timestamp() * 1000))
        stored[key] = (r["trade_count"], r["open"], r["close"])
    stored.update(want)
    got = {}
    for r in S.frames_to_store(spark, str(data_dir / scale)).collect():
        got[(r.symbol, round(r.window_start.replace(tzinfo=timezone.utc).timestamp() * 1000))] = (
            r.trade_count, r.open, r.close,
        )
    assert set(got) == set(stored)
    for k, v in stored.items():
        assert got[k][0] == v[0] and _same(got[k][1], v[1]) and _same(got[k][2], v[2]), k


def test_symbol_activity_by_hour_matches_plain_python(spark, data_dir):
    want = defaultdict(lambda: [0, 0.0, set()])
    for t in _decoded_trades(data_dir / "sf0.01" / "trade_log.parquet"):
        key = (t[2], (t[8] % 86_400_000) // 3_600_000)
        want[key][0] += 1
        want[key][1] += t[5]
        want[key][2].add(t[8] // 86_400_000)
    got = {(r.symbol, r.hour): r for r in PT.symbol_activity_by_hour(spark, str(data_dir / "sf0.01")).collect()}
    assert set(got) == set(want)
    for key, (n, volume, days) in want.items():
        assert got[key].trades == n and _same(got[key].volume, volume) and got[key].days == len(days)


def test_candle_series_filled_matches_plain_python(spark, data_dir):
    from datetime import datetime as dt_

    from tickflow.plans import market as PM

    root = str(data_dir / "sf0.01")
    start, end = dt_(2024, 5, 5, 0, 0, tzinfo=timezone.utc), dt_(2024, 5, 5, 2, 0, tzinfo=timezone.utc)
    rows = [r for r in pq.read_table(data_dir / "sf0.01" / "candle_store.parquet").to_pylist() if r["symbol"] == "KVXUSD"]
    by_time = {r["window_start"]: r for r in rows}
    before = [r for r in rows if r["window_start"] < start]
    last = max(before, key=lambda r: r["window_start"])["close"] if before else None
    got = PM.candle_series_filled(spark, root, "KVXUSD", start, end).collect()
    assert len(got) == 2 * 360 + 1
    from datetime import timedelta
    for i, r in enumerate(got):
        t = start + timedelta(seconds=10 * i)
        assert r.time.replace(tzinfo=timezone.utc) == t
        if t in by_time:
            c = by_time[t]
            last = c["close"]
            assert (r.filled, r.open, r.close, r.trade_count) == (False, c["open"], c["close"], c["trade_count"])
        else:
            assert r.filled and r.close == last and r.open == last and r.volume in (0.0, None) and r.trade_count == 0


def test_arrival_order_candles_match_plain_python(spark, data_dir):
    groups = defaultdict(list)
    for rec, t in _log_records(data_dir / "sf0.01" / "trade_log.parquet"):
        if t is None:
            continue
        start = t[8] - t[8] % 10_000
        groups[(t[2], start)].append(((rec["timestamp"], rec["partition"], rec["offset"]), t[4]))
    got = {}
    for r in PT.candles_arrival_order(spark, str(data_dir / "sf0.01")).collect():
        got[(r.symbol, round(r.window_start.replace(tzinfo=timezone.utc).timestamp() * 1000))] = r
    assert set(got) == set(groups)
    for key, items in groups.items():
        items.sort(key=lambda x: x[0])
        assert _same(got[key].open, items[0][1]) and _same(got[key].close, items[-1][1])


def test_backfill_matches_plain_python(spark, data_dir):
    from tickflow.plans import store as PS

    root = str(data_dir / "sf0.01")
    table = {}
    for r in pq.read_table(data_dir / "sf0.01" / "candle_store.parquet").to_pylist():
        table[(r["symbol"], round(r["window_start"].timestamp() * 1000))] = r["trade_count"]
    for r in PT.candles_10s(spark, root).collect():
        if r.vwap is not None and not math.isnan(r.vwap):
            table[(r.symbol, round(r.window_start.replace(tzinfo=timezone.utc).timestamp() * 1000))] = r.trade_count
    got = {}
    for r in PS.backfill_candles(spark, root).collect():
        got[(r.symbol, round(r.window_start.replace(tzinfo=timezone.utc).timestamp() * 1000))] = r.trade_count
        assert r.window_date == r.window_start.date()
    assert got == table
