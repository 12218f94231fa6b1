"""Spark jobs against DuckDB SQL stating their results, on the sample tables and the odd tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from tickflow.plans import frames, health, market, store
from tickflow.streaming import jobs as streams
from tickflow.plans.oracles import oracle_queries

MODULES = [market, health, store, frames, streams]
TABLES = ["candle_store", "flush_log", "connection_events", "metric_samples", "candle_log", "feed_frames"]


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (2, f"{v:.6e}") for v in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _rows_equal(got, want):
    if len(got) != len(want):
        return False
    return all(all(_same(a, b) for a, b in zip(g, w)) for g, w in zip(got, want))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = data_dir / request.param
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root / (t + '.parquet')}')")
    yield str(root), con
    con.close()


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_duckdb_sql(spark, tables, name):
    root, con = tables
    df = _job(name)(spark, root)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    result = con.execute(oracle_queries()[name])
    cols = [d[0] for d in result.description]
    assert cols == df.columns
    want = [tuple(_norm(v) for v in r) for r in result.fetchall()]
    got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert _rows_equal(got, want), (name, got[:5], want[:5])
