"""Physical plans: hash aggregates, pushed filters, one shuffle, no Python in JSON parsing."""

from __future__ import annotations

import re

import pytest

from tickflow.plans import frames, market, store, trades


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def root(data_dir):
    return str(data_dir / "sf0.01")


def test_candles_are_one_hash_aggregate_over_one_key_shuffle(spark, root):
    plan = _plan(trades.candles_10s(spark, root))
    assert "SortAggregate" not in plan
    assert plan.count("HashAggregate") == 2  # partial and final
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_newest_version_per_key_is_a_hash_aggregate(spark, root):
    plan = _plan(store.latest_candle_per_key(spark, root))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_range_reads_push_symbol_and_time_into_the_scan(spark, root):
    plan = _plan(market.candle_range(spark, root))
    pushed = re.search(r"PushedFilters: \[([^\]]*)", plan).group(1)
    assert "EqualTo(symbol,KVXUSD)" in pushed
    assert "window_start" in pushed


def test_frame_parsing_stays_in_the_jvm(spark, root):
    plan = _plan(frames.parse_frames(spark, root))
    for node in ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas"):
        assert node not in plan
    assert "SortAggregate" not in plan


def test_projection_reaches_the_trade_log_scan(spark, root):
    plan = _plan(trades.candles_10s(spark, root))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "key" not in schema
