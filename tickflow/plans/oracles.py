"""DuckDB SQL stating what each job returns, one statement per job, collected from the job modules.

Each statement reads the raw tables registered as views under their names
and states what the job returns, independently of the Spark plan.  Jobs
whose input needs the proto3 codec, or strict JSON checks DuckDB cannot
state, have no entry.
"""

from __future__ import annotations

from tickflow.plans import frames as FR
from tickflow.plans import health as H
from tickflow.plans import market as M
from tickflow.plans import store as ST


def oracle_queries() -> dict[str, str]:
    return {
        "symbols": M.SYMBOLS_SQL,
        "candle_range": M.CANDLE_RANGE_SQL,
        "ohlc_series": M.OHLC_SERIES_SQL,
        "close_series": M.CLOSE_SERIES_SQL,
        "vwap_series": M.VWAP_SERIES_SQL,
        "volume_series": M.VOLUME_SERIES_SQL,
        "trade_count_series": M.TRADE_COUNT_SERIES_SQL,
        "market_panels": M.MARKET_PANELS_SQL,
        "candle_direction": M.CANDLE_DIRECTION_SQL,
        "latest_close": M.LATEST_CLOSE_SQL,
        "recent_candles": M.RECENT_CANDLES_SQL,
        "rollup_store_1h": M.ROLLUP_STORE_1H_SQL,
        "missing_windows": M.MISSING_WINDOWS_SQL,
        "store_partition_summary": M.STORE_PARTITION_SUMMARY_SQL,
        "candle_series_filled": M.CANDLE_SERIES_FILLED_SQL,
        "flush_errors_by_reason": H.FLUSH_ERRORS_BY_REASON_SQL,
        "flush_throughput_per_minute": H.FLUSH_THROUGHPUT_PER_MINUTE_SQL,
        "flush_latency_histogram": H.FLUSH_LATENCY_HISTOGRAM_SQL,
        "flush_duration_percentiles": H.FLUSH_DURATION_PERCENTILES_SQL,
        "connection_error_messages": H.CONNECTION_ERROR_MESSAGES_SQL,
        "connection_state": H.CONNECTION_STATE_SQL,
        "connection_health": H.CONNECTION_HEALTH_SQL,
        "connection_uptime": H.CONNECTION_UPTIME_SQL,
        "counter_totals": H.COUNTER_TOTALS_SQL,
        "counter_resets": H.COUNTER_RESETS_SQL,
        "scrape_gaps": H.SCRAPE_GAPS_SQL,
        "counter_rate": H.COUNTER_RATE_SQL,
        "gauge_series": H.GAUGE_SERIES_SQL,
        "throughput_report": H.THROUGHPUT_REPORT_SQL,
        "memory_report": H.MEMORY_REPORT_SQL,
        "error_report": H.ERROR_REPORT_SQL,
        "flush_latency_quantiles": H.FLUSH_LATENCY_QUANTILES_SQL,
        "health_stat_panels": H.HEALTH_STAT_PANELS_SQL,
        "decode_candle_log": ST.DECODE_CANDLE_LOG_SQL,
        "candle_rejects": ST.CANDLE_REJECTS_SQL,
        "latest_candle_per_key": ST.LATEST_CANDLE_PER_KEY_SQL,
        "validate_candle_laws": ST.VALIDATE_CANDLE_LAWS_SQL,
        "candle_store_changes": ST.CANDLE_STORE_CHANGES_SQL,
        "upsert_candles": ST.UPSERT_CANDLES_SQL,
        "parse_frames": FR.PARSE_FRAMES_SQL,
        "frame_rejects": FR.FRAME_REJECTS_SQL,
        "frame_status_counts": FR.FRAME_STATUS_COUNTS_SQL,
        "stream_frame_status_counts": FR.FRAME_STATUS_COUNTS_SQL,
        "frame_throughput_per_minute": FR.FRAME_THROUGHPUT_PER_MINUTE_SQL,
        "service_counters": H.SERVICE_COUNTERS_SQL,
        "rebuild_store_dates": ST.REBUILD_STORE_DATES_SQL,
        "store_candle_log": ST.UPSERT_CANDLES_SQL,
    }
