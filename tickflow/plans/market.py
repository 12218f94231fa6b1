"""Reads of the stored candle table behind the market dashboard.

Series reads take one symbol and an inclusive ``window_start`` range.  The
same bounds are applied to ``window_date``, so on a partitioned table Spark
prunes whole date folders before it reads a file, and the symbol and time
predicates reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.time import MICROS_PER_DAY
from tickflow.operators import candles as C
from tickflow.sources.tables import CANDLE_COLUMNS, read_table, use_utc

# The dashboard's default chart: one busy symbol over one UTC day.
DEFAULT_SYMBOL = "KVXUSD"
DEFAULT_FROM = datetime(2024, 5, 5, tzinfo=timezone.utc)
DEFAULT_TO = datetime(2024, 5, 6, tzinfo=timezone.utc)

SERIES = ["open", "high", "low", "close", "vwap", "volume", "trade_count"]


def instant(t: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    micros = int(t.timestamp()) * 1_000_000 + t.microsecond
    return F.timestamp_micros(F.lit(micros))


def _date_of(t: datetime) -> Column:
    micros = int(t.timestamp()) * 1_000_000 + t.microsecond
    return F.date_from_unix_date(F.lit(micros // MICROS_PER_DAY).cast("int"))


def _store(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "candle_store")


def candle_range(
    spark: SparkSession,
    root: str,
    symbol: str = DEFAULT_SYMBOL,
    start: datetime = DEFAULT_FROM,
    end: datetime = DEFAULT_TO,
) -> DataFrame:
    """Stored candles of one symbol with window_start in [start, end], by time."""
    store = _store(spark, root)
    return (
        store.where(
            (F.col("symbol") == F.lit(symbol))
            & F.col("window_date").between(_date_of(start), _date_of(end))
            & F.col("window_start").between(instant(start), instant(end))
        )
        .select(*CANDLE_COLUMNS, "window_date")
        .orderBy("window_start")
    )


def _series(spark: SparkSession, root: str, columns: list[str], **kw) -> DataFrame:
    rows = candle_range(spark, root, **kw)
    return rows.select(F.col("window_start").alias("time"), *columns)


def ohlc_series(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Candlestick series: time, open, high, low, close."""
    return _series(spark, root, ["open", "high", "low", "close"], **kw)


def close_series(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Close-price series: time, close."""
    return _series(spark, root, ["close"], **kw)


def vwap_series(spark: SparkSession, root: str, **kw) -> DataFrame:
    """VWAP series: time, vwap."""
    return _series(spark, root, ["vwap"], **kw)


def volume_series(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Volume-per-window series: time, volume (no zero filling)."""
    return _series(spark, root, ["volume"], **kw)


def trade_count_series(spark: SparkSession, root: str, **kw) -> DataFrame:
    """Trades-per-window series: time, trade_count."""
    return _series(spark, root, ["trade_count"], **kw)


def market_panels(spark: SparkSession, root: str, **kw) -> DataFrame:
    """All chart series of one symbol and range as long rows: time, series, value."""
    rows = candle_range(spark, root, **kw).select(
        F.col("window_start").alias("time"), *[F.col(c).cast("double") for c in SERIES]
    )
    return rows.unpivot("time", SERIES, "series", "value").orderBy("time", "series")


def symbols(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored symbols, sorted by byte order."""
    return _store(spark, root).select("symbol").distinct().orderBy("symbol")


def candle_direction(spark: SparkSession, root: str) -> DataFrame:
    """Every stored candle marked 'up' (close >= open) or 'down'."""
    store = _store(spark, root).select("symbol", "window_start", "open", "close")
    return C.with_direction(store).select("symbol", "window_start", "direction")


def latest_close(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest window_start and its close."""
    store = _store(spark, root)
    return store.groupBy("symbol").agg(
        F.max("window_start").alias("time"),
        F.max_by("close", F.unix_micros("window_start")).alias("close"),
    )


def recent_candles(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` newest candles across symbols (a top-k: per-task partial top-n, then a merge)."""
    store = _store(spark, root).select(*CANDLE_COLUMNS)
    return store.orderBy(F.desc("window_start"), F.asc("symbol")).limit(n)


def rollup_store_1h(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles rolled up from the stored 10-second candles."""
    store = _store(spark, root).select(*CANDLE_COLUMNS)
    return C.rollup_candles(store, C.HOUR_MS)


def missing_windows(spark: SparkSession, root: str, window_s: int = 10) -> DataFrame:
    """Per symbol and date: stored windows, span, expected windows and the gap count."""
    store = _store(spark, root)
    agg = store.groupBy("symbol", "window_date").agg(
        F.count(F.lit(1)).alias("stored"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )
    span_us = F.unix_micros("last_window") - F.unix_micros("first_window")
    expected = (span_us / F.lit(window_s * 1_000_000)).cast("long") + F.lit(1)
    return agg.select(
        "symbol",
        "window_date",
        "stored",
        "first_window",
        "last_window",
        expected.alias("expected"),
        (expected - F.col("stored")).alias("missing"),
    )


def store_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date partition: candles, distinct symbols, time span, trades and volume."""
    store = _store(spark, root)
    return store.groupBy("window_date").agg(
        F.count(F.lit(1)).alias("candles"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.sum("trade_count").alias("trades"),
        F.sum("volume").alias("volume"),
    )


# --- DuckDB SQL stating what each job returns (tables registered as views by name) ---

_RANGE_FILTER = (
    "symbol = 'KVXUSD' AND window_start BETWEEN TIMESTAMPTZ '2024-05-05 00:00:00+00' "
    "AND TIMESTAMPTZ '2024-05-06 00:00:00+00'"
)

SYMBOLS_SQL = "SELECT DISTINCT symbol FROM candle_store ORDER BY symbol"

CANDLE_RANGE_SQL = f"""
SELECT symbol, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       vwap, volume, trade_count, open, high, low, close, window_date
FROM candle_store WHERE {_RANGE_FILTER} ORDER BY window_start
"""

OHLC_SERIES_SQL = f"""
SELECT timezone('UTC', window_start) AS time, open, high, low, close
FROM candle_store WHERE {_RANGE_FILTER} ORDER BY time
"""

CLOSE_SERIES_SQL = f"""
SELECT timezone('UTC', window_start) AS time, close FROM candle_store WHERE {_RANGE_FILTER} ORDER BY time
"""

VWAP_SERIES_SQL = f"""
SELECT timezone('UTC', window_start) AS time, vwap FROM candle_store WHERE {_RANGE_FILTER} ORDER BY time
"""

VOLUME_SERIES_SQL = f"""
SELECT timezone('UTC', window_start) AS time, volume FROM candle_store WHERE {_RANGE_FILTER} ORDER BY time
"""

TRADE_COUNT_SERIES_SQL = f"""
SELECT timezone('UTC', window_start) AS time, trade_count FROM candle_store WHERE {_RANGE_FILTER} ORDER BY time
"""

MARKET_PANELS_SQL = f"""
SELECT time, series, value FROM (
  SELECT timezone('UTC', window_start) AS time, open, high, low, close, vwap, volume,
         CAST(trade_count AS DOUBLE) AS trade_count
  FROM candle_store WHERE {_RANGE_FILTER}
) UNPIVOT (value FOR series IN (open, high, low, close, vwap, volume, trade_count))
ORDER BY time, series
"""

CANDLE_DIRECTION_SQL = """
SELECT symbol, timezone('UTC', window_start) AS window_start,
       CASE WHEN close >= open THEN 'up' ELSE 'down' END AS direction
FROM candle_store
"""

LATEST_CLOSE_SQL = """
SELECT symbol, timezone('UTC', max(window_start)) AS time, arg_max(close, window_start) AS close
FROM candle_store GROUP BY symbol
"""

RECENT_CANDLES_SQL = """
SELECT symbol, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       vwap, volume, trade_count, open, high, low, close
FROM candle_store ORDER BY window_start DESC, symbol LIMIT 10
"""

ROLLUP_STORE_1H_SQL = """
SELECT symbol, h AS window_start, h + INTERVAL 1 HOUR AS window_end,
       CASE WHEN sum(volume) = 0 THEN 'nan'::DOUBLE ELSE sum(vwap * volume) / sum(volume) END AS vwap,
       sum(volume) AS volume, sum(trade_count) AS trade_count,
       arg_min(open, window_start) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, window_start) AS close
FROM (SELECT *, date_trunc('hour', timezone('UTC', window_start)) AS h FROM candle_store)
GROUP BY symbol, h
"""

MISSING_WINDOWS_SQL = """
SELECT symbol, window_date, count(*) AS stored,
       timezone('UTC', min(window_start)) AS first_window, timezone('UTC', max(window_start)) AS last_window,
       (epoch_us(max(window_start)) - epoch_us(min(window_start))) // 10000000 + 1 AS expected,
       (epoch_us(max(window_start)) - epoch_us(min(window_start))) // 10000000 + 1 - count(*) AS missing
FROM candle_store GROUP BY symbol, window_date
"""

STORE_PARTITION_SUMMARY_SQL = """
SELECT window_date, count(*) AS candles, count(DISTINCT symbol) AS symbols,
       timezone('UTC', min(window_start)) AS first_window, timezone('UTC', max(window_start)) AS last_window,
       sum(trade_count) AS trades, sum(volume) AS volume
FROM candle_store GROUP BY window_date
"""


def candle_series_filled(
    spark: SparkSession,
    root: str,
    symbol: str = DEFAULT_SYMBOL,
    start: datetime = DEFAULT_FROM,
    end: datetime = DEFAULT_TO,
    window_s: int = 10,
) -> DataFrame:
    """One symbol's candles on a regular axis: every window from start to end.

    A window without a stored candle repeats the last close before it as
    open, high, low and close, with zero volume and trades (``filled`` is
    true); before the symbol's first candle the prices stay null.  The last
    close is carried by a chunked scan (one-day chunks), so a long range
    does not gather in one task; the candle before ``start`` seeds it.
    """
    from tickflow.operators.sequence import scan

    step_us = window_s * 1_000_000
    first_us = int(start.timestamp()) * 1_000_000 + start.microsecond
    last_us = int(end.timestamp()) * 1_000_000 + end.microsecond
    first_us += (-first_us) % step_us
    count = max(0, (last_us - first_us) // step_us + 1)
    grid = spark.range(count).select(
        F.timestamp_micros(F.lit(first_us) + F.col("id") * F.lit(step_us)).alias("time")
    )
    stored = candle_range(spark, root, symbol, start, end).select(
        F.col("window_start").alias("time"), "open", "high", "low", "close", "volume", "trade_count"
    )
    store = _store(spark, root)
    # The symbol's last candle before the range seeds the carried close: it
    # joins the scan as one extra row and is dropped afterwards.
    seed = (
        store.where((F.col("symbol") == F.lit(symbol)) & (F.col("window_start") < instant(start)))
        .groupBy()
        .agg(
            F.max("window_start").alias("time"),
            F.max_by("close", F.unix_micros("window_start")).alias("close"),
        )
        .where(F.col("time").isNotNull())
        .select(
            "time",
            *[F.lit(None).cast("double").alias(c) for c in ("open", "high", "low")],
            "close",
            F.lit(None).cast("double").alias("volume"),
            F.lit(None).cast("long").alias("trade_count"),
            F.lit(True).alias("__seed"),
        )
    )
    rows = grid.join(stored, "time", "left").withColumn("__seed", F.lit(False))
    carried = scan(
        rows.unionByName(seed),
        keys=[],
        order=["time"],
        chunk=F.floor(F.unix_micros("time") / F.lit(86_400_000_000)),
        specs=[("__last", "last", "close")],
    ).where(~F.col("__seed"))
    filled = F.col("close").isNull()
    price = F.col("__last")
    return carried.select(
        "time",
        F.when(filled, price).otherwise(F.col("open")).alias("open"),
        F.when(filled, price).otherwise(F.col("high")).alias("high"),
        F.when(filled, price).otherwise(F.col("low")).alias("low"),
        F.when(filled, price).otherwise(F.col("close")).alias("close"),
        F.when(filled, F.lit(0.0)).otherwise(F.col("volume")).alias("volume"),
        F.when(filled, F.lit(0).cast("long")).otherwise(F.col("trade_count")).alias("trade_count"),
        filled.alias("filled"),
    ).orderBy("time")

CANDLE_SERIES_FILLED_SQL = f"""
WITH grid AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-05-05 00:00:00', TIMESTAMP '2024-05-06 00:00:00',
                                INTERVAL 10 SECOND)) AS time
),
stored AS (
  SELECT timezone('UTC', window_start) AS time, open, high, low, close, volume, trade_count
  FROM candle_store WHERE {_RANGE_FILTER}
),
seed AS (
  SELECT arg_max(close, window_start) AS close FROM candle_store
  WHERE symbol = 'KVXUSD' AND window_start < TIMESTAMPTZ '2024-05-05 00:00:00+00'
),
joined AS (
  SELECT g.time, s.open, s.high, s.low, s.close, s.volume, s.trade_count,
         coalesce(last_value(s.close IGNORE NULLS) OVER (ORDER BY g.time
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), (SELECT close FROM seed)) AS carried
  FROM grid g LEFT JOIN stored s ON g.time = s.time
)
SELECT time,
       CASE WHEN close IS NULL THEN carried ELSE open END AS open,
       CASE WHEN close IS NULL THEN carried ELSE high END AS high,
       CASE WHEN close IS NULL THEN carried ELSE low END AS low,
       CASE WHEN close IS NULL THEN carried ELSE close END AS close,
       CASE WHEN close IS NULL THEN 0.0 ELSE volume END AS volume,
       CASE WHEN close IS NULL THEN 0 ELSE trade_count END AS trade_count,
       close IS NULL AS filled
FROM joined ORDER BY time
"""
