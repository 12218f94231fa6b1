"""Jobs that decode the candle log and maintain the candle table.

Jobs that change the table take an optional ``table`` path and upsert it
in place.  Without one they seed a fresh table in the session's work folder
from ``candle_store`` and return that table afterwards, which is how a
maintenance change is previewed before it is applied to the live table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.functions.time import floor_to
from tickflow.operators import candle_log as CL
from tickflow.operators import store as ST
from tickflow.plans import trades as TP
from tickflow.sources.tables import CANDLE_COLUMNS, read_table, use_utc, work_folder


def _decoded(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    log = read_table(spark, root, "candle_log").select("partition", "offset", "value")
    return CL.decode_candle_messages(log, keep=keep)


def decode_candle_log(spark: SparkSession, root: str) -> DataFrame:
    """Every candle-log message: partition, offset, status and typed candle columns."""
    decoded = _decoded(spark, root)
    return decoded.select("partition", "offset", "status", *CANDLE_COLUMNS)


def candle_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages the table writer refuses, with text, reason and offending field."""
    decoded = _decoded(spark, root)
    return CL.rejected_candles(decoded).select(
        "partition", "offset", F.col("text").alias("value"), "reason", "field"
    )


def _winners(spark: SparkSession, root: str, count_versions: bool = True) -> DataFrame:
    decoded = _decoded(spark, root)
    accepted = CL.accepted_candles(decoded).select("partition", "offset", *CANDLE_COLUMNS)
    return CL.latest_per_key(accepted, count_versions=count_versions)


def latest_candle_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The newest accepted message per (symbol, window_start), with its version count."""
    return _winners(spark, root).select(
        *CANDLE_COLUMNS, "partition", "offset", "versions"
    )


def candle_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each candle and when it was current, to show what was known at any moment."""
    use_utc(spark)
    log = read_table(spark, root, "candle_log").select("partition", "offset", "timestamp", "value")
    decoded = CL.decode_candle_messages(log, keep=["partition", "offset", "timestamp"])
    accepted = CL.accepted_candles(decoded).select("partition", "offset", "timestamp", *CANDLE_COLUMNS)
    return CL.candle_versions(accepted)


def candle_store_changes(spark: SparkSession, root: str) -> DataFrame:
    """What upserting the candle log would do to each key: insert, update or same."""
    winners = _winners(spark, root, count_versions=False).select(*CANDLE_COLUMNS)
    stored = read_table(spark, root, "candle_store")
    return ST.change_actions(stored, winners)


def validate_candle_laws(spark: SparkSession, root: str) -> DataFrame:
    """Winners of the candle log that break a candle law, one row per broken rule."""
    winners = _winners(spark, root, count_versions=False).select(*CANDLE_COLUMNS)
    return CL.candle_law_violations(winners)


def _target_table(spark: SparkSession, root: str, job: str, table: str | None) -> str:
    if table is not None:
        return table
    path = work_folder(spark, job) + "/candle_table"
    ST.create_candle_table(spark, path, seed=read_table(spark, root, "candle_store"))
    return path


def upsert_candles(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Apply the accepted candle-log messages as one batch to the candle table.

    Within the batch the highest offset (then partition) wins per key; the
    winner inserts or fully replaces the stored row.  Only touched date
    partitions are rewritten.
    """
    use_utc(spark)
    path = _target_table(spark, root, "upsert_candles", table)
    winners = _winners(spark, root, count_versions=False).select(*CANDLE_COLUMNS)
    ST.upsert_candle_table(spark, winners, path)
    return ST.read_candle_table(spark, path)


def backfill_candles(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Recompute 10-second candles from the whole trade log and upsert them.

    Candles with a NaN vwap (zero volume) are not written.
    """
    use_utc(spark)
    path = _target_table(spark, root, "backfill_candles", table)
    fresh = ST.complete_candles(TP.candles_10s(spark, root))
    ST.upsert_candle_table(spark, fresh, path)
    return ST.read_candle_table(spark, path)


def repair_late_candles(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Recompute the candles that closed before all their trades arrived, and upsert them.

    Only windows with late trades are computed, and only their dates are
    rewritten.  Candles with a NaN vwap (zero volume) are not written.
    """
    use_utc(spark)
    path = _target_table(spark, root, "repair_late_candles", table)
    ST.upsert_candle_table(spark, TP.late_window_candles(spark, root), path)
    return ST.read_candle_table(spark, path)


def rebuild_store_dates(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Rebuild every date partition the candle log covers from the log alone.

    Each date the log's winners touch is replaced by exactly those winners;
    all other dates keep their stored rows.
    """
    use_utc(spark)
    path = _target_table(spark, root, "rebuild_store_dates", table)
    winners = _winners(spark, root, count_versions=False).select(*CANDLE_COLUMNS)
    ST.replace_dates(spark, winners, path)
    return ST.read_candle_table(spark, path)


def candle_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored 10-second candles against candles recomputed from the trade log.

    One row per key in either side: status 'same', 'differs' (with the names
    of the differing columns), 'missing_in_store' (the log has trades for a
    complete candle the table lacks) or 'only_in_store'.  Candles with a NaN
    vwap are never stored, so they are left out of the recomputed side.
    """
    use_utc(spark)
    fresh = ST.complete_candles(TP.candles_10s(spark, root))
    stored = read_table(spark, root, "candle_store").select(*CANDLE_COLUMNS)
    return ST.reconcile(stored, fresh)


def stream_consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per log partition and minute, how far the candle writers trail the candle log.

    Values describe the end of the minute.  A lower offset committed later is a
    replay and changes nothing.  While nothing is written yet, the whole log
    so far counts as lag.  Records are reduced to one row per partition and
    minute before the running maxima.
    """
    use_utc(spark)
    none = F.lit(None).cast("bigint")
    minute = F.timestamp_micros(floor_to(F.unix_micros("at"), 60 * 1_000_000))
    log = read_table(spark, root, "candle_log").select("partition", F.col("timestamp").alias("at"), "offset", none.alias("last_offset"))
    commits = read_table(spark, root, "commit_log").select("partition", F.col("ts").alias("at"), none.alias("offset"), "last_offset")
    minutes = (
        log.union(commits)
        .groupBy("partition", minute.alias("minute"))
        .agg(F.max("offset").alias("high"), F.min("offset").alias("low"), F.max("last_offset").alias("written"))
    )
    so_far = Window.partitionBy("partition").orderBy("minute")
    newest, oldest = F.max("high").over(so_far), F.min("low").over(so_far)
    return minutes.select(
        "partition", "minute", newest.alias("newest_offset"), oldest.alias("oldest"), F.max("written").over(so_far).alias("committed_offset")
    ).select(
        "partition",
        "minute",
        "newest_offset",
        "committed_offset",
        F.when(F.col("newest_offset").isNull(), 0)
        .when(F.col("committed_offset").isNull(), F.col("newest_offset") - F.col("oldest") + 1)
        .otherwise(F.greatest(F.col("newest_offset") - F.col("committed_offset"), F.lit(0)))
        .cast("bigint")
        .alias("lag"),
    )


# --- DuckDB SQL stating what each job returns (tables registered as views by name) ---

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
_STRING_KEYS = ["symbol", "window_start", "window_end"]
_TS_PATTERN = r"\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def _ts_ok(col: str) -> str:
    return f"(regexp_full_match({col}, '{_TS_PATTERN}') AND try_cast({col} AS TIMESTAMP) IS NOT NULL)"


def _first_bad_field_sql() -> str:
    checks = []
    for k in CANDLE_COLUMNS:
        if k in _STRING_KEYS:
            ok = f"t_{k} = 'VARCHAR'"
        elif k == "trade_count":
            ok = "trade_count_v IS NOT NULL"
        else:
            ok = f"t_{k} IN {_NUMBER_TYPES}"
        checks.append(f"WHEN NOT coalesce({ok}, false) THEN '{k}'")
    return "CASE " + " ".join(checks) + " END"


_DECODED_CANDLES = f"""
WITH raw AS (
  SELECT "partition", "offset", try(decode(value)) AS text FROM candle_log
),
j AS (
  SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) THEN json_type(text) END AS jt FROM raw
),
f AS (
  SELECT "partition", "offset", text, coalesce(jt = 'OBJECT', false) AS is_obj,
         {", ".join(f"CASE WHEN jt = 'OBJECT' THEN json_type(text, '$.{k}') END AS t_{k}" for k in CANDLE_COLUMNS)},
         {", ".join(f"CASE WHEN jt = 'OBJECT' THEN json_extract_string(text, '$.{k}') END AS s_{k}" for k in CANDLE_COLUMNS)}
  FROM j
),
g AS (
  SELECT *,
         CASE WHEN t_trade_count IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(s_trade_count AS BIGINT)
              WHEN t_trade_count = 'DOUBLE' THEN try_cast(trunc(try_cast(s_trade_count AS DOUBLE)) AS BIGINT)
         END AS trade_count_v
  FROM f
),
h AS (
  SELECT *, {_first_bad_field_sql()} AS bad FROM g
),
d AS (
  SELECT "partition", "offset", text,
         CASE WHEN NOT is_obj THEN 'invalid_json' WHEN bad IS NOT NULL THEN 'bad_field'
              WHEN NOT {_ts_ok('s_window_start')} OR NOT {_ts_ok('s_window_end')} THEN 'bad_timestamp' END
           AS reason,
         CASE WHEN NOT is_obj THEN NULL WHEN bad IS NOT NULL THEN bad
              WHEN NOT {_ts_ok('s_window_start')} THEN 'window_start'
              WHEN NOT {_ts_ok('s_window_end')} THEN 'window_end' END AS field,
         s_symbol AS symbol, try_cast(s_window_start AS TIMESTAMP) AS window_start,
         try_cast(s_window_end AS TIMESTAMP) AS window_end,
         try_cast(s_vwap AS DOUBLE) AS vwap, try_cast(s_volume AS DOUBLE) AS volume,
         trade_count_v AS trade_count,
         try_cast(s_open AS DOUBLE) AS open, try_cast(s_high AS DOUBLE) AS high,
         try_cast(s_low AS DOUBLE) AS low, try_cast(s_close AS DOUBLE) AS close
  FROM h
),
decoded AS (
  SELECT *, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status FROM d
),
winners AS (
  SELECT symbol, window_start, window_end, vwap, volume, trade_count, open, high, low, close,
         "partition", "offset", count(*) OVER (PARTITION BY symbol, window_start) AS versions
  FROM decoded WHERE status = 'accepted'
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY "offset" DESC, "partition" DESC) = 1
)
"""

DECODE_CANDLE_LOG_SQL = _DECODED_CANDLES + """
SELECT "partition", "offset", status,
       CASE WHEN status = 'accepted' THEN symbol END AS symbol,
       CASE WHEN status = 'accepted' THEN window_start END AS window_start,
       CASE WHEN status = 'accepted' THEN window_end END AS window_end,
       CASE WHEN status = 'accepted' THEN vwap END AS vwap,
       CASE WHEN status = 'accepted' THEN volume END AS volume,
       CASE WHEN status = 'accepted' THEN trade_count END AS trade_count,
       CASE WHEN status = 'accepted' THEN open END AS open,
       CASE WHEN status = 'accepted' THEN high END AS high,
       CASE WHEN status = 'accepted' THEN low END AS low,
       CASE WHEN status = 'accepted' THEN close END AS close
FROM decoded
"""

CANDLE_REJECTS_SQL = _DECODED_CANDLES + """
SELECT "partition", "offset", text AS value, reason, field FROM decoded WHERE status = 'rejected'
"""

LATEST_CANDLE_PER_KEY_SQL = _DECODED_CANDLES + """
SELECT symbol, window_start, window_end, vwap, volume, trade_count, open, high, low, close,
       "partition", "offset", versions
FROM winners
"""

VALIDATE_CANDLE_LAWS_SQL = _DECODED_CANDLES + """
SELECT symbol, window_start, rule FROM (
  SELECT symbol, window_start, unnest([
    CASE WHEN open < low OR open > high THEN 'open_range' END,
    CASE WHEN close < low OR close > high THEN 'close_range' END,
    CASE WHEN vwap < low OR vwap > high THEN 'vwap_range' END,
    CASE WHEN volume <= 0 THEN 'volume' END,
    CASE WHEN trade_count < 1 THEN 'count' END,
    CASE WHEN epoch_us(window_end) - epoch_us(window_start) <> 10000000 THEN 'width' END,
    CASE WHEN epoch_us(window_start) % 10000000 <> 0 THEN 'alignment' END
  ]) AS rule FROM winners
) WHERE rule IS NOT NULL
"""

CANDLE_STORE_CHANGES_SQL = _DECODED_CANDLES + """
SELECT w.symbol, w.window_start,
       CASE WHEN s.symbol IS NULL THEN 'insert'
            WHEN w.window_end IS DISTINCT FROM timezone('UTC', s.window_end)
              OR w.vwap IS DISTINCT FROM s.vwap OR w.volume IS DISTINCT FROM s.volume
              OR w.trade_count IS DISTINCT FROM s.trade_count OR w.open IS DISTINCT FROM s.open
              OR w.high IS DISTINCT FROM s.high OR w.low IS DISTINCT FROM s.low
              OR w.close IS DISTINCT FROM s.close THEN 'update'
            ELSE 'same' END AS action
FROM winners w LEFT JOIN candle_store s
  ON w.symbol = s.symbol AND w.window_start = timezone('UTC', s.window_start)
"""

UPSERT_CANDLES_SQL = _DECODED_CANDLES + """
SELECT symbol, window_start, window_end, vwap, volume, trade_count, open, high, low, close,
       CAST(window_start AS DATE) AS window_date
FROM winners
UNION ALL
SELECT s.symbol, timezone('UTC', s.window_start), timezone('UTC', s.window_end), s.vwap, s.volume,
       s.trade_count, s.open, s.high, s.low, s.close, s.window_date
FROM candle_store s ANTI JOIN winners w
  ON s.symbol = w.symbol AND timezone('UTC', s.window_start) = w.window_start
"""

REBUILD_STORE_DATES_SQL = _DECODED_CANDLES + """
SELECT symbol, window_start, window_end, vwap, volume, trade_count, open, high, low, close,
       CAST(window_start AS DATE) AS window_date
FROM winners
UNION ALL
SELECT s.symbol, timezone('UTC', s.window_start), timezone('UTC', s.window_end), s.vwap, s.volume,
       s.trade_count, s.open, s.high, s.low, s.close, s.window_date
FROM candle_store s
WHERE s.window_date NOT IN (SELECT DISTINCT CAST(window_start AS DATE) FROM winners)
"""
