"""Jobs behind the pipeline-health dashboard and the service's own counters.

Time axes are job parameters; the defaults cover the capture window of
2024-05-06 21:00 to 2024-05-07 03:05 UTC at one-minute steps, the way the
dashboard reads it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import connections as CN
from tickflow.operators import flushes as FL
from tickflow.operators import frames as FR
from tickflow.operators import metrics as M
from tickflow.operators.candle_log import decode_candle_messages
from tickflow.sources.tables import read_table, use_utc

UTC = timezone.utc
RATE_START = datetime(2024, 5, 6, 21, 1, tzinfo=UTC)
QUANTILE_START = datetime(2024, 5, 6, 21, 5, tzinfo=UTC)
GAUGE_START = datetime(2024, 5, 6, 21, 0, tzinfo=UTC)
AXIS_END = datetime(2024, 5, 7, 3, 5, tzinfo=UTC)
CAPTURE_END = datetime(2024, 5, 7, 3, 0, tzinfo=UTC)

GAUGE_METRICS = [
    "producer_websocket_connected",
    "producer_websocket_reconnects_total",
    "producer_resident_memory_bytes",
    "consumer_resident_memory_bytes",
    "producer_parse_errors_total",
    "consumer_parse_errors_total",
    "consumer_flush_errors_total",
    "consumer_batch_fill",
]
THROUGHPUT_LEGENDS = {
    "producer_messages_published_total": "produced",
    "consumer_messages_consumed_total": "consumed",
    "consumer_rows_committed_total": "rows committed",
}
MEMORY_LEGENDS = {
    "producer_resident_memory_bytes": "producer",
    "consumer_resident_memory_bytes": "consumer",
}
ERROR_LEGENDS = {
    "producer_parse_errors_total": "producer parse errors",
    "consumer_parse_errors_total": "consumer parse errors",
    "consumer_flush_errors_total": "consumer flush errors",
}
FLUSH_BUCKET_METRIC = "consumer_flush_duration_seconds_bucket"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


# --- connections -----------------------------------------------------------


def connection_state(spark: SparkSession, root: str) -> DataFrame:
    """Each connection event with the connected flag and reconnect count after it."""
    return CN.connection_state(_table(spark, root, "connection_events"))


def connection_health(spark: SparkSession, root: str) -> DataFrame:
    """Final UP/DOWN status and reconnect level per feed connection."""
    return CN.connection_health(connection_state(spark, root))


def connection_uptime(spark: SparkSession, root: str, until: datetime = CAPTURE_END) -> DataFrame:
    """Seconds connected and sessions opened per feed connection."""
    return CN.connection_uptime(_table(spark, root, "connection_events"), until)


def connection_error_messages(spark: SparkSession, root: str) -> DataFrame:
    """Connection errors per exact detail text."""
    return CN.error_messages(_table(spark, root, "connection_events"))


# --- flush log -------------------------------------------------------------


def flush_latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative histogram of successful flush durations per writer."""
    return FL.latency_histogram(FL.timed_successes(_table(spark, root, "flush_log")))


def flush_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact p50, p95, p99 of successful flush durations per writer."""
    durations = FL.timed_successes(_table(spark, root, "flush_log"))
    return FL.exact_quantiles(durations.select("sink", "duration_s"), "sink", "duration_s")


def flush_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based p50, p95, p99 of successful flush durations per writer."""
    durations = FL.timed_successes(_table(spark, root, "flush_log"))
    return FL.approx_quantiles(durations.select("sink", "duration_s"), "sink", "duration_s")


def flush_throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Flushes, failures and committed rows per writer and minute."""
    return FL.throughput_per_minute(_table(spark, root, "flush_log"))


def flush_errors_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Failed flushes per writer and error text."""
    return FL.errors_by_reason(_table(spark, root, "flush_log"))


# --- metric samples --------------------------------------------------------


def _samples(spark: SparkSession, root: str, metrics: list[str] | None = None) -> DataFrame:
    samples = _table(spark, root, "metric_samples")
    if metrics is not None:
        samples = samples.where(F.col("metric").isin(*metrics))
    return samples


def scrape_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missed scrapes per instance: consecutive scrapes more than 7.5 s apart."""
    return M.scrape_gaps(_samples(spark, root))


def counter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total increase of every counter series, adding back resets."""
    return M.counter_totals(_samples(spark, root))


def counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Every decrease in a counter or histogram series."""
    return M.counter_resets(_samples(spark, root))


def _rates(spark: SparkSession, root: str, metrics: list[str] | None = None) -> DataFrame:
    samples = _samples(spark, root, metrics).where(M.ends_with_any("metric", M.COUNTER_SUFFIXES))
    return M.counter_rates(samples, RATE_START, AXIS_END, step_s=60, range_s=60)


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    """One-minute rate of every counter series at one-minute steps."""
    return _rates(spark, root).select("metric", "instance", "ts", "rate")


def flush_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """p50, p95, p99 flush latency per consumer instance from 5-minute bucket rates."""
    buckets = _samples(spark, root, [FLUSH_BUCKET_METRIC])
    rates = M.counter_rates(buckets, QUANTILE_START, AXIS_END, step_s=60, range_s=300)
    quantiles = M.histogram_quantiles(rates, group=("job", "service", "instance"))
    return quantiles.select("instance", "ts", "quantile", "value")


def _gauges(spark: SparkSession, root: str, metrics: list[str]) -> DataFrame:
    return M.instant_values(_samples(spark, root, metrics), GAUGE_START, AXIS_END)


def gauge_series(spark: SparkSession, root: str) -> DataFrame:
    """Health gauges and error counters at one-minute steps (instant selector)."""
    return _gauges(spark, root, GAUGE_METRICS).select("metric", "instance", "ts", "value")


def throughput_report(spark: SparkSession, root: str) -> DataFrame:
    """Produced, consumed and committed rates per instance on one time axis."""
    rates = _rates(spark, root, list(THROUGHPUT_LEGENDS))
    return M.with_legend(rates, THROUGHPUT_LEGENDS).select(
        "ts", "legend", "instance", F.col("rate").alias("value")
    )


def memory_report(spark: SparkSession, root: str) -> DataFrame:
    """Resident memory of producer and consumer instances on one time axis."""
    gauges = _gauges(spark, root, list(MEMORY_LEGENDS))
    return M.with_legend(gauges, MEMORY_LEGENDS).select("ts", "legend", "instance", "value")


def error_report(spark: SparkSession, root: str) -> DataFrame:
    """Parse and flush error counters as sampled, on one time axis."""
    gauges = _gauges(spark, root, list(ERROR_LEGENDS))
    return M.with_legend(gauges, ERROR_LEGENDS).select("ts", "legend", "instance", "value")


def health_stat_panels(spark: SparkSession, root: str) -> DataFrame:
    """Latest connection status, reconnect level and throughput rates per instance."""
    gauges = _gauges(
        spark, root, ["producer_websocket_connected", "producer_websocket_reconnects_total"]
    ).withColumn(
        "stat",
        F.when(F.col("metric") == "producer_websocket_connected", F.lit("connected")).otherwise(
            F.lit("reconnects")
        ),
    )
    rates = _rates(
        spark, root, ["producer_messages_published_total", "consumer_rows_committed_total"]
    ).select(
        "instance",
        "ts",
        F.col("rate").alias("value"),
        F.when(
            F.col("metric") == "producer_messages_published_total", F.lit("published_per_s")
        ).otherwise(F.lit("rows_committed_per_s")).alias("stat"),
    )
    rows = gauges.select("instance", "ts", "value", "stat").unionByName(rates)
    latest = rows.groupBy("instance", "stat").agg(
        F.max("ts").alias("ts"), F.max_by("value", F.unix_micros("ts")).alias("value")
    )
    label = (
        F.when(F.col("stat") == "connected", CN.status_label(F.col("value")))
        .when(F.col("stat") == "reconnects", CN.reconnect_level(F.col("value")))
        .otherwise(F.lit(None).cast("string"))
    )
    return latest.select("instance", "stat", "ts", "value", label.alias("label"))


# --- the service's own counters ------------------------------------------------


def service_counters(spark: SparkSession, root: str) -> DataFrame:
    """Eight service counters recomputed from raw records.

    frames_accepted / _ignored / _rejected, messages_consumed / _rejected,
    batches_flushed, flush_errors and rows_committed; zero when nothing counts.
    """
    use_utc(spark)
    frames = read_table(spark, root, "feed_frames").select("source", "seq", "value")
    frames = FR.classify_frames(frames, keep=["source", "seq", "value"])
    frame_counts = FR.distinct_frames(frames.select("source", "seq", "status")).agg(
        *[F.count_if(F.col("status") == s).alias(f"frames_{s}") for s in FR.STATUSES]
    )
    log = read_table(spark, root, "candle_log").select("partition", "offset", "value")
    candles = decode_candle_messages(log)
    candle_counts = candles.agg(
        F.count(F.lit(1)).alias("messages_consumed"),
        F.count_if(F.col("status") == "rejected").alias("messages_rejected"),
    )
    flushes = FL.distinct_flushes(read_table(spark, root, "flush_log")).agg(
        F.count_if(F.col("ok")).alias("batches_flushed"),
        F.count_if(~F.col("ok")).alias("flush_errors"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("row_count"))), F.lit(0)).alias(
            "rows_committed"
        ),
    )
    parts = [frame_counts, candle_counts, flushes]
    rows = [
        part.select(*[F.col(c).cast("long") for c in part.columns]).unpivot(
            [], part.columns, "counter", "value"
        )
        for part in parts
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


# --- DuckDB SQL stating what each job returns (tables registered as views by name) ---

FLUSH_ERRORS_BY_REASON_SQL = """
SELECT sink, error, count(*) AS failures, sum(row_count) AS rows_lost,
       timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts,
       count(*) FILTER (WHERE duration_s IS NULL) AS untimed
FROM (SELECT DISTINCT * FROM flush_log) WHERE NOT ok GROUP BY sink, error
"""

FLUSH_THROUGHPUT_PER_MINUTE_SQL = """
SELECT sink, minute, count(*) FILTER (WHERE ok) AS flushes, count(*) FILTER (WHERE NOT ok) AS failed,
       coalesce(sum(row_count) FILTER (WHERE ok), 0) AS rows_committed,
       coalesce(sum(row_count) FILTER (WHERE ok), 0) / 60.0 AS rows_per_s
FROM (SELECT DISTINCT *, date_trunc('minute', timezone('UTC', ts)) AS minute FROM flush_log)
GROUP BY sink, minute
"""

FLUSH_LATENCY_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT sink, batch_seq, duration_s FROM flush_log WHERE ok AND duration_s IS NOT NULL),
a AS (
  SELECT sink,
         count(*) FILTER (WHERE duration_s <= 0.001) AS "0.001",
         count(*) FILTER (WHERE duration_s <= 0.005) AS "0.005",
         count(*) FILTER (WHERE duration_s <= 0.01) AS "0.01",
         count(*) FILTER (WHERE duration_s <= 0.025) AS "0.025",
         count(*) FILTER (WHERE duration_s <= 0.05) AS "0.05",
         count(*) FILTER (WHERE duration_s <= 0.1) AS "0.1",
         count(*) FILTER (WHERE duration_s <= 0.25) AS "0.25",
         count(*) FILTER (WHERE duration_s <= 0.5) AS "0.5",
         count(*) FILTER (WHERE duration_s <= 1.0) AS "1",
         count(*) FILTER (WHERE duration_s <= 2.5) AS "2.5",
         count(*) AS "+Inf",
         sum(duration_s) AS sum_s, count(*) AS total
  FROM d GROUP BY sink
)
SELECT sink, le, count, sum_s, total FROM (
  UNPIVOT a ON "0.001", "0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "2.5", "+Inf"
  INTO NAME le VALUE count
)
"""

FLUSH_DURATION_PERCENTILES_SQL = """
WITH d AS (SELECT DISTINCT sink, batch_seq, duration_s FROM flush_log WHERE ok AND duration_s IS NOT NULL),
r AS (SELECT sink, duration_s, row_number() OVER (PARTITION BY sink ORDER BY duration_s) AS rn,
             count(*) OVER (PARTITION BY sink) AS n FROM d)
SELECT sink, 0.5::DOUBLE AS quantile, duration_s AS value, n FROM r WHERE rn = ceil(0.5 * n)
UNION ALL
SELECT sink, 0.95::DOUBLE, duration_s, n FROM r WHERE rn = ceil(CAST(0.95 AS DECIMAL(10, 4)) * n)
UNION ALL
SELECT sink, 0.99::DOUBLE, duration_s, n FROM r WHERE rn = ceil(CAST(0.99 AS DECIMAL(10, 4)) * n)
"""

CONNECTION_ERROR_MESSAGES_SQL = """
SELECT detail, count(*) AS errors, count(DISTINCT source) AS sources, timezone('UTC', max(ts)) AS last_ts
FROM (SELECT DISTINCT * FROM connection_events) WHERE event = 'error' GROUP BY detail
"""

_CONNECTION_STATE = """
WITH e AS (SELECT DISTINCT * FROM connection_events),
s AS (
  SELECT source, seq, ts, event,
         sum(CASE WHEN event = 'open' THEN 1 ELSE 0 END) OVER w AS opens,
         last_value(CASE event WHEN 'open' THEN 1 WHEN 'close' THEN 0 END IGNORE NULLS) OVER w AS cur
  FROM e WINDOW w AS (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
state AS (
  SELECT source, seq, ts, event, CAST(coalesce(cur, 0) AS INTEGER) AS connected,
         CAST(greatest(opens - 1, 0) AS BIGINT) AS reconnects FROM s
)
"""

CONNECTION_STATE_SQL = _CONNECTION_STATE + """
SELECT source, seq, timezone('UTC', ts) AS ts, event, connected, reconnects FROM state
"""

CONNECTION_HEALTH_SQL = _CONNECTION_STATE + """
SELECT source, CASE WHEN arg_max(connected, seq) = 1 THEN 'UP' ELSE 'DOWN' END AS status,
       arg_max(reconnects, seq) AS reconnects,
       CASE WHEN arg_max(reconnects, seq) < 1 THEN 'green'
            WHEN arg_max(reconnects, seq) < 10 THEN 'yellow' ELSE 'red' END AS level
FROM state GROUP BY source
"""

CONNECTION_UPTIME_SQL = _CONNECTION_STATE + """
, spans AS (
  SELECT source, seq, ts, event, connected,
         coalesce(lead(ts) OVER (PARTITION BY source ORDER BY seq),
                  greatest(ts, TIMESTAMPTZ '2024-05-07 03:00:00+00')) AS until
  FROM state
)
SELECT source, count(*) FILTER (WHERE event = 'open') AS sessions,
       sum(CASE WHEN connected = 1 THEN epoch_us(until) - epoch_us(ts) ELSE 0 END) / 1e6 AS connected_s,
       timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts
FROM spans GROUP BY source
"""

_SERIES = "metric, job, service, instance, le"

COUNTER_TOTALS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM metric_samples WHERE suffix(metric, '_total') AND (isfinite(value) OR isinf(value))),
p AS (SELECT *, lag(value) OVER (PARTITION BY {_SERIES} ORDER BY ts) AS prev FROM s)
SELECT metric, instance,
       sum(CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END) AS increase,
       count(*) FILTER (WHERE value < prev) AS resets, count(*) AS samples
FROM p GROUP BY {_SERIES}
"""

COUNTER_RESETS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM metric_samples
           WHERE (suffix(metric, '_total') OR suffix(metric, '_bucket') OR suffix(metric, '_sum')
                  OR suffix(metric, '_count')) AND (isfinite(value) OR isinf(value))),
p AS (SELECT *, lag(value) OVER (PARTITION BY {_SERIES} ORDER BY ts) AS prev FROM s)
SELECT metric, instance, le, timezone('UTC', ts) AS ts, prev AS before, value AS after
FROM p WHERE value < prev
"""

SCRAPE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT instance, ts FROM metric_samples),
p AS (SELECT instance, lag(ts) OVER (PARTITION BY instance ORDER BY ts) AS gap_start, ts AS gap_end FROM s)
SELECT instance, timezone('UTC', gap_start) AS gap_start, timezone('UTC', gap_end) AS gap_end,
       CAST(round(CAST(epoch_us(gap_end) - epoch_us(gap_start) AS DECIMAL(38, 6)) / 5000000, 0) AS BIGINT) - 1
         AS missed
FROM p WHERE epoch_us(gap_end) - epoch_us(gap_start) > 7500000
"""


def _gauge_sql(metrics: list[str]) -> str:
    names = ", ".join(f"'{m}'" for m in metrics)
    return f"""
WITH s AS (SELECT DISTINCT * FROM metric_samples WHERE metric IN ({names})),
steps AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-05-06 21:00:00+00',
                                       TIMESTAMPTZ '2024-05-07 03:05:00+00', INTERVAL 1 MINUTE)) AS t),
j AS (SELECT s.*, steps.t FROM s JOIN steps ON s.ts <= steps.t AND s.ts > steps.t - INTERVAL 5 MINUTE),
n AS (SELECT {_SERIES}, t, arg_max(value, ts) AS v FROM j GROUP BY {_SERIES}, t)
SELECT metric, instance, timezone('UTC', t) AS ts, v AS value FROM n WHERE isfinite(v) OR isinf(v)
"""


def _rate_sql(metric_filter: str, range_s: int, start: str) -> str:
    return f"""
WITH s AS (SELECT DISTINCT * FROM metric_samples WHERE {metric_filter} AND (isfinite(value) OR isinf(value))),
p AS (SELECT *, lag(value) OVER w AS prev_v, lag(ts) OVER w AS prev_ts FROM s
      WINDOW w AS (PARTITION BY {_SERIES} ORDER BY ts)),
steps AS (SELECT unnest(generate_series(TIMESTAMPTZ '{start}', TIMESTAMPTZ '2024-05-07 03:05:00+00',
                                       INTERVAL 1 MINUTE)) AS t),
j AS (SELECT p.*, steps.t FROM p JOIN steps ON p.ts <= steps.t AND p.ts > steps.t - INTERVAL {range_s} SECOND),
a AS (SELECT {_SERIES}, t, count(*) AS n, epoch_us(min(ts)) AS first_us, epoch_us(max(ts)) AS last_us,
             arg_min(value, ts) AS first_v, arg_max(value, ts) AS last_v,
             sum(CASE WHEN prev_ts > t - INTERVAL {range_s} SECOND AND value < prev_v THEN prev_v ELSE 0 END)
               AS added
      FROM j GROUP BY {_SERIES}, t HAVING count(*) >= 2),
b AS (SELECT *, last_v - first_v + added AS delta, (last_us - first_us) / 1e6 AS span,
             (last_us - first_us) / 1e6 / (n - 1) AS avg,
             (first_us - (epoch_us(t) - {range_s} * 1000000)) / 1e6 AS to_start0,
             (epoch_us(t) - last_us) / 1e6 AS to_end FROM a),
c AS (SELECT *, CASE WHEN delta > 0 AND first_v >= 0 THEN least(to_start0, span * first_v / delta)
                     ELSE to_start0 END AS to_start FROM b)
SELECT {_SERIES}, t,
       delta * (span + CASE WHEN to_start >= 1.1 * avg THEN avg / 2 ELSE to_start END
                     + CASE WHEN to_end >= 1.1 * avg THEN avg / 2 ELSE to_end END) / span / {range_s} AS rate
FROM c
"""


COUNTER_RATE_SQL = (
    "SELECT metric, instance, timezone('UTC', t) AS ts, rate FROM ("
    + _rate_sql("suffix(metric, '_total')", 60, "2024-05-06 21:01:00+00")
    + ")"
)

GAUGE_SERIES_SQL = _gauge_sql(GAUGE_METRICS)

THROUGHPUT_REPORT_SQL = (
    "SELECT timezone('UTC', t) AS ts, CASE metric WHEN 'producer_messages_published_total' THEN 'produced' "
    "WHEN 'consumer_messages_consumed_total' THEN 'consumed' ELSE 'rows committed' END AS legend, "
    "instance, rate AS value FROM ("
    + _rate_sql(
        "metric IN ('producer_messages_published_total', 'consumer_messages_consumed_total', "
        "'consumer_rows_committed_total')",
        60,
        "2024-05-06 21:01:00+00",
    )
    + ")"
)

MEMORY_REPORT_SQL = (
    "SELECT ts, CASE metric WHEN 'producer_resident_memory_bytes' THEN 'producer' ELSE 'consumer' END "
    "AS legend, instance, value FROM ("
    + _gauge_sql(list(MEMORY_LEGENDS))
    + ")"
)

ERROR_REPORT_SQL = (
    "SELECT ts, CASE metric WHEN 'producer_parse_errors_total' THEN 'producer parse errors' "
    "WHEN 'consumer_parse_errors_total' THEN 'consumer parse errors' ELSE 'consumer flush errors' END "
    "AS legend, instance, value FROM ("
    + _gauge_sql(list(ERROR_LEGENDS))
    + ")"
)

FLUSH_LATENCY_QUANTILES_SQL = (
    "WITH r AS (SELECT instance, t, le, CASE WHEN le = '+Inf' THEN 'inf'::DOUBLE ELSE CAST(le AS DOUBLE) END "
    "AS le_num, rate FROM ("
    + _rate_sql(f"metric = '{FLUSH_BUCKET_METRIC}'", 300, "2024-05-06 21:05:00+00")
    + """)),
c AS (SELECT instance, t, max(rate) FILTER (WHERE le = '+Inf') AS total FROM r
      GROUP BY instance, t HAVING count(*) = 11),
rq AS (SELECT r.instance, r.t, r.le_num, r.rate, c.total,
             unnest([0.5::DOUBLE, 0.95::DOUBLE, 0.99::DOUBLE]) AS quantile
      FROM r JOIN c ON r.instance = c.instance AND r.t = c.t),
x AS (SELECT instance, t, quantile, le_num, rate, total, quantile * total AS rank,
             coalesce(lag(le_num) OVER w, 0) AS b0, coalesce(lag(rate) OVER w, 0) AS c0
      FROM rq
      WINDOW w AS (PARTITION BY instance, t, quantile ORDER BY le_num)),
f AS (SELECT instance, t, quantile, any_value(total) AS total,
             arg_min(struct_pack(le_num := le_num, rate := rate, b0 := b0, c0 := c0, rank := rank), le_num)
               FILTER (WHERE rate >= rank) AS h
      FROM x GROUP BY instance, t, quantile)
SELECT instance, timezone('UTC', t) AS ts, quantile,
       CASE WHEN total = 0 THEN NULL WHEN isinf(h.le_num) THEN 2.5
            ELSE h.b0 + (h.le_num - h.b0) * (h.rank - h.c0) / (h.rate - h.c0) END AS value
FROM f
"""
)

HEALTH_STAT_PANELS_SQL = (
    "WITH g AS (" + _gauge_sql(["producer_websocket_connected", "producer_websocket_reconnects_total"])
    + "), r AS (SELECT metric, instance, timezone('UTC', t) AS ts, rate AS value FROM ("
    + _rate_sql(
        "metric IN ('producer_messages_published_total', 'consumer_rows_committed_total')",
        60,
        "2024-05-06 21:01:00+00",
    )
    + """)),
u AS (SELECT instance, CASE metric WHEN 'producer_websocket_connected' THEN 'connected' ELSE 'reconnects' END
             AS stat, ts, value FROM g
      UNION ALL
      SELECT instance, CASE metric WHEN 'producer_messages_published_total' THEN 'published_per_s'
             ELSE 'rows_committed_per_s' END AS stat, ts, value FROM r),
l AS (SELECT instance, stat, max(ts) AS ts, arg_max(value, ts) AS value FROM u GROUP BY instance, stat)
SELECT instance, stat, ts, value,
       CASE WHEN stat = 'connected' THEN CASE WHEN value = 1 THEN 'UP' ELSE 'DOWN' END
            WHEN stat = 'reconnects' THEN CASE WHEN value < 1 THEN 'green' WHEN value < 10 THEN 'yellow'
                                          ELSE 'red' END END AS label
FROM l
"""
)


def _service_counters_sql() -> str:
    from tickflow.plans.frames import _CLASSIFIED_FRAMES
    from tickflow.plans.store import _DECODED_CANDLES

    frames_part = _CLASSIFIED_FRAMES + """
SELECT 'frames_' || s.status AS counter, count(c.status) AS value
FROM (VALUES ('accepted'), ('ignored'), ('rejected')) s(status)
LEFT JOIN classified c ON c.status = s.status GROUP BY s.status
"""
    candles_part = _DECODED_CANDLES + """
SELECT 'messages_consumed' AS counter, count(*) AS value FROM decoded
UNION ALL SELECT 'messages_rejected', count(*) FILTER (WHERE status = 'rejected') FROM decoded
"""
    flushes_part = """
SELECT 'batches_flushed' AS counter, count(*) FILTER (WHERE ok) AS value FROM (SELECT DISTINCT * FROM flush_log)
UNION ALL SELECT 'flush_errors', count(*) FILTER (WHERE NOT ok) FROM (SELECT DISTINCT * FROM flush_log)
UNION ALL SELECT 'rows_committed', coalesce(sum(row_count) FILTER (WHERE ok), 0) FROM (SELECT DISTINCT * FROM flush_log)
"""
    return (
        f"SELECT counter, CAST(value AS BIGINT) AS value FROM ({frames_part}) "
        f"UNION ALL SELECT counter, CAST(value AS BIGINT) FROM ({candles_part}) "
        f"UNION ALL SELECT counter, CAST(value AS BIGINT) FROM ({flushes_part})"
    )


SERVICE_COUNTERS_SQL = _service_counters_sql()
