"""Candle-table write log: latency histograms, percentiles, throughput, failures.

Rows equal in (sink, batch_seq) are copies.  Only successful flushes with a
duration enter latency statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.time import floor_timestamp
from tickflow.operators.sequence import scan

# Flush-duration histogram bounds in seconds, as exported text, ending with +Inf.
LATENCY_BOUNDS = ["0.001", "0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "2.5", "+Inf"]
QUANTILES = (0.5, 0.95, 0.99)


def distinct_flushes(log: DataFrame) -> DataFrame:
    """One row per (sink, batch_seq); rows stored twice are whole copies (hash distinct)."""
    return log.distinct()


def timed_successes(log: DataFrame) -> DataFrame:
    return distinct_flushes(log).where(F.col("ok") & F.col("duration_s").isNotNull())


def latency_histogram(durations: DataFrame, bounds: Sequence[str] = LATENCY_BOUNDS) -> DataFrame:
    """Cumulative bucket counts per sink: sink, le, count, sum_s, total.

    One hash aggregate computes every bucket at once; ``stack`` turns the
    bucket columns into rows.
    """
    def within(b: str) -> Column:
        if b == "+Inf":
            return F.count(F.lit(1))
        return F.count_if(F.col("duration_s") <= F.lit(float(b)))

    agg = durations.groupBy("sink").agg(
        *[within(b).alias(f"b{i}") for i, b in enumerate(bounds)],
        F.sum("duration_s").alias("sum_s"),
        F.count(F.lit(1)).alias("total"),
    )
    stack = "stack({n}, {pairs}) as (le, count)".format(
        n=len(bounds), pairs=", ".join(f"'{b}', b{i}" for i, b in enumerate(bounds))
    )
    return agg.select("sink", F.expr(stack), "sum_s", "total")


def value_bucket(v: Column) -> Column:
    """An order-preserving coarse bucket of a double (about 1/8 octave wide).

    Negative values map below zero, zero to 0, positive values above, and
    +Inf/NaN to the top, so buckets can chunk an ordered scan over values.
    """
    mag = F.floor(F.log2(F.abs(v)) * F.lit(8.0)).cast("long")
    return (
        F.when(F.isnan(v), F.lit(4_000_000))
        .when(v == F.lit(float("inf")), F.lit(3_000_000))
        .when(v == F.lit(float("-inf")), F.lit(-3_000_000))
        .when(v > 0, F.lit(1_000_000) + mag)
        .when(v < 0, F.lit(-1_000_000) - mag)
        .otherwise(F.lit(0))
    )


def exact_quantiles(
    values: DataFrame, group: str, value: str, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Exact lower quantiles per group: the smallest value v with at least
    ceil(q * n) of the group's values <= v.

    Values are counted per (group, value); a chunked running sum over value
    buckets gives the cumulative count without sorting a whole group in one
    task.  Returns group, quantile, value, n.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    running = scan(
        counts,
        keys=[group],
        order=[value],
        chunk=value_bucket(F.col(value)),
        specs=[("__cum", "sum", "__c")],
    )
    # Totals come from the per-value counts, whose exchange Spark reuses.
    totals = counts.groupBy(group).agg(F.sum("__c").alias("n"))
    qs = F.array(*[F.lit(q).cast("decimal(10,6)") for q in quantiles])
    needed = running.join(totals, group).select(
        group, value, "__cum", "n", F.explode(qs).alias("__q")
    )
    target = F.ceil(F.col("__q") * F.col("n").cast("decimal(20,0)"))
    return (
        needed.where(F.col("__cum") >= target)
        .groupBy(group, "__q")
        .agg(F.min(value).alias("value"), F.first("n").alias("n"))
        .select(group, F.col("__q").cast("double").alias("quantile"), "value", "n")
    )


def approx_quantiles(
    values: DataFrame,
    group: str,
    value: str,
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch (rank error about 1/accuracy)."""
    agg = values.groupBy(group).agg(
        F.percentile_approx(value, list(quantiles), accuracy).alias("__v"),
        F.count(F.lit(1)).alias("n"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(
        group,
        F.posexplode(qs).alias("__i", "quantile"),
        "__v",
        "n",
    ).select(group, "quantile", F.element_at("__v", F.col("__i") + 1).alias("value"), "n")


def throughput_per_minute(log: DataFrame) -> DataFrame:
    """Flushes, failures and committed rows per sink and UTC minute."""
    rows = distinct_flushes(log)
    agg = rows.groupBy("sink", floor_timestamp("ts", 60_000_000).alias("minute")).agg(
        F.count_if(F.col("ok")).alias("flushes"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("row_count"))), F.lit(0)).alias(
            "rows_committed"
        ),
    )
    return agg.withColumn("rows_per_s", F.col("rows_committed") / F.lit(60.0))


def errors_by_reason(log: DataFrame) -> DataFrame:
    """Failed flushes per sink and exact error text, with lost rows and time span."""
    failed = distinct_flushes(log).where(~F.col("ok"))
    return failed.groupBy("sink", "error").agg(
        F.count(F.lit(1)).alias("failures"),
        F.sum("row_count").alias("rows_lost"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("duration_s").isNull()).alias("untimed"),
    )
