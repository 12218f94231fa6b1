"""Feed connection events replayed into connection state.

Per source, events in ``seq`` order: ``open`` sets the connected flag to 1,
``close`` sets it to 0, and anything else (``error``, ``ping``) leaves it.
Every open after the first is a reconnect.  Rows equal in (source, seq)
are copies.  The replay is a chunked scan by sequence range, so a source
with a very long event history is spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.sequence import scan

SEQ_CHUNK = 100_000


def _state_change():
    event = F.col("event")
    return F.when(event == "open", F.lit(1)).when(event == "close", F.lit(0))


def connection_state(events: DataFrame) -> DataFrame:
    """One row per event: source, seq, ts, event, connected and reconnects after it."""
    rows = scan(
        events.select("source", "seq", "ts", "event"),
        keys=["source"],
        order=["seq"],
        chunk=F.floor(F.col("seq") / F.lit(SEQ_CHUNK)),
        specs=[
            ("__state", "last", _state_change()),
            ("__opens", "sum", F.when(F.col("event") == "open", F.lit(1)).otherwise(F.lit(0))),
        ],
        drop_copies=True,
    )
    return rows.select(
        "source",
        "seq",
        "ts",
        "event",
        F.coalesce("__state", F.lit(0)).cast("int").alias("connected"),
        F.greatest(F.col("__opens") - 1, F.lit(0)).cast("long").alias("reconnects"),
    )


def status_label(connected) -> object:
    return F.when(connected == 1, F.lit("UP")).otherwise(F.lit("DOWN"))


def reconnect_level(reconnects) -> object:
    return (
        F.when(reconnects < 1, F.lit("green"))
        .when(reconnects < 10, F.lit("yellow"))
        .otherwise(F.lit("red"))
    )


def connection_health(state: DataFrame) -> DataFrame:
    """Per source, from its highest-seq event: UP/DOWN, reconnects and their level."""
    last = state.groupBy("source").agg(
        F.max_by("connected", "seq").alias("connected"),
        F.max_by("reconnects", "seq").alias("reconnects"),
    )
    return last.select(
        "source",
        status_label(F.col("connected")).alias("status"),
        "reconnects",
        reconnect_level(F.col("reconnects")).alias("level"),
    )


def connection_uptime(events: DataFrame, until: datetime) -> DataFrame:
    """Per source: sessions opened, seconds connected, first and last event time.

    Each event's state holds from its ts to the next event's ts (seq order);
    the last event's state holds until the later of its ts and ``until``.
    """
    rows = scan(
        events.select("source", "seq", "ts", "event"),
        keys=["source"],
        order=["seq"],
        chunk=F.floor(F.col("seq") / F.lit(SEQ_CHUNK)),
        specs=[("__before", "last", _state_change()), ("__prev_ts", "prev", "ts")],
        inclusive=False,
        drop_copies=True,
    )
    before = F.coalesce("__before", F.lit(0))
    span_us = F.unix_micros("ts") - F.unix_micros("__prev_ts")
    after = F.coalesce(_state_change(), before)
    until_us = int(until.timestamp()) * 1_000_000 + until.microsecond
    per_source = rows.groupBy("source").agg(
        F.count_if(F.col("event") == "open").alias("sessions"),
        F.sum(F.when((before == 1) & F.col("__prev_ts").isNotNull(), span_us).otherwise(F.lit(0))).alias(
            "__inner_us"
        ),
        F.max_by(after, "seq").alias("__last_state"),
        F.min("ts").alias("first_ts"),
        F.max_by("ts", "seq").alias("__last_event_ts"),
        F.max("ts").alias("last_ts"),
    )
    last_us = F.unix_micros("__last_event_ts")
    tail_us = F.when(
        F.col("__last_state") == 1, F.greatest(last_us, F.lit(until_us)) - last_us
    ).otherwise(F.lit(0))
    return per_source.select(
        "source",
        "sessions",
        ((F.col("__inner_us") + tail_us) / F.lit(1_000_000.0)).alias("connected_s"),
        "first_ts",
        "last_ts",
    )


def error_messages(events: DataFrame) -> DataFrame:
    """Connection errors per detail text: count, distinct sources, latest time."""
    distinct = events.distinct()
    return (
        distinct.where(F.col("event") == "error")
        .groupBy("detail")
        .agg(
            F.count(F.lit(1)).alias("errors"),
            F.count_distinct("source").alias("sources"),
            F.max("ts").alias("last_ts"),
        )
    )
