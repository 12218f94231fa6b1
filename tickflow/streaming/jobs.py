"""Continuous jobs: frames to trade log, trade log to candle log, candle log to table.

Every job reads a table as a stream with its declared schema, keeps its
offsets and operator state in a checkpoint, and writes idempotently, so a
restart after a crash resumes where the last committed micro-batch ended
and a replayed batch changes nothing:

* file sinks (the candle log) commit files through Spark's sink log;
* ``foreachBatch`` writers put each micro-batch into its own
  ``batch_id=<n>`` folder with overwrite, or upsert by key, so a retried
  batch rewrites the same data.

Each ``run_*`` function takes explicit paths and a trigger.  The
``(spark, root)`` functions run the job once to completion over the tables
under ``root`` (``availableNow``: every micro-batch, then the final
no-data batch that closes windows, then stop) in a fresh work folder and
return the job's output read back as a table.
"""

from __future__ import annotations

import json
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tickflow.functions.protobuf import TRADE_COLUMNS, decode_trade_batches, encode_trade_columns
from tickflow.functions.time import millis_to_timestamp
from tickflow.operators import candle_log as CL
from tickflow.operators import candles as C
from tickflow.operators import frames as FR
from tickflow.operators import losses as LO
from tickflow.operators import metrics as M
from tickflow.operators import store as ST
from tickflow.operators.trades import usable_time
from tickflow.plans import health
from tickflow.sources.tables import (
    CANDLE_COLUMNS,
    materialize,
    read_table,
    read_table_stream,
    table_path,
    use_utc,
    work_folder,
)
from tickflow.sources.log_stream import read_log_stream

AVAILABLE_NOW = {"availableNow": True}
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def drain(query: StreamingQuery) -> None:
    """Planned stop: process everything available, commit it, then stop."""
    query.processAllAvailable()
    query.stop()


def _start(writer, trigger: dict, checkpoint: str) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _start_large(spark: SparkSession, writer, trigger: dict, checkpoint: str) -> StreamingQuery:
    """Start a query whose state outgrows memory: in RocksDB, unless the session names a provider.

    The frame jobs remember every (source, seq) seen.  A query keeps the
    provider that is set when it starts, so the session's setting is restored.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if key in spark.conf.getAll:
        return _start(writer, trigger, checkpoint)
    spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        return _start(writer, trigger, checkpoint)
    finally:
        spark.conf.unset(key)


def _finish(query: StreamingQuery, trigger: dict) -> StreamingQuery:
    """Wait for an ``availableNow`` run to drain; other triggers keep running."""
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to ``path/batch_id=<n>``; a retried batch overwrites it."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


POSITIONS = "_positions"


def last_positions(log: DataFrame) -> dict[int, int]:
    """The highest offset of every partition of a log."""
    return {r[0]: r[1] for r in log.groupBy("partition").agg(F.max("offset")).collect()}


def _next_positions(spark: SparkSession, path: str, batch_id: int, after: dict[int, int] | None) -> dict[int, int]:
    """The next free offset of every partition before a micro-batch: what the newest earlier one recorded."""
    fs, to_path = ST.file_system(spark, path)
    folder, earlier = to_path(f"{path}/{POSITIONS}"), None
    if fs.exists(to_path(f"{path}/{POSITIONS}/{batch_id - 1}.json")):
        earlier = batch_id - 1
    elif fs.exists(folder):
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        earlier = max((int(n[:-5]) for n in names if n.endswith(".json") and int(n[:-5]) < batch_id), default=None)
    if earlier is None:
        return {p: offset + 1 for p, offset in (after or {}).items()} or {0: 0}
    return {int(p): n for p, n in json.loads(ST.read_text(spark, f"{path}/{POSITIONS}/{earlier}.json")).items()}


def append_to_log(
    batch: DataFrame, path: str, batch_id: int, timestamp: str, key: str | None = None, after: dict[int, int] | None = None
) -> None:
    """Append a micro-batch with a ``value`` column to the log at ``path``, so that readers can resume by offset.

    Offsets follow on from the last record without gaps, in every partition
    of the log, however many tasks and batches there are.  A batch that is
    written again takes the same places.  ``after`` holds the last positions of an
    older log that this one continues; a new log has one partition.  The rows are stored before they are numbered, so
    a lost executor changes nothing.
    """
    spark = batch.sparkSession
    key_value = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    rows = materialize(
        batch.select(
            *[c for c in ("source", "seq", "received_at") if c in batch.columns],
            F.expr(timestamp).alias("timestamp"),
            key_value.alias("key"),
            F.col("value").cast("binary").alias("value"),
        )
    )
    ends = _next_positions(spark, path, batch_id, after)
    places = sorted(ends)
    starts: dict[int, tuple[int, int]] = {}
    for task, count in rows.groupBy(F.spark_partition_id()).count().orderBy(F.spark_partition_id()).collect():
        place = places[task % len(places)]
        starts[task] = (place, ends[place])
        ends[place] += count
    tasks = range(max(starts, default=0) + 1)
    place, start = (F.array(*[F.lit(starts.get(t, (0, 0))[i]) for t in tasks])[F.spark_partition_id()] for i in (0, 1))
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = rows.select(
        *[c for c in rows.columns if c not in ("timestamp", "key", "value")],
        place.cast("int").alias("partition"), (start + in_task).cast("bigint").alias("offset"), "timestamp", "key", "value",
    )
    _write_batch(numbered, path, batch_id)
    ST.write_text(spark, f"{path}/{POSITIONS}/{batch_id}.json", json.dumps(ends))


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All written micro-batches of a folder, or an empty table before the first."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _distinct_frames_stream(
    frames: DataFrame, dedup_within: str | None, columns: list[str]
) -> DataFrame:
    """Drop stored copies of a (source, seq) across micro-batches.

    Without ``dedup_within`` every key seen stays in the state (exact, state
    grows with the capture).  With it, e.g. ``"1 hour"``, keys are kept only
    while the watermark on ``received_at`` has not passed them, which bounds
    the state; copies are written together, so they fall well inside it.
    """
    if dedup_within:
        return (
            frames.withWatermark("received_at", dedup_within)
            .dropDuplicatesWithinWatermark(["source", "seq"])
            .select(*columns)
        )
    return frames.select(*columns).dropDuplicates(["source", "seq"])


# --- frames: running status counts ------------------------------------------------

STATUS_COUNT_SCHEMA = "status string, frames bigint"


def run_frame_status_counts(
    spark: SparkSession,
    frames: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    dedup_within: str | None = None,
) -> StreamingQuery:
    """Keep counts of accepted, ignored and rejected frames over a frame stream.

    Copies of a (source, seq) count once even across micro-batches: the
    seen keys live in the deduplication state in the checkpoint, next to
    the running counts.  Each micro-batch rewrites the small count table.
    """
    frames = frames.select("source", "seq", "received_at", "value")
    classified = FR.classify_frames(frames, keep=["source", "seq", "received_at", "value"])
    distinct = _distinct_frames_stream(classified, dedup_within, ["source", "seq", "status"])
    counts = distinct.groupBy("status").agg(F.count(F.lit(1)).alias("frames"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return _finish(_start_large(spark, writer, trigger, checkpoint), trigger)


def stream_frame_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running frame counts by outcome after streaming all captured frames."""
    use_utc(spark)
    work = work_folder(spark, "stream_frame_status_counts")
    frames = read_table_stream(spark, root, "feed_frames")
    run_frame_status_counts(
        spark,
        frames,
        f"{work}/counts",
        f"{work}/checkpoint",
    )
    counts = _read_batches(spark, f"{work}/counts", STATUS_COUNT_SCHEMA)
    return FR.status_counts_from(counts)


# --- frames to the trade log ---------------------------------------------------

TRADE_LOG_OUT = "source string, seq bigint, received_at timestamp, value binary"


def run_ingest_frames(
    spark: SparkSession,
    frames: DataFrame,
    trade_log: str,
    dead_letter: str,
    counts: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    dedup_within: str | None = None,
    after: dict[int, int] | None = None,
    by_arrival: bool = False,
) -> StreamingQuery:
    """Encode accepted frames into the trade log; dead-letter rejected ones.

    Rows repeated with the same (source, seq) are one frame (streaming
    deduplication state); trades the exchange repeated under another seq
    are kept.  Per micro-batch: accepted trades are encoded as proto3
    ``Trade`` messages, rejected frames keep their text, reason and field,
    and the outcome counts of the batch are written next to them.  ``after``
    holds the last positions of an older trade log that this one continues.
    With ``by_arrival`` the offsets of a micro-batch follow (received_at, source, seq),
    at the cost of a sort.
    """
    frames = frames.select("source", "seq", "received_at", "value")
    classified = FR.classify_frames(frames, keep=["source", "seq", "received_at", "value"])
    distinct = _distinct_frames_stream(classified, dedup_within, classified.columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            accepted = batch.where(F.col("status") == "accepted")
            if by_arrival:
                accepted = accepted.orderBy("received_at", "source", "seq")
            accepted = accepted.select(
                "source",
                "seq",
                "received_at",
                encode_trade_columns(*TRADE_COLUMNS).alias("value"),
            )
            append_to_log(accepted, trade_log, batch_id, "received_at", after=after)
            rejected = batch.where(F.col("status") == "rejected").select(
                "source", "seq", "value", "reason", "field"
            )
            _write_batch(rejected, dead_letter, batch_id)
            _write_batch(
                batch.groupBy("status").agg(F.count(F.lit(1)).alias("frames")), counts, batch_id
            )
        finally:
            batch.unpersist()

    writer = distinct.writeStream.outputMode("append").foreachBatch(write)
    return _finish(_start_large(spark, writer, trigger, checkpoint), trigger)


def ingest_frames(spark: SparkSession, root: str) -> DataFrame:
    """Captured frames streamed into the encoded trade log: source, seq, received_at, value."""
    use_utc(spark)
    work = work_folder(spark, "ingest_frames")
    frames = read_table_stream(spark, root, "feed_frames")
    run_ingest_frames(
        spark,
        frames,
        f"{work}/trade_log",
        f"{work}/dead_letter",
        f"{work}/counts",
        f"{work}/checkpoint",
    )
    return _read_batches(spark, f"{work}/trade_log", TRADE_LOG_OUT).select(
        "source", "seq", "received_at", "value"
    )


def extend_trade_log(spark: SparkSession, root: str) -> DataFrame:
    """Captured frames appended to the existing trade log, with the place of every new record."""
    use_utc(spark)
    work = work_folder(spark, "extend_trade_log")
    run_ingest_frames(
        spark,
        read_table_stream(spark, root, "feed_frames"),
        f"{work}/trade_log",
        f"{work}/dead_letter",
        f"{work}/counts",
        f"{work}/checkpoint",
        after=last_positions(read_table(spark, root, "trade_log")),
    )
    written = "source string, seq bigint, partition int, offset bigint, value binary"
    return _read_batches(spark, f"{work}/trade_log", written).select("source", "seq", "partition", "offset", "value")


# --- trade log to the candle log --------------------------------------------------


def _stream_trades(trade_log: DataFrame) -> DataFrame:
    """Decoded trades of a trade-log stream with event time.

    Corrupt records, and trades with a time outside the years 1 to 9999, are skipped and
    counted by the observed metric ``trade_log``.
    """
    decoded = decode_trade_batches(trade_log, ["timestamp", "partition", "offset"])
    decoded = decoded.withColumn("rowtime", millis_to_timestamp(usable_time("trade_time"))).observe(
        "trade_log",
        F.count_if("corrupt").alias("corrupt"),
        F.count_if(~F.col("corrupt") & F.col("rowtime").isNull()).alias("untimed"),
    )
    return decoded.where(F.col("corrupt") == F.lit(False)).select(
        "timestamp",
        "partition",
        "offset",
        "symbol",
        "price",
        "quantity",
        "trade_time",
        "rowtime",
    ).where(F.col("rowtime").isNotNull())


def run_aggregate_trade_log(
    spark: SparkSession,
    trade_log: DataFrame,
    candle_log: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    window: str = "10 seconds",
    delay: str = "5 seconds",
    losses: str | None = None,
) -> StreamingQuery:
    """Emit each closed candle once to the candle log.

    Undecodable records are skipped.  The watermark trails the largest
    trade_time read so far by ``delay``; a window's candle is appended once
    the watermark passes its end.  Open and close follow log order.  The
    state of open windows lives in the checkpoint, so a restart loses none.

    ``losses`` takes the counts that account for every record read
    (``operators.losses``).  They are written with the candles of the same
    micro-batch, so a restart neither loses nor repeats any; the records are
    decoded a second time for them.
    """
    candles = C.streaming_candles(_stream_trades(trade_log), window=window, delay=delay)
    columns = candles.columns
    if losses:
        candles = candles.unionByName(LO.tally_records(trade_log, window), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not losses:
            append_to_log(CL.encode_candles(batch), candle_log, batch_id, "current_timestamp()", key="symbol")
            return
        batch = batch.persist()
        try:
            closed = batch.where("fate is null").select(*columns)
            append_to_log(CL.encode_candles(closed), candle_log, batch_id, "current_timestamp()", key="symbol")
            _write_batch(LO.batch_tallies(batch.where("fate is not null"), closed), losses, batch_id)
        finally:
            batch.unpersist()

    writer = candles.writeStream.outputMode("append").foreachBatch(write)
    return _finish(_start(writer, trigger, checkpoint), trigger)


def aggregate_trade_log(spark: SparkSession, root: str) -> DataFrame:
    """Closed 10-second candles a stream over the trade log emits to the candle log."""
    use_utc(spark)
    work = work_folder(spark, "aggregate_trade_log")
    log = read_table_stream(spark, root, "trade_log")
    run_aggregate_trade_log(
        spark,
        log,
        f"{work}/candle_log",
        f"{work}/checkpoint",
    )
    written = _read_batches(spark, f"{work}/candle_log", "key binary, value binary")
    return CL.read_written_candles(written)


def candle_stream_losses(spark: SparkSession, root: str) -> DataFrame:
    """What became of every trade-log record the candle stream read: emitted, open, late, corrupt or untimed."""
    use_utc(spark)
    work = work_folder(spark, "candle_stream_losses")
    log = read_table_stream(spark, root, "trade_log")
    run_aggregate_trade_log(spark, log, f"{work}/candle_log", f"{work}/checkpoint", losses=f"{work}/losses")
    return read_stream_losses(spark, f"{work}/losses")


def read_stream_losses(spark: SparkSession, losses: str) -> DataFrame:
    """The fates of all records that the stream has read so far."""
    return LO.record_fates(_read_batches(spark, losses, f"{LO.TALLY}, batch_id bigint"))


# --- metric samples to counter rates ---------------------------------------------------

RATES = "metric string, job string, service string, instance string, le string, ts timestamp, rate double"


def run_counter_rates(
    spark: SparkSession, samples: DataFrame, rates: str, checkpoint: str, trigger: dict = AVAILABLE_NOW, delay: str = "10 seconds"
) -> StreamingQuery:
    """Write the one-minute rate of every counter at every full minute, soon after the minute has ended.

    Samples may come up to ``delay`` out of order.  Those of open minutes live
    in the checkpoint, so restarts and the cut of the micro-batches change nothing.
    """
    counters = samples.where(M.ends_with_any("metric", M.COUNTER_SUFFIXES))
    writer = M.streaming_counter_rates(counters, delay=delay).writeStream.outputMode("append")
    writer = writer.foreachBatch(lambda batch, batch_id: _write_batch(batch, rates, batch_id))
    return _finish(_start_large(spark, writer, trigger, checkpoint), trigger)


def stream_counter_rate(spark: SparkSession, root: str) -> DataFrame:
    """One-minute rate of every counter series at one-minute steps, computed while the samples arrive."""
    use_utc(spark)
    work = work_folder(spark, "stream_counter_rate")
    run_counter_rates(spark, read_table_stream(spark, root, "metric_samples"), f"{work}/rates", f"{work}/checkpoint")
    steps = F.col("ts").between(F.lit(health.RATE_START), F.lit(health.AXIS_END))
    return _read_batches(spark, f"{work}/rates", RATES).where(steps).select("metric", "instance", "ts", "rate")


# --- connection events to the state of every connection ------------------------------


class ConnectionProcessor(StatefulProcessor):
    """The state of one feed connection: connected, opens, since, last_seq, last_ts.

    Events come in ``seq`` order; within a micro-batch they are sorted first.  An event
    that is not newer than the last one is a copy.
    """

    def init(self, handle) -> None:
        self.state = handle.getValueState("connection", "connected int, opens bigint, since timestamp, last_seq bigint, last_ts timestamp")

    def handleInputRows(self, key, rows, timerValues):
        events = sorted({row.seq: (row.seq, row.ts, row.event) for row in rows}.values())
        connected, opens, since, last_seq, last_ts = self.state.get() or (0, 0, None, None, None)
        for seq, ts, event in events:
            if last_seq is not None and seq <= last_seq:
                continue
            after = {"open": 1, "close": 0}.get(event, connected)
            since = ts if after != connected else since
            connected, opens, last_seq, last_ts = after, opens + (event == "open"), seq, ts
        self.state.update((connected, opens, since, last_seq, last_ts))
        yield Row(source=key[0], connected=connected, reconnects=max(opens - 1, 0), since=since, last_seq=last_seq, last_ts=last_ts)

    def close(self) -> None:
        pass


CONNECTIONS = "source string, connected int, reconnects bigint, since timestamp, last_seq bigint, last_ts timestamp"


def run_connection_state(
    spark: SparkSession, events: DataFrame, states: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep the current state of every feed connection while its events arrive.

    One small state per source lives in the checkpoint, so restarts and the
    cut of the micro-batches change nothing.  Every batch writes the sources
    it touched to ``states``; ``read_connection_states`` gives the newest of each.
    """
    current = (
        events.select("source", "seq", "ts", "event")
        .groupBy("source")
        .transformWithState(ConnectionProcessor(), CONNECTIONS, "Update", "None")
    )
    writer = current.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: _write_batch(batch, states, batch_id))
    return _finish(_start_large(spark, writer, trigger, checkpoint), trigger)


def read_connection_states(spark: SparkSession, states: str) -> DataFrame:
    """The newest state of every connection."""
    columns = [c.split(" ")[0] for c in CONNECTIONS.split(", ")]
    written = _read_batches(spark, states, CONNECTIONS)
    newest = F.max_by(F.struct(*columns[1:]), "last_seq").alias("state")
    return written.groupBy("source").agg(newest).select("source", "state.*")


def stream_connection_state(spark: SparkSession, root: str) -> DataFrame:
    """Every feed connection as its stream of events leaves it: connected or not, since when, how often reconnected."""
    use_utc(spark)
    work = work_folder(spark, "stream_connection_state")
    run_connection_state(spark, read_table_stream(spark, root, "connection_events"), f"{work}/states", f"{work}/checkpoint")
    return read_connection_states(spark, f"{work}/states")


# --- candle log to the candle table -----------------------------------------------

FLUSH_OUT = (
    "sink string, batch_seq bigint, ts timestamp, row_count bigint, "
    "duration_s double, ok boolean, error string"
)
# Flush numbers that each micro-batch has for its writes, where it may have several.
FLUSH_NUMBERS = 1_000_000


def run_store_candle_log(
    spark: SparkSession,
    candle_log: DataFrame,
    table: str,
    dead_letter: str,
    flushes: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    sink: str = "tickflow-store",
    counts: str | None = None,
    commits: str | None = None,
    write_rows: int | None = None,
) -> StreamingQuery:
    """Validate candle messages and upsert the newest per key into the table.

    Per micro-batch: rejected messages go to the dead letter with reason
    and field; among accepted ones the highest offset (then partition) wins
    per key, also across micro-batches.  The checkpoint commits the batch's
    offsets after the write, and the upsert is idempotent, so a replay is
    harmless.  Every attempt at a flush is recorded (rows, duration, success,
    error text).  ``counts`` takes the consumed and rejected messages of each
    batch, ``commits`` the last offset written per log partition.

    A micro-batch is one write; ``read_log_stream`` and ``read_kafka_stream`` bound its messages.
    With ``write_rows`` it is as many writes as keep each to that many rows.  They run side by
    side and become visible together; every one has its own flush record, whose duration
    ends when its rows are visible.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = CL.decode_candle_messages(batch).persist()
        started = time.monotonic()
        ok, error, writes = True, None, []
        try:
            _write_batch(
                CL.rejected_candles(decoded).select(
                    "partition", "offset", F.col("text").alias("value"), "reason", "field"
                ),
                dead_letter,
                batch_id,
            )
            if counts:
                _write_batch(
                    decoded.agg(
                        F.count(F.lit(1)).alias("consumed"),
                        F.count_if(F.col("status") == "rejected").alias("rejected"),
                    ),
                    counts,
                    batch_id,
                )
            accepted = CL.accepted_candles(decoded).select("partition", "offset", *CANDLE_COLUMNS)
            winners = CL.latest_per_key(accepted, count_versions=False)
            writes = ST.upsert_in_writes(spark, winners, table, write_rows)
            if commits:
                _write_batch(
                    decoded.groupBy("partition").agg(F.max("offset").alias("last_offset")).select(
                        F.lit(sink).alias("sink"),
                        F.lit(batch_id).cast("bigint").alias("commit_seq"),
                        "partition",
                        "last_offset",
                        F.current_timestamp().alias("ts"),
                    ),
                    commits,
                    batch_id,
                )
        except Exception as exc:
            ok, error = False, str(exc)
            raise
        finally:
            first = batch_id * FLUSH_NUMBERS if write_rows else batch_id
            ended, duration = datetime.now(timezone.utc), time.monotonic() - started
            records = spark.createDataFrame(
                [(sink, first + k, ended, rows, duration, ok, error) for k, rows in enumerate(writes or [0])], FLUSH_OUT
            )
            # Appended, so that a retry keeps the record of the failure before it.
            records.coalesce(1).write.mode("append").parquet(f"{flushes}/batch_id={batch_id}")
            decoded.unpersist()

    writer = candle_log.writeStream.foreachBatch(write)
    return _finish(_start(writer, trigger, checkpoint), trigger)


def _seeded_table(spark: SparkSession, root: str, work: str) -> str:
    path = f"{work}/candle_table"
    ST.create_candle_table(spark, path, seed=read_table(spark, root, "candle_store"))
    return path


WRITE_ROWS = 500
# Full writes that a micro-batch has messages for.  They run side by side, so this bounds what a restart repeats.
BATCH_WRITES = 1000
CONTINUOUS = {"processingTime": "0 seconds"}


def _store_log(spark: SparkSession, root: str, table: str, work: str, after: dict[int, int | None] | None = None) -> DataFrame:
    """The candle table after the candle log is read into it, from the records after ``after``, in small writes."""
    log = read_log_stream(spark, table_path(root, "candle_log"), after, max_records=WRITE_ROWS * BATCH_WRITES)
    query = run_store_candle_log(
        spark, log, table, f"{work}/dead_letter", f"{work}/flushes", f"{work}/checkpoint",
        trigger=CONTINUOUS, counts=f"{work}/counts", commits=f"{work}/commits", write_rows=WRITE_ROWS,
    )
    drain(query)
    return ST.read_candle_table(spark, table)


def store_candle_log(spark: SparkSession, root: str) -> DataFrame:
    """The candle table after streaming the whole candle log into it, at most 500 rows per write."""
    use_utc(spark)
    work = work_folder(spark, "store_candle_log")
    return _store_log(spark, root, _seeded_table(spark, root, work), work)


def resume_candle_writer(spark: SparkSession, root: str, table: str | None = None, work: str | None = None) -> DataFrame:
    """The candle table after a new writer takes over from stopped ones, at the positions they committed.

    Every partition of the candle log is read on from the highest offset
    written by any of them; one without a commit from its start.  With ``table``
    and ``work`` the live table is continued, and a restart goes on from this
    writer's own progress.
    """
    use_utc(spark)
    work = work or work_folder(spark, "resume_candle_writer")
    commits = read_table(spark, root, "commit_log").groupBy("partition").agg(F.max("last_offset")).collect()
    return _store_log(spark, root, table or _seeded_table(spark, root, work), work, {r[0]: r[1] for r in commits})


# --- frames straight to the candle table --------------------------------------------


def run_frames_to_store(
    spark: SparkSession,
    frames: DataFrame,
    table: str,
    work: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    window: str = "10 seconds",
    delay: str = "5 seconds",
    dedup_within: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse frames, build closed candles and upsert them.

    Two checkpointed queries share the work.  The first is ``run_ingest_frames``:
    trade log, rejected frames and outcome counts go to ``trade_log``,
    ``dead_frames`` and ``frame_counts`` under ``work``.  The second reads that
    trade log on from its own position and builds the candles; ``dead_candles``
    and ``commits`` take the rejected candles and the number of committed rows of
    every batch.  Both are returned, to be watched and drained in this order.

    Frames repeated with the same (source, seq) count once; accepted
    frames are trades with event time trade_time; the watermark trails by
    ``delay``; open and close follow arrival (received_at, source, seq).
    Candles with a NaN vwap (zero volume) go to the dead letter; the others
    are upserted into the table by micro-batch.
    """
    ingest = run_ingest_frames(
        spark, frames, f"{work}/trade_log", f"{work}/dead_frames", f"{work}/frame_counts",
        f"{checkpoint}/frames", trigger, dedup_within=dedup_within, by_arrival=True,
    )
    trades = _stream_trades(read_log_stream(spark, f"{work}/trade_log"))
    candles = C.streaming_candles(trades, window=window, delay=delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _write_batch(batch.where(F.isnan("vwap")), f"{work}/dead_candles", batch_id)
            rows = ST.upsert_candle_table(spark, batch, table)
            _write_batch(spark.createDataFrame([(rows,)], "committed bigint"), f"{work}/commits", batch_id)
        finally:
            batch.unpersist()

    writer = candles.writeStream.outputMode("append").foreachBatch(write)
    bounded = trigger.get("availableNow") or trigger.get("once")
    stored = _start_large(spark, writer, CONTINUOUS if bounded else trigger, f"{checkpoint}/candles")
    if bounded:  # the ordinary trigger also runs the last batch, which closes windows
        drain(stored)
    return ingest, stored


def frames_to_store(spark: SparkSession, root: str) -> DataFrame:
    """The candle table after streaming every captured frame through to it."""
    use_utc(spark)
    work = work_folder(spark, "frames_to_store")
    table = _seeded_table(spark, root, work)
    frames = read_table_stream(spark, root, "feed_frames")
    run_frames_to_store(
        spark,
        frames,
        table,
        work,
        f"{work}/checkpoint",
    )
    return ST.read_candle_table(spark, table)


LATENCY_OUT = (
    "batch_id bigint, symbol string, window_start timestamp, window_end timestamp, "
    "trades bigint, first_arrival timestamp, last_arrival timestamp, last_read timestamp, "
    "stored_at timestamp, delivery_s double"
)


def run_candle_delivery_latency(
    spark: SparkSession,
    trade_log: DataFrame,
    candle_log: str,
    latencies: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    window: str = "10 seconds",
    delay: str = "5 seconds",
) -> StreamingQuery:
    """Aggregate the trade log into closed candles and time their delivery.

    The streaming aggregate also keeps each window's first and last arrival
    in the log, and when the job last read a trade of it.  Every micro-batch
    writes its closed candles to the candle log and a latency record per
    candle.  ``delivery_s`` runs from the last read to the moment the batch is
    stored, on the job's own clock, so a replay of an old log measures the job
    and not the log's age.  A replayed batch rewrites its own records.
    """
    trades = _stream_trades(trade_log).withColumn("read_at", F.current_timestamp())
    key = F.struct("timestamp", "partition", "offset")
    candles = (
        trades.withWatermark("rowtime", delay)
        .groupBy("symbol", F.window("rowtime", window).alias("w"))
        .agg(
            F.sum(F.col("price") * F.col("quantity")).alias("notional"),
            F.sum("quantity").alias("volume"),
            F.count(F.lit(1)).alias("trade_count"),
            F.min_by("price", key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", key).alias("close"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
            F.max("read_at").alias("last_read"),
        )
        .select(
            "symbol",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            C.vwap(F.col("notional"), F.col("volume")).alias("vwap"),
            "volume",
            "trade_count",
            "open",
            "high",
            "low",
            "close",
            "first_arrival",
            "last_arrival",
            "last_read",
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            append_to_log(CL.encode_candles(batch), candle_log, batch_id, "current_timestamp()", key="symbol")
            stored_at = F.lit(datetime.now(timezone.utc))
            _write_batch(
                batch.select(
                    F.lit(batch_id).cast("long").alias("batch_id"),
                    "symbol",
                    "window_start",
                    "window_end",
                    F.col("trade_count").alias("trades"),
                    "first_arrival",
                    "last_arrival",
                    "last_read",
                    stored_at.alias("stored_at"),
                    ((F.unix_micros(stored_at) - F.unix_micros("last_read")) / F.lit(1e6)).alias("delivery_s"),
                ),
                latencies,
                batch_id,
            )
        finally:
            batch.unpersist()

    writer = candles.writeStream.outputMode("append").foreachBatch(write)
    return _finish(_start(writer, trigger, checkpoint), trigger)


def candle_delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch and candle: how long after its trades arrived the candle was stored."""
    use_utc(spark)
    work = work_folder(spark, "candle_delivery_latency")
    log = read_table_stream(spark, root, "trade_log")
    run_candle_delivery_latency(
        spark,
        log,
        f"{work}/candle_log",
        f"{work}/latency",
        f"{work}/checkpoint",
    )
    return _read_batches(spark, f"{work}/latency", LATENCY_OUT).select(
        *[f.split(" ")[0] for f in LATENCY_OUT.split(", ")]
    )
