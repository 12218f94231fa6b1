"""The log stream: positions, bounded micro-batches, restarts and growing logs, on made-up records."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tickflow.sources.log_stream import SCHEMA, read_log_stream
from tickflow.streaming.jobs import drain

AT = datetime(2024, 5, 6, tzinfo=timezone.utc)


def _append(spark, path, rows, batch=None):
    folder = path if batch is None else f"{path}/batch_id={batch}"
    spark.createDataFrame([(p, o, AT, None, f"{p}:{o}".encode()) for p, o in rows], SCHEMA).repartition(2).write.mode("append").parquet(folder)


def _run(stream, checkpoint):
    """Everything the stream holds, one list of (partition, offset) per micro-batch."""
    batches = []

    def write(batch, _):
        rows = batch.collect()
        assert all(r.value.decode() == f"{r.partition}:{r.offset}" and r.timestamp for r in rows)
        if rows:
            batches.append(sorted((r.partition, r.offset) for r in rows))

    drain(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start())
    return batches


def test_bounded_batches_read_every_record_once(spark, scratch):
    rows = [(0, o) for o in range(40)] + [(1, o) for o in range(1000, 1007)] + [(2, o) for o in (5, 6, 1 << 44, (1 << 44) + 1)]
    _append(spark, f"{scratch}/log", rows)
    batches = _run(read_log_stream(spark, f"{scratch}/log", max_records=9), f"{scratch}/checkpoint")
    assert max(map(len, batches)) <= 9
    assert sorted(r for b in batches for r in b) == sorted(rows)
    for p in (0, 1, 2):
        order = [o for b in batches for q, o in b if q == p]
        assert order == sorted(order)


def test_starts_after_positions_and_goes_on_from_its_own(spark, scratch):
    log, checkpoint = f"{scratch}/log", f"{scratch}/checkpoint"
    _append(spark, log, [(p, o) for p in (0, 1, 2) for o in range(10)])
    after = {0: 7, 1: None, 2: 9}
    first = _run(read_log_stream(spark, log, after, max_records=4), checkpoint)
    assert sorted(r for b in first for r in b) == [(0, 8), (0, 9)] + [(1, o) for o in range(10)]
    assert _run(read_log_stream(spark, log, after, max_records=4), checkpoint) == []
    _append(spark, log, [(0, 10), (2, 10), (3, 0)])
    again = _run(read_log_stream(spark, log, {0: -5}, max_records=4), checkpoint)
    assert sorted(r for b in again for r in b) == [(0, 10), (2, 10), (3, 0)]


def test_unfinished_batches_and_missing_logs_wait(spark, scratch):
    log, checkpoint = f"{scratch}/log", f"{scratch}/checkpoint"
    assert _run(read_log_stream(spark, log), checkpoint) == []
    _append(spark, log, [(0, 0), (0, 1)], batch=0)
    marker = scratch / "log/batch_id=0/_SUCCESS"
    marker.rename(scratch / "later")
    assert _run(read_log_stream(spark, log), checkpoint) == []
    (scratch / "later").rename(marker)
    assert _run(read_log_stream(spark, log), checkpoint) == [[(0, 0), (0, 1)]]


def test_reads_a_single_file(spark, data_dir):
    path = str(data_dir / "sf0.001/candle_log.parquet")
    total = []
    stream = read_log_stream(spark, path, max_records=40)
    query = stream.writeStream.foreachBatch(lambda b, _: total.append(b.agg(F.count("*")).first()[0])).start()
    drain(query)
    assert sum(total) == spark.read.parquet(path).count() and max(total) <= 40


def test_reads_a_store_that_only_spark_opens(spark, scratch):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.logs.link./in", f"file://{scratch}")
    _append(spark, f"{scratch}/log", [(p, o) for p in (0, 1, 2) for o in range(10)])
    got = _run(read_log_stream(spark, "viewfs://logs/in/log", {0: 7, 1: None, 2: 9}, max_records=4), f"{scratch}/checkpoint")
    assert sorted(r for b in got for r in b) == [(0, 8), (0, 9)] + [(1, o) for o in range(10)]
    everything = _run(read_log_stream(spark, "viewfs://logs/in/log"), f"{scratch}/other")
    assert sum(map(len, everything)) == 30
