"""Taking over from stopped writers, lasting log positions, the trade archive and live connection state."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tickflow.functions.protobuf import encode_trade
from tickflow.operators import connections as CO
from tickflow.sources.tables import read_table
from tickflow.streaming import jobs as J

AT = datetime(2024, 5, 6, 22, tzinfo=timezone.utc)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_positions_are_dense_and_rise_over_many_tasks_and_batches(spark, scratch):
    log = f"{scratch}/log"
    for batch_id, rows, tasks in ((0, 3000, 2000), (1, 0, 1), (2, 50, 3), (1_048_576, 7, 2), (2, 50, 3)):
        J.append_to_log(spark.range(0, rows, 1, tasks).selectExpr("cast(id as string) value"), log, batch_id, "timestamp'2024-05-06'")
    rows = spark.read.parquet(log)
    ends = {r.batch_id: (r.low, r.high, r.n) for r in rows.groupBy("batch_id").agg(F.min("offset").alias("low"), F.max("offset").alias("high"), F.countDistinct("offset").alias("n")).collect()}
    assert ends == {0: (0, 2999, 3000), 2: (3000, 3049, 50), 1_048_576: (3050, 3056, 7)}


def test_positions_continue_every_partition_of_an_older_log(spark, scratch):
    J.append_to_log(spark.range(0, 100, 1, 7).selectExpr("'x' value"), f"{scratch}/log", 0, "timestamp'2024-05-06'", after={2: 9, 5: 41})
    rows = spark.read.parquet(f"{scratch}/log").groupBy("partition").agg(F.collect_list("offset")).collect()
    first = {2: 10, 5: 42}
    assert {p: sorted(o) for p, o in rows} == {p: list(range(first[p], first[p] + len(o))) for p, o in rows}
    assert sum(len(o) for _, o in rows) == 100


def _log(spark, trades):
    """Made-up log records; a trade is (symbol, id, time in ms), anything else is taken as the record's bytes."""
    rows = []
    for offset, t in enumerate(trades):
        value = t if isinstance(t, (bytes, bytearray)) else encode_trade(("aggTrade", t[2], t[0], t[1], 1.5 + offset, 2.0, t[1], t[1], t[2], True))
        rows.append((0, offset, AT, None, bytearray(value)))
    return spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, key binary, value binary")


def test_live_connection_state_equals_the_replay(spark, data_dir, scratch):
    events = read_table(spark, str(data_dir / "sf0.001"), "connection_events")
    # Every source's events arrive in order, in three pieces that overlap by copies.
    for k, piece in enumerate(("seq <= 3", "seq between 3 and 6", "seq >= 5")):
        events.where(piece).write.parquet(f"{scratch}/events/{k}")
        stream = spark.readStream.schema(events.schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/events")
        J.run_connection_state(spark, stream, f"{scratch}/states", f"{scratch}/checkpoint")
    got = J.read_connection_states(spark, f"{scratch}/states")
    replay: dict = {}
    for r in sorted(CO.connection_state(events).collect(), key=lambda r: (r.source, r.seq)):
        connected, since = replay.get(r.source, (0, 0, None))[:3:2]
        replay[r.source] = (r.connected, r.reconnects, r.ts if r.connected != connected else since, r.seq, r.ts)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == replay
