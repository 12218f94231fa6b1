"""Table helpers: checkpointed intermediates, bounded log reads."""

from __future__ import annotations

import time

from tickflow.sources.tables import materialize, read_kafka_stream


def test_materialize_keeps_rows(spark):
    assert sorted(r.id for r in materialize(spark.range(20).toDF("id")).collect()) == list(range(20))


def test_log_reader_is_available():
    assert callable(read_kafka_stream)


def test_shuffle_files_of_materialized_rows_go_at_once(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = disk.getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}

    before = shuffle_files()
    counted = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    rows = materialize(counted)
    until = time.monotonic() + 10
    while shuffle_files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert rows.count() == counted.count() == 7
