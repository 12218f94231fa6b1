"""Named tables under a root folder, with declared schemas.

A deployment keeps each table as ``<root>/<name>.parquet`` (a file or a
folder of part files).  Schemas are declared, never inferred, so a stream
and a batch read of the same table agree, and Spark prunes columns and
pushes filters into the Parquet scan.

Tables:

* ``feed_frames`` - captured exchange frames: source, seq, received_at, value.
* ``trade_log`` - encoded trades with the columns of a Kafka record.
* ``candle_log`` - JSON candle messages with the columns of a Kafka record.
* ``candle_store`` - the candle table, partitioned by ``window_date``.
* ``metric_samples`` - scraped health samples.
* ``connection_events`` - feed connection open/close/error events.
* ``flush_log`` - candle-table write batches.
* ``commit_log`` - log positions that the candle writers have committed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_FRAMES = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# A message log laid out like Kafka records (trade log, candle log).
MESSAGE_LOG = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

CANDLE_COLUMNS = [
    "symbol",
    "window_start",
    "window_end",
    "vwap",
    "volume",
    "trade_count",
    "open",
    "high",
    "low",
    "close",
]

CANDLE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("vwap", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trade_count", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
    ]
)

CANDLE_TABLE = T.StructType(
    CANDLE.fields + [T.StructField("window_date", T.DateType())]
)

METRIC_SAMPLES = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("le", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

CONNECTION_EVENTS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)

FLUSH_LOG = T.StructType(
    [
        T.StructField("sink", T.StringType()),
        T.StructField("batch_seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)

COMMIT_LOG = T.StructType(
    [
        T.StructField("sink", T.StringType()),
        T.StructField("commit_seq", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "feed_frames": FEED_FRAMES,
    "trade_log": MESSAGE_LOG,
    "candle_log": MESSAGE_LOG,
    "candle_store": CANDLE_TABLE,
    "metric_samples": METRIC_SAMPLES,
    "connection_events": CONNECTION_EVENTS,
    "flush_log": FLUSH_LOG,
    "commit_log": COMMIT_LOG,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Streaming read of a table.

    A folder table is streamed file by file.  A single-file table is
    streamed from its parent folder with a glob filter, since a file stream
    source takes folders only.

    A micro-batch takes every file there is.  Taken one by one, files that
    cover the same time span would each push the watermark past the next.
    """
    return read_file_stream(spark, table_path(root, name), SCHEMAS[name])


def read_file_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Streaming read of one Parquet file or of a folder of them (see ``read_table_stream``)."""
    reader = spark.readStream.schema(schema)
    if _is_file(spark, path):
        parent, _, base = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    All stored instants are UTC and the candle log carries zoneless UTC
    text, so jobs run with a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local-mode session without that setting gets a private
    temporary folder, which is then recorded as the session's checkpoint
    folder so later runs reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jsc_dir.get() if jsc_dir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder for job state and output"
            )
        root = tempfile.mkdtemp(prefix="tickflow-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where a plan reads the same costly intermediate twice (decoded
    trades feeding both sides of a chunked scan): it is computed once, and
    the lineage is cut, so a lost executor re-reads the written rows instead
    of decoding again.  Shuffle files that led to the rows go at once: left to the
    garbage collector, those of all steps of a long job pile up on the disks.
    """
    spark = df.sparkSession
    checkpoint_folder(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A query keeps the setting that it was made with.
        return df.select("*").checkpoint(eager=True)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``: checkpoints, output tables.

    It lies under the shared checkpoint folder (see ``checkpoint_folder``).
    """
    root = checkpoint_folder(spark)
    return f"{root.rstrip('/')}/tickflow/{job}/{uuid.uuid4().hex}"


def read_samples(
    spark: SparkSession,
    root: str,
    target_labels: dict[str, dict[str, str]] | None = None,
) -> DataFrame:
    """Metric samples with their labels gathered in one ``labels`` map.

    The stored label columns (job, service, instance, le when set) form the
    map; ``target_labels`` adds the labels a scrape configuration attaches
    to each target (instance -> {label: value}).  The target table comes from
    configuration, one row per scraped instance.
    """
    from pyspark.sql import functions as F

    samples = read_table(spark, root, "metric_samples")
    base = F.map_filter(
        F.create_map(
            F.lit("job"), F.col("job"),
            F.lit("service"), F.col("service"),
            F.lit("instance"), F.col("instance"),
            F.lit("le"), F.col("le"),
        ),
        lambda k, v: v.isNotNull(),
    )
    samples = samples.withColumn("labels", base)
    if not target_labels:
        return samples
    rows = [(instance, labels) for instance, labels in target_labels.items()]
    targets = spark.createDataFrame(rows, "instance string, target_labels map<string,string>")
    joined = samples.join(targets, "instance", "left")
    return joined.withColumn(
        "labels",
        F.when(
            F.col("target_labels").isNull(), F.col("labels")
        ).otherwise(
            # stored labels win over configured ones with the same name
            F.map_concat(
                F.map_filter(
                    "target_labels", lambda k, v: ~F.array_contains(F.map_keys("labels"), k)
                ),
                "labels",
            )
        ),
    ).drop("target_labels")


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A Kafka topic as a stream of records, with the columns of the Parquet logs.

    ``starting_offsets`` applies to the first run; afterwards the checkpoint
    decides.  ``max_offsets_per_trigger`` bounds the records of a micro-batch,
    and so the rows of one table write.  Needs the Kafka connector on the
    cluster's class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select("partition", "offset", "timestamp", "key", "value")


def write_kafka_stream(
    records: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Append a stream of records (``value`` binary, optional ``key``) to a Kafka topic.

    The trade log is written without a key (the broker spreads records over
    partitions); the candle log uses the symbol as key, so each symbol keeps
    to one partition.  Offsets are committed with the checkpoint.  Needs the
    Kafka connector on the cluster's class path.
    """
    columns = [c for c in ("key", "value") if c in records.columns]
    writer = (
        records.select(*columns)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
