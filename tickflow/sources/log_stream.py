"""A Parquet message log as a stream that knows its own positions.

Spark's file stream counts files.  This source counts records: its progress is
the next offset of every log partition, as with a message broker.  So a stream can
start after given positions, and a micro-batch can be bounded in records.

A log is one Parquet file or a folder of them, with the columns partition, offset,
timestamp, key and value.  Offsets are unique within a partition and may have gaps.
Folders ``batch_id=<n>`` count once they are complete.  Files are indexed once, from
the statistics of their row groups where these tell enough.

The driver plans, the executors read, both through Arrow's file systems.  Both
run in forked Python workers, where Arrow's thread pools do not work, so every read
keeps to its own thread.  A log in a store that Arrow cannot open is streamed by Spark's
own reader, file by file.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tickflow.sources.tables import MESSAGE_LOG, read_file_stream

COLUMNS = ["partition", "offset", "timestamp", "key", "value"]
SCHEMA = "partition int, offset bigint, timestamp timestamp, key binary, value binary"

# Gaps wider than this are left out when records are counted; narrower ones count as records.
WIDE_GAP = 100


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def _arrow_opens(path: str) -> bool:
    try:
        _open(path)
    except (OSError, pa.ArrowInvalid):
        return False
    return True


@dataclass(frozen=True)
class Piece:
    """The offsets ``low`` to ``high`` that one row group holds of a partition."""

    path: str
    row_group: int
    partition: int
    low: int
    high: int


class LogReader(DataSourceStreamReader):
    """Plans micro-batches over the pieces of a log."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.start = json.loads(options.get("start", "{}"))
        self.limit = int(options.get("max_records", 0))
        self.pieces: dict[int, list[Piece]] = {}
        self.seen: set[str] = set()
        self.planned: dict[str, int] | None = None

    def initialOffset(self) -> dict:
        return {"next": self.start}

    def _index(self) -> None:
        """Add the files that have come since the last call."""
        system, path = _open(self.path)
        info = system.get_file_info(path)
        if info.is_file:
            files = [path]
        else:
            found = system.get_file_info(fs.FileSelector(path, recursive=True, allow_not_found=True))
            complete = {f.path.rsplit("/", 1)[0] for f in found if f.base_name == "_SUCCESS"}
            files = [
                f.path
                for f in found
                if f.is_file and f.base_name.endswith(".parquet") and not f.base_name.startswith(("_", "."))
                and "/_" not in f.path[len(path) :]
                and ("/batch_id=" not in f.path[len(path) :] or f.path.rsplit("/", 1)[0] in complete)
            ]
        for file in sorted(set(files) - self.seen):
            with system.open_input_file(file) as source:
                parquet = pq.ParquetFile(source, pre_buffer=False)
                for k in range(parquet.num_row_groups):
                    for partition, low, high in _offsets(parquet, k):
                        self.pieces.setdefault(partition, []).append(Piece(file, k, partition, low, high))
            self.seen.add(file)
        for held in self.pieces.values():
            held.sort(key=lambda p: p.low)

    def latestOffset(self) -> dict:
        self._index()
        after = dict(self.start if self.planned is None else self.planned)
        waiting = [p for p in sorted(self.pieces) if self.pieces[p] and max(x.high for x in self.pieces[p]) >= after.get(str(p), 0)]
        left = self.limit
        for place, partition in enumerate(waiting):
            # Every partition that has records gets an equal share of what is left.
            share = -(-left // (len(waiting) - place)) if self.limit else 0
            end, taken = self._advance(partition, after.get(str(partition), 0), share)
            after[str(partition)] = end
            left -= taken
        self.planned = after
        return {"next": after}

    def _advance(self, partition: int, position: int, share: int) -> tuple[int, int]:
        """The position after ``share`` more records (0: all), and how many offsets they span, wide gaps left out."""
        taken = 0
        for piece in self.pieces[partition]:
            if piece.high < position:
                continue
            first = max(position, piece.low)
            step = piece.high - first + 1
            if self.limit:
                step = min(step, share - taken)
            if step <= 0:
                break
            position, taken = first + step, taken + step
        return position, taken

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # After a restart, Spark plans the last batch again before it asks for more.
        if self.planned is None:
            self.planned = end["next"]
        if start == end:
            return []
        self._index()
        parts = []
        for partition, pieces in self.pieces.items():
            low, high = (x["next"].get(str(partition), 0) for x in (start, end))
            parts += [
                InputPartition(astuple(Piece(p.path, p.row_group, partition, max(p.low, low), min(p.high, high - 1))))
                for p in pieces
                if p.high >= low and p.low < high
            ]
        return parts

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        piece = Piece(*partition.value)
        system, _ = _open(self.path)
        with system.open_input_file(piece.path) as source:
            rows = pq.ParquetFile(source, pre_buffer=False).read_row_group(piece.row_group, columns=COLUMNS, use_threads=False)
        offset = rows["offset"]
        held = pc.and_(pc.greater_equal(offset, piece.low), pc.less_equal(offset, piece.high))
        rows = rows.filter(pc.and_(held, pc.equal(rows["partition"], piece.partition))).select(COLUMNS)
        yield from rows.cast(ARROW_SCHEMA).to_batches()


ARROW_SCHEMA = pa.schema(
    [("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")), ("key", pa.binary()), ("value", pa.binary())]
)


def _offsets(parquet: pq.ParquetFile, row_group: int) -> list[tuple[int, int, int]]:
    """(partition, lowest offset, highest offset) of every partition in a row group, split at wide gaps."""
    meta = parquet.metadata.row_group(row_group)
    stats = {meta.column(i).path_in_schema: meta.column(i).statistics for i in range(meta.num_columns)}
    partition, offset = stats["partition"], stats["offset"]
    if partition and offset and partition.has_min_max and offset.has_min_max and partition.min == partition.max:
        if offset.max - offset.min < meta.num_rows + WIDE_GAP:
            return [(partition.min, offset.min, offset.max)]
    rows = parquet.read_row_group(row_group, columns=["partition", "offset"], use_threads=False)
    partitions, offsets = rows["partition"].to_numpy(), rows["offset"].to_numpy()
    found = []
    for p in np.unique(partitions):
        held = np.sort(offsets[partitions == p])
        gaps = np.flatnonzero(np.diff(held) > WIDE_GAP)
        found += [(int(p), int(a), int(b)) for a, b in zip(held[np.append(0, gaps + 1)], held[np.append(gaps, len(held) - 1)])]
    return found


class LogSource(DataSource):
    """The stream format ``message_log``; see ``read_log_stream``."""

    @classmethod
    def name(cls) -> str:
        return "message_log"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> LogReader:
        return LogReader(self.options)


def read_log_stream(
    spark: SparkSession, path: str, after: dict[int, int | None] | None = None, max_records: int | None = None
) -> DataFrame:
    """A log as a stream, from the record after each partition's position in ``after``.

    A partition without a position starts at its earliest record.  ``after``
    applies to the first run; then the query's checkpoint decides.  With
    ``max_records`` no micro-batch holds more records.  Such a stream runs on the
    ordinary trigger, since ``availableNow`` takes a single batch of this source:
    ``drain`` ends it once everything is read.

    In a store that only Spark can open, a micro-batch takes all new files whole,
    whatever ``max_records`` says, and ``after`` applies to every run.
    """
    start = {str(p): offset + 1 for p, offset in (after or {}).items() if offset is not None}
    if not _arrow_opens(path):
        first = F.coalesce(*[F.when(F.col("partition") == int(p), F.lit(n)) for p, n in start.items()], F.col("offset"))
        return read_file_stream(spark, path, MESSAGE_LOG).select(*COLUMNS).where(F.col("offset") >= first)
    # The source travels whole: the process that plans batches may not find this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(LogSource)
    reader = spark.readStream.format(LogSource.name()).option("path", path).option("start", json.dumps(start))
    if max_records:
        reader = reader.option("max_records", str(max_records))
    return reader.load()
