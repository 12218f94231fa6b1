"""Passages that repeat across documents, removed from all but the first of them.

A window is a run of ``width`` consecutive words, compared as written.  A word
goes if some window over it also starts in a document with a smaller doc_id.
Windows are judged on the input, not on what is left of it.

1. Every text gives the Rabin-Karp hash of each of its windows.  Of the
   documents that one task holds, only the first with a window passes it on; for the
   others the window is known to repeat.  So a passage that a third of all documents
   share arrives once per task, not once per document.
2. Hashes meet by range.  Each range finds the first document of every window,
   and tells the others which of their windows repeat.
3. Joined with their texts, repeated windows merge into maximal intervals, and
   the words between those stay.

Windows are compared by 64-bit hashes: among a billion windows, two different ones
agree with a probability of 3 %.

Null and empty texts have no words and keep none.  Texts shorter than a window
stay whole, and so do rows without a doc_id, which no order places.  Rows that
repeat a doc_id are cleaned one by one and never against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.arrow import map_rows
from tickflow.llm.shingles import window_hashes
from tickflow.sources.tables import table_path

WIDTH = 50
# Window hashes that a task gathers before it passes them on, and that one range holds at most on average.
PACK_WINDOWS = 2_000_000
RANGE_WINDOWS = 6_000_000

_PACK = "place int, known boolean, docs binary, counts binary, hashes binary"


def repeated_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, hashes): the windows of a document that a document with a smaller doc_id holds too.

    ``hashes`` is binary, 64-bit numbers one after the other.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    # A word and its blank take two characters at least; most take about six.
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), chars // 6 // RANGE_WINDOWS + 1)
    packs = docs.mapInArrow(_packer(width, ranges), _PACK)
    answers = packs.groupBy("place").applyInArrow(_judge(ranges), _PACK)
    return answers.groupBy("place").applyInArrow(_per_document, "doc_id bigint, hashes binary")


def _packer(width: int, ranges: int):
    """Map texts to window hashes, dealt by range, and to those already known to repeat, dealt by document."""

    def pack(ids: list[int], windows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        lengths = [len(w) for w in windows]
        hashes, owner = np.concatenate(windows), np.repeat(np.array(ids, np.int64), lengths)
        first = _first_owner(hashes, owner)
        known = owner > first
        for rows in (~known, known):
            yield from _dealt(hashes[rows], owner[rows], ranges, rows is known).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, windows, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = window_hashes(text.as_py(), width)
                if len(found):
                    ids.append(doc_id)
                    windows.append(found)
                    held += len(found)
                if held >= PACK_WINDOWS:
                    yield from pack(ids, windows)
                    ids, windows, held = [], [], 0
        if ids:
            yield from pack(ids, windows)

    return run


def _first_owner(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For every entry, the smallest owner of its hash."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    least = np.minimum.reduceat(owner[order], starts)
    first = np.empty_like(owner)
    first[order] = np.repeat(least, np.diff(np.append(starts, len(hashes))))
    return first


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value and length of each run of equal neighbours."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))[: len(values)]
    return values[starts], np.diff(np.append(starts, len(values))).astype(np.uint32)


def _column(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.concatenate([*(np.frombuffer(x.as_buffer(), kind) for x in table[name]), np.empty(0, kind)])


def _dealt(hashes: np.ndarray, owner: np.ndarray, ranges: int, known: bool) -> pa.Table:
    """Hashes and their owners, one row per place: by document if ``known`` to repeat, else by range of the hash."""
    if known:
        place = owner % ranges
    else:
        place = (((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((owner, place)) if known else np.argsort(place, kind="stable")
    hashes, owner, place = hashes[order], owner[order], place[order]
    edges = np.searchsorted(place, np.arange(ranges + 1))
    held = np.flatnonzero(np.diff(edges))
    packed: list[list[bytes]] = [[], [], []]
    for k in held:
        part = slice(edges[k], edges[k + 1])
        for column, values in zip(packed, (*_runs(owner[part]), hashes[part])):
            column.append(values.tobytes())
    return pa.table(
        {
            "place": pa.array(held, pa.int32()),
            "known": pa.array(np.full(len(held), known)),
            **{name: pa.array(column, pa.binary()) for name, column in zip(("docs", "counts", "hashes"), packed)},
        }
    )


def _owned(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of packed rows, and the owner of each."""
    return _column(table, "hashes", np.uint64), np.repeat(_column(table, "docs", np.int64), _column(table, "counts", np.uint32))


def _judge(ranges: int):
    """The repeated windows of one range of hashes, dealt by document."""

    def run(table: pa.Table) -> pa.Table:
        hashes, owner = _owned(table.filter(pc.invert(table["known"])))
        if len(hashes):
            repeated = owner > _first_owner(hashes, owner)
            hashes, owner = hashes[repeated], owner[repeated]
        return pa.concat_tables([table.filter(table["known"]), _dealt(hashes, owner, ranges, True)])

    return run


def _per_document(table: pa.Table) -> pa.Table:
    hashes, owner = _owned(table)
    order = np.argsort(owner, kind="stable")
    docs, counts = _runs(owner[order])
    offsets = (np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]) * 8).astype(np.int32)
    held = pa.Array.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer(offsets), pa.py_buffer(hashes[order])])
    return pa.table({"doc_id": pa.array(docs, pa.int64()), "hashes": held})


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, n_words, removed, kept) for every row of ``docs`` (doc_id, text).

    ``removed`` lists the intervals of words that repeat, as (start, end) with
    the end excluded, the longest possible ones in order; ``kept`` is the
    text of the other words, joined by one space.
    """
    repeats = repeated_windows(docs, width).withColumnRenamed("doc_id", "of")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    joined = texts.join(repeats, F.col("doc_id").cast("bigint") == F.col("of"), "left").select("doc_id", "text", "hashes")
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            sizes, removed, kept = [], [], []
            for text, hashes in zip(batch.column(1), batch.column(2)):
                text = text.as_py() or ""
                words = text.encode().split()  # bytes split at just the six ASCII blanks
                intervals = []
                if hashes.is_valid:
                    repeated = np.frombuffer(hashes.as_buffer(), np.uint64)
                    intervals = _intervals(np.isin(window_hashes(text, width), repeated), width)
                sizes.append(len(words))
                removed.append([{"start": a, "end": b} for a, b in intervals])
                for a, b in reversed(intervals):
                    del words[a:b]
                kept.append(b" ".join(words).decode())
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "removed", "kept"],
            )

        return work

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(joined, make, f"doc_id {kind}, n_words bigint, removed array<struct<start:bigint,end:bigint>>, kept string")


def _intervals(repeated: np.ndarray, width: int) -> list[tuple[int, int]]:
    """The words that marked windows cover, as maximal intervals."""
    starts = np.flatnonzero(repeated)
    if not len(starts):
        return []
    apart = np.flatnonzero(np.diff(starts) > width)
    return list(zip(starts[np.append(0, apart + 1)].tolist(), (starts[np.append(apart, len(starts) - 1)] + width).tolist()))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats in earlier ones, and a digest of what is left."""
    cleaned = without_repeats(spark.read.parquet(table_path(root, "documents")))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
