"""Pack documents into fixed-length training sequences along a space-filling curve.

Every document becomes a vector: its token ids, each hashed to a random
direction, summed and scaled to a few coordinates.  A Hilbert curve
turns the coordinates into one key that keeps near documents near.
Documents are range-sorted by that key and laid end to end, so neighbours in
a sequence share vocabulary, language and topic.

Sequences are cut from the laid-out tokens without regard to document ends,
so all but the last of a task are full.  That one is cut into sequences of
2048, 1024, ... tokens, which need no padding either.

Null and empty texts consist of the end token alone.  Equal texts lie next to
each other.  Rows that repeat a doc_id are packed one by one.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.arrow import map_rows
from tickflow.llm.chunk_tokens import ChunkEncoder
from tickflow.sources.tables import materialize, table_path

LENGTH = 4096
END_ID = 2
DIMENSIONS = 3
CURVE_BITS = 20
# Tokens that one task lays out.
TASK_TOKENS = 1 << 22

_PIECE = "doc_id bigint, start bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (n, dimensions), each coordinate of ``bits`` bits.

    Coordinates are first rotated and reflected level by level into the
    curve's own frame, then Gray-decoded and interleaved.
    """
    x = points.astype(np.uint64).T.copy()
    dims = len(x)
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        bit, low = one << np.uint64(level), (one << np.uint64(level)) - one
        for d in range(dims):
            high = (x[d] & bit) != 0
            swap = (x[0] ^ x[d]) & low
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            if d:
                x[d] = np.where(high, x[d], x[d] ^ swap)
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        bit = one << np.uint64(level)
        flip = np.where((x[-1] & bit) != 0, flip ^ (bit - one), flip)
    x ^= flip
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            keys = (keys << one) | ((x[d] >> np.uint64(level)) & one)
    return keys.astype(np.int64)


def directions(vocabulary: int) -> np.ndarray:
    """A fixed random unit-variance direction for every token id."""
    return np.random.default_rng(1).standard_normal((DIMENSIONS, vocabulary)).astype(np.float32)


def curve_point(ids: np.ndarray, towards: np.ndarray) -> np.ndarray:
    """The document's place in the unit cube, in steps of the curve's resolution."""
    v = towards.take(ids, 1).sum(1) / np.sqrt(len(ids))
    return np.minimum((v / (1 + np.abs(v)) + 1) / 2 * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1)


def tokenized(docs: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, curve_key, tokens, ids): ids as little-endian unsigned integers, the end token last."""

    def make():
        tokens = ChunkEncoder(definition)
        towards = directions(max(tokens.vocabulary, end_id + 1))
        end = np.array([end_id], tokens.id_type).tobytes()

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [tokens.encode(text) + end for text in batch.column(1).to_pylist()]
            views = [np.frombuffer(ids, tokens.id_type) for ids in rows]
            keys = hilbert_keys(np.array([curve_point(v, towards) for v in views]))
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys), pa.array([len(v) for v in views], pa.int64()), pa.array(rows, pa.binary())],
                ["doc_id", "curve_key", "tokens", "ids"],
            )

        return work

    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary"))
    return map_rows(source, make, "doc_id bigint, curve_key bigint, tokens bigint, ids binary")


def lay_out(rows: Iterable[tuple], length: int = LENGTH) -> Iterator[tuple]:
    """Cut (doc_id, ids) rows into pieces (doc_id, start, ids, doc_tokens, sequence, offset)."""
    sequence, filled, held = 0, 0, []
    for doc_id, ids in rows:
        start = 0
        while start < len(ids):
            part = ids[start : start + length - filled]
            held.append((doc_id, start, part, len(ids), sequence, filled))
            start, filled = start + len(part), filled + len(part)
            if filled == length:
                yield from held
                sequence, filled, held = sequence + 1, 0, []
    # The rest: one sequence for every power of two in its length.
    size = length
    room = 0
    for doc_id, start, ids, total, _, _ in held:
        while len(ids):
            if not room:
                size = 1 << (filled.bit_length() - 1)
                filled, room = filled - size, size
            part = ids[:room]
            yield doc_id, start, part, total, sequence, size - room
            start, ids, room = start + len(part), ids[len(part) :], room - len(part)
            sequence += not room


def packed(tokens: DataFrame, id_type: str = "<u2", length: int = LENGTH) -> DataFrame:
    """Pieces of packed sequences from ``tokenized`` rows; ``token_ids`` are little-endian, 32 bits each."""
    total = tokens.agg(F.sum("tokens")).first()[0] or 0
    tasks = max(1, -(-total // TASK_TOKENS))
    ordered = tokens.repartitionByRange(tasks, "curve_key", "doc_id").sortWithinPartitions(
        "curve_key", "doc_id", F.xxhash64("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33

        def rows():
            for batch in batches:
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                    yield doc_id, np.frombuffer(ids.as_buffer(), id_type)

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            doc_id, start, ids, doc_tokens, sequence, offset = zip(*pieces)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_id, pa.int64()),
                    pa.array(start, pa.int64()),
                    pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    pa.array(doc_tokens, pa.int64()),
                    pa.array([first + s for s in sequence], pa.int64()),
                    pa.array(offset, pa.int64()),
                ],
                ["doc_id", "start", "token_ids", "doc_tokens", "sequence_id", "offset"],
            )

        held = []
        for piece in lay_out(rows(), length):
            held.append(piece)
            if len(held) == 1024:
                yield batch_of(held)
                held = []
        if held:
            yield batch_of(held)

    return ordered.select("doc_id", "ids").mapInArrow(run, _PIECE)


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) by the tokenizer in the file ``tokenizer``.

    The file is read once, here, and travels with the tasks.  Token ids are
    stored once, so neither sorting nor a lost executor encodes a text again.
    """
    definition = Path(tokenizer).read_text()
    return packed(materialize(tokenized(docs, definition)), ChunkEncoder(definition).id_type.str, length)


def document_packing(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where every token of ``documents`` lies in the packed sequences, with a checksum per piece."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = pack(spark.read.parquet(table_path(root, "documents")), f"{folder}/word_bpe_49k.json")
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
