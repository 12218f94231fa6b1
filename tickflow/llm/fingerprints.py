"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A fingerprint keeps the SIZE smallest hashes of a text's distinct 5-word
shingles.  Fingerprints of parts merge into the fingerprint of the whole, and
two of them estimate how alike their texts are (resemblance), how much of one
lies in the other (containment), and how many distinct shingles a text has.
The standard error of a resemblance is at most 0.045.

Texts with the same words have the same fingerprint.  Null texts, empty texts
and texts without words share the empty one: they resemble each other fully
and any other text not at all.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.shingles import shingle_hashes

SIZE = 128
# Neighbouring rows often hold the same text in different columns.
RECENT = 8
# Keys that a task holds before it passes their fingerprints on.
HELD_KEYS = 50_000


def fingerprint(text: str | None) -> np.ndarray:
    """The smallest shingle hashes of a text, ascending."""
    return shingle_hashes(text)[:SIZE].copy()


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of two parts together."""
    return np.union1d(a, b)[:SIZE]


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the shingle sets: the share of the merged hashes found in both."""
    both = merge(a, b)
    if not len(both):
        return 1.0
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def distinct_shingles(a: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below SIZE."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) / ((float(a[-1]) + 1) / 2.0**64)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b has too."""
    if not len(a):
        return 1.0
    together = distinct_shingles(merge(a, b))
    return min(1.0, resemblance(a, b) * together / distinct_shingles(a))


def encode(a: np.ndarray) -> str:
    """A fingerprint as text: base 64 of its little-endian hashes."""
    return base64.b64encode(a.astype("<u8").tobytes()).decode()


def decode(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def with_fingerprints(rows: DataFrame, texts: dict[str, str], alike: dict[str, tuple[str, str]], keep: list[str]) -> DataFrame:
    """Fingerprints of text columns, and resemblances between them.

    ``texts`` names the fingerprint column of each text column; ``alike`` names a
    double column for each pair of text columns to compare; ``keep`` are the
    other columns of the result.  A text column that only serves a comparison
    maps to an empty name.
    """
    columns = list(texts)
    source = rows.select(*keep, *[F.col(c).cast("string") for c in columns])
    named = [(c, name) for c, name in texts.items() if name]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema]
        + [f"`{name}` string" for _, name in named]
        + [f"`{name}` double" for name in alike]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: dict[str | None, np.ndarray] = {}

        def of(text: str | None) -> np.ndarray:
            if text not in recent:
                if len(recent) >= RECENT:
                    del recent[next(iter(recent))]
                recent[text] = fingerprint(text)
            return recent[text]

        for batch in batches:
            found: dict[str, list] = {name: [] for name in [n for _, n in named] + list(alike)}
            for row in zip(*[batch.column(len(keep) + i) for i in range(len(columns))]):
                own = {c: of(value.as_py()) for c, value in zip(columns, row)}
                for c, name in named:
                    found[name].append(encode(own[c]))
                for name, (a, b) in alike.items():
                    found[name].append(resemblance(own[a], own[b]))
            kinds = [pa.string()] * len(named) + [pa.float64()] * len(alike)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(keep))] + [pa.array(v, k) for v, k in zip(found.values(), kinds)],
                [*keep, *found],
            )

    return source.mapInArrow(run, schema)


def merged(rows: DataFrame, key: str, column: str = "fingerprint", held_keys: int = HELD_KEYS) -> DataFrame:
    """One fingerprint per ``key``, of all its rows together.

    Every task merges its own rows first, so a key with a third of all rows
    reaches the second merge as few rows per task.  The second merge reads its rows
    in order of the key, so it can pass a key on when the next one begins.
    """
    kind = rows.schema[key].dataType.simpleString()

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = decode(text or "")
                held[k] = merge(held[k], part) if k in held else part
            if len(held) > held_keys:
                yield _rows(held, batch.schema.field(0).type)
                held = {}
        if held:
            yield _rows(held, batch.schema.field(0).type)

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = decode(text or "")
                held[k] = merge(held[k], part) if k in held else part
            if len(held) > 1:
                # The last key may go on in the next batch.
                last = held.pop(k)
                yield _rows(held, batch.schema.field(0).type)
                held = {k: last}
        if held:
            yield _rows(held, batch.schema.field(0).type)

    def _rows(held: dict, key_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(held), key_type), pa.array([encode(v) for v in held.values()])], [key, column]
        )

    schema = f"`{key}` {kind}, `{column}` string"
    parts = rows.select(key, column).mapInArrow(within, schema)
    return parts.repartition(F.col(key)).sortWithinPartitions(F.col(key)).mapInArrow(in_order, schema)
