"""Secrets in texts: known patterns, and a randomness battery for the rest.

Patterns find credentials by their form: assignments to a password-like name,
access key ids and long hexadecimal runs.  Keys of unknown form give
themselves away by being random.  Every long unbroken run of key characters
is tested, without the parts that a pattern has found: its encoding is inferred (hexadecimal, base 32 or base 64), and
three tests compare it with ordinary text written in the same characters:

* chi-squared distance of its characters from a uniform alphabet,
* runs, i.e. how often it changes between lower case, upper case, digits and signs,
* serial correlation of neighbouring characters, which counters and
  repetitions show.

Each test says how unlikely ordinary text would look this random; together
they give one p-value.  Short runs look random by chance more often and
are far more numerous, so the false-discovery rate is controlled separately for every
encoding and length band, by the Benjamini-Hochberg rule over the whole corpus.

Null and empty texts have no spans.  Rows that repeat a doc_id are scanned one
by one.  Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.llm.arrow import map_rows
from tickflow.sources.tables import materialize, table_path

KINDS = ("assign", "access", "hex", "random")
RANDOM = 3
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Runs are maximal, so a minimum length finds the same ones as a later filter.
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_RUN = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RUN},}}")
MIN_ASSIGNED, MIN_ACCESS = 6, 20

FALSE_DISCOVERIES = 0.01
# p-values are counted by whole powers of 10**0.25, down to this many steps.
P_STEPS = 80

# Alphabet size, and what ordinary text in that alphabet shows: the excess of
# its squared character shares over a uniform alphabet, times the alphabet
# size; the share of neighbours of different kind; their correlation.
ENCODINGS = {"base16": (16, 0.6, 0.15), "base32": (32, 1.1, 0.1), "base64": (64, 2.4, 0.3)}
SERIAL = 0.35

_SPAN = "array<struct<start:int,end:int,kind:int,encoding:string,step:int>>"
_SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("encoding", pa.string()), ("step", pa.int32())]
)


def encoding_of(run: str) -> str:
    """The smallest common encoding whose alphabet holds the run."""
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", run):
        return "base16"
    if re.fullmatch(r"[A-Z2-7]+=*", run):
        return "base32"
    return "base64"


def _tail(z: float) -> float:
    """P(Z >= z) of a standard normal variable."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def p_value(run: str, encoding: str) -> float:
    """How likely ordinary text of this length would look at least as random."""
    letters, excess, changes = ENCODINGS[encoding]
    codes = np.frombuffer(run.rstrip("=").encode(), np.uint8).astype(np.int64)
    n = len(codes)
    if n < 2:
        return 1.0
    counts = np.bincount(codes)
    chi2 = letters / n * float((counts.astype(float) ** 2).sum()) - n
    # Ordinary text: non-central chi-squared, by its normal approximation.
    mean, spread = letters - 1 + n * excess, math.sqrt(2 * (letters - 1) + 4 * n * excess)
    uniform = (mean - chi2) / spread

    kind = np.select([codes >= 97, codes >= 65, (codes >= 48) & (codes <= 57)], [0, 1, 2], 3)
    changed = int((kind[1:] != kind[:-1]).sum())
    runs = (changed - (n - 1) * changes) / math.sqrt((n - 1) * changes * (1 - changes))

    spread_codes = codes - codes.mean()
    power = float((spread_codes**2).sum())
    serial = abs(float((spread_codes[1:] * spread_codes[:-1]).sum()) / power) if power else 1.0
    independence = (SERIAL - serial) * math.sqrt(n)
    # Stouffer's sum; the serial test is weak on its own and counts half.
    return _tail((uniform + runs + 0.5 * independence) / 1.5)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the patterns, leftmost and without overlap within a kind."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found)


def unknown_runs(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """(start, end) of the long runs of key characters that are left when the known spans are cut out."""
    spans, first = sorted(known), 0
    for m in CANDIDATE.finditer(text):
        at = m.start()
        while first < len(spans) and spans[first][0] < m.end():
            start, end, _ = spans[first]
            if start - at >= MIN_RUN:
                yield at, start
            at = max(at, end)
            if end > m.end():
                break
            first += 1
        if m.end() - at >= MIN_RUN:
            yield at, m.end()


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, str, int]]:
    """Tested runs outside the known spans, with the step of their p-value."""
    found = []
    for start, end in unknown_runs(text, known):
        run = text[start:end]
        encoding = encoding_of(run)
        p = max(p_value(run, encoding), 10.0 ** (-P_STEPS / 4))
        found.append((start, end, encoding, int(-4 * math.log10(p))))
    return found


def found_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, found): pattern spans, and tested runs with their p-value step, of every row of ``docs``."""

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                known = known_spans(text)
                rows.append(
                    [(a, b, kind, None, None) for a, b, kind in known]
                    + [(a, b, RANDOM, encoding, step) for a, b, encoding, step in candidates(text, known)]
                )
            flat = [dict(zip(("start", "end", "kind", "encoding", "step"), span)) for row in rows for span in row]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32), pa.array(flat, _SPAN_TYPE))
            return pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "found"])

        return work

    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_rows(source, make, f"doc_id bigint, found {_SPAN}")


def random_limits(found: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> dict[str, int]:
    """The p-value step from which a run counts as random, by encoding and length band."""
    return {f"{r['encoding']}:{r['band']}": r["step"] for r in thresholds(found, false_discoveries).collect()}


def spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    Spans are structs (start, kind, end), kind an index into KINDS, in order
    of start, then kind.  The texts are read once; what is found in them
    decides the limits, and then which runs count as random.
    """
    found = materialize(found_spans(docs))
    limits = [x for pair in random_limits(found).items() for x in pair]
    least = F.create_map(*map(F.lit, limits or ["", 0]))
    kept = F.filter(
        "found",
        lambda s: (s["kind"] < RANDOM)
        | F.coalesce(s["step"] >= F.try_element_at(least, F.concat_ws(":", s["encoding"], _band(s))), F.lit(False)),
    )
    placed = F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", F.array_sort(placed).alias("spans"))


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; ``n_chars``, if there, follows."""
    limits = random_limits(materialize(found_spans(docs)))
    names = docs.columns
    text_at, length_at = names.index("text"), names.index("n_chars") if "n_chars" in names else None

    def clean(text: str) -> str:
        known = known_spans(text)
        found = [(a, b) for a, b, _ in known]
        for a, b, encoding, step in candidates(text, known):
            if step >= limits.get(f"{encoding}:{int(math.log2(b - a))}", P_STEPS + 1):
                found.append((a, b))
        parts, at = [], 0
        for a, b in sorted(found):
            if a >= at:
                parts += [text[at:a], mark]
            at = max(at, b)
        return "".join([*parts, text[at:]])

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column(text_at).to_pylist()
            cleaned = [t if t is None else clean(t) for t in texts]
            columns = list(batch.columns)
            columns[text_at] = pa.array(cleaned, columns[text_at].type)
            if length_at is not None:
                lengths = [n if a == b else len(b) for n, a, b in zip(columns[length_at].to_pylist(), texts, cleaned)]
                columns[length_at] = pa.array(lengths, columns[length_at].type)
            return pa.RecordBatch.from_arrays(columns, names)

        return work

    return map_rows(docs, make, docs.schema)


def _band(span):
    """Length bands double: 20 to 31, 32 to 63, 64 to 127, ..."""
    return F.floor(F.log2(span["end"] - span["start"])).cast("int")


def thresholds(found: DataFrame, false_discoveries: float) -> DataFrame:
    """The smallest p-value step that counts as random, by encoding and length band.

    Benjamini-Hochberg on counted p-values: with N tested runs, of which k lie at
    step s or beyond, about N * 10**(-s/4) ordinary runs would; the rule asks
    for at most the given share of k.  Bands are few, whatever the corpus.
    """
    tested = found.select(F.explode("found").alias("s")).where(F.col("s.kind") == RANDOM)
    counts = tested.groupBy(F.col("s.encoding").alias("encoding"), _band(F.col("s")).alias("band"), F.col("s.step").alias("step")).count()
    band = Window.partitionBy("encoding", "band")
    beyond = F.sum("count").over(band.orderBy(F.desc("step")))
    return (
        counts.select("encoding", "band", "step", beyond.alias("k"), F.sum("count").over(band).alias("n"))
        .where(F.col("n") * F.pow(F.lit(10.0), -F.col("step") / 4) <= false_discoveries * F.col("k"))
        .groupBy("encoding", "band")
        .agg(F.min("step").alias("step"))
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secret spans of every document of ``documents``, counted and listed."""
    found = spans(spark.read.parquet(table_path(root, "documents")))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(items):
        return F.array_join(
            F.transform(items, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
        )

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < RANDOM)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
