"""Toxicity scores from a character n-gram linear classifier.

Features are the distinct character n-grams of the lower-cased text, hashed
into a fixed table.  Each is scaled by its naive Bayes log-count ratio (how
much more often toxic than clean training texts hold it), and a logistic
regression is fitted on the scaled features.  Scoring reads whole texts, one
Arrow batch at a time, and needs no shuffle.

Null and empty texts have no features and get the classifier's base rate.
Rows repeated in the input are scored once each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.arrow import map_rows
from tickflow.sources.tables import table_path

ORDERS = (4, 5)
TABLE_BITS = 20
# Most labelled texts of each class that a model is fitted on.
MAX_PER_CLASS = 4000
# An n-gram counts if so many training texts hold it, and its share among toxic
# texts lies so many standard errors above that among clean ones.
MIN_TEXTS = 4
MIN_EXCESS = 5.0
TOXIC_FROM = 0.7


@dataclass(frozen=True)
class Model:
    """Weight of every n-gram bucket (log-count ratio times fitted weight) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability, 0 to 1, that the text is toxic."""
        z = self.intercept + float(self.weights[ngram_buckets(text)].sum(dtype=np.float64))
        return float(1.0 / (1.0 + np.exp(-np.clip(z, -60, 60))))


def ngram_buckets(text: str | None) -> np.ndarray:
    """Distinct hash buckets of the text's character n-grams."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    grams = []
    for order in ORDERS:
        if len(codes) >= order:
            h = np.full(len(codes) - order + 1, order, np.uint32)
            for i in range(order):
                h = (h ^ codes[i : len(codes) - order + 1 + i]) * np.uint32(0x9E3779B1)
                h ^= h >> np.uint32(15)
            grams.append(h >> np.uint32(32 - TABLE_BITS))
    if not grams or not text:
        return np.empty(0, np.uint32)
    h = np.concatenate(grams)
    h.sort()
    return h[np.concatenate([[True], h[1:] != h[:-1]])]


def fit(
    texts: list[str | None], labels: np.ndarray, counts: np.ndarray | None = None, steps: int = 150, l2: float = 1e-3
) -> Model:
    """Fit the classifier; with fewer than two classes, scores are the (smoothed) base rate.

    ``counts`` says how many labelled texts each one stands for, one by default.
    """
    labels = np.asarray(labels, np.float64)
    counts = np.ones(len(labels)) if counts is None else np.asarray(counts, np.float64)
    base = (labels @ counts + 0.5) / (counts.sum() + 1.0)
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    if labels.min(initial=1) == labels.max(initial=0):
        return Model(weights, float(np.log(base / (1 - base))))
    # Texts are read twice, so that only counts, never all their n-grams, are held.
    in_toxic, in_all = np.zeros(1 << TABLE_BITS), np.zeros(1 << TABLE_BITS)
    for text, label in zip(texts, labels):
        buckets = ngram_buckets(text)
        in_all[buckets] += 1
        in_toxic[buckets] += label
    toxic = labels.sum()
    p = (in_toxic + 0.5) / (toxic + 1)
    q = (in_all - in_toxic + 0.5) / (len(labels) - toxic + 1)
    ratio = np.log(p / q)
    # Most n-grams tell nothing, and in a long text their noise would add up:
    # keep those that toxic texts hold more often than chance explains.
    share = (in_all + 1) / (len(labels) + 2)
    spread = np.sqrt(share * (1 - share) * (1 / toxic + 1 / (len(labels) - toxic)))
    excess = np.where(in_all >= MIN_TEXTS, (p - q) / spread, 0)
    kept = np.flatnonzero(excess >= MIN_EXCESS)
    slot = np.full(1 << TABLE_BITS, -1, np.int32)
    slot[kept] = np.arange(len(kept))
    rows = [places[places >= 0] for places in (slot[ngram_buckets(text)] for text in texts)]
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])
    feature = np.concatenate(rows)
    scale = ratio[kept][feature]

    # Adam on the full batch.
    w, b = np.zeros(len(kept)), float(np.log(base / (1 - base)))
    m, v = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        z = np.bincount(owner, w[feature] * scale, len(labels)) + b
        error = (1 / (1 + np.exp(-np.clip(z, -60, 60))) - labels) * counts / counts.sum()
        grad = np.append(np.bincount(feature, error[owner] * scale, len(kept)) + l2 * w / len(labels), error.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        move = 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights[kept] = w * ratio[kept]
    return Model(weights, float(b))


def bounded_sample(labelled: DataFrame, per_class: int = MAX_PER_CLASS) -> DataFrame:
    """At most ``per_class`` ids of each class, by id hash, of a (doc_id, toxic) table.

    ``stands_for`` is the number of labelled documents per sampled one of the
    class, so that the fit sees the classes in their true shares.  A document
    with several labels counts as toxic if one of them says so.
    """
    one = labelled.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    toxic, clean = one.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    parts = [
        one.where(F.col("toxic") == label)
        .orderBy(*order)
        .limit(per_class)
        .withColumn("stands_for", F.lit(max(1.0, held / per_class)))
        for label, held in ((1, toxic), (0, clean))
    ]
    return parts[0].union(parts[1])


def train(docs: DataFrame, labelled: DataFrame, per_class: int = MAX_PER_CLASS) -> Model:
    """Fit a model on the texts of ``docs`` that ``labelled`` (doc_id, toxic) marks.

    At most ``per_class`` texts of each class are used, so the fit is one task
    of bounded size; the driver receives only the fitted weights.
    """
    sample = F.broadcast(bounded_sample(labelled, per_class))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(sample, "doc_id").select("text", "toxic", "stands_for")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in zip(*(column.to_pylist() for column in batch.columns))]
        model = fit([r[0] for r in rows], np.array([r[1] for r in rows]), np.array([r[2] for r in rows]))
        held = np.flatnonzero(model.weights).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.tobytes()], pa.binary()) for x in (held, model.weights[held])]
            + [pa.array([model.intercept])],
            ["buckets", "weights", "intercept"],
        )

    rows = texts.repartition(1).mapInArrow(run, "buckets binary, weights binary, intercept double").collect()
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    if not rows:
        return Model(weights, 0.0)
    weights[np.frombuffer(rows[0]["buckets"], np.int32)] = np.frombuffer(rows[0]["weights"], np.float32)
    return Model(weights, rows[0]["intercept"])


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text)."""

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [model.score(text.as_py()) for text in batch.column(1)]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

        return work

    return map_rows(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), make, "doc_id bigint, score double")


def without_toxic(docs: DataFrame, model: Model, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``toxic_from``, all columns kept."""
    text = docs.columns.index("text")

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            return batch.filter(pa.array([model.score(t.as_py()) < toxic_from for t in batch.column(text)], pa.bool_()))

        return work

    return map_rows(docs, make, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents, kept out of training to measure the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labelled ones outside the held-out third."""
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out())
    return scores(docs, train(docs, labels)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
