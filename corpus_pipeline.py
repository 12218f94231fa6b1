"""A training corpus from raw documents: clean, deduplicate, redact, mix and pack.

Each stage takes (spark, docs, root), the rows that the stage before it kept,
and the folder of the tables.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickflow.llm import mixing, ngram_join, packing, secret_scan, toxicity
from tickflow.sources.tables import table_path, work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove toxic documents, by a classifier fitted on the labelled ones."""
    labels = spark.read.parquet(table_path(root, "labels")).where(~toxicity.held_out())
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return ngram_join.one_per_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secret_scan.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out documents until every source has its target share."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the tokens of all documents out in training sequences."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next one reads it."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
