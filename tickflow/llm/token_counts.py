"""Token counts of whole texts without moving a pre-token between tasks.

Byte-level BPE encodes every pre-token (a word with its leading space, a
number, a run of punctuation or white space) on its own, so a text has as
many tokens as its pre-tokens together.  Two tiers give their lengths: a
compact table of frequent pre-tokens, built once and sent to every task, and
behind it a cache in each worker process that encodes what it has not seen.

The table comes from a bounded set of texts.  It saves work but decides no
count: a pre-token missing from it is encoded.

The fast path covers texts of Latin letters.  Texts with other scripts, with
special tokens written out, or with unusual control characters go to the
tokenizer whole, so every count is the tokenizer's.  Null texts count as
empty and have no tokens.  Rows that repeat a doc_id are counted one by one.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.arrow import map_rows
from tickflow.llm.chunk_tokens import byte_level, load
from tickflow.sources.tables import table_path

MAX_TOKENS = 512
# Texts that the table of frequent pre-tokens is built from, and its size.
TABLE_TEXTS = 2000
TABLE_SIZE = 50_000
CACHE_SIZE = 1_000_000
CACHED_CHARS = 40

_LETTER = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
_NUMBER = "0-9\xb2\xb3\xb9\xbc-\xbe"
# The split pattern of byte-level BPE, spelled out for characters below U+0250.
PRE_TOKEN = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^\s{_LETTER}{_NUMBER}]+|\s+(?!\S)|\s+"
)
LATIN = re.compile("[\t\n\r\x20-\x7e\xa1-ɏ]*")


class PreTokenCounter(dict):
    """Maps a pre-token to its number of tokens, and encodes what it lacks.

    It lives as long as its worker process.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = load(definition)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, pre_token: str) -> int:
        length = len(self.model.tokenize(byte_level(pre_token)))
        if len(pre_token) <= CACHED_CHARS:
            self[pre_token] = length
        return length

    def pre_tokens(self, text: str) -> list[str] | None:
        """The text's pre-tokens, or None where only the tokenizer itself may split it."""
        if not LATIN.fullmatch(text) or any(s in text for s in self.special):
            return None
        return PRE_TOKEN.findall(text)

    def count(self, text: str | None, frequent: dict[str, int]) -> int:
        """Tokens of a text; ``frequent`` fills the table where it is empty."""
        if len(self) > CACHE_SIZE:
            self.clear()
        if not self:
            self.update(frequent)
        pre_tokens = self.pre_tokens(text or "")
        if pre_tokens is None:
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return sum(map(self.__getitem__, pre_tokens))


@lru_cache(maxsize=2)
def counter(definition: str) -> PreTokenCounter:
    """This process's counter for a tokenizer definition (the text of its JSON file)."""
    return PreTokenCounter(definition)


def frequent_lengths(docs: DataFrame, definition: str, texts: int = TABLE_TEXTS, size: int = TABLE_SIZE) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens in ``texts`` documents, chosen by id hash."""
    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = counter(definition), Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(own.pre_tokens(text.as_py() or "") or ())
        top = [p for p, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:size] if len(p) <= CACHED_CHARS]
        yield pa.RecordBatch.from_arrays(
            [pa.array(top, pa.string()), pa.array([own[p] for p in top], pa.int32())], ["pre_token", "tokens"]
        )

    texts_of = docs.join(F.broadcast(chosen), "doc_id").select(F.col("text").cast("string"))
    return dict(map(tuple, texts_of.repartition(1).mapInArrow(run, "pre_token string, tokens int").collect()))


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs`` by the tokenizer in the file ``tokenizer``."""
    definition = Path(tokenizer).read_text()
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, definition))

    def make():
        own, frequent = counter(definition), table.value

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column(1).to_pylist()
            return pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len((t or "").encode()) for t in texts], pa.int64()),
                    pa.array([own.count(t, frequent) for t in texts], pa.int64()),
                ],
                ["doc_id", "n_bytes", "n_tokens"],
            )

        return work

    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_rows(source, make, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document of ``documents``, and whether they exceed MAX_TOKENS."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    counts = token_counts(spark.read.parquet(table_path(root, "documents")), f"{folder}/byte_bpe_50k.json")
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
