"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the
measurements and one bit per failed rule.  A policy is a versioned set of
rules, applied with one bitwise AND, so changing a policy, comparing versions
or measuring what a single rule removes never reads a text again.

Everything is a Spark SQL expression.  Null texts count as empty; they have no
words, and fail the rules that ask for some.  Rows that repeat a doc_id are
judged one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.tables import materialize, table_path

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A named condition on the measurements that marks a failing document."""

    name: str
    fails: str


# The bit of a rule is its place; rules are only ever added at the end.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule("one_word_repeated", "n_words >= 10 and 10 * n_distinct_words < n_words"),
    # The distinct words of prose grow faster than the root of its length, so books pass.
    Rule("few_distinct_words", "n_distinct_words * n_distinct_words < n_words"),
)

# Policies by version: the rules that remove a document.
BASE = ("few_words", "repeated_windows")
POLICIES = {
    1: BASE,
    2: (*BASE, "many_symbols", "repeated_lines", "odd_word_length", "one_word_repeated"),
    3: (*BASE, "many_symbols", "repeated_lines", "odd_word_length", "few_distinct_words"),
}


def mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    places = {rule.name: place for place, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in names)


def _count(items: Column) -> Column:
    return F.size(items).cast("bigint")


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, measurements) of every row of ``docs`` (doc_id, text)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        "text",
        F.filter(F.split("text", f"[{SPACES}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACES, "") != "").alias("lines"),
    )
    windows = F.expr(
        f"""case when size(words) >= {WINDOW} then transform(sequence(0, size(words) - {WINDOW}),
            i -> xxhash64({', '.join(f'words[i + {k}]' for k in range(WINDOW))})) else array() end"""
    )
    counted = split.select(
        "doc_id",
        _count(F.col("words")).alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        _count(F.col("lines")).alias("n_lines"),
        (_count(F.col("lines")) - _count(F.array_distinct("lines"))).alias("n_dup_lines"),
        _count(F.array_distinct("words")).alias("n_distinct_words"),
        windows.alias("windows"),
    )
    # Sorted by hash, a repeated window has an equal neighbour.  Most texts
    # have none, which the distinct hashes tell.
    placed = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    repeated = F.expr(
        """array_sort(transform(filter(placed, (w, k) ->
            (k > 0 and w.h = placed[k - 1].h) or (k < size(placed) - 1 and w.h = placed[k + 1].h)), w -> w.i))"""
    )
    # Each repeated window adds its words, less those that the next one covers.
    covered = F.expr(
        f"""cast(case when size(starts) > 0 then {WINDOW} + aggregate(sequence(1, size(starts)), 0, (n, k) ->
            n + case when k < size(starts) then least({WINDOW}, starts[k] - starts[k - 1]) else 0 end) else 0 end as bigint)"""
    )
    return (
        counted.withColumn("placed", placed)
        .withColumn("starts", repeated)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)))
        .drop("windows", "placed", "starts")
    )


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failed``, the bits of the rules that each document fails.

    The ledger is stored, so that filters on it never reach back into the texts.
    """
    bits = F.lit(0).cast("bigint")
    for place, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << place)).otherwise(F.lit(0)).cast("bigint"))
    return materialize(measured(docs).withColumn("failed", bits))


def passes(version: int) -> Column:
    """Whether a ledger row satisfies a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[version]))) == 0


def ablation(ledger_rows: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy removes: in all, and on its own, i.e. what dropping the rule would keep.

    One row per distinct bit pattern is left after the first aggregation,
    so the comparison costs next to nothing.
    """
    patterns = (
        ledger_rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(POLICIES[version]))).alias("failed"))
        .agg(F.count("*").alias("docs"))
    )
    names = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask((n,))).alias("bit")) for n in POLICIES[version]])
    return (
        patterns.select("failed", "docs", F.explode(names).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.expr("case when failed & r.bit != 0 then docs end")), F.lit(0)).alias("removed"),
            F.coalesce(F.sum(F.expr("case when failed = r.bit then docs end")), F.lit(0)).alias("removed_alone"),
        )
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of every document, with the verdicts of the base rules and of the newest policy."""
    rows = ledger(spark.read.parquet(table_path(root, "documents")))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(1)).alias("base_failed"),
        passes(max(POLICIES)).alias("kept"),
        "failed",
    )
