"""What every order of a set of filters removes, and how the filters interact.

Every text is read once and becomes a mask with one bit per filter that it
fails.  Counted by part and mask, a corpus of any size is at most 32 cells a
part.  A recursive query then extends filter orders letter by letter: each level joins
the cells of its part, and tells the filter that it adds from those applied before.

The last filter asks whether a document with a smaller doc_id has the same text.
Equal texts are counted before they meet, so a text that a third of all rows
share arrives as a few rows.

Null texts count as empty.  Rows without a doc_id come after all others, and have no
labels.  Rows that repeat a doc_id are counted one by one and are no copies of each
other.  Of repeated labels the highest count.  Rows without a source form the
part ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.sources.tables import materialize, table_path

BLANKS = " \t\n\x0b\x0c\r"

# Filters by letter: the condition under which a text fails.  E, the copies, follows from all texts.
TEXT_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "has_symbols",
}
COPIES = "E"
LETTERS = "".join(TEXT_FILTERS) + COPIES
METRICS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, text_id, failed): the text filters that every row of ``docs`` fails, as bits."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        text.alias("text"),
        F.btrim(text, F.lit(BLANKS)).alias("trimmed"),
    )
    words = F.when(F.col("trimmed") != "", F.split("trimmed", f"[{BLANKS}]+")).otherwise(F.array().cast("array<string>"))
    measured = trimmed.withColumn("words", words).select(
        "doc_id",
        "part",
        F.md5("text").alias("text_id"),
        F.size("words").cast("bigint").alias("n_words"),
        F.size(F.array_distinct("words")).cast("bigint").alias("n_distinct"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("bigint").alias("n_capitals"),
        F.length("text").cast("bigint").alias("n_chars"),
        F.rlike("text", F.lit("[#$%&*|]")).alias("has_symbols"),
    )
    bits = " + ".join(f"if({fails}, {1 << place}, 0)" for place, fails in enumerate(TEXT_FILTERS.values()))
    return measured.select("doc_id", "part", "text_id", F.expr(bits).alias("failed"))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, docs, good, toxic): documents by the filters they fail, with their labels counted."""
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    alike = ["text_id", "part", "failed", "good", "toxic"]
    rows = (
        failed_filters(docs)
        .join(marks, "doc_id", "left")
        .fillna(False, ["good", "toxic"])
        .groupBy("doc_id", *alike)
        .agg(F.count("*").alias("rows"))
    )
    groups = rows.groupBy(*alike).agg(
        F.sum("rows").alias("docs"), F.min(F.struct("doc_id", "rows")).alias("first")
    )
    # The rows of the smallest doc_id are no copies; all others of the text are.
    smallest = F.min("first.doc_id").over(Window.partitionBy("text_id"))
    split = groups.withColumn("originals", F.when(F.col("first.doc_id") == smallest, F.col("first.rows")).otherwise(0))
    copies = F.lit(1 << len(TEXT_FILTERS))
    cells = split.select(
        "part", "good", "toxic",
        F.explode(
            F.array(
                F.struct(F.col("failed").alias("mask"), F.col("originals").alias("n")),
                F.struct((F.col("failed") + copies).alias("mask"), (F.col("docs") - F.col("originals")).alias("n")),
            )
        ).alias("cell"),
    )
    return (
        cells.where("cell.n > 0")
        .groupBy("part", F.col("cell.mask").alias("mask"))
        .agg(
            F.sum("cell.n").alias("docs"),
            F.sum(F.when(F.col("good"), F.col("cell.n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("cell.n")).otherwise(0)).alias("toxic"),
        )
    )


def _total(what: str, where: str) -> str:
    return f"aggregate(filter(c.cells, x -> {where}), 0L, (n, x) -> n + x.{what})"


_LETTERS = ", ".join(f"named_struct('letter', '{x}', 'bit', {1 << i})" for i, x in enumerate(LETTERS))
_NEW = "x.mask & l.bit != 0 and x.mask & a.applied = 0"

# One row per part and filter order of any length, with the metrics of each of its steps.
ORDERS_SQL = f"""
WITH RECURSIVE orders AS (
  SELECT part, '' AS filter_order, 0 AS applied,
         cast(array() AS array<struct<{', '.join(f'{m}: bigint' for m in METRICS)}>>) AS steps
  FROM {{parts}}
  UNION ALL
  SELECT a.part, concat(a.filter_order, l.letter), a.applied | l.bit,
         array_append(a.steps, named_struct(
           'kept', {_total('docs', 'x.mask & (a.applied | l.bit) = 0')},
           'removed', {_total('docs', _NEW)},
           'redundant', {_total('docs', 'x.mask & l.bit != 0 and x.mask & a.applied != 0')},
           'unique_fails', {_total('docs', 'x.mask = l.bit')},
           'good_lost', {_total('good', _NEW)},
           'toxic_lost', {_total('toxic', _NEW)}))
  FROM orders a JOIN {{parts}} c ON c.part = a.part
  LATERAL VIEW explode(filter(array({_LETTERS}), y -> a.applied & y.bit = 0)) letters AS l
)
SELECT part, filter_order, steps FROM orders WHERE length(filter_order) = {len(LETTERS)}
"""


def filter_orders(cells: DataFrame) -> DataFrame:
    """(part, filter_order, step, METRICS, shapley): every step of every order of the filters.

    ``cells`` is what ``mask_cells`` returns.  ``shapley`` adds up what the step's
    filter removes over all orders; divided by their number, it is the filter's fair share.
    """
    spark = cells.sparkSession
    parts = materialize(cells.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells")))
    # The rows of the recursion grow with the parts, so Spark's fixed limit must not end it.
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        orders = materialize(spark.sql(ORDERS_SQL, parts=parts))
    finally:
        spark.conf.set(limit, before)
    steps = orders.select("part", "filter_order", F.posexplode("steps").alias("place", "m"))
    letter = F.substring("filter_order", F.col("place") + 1, F.lit(1))
    return steps.select(
        "part",
        "filter_order",
        (F.col("place") + 1).cast("int").alias("step"),
        *[f"m.{m}" for m in METRICS],
        F.sum("m.removed").over(Window.partitionBy("part", letter)).alias("shapley"),
    )


def document_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from every source of ``documents``, in each of their 120 orders."""
    docs, labels = (spark.read.parquet(table_path(root, name)) for name in ("documents", "labels"))
    return filter_orders(mask_cells(docs, labels))
