"""Mix sources to target weights by capped water-filling.

Every source gets a share of the mix by its weight.  A source whose share
exceeds ``max_epochs`` passes over its words is clamped there, and the excess
goes to the others by weight, until no target lies above its cap.  A target
of 2.3 passes takes every document twice and a seeded 0.3 of the source once
more: documents follow a seeded hash order, and the one at which the target is
reached gives its first words.  So every source meets its target to a word,
at most one of its texts is cut, and the same input and seed give the same mix.

Null texts have no words and take nothing.  A null source is a source of its
own.  Rows that repeat a doc_id are separate documents; if the target is reached
at rows of equal id and length, they share the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tickflow.sources.tables import materialize, table_path

WORD = "[^\\x20\\x09-\\x0D]+"
MAX_EPOCHS = 3.0
# A source's documents are first added up in 2^12 buckets, to find where its last pass ends.
BUCKET_BITS = 12
# One row per source is broadcast up to so many sources; beyond, Spark joins by source.
BROADCAST_SOURCES = 100_000
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def water_fill(sizes: list[int], weights: list[float], total: float, max_epochs: float = MAX_EPOCHS) -> list[float]:
    """Targets that share ``total`` by weight, none above ``max_epochs`` times its size.

    If all sources together cannot supply ``total``, each is at its cap.
    """
    caps = [max_epochs * s for s in sizes]
    targets = [0.0] * len(sizes)
    free = [i for i in range(len(sizes)) if caps[i] > 0 and weights[i] > 0]
    left = float(total)
    while free:
        unit = left / sum(weights[i] for i in free)
        over = [i for i in free if weights[i] * unit >= caps[i]]
        if not over:
            for i in free:
                targets[i] = weights[i] * unit
            break
        for i in over:
            targets[i] = caps[i]
        left -= sum(caps[i] for i in over)
        free = [i for i in free if i not in set(over)]
    return targets


def repeating_weights(sources: list[str | None]) -> list[float]:
    """SOURCE_WEIGHTS in turn over the sources by code point, null last."""
    order = sorted(range(len(sources)), key=lambda i: (sources[i] is None, sources[i] or ""))
    weights = [0.0] * len(sources)
    for place, i in enumerate(order):
        weights[i] = SOURCE_WEIGHTS[place % len(SOURCE_WEIGHTS)]
    return weights


def _order(seed: int) -> Column:
    """A document's place in the seeded order: no two texts of a source share it but by repeated ids."""
    return F.xxhash64(F.lit(seed), "doc_id", "size")


def _bucket(place: Column) -> Column:
    """The bucket of a place; buckets follow the order."""
    return F.shiftright(place, 64 - BUCKET_BITS)


PLAN = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("source_size", T.LongType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("passes", T.LongType()),
        T.StructField("edge", T.LongType()),
        T.StructField("part", T.LongType()),
    ]
)


def _per_source(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A small table with one row per source, broadcast if it is one."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= BROADCAST_SOURCES else table


def plan(sized: DataFrame, weigh=repeating_weights, max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """One row per source of ``sized`` (doc_id, source, size): its target and how to reach it.

    ``passes`` whole passes, then one more over the documents before ``edge`` in the
    seeded order, and the first ``part`` words of the one at ``edge``.  Only
    sources, never documents, reach the driver.
    """
    spark = sized.sparkSession
    placed = sized.select("source", "size", _order(seed).alias("place"))
    buckets = materialize(placed.groupBy("source", _bucket(F.col("place")).alias("bucket")).agg(F.sum("size").alias("words")))
    sources = buckets.groupBy("source").agg(F.sum("words").alias("size")).collect()
    sizes = [r["size"] for r in sources]
    targets = water_fill(sizes, weigh([r["source"] for r in sources]), sum(sizes), max_epochs)
    rows = []
    for r, target in zip(sources, targets):
        passes = int(target / r["size"] + 1e-9) if r["size"] else 0
        rows.append((r["source"], r["size"], target, passes, max(0, round(target - passes * r["size"]))))
    rests = _per_source(spark, [(r[0], r[4]) for r in rows], "of string, rest bigint")

    # The bucket in which a source's last pass ends, then the document in it.
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    ends = (
        buckets.withColumn("before", before)
        .join(rests, F.col("source").eqNullSafe(F.col("of")))
        .where("before <= rest and rest < before + words")
        .select("of", F.col("bucket").alias("end"), (F.col("rest") - F.col("before")).alias("left"))
    )
    ends = _per_source(spark, ends.collect(), ends.schema)
    inside = (
        placed.join(ends, F.col("source").eqNullSafe(F.col("of")) & (_bucket(F.col("place")) == F.col("end")))
        .groupBy("of", "left", "place")
        .agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    )
    before = F.sum("words").over(Window.partitionBy("of").orderBy("place")) - F.col("words")
    edges = inside.withColumn("before", before).where("before <= left and left < before + words")
    found = {r["of"]: (r["place"], r["part"]) for r in edges.selectExpr("of", "place", "(left - before) div rows as part").collect()}
    return _per_source(spark, [(*r[:4], *found.get(r[0], (None, None))) for r in rows], PLAN)


def take(sized: DataFrame, planned: DataFrame, seed: int = 0) -> DataFrame:
    """``sized`` with its source's plan, and ``extra``: the words of the last, partial pass."""
    place = _order(seed)
    joined = sized.join(planned.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    return joined.withColumn(
        "extra", F.when(place < F.col("edge"), F.col("size")).when(place == F.col("edge"), F.col("part")).otherwise(0).cast("bigint")
    )


def with_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): the number of words of every row of ``docs``."""
    return docs.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated for every pass, partly taken texts cut to their first words.

    The columns of ``docs`` stay, whatever their names; ``n_chars`` follows a cut text.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = docs.select(
        own,
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    )
    planned = plan(materialize(with_sizes(docs)), seed=seed)
    taken = take(sized, planned, seed)
    # The first words with the white space around them.
    pieces = F.regexp_extract_all("row.text", F.lit(f"[\\x20\\x09-\\x0D]*{WORD}"), F.lit(0))
    first = F.array_join(F.slice(pieces, F.lit(1), F.col("extra").cast("int")), "")
    cut = F.col("row").withField("text", first)
    if "n_chars" in docs.columns:
        cut = cut.withField("n_chars", F.length(first).cast(docs.schema["n_chars"].dataType))
    whole = F.col("passes") + (F.col("extra") == F.col("size")).cast("int")
    copies = F.array_repeat(F.col("row"), whole.cast("int"))
    partial = F.when((F.col("extra") > 0) & (F.col("extra") < F.col("size")), F.array(cut)).otherwise(
        F.array_repeat(F.col("row"), 0)
    )
    return taken.where("size > 0").select(F.explode(F.concat(copies, partial)).alias("row")).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of ``documents`` takes."""
    sized = materialize(with_sizes(spark.read.parquet(table_path(root, "documents"))))
    return take(sized, plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("extra")).alias("taken")
    )
