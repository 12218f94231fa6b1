"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as (node, component).

    ``links`` has two integer columns ``a`` and ``b``.  Nulls, self links and
    repeated links change nothing; an empty table gives an empty result.

    Every round points a node's larger neighbours, then its smaller ones, at
    its smallest neighbour, until each component is a star around its smallest
    node.  The number of rounds grows with the logarithm of the longest
    path.  Each round is checkpointed, so a lost executor repeats one round.
    """
    edges = _distinct(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("a <> b"))
    state = None
    while (now := _digest(edges)) != state:
        state = now
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("near")).union(edges.select("lo", "hi"))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        large = (
            both.join(least, "node")
            .where("near > node")
            .select(F.col("near").alias("hi"), F.least("node", "least").alias("lo"))
            .distinct()
        )
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        edges = _distinct(small.union(least.select("hi", "least")))
    roots = edges.select("lo").distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        roots.select("lo", "lo")
    )


def _distinct(edges: DataFrame) -> DataFrame:
    return materialize(edges.distinct())


def _digest(edges: DataFrame) -> tuple:
    mark = F.xxhash64("hi", "lo").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mark)).first())
