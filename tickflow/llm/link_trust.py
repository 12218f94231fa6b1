"""URL verdicts from rules and from trust that spreads over host links.

Rules name a host and a path; the longest fitting one decides.  For the rest,
hosts are judged by whom they are linked with: trust starts at hosts whose
pages the rules allow and follows links, distrust starts at blocked hosts and
follows links backwards, since a page answers for what it links to.  Both are
personalised PageRanks.  An ordinary PageRank, which starts at every page, tells
how much of either a host would get by its place alone.  A host is blocked when
the distrust that reaches it from others exceeds its trust, and clearly exceeds
its ordinary rank.  Its own blocked pages do not count: a rule for some paths of
a host says nothing about the rest.

Edges are the absolute links of the pages, and host names themselves: a host
and its parent domain are run together, so they are linked both ways.  Top-level
names such as ``com`` are no such domain and link nothing.

Null URLs and URLs without ``://`` have an empty host and path, fit no rule
and are allowed.  Repeated pages are judged one by one and count as repeated links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.tables import materialize, table_path

DAMPING = 0.85
ROUNDS = 12
# Lineage is cut after so many rounds.
CUT_EVERY = 4
# Distrust counts from so many times the ordinary rank.
CLEARLY = 1.5
# Shares that the pages of one host are dealt into when verdicts are joined.
SHARES = 64

RANKS = ("trust", "distrust", "rank")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Block or allow a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct (rule, verdict), or null."""
    found = None
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        on_host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        fits = on_host & F.startswith("path", F.lit(rule.path))
        value = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links): distinct host pairs of ``pages`` (host, html) with their number of links."""
    linked = pages.select(
        F.col("host").alias("source"),
        F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("to"),
    ).select("source", F.translate("to", _UPPER, _LOWER).alias("target"))
    hosts = pages.select("host").distinct()
    # a.b.c belongs to b.c, but b.c not to c.
    levels = hosts.select(F.split("host", "\\.").alias("parts")).select(
        "parts", F.explode(F.sequence(F.lit(1), F.size("parts"))).alias("k")
    )
    names = levels.where(F.col("k") < F.size("parts") - 1).select(
        F.array_join(F.expr("slice(parts, k, size(parts))"), ".").alias("child"),
        F.array_join(F.expr("slice(parts, k + 1, size(parts))"), ".").alias("parent"),
    ).distinct()
    family = names.select(F.col("child").alias("source"), F.col("parent").alias("target")).union(
        names.select("parent", "child")
    )
    return (
        linked.union(family)
        .where("source <> target and source <> '' and target <> ''")
        .groupBy("source", "target")
        .agg(F.count("*").cast("double").alias("links"))
    )


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust, rank, own): PageRanks over (source, target, links), each adding up to its seeds.

    ``seeds`` has host, trust, distrust and rank, each summing to 1 or 0.  All
    travel in one table: trust and rank forwards with weights by outgoing links,
    distrust backwards by incoming ones.  Rank of a host without further links returns
    to the seeds; since they all get it in proportion, scaling the sums at the end does that.
    ``own`` is the part of a host's distrust that starts at the host itself.
    """
    outgoing = edges.groupBy("source").agg(F.sum("links").alias("total"))
    incoming = edges.groupBy("target").agg(F.sum("links").alias("total"))
    forward = edges.join(outgoing, "source").select(
        F.col("source").alias("host"), F.col("target").alias("to"), (F.col("links") / F.col("total")).alias("share"), F.lit(1).alias("way")
    )
    backward = edges.join(incoming, "target").select(
        F.col("target").alias("host"), F.col("source").alias("to"), (F.col("links") / F.col("total")).alias("share"), F.lit(-1).alias("way")
    )
    steps = materialize(forward.union(backward))
    seeds = materialize(seeds)
    restart = seeds.select("host", *[(F.col(c) * (1 - DAMPING)).alias(c) for c in RANKS], (F.col("distrust") * (1 - DAMPING)).alias("own"))
    rank = seeds
    for step in range(1, ROUNDS + 1):
        moved = (
            steps.join(rank, "host")
            .groupBy(F.col("to").alias("host"))
            .agg(
                F.sum(F.when(F.col("way") == 1, F.col("share") * F.col("trust")).otherwise(0.0)).alias("trust"),
                F.sum(F.when(F.col("way") == -1, F.col("share") * F.col("distrust")).otherwise(0.0)).alias("distrust"),
                F.sum(F.when(F.col("way") == 1, F.col("share") * F.col("rank")).otherwise(0.0)).alias("rank"),
            )
        )
        rank = (
            moved.select("host", *[(F.col(c) * DAMPING).alias(c) for c in RANKS], F.lit(0.0).alias("own"))
            .union(restart)
            .groupBy("host")
            .agg(*[F.sum(c).alias(c) for c in (*RANKS, "own")])
        )
        if step % CUT_EVERY == 0:
            rank = materialize(rank)
    rank = materialize(rank)
    reached, started = (rows.agg(*[F.sum(c).alias(c) for c in RANKS]).first() for rows in (rank, seeds))
    scale = {c: (started[c] or 0.0) / (reached[c] or 1.0) for c in RANKS}
    return rank.select("host", *[(F.col(c) * scale[c]).alias(c) for c in RANKS], (F.col("own") * scale["distrust"]).alias("own"))


def verdicts(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html)."""
    parsed = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"), "html")
    judged = parsed.withColumn("found", rule_of(rules))
    seeds = judged.groupBy("host").agg(
        F.count_if(F.col("found.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("found.verdict") == "block").alias("blocked"),
        F.count("*").alias("pages"),
    ).where("host <> ''")
    seeds = materialize(seeds)
    allowed, blocked, total = seeds.agg(F.sum("allowed"), F.sum("blocked"), F.sum("pages")).first()
    shares = seeds.select(
        "host",
        (F.col("allowed") / F.lit(float(allowed or 1))).alias("trust"),
        (F.col("blocked") / F.lit(float(blocked or 1))).alias("distrust"),
        (F.col("pages") / F.lit(float(total or 1))).alias("rank"),
    )
    ranked = spread(host_links(parsed.select("host", "html")), shares)
    received = ranked.withColumn("received", F.col("distrust") - F.col("own"))
    distrusted = received.where((F.col("received") > F.col("trust")) & (F.col("received") > CLEARLY * F.col("rank")))
    # A host may hold a third of all pages: its pages are dealt over many shares, each with the host's verdict.
    distrusted = distrusted.select("host", F.lit(True).alias("distrusted"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    placed = judged.drop("html").withColumn("share", F.pmod(F.xxhash64("page_id", "path"), F.lit(SHARES)).cast("int"))
    return placed.join(distrusted, ["host", "share"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("distrusted"), F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep every page of ``pages``."""
    return verdicts(spark.read.parquet(table_path(root, "pages")))
