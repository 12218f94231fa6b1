"""Near-duplicate documents by an exact Jaccard join on word 5-grams.

Two documents link when their sets of distinct 5-word shingles overlap by at
least 80 % of their union.  The join partitions vertically: the global
shingle order is cut into fragments, each fragment is examined on its own, and
what the fragments find is summed per document or per pair.

1. Every text becomes a set of 64-bit shingle hashes; equal sets become one
   node.  Each task packs its nodes' hashes by fragment.
2. A fragment finds the shingles that several nodes hold, and how many.
3. Summed over fragments, a node whose shared shingles fall short of 80 % of
   its set has no partner and leaves.  The others order their shingles by
   frequency, rarest first: partners must share one of the first 20 %.
   Nodes joined by such a shingle form a candidate group.
4. Within a group, overlaps with the most typical member are counted per
   fragment and summed per pair.  Only members that do not link to it are
   compared with the rest, in blocks.  A block pair returns the links that
   hold its nodes together, not all pairs, so a large group of near copies
   never expands into all its pairs.

No shingle, group or candidate is capped or skipped.  Sets are compared by
64-bit hashes; two different shingles of one pair share a hash with a
probability below 1e-11.

Null texts, empty texts and texts without words have no shingles and link
with nothing.  Rows that repeat a doc_id are kept, one result row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.arrow import map_rows
from tickflow.llm.components import connected_components
from tickflow.llm.shingles import shingle_hashes
from tickflow.sources.tables import materialize, table_path

# Shingle hashes that a task gathers before it packs them by fragment.
PACK_HASHES = 2_000_000
# Vertical fragments of the overlap counts, and nodes per block.
SLICES = 8
BLOCK = 256

_PACK = "fragment int, nodes binary, sizes binary, counts binary, hashes binary"
_SHARED = "part int, doc_id bigint, node bigint, size int, nodes binary, sizes binary, counts binary, hashes binary, held binary"
_NODE = "node bigint, size int, typical double, lead int, hashes array<bigint>"


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own without any.  A null doc_id links others but never names a
    component that has another id.
    """
    return _components(docs).select("doc_id", "n_shingles", "component_id")


def _components(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with ``node``, the name of the document's shingle set, and ``component``, the smallest node reached."""
    spark = docs.sparkSession
    fragments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _packer(fragments), _PACK
    )
    found = materialize(packs.groupBy("fragment").applyInArrow(_share(fragments), _SHARED))
    documents = found.where("part < 0").select("doc_id", "node", "size")
    nodes = materialize(found.where("part >= 0").groupBy("part").applyInArrow(_survivors, _NODE))

    labels = connected_components(links(nodes))
    labelled = documents.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = labelled.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("first"))
    return labelled.join(first, "component", "left").select(
        "doc_id",
        "node",
        "component",
        F.col("size").cast("bigint").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect exactly the nodes which similar pairs connect."""
    heads = nodes.select("node", F.explode(F.slice("hashes", F.lit(1), F.col("lead"))).alias("hash"))
    stars = heads.groupBy("hash").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(heads.join(stars, "hash").select("a", F.col("node").alias("b")))
    members = materialize(
        nodes.join(groups, "node").select(F.col("component").alias("group"), "node", "size", "typical", "hashes")
    )

    # The shingle order, cut by hash range: slice k holds the hashes of one range.
    sliced = members.select(
        "group", "node", "size", F.posexplode(_slices("hashes")).alias("slice", "part")
    ).where(F.size("part") > 0)
    pivots = members.groupBy("group").agg(F.max_by("node", F.struct("typical", "node")).alias("node"))
    pivot_slices = sliced.join(pivots, ["group", "node"]).select(
        "group", "slice", F.col("node").alias("pivot"), F.col("size").alias("pivot_size"), F.col("part").alias("pivot_part")
    )
    overlap = (
        sliced.join(pivot_slices, ["group", "slice"])
        .groupBy("group", "node", "pivot", "size", "pivot_size")
        .agg(F.sum(F.size(F.array_intersect("part", "pivot_part"))).alias("both"))
    )
    to_pivot = materialize(
        overlap.where("5 * both >= 4 * (size + pivot_size - both)").select("group", "node", "pivot")
    )
    return to_pivot.select(F.col("pivot").alias("a"), F.col("node").alias("b")).union(_block_links(members, to_pivot))


def _slices(column: str):
    """An array of SLICES arrays: the hashes of each range of the 64-bit space."""
    width = (1 << 64) // SLICES

    def part(low: int):
        return F.filter(column, lambda h: (h >= F.lit(low)) & (h <= F.lit(low + width - 1)))

    return F.array(*[part(-(1 << 63) + k * width) for k in range(SLICES)])


def _block_links(members: DataFrame, to_pivot: DataFrame) -> DataFrame:
    """Links found by comparing the members that missed their pivot with their whole group.

    Members are dealt into blocks of about BLOCK nodes, the missed and the
    linked apart.  Every pair of blocks with a missed one is one cell.
    """
    marked = members.join(to_pivot.select("node", F.lit(True).alias("linked")), "node", "left").withColumn(
        "linked", F.coalesce("linked", F.lit(False))
    )
    sizes = (
        marked.groupBy("group")
        .agg(F.count_if("linked").alias("n_linked"), F.count_if(~F.col("linked")).alias("n_missed"))
        .where("n_missed > 0")
        .select(
            "group",
            F.ceil(F.col("n_linked") / BLOCK).cast("int").alias("linked_blocks"),
            F.ceil(F.col("n_missed") / BLOCK).cast("int").alias("missed_blocks"),
        )
    )
    block = F.when(
        F.col("linked"), F.col("missed_blocks") + F.pmod(F.xxhash64("node"), F.greatest("linked_blocks", F.lit(1)))
    ).otherwise(F.pmod(F.xxhash64("node"), F.greatest("missed_blocks", F.lit(1))))
    placed = marked.join(sizes, "group").withColumn("block", block.cast("int"))
    # Cell (i, j) compares missed block i with block j >= i.
    as_row = placed.where(~F.col("linked")).select(
        "group",
        F.col("block").alias("i"),
        F.explode(F.sequence("block", F.col("missed_blocks") + F.col("linked_blocks") - 1)).alias("j"),
        F.lit(True).alias("row"), "node", "size", "hashes",
    )
    as_column = placed.select(
        "group",
        F.explode(F.sequence(F.lit(0), F.least("block", F.col("missed_blocks") - 1))).alias("i"),
        F.col("block").alias("j"),
        F.lit(False).alias("row"), "node", "size", "hashes",
    )
    return as_row.union(as_column).groupBy("group", "i", "j").applyInArrow(_cell, "a bigint, b bigint")


def _cell(table: pa.Table) -> pa.Table:
    """Links between a cell's row and column nodes, thinned to a spanning forest."""
    row = table["row"].to_numpy()
    node, size = table["node"].to_numpy(), table["size"].to_numpy()
    hashes = table["hashes"].combine_chunks()
    lengths = np.diff(hashes.offsets.to_numpy())
    flat, owner = hashes.flatten().to_numpy(), np.repeat(np.arange(len(node)), lengths)
    rows, columns = np.flatnonzero(row), np.flatnonzero(~row)
    place = np.empty(len(node), np.int64)
    place[rows], place[columns] = np.arange(len(rows)), np.arange(len(columns))

    both = np.zeros((len(rows), len(columns)), np.float32)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    token = np.cumsum(np.concatenate([[0], flat[1:] != flat[:-1]])) if len(flat) else flat
    width = 4096
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, [low, low + width])
        t, o = token[a:b] - low, owner[a:b]
        left, right = np.zeros((len(rows), width), np.float32), np.zeros((len(columns), width), np.float32)
        in_row = row[o]
        left[place[o[in_row]], t[in_row]] = 1
        right[place[o[~in_row]], t[~in_row]] = 1
        both += left @ right.T
    union = size[rows][:, None] + size[columns][None, :] - both
    i, j = np.nonzero(5 * both >= 4 * union)
    return pa.table(_forest(node[rows[i]], node[columns[j]]))


def _forest(a: np.ndarray, b: np.ndarray) -> dict[str, pa.Array]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (p := root(x)) != (q := root(y)):
            parent[p] = q
            kept.append((x, y))
    return {
        "a": pa.array([x for x, _ in kept], pa.int64()),
        "b": pa.array([y for _, y in kept], pa.int64()),
    }


def _packer(fragments: int):
    """Map documents to rows of hashes, one per fragment, and rows that list the documents."""

    def pack(docs: list, sets: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        node = np.fromiter(sets, np.int64, len(sets))
        size = np.fromiter(map(len, sets.values()), np.uint32, len(sets))
        flat = np.concatenate([*sets.values(), np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(node)), size)
        fragment = _fragment(flat, fragments)
        order = np.argsort(fragment.astype(np.uint16) if fragments <= 1 << 16 else fragment, kind="stable")
        edges = np.searchsorted(fragment[order], np.arange(fragments + 1))
        rows = []
        for k in np.flatnonzero(np.diff(edges)):
            part = order[edges[k] : edges[k + 1]]
            held, counts = _runs(owner[part])
            rows.append((int(k), node[held], size[held], counts, flat[part]))
        # The documents travel by node; a count of 0 marks a null id.
        ids = np.array([0 if d[0] is None else d[0] for d in docs], np.int64)
        named = np.array([d[0] is not None for d in docs], np.uint32)
        nodes = np.array([d[1] for d in docs], np.int64)
        lengths = np.array([d[2] for d in docs], np.uint32)
        # Documents of one node may be many: deal them by id, not by node.
        to = np.abs(ids) % fragments
        for k in np.unique(to):
            part = np.flatnonzero(to == k)
            rows.append((-1 - int(k), nodes[part], lengths[part], named[part], ids[part]))
        for row in rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[0]], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in row[1:]]],
                ["fragment", "nodes", "sizes", "counts", "hashes"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, sets, held = [], {}, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = shingle_hashes(text.as_py())
                node = int(_set_hash(hashes))
                docs.append((doc_id, node, len(hashes)))
                if len(hashes) and node not in sets:
                    sets[node] = hashes
                    held += len(hashes)
                if held >= PACK_HASHES:
                    yield from pack(docs, sets)
                    docs, sets, held = [], {}, 0
        if docs:
            yield from pack(docs, sets)

    return run


def _fragment(hashes: np.ndarray, fragments: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)


def _set_hash(hashes: np.ndarray) -> np.int64:
    """A 64-bit name of a set, from its sorted members."""
    if not len(hashes):
        return np.int64(0)
    import xxhash

    return np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).astype(np.int64)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value and length of each run of equal neighbours."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[starts], np.diff(np.append(starts, len(values))).astype(np.uint32)


def _column(table: pa.Table, name: str, kind) -> np.ndarray:
    parts = [np.frombuffer(x, kind) for x in table[name].to_pylist()]
    return np.concatenate([*parts, np.empty(0, kind)])


def _share(fragments: int):
    """Keep the hashes that at least two nodes hold, dealt by node for the sum per node."""

    def run(table: pa.Table) -> pa.Table:
        node, size = _column(table, "nodes", np.int64), _column(table, "sizes", np.uint32)
        counts = _column(table, "counts", np.uint32)
        if table["fragment"][0].as_py() < 0:
            ids = pa.array(_column(table, "hashes", np.int64), mask=counts == 0)
            return _shared_table(len(node), part=np.full(len(node), -1), doc_id=ids, node=node, size=size)
        hashes, owner = _column(table, "hashes", np.uint64), np.repeat(np.arange(len(node)), counts)
        hashes, owner, _ = _repeated(hashes, owner)
        # A node that several tasks held arrives several times.
        order = np.lexsort((node[owner], hashes))
        hashes, owner = hashes[order], owner[order]
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (node[owner[1:]] == node[owner[:-1]])
        hashes, owner, held = _repeated(hashes[~same], owner[~same])
        part = node[owner] % fragments
        order = np.lexsort((node[owner], part))
        hashes, owner, held, part = hashes[order], owner[order], held[order], part[order]
        names, starts = np.unique(part, return_index=True)
        packed = []
        for a, b in zip(starts, [*starts[1:], len(part)]):
            _, n = _runs(node[owner[a:b]])
            firsts = owner[a:b][np.cumsum(n) - n]
            packed.append([x.tobytes() for x in (node[firsts], size[firsts], n, hashes[a:b], held[a:b])])
        columns = dict(zip(("nodes", "sizes", "counts", "hashes", "held"), map(list, zip(*packed)) if packed else [[]] * 5))
        return _shared_table(len(names), part=names, **columns)

    return run


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of hashes that occur more than once, sorted by hash, with their number."""
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    if not len(hashes):
        return hashes, owner, np.empty(0, np.uint32)
    _, n = _runs(hashes)
    held = np.repeat(n, n)
    return hashes[held > 1], owner[held > 1], held[held > 1]


def _shared_table(n: int, **columns) -> pa.Table:
    kinds = {"part": pa.int32(), "doc_id": pa.int64(), "node": pa.int64(), "size": pa.int32()}
    names = ["part", "doc_id", "node", "size", "nodes", "sizes", "counts", "hashes", "held"]
    return pa.table(
        {
            name: pa.array(columns[name], kinds.get(name, pa.binary())) if name in columns else pa.nulls(n, kinds.get(name, pa.binary()))
            for name in names
        }
    )


def _survivors(table: pa.Table) -> pa.Table:
    """Nodes whose shared shingles reach 80 % of their set, rarest shingle first.

    ``lead`` counts the shared shingles among the first 20 % of the order;
    shingles that no other node holds come before them.
    """
    node, size = _column(table, "nodes", np.int64), _column(table, "sizes", np.uint32)
    counts = _column(table, "counts", np.uint32)
    hashes, held = _column(table, "hashes", np.uint64), _column(table, "held", np.uint32)
    names, first, which = np.unique(node, return_index=True, return_inverse=True)
    size = size[first].astype(np.int64)
    shared = np.bincount(which, counts, len(names)).astype(np.int64)
    needed = (4 * size + 4) // 5
    stays = shared >= needed
    owner = np.repeat(which, counts)
    kept = stays[owner]
    owner, hashes, held = owner[kept], hashes[kept], held[kept]
    order = np.lexsort((hashes, held, owner))
    owner, hashes, held = owner[order], hashes[order], held[order]
    typical = np.bincount(owner, np.minimum(held, 1 << 20), len(names)) / np.maximum(size, 1)
    offsets = np.concatenate([[0], np.cumsum(shared[stays])]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64)))
    return pa.table(
        {
            "node": pa.array(names[stays]),
            "size": pa.array(size[stays].astype(np.int32)),
            "typical": pa.array(typical[stays]),
            "lead": pa.array((shared - needed + 1)[stays].astype(np.int32)),
            "hashes": lists,
        }
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each component, the document with the smallest doc_id stays.

    Where a doc_id is repeated, each of its texts is judged on its own, and equal
    ones count once.  Rows without a doc_id stay, and so do texts without words.
    """
    found = materialize(_components(docs).where("doc_id is not null"))
    first = found.where("n_shingles > 0").groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    repeated = materialize(found.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    gone = found.where("component_id <> doc_id").select("doc_id").join(repeated, "doc_id", "left_anti")
    once = docs.join(gone, "doc_id", "left_anti").join(repeated, "doc_id", "left_anti")

    # Rows of a repeated doc_id need their text's own shingle set to be told apart.
    kept = first.select("first.*")
    rows = _with_node(docs.join(repeated, "doc_id", "left_semi"))
    blank = F.col("node") == int(_set_hash(np.empty(0, np.uint64)))
    own = F.struct(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
    worded = rows.where(~blank).join(kept, ["doc_id", "node"], "left_semi").dropDuplicates(["doc_id", "node"])
    others = rows.where(blank).withColumn("text", F.col("row.text")).dropDuplicates(["doc_id", "text"])
    apart = worded.select(own.alias("row")).union(others.select(own.alias("row"))).select("row.*")
    return once.select(*[F.col(f"`{c}`") for c in docs.columns]).union(apart)


def _with_node(docs: DataFrame) -> DataFrame:
    """(doc_id, node, row): every row of ``docs`` with the name of its shingle set."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), row)

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            nodes = [int(_set_hash(shingle_hashes(text.as_py()))) for text in batch.column(1)]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.int64()), batch.column(2)], ["doc_id", "node", "row"])

        return work

    kinds = rows.schema
    return map_rows(rows, make, f"doc_id {kinds['doc_id'].dataType.simpleString()}, node bigint, row {kinds['row'].dataType.simpleString()}")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document of ``documents``."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
