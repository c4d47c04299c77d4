"""A hash tree over a dataset, with a proof for every row and a check of altered copies.

Rows are the leaves. Each source has its own tree, and the sources' roots are the leaves of one more,
so a source can be checked alone. A tree is cut into blocks of neighbouring leaves, aligned so that
a block is a whole subtree. Tasks build blocks; the blocks' top nodes are dealt into
blocks again until one node is left, so no task holds a whole source, however large it is.

A tree never changes. An altered leaf makes a new version, which copies only the nodes on the
way from that leaf to the root and shares all others. Within a block the task copies
them from the block's own levels; above it, the version goes on along the path that the upper
blocks have sent down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verilake.llm.staging import broadcast_if_small, run_folder, written

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The siblings on the way to the root: for each level those before and those after the node, as joined digests.
PATH = "array<struct<before: string, after: string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field(value: Column) -> Column:
    """A value as hashed into a leaf: ``-`` for null, else its length in bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(**changed: Column) -> Column:
    """The digest of a row's fields, some of them replaced."""
    return F.sha2(F.concat(*[field(changed.get(name, F.col(name))) for name in FIELDS]), 256)


def levels_of(nodes: list[str], total: int, height: int) -> list[list[str]]:
    """A block's nodes and the levels above them, up to ``height`` more or the root.

    ``total`` is the number of nodes of the whole tree on the block's level: a tree with one node left is done.
    """
    levels = [nodes]
    while total > 1 and len(levels) <= height:
        nodes = [digest("".join(nodes[i:i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
        levels.append(nodes)
        total = -(-total // FANOUT)
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """For each level below the top, the other nodes of the run that holds the node above leaf ``place``."""
    path = []
    for level in levels[:-1]:
        run = place - place % FANOUT
        path.append(("".join(level[run:place]), "".join(level[place + 1:run + FANOUT])))
        place //= FANOUT
    return path


def new_root(leaf: str, path: Sequence[tuple[str, str]]) -> str:
    """The root of the version that ``leaf`` makes: its ancestors are copied, their siblings shared."""
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


def placed(rows: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each ``tree`` by ``order``, and ``total``, the tree's number of rows.

    Rows are cut into ranges and numbered within each, so a tree spreads over as many tasks as its size needs.
    """
    ranged = written(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("number", F.monotonically_increasing_id()), folder)
    # Spark numbers rows by task and by their order in it.
    part = F.shiftright("number", 33)
    counts = ranged.groupBy("tree", part.alias("part")).agg(F.min("number").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    counts = counts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("total"))
    return (ranged.withColumn("part", part).join(broadcast_if_small(counts), ["tree", "part"])
            .withColumn("place", F.col("number") + F.col("shift")).drop("part", "number", "shift"))


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** height))


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of each block, as nodes of the level above."""
    def top(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        total = rows["total"][0].as_py()
        node = levels_of(rows["node"].to_pylist(), total, height)[-1][0]
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "total": [-(-total // FANOUT ** height)], "node": [node]})

    return (_blocks(nodes.select("tree", "place", "total", "node"), height).groupBy("tree", "block")
            .applyInArrow(top, "tree string, place long, total long, node string"))


def paths(nodes: DataFrame, height: int, folder: str) -> DataFrame:
    """tree and place of each node, its ``path`` of siblings to its tree's root, and the ``root``.

    Each round joins blocks of nodes into one, so the number of rounds is the logarithm of the largest tree's size.
    """
    if (nodes.agg(F.max("total")).first()[0] or 0) <= 1:
        return nodes.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("node").alias("root"))
    above = paths(written(_tops(nodes, height), f"{folder}/tops"), height, f"{folder}/up").withColumnRenamed("place", "block")

    def extend(key: tuple, rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels = levels_of(rows["node"].to_pylist(), rows["total"][0].as_py(), height)
        rest = [(step["before"], step["after"]) for step in upper["path"][0].as_py()]
        path = [[{"before": before, "after": after} for before, after in siblings(levels, i) + rest] for i in range(rows.num_rows)]
        return pa.table({"tree": rows["tree"], "place": rows["place"], "path": pa.array(path, upper.schema.field("path").type),
                         "root": [upper["root"][0].as_py()] * rows.num_rows})

    return (_blocks(nodes, height).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
            .applyInArrow(extend, f"tree string, place long, path {PATH}, root string"))


def dataset_manifest(documents: DataFrame, received: str = "text", height: int = 3) -> DataFrame:
    """Per row: its leaf, its source's ``subroot``, the dataset's ``root`` and a digest of its proof; and a check.

    A leaf is the digest of doc_id, source, lang, n_chars and text; other columns are ignored. Leaves ascend by
    doc_id within their source, and every 16 neighbours have one parent. Sources ascend by their UTF-8 bytes.
    ``received`` names a column with the text as a copy of the dataset has it. ``folded_root`` is the root of the
    version that this text makes, and ``verified`` tells whether it is the dataset's.

    A task holds blocks of 16 to the power of ``height`` leaves; the result doesn't depend on it.

    Null ids and a null source come first. Rows that repeat an id are leaves of their own, in the order of
    their digests. An empty table has no rows.
    """
    folder = run_folder(documents.sparkSession, "merkle_manifest")
    leaves = documents.select(
        field(F.col("source")).alias("tree"), F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest().alias("node"), F.when(~F.col(received).eqNullSafe(F.col("text")), leaf_digest(text=F.col(received))).alias("given"))
    leaves = written(leaves, f"{folder}/leaves")
    nodes = written(placed(leaves, ["doc_id", "node"], f"{folder}/ranges"), f"{folder}/nodes")

    blocks = written(paths(written(_tops(nodes, height), f"{folder}/tops"), height, f"{folder}/blocks"), f"{folder}/paths")
    names = nodes.where("place = 0").select("tree", "source")
    subroots = blocks.where("place = 0").select("tree", F.col("root").alias("node")).join(names, "tree")
    sources = placed(subroots.select(F.lit("").alias("tree"), "source", "node", F.col("tree").alias("name")), ["source"], f"{folder}/sources")
    sources = written(sources, f"{folder}/subroots")
    upper = paths(sources, height, f"{folder}/dataset").join(sources.select("place", "name"), "place").select(
        F.col("name").alias("tree"), F.col("path").alias("upper"), F.col("root").alias("dataset"))
    above = blocks.join(upper, "tree").select("tree", F.col("place").alias("block"), F.concat("path", "upper").alias("path"),
                                              F.col("root").alias("subroot"), F.col("dataset").alias("root"))

    def verify(key: tuple, rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        nodes = rows["node"].to_pylist()
        levels = levels_of(nodes, rows["total"][0].as_py(), height)
        rest = [(step["before"], step["after"]) for step in upper["path"][0].as_py()]
        shared = "".join(before + after for before, after in rest)
        subroot, root = upper["subroot"][0].as_py(), upper["root"][0].as_py()
        proofs, roots = [], []
        for place, (node, given) in enumerate(zip(nodes, rows["given"].to_pylist())):
            own = siblings(levels, place)
            proofs.append(digest("".join(before + after for before, after in own) + shared))
            roots.append(new_root(given or node, own + rest))
        return pa.table({"doc_id": rows["doc_id"], "leaf": nodes, "subroot": [subroot] * len(nodes), "root": [root] * len(nodes),
                         "proof_sha256": proofs, "folded_root": roots, "verified": [folded == root for folded in roots]})

    return (_blocks(nodes.select("tree", "place", "total", "doc_id", "node", "given"), height).groupBy("tree", "block")
            .cogroup(above.groupBy("tree", "block"))
            .applyInArrow(verify, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                  "folded_root string, verified boolean"))
