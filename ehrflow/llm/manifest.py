"""A Merkle tree over a data set: one root digest for all rows, and a short proof for each.

The rows of every group (a language, say) are the leaves of a tree; the
trees' roots are the leaves of one more.  Every ``FANOUT`` neighbouring nodes
have a parent, the digest of their digests.  A task folds an aligned block of
``FANOUT ** LEVELS`` nodes, and the blocks' roots are the nodes of the next
tier, until one is left.

Trees are persistent.  A changed row makes a new version that copies the
changed leaf's ancestors only and shares every other node with the version
before it.  A block's task copies the ancestors inside the block and goes on
along the block's own path through the tiers above.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ehrflow.llm.spans import shuffle_parts
from ehrflow.sources.tables import written

FANOUT = 8
#: Levels that one task folds; it holds at most ``FANOUT ** LEVELS`` nodes.
LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Where a node's own digest belongs among its siblings' on a path.
HOLE = "*"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field_text(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows read alike; ``-`` for null."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))


def row_digest(values: list[Column]) -> Column:
    return F.sha2(F.concat(*map(field_text, values)).cast("binary"), 256)


def height(nodes: int) -> int:
    """Levels above ``nodes`` nodes until one is left."""
    levels = 0
    while FANOUT**levels < nodes:
        levels += 1
    return levels


class BlockTree:
    """The levels over the nodes of one block of a tier that has ``size`` nodes."""

    def __init__(self, nodes: list[str], size: int) -> None:
        self.levels = [nodes]
        for _ in range(min(LEVELS, height(size))):
            below = self.levels[-1]
            self.levels.append([digest("".join(below[at : at + FANOUT])) for at in range(0, len(below), FANOUT)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def path(self, at: int) -> list[str]:
        """The siblings on the way from node ``at`` to the root, a text for each level with a hole for the node itself."""
        path = []
        for level in self.levels[:-1]:
            first = at - at % FANOUT
            path.append("".join(level[first:at]) + HOLE + "".join(level[at + 1 : first + FANOUT]))
            at //= FANOUT
        return path


def copied_ancestors(leaf: str, path: list[str]) -> list[str]:
    """The nodes that a version with this leaf does not share, from the leaf's parent to the root."""
    copies = []
    for siblings in path:
        leaf = digest(siblings.replace(HOLE, leaf))
        copies.append(leaf)
    return copies


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of every ``tree`` from 0 in the given order, nulls first, as ``at``; ``size`` counts them."""
    keys = [F.col("tree"), *(F.asc_nulls_first(c) for c in order)]
    ranges = rows.repartitionByRange(shuffle_parts(rows.sparkSession), *keys).sortWithinPartitions(*keys)
    ranges = written(ranges.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("line")), "ordered-leaves")
    # A range holds one run of each of its trees; together they are no more than ranges and trees.
    runs, tree = ranges.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("line").alias("first")), Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranges.join(runs, ["tree", "range"]).withColumn("at", F.col("line") + F.col("shift")).drop("range", "line", "shift")


def by_block(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("at") / FANOUT**LEVELS)).groupBy("tree", "block")


def tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (``tree``, ``at``, ``size``, ``digest``) and the tiers above them; the last has one node for each tree."""

    def fold(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        size = block.column("size")[0].as_py()
        root = BlockTree(block.column("digest").to_pylist(), size).root
        above = -(-size // FANOUT**LEVELS)
        return pa.table({"tree": pa.array([key[0].as_py()], pa.string()), "at": pa.array([key[1].as_py()], pa.int64()), "size": pa.array([above], pa.int64()), "digest": [root]})

    found, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        nodes = written(by_block(nodes.select("tree", "at", "size", "digest")).applyInArrow(fold, "tree string, at bigint, size bigint, digest string"), "tree-tier")
        found.append(nodes)
        largest = -(-largest // FANOUT**LEVELS)
    return found


def paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The path to the overall root of every node of the lowest tier given.

    ``above`` has the path of each tree's own root.  Returns ``tree``, ``at`` and ``path``.
    """

    def descend(key: tuple, block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree = BlockTree(block.column("digest").to_pylist(), block.column("size")[0].as_py())
        rest = upper.column("path")[0].as_py()
        own = [tree.path(at) + rest for at in range(block.num_rows)]
        return pa.table({"tree": block.column("tree"), "at": block.column("at"), "path": pa.array(own, pa.list_(pa.string()))})

    above = above.select("tree", F.lit(0).cast("bigint").alias("at"), "path")
    for nodes in reversed(levels[:-1]):
        blocks = above.withColumnRenamed("at", "block").groupBy("tree", "block")
        above = written(by_block(nodes.select("tree", "at", "size", "digest")).cogroup(blocks).applyInArrow(descend, "tree string, at bigint, path array<string>"), "tree-paths")
    return above


PROOFS = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean, copied array<string>"


def dataset_manifest(docs: DataFrame, seen: dict[str, Column] | None = None, group: str = "lang", order: str = "doc_id", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Digests of a data set, and whether each row as ``seen`` later still belongs to it.

    ``seen`` gives columns by their later values; the others are unchanged.
    Leaves of a group stand in the order of their ids, null ids first and
    repeated ids in the order of their digests; groups stand in the order of
    their names, null first.  Returns one row per row of ``docs``: ``doc_id``,
    its ``leaf``, its group's ``subroot``, the ``root``, ``proof_sha256`` (the
    digest of its siblings from the leaf's level upwards), ``folded_root``
    (what the row as seen folds up to with these siblings), ``verified``
    (whether that is the root) and ``copied``: the nodes that the version with
    the row as seen has to itself, null if the row did not change.
    """
    seen = seen or {}
    leaf = row_digest([F.col(f) for f in fields])
    changed = F.lit(False)
    for name, value in seen.items():
        changed = changed | ~F.col(name).eqNullSafe(value)
    later = F.when(changed, row_digest([seen.get(f, F.col(f)) for f in fields]))
    rows = docs.select(field_text(F.col(group)).alias("tree"), F.col(group).cast("string").alias("name"), F.col(order).cast("bigint").alias("doc_id"), leaf.alias("digest"), later.alias("later"))
    leaves = placed(written(rows, "leaves"), "doc_id", "digest")
    levels = tiers(leaves)
    names = leaves.groupBy("tree").agg(F.first("name").alias("name"))
    subroots = levels[-1].select("tree", "digest").join(names, "tree").select(F.lit("").alias("tree"), F.col("tree").alias("of"), "name", "digest")
    subroots = written(placed(subroots, "name"), "subroots")
    upper = tiers(subroots)
    roots = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast("array<string>").alias("path"))
    of = paths(upper, roots).join(subroots.select("tree", "at", "of", F.col("digest").alias("subroot")), ["tree", "at"]).join(roots.select("tree", "root"), "tree")
    of = written(of.select(F.col("of").alias("tree"), "path", "subroot", "root"), "group-paths")
    # The lowest tier's blocks get their path from the tier above, and each leaf proves itself there.
    blocks = paths(levels[1:], of).withColumnRenamed("at", "block") if len(levels) > 1 else of.withColumn("block", F.lit(0).cast("bigint"))
    blocks = blocks.select("tree", "block", "path").join(of.select("tree", "subroot", "root"), "tree")

    def prove(key: tuple, block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        nodes, later = block.column("digest").to_pylist(), block.column("later").to_pylist()
        tree = BlockTree(nodes, block.column("size")[0].as_py())
        rest, subroot, root = (upper.column(c)[0].as_py() for c in ("path", "subroot", "root"))
        proofs, folded, copied = [], [], []
        for at, (node, other) in enumerate(zip(nodes, later)):
            path = tree.path(at) + rest
            proofs.append(digest("".join(path).replace(HOLE, "")))
            copies = copied_ancestors(other or node, path)
            folded.append(copies[-1] if copies else other or node)
            copied.append(copies if other else None)
        n = block.num_rows
        columns = [block.column("doc_id"), nodes, [subroot] * n, [root] * n, proofs, folded, [f == root for f in folded], pa.array(copied, pa.list_(pa.string()))]
        return pa.table(columns, names=[part.split()[0] for part in PROOFS.split(", ")])

    return by_block(leaves.select("tree", "at", "size", "digest", "doc_id", "later")).cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, PROOFS)
