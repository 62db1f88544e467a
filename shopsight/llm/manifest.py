"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each row.

Whoever keeps only the root can later check any single row against it. Rows are
the leaves of one tree for each group, and the groups' roots are the leaves of a
last tree. Every node hashes up to FAN nodes below it.

The trees are built by grouping. A row's rank in its group is read as a number
in base FAN; each ``groupBy`` drops the last digit and nests the nodes that
differ only there into their parent. This runs within blocks of a fixed number
of leaves, so neither a task nor a nested row grows with a group. The blocks'
roots are the leaves of the same procedure until one node remains. A block then
hands its nested hashes back down to its rows as their proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.sources.snapshots import snapshot_path, write_snapshot

#: Nodes that are hashed together, and digits of the rank that one block takes in: 729 leaves.
FAN, DIGITS = 3, 6

PROOF = "array<struct<left:string,right:string>>"


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row's values in lowercase hex.

    Every value is hashed as its length in bytes, a colon and its text, a null as a
    hyphen, so no two different rows are hashed from the same characters.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a row's hash and its proof lead to; another root means another row."""
    return F.aggregate(proof, leaf, lambda h, step: F.sha2(F.concat(step.left, h, step.right), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all hashes of a proof, from the leaf's level upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.left, step.right)), ""), 256)


def ranked(nodes: DataFrame, name: str, root: str | None) -> DataFrame:
    """Give nodes (``group``, ``place`` with their hash, ``row``) their ``rank`` by place in the group, from 0.

    Nodes are sorted into ranges that may cut a group anywhere, and numbered within
    each range. Only the first group of a range can have begun in an earlier one,
    so what is added to the numbers has at most one row for each range.
    """
    spark = nodes.sparkSession
    ranges = nodes.repartitionByRange("group", "place").withColumn("range", F.spark_partition_id())
    ranges = write_snapshot(ranges, snapshot_path(spark, name, root))
    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begun = ranges.groupBy("group", "range").count().withColumn("before", F.sum("count").over(earlier))
    begun = begun.where("before > 0").select("group", "range", "before")
    number = F.row_number().over(Window.partitionBy("group", "range").orderBy("place")) - 1
    numbered = ranges.withColumn("number", number).join(F.broadcast(begun), ["group", "range"], "left")
    return numbered.select(
        "group", "place.hash", "row", (F.col("number") + F.coalesce("before", F.lit(0))).alias("rank"))


def nested_blocks(nodes: DataFrame, digits: int) -> DataFrame:
    """Nest ranked nodes into their blocks' trees: ``group``, ``block``, ``leaves``, ``node``.

    A node holds its ``hash`` and its ``children``. Levels above a group's last node
    hash nothing; only a group's first block can be so small.
    """
    width = FAN ** digits
    blocks = nodes.select(
        "group", F.floor(F.col("rank") / width).alias("block"), (F.col("rank") % width).alias("at"),
        F.struct("hash", "row").alias("node"))
    # The following groupings keep both columns, so they all run where this window put the rows.
    blocks = blocks.withColumn("leaves", F.count("*").over(Window.partitionBy("group", "block")))
    for level in range(digits):
        parents = blocks.withColumn("digit", F.col("at") % FAN).withColumn("at", F.floor(F.col("at") / FAN))
        parents = parents.groupBy("group", "block", "leaves", "at").agg(
            F.collect_list(F.struct("digit", "node")).alias("children"))
        in_order = F.transform(
            F.array_sort("children", lambda a, b: (a.digit - b.digit).cast("int")), lambda c: c.node)
        parents = parents.withColumn("children", in_order)
        hashes = F.col("children.hash")
        blocks = parents.select("group", "block", "leaves", "at", F.struct(
            F.when(hashes_at(level), F.sha2(F.array_join(hashes, ""), 256)).otherwise(hashes[0]).alias("hash"),
            "children").alias("node"))
    return blocks.drop("at")


def hashes_at(level: int) -> Column:
    """Whether more than one node remains in the group after so many levels."""
    return (F.col("block") > 0) | (F.col("leaves") > FAN ** level)


def rows_below(node: Column, levels: int, proof: Column) -> Column:
    """All rows of a nested node with their hashes and proofs, given the node's own proof."""
    if not levels:
        return F.array(F.struct(node.row.alias("row"), node.hash.alias("leaf"), proof.alias("proof")))
    hashes = node.children.hash

    def child(c: Column, i: Column) -> Column:
        step = F.struct(F.array_join(F.slice(hashes, F.lit(1), i), "").alias("left"),
                        F.array_join(F.slice(hashes, i + 2, F.lit(FAN)), "").alias("right"))
        return rows_below(c, levels - 1, F.when(
            hashes_at(levels - 1), F.concat(F.array(step), proof)).otherwise(proof))

    return F.flatten(F.transform(node.children, child))


def unfold(blocks: DataFrame, digits: int) -> DataFrame:
    """The rows of blocks whose own proof is ``upper``: ``row``, ``leaf`` and ``proof``, with the other columns."""
    rows = F.explode(rows_below(F.col("node"), digits, F.col("upper"))).alias("_below")
    return blocks.select("*", rows).select("*", "_below.*").drop("_below", "node", "leaves", "upper")


def with_proofs(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Blocks with what leads from each to its root; one row a block, however many rows lie in it."""
    return blocks.join(above, ["group", "block"])


def trees(nodes: DataFrame, digits: int, name: str, root: str | None) -> tuple[DataFrame, DataFrame]:
    """Build each group's tree over its ranked nodes.

    Returns the blocks, and for every ``group`` and ``block`` the group's ``top`` and the block's proof, ``upper``.
    """
    blocks = write_snapshot(nested_blocks(nodes, digits), snapshot_path(nodes.sparkSession, name, root))
    tops = blocks.select("group", "node.hash", F.struct("block").alias("row"), F.col("block").alias("rank"))
    if blocks.where("block > 0").isEmpty():
        return blocks, tops.select("group", "row.block", F.col("hash").alias("top"), F.array().cast(PROOF).alias("upper"))
    wider, above = trees(tops, digits, name, root)
    placed = unfold(with_proofs(wider, above), digits)
    return blocks, placed.select("group", "row.block", "top", F.col("proof").alias("upper"))


def manifest(df: DataFrame, columns: list[str], group: str, order: list[str], keep: list[str] | None = None,
             digits: int = DIGITS, out_root: str | None = None) -> DataFrame:
    """Hash all rows into one root and return a proof for each row.

    columns: what is hashed of a row, in this order.
    group: rows of a group share a tree; groups are ordered by the bytes of their text, null first.
    order: the order of a group's rows, nulls first. Rows that are equal there are ordered by their hashes.
    keep: columns that the result holds in ``row``, by default those of ``order``.

    A row: ``row``, ``leaf`` (its hash), ``subroot`` (of its group), ``root`` and
    ``proof``, a list of the hashes to the left and right of the row's branch at every
    level. Every input row gives one, repeated rows too. An empty table has no root.
    Ranked rows and blocks are written under the session's shared folder (or ``out_root``).
    """
    text = F.col(group).cast("string")
    leaves = df.select(
        F.coalesce(F.concat(F.lit("="), text), F.lit("")).alias("group"),
        F.struct(F.struct(*order).alias("by"), row_hash(*columns).alias("hash")).alias("place"),
        F.struct(*(keep or order)).alias("row"))
    blocks, above = trees(ranked(leaves, "manifest/rows", out_root), digits, "manifest/blocks", out_root)
    groups = above.where("block = 0").select(
        F.lit("").alias("group"), F.struct("group", F.col("top").alias("hash")).alias("place"),
        F.struct("group").alias("row"))
    last = unfold(with_proofs(*trees(ranked(groups, "manifest/groups", out_root), digits, "manifest/top", out_root)), digits)
    last = last.select("row.group", F.col("top").alias("root"), F.col("proof").alias("last"))
    above = above.join(last, "group").withColumn("upper", F.concat("upper", "last")).drop("last")
    return unfold(with_proofs(blocks, above), digits).select("row", "leaf", F.col("top").alias("subroot"), "root", "proof")
