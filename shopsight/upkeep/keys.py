"""Repeated keys and references without a parent, found by bitmaps of ids.

64 neighbouring ids share one number with a bit for each. Shop ids are handed out in
order, so tasks combine nearly all rows before the shuffle, which moves such numbers
instead of ids. They show which blocks hold a violation; only the rows of these
blocks are then looked at one by one. Clean tables need no second look.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.sources.schemas import key_of
from shopsight.sources.snapshots import snapshot_path, write_snapshot
from shopsight.sources.tables import ShopTables

#: Blocks that are sent to every task, at most (16 MB); more are met in a shuffled join.
BROADCAST_BLOCKS = 1_000_000

#: Child table and column, parent table and key.
Relation = tuple[str, str, str, str]


def block_of(key: str) -> Column:
    return F.shiftright(F.col(key).cast("long"), 6)


def bit_of(key: str) -> Column:
    place = F.col(key).cast("long").bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def small(blocks: DataFrame, count: int) -> DataFrame:
    """``blocks``, broadcast if there are few of them."""
    return F.broadcast(blocks) if count <= BROADCAST_BLOCKS else blocks


def repeated_keys(t: ShopTables, tables, out_root: str | None = None) -> dict[str, DataFrame]:
    """For each table with NULL or repeated keys: ``key_value`` and ``row_count``. Other tables are left out."""
    parts = [t.table(name).groupBy(block_of(key_of(name)).alias("block")).agg(
        F.count("*").alias("n"), F.bit_or(bit_of(key_of(name))).alias("bits")).where(
        F.col("block").isNull() | (F.col("n") > F.bit_count("bits"))).select(F.lit(name).alias("table_name"), "block")
        for name in tables]
    blocks = write_snapshot(reduce(DataFrame.union, parts), snapshot_path(t.spark, "repeated_keys", out_root))
    found = {}
    for name, count in blocks.groupBy("table_name").count().collect():  # a row for each table
        key = key_of(name)
        suspects = small(blocks.where(F.col("table_name") == name).select("block"), count)
        found[name] = (t.table(name).select(key).join(suspects, block_of(key).eqNullSafe(F.col("block")), "left_semi")
                       .groupBy(F.col(key).cast("long").alias("key_value")).agg(F.count("*").alias("row_count"))
                       .where(F.col("key_value").isNull() | (F.col("row_count") > 1)))
    return found


def missing_parents(t: ShopTables, relations: list[Relation], out_root: str | None = None) -> dict[Relation, DataFrame]:
    """For each relation with orphans: ``missing_value`` and ``orphan_rows``. A NULL reference is no orphan.

    The keys of a parent table are read once for all relations to it.
    """
    children: dict[tuple[str, str], list[int]] = {}
    for i, (_, _, parent, key) in enumerate(relations):
        children.setdefault((parent, key), []).append(i)
    slots = max(map(len, children.values()), default=0)
    ids = lambda parent, slot, table, column: t.table(table).where(F.col(column).isNotNull()).select(
        F.lit(parent).alias("parent"), F.lit(slot).alias("slot"), block_of(column).alias("block"), bit_of(column).alias("bit"))
    parts = []
    for p, ((parent, key), members) in enumerate(children.items()):
        parts.append(ids(p, 0, parent, key))
        parts += [ids(p, slot, *relations[i][:2]) for slot, i in enumerate(members, 1)]
    if not parts:
        return {}
    bits = reduce(DataFrame.union, parts).groupBy("parent", "block").agg(
        *(F.coalesce(F.bit_or(F.when(F.col("slot") == slot, F.col("bit"))), F.lit(0).cast("long")).alias(f"bits{slot}")
          for slot in range(slots + 1)))
    orphans = F.array(*(F.struct(F.lit(slot).alias("slot"), F.col(f"bits{slot}").bitwiseAND(F.bitwise_not("bits0")).alias("bits"))
                        for slot in range(1, slots + 1)))
    blocks = write_snapshot(bits.select("parent", "block", F.inline(orphans)).where("bits != 0"),
                            snapshot_path(t.spark, "missing_parents", out_root))
    found = {}
    for p, slot, count in blocks.groupBy("parent", "slot").count().collect():  # a row for each relation
        relation = relations[list(children.values())[p][slot - 1]]
        suspects = small(blocks.where((F.col("parent") == p) & (F.col("slot") == slot)).select("block", "bits"), count)
        table, column = relation[:2]
        found[relation] = (t.table(table).select(column).join(suspects, block_of(column) == F.col("block"))
                           .where(F.col("bits").bitwiseAND(bit_of(column)) != 0)
                           .groupBy(F.col(column).cast("long").alias("missing_value")).agg(F.count("*").alias("orphan_rows")))
    return found
