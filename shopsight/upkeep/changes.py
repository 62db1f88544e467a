"""What differs between two versions of a table, found by sums of row hashes.

Every row adds its hash to the sum of its bucket on one side and takes it off on
the other. Sums don't depend on the order of rows and are combined before the
shuffle, so equal tables are confirmed by moving a few numbers for each bucket.
Only rows of buckets that don't cancel out are compared with each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.plans.common import tables_of
from shopsight.sources.snapshots import snapshot_path, write_snapshot
from shopsight.upkeep import loads

#: Neighbouring ids whose rows are summed together. New rows have new ids, so most blocks of a load are equal.
BLOCK = 10_000


def row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of all values; nulls count with their places."""
    return F.xxhash64(*columns, F.concat_ws("", *(F.isnull(c).cast("int").cast("string") for c in columns)))


def compared(old: DataFrame, new: DataFrame, bucket: Column) -> DataFrame:
    """For each ``bucket`` the rows on both sides, ``old_rows`` and ``new_rows``, and whether it ``differs``."""
    columns = old.columns
    half = 2**32 - 1  # sums of halves stay within 64 bits for two billion rows a bucket
    sides = [df.select(bucket.alias("bucket"), row_hash(columns).alias("h"), F.lit(sign).cast("long").alias("sign"))
             for df, sign in ((old, 1), (new.select(*columns), -1))]
    sums = sides[0].union(sides[1]).groupBy("bucket").agg(
        F.count_if(F.col("sign") > 0).alias("old_rows"), F.count_if(F.col("sign") < 0).alias("new_rows"),
        F.sum(F.col("h").bitwiseAND(F.lit(half)) * F.col("sign")).alias("low"),
        F.sum(F.shiftrightunsigned("h", 32) * F.col("sign")).alias("high"))
    return sums.select("bucket", "old_rows", "new_rows",
                       ((F.col("old_rows") != F.col("new_rows")) | (F.col("low") != 0) | (F.col("high") != 0)).alias("differs"))


def changed_values(old: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """Every id (the first column, unique) that was added or removed, and every value that changed.

    A row: ``table_name``, ``id``, ``change``, and for changed values ``column_name``,
    ``old_value`` and ``new_value`` as text. A null equals a null.
    """
    key, *values = old.columns
    block = F.floor(F.col(key) / BLOCK)
    differing = compared(old, new, block).where("differs").select("bucket")
    sides = [df.where(F.col(key).isNotNull()).join(differing, block == F.col("bucket"), "left_semi").select(
        F.col(key).alias("id"), F.struct(*values).alias(side)) for df, side in ((old, "old"), (new, "new"))]
    pairs = sides[0].join(sides[1], "id", "full_outer")

    def entry(change: str, column: str | None = None) -> Column:
        texts = [F.col(f"{side}.{column}").cast("string") if column else F.lit(None).cast("string") for side in ("old", "new")]
        return F.struct(F.lit(change).alias("change"), F.lit(column).cast("string").alias("column_name"),
                        texts[0].alias("old_value"), texts[1].alias("new_value"))

    changed = F.array_compact(F.array(*(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), entry("changed", c)) for c in values)))
    entries = (F.when(F.col("old").isNull(), F.array(entry("added")))
               .when(F.col("new").isNull(), F.array(entry("removed"))).otherwise(changed))
    return pairs.select(F.lit(name).alias("table_name"), "id", F.explode(entries).alias("entry")).select("table_name", "id", "entry.*")


def load_change_log(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Run the monthly load and log every order, item and refund that it added, removed or changed.

    The stored tables stay as they are; the log is written as a table.
    """
    t = tables_of(spark, source)
    done = loads.run_monthly_load(spark, source, out_root)
    logs = [changed_values(t.table(name).select(*new.columns), new, name) for name, new in (
        ("shop_orders", done.shop_orders), ("order_items", done.order_items), ("order_item_refunds", done.order_item_refunds))]
    return write_snapshot(reduce(DataFrame.unionByName, logs), snapshot_path(spark, "load_change_log", out_root))


def _log_sql(table: str, columns: list[str], new: str) -> str:
    key = columns[0]
    parts = [f"SELECT '{table}' AS table_name, n.{key} AS id, 'added' AS change, NULL::VARCHAR AS column_name, "
             f"NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value FROM {new} n WHERE n.{key} NOT IN (SELECT {key} FROM {table})",
             f"SELECT '{table}', o.{key}, 'removed', NULL, NULL, NULL FROM {table} o WHERE o.{key} NOT IN (SELECT {key} FROM {new})"]
    parts += [f"SELECT '{table}', o.{key}, 'changed', '{c}', o.{c}::VARCHAR, n.{c}::VARCHAR FROM {table} o JOIN {new} n "
              f"ON n.{key} = o.{key} WHERE o.{c} IS DISTINCT FROM n.{c}" for c in columns[1:]]
    return "\nUNION ALL\n".join(parts)


LOAD_CHANGE_LOG_SQL = "\nUNION ALL\n".join([
    _log_sql("shop_orders", loads.ORDER_COLS, f"({loads.REFRESH_ORDER_SUMMARY_SQL})"),
    _log_sql("order_items", loads.ITEM_COLS, f"({loads.MERGE_ORDER_ITEM_EXTRACTS_SQL})"),
    _log_sql("order_item_refunds", loads.REFUND_COLS, f"({loads.MERGE_REFUND_EXTRACTS_SQL})"),
])
