"""Integrity checks of the shop and chat tables; each returns its violations as rows.

Parquet does not enforce keys or NOT NULL, so these checks run before a table
is published. Required columns are tested together per row and exploded only
where something is missing; keys and references are compared as bitmaps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.plans.common import tables_of
from shopsight.sources.schemas import ALL_TABLES, FOREIGN_KEYS, LENGTH_LIMITS, REQUIRED, key_of
from shopsight.upkeep.keys import bit_of, block_of, missing_parents, repeated_keys


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_violations(df: DataFrame, table: str, required) -> DataFrame:
    """(table_name, row_key, column_name) for each required column that is NULL."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull())
    key = df.columns[0]
    return (df.select(F.col(key).cast("bigint").alias("row_key"), missing.alias("_m"))
            .where(F.size("_m") > 0)
            .select(F.lit(table).alias("table_name"), "row_key", F.explode("_m").alias("column_name"))
            .distinct())


def check_not_null(spark: SparkSession, source) -> DataFrame:
    """Rows whose required columns are NULL, across the shop and chat tables."""
    t = tables_of(spark, source)
    return _union([not_null_violations(t.table(name), name, REQUIRED[name]) for name in ALL_TABLES])


def check_primary_keys(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """NULL or repeated primary-key values in every shop and chat table."""
    found = repeated_keys(tables_of(spark, source), ALL_TABLES, out_root)
    return _union([spark.createDataFrame([], "table_name string, key_value long, row_count long"),
                   *(df.select(F.lit(name).alias("table_name"), "*") for name, df in found.items())])


def check_foreign_keys(spark: SparkSession, source, relations=FOREIGN_KEYS, out_root: str | None = None) -> DataFrame:
    """Child rows whose reference matches no parent row; a NULL reference passes."""
    found = missing_parents(tables_of(spark, source), list(relations), out_root)
    return _union([spark.createDataFrame([], "child_table string, child_column string, missing_value long, orphan_rows long"),
                   *(df.select(F.lit(table).alias("child_table"), F.lit(column).alias("child_column"), "*")
                     for (table, column, _, _), df in found.items())])


def length_violations(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """(table_name, row_key, column_name, length) for strings over their limit (code points)."""
    key = df.columns[0]
    over = F.filter(
        F.array(*[F.when(F.length(c) > n, F.struct(F.lit(c).alias("c"), F.length(c).alias("n")))
                  for c, n in limits.items()]),
        lambda x: x.isNotNull())
    return (df.select(F.col(key).cast("bigint").alias("row_key"), over.alias("_o"))
            .where(F.size("_o") > 0)
            .select("row_key", F.explode("_o").alias("_v"))
            .groupBy(F.lit(table).alias("table_name"), "row_key", F.col("_v.c").alias("column_name"))
            .agg(F.max("_v.n").cast("bigint").alias("length")))


def check_lengths(spark: SparkSession, source, limits=LENGTH_LIMITS) -> DataFrame:
    """Names over 50 characters and chat texts over 200, the limits of the source schema."""
    t = tables_of(spark, source)
    return _union([length_violations(t.table(name), name, cols) for name, cols in limits.items()])


def author_violations(messages: DataFrame) -> DataFrame:
    """(chat_messages_id, problem) for messages without exactly one author."""
    u = F.col("user_id").isNotNull()
    s = F.col("support_member_id").isNotNull()
    problem = F.when(~u & ~s, F.lit("no_author")).when(u & s, F.lit("two_authors"))
    return (messages.select("chat_messages_id", problem.alias("problem"))
            .where(F.col("problem").isNotNull()).distinct())


def check_message_authors(spark: SparkSession, source) -> DataFrame:
    """Chat messages that do not name exactly one author, customer or agent."""
    return author_violations(tables_of(spark, source).chat_messages)


AUDITED = ("website_sessions", "website_pageviews", "shop_orders", "order_items", "order_item_refunds")


def audit(df: DataFrame, table: str) -> DataFrame:
    """One row: table_name, total_records, distinct_ids (first column), recent_date."""
    key = df.columns[0]
    blocks = df.groupBy(block_of(key).alias("block")).agg(
        F.count("*").alias("n"), F.bit_or(bit_of(key)).alias("bits"), F.max("created_at").alias("recent"))
    return blocks.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_records"),
        F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).alias("distinct_ids"),
        F.max("recent").alias("recent_date"),
    )


def load_audit(spark: SparkSession, source, tables=AUDITED) -> DataFrame:
    """Row count, distinct id count and latest created_at per shop table."""
    t = tables_of(spark, source)
    return _union([audit(t.table(name), name) for name in tables])


# --- DuckDB statements of the expected results -------------------------------------------

def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _sql_union([
    f"SELECT DISTINCT '{t}' AS table_name, {key_of(t)}::BIGINT AS row_key, '{c}' AS column_name FROM {t} WHERE {c} IS NULL"
    for t in ALL_TABLES for c in REQUIRED[t]
])

CHECK_PRIMARY_KEYS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, {key_of(t)}::BIGINT AS key_value, COUNT(*)::BIGINT AS row_count FROM {t} "
    f"GROUP BY {key_of(t)} HAVING {key_of(t)} IS NULL OR COUNT(*) > 1"
    for t in ALL_TABLES
])

CHECK_FOREIGN_KEYS_SQL = _sql_union([
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, c.{cc}::BIGINT AS missing_value, "
    f"COUNT(*)::BIGINT AS orphan_rows FROM {ct} c WHERE c.{cc} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pk} = c.{cc}) GROUP BY c.{cc}"
    for ct, cc, pt, pk in FOREIGN_KEYS
])

CHECK_LENGTHS_SQL = _sql_union([
    f"SELECT DISTINCT '{t}' AS table_name, {key_of(t)}::BIGINT AS row_key, '{c}' AS column_name, "
    f"length({c})::BIGINT AS length FROM {t} WHERE length({c}) > {n}"
    for t, cols in LENGTH_LIMITS.items() for c, n in cols.items()
])

CHECK_MESSAGE_AUTHORS_SQL = """
SELECT DISTINCT chat_messages_id,
  CASE WHEN user_id IS NULL THEN 'no_author' ELSE 'two_authors' END AS problem
FROM chat_messages
WHERE (user_id IS NULL AND support_member_id IS NULL) OR (user_id IS NOT NULL AND support_member_id IS NOT NULL)
"""

LOAD_AUDIT_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS total_records, "
    f"COUNT(DISTINCT {key_of(t)})::BIGINT AS distinct_ids, MAX(created_at) AS recent_date FROM {t}"
    for t in AUDITED
])
