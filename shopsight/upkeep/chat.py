"""Chat-support tables: typed load with a per-table, per-check violation report.

Rows are never dropped: violations are counted and reported, and the four
tables are written with their declared types so later jobs read them with a
fixed schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopsight.plans.common import tables_of
from shopsight.sources.schemas import CHAT_TABLES, FOREIGN_KEYS, LENGTH_LIMITS, REQUIRED, SCHEMAS
from shopsight.sources.snapshots import snapshot_path, work_dir, write_snapshot
from shopsight.upkeep.checks import author_violations, length_violations, not_null_violations
from shopsight.upkeep.keys import missing_parents, repeated_keys

CHECKS = ("not_null", "primary_key", "foreign_key", "length", "author")


def typed(df: DataFrame, table: str) -> DataFrame:
    """``df`` cast to the declared schema of ``table``, columns in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def load_chat_tables(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Write the four chat tables typed, and count violations per table and check.

    Rows with missing values, long texts or wrong authors are noticed while a table is
    written. A table is read again for such a check only if there are any, to count
    repeated rows once.
    """
    loaded = tables_of(spark, source)
    root = out_root or work_dir(spark)
    violations: dict[tuple[str, str], list[DataFrame]] = {(name, check): [] for name in CHAT_TABLES for check in CHECKS}
    for name in CHAT_TABLES:
        rules = {"not_null": reduce(Column.__or__, [F.col(c).isNull() for c in REQUIRED[name]])}
        exact = {"not_null": lambda df, name=name: not_null_violations(df, name, REQUIRED[name]),
                 "length": lambda df, name=name: length_violations(df, name, LENGTH_LIMITS[name]),
                 "author": author_violations}
        if name in LENGTH_LIMITS:
            rules["length"] = reduce(Column.__or__, [F.length(c) > n for c, n in LENGTH_LIMITS[name].items()])
        if name == "chat_messages":
            rules["author"] = F.col("user_id").isNull() == F.col("support_member_id").isNull()
        noticed = Observation()
        df = typed(loaded.table(name), name).observe(noticed, *(F.count_if(rule).alias(check) for check, rule in rules.items()))
        written = write_snapshot(df, snapshot_path(spark, name, root), sort_by=["created_at"])
        loaded = loaded.with_table(name, written)
        for check, rows in noticed.get.items():
            if rows:
                violations[name, check].append(exact[check](written))
    for name, df in repeated_keys(loaded, CHAT_TABLES, root).items():
        violations[name, "primary_key"].append(df)
    for relation, df in missing_parents(loaded, [r for r in FOREIGN_KEYS if r[0] in CHAT_TABLES], root).items():
        violations[relation[0], "foreign_key"].append(df)
    kinds = spark.createDataFrame(list(violations), "table_name string, check string")
    found = [df.select(F.lit(name).alias("table_name"), F.lit(check).alias("check"))
             for (name, check), frames in violations.items() for df in frames]
    one = F.lit(1).cast("long")
    return reduce(DataFrame.union, [kinds.withColumn("n", one - 1), *(df.withColumn("n", one) for df in found)]).groupBy(
        "table_name", "check").agg(F.sum("n").alias("violations"))


def _chat_counts_sql() -> str:
    from shopsight.upkeep import checks

    parts = []
    for name in CHAT_TABLES:
        parts.append(f"SELECT '{name}' AS table_name, 'not_null' AS \"check\", COUNT(*)::BIGINT AS violations "
                     f"FROM ({checks.CHECK_NOT_NULL_SQL}) WHERE table_name = '{name}'")
        parts.append(f"SELECT '{name}', 'primary_key', COUNT(*)::BIGINT "
                     f"FROM ({checks.CHECK_PRIMARY_KEYS_SQL}) WHERE table_name = '{name}'")
        parts.append(f"SELECT '{name}', 'foreign_key', COUNT(*)::BIGINT "
                     f"FROM ({checks.CHECK_FOREIGN_KEYS_SQL}) WHERE child_table = '{name}'")
        parts.append(f"SELECT '{name}', 'length', COUNT(*)::BIGINT "
                     f"FROM ({checks.CHECK_LENGTHS_SQL}) WHERE table_name = '{name}'")
        author = f"(SELECT COUNT(*) FROM ({checks.CHECK_MESSAGE_AUTHORS_SQL}))" if name == "chat_messages" else "0"
        parts.append(f"SELECT '{name}', 'author', {author}::BIGINT")
    return "\nUNION ALL\n".join(parts)


LOAD_CHAT_TABLES_SQL = _chat_counts_sql()
