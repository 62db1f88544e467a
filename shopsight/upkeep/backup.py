"""Logical backup and restore of the shop tables, and a check that restore is exact.

A backup folder holds the rows (``rows/``, Parquet or the shop's semicolon CSV
layout) and the table schema as JSON (``schema/``). Restore needs nothing but
that folder: the stored schema says how to type every column. The check compares
source and restored rows as multisets, so repeated rows count, NULL equals NULL
and strings compare byte for byte.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.plans.common import tables_of
from shopsight.sources.schemas import ALL_TABLES
from shopsight.sources.snapshots import snapshot_path, work_dir
from shopsight.upkeep.changes import compared, row_hash

#: Parts of a table that are compared by their sums first.
BUCKETS = 4096
DIFF = "table_name string, source_rows bigint, restored_rows bigint, missing_rows bigint, extra_rows bigint"

# CSV layout of the shop's backup files: ';' between fields, a header, quotes where
# needed, whole-second times. NULL is written as the dump marker \N and an empty
# string as "", so both survive; outer spaces are kept and records may span lines.
NULL_MARKER = "\\N"
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def backup_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` with its schema to a new backup folder ``path`` as Parquet or CSV."""
    spark = df.sparkSession
    spark.createDataFrame([(json.dumps({"format": fmt, "schema": df.schema.jsonValue()}),)], "meta string") \
        .coalesce(1).write.mode("errorifexists").text(f"{path}/schema")
    if fmt == "csv":
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if text_cols and not df.where(reduce(lambda a, b: a | b,
                                             [F.col(c) == NULL_MARKER for c in text_cols])).isEmpty():
            raise ValueError(f"a text value equals the CSV NULL marker {NULL_MARKER}; back up as parquet")
        df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(f"{path}/rows")
    elif fmt == "parquet":
        df.write.mode("errorifexists").parquet(f"{path}/rows")
    else:
        raise ValueError(f"unknown backup format {fmt!r}")
    return path


def restore_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a backup folder back with the format and schema stored in it."""
    meta = json.loads(spark.read.text(f"{path}/schema").first()[0])
    schema = T.StructType.fromJson(meta["schema"])
    if meta["format"] == "csv":
        return (spark.read.schema(schema).options(**CSV_OPTIONS)
                .option("multiLine", "true").option("mode", "FAILFAST").csv(f"{path}/rows"))
    return spark.read.schema(schema).parquet(f"{path}/rows")


def diff_tables(source: DataFrame, restored: DataFrame, name: str) -> DataFrame:
    """One row: source_rows, restored_rows, missing_rows and extra_rows (by multiplicity).

    Sums of row hashes tell which of ``BUCKETS`` parts of the tables differ; only the rows
    of those are grouped by every column (NULLs group together, values compare exactly).
    Tables with different schemas share no rows.
    """
    spark, cols = source.sparkSession, source.columns
    if source.schema != restored.schema:
        n = [source.count(), restored.count()]
        return spark.createDataFrame([(name, *n, *n)], DIFF)
    bucket = F.pmod(row_hash(cols), F.lit(BUCKETS))
    sums = compared(source, restored, bucket).agg(
        F.coalesce(F.sum("old_rows"), F.lit(0)), F.coalesce(F.sum("new_rows"), F.lit(0)),
        F.collect_list(F.when(F.col("differs"), F.col("bucket"))))
    source_rows, restored_rows, differing = sums.first()
    if not differing:
        return spark.createDataFrame([(name, source_rows, restored_rows, 0, 0)], DIFF)
    tagged = source.withColumn("_more", F.lit(1)).unionByName(restored.withColumn("_more", F.lit(-1)))
    more = tagged.where(bucket.isin(differing)).groupBy(*cols).agg(F.sum("_more").alias("_more"))
    return more.agg(
        F.lit(name).alias("table_name"), F.lit(source_rows).cast("bigint").alias("source_rows"),
        F.lit(restored_rows).cast("bigint").alias("restored_rows"),
        F.coalesce(F.sum(F.greatest("_more", F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(-F.col("_more"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"))


def backup_restore_check(spark: SparkSession, source, out_root: str | None = None, tables=ALL_TABLES,
                         fmt: str = "parquet") -> DataFrame:
    """Back up each table, restore it from the backup alone and compare with the source."""
    t = tables_of(spark, source)
    root = out_root or work_dir(spark)
    rows = []
    for name in tables:
        src = t.table(name)
        path = backup_table(src, snapshot_path(spark, f"backup_{name}", root), fmt)
        rows.append(diff_tables(src, restore_table(spark, path), name))
    return reduce(lambda a, b: a.unionByName(b), rows)


BACKUP_RESTORE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS source_rows, COUNT(*)::BIGINT AS restored_rows, "
    f"0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows FROM {t}"
    for t in ALL_TABLES
)
