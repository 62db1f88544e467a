"""Where jobs write their outputs: versioned snapshots under the shared work folder.

Parquet tables are never changed in place. A job that adds, fixes or merges
rows writes a *new* snapshot folder and reads it back, so no table is
overwritten while it is being read, and a failed run leaves the previous
snapshot intact. Snapshots also cut long lineages: a re-run task reads the
written files instead of recomputing the whole plan.

The work folder is the cluster's ``spark.checkpoint.dir`` (shared storage
visible to all executors). Only a local-mode session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs, from the session's checkpoint setting."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopsight-work-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")


def snapshot_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unused folder for one snapshot of ``name``."""
    base = (root or work_dir(spark)).rstrip("/")
    return f"{base}/snapshots/{name}/{uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the written table.

    ``sort_by`` sorts rows within each task before writing (no shuffle), so each
    Parquet row group covers a narrow range of those columns and pushed-down
    filters on them skip most row groups when the snapshot is read.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
