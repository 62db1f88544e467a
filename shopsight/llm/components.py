"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.sources.snapshots import snapshot_path, write_snapshot


def connected_components(links: DataFrame, out_root: str | None = None) -> DataFrame:
    """The smallest node reachable from every node: columns ``node`` and ``component``.

    links: columns ``a`` and ``b`` of one orderable type, in any direction, repeats allowed.

    Every round hangs each node's larger neighbours, then each node and its smaller
    neighbours, under the smallest of them, until only stars are left. This takes
    about the logarithm of the longest path. A node with very many links is handled
    by partial minima and joins whose large keys adaptive execution splits. Each
    round is written to the shared folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession

    def kept(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = write_snapshot(df, snapshot_path(spark, "links", out_root))
        seen = df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return df, tuple(seen)

    # a is the larger end of each link from here on
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = kept(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(low, "a")
        hung = larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        smaller = hung.join(low, "a")
        hung = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").union(
            low.select("a", F.col("low").alias("b"))).distinct()
        links, now = kept(hung)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
