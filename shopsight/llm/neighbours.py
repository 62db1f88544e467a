"""Nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and Hadamard transforms) turns each unit
vector, which is then hashed to the signed axis nearest to it. Similar vectors
tend to share an axis in some of the tables. A query looks under its several
nearest axes in every table, and what it finds there is ranked by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.sources.snapshots import snapshot_path, write_snapshot

#: Vectors that are compared with each other in one task.
BLOCK = 4096
#: Pairs whose exact cosines are computed together.
TOGETHER = 100_000


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """The pseudo-rotation of one table: three rounds of random signs and a Hadamard transform.

    Vectors are filled up with zeros to a power of two.
    """
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    for sign in signs:
        x, half = x * sign, 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
            half *= 2
    return x


def nearest_axes(x: np.ndarray, tables: int, probes: int | None) -> np.ndarray:
    """For each vector and table its nearest signed axes, nearest first; all of them without ``probes``."""
    out = []
    for table in range(tables):
        turned = rotate(x, table)
        both = np.concatenate([turned, -turned], 1)
        out.append(np.argsort(-both, axis=1, kind="stable")[:, :probes])
    return np.stack(out, 1)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def rank_group(group: pa.Table, k: int) -> pa.Table:
    """The k best candidates of each query in one group; of equal scores the smaller ids."""
    is_query = group["is_query"].to_numpy()
    ids, x = group["id"].to_numpy(), as_matrix(group["vector"].combine_chunks())
    norm = np.sqrt((x * x).sum(1))
    queries, others = np.flatnonzero(is_query), np.flatnonzero(~is_query)
    found: list[list[np.ndarray]] = [[], [], []]
    for at in range(0, len(queries) if len(others) else 0, 512):
        q = queries[at:at + 512]
        near = (x[q] / norm[q, None]) @ (x[others] / norm[others, None]).T
        near[ids[q][:, None] == ids[others]] = -np.inf
        last = np.partition(near, -min(k, len(others)), axis=1)[:, -min(k, len(others))]
        # Matrix products round differently by place, so that equal vectors may seem to differ.
        row, col = np.nonzero((near >= last[:, None] - 1e-9) & (near > -np.inf))
        a, b = q[row], others[col]
        score = np.concatenate([np.zeros(0), *((x[a[i:i + TOGETHER]] * x[b[i:i + TOGETHER]]).sum(1)
                                               for i in range(0, len(a), TOGETHER))]) / (norm[a] * norm[b])
        order = np.lexsort((ids[b], -score, row))
        place = np.arange(len(order)) - np.searchsorted(row, row[order])  # rows come in order
        best = order[place < k]
        for to, values in zip(found, (ids[a[best]], ids[b[best]], score[best])):
            to.append(values)
    return pa.table({name: np.concatenate(v) if v else np.array([], t) for name, v, t in zip(
        ("query_id", "vec_id", "score"), found, (np.int64, np.int64, np.float64))})


def search(rows: DataFrame, k: int, tables: int, probes: int | None, out_root: str | None = None) -> DataFrame:
    """The ``k`` best candidates met by every query: ``query_id`` and ``best`` (vec_id and score, nearest first).

    rows: columns id, vector, width and is_query. Without ``probes`` a query looks under
    all axes, so that it meets every vector of its length even in a single table.

    Each bucket is cut into blocks by its size, so that a very common vector fills
    many small tasks rather than a large one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy()
            for width in np.unique(widths):
                part = batch.take(pa.array(np.flatnonzero(widths == width)))
                axes = nearest_axes(unit(as_matrix(part["vector"])), tables, probes)
                own = pa.array(axes[:, :, 0].tolist(), pa.list_(pa.int32()))
                asked = [a if q else [] for a, q in zip(axes.tolist(), part["is_query"].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, own, pa.array(asked, pa.list_(pa.list_(pa.int32())))], [*part.schema.names, "own", "asked"])

    spark, kind = rows.sparkSession, rows.schema["vector"].dataType.simpleString()
    hashed = write_snapshot(rows.select("id", "vector", "is_query", "width").mapInArrow(
        run, f"id long, vector {kind}, is_query boolean, width int, own array<int>, asked array<array<int>>"),
        snapshot_path(spark, "hashed_vectors", out_root))
    place = ["width", "table", "axis"]
    stored = hashed.select("id", "vector", "width", F.posexplode("own").alias("table", "axis"))
    asking = hashed.where("is_query").select("id", "vector", "width", F.posexplode("asked").alias("table", "axes")).select(
        "id", "vector", "width", "table", F.explode("axes").alias("axis"))
    # One row for each axis of each table: a few hundred for each vector length.
    blocks = lambda df, name: df.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(blocks(stored, "blocks").join(blocks(asking, "query_blocks"), place))
    mine = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["id", "vector", *place]
    stored = stored.join(sizes, place).select(*columns, mine("blocks").alias("block"), every("query_blocks").alias("query_block"),
                                              F.lit(False).alias("is_query"))
    asking = asking.join(sizes, place).select(*columns, every("blocks").alias("block"), mine("query_blocks").alias("query_block"),
                                              F.lit(True).alias("is_query"))
    pairs = stored.union(asking).groupBy(*place, "block", "query_block").applyInArrow(
        lambda group: rank_group(group, k), "query_id long, vec_id long, score double")
    pairs = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    # Collects k rows for each block that a query looked into.
    best = pairs.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "vec_id", "score"))), 1, k).alias("best"))
    return write_snapshot(best, snapshot_path(spark, "nearest_vectors", out_root))


def nearest(df: DataFrame, is_query: Column, k: int = 5, tables: int = 4, probes: int = 24, key: str = "vec_id",
            vector: str = "embedding", out_root: str | None = None) -> DataFrame:
    """The ``k`` nearest rows found for every query row: ``query_id``, ``rank``, ``key``, ``score`` (cosine).

    Every row but the query's own is a candidate; equal scores go to the smaller key.
    A query that meets fewer than ``k`` candidates searches again under all axes, so it
    has fewer rows only if there are no more candidates. Vectors that are null or
    zero, or hold nulls or non-finite numbers, take no part; vectors of different
    lengths never meet. Keys are whole numbers and not null.

    tables, probes: more of either find more and cost more. The defaults find over
    nine in ten true neighbours even of vectors without any clusters; where
    neighbours are close (cosine over 0.8), 4 probes do.
    """
    usable = F.expr(f"""`{key}` is not null and size(`{vector}`) > 0 and exists(`{vector}`, x -> x != 0) and
        forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"),
                     F.coalesce(is_query, F.lit(False)).alias("is_query"), F.size(vector).alias("width"),
                     usable.alias("usable")).where("usable").drop("usable")
    found = search(rows, k, tables, probes, out_root)
    served = found.where(F.size("best") >= k)
    short = rows.where("is_query").select("id").distinct().join(served, F.col("id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        again = rows.drop("is_query").join(short.withColumn("is_query", F.lit(True)), "id", "left").fillna(False, ["is_query"])
        found = served.union(search(again, k, 1, None, out_root))
    ranked = found.select("query_id", F.posexplode("best").alias("at", "b"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.vec_id").alias(key), "b.score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
