"""Near-duplicate documents by SimHash fingerprints.

Texts that share most of their word runs get fingerprints that differ in few bits.
Multi-index hashing finds them without comparing all pairs: fingerprints are cut into
segments, and two close ones differ by one bit at most in some segment. So a table
lists the distinct fingerprints by each of their segments, every fingerprint looks up
its own segments and those one bit away, and the matches' whole distance is checked.

Thousands of edited copies can share a segment. Their fingerprints meet at values next
to whole fingerprints instead, where few can be, however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.llm.components import connected_components
from shopsight.llm.texts import filled
from shopsight.sources.snapshots import snapshot_path, write_snapshot

SHINGLE = 3
SEED = 42
BITS = 64
#: Bits in which the fingerprints of near-duplicates may differ.
DISTANCE = 2
#: Fingerprints sharing a segment that are still compared one by one.
CROWD = 64
#: Shingles whose bits are counted together.
TOGETHER = 50_000


def simhash(text: str, shingle: int = SHINGLE) -> int:
    """The fingerprint of one text: a bit is 1 if it is set in over half the shingles' hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text of
    fewer words than a shingle is one shingle; a text without words gets 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in map(
        b" ".join, zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words])), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, TOGETHER):
        bits = np.unpackbits(hashes[i:i + TOGETHER].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(df: DataFrame, shingle: int = SHINGLE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the SimHash ``fingerprint`` (64 bits as a long) of every text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array((simhash(t, shingle) for t in filled(batch.column(1)).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), marks], names)

    names = [key, "fingerprint"]
    return df.select(key, text).mapInArrow(
        run, T.StructType([df.schema[key], T.StructField("fingerprint", T.LongType())]))


def flips(bits: range, radius: int) -> list[int]:
    """Masks, as signed longs, that change up to ``radius`` of the ``bits`` of a fingerprint."""
    masks = (sum(1 << bit for bit in some) for n in range(radius + 1) for some in combinations(bits, n))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def similar_fingerprints(distinct: DataFrame, distance: int = DISTANCE, crowd: int = CROWD,
                         out_root: str | None = None) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values within ``distance`` bits of each other.

    Close pairs are linked directly, or through others as close where over ``crowd``
    fingerprints share a segment.
    """
    spark = distinct.sparkSession
    parts = max(2, distance // 2 + 1)  # so that close fingerprints differ by one bit at most in some segment
    borders = [BITS * n // parts for n in range(parts + 1)]
    segments = [range(*ends) for ends in zip(borders, borders[1:])]

    def entry(n: int, mask: int) -> Column:
        """The changed fingerprint's ``n``-th segment, with ``n`` above it."""
        bits = segments[n]
        value = F.shiftrightunsigned(F.col("fingerprint").bitwiseXOR(F.lit(mask)), bits.start)
        return value.bitwiseAND(F.lit((1 << len(bits)) - 1)) + F.lit(n << 32)

    # Each row becomes many, so that the few bytes of the fingerprints would fill too few tasks.
    spread = distinct.select("fingerprint").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    table = spread.select(F.explode(F.array(*(entry(n, 0) for n in range(parts)))).alias("segment"), F.col("fingerprint").alias("b"))
    probes = spread.select(F.explode(F.array(*(
        entry(n, mask) for n, bits in enumerate(segments) for mask in flips(bits, 1)))).alias("segment"), F.col("fingerprint").alias("a"))
    sizes = table.groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
    few = table.join(sizes.where(F.col("n") <= crowd), "segment", "left_semi")
    crowded = sizes.where(F.col("n") > crowd).select("segment", F.lit(None).cast("long").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    # Spark takes the probes for as small as the fingerprints, so without the hint it may broadcast them.
    found = probes.hint("merge").join(few.unionByName(crowded), "segment").where(
        F.col("b").isNull() | ((F.col("a") < F.col("b")) & close))
    found = write_snapshot(found.select("a", "b"), snapshot_path(spark, "close_fingerprints", out_root))
    in_crowds = found.where(F.col("b").isNull()).select(F.col("a").alias("fingerprint")).distinct()
    return found.where(F.col("b").isNotNull()).unionByName(crowd_links(in_crowds, distance)).distinct()


def crowd_links(distinct: DataFrame, distance: int) -> DataFrame:
    """The same links for fingerprints of which many share a segment, without comparing all of these.

    Every value near a whole fingerprint is enumerated, and those that meet at a value
    are linked to the smallest of the nearer ones. Two fingerprints meet, one of them
    at half the distance or less, exactly when they are close.
    """
    inner = distance // 2
    masks = F.array(*(F.lit(mask).cast("long") for mask in flips(range(BITS), distance - inner)))
    near = distinct.select("fingerprint", F.explode(masks).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"), (F.bit_count("flip") <= inner).alias("near"))
    met = near.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("a"),
                                    F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    return met.select("a", F.explode("all").alias("b")).where(F.col("a") != F.col("b"))


def near_duplicates(df: DataFrame, shingle: int = SHINGLE, key: str = "doc_id", text: str = "text",
                    distance: int = DISTANCE, out_root: str | None = None) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others, by steps of ``distance`` bits or fewer.

    Returns ``key``, ``fingerprint`` (long) and ``component_id``, the smallest key of
    the group, for every row. Texts without words share fingerprint 0 and are grouped
    like any others. Repeated keys get one row each; other columns are left out.
    """
    spark = df.sparkSession
    marks = write_snapshot(fingerprints(df, shingle, key, text), snapshot_path(spark, "fingerprints", out_root))
    distinct = marks.groupBy("fingerprint").agg(F.min(key).alias("first"))
    groups = connected_components(similar_fingerprints(distinct, distance, out_root=out_root), out_root)
    group = F.coalesce("component", "fingerprint").alias("group")
    labelled = distinct.join(groups, distinct.fingerprint == groups.node, "left").select("fingerprint", "first", group)
    smallest = labelled.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = labelled.join(smallest, "group").select("fingerprint", "component_id")
    return marks.join(labels, "fingerprint").select(key, "fingerprint", "component_id")


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
