"""Choosing texts like a trusted sample by importance resampling.

Two generative models of hashed words and word pairs are fitted, one on texts
known to be good, one on all texts. The ratio of the probabilities that they
give a text is its importance weight. Gumbel noise added to the logarithm of the
weights turns "take the largest" into sampling without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.llm.texts import filled, hash_words, mix, split_words
from shopsight.sources.snapshots import snapshot_path, write_snapshot

#: Buckets to which words and word pairs are hashed.
BUCKETS = 1 << 14
#: Trusted texts that the target model is fitted on, about: more are thinned out by the hash of their keys.
TRUSTED = 20_000
#: Features that every text counts as having, so that length alone neither favours nor harms it.
TYPICAL = 200
#: A text resembles the trusted ones if each feature is on average no less likely there than by this factor, as a log.
MARGIN = 0.2
PUNCTUATION = r"([!-/:-@\[-`{-~]+)"


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words and word pairs of all texts, and each one's text.

    Punctuation makes words of its own. Any word followed by itself is one and the same
    pair, since stuttering tells more than the word that is repeated.
    """
    words = split_words(pc.replace_substring_regex(filled(texts), PUNCTUATION, r" \1 "))
    hashes = hash_words(words.vocabulary)[words.codes]
    owner = np.repeat(np.arange(len(words.ends)), np.diff(words.ends, prepend=0))
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    first, second = hashes[pairs], hashes[pairs + 1]
    both = np.concatenate([hashes, np.where(first == second, np.uint64(1), mix(first, second))])
    return (both % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, owner[pairs]])


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def fit(df: DataFrame, trusted: DataFrame, key: str, text: str) -> np.ndarray:
    """For every bucket the log of its probability in trusted texts over that in all texts."""
    trusted = trusted.select(F.col(key).alias("_key")).distinct()
    share = TRUSTED / max(TRUSTED, trusted.count())
    chosen = trusted.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) < int(share * (1 << 30)))
    flag = F.broadcast(chosen.withColumn("good", F.lit(True)))
    flagged = df.select(key, text).join(flag, F.col(key) == F.col("_key"), "left").select(
        text, F.coalesce("good", F.lit(False)).alias("good"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for part in slices(batches):
            bucket, owner = features(part.column(0))
            good = part.column(1).to_numpy(zero_copy_only=False)[owner]
            totals[0] += np.bincount(bucket, minlength=BUCKETS)
            totals[1] += np.bincount(bucket[good], minlength=BUCKETS)
        model, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(model), pa.array(bucket), pa.array(totals[model, bucket])],
                                         ["model", "bucket", "n"])

    counts = flagged.mapInArrow(run, "model long, bucket long, n long").groupBy("model", "bucket").agg(F.sum("n"))
    totals = np.full((2, BUCKETS), 0.5)
    for model, bucket, n in counts.collect():  # two rows a bucket at most
        totals[model, bucket] += n
    share = totals / totals.sum(1, keepdims=True)
    return np.log(share[1] / share[0])


def importance(df: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``log_weight`` of every text: how much likelier TYPICAL of its features are among trusted texts than here.

    trusted: rows of ``df`` known to be good, by ``key``; about TRUSTED of them are used.
    An empty or null text has weight 0: it is as likely in both.
    """
    ratio = df.sparkSession.sparkContext.broadcast(fit(df, trusted, key, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            bucket, owner = features(part.column(1))
            n = np.maximum(1, np.bincount(owner, minlength=part.num_rows))
            weight = TYPICAL * np.bincount(owner, ratio.value[bucket], part.num_rows) / n
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(weight)], schema.fieldNames())

    schema = T.StructType([df.schema[key], T.StructField("log_weight", T.DoubleType())])
    return df.select(key, text).mapInArrow(run, schema)


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, by counting in ever finer ranges; no machine sees more than the counts."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    value, parts = F.col(column), 1000
    while low < high:
        step = (high - low) / parts
        place = F.least(F.floor((value - low) / step), F.lit(parts - 1))
        counts = df.where(value.between(low, high)).groupBy(place.alias("place")).agg(
            F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).orderBy(F.desc("place")).collect()
        for _, n, low, high in counts:
            if k <= n:
                break
            k -= n
    return low


def resample(df: DataFrame, trusted: DataFrame, size: int | None = None, key: str = "doc_id", text: str = "text",
             seed: int = 1, out_root: str | None = None) -> DataFrame:
    """A sample of ``size`` texts drawn by importance weight, without replacement: ``key``, ``log_weight``, ``sample_key``.

    By default as many are drawn as there are texts that resemble the trusted ones
    (see MARGIN). The noise comes from ``key`` and
    ``seed``, so a repeated run draws the same sample; rows that repeat a key are
    drawn together. With no texts the sample is empty.
    """
    uniform = (F.xxhash64(F.lit(seed), F.col(key)).cast("double") + 2.0**63 + 1024) / (2.0**64 + 4096)
    scored = write_snapshot(importance(df, trusted, key, text).withColumn(
        "sample_key", F.col("log_weight") - F.log(-F.log(uniform))), snapshot_path(df.sparkSession, "importance", out_root))
    size = scored.where(F.col("log_weight") >= -MARGIN * TYPICAL).count() if size is None else min(size, scored.count())
    if not size:
        return scored.limit(0)
    return scored.where(F.col("sample_key") >= kth_largest(scored, "sample_key", size))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The documents that were labelled good and not toxic; a document with several labels needs all to be so."""
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return good.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for their likeness to those labelled good."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"),
                    trusted_documents(spark.read.parquet(f"{folder}/labels.parquet")))
