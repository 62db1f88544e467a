"""Packing documents into training sequences by concatenating and cutting.

All tokens are laid end to end and cut every ``length`` tokens, so only the
last sequence needs padding. Each task numbers its own tokens; the sums over
tasks then give every task its place in the whole, and no token is moved
between machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.llm import vocabulary
from shopsight.llm.bpe import in_slices, read_tokenizer
from shopsight.llm.texts import filled
from shopsight.sources.snapshots import snapshot_path, write_snapshot

LENGTH = 2048


def token_runs(df: DataFrame, tokenizer: bytes, end_id: int, length: int, key: str, text: str) -> DataFrame:
    """Encode every text and end it with ``end_id``, in runs of at most ``length`` tokens.

    A row: ``key``, ``start`` (tokens of the document before the run), ``ids``,
    ``doc_tokens``, ``task`` and ``place`` (tokens of the task before the run).
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, place = vocabulary.load(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in in_slices(filled(batch.column(1))):
                owner, starts, runs, totals, places = [], [], [], [], []
                for row, ids in enumerate(words.encode(texts), at):
                    ids += end
                    for start in range(0, len(ids), 4 * length):
                        owner.append(row)
                        starts.append(start // 4)
                        runs.append(ids[start:start + 4 * length])
                        totals.append(len(ids) // 4)
                        places.append(place + start // 4)
                    place += len(ids) // 4
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), pa.array(starts), pa.array(runs, pa.binary()),
                     pa.array(totals), pa.array([task] * len(owner)), pa.array(places)], schema.fieldNames())

    schema = T.StructType([df.schema[key], T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
                           *(T.StructField(n, T.LongType()) for n in ("doc_tokens", "task", "place"))])
    return df.select(key, text).mapInArrow(run, schema)


def pack(df: DataFrame, tokenizer: bytes, end_id: int = 1, length: int = LENGTH,
         key: str = "doc_id", text: str = "text", out_root: str | None = None) -> DataFrame:
    """Pack all texts into sequences of ``length`` tokens; one row per piece of a document.

    A row: ``key``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (the piece's place there). Pieces fill every sequence without a gap;
    only the last one may be short. A null or empty text has just its end token.
    Repeated keys stay separate documents. Other columns are left out.

    The tokens are written once under the session's shared folder (or ``out_root``),
    so both passes see the same rows in the same order even when a task is rerun.
    """
    spark = df.sparkSession
    runs = write_snapshot(token_runs(df, tokenizer, end_id, length, key, text),
                          snapshot_path(spark, "token_runs", out_root))
    tasks = runs.groupBy("task").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("n")).orderBy("task").collect()
    first, before = [], 0
    for task, n in tasks:  # one row per task of the write, however much it wrote
        first.append((task, before))
        before += n
    placed = runs.join(F.broadcast(spark.createDataFrame(first, "task long, before long")), "task")
    placed = placed.withColumn("place", F.col("place") + F.col("before")).withColumn(
        "n", (F.octet_length("ids") / 4).cast("long"))
    # A run is no longer than a sequence, so it crosses one border at most.
    head = F.least("n", length - F.col("place") % length)
    cut = placed.select("*", F.explode(F.array(
        F.struct(F.lit(0).cast("long").alias("skip"), head.alias("length")),
        F.struct(head.alias("skip"), (F.col("n") - head).alias("length")))).alias("cut")).where("cut.length > 0")
    place = F.col("place") + F.col("cut.skip")
    return cut.select(
        key, (F.col("start") + F.col("cut.skip")).alias("start"), "cut.length",
        F.expr("substring(ids, int(4 * cut.skip + 1), int(4 * cut.length))").alias("ids"), "doc_tokens",
        F.floor(place / length).alias("sequence_id"), (place % length).alias("offset"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences, with a checksum of its ids."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack(documents, read_tokenizer("word_bpe_49k.json", tokenizer_folder))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
