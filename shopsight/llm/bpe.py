"""Byte-pair encoding and decoding of whole text columns.

Token ids travel as binary columns of little-endian unsigned 32-bit integers,
which Spark hashes, slices and writes faster than arrays of numbers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.llm import vocabulary
from shopsight.llm.texts import filled

#: Bytes that are encoded together; more hold more memory, fewer share less work.
TOGETHER = 3_000_000


def in_slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in runs of about TOGETHER bytes; a longer text makes a run of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + TOGETHER, "right")))
        yield texts.slice(start, stop - start).to_pylist()
        start = stop


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode(df: DataFrame, tokenizer: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every text: ``key`` and binary ``token_ids``, one row per input row.

    tokenizer: the content of a tokenizer file (a few MB), sent to every worker.
    A null text counts as empty and gets no ids. Other columns are left out.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.load(shared.value)
        for batch in batches:
            at = 0
            for texts in in_slices(filled(batch.column(1))):
                ids = pa.array(words.encode(texts), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), ids], names)
                at += len(texts)

    names = [key, "token_ids"]
    schema = T.StructType([df.schema[key], T.StructField("token_ids", T.BinaryType())])
    return df.select(key, text).mapInArrow(run, schema)


def decode(df: DataFrame, tokenizer: bytes, key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """The text that every row's ids spell: ``key`` and ``decoded``; null ids spell an empty text.

    Bytes that are no UTF-8, as where a character was cut in two, become U+FFFD.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.load(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [words.decode(np.frombuffer(b or b"", "<u4")).decode("utf-8", "replace")
                         for b in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names)

    names = [key, "decoded"]
    schema = T.StructType([df.schema[key], T.StructField("decoded", T.StringType())])
    return df.select(key, ids).mapInArrow(run, schema)


def round_trip(df: DataFrame, tokenizer: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode its ids again in one worker: ``key``, ``token_ids``, ``decoded``."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.load(shared.value)
        for batch in batches:
            at = 0
            for texts in in_slices(filled(batch.column(1))):
                ids = words.encode(texts)
                decoded = [words.decode(np.frombuffer(b, "<u4")).decode("utf-8", "replace") for b in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names)
                at += len(texts)

    names = [key, "token_ids", "decoded"]
    schema = T.StructType([df.schema[key], T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return df.select(key, text).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode and decode all documents, and digest both results to compare them with other encoders."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    done = round_trip(documents, read_tokenizer("byte_bpe_50k.json", tokenizer_folder))
    return done.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
