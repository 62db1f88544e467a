"""Packing whole documents into as few training sequences as possible.

Only the documents' lengths matter for the plan, and there are no more different
lengths than a sequence has tokens. So Spark counts the documents of each length,
a plan over those counts says which lengths share a sequence and how often, and
every document finds its place by its number among those of its length. The plan
takes the same work and memory for any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.llm import vocabulary
from shopsight.llm.bpe import in_slices, read_tokenizer
from shopsight.llm.texts import filled
from shopsight.sources.snapshots import snapshot_path, write_snapshot

LENGTH = 4096

#: One row for all documents of one length that share a kind of sequence.
#: Numbered among those of their length, ``first`` and the following documents go to
#: ``sequence`` and the following ones, ``each`` to a sequence from ``offset`` on.
PLACES = np.dtype([(n, np.int64) for n in ("length", "first", "each", "sequence", "offset")])


class Sums:
    """Which totals can be made from one, two or three of the available lengths.

    Each set of totals is one long integer whose bit ``n`` stands for ``n``, so all
    sums with a further length are one shift.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.lengths = np.flatnonzero(counts).tolist()[::-1]
        self.one = sum(1 << n for n in self.lengths)
        self.mask = (1 << len(counts)) - 1
        self.two, self.three = self.with_one_more(self.one), None

    def with_one_more(self, sums: int) -> int:
        out = 0
        for n in self.lengths:
            out |= sums << n
        return out & self.mask

    def lengths_for(self, total: int, used: dict[int, int]) -> list[int] | None:
        """Up to three lengths that add up to ``total`` and are left beside those ``used``; the largest first."""
        def left(n: int, also: tuple[int, ...] = ()) -> bool:
            return self.counts[n] > used.get(n, 0) + also.count(n)

        if self.one >> total & 1 and left(total):
            return [total]
        if self.two >> total & 1:
            for a in self.lengths:
                if 2 * a < total:
                    break
                if a < total and self.one >> total - a & 1 and left(a) and left(total - a, (a,)):
                    return [a, total - a]
        if self.three is None:
            self.three = self.with_one_more(self.two)
        if self.three >> total & 1:
            for a in self.lengths:
                if 3 * a < total:
                    break
                if a < total and self.two >> total - a & 1 and left(a):
                    for b in self.lengths:
                        c = total - a - b
                        if b > a or c <= 0:
                            continue
                        if c > b:
                            break
                        if self.one >> c & 1 and left(b, (a,)) and left(c, (a, b)):
                            return [a, b, c]
        return None


def plan(counts: np.ndarray) -> np.ndarray:
    """Places for ``counts[n]`` documents of each length ``n``, in sequences of ``len(counts) - 1`` tokens.

    Fills one kind of sequence after another: the longest documents left go in until
    one, two or three others fill the gap exactly. Where none do, the longest one
    that fits goes in. That kind is repeated until a length runs out.
    """
    counts, size = counts.copy(), len(counts) - 1
    taken, places, sequence = np.zeros_like(counts), [], 0
    sums = None
    while counts.any():
        sums = sums or Sums(counts)
        used: dict[int, int] = {}
        gap, longest = size, sums.lengths[0]
        while gap:
            exact = sums.lengths_for(gap, used) if gap <= 3 * longest else None
            if exact is None:
                fitting = next((n for n in sums.lengths if n <= gap and counts[n] > used.get(n, 0)), None)
                if fitting is None:
                    break
                exact = [fitting]
            for n in exact:
                used[n] = used.get(n, 0) + 1
                gap -= n
        times = min(int(counts[n]) // each for n, each in used.items())
        offset = 0
        for n, each in used.items():
            places.append((n, taken[n], each, sequence, offset))
            offset += n * each
            taken[n] += each * times
            counts[n] -= each * times
            if not counts[n]:
                sums = None
        sequence += times
    return np.sort(np.array(places, PLACES), order=["length", "first"])


def token_pieces(df: DataFrame, tokenizer: bytes, end_id: int, length: int, key: str, text: str) -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut it every ``length`` tokens.

    A row: ``key``, ``piece``, ``ids``, ``task``, and ``number`` among the task's pieces of the same length.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)
    end, width = end_id.to_bytes(4, "little"), 4 * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, seen = vocabulary.load(shared.value), TaskContext.get().partitionId(), [0] * (length + 1)
        for batch in batches:
            at = 0
            for texts in in_slices(filled(batch.column(1))):
                owner, piece, ids, number = [], [], [], []
                for row, document in enumerate(words.encode(texts), at):
                    document += end
                    for k, start in enumerate(range(0, len(document), width)):
                        part = document[start:start + width]
                        owner.append(row)
                        piece.append(k)
                        ids.append(part)
                        number.append(seen[len(part) // 4])
                        seen[len(part) // 4] += 1
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(ids, pa.binary()),
                     pa.array([task] * len(owner)), pa.array(number)], schema.fieldNames())

    schema = T.StructType([df.schema[key], T.StructField("piece", T.IntegerType()), T.StructField("ids", T.BinaryType()),
                           T.StructField("task", T.LongType()), T.StructField("number", T.LongType())])
    return df.select(key, text).mapInArrow(run, schema)


def pack_whole(df: DataFrame, tokenizer: bytes, end_id: int = 1, length: int = LENGTH,
               key: str = "doc_id", text: str = "text", out_root: str | None = None) -> DataFrame:
    """Pack all texts into sequences of at most ``length`` tokens, cutting only those that are longer.

    A row for each piece of a document: ``key``, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``ids`` (little-endian unsigned 32-bit) with
    their ``ids_crc32``, ``sequence_id`` and ``offset`` (the piece's place there).
    Sequences have no gaps except at their ends. A null or empty text has just its end
    token. Repeated keys stay separate documents, other columns are left out, and an
    empty table gives no rows.

    The tokens are written once under the session's shared folder (or ``out_root``), so
    a task that is rerun finds the same numbers.
    """
    spark = df.sparkSession
    pieces = token_pieces(df, tokenizer, end_id, length, key, text).withColumns({
        "length": (F.octet_length("ids") / 4).cast("long"), "ids_crc32": F.crc32("ids")})
    pieces = write_snapshot(pieces, snapshot_path(spark, "token_pieces", out_root))
    counted = pieces.groupBy("length", "task").count()
    counts = np.zeros(length + 1, np.int64)
    for n, documents in counted.groupBy("length").agg(F.sum("count")).collect():  # one row for each length
        counts[n] = documents
    shared = spark.sparkContext.broadcast(plan(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        places, number = shared.value, numbers.to_numpy()
        # Both columns in one number: no length has 2**48 documents.
        found = places[np.searchsorted(places["length"] << 48 | places["first"], lengths.to_numpy() << 48 | number, "right") - 1]
        after, within = np.divmod(number - found["first"], found["each"])
        return pd.DataFrame({"sequence_id": found["sequence"] + after, "offset": found["offset"] + within * found["length"]})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"])
    return numbered.withColumn("_place", placed("length", F.col("number") + F.col("before"))).select(
        key, "piece", (F.col("piece").cast("long") * length).alias("start"), "length", "ids", "ids_crc32", "_place.*")


def whole_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where every document lies in sequences that hold whole documents, with a checksum of its ids."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_whole(documents, read_tokenizer("word_bpe_49k.json", tokenizer_folder)).drop("ids")
