"""Phrases whose words stand together more often than chance, for each language.

Words, pairs and triples are counted in turn, and each count leaves out what the one
before has ruled out: a phrase is no more frequent than its parts. What is frequent is
kept as a bitmap over hashes, of the same size for any corpus. It may let a rare phrase
through, whose own count then drops it, but never holds back a frequent one.

A task counts in tiles. The most frequent words, and in the next turn the most
frequent pairs, are numbered by rank; a well-filled tile of two ranges of ranks is
counted in a dense table, and all other combinations are sorted and counted. So
frequent phrases leave a task as one row each, however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.texts import filled, hash_words, mix, split_words
from shopsight.sources.snapshots import snapshot_path, write_snapshot

#: Words or pairs that get a rank, and ranks along one side of a tile.
RANKED, SIDE = 4096, 1024
#: A tile is counted densely from one occurrence for so many cells on.
CELLS = 16
#: Bits of the map of frequent phrases: 16 MB, sent to every worker.
MAP_BITS = 27
#: Text that a task looks at together, in bytes; a longer text is looked at by itself.
TOGETHER = 8_000_000

#: Characters that end a piece of text, which no phrase reaches across.
ENDS = r"[.,;:!?\x0A-\x0D]+"


class Frequent(NamedTuple):
    """What the last count found frequent.

    ranked: hashes of the most frequent entries, the most frequent first.
    bits: a bit for each value of a hash's last MAP_BITS bits, set if an entry has it.
    """

    ranked: np.ndarray
    bits: np.ndarray


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of (language, text) with about TOGETHER bytes of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + TOGETHER, "right")))
        yield batch.slice(start, stop - start)
        start = stop


class Tokens(NamedTuple):
    """The words of some texts, text after text.

    codes: each word's place in the lists of distinct words that follow; a word is distinct for each language.
    joined: whether the next word follows in the same piece of text.
    """

    codes: np.ndarray
    joined: np.ndarray
    lang: pa.Array
    word: pa.Array
    ids: np.ndarray


def words_of(part: pa.RecordBatch) -> Tokens:
    """The words of a batch of (language, text)."""
    langs = pc.fill_null(part.column(0).cast(pa.string()), "und").dictionary_encode()
    # No word holds a full stop, so it can stand for the ends of pieces.
    words = split_words(pc.replace_substring_regex(filled(part.column(1)), ENDS, " . "))
    inside = words.codes != pc.index(words.vocabulary, ".").as_py()
    joined = np.append(inside[1:], False)
    joined[words.ends[words.ends > 0] - 1] = False
    size = np.int64(len(words.vocabulary) + 1)
    owner = np.repeat(langs.indices.to_numpy(), np.diff(words.ends, prepend=0))
    distinct, codes = np.unique((owner * size + words.codes)[inside], return_inverse=True)
    lang, word = distinct // size, distinct % size
    ids = mix(hash_words(langs.dictionary)[lang], hash_words(words.vocabulary)[word])
    return Tokens(codes, joined[inside], langs.dictionary.take(pa.array(lang)), words.vocabulary.take(pa.array(word)), ids)


def count_words(documents: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``id`` and ``n``, all its occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                t = words_of(part)
                yield pa.RecordBatch.from_arrays(
                    [t.lang, t.word.cast(pa.string()), pa.array(t.ids.view(np.int64)), pa.array(np.bincount(t.codes, minlength=len(t.ids)))],
                    ["lang", "word", "id", "n"])

    found = documents.mapInArrow(run, "lang string, word string, id long, n long")
    return found.groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def turned(x: np.ndarray) -> np.ndarray:
    """All bits moved up by one place, the highest to the lowest. A phrase's id is its head's, turned, xor the last word's."""
    return x << np.uint64(1) | x >> np.uint64(63)


def turned_column(x: Column, times: int) -> Column:
    """``turned``, so many times, of a column."""
    return F.shiftleft(x, times).bitwiseOR(F.shiftrightunsigned(x, 64 - times))


def may_be_frequent(ids: np.ndarray, frequent: Frequent) -> np.ndarray:
    at = ids & np.uint64(2**MAP_BITS - 1)
    return (frequent.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def ranks(ids: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """The place of each id in ``ranked``, or -1."""
    if not len(ranked):
        return np.full(len(ids), -1)
    order = np.argsort(ranked)
    at = np.minimum(np.searchsorted(ranked[order], ids), len(ranked) - 1)
    return np.where(ranked[order][at] == ids, order[at], -1)


def count_pairs(first: np.ndarray, last: np.ndarray, heads: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Count equal pairs of ids, tile by tile of the ranked ``heads`` and ``words``: firsts, lasts and numbers."""
    a, b = ranks(first, heads), ranks(last, words)
    across = RANKED // SIDE
    tile = np.where((a >= 0) & (b >= 0), a // SIDE * across + b // SIDE, across * across)
    dense = np.bincount(tile, minlength=across * across + 1) * CELLS >= SIDE * SIDE
    dense[-1] = False
    for t in np.flatnonzero(dense):
        row, column = t // across * SIDE, t % across * SIDE
        here = tile == t
        cells = np.bincount((a[here] - row) * SIDE + b[here] - column)
        full = np.flatnonzero(cells)
        yield heads[row + full // SIDE], words[column + full % SIDE], cells[full]
    rest = ~dense[tile]
    first, last = first[rest], last[rest]
    _, one, n = np.unique(turned(first) ^ last, return_index=True, return_counts=True)
    yield first[one], last[one], n


def count_phrases(documents: DataFrame, shorter: list[Broadcast]) -> DataFrame:
    """Count the phrases with one word more than ``shorter`` has counts: ``first`` (all but the last word), ``last``, ``n``.

    Leaves out phrases with a part that ``shorter`` rules out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [s.value for s in shorter]
        for batch in batches:
            for part in slices(batch):
                t = words_of(part)
                head = word = t.ids[t.codes]
                live = may_be_frequent(t.ids, known[0])[t.codes]
                both = live[:-1] & live[1:] & t.joined[:-1]
                for k, frequent in enumerate(known[1:], 1):
                    head = turned(head[:-1]) ^ word[k:]
                    live = both & may_be_frequent(head, frequent)
                    both = live[:-1] & live[1:]
                at = np.flatnonzero(both)
                for first, last, n in count_pairs(head[at], word[at + len(known)], known[-1].ranked, known[0].ranked):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first.view(np.int64)), pa.array(last.view(np.int64)), pa.array(n)], ["first", "last", "n"])

    found = documents.mapInArrow(run, "first long, last long, n long")
    return found.groupBy("first", "last").agg(F.sum("n").alias("n"))


def share(frequent: DataFrame) -> Broadcast:
    """Send workers what is frequent, from ``id`` and ``n``: the first RANKED ids and a map of all."""
    spark = frequent.sparkSession
    ranked = [r.id for r in frequent.orderBy(F.desc("n"), "id").select("id").limit(RANKED).collect()]
    place = F.col("id").bitwiseAND(F.lit(2**MAP_BITS - 1)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros(2**MAP_BITS // 8, np.uint8)
    for part, some in parts:  # 4 KB each
        bits[(part - 1) * len(some):part * len(some)] = np.frombuffer(some, np.uint8)
    return spark.sparkContext.broadcast(Frequent(np.array(ranked, np.int64).view(np.uint64), bits))


def with_scores(phrases: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """Cut phrases of ``size`` words in two at every place, and keep the cut with the lowest score: ``l``, ``r``, ``score``."""
    cuts = F.explode(F.array(*(F.struct(
        F.lit(k).alias("k"), F.col("heads")[k - 1].alias("left"),
        F.col("id").bitwiseXOR(turned_column(F.col("heads")[k - 1], size - k)).alias("right")) for k in range(1, size))))
    whole = phrases.select("id", "n", cuts.alias("cut")).select("id", "n", "cut.*")
    whole = whole.join(counts.select(F.col("id").alias("left"), F.col("n").alias("l")), "left").join(
        counts.select(F.col("id").alias("right"), F.col("n").alias("r")), "right")
    # Counts below 10**15 keep all products within 38 digits.
    score = F.expr("(1000000 * (cast(n as decimal(15)) * cast(n as decimal(15)))) div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    lowest = whole.groupBy("id").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("low"))
    return phrases.join(lowest, "id").select(phrases["*"], "low.score", "low.l", "low.r")


def mine_phrases(df: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000,
                 lang: str = "lang", text: str = "text", out_root: str | None = None) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language that hold together best.

    A phrase occurs at least ``least`` times. With ``a`` its count, ``l`` and ``r`` those of
    its parts when cut in two, its score is a million times a * a / (l * r), rounded down,
    at the cut where that is lowest. Phrases are left out if a longer one that holds them is
    at least ``covered`` percent as frequent.

    A row: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language), ``score``. Equal scores are ordered by count, then by the phrase's bytes. A
    null language counts as ``und``, a null text as empty, repeated rows count each time.
    Words are told apart by 64-bit hashes. Counts are written under the session's shared
    folder (or ``out_root``).
    """
    spark = df.sparkSession
    documents = df.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    words = write_snapshot(count_words(documents), snapshot_path(spark, "phrases/words", out_root))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.where(F.col("n") >= least)
    counts, shorter = words.select("id", "n"), [share(words)]
    heads = words.select("id", "lang", F.col("word").alias("phrase"), F.array("id").alias("heads"))
    found = []
    for size in range(2, longest + 1):
        phrases = count_phrases(documents, shorter).where(F.col("n") >= least).withColumn(
            "id", turned_column(F.col("first"), 1).bitwiseXOR(F.col("last")))
        phrases = phrases.join(heads.withColumnRenamed("id", "first"), "first").join(
            words.select(F.col("id").alias("last"), "word"), "last")
        phrases = phrases.select("id", "n", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "heads", "first")
        phrases = write_snapshot(phrases, snapshot_path(spark, f"phrases/{size}", out_root))
        counts = counts.unionByName(phrases.select("id", "n"))
        found.append(phrases)
        if size < longest:
            shorter.append(share(phrases))
            heads = phrases.select("id", "lang", "phrase", F.concat("heads", F.array("id")).alias("heads"))
    scored = []
    for size, phrases in enumerate(found, 2):
        own = with_scores(phrases, counts, size)
        if size < longest:
            longer = found[size - 1]
            rest = F.col("id").bitwiseXOR(turned_column(F.col("heads")[0], size))
            covers = longer.select(F.explode(F.array("first", rest)).alias("id"), F.col("n").alias("longer"))
            covers = covers.groupBy("id").agg(F.max("longer").alias("longer"))
            own = own.join(covers, "id", "left").where(
                F.coalesce(F.col("longer") * 100 < F.col("n") * covered, F.lit(True)))
        scored.append(own.select("lang", "phrase", F.col("n").alias("a"), "l", "r", "score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    phrases = scored[0]
    for more in scored[1:]:
        phrases = phrases.unionByName(more)
    phrases = phrases.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return phrases.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that hold together best, over all documents."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
