"""Scoring texts with a language model learnt from the corpus itself.

The probability of a word depends on the word before. All pairs of neighbouring words
are counted by symbols: each of the most frequent words is one, and all others share a
fixed number of classes by their hashes. A log-frequency Bloom filter tells how much
more often than by chance two symbols meet: a pair is entered once for each step of
that ratio, so asking for one step after another finds it. Few ratios are high, as the
chances of all symbols add up to 1, so the filter's size has a bound for any corpus.

Asking for all pairs once gives the total that each symbol's followers are divided by.
So the probabilities add up to 1, whatever the filter reports by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.llm.texts import hash_words, mix, split_words, sum_by_text
from shopsight.sources.snapshots import snapshot_path, write_snapshot

#: A word is common if it makes up at least one in so many tokens; hence there are no more common words.
COMMON = 1_000_000
#: The most frequent words, which are symbols of their own, and the classes of all others.
WORDS, CLASSES = 6144, 2048
#: Each step of a pair's ratio is this many times the one before; the first is one such step below chance.
STEP = 3.0
#: The filter: blocks of so many bits, the bits set for each entry, and the bits that there are for it.
BLOCK_BITS, PROBES, ENTRY_BITS = 1 << 20, 4, 10
END = ""


def positions(pair: np.ndarray, step: int | np.ndarray) -> np.ndarray:
    """The bits of a pair's entry for a step, within its block; a row for each probe."""
    h = mix(pair.astype(np.uint64), np.broadcast_to(np.uint64(step), pair.shape))
    stride = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * stride) & np.uint64(BLOCK_BITS - 1) for i in range(PROBES)]).astype(np.int64)


def fill_block(group: pa.Table) -> pa.Table:
    """One block of the filter from its pairs and their steps."""
    pair, steps = group["pair"].to_numpy(), group["steps"].to_numpy()
    bits = np.zeros(BLOCK_BITS, bool)
    for step in range(1, steps.max() + 1):
        bits[positions(pair[steps >= step], step)] = True
    return pa.table({"block": group["block"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def steps_of(bits: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """How many steps each pair was entered for; 0 for pairs that aren't in the filter."""
    steps, asking, step = np.zeros(len(pair), np.int64), np.arange(len(pair)), 1
    while len(asking):
        at = positions(pair[asking], step)
        start = pair[asking] % (len(bits) * 8 // BLOCK_BITS) * BLOCK_BITS
        for i in range(PROBES):
            bit = start + at[i]
            hit = (bits[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
            asking, start, at = asking[hit], start[hit], at[:, hit]
        steps[asking] = step
        step += 1
    return steps


class Words(NamedTuple):
    """The common words by ascending hash: how often each occurs, and its symbol."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    classes: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's count, -1 for words that aren't common, and its symbol."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        common = self.hashes[at] == hashes
        shared = (hashes % np.uint64(self.classes)).astype(np.int64)
        return np.where(common, self.counts[at], -1), np.where(common & (self.symbols[at] >= 0), self.symbols[at], shared)


class Model(NamedTuple):
    """What workers need to score text.

    followed: how often each symbol has a token after it.
    followers: the sum of what the filter reports of these tokens.
    variety: how many symbols it reports after each, and one. The more varied they are, the more the symbols' own shares weigh.
    scale: brings the symbols' shares, which leave room for an unseen word in each class, to those of words.
    """

    words: Words
    followed: np.ndarray
    followers: np.ndarray
    variety: np.ndarray
    scale: float
    tokens: int
    distinct: int

    def share(self, count):
        return (count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))

    def gain(self, before: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """By how much (log10) a symbol gets likelier through the symbol before, given their pair's steps."""
        own = self.variety[before]
        return np.log10((self.followed[before] * ratio(steps) + own) / (self.followers[before] + own) * self.scale)


def ratio(steps: np.ndarray) -> np.ndarray:
    return np.where(steps > 0, STEP ** (steps - 2.0), 0.0)


def count_words(df: DataFrame, text: str) -> DataFrame:
    """How often every word occurs: columns word and n; each text ends with the word END."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(0))
            n = np.bincount(words.codes, minlength=len(words.vocabulary))
            seen = pa.array(n > 0)
            yield pa.RecordBatch.from_arrays([words.vocabulary.filter(seen).cast(pa.string()), pa.array(n).filter(seen)], names)
            yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([batch.num_rows])], names)

    names = ["word", "n"]
    return df.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


def with_ends(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The tokens of all texts, each closed by END.

    Returns each token's place in the vocabulary, its count (-1 if it isn't common), its
    symbol, where each text ends, and the vocabulary.
    """
    found = split_words(texts)
    vocabulary = pa.concat_arrays([found.vocabulary.cast(pa.large_string()), pa.array([END], pa.large_string())])
    tokens = np.insert(found.codes.astype(np.int64), found.ends, len(vocabulary) - 1)
    counts, symbols = words.find(hash_words(vocabulary))
    return tokens, counts[tokens], symbols[tokens], found.ends + np.arange(1, len(found.ends) + 1), vocabulary


def before(symbols: np.ndarray, words: Words) -> np.ndarray:
    """The symbol before each token; a text starts after an END."""
    return np.concatenate([words.find(hash_words(pa.array([END])))[1], symbols[:-1]])


def common_words(counts: DataFrame, total: int) -> Words:
    """Fewer than COMMON words can be so frequent; END is always one of them, and a symbol."""
    rows = counts.where((F.col("n") >= total / COMMON) & (F.col("word") != END)).orderBy(F.desc("n"), "word").collect()
    ends = counts.where(F.col("word") == END).first()
    hashes = hash_words(pa.array([END, *(r.word for r in rows)]))
    n = np.array([ends.n if ends else 0, *(r.n for r in rows)], np.int64)
    own = np.arange(len(n))
    order = np.argsort(hashes)
    return Words(hashes[order], n[order], np.where(own < WORDS, CLASSES + own, -1)[order], CLASSES)


def symbol_weights(counts: DataFrame, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """How often each symbol occurs, and its weight: half a count more for each word, and for an unseen one in a class."""
    size = CLASSES + WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, distinct = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            symbols = words.find(hash_words(batch.column(0)))[1]
            np.add.at(n, symbols, batch.column(1).to_numpy())
            distinct += np.bincount(symbols, minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(n), pa.array(distinct)], ["symbol", "n", "words"])

    sums = counts.select("word", "n").mapInArrow(run, "symbol long, n long, words long").groupBy("symbol").agg(F.sum("n"), F.sum("words"))
    n, distinct = np.zeros(size), np.zeros(size)
    for symbol, tokens, members in sums.collect():  # a row for each symbol
        n[symbol], distinct[symbol] = tokens, members
    return n, n + 0.5 * distinct + 0.5 * (np.arange(size) < CLASSES)


def count_pairs(df: DataFrame, text: str, words: Words) -> DataFrame:
    """How often every pair of neighbouring symbols occurs: columns pair (before * number of symbols + symbol) and n."""
    shared, size = df.sparkSession.sparkContext.broadcast(words), CLASSES + WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for at in range(0, batch.num_rows, 1000):
                symbols = with_ends(batch.column(0).slice(at, 1000), shared.value)[2]
                pairs.append((before(symbols, shared.value) * size + symbols).astype(np.int32))
            pair, n = np.unique(np.concatenate([*pairs, np.zeros(0, np.int32)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int64)), pa.array(n)], ["pair", "n"])

    return df.select(text).mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def fit(df: DataFrame, counts: DataFrame, text: str, out_root: str | None = None) -> tuple[Model, np.ndarray, np.ndarray]:
    """The model of ``df``, whose word counts are given, before it has asked for followers; the filter's bits; and the symbols' shares."""
    spark, size = df.sparkSession, CLASSES + WORDS
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = common_words(counts, total)
    followed, weight = symbol_weights(counts, words)
    share = weight / weight.sum()
    known = spark.createDataFrame(list(zip(range(size), followed.tolist(), share.tolist())), "symbol long, followed double, share double")
    first, second = (F.broadcast(known.select(F.col("symbol").alias(name), column)) for name, column in (("a", "followed"), ("b", "share")))
    pairs = count_pairs(df, text, words).withColumns({"a": F.floor(F.col("pair") / size), "b": F.col("pair") % size}).join(
        first, "a").join(second, "b")
    over = F.log(F.col("n") / (F.col("followed") * F.col("share"))) / float(np.log(STEP))
    entered = write_snapshot(pairs.select("pair", (F.floor(over + 1e-9) + 2).cast("int").alias("steps")).where("steps > 0"),
                             snapshot_path(spark, "symbol_pairs", out_root))
    entries = entered.agg(F.coalesce(F.sum("steps"), F.lit(0))).first()[0]
    n_blocks = entries * ENTRY_BITS // BLOCK_BITS | 1  # odd, so that all blocks get pairs of all symbols
    blocks = entered.withColumn("block", F.col("pair") % n_blocks).groupBy("block").applyInArrow(fill_block, "block long, bits binary")
    bits = np.zeros((n_blocks, BLOCK_BITS // 8), np.uint8)
    for block, data in blocks.toLocalIterator():
        bits[block] = np.frombuffer(data, np.uint8)
    scale = (total + 0.5 * (distinct + 1)) / weight.sum()
    return Model(words, followed, np.zeros(size), np.ones(size), scale, total, distinct), bits.reshape(-1), share


def with_followers(spark: SparkSession, model: Model, filter_bits, share: np.ndarray) -> Model:
    """The model with what the filter (a broadcast) reports of all symbols after each symbol."""
    size = len(share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = (steps_of(filter_bits.value, symbol * size + np.arange(size)) for symbol in batch.column(0).to_pylist())
            sums, kinds = zip(*((float(ratio(found) @ share), int((found > 0).sum())) for found in steps))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums), pa.array(kinds)], ["id", "total", "kinds"])

    rows = sorted(spark.range(size).mapInArrow(run, "id long, total double, kinds long").collect())
    return model._replace(followers=model.followed * np.array([r.total for r in rows]), variety=np.array([r.kinds + 1.0 for r in rows]))


def score(df: DataFrame, train: Column, key: str = "doc_id", text: str = "text", out_root: str | None = None) -> DataFrame:
    """Score every text under the model learnt from the rows where ``train`` holds.

    Returns ``key``, ``trained`` (whether the row was learnt from), ``n_tokens`` (words
    and one end), ``n_known`` (of which were seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by single words with half a count added to each)
    and ``score`` (log10 probability given the symbol before each word: of its symbol, and
    of the word among those that share it). A null or empty text is just its end. Repeated
    keys get a row each; other columns are left out.

    Common words are counted where the text is read. Only rare ones meet their counts in
    a join, and none is frequent enough to fill a task.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).alias("key"), F.coalesce(train, F.lit(False)).alias("trained"), F.col(text).alias("text"))
    learnt = rows.where("trained")
    counts = write_snapshot(count_words(learnt, "text"), snapshot_path(spark, "word_counts", out_root))
    model, bits, share = fit(learnt, counts, "text", out_root)
    filter_bits = spark.sparkContext.broadcast(bits)
    shared = spark.sparkContext.broadcast(with_followers(spark, model, filter_bits, share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                tokens, n, symbols, ends, vocabulary = with_ends(part.column(2), m.words)
                earlier = before(symbols, m.words)
                pairs, which = np.unique(earlier * len(m.followed) + symbols, return_inverse=True)
                gain = m.gain(pairs // len(m.followed), steps_of(filter_bits.value, pairs))[which]
                rare = np.flatnonzero(n < 0)
                starts = pa.array(np.searchsorted(rare, np.concatenate([[0], ends])).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(ends, prepend=0)),
                     pa.array(sum_by_text(n > 0, ends).astype(np.int64)),
                     pa.array(sum_by_text(np.where(n < 0, 0.0, np.log10(m.share(np.maximum(n, 0)))), ends)),
                     pa.array(sum_by_text(gain, ends)),
                     pa.ListArray.from_arrays(starts, vocabulary.take(pa.array(tokens[rare])).cast(pa.string()))],
                    schema.fieldNames())

    schema = T.StructType([*rows.schema.fields[:2], *T._parse_datatype_string(
        "n_tokens long, n_common long, common_score double, gain double, rare array<string>").fields])
    scored = write_snapshot(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()),
                            snapshot_path(spark, "text_scores", out_root))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(model.share(F.coalesce("n", F.lit(0))))).alias("rare_score"), F.count("n").alias("n_rare"))
    base = F.col("common_score") + F.coalesce("rare_score", F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("key").alias(key), "trained", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a fifth of them, chosen by their ids, is held out from training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score(documents, ~held_out).select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known",
                                              "train_tokens", "base_score", "score")
