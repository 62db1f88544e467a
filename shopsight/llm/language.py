"""Naming the language of texts by weighing all evidence together.

The characters of a text, the language that its markup declares, its address
suffix and its host each say something about its language, and any of them may
be missing or wrong. Bayes' rule combines them. The host's share in each
language is counted over all texts and smoothed towards that of its suffix,
and this in turn towards the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.llm.texts import filled
from shopsight.sources.snapshots import snapshot_path, write_snapshot

#: Buckets to which runs of three bytes are hashed.
BUCKETS = 1 << 16
#: Labelled texts of each language that the character model is fitted on, about; a larger number is sampled.
LABELLED = 2_000
#: Characters of a text that count as independent evidence, at most.
INDEPENDENT = 60
#: How often a declared language is right.
RELIABLE = 0.9
#: Texts' worth of the next wider group that a host's or suffix's own share is mixed with.
SMOOTHING = 5.0
UNKNOWN = "unknown"
#: Numbers, addresses and keys, which say nothing of the language around them.
CODES = r"\S*[0-9@]\S*"


def trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
    """Hashed runs of three bytes of the lower-cased texts, in slices: runs, their ends by text, and the rows."""
    for at in range(0, len(texts), 500):
        part = pc.utf8_lower(pc.replace_substring_regex(filled(texts.slice(at, 500)), CODES, ""))
        part = pc.binary_join_element_wise(part, *(pa.scalar(x, pa.large_string()) for x in ("  ", "")))
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.uint32)
        key = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
        code = ((key * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)
        inside = np.ones(len(code) + 2, bool)
        for back in (1, 2):  # runs that reach into the next text
            inside[offsets[1:] - offsets[0] - back] = False
        ends = np.concatenate([[0], np.cumsum(inside)])[offsets[1:] - offsets[0]]
        yield code[inside[:len(code)]], ends, slice(at, at + len(part))


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (columns text, lang) and the log probability of every bucket in each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for code, ends, rows in trigrams(batch.column(0)):
                owner = np.repeat(langs[rows], np.diff(ends, prepend=0))
                for lang in set(langs[rows]):
                    totals[lang] = totals.get(lang, 0) + np.bincount(code[owner == lang], minlength=BUCKETS)
        for lang, counts in totals.items():
            bucket = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bucket)), pa.array(bucket), pa.array(counts[bucket])],
                                             ["lang", "bucket", "n"])

    counts = labelled.select("text", "lang").mapInArrow(run, "lang string, bucket long, n long")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # as many as the model has numbers
    langs = sorted(rows["lang"].unique())
    totals = np.full((len(langs), BUCKETS), 0.1)
    for i, lang in enumerate(langs):
        own = rows[rows["lang"] == lang]
        totals[i, own["bucket"]] += own["n"]
    return langs, np.log(totals / totals.sum(1, keepdims=True))


def text_evidence(df: DataFrame, model: np.ndarray) -> DataFrame:
    """``df`` (its last column ``text``) with ``evidence`` in place of the text.

    The log likelihood of the text in each language and, last, in an unknown one
    where every run of bytes is as likely. An empty text has 0 for all.
    """
    shared = df.sparkSession.sparkContext.broadcast(np.vstack([model, np.full(BUCKETS, -np.log(BUCKETS))]).T.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, shared.value.shape[1]))
            for code, ends, rows in trigrams(batch.column(batch.num_columns - 1)):
                n = np.diff(ends, prepend=0)
                some = n > 0
                if some.any():
                    total = np.add.reduceat(shared.value[code], (ends - n)[some], axis=0, dtype=np.float64)
                    # Neighbouring runs overlap, so they prove less than as many independent ones.
                    out[np.arange(len(out))[rows][some]] = total * (np.minimum(n, INDEPENDENT) / np.maximum(n, 1))[some, None]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out.tolist())], schema.fieldNames())

    schema = T.StructType([*df.schema.fields[:-1], T.StructField("evidence", T.ArrayType(T.DoubleType()))])
    return df.mapInArrow(run, schema)


def normalised(logs: Column) -> Column:
    """Probabilities from their logarithms up to a constant."""
    shifted = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(shifted, lambda x: x / F.aggregate(shifted, F.lit(0.0), lambda a, b: a + b))


def identify(df: DataFrame, labelled: DataFrame, key: str = "doc_id", text: Column | str = "text",
             declared: Column | str | None = None, suffix: Column | str | None = None,
             host: Column | str | None = None, out_root: str | None = None) -> DataFrame:
    """The language of every row: ``key``, ``language``, ``probability`` and ``text_language`` (by its characters alone).

    labelled: columns text and lang, to learn languages from; about LABELLED rows of each
    language are used, and all of a language that has fewer. A text unlike all of them is "unknown". Null or missing evidence of any kind
    says nothing; a row without any gets the most common language, at a low probability.
    """
    spark = df.sparkSession
    known = labelled.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").count().collect()  # one row a language
    langs, model = fit(known.sampleBy("lang", {lang: min(1.0, LABELLED / n) for lang, n in sizes}, seed=1))
    langs = [*langs, UNKNOWN]
    as_column = lambda c: F.lit(None) if c is None else F.col(c) if isinstance(c, str) else c
    rows = df.select(F.col(key).alias("key"), as_column(declared).cast("string").alias("declared"),
                     as_column(suffix).cast("string").alias("suffix"), as_column(host).cast("string").alias("host"),
                     as_column(text).cast("string").alias("text"))
    rows = write_snapshot(text_evidence(rows, model), snapshot_path(spark, "language_evidence", out_root))

    names = F.array(*map(F.lit, langs))
    prior = F.array(*[F.lit(0.0)] * (len(langs) - 1), F.lit(-5.0))
    said = F.lower(F.regexp_extract("declared", r"^\s*([A-Za-z]+)", 1))  # "fil" of "fil-PH", which isn't Finnish
    told = F.when(F.array_contains(F.array(*map(F.lit, langs[:-1])), said), F.transform(
        names, lambda n: F.when(n == said, np.log(RELIABLE)).otherwise(np.log((1 - RELIABLE) / len(langs)))))
    told = F.coalesce(told, F.transform(names, lambda n: F.lit(0.0)))
    add = lambda *columns: F.transform(names, lambda n, i: sum((F.get(c, i) for c in columns[1:]), F.get(columns[0], i)))
    rows = rows.withColumn("own", add(F.col("evidence"), told, prior)).withColumn("guess", normalised(F.col("own")))

    total = lambda: F.array(*(F.sum(F.get("guess", i)) for i in range(len(langs))))
    count = F.aggregate("n", F.lit(0.0), lambda a, b: a + b)
    hosts = rows.groupBy("suffix", "host").agg(total().alias("n"))
    suffixes = hosts.groupBy("suffix").agg(F.array(*(F.sum(F.get("n", i)) for i in range(len(langs)))).alias("n"))
    found = suffixes.agg(*(F.coalesce(F.sum(F.get("n", i)), F.lit(0.0)) for i in range(len(langs)))).first()
    wide = F.array(*(F.lit((n + 1) / (sum(found) + len(langs))) for n in found))
    smooth = lambda i, x: (x + SMOOTHING * F.get("wide", i)) / (count + SMOOTHING)
    suffixes = suffixes.withColumn("wide", wide).select(
        F.col("suffix").alias("s"), F.transform("n", lambda x, i: F.when(F.col("suffix").isNull(), F.get("wide", i)).otherwise(
            smooth(i, x))).alias("wide"))
    shares = hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("s"))).select(
        F.col("suffix").alias("s"), F.col("host").alias("h"),
        F.transform("n", lambda x, i: F.log(F.when(F.col("host").isNull(), F.get("wide", i)).otherwise(smooth(i, x)))).alias("share"))
    joined = rows.join(shares, F.col("suffix").eqNullSafe(F.col("s")) & F.col("host").eqNullSafe(F.col("h")))
    final = joined.withColumn("p", normalised(add(F.col("own"), F.col("share"))))
    best = lambda c: F.get(names, (F.array_position(c, F.array_max(c)) - 1).cast("int"))
    return final.select(F.col("key").alias(key), best(F.col("p")).alias("language"), F.array_max("p").alias("probability"),
                        best(F.col("evidence")).alias("text_language"))


def visible_text(html: Column) -> Column:
    """The text that a page shows, without markup, scripts and styles."""
    return F.regexp_replace(F.regexp_replace(
        html, r"(?is)<(script|style)\b[^>]*+>.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*+>", " ")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, learnt from the labelled documents."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return identify(pages, documents.select("text", "lang"), "page_id", visible_text(F.col("html")),
                    declared=F.regexp_extract("html", r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1),
                    suffix=F.regexp_extract(host, r"\.([^.]+)$", 1), host=host)
