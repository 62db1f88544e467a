"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns documents of
the same columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm import language, near_duplicates, packing, quality, secrets
from shopsight.llm.bpe import read_tokenizer
from shopsight.sources.snapshots import snapshot_path, write_snapshot


def identified(docs: DataFrame) -> DataFrame:
    """The documents as ``doc``, each with a ``key`` that only equal rows share; ids may be null or repeated."""
    return docs.select(F.struct("*").alias("doc"), F.struct("doc_id", F.xxhash64(*docs.columns).alias("values")).alias("key"))


def located(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents as ``doc``, each with the place of its row as ``row``, which no other has.

    That is the place in its file. Documents that aren't read from files are written first.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("row")
    try:
        return docs.select(F.struct(*docs.columns).alias("doc"), place)
    except AnalysisException:
        docs = write_snapshot(docs, snapshot_path(spark, "corpus/documents"))
        return docs.select(F.struct(*docs.columns).alias("doc"), place)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are drawn for their likeness to those labelled good."""
    rows = identified(docs)
    good = quality.trusted_documents(spark.read.parquet(f"{folder}/labels.parquet"))
    trusted = rows.join(good, F.col("key.doc_id") == good.doc_id, "left_semi").select("key")
    drawn = quality.resample(rows.select("key", "doc.text"), trusted, key="key").select("key").distinct()
    return rows.join(drawn, "key", "left_semi").select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that is recognised with some certainty, and correct their ``lang``."""
    rows = identified(docs)
    found = language.identify(rows, docs.select("text", "lang"), "key", F.col("doc.text"), declared=F.col("doc.lang"),
                              host=F.col("doc.source"))
    sure = found.where((F.col("language") != language.UNKNOWN) & (F.col("probability") >= 0.5))
    sure = sure.select("key", "language").dropDuplicates(["key"])
    return rows.join(sure, "key").select(F.col("doc").withField("lang", F.col("language")).alias("doc")).select("doc.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Ids may be null or repeated: a document is only dropped for one with a similar text.
    """
    rows = located(spark, docs)
    # Rows in the order of their ids, nulls last; no two have the same place.
    place = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row")
    groups = near_duplicates.near_duplicates(rows.select(place.alias("place"), "doc.text"), key="place")
    first = groups.where(F.col("place.row") == F.col("component_id.row")).select("place.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blot out credentials that look live; ``n_chars`` follows the text."""
    return secrets.mask_live_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and lay them out in training sequences."""
    return packing.pack(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("packing", pack_tokens),
]


def written_stages(spark: SparkSession, docs: DataFrame, folder: str) -> Iterator[tuple[str, DataFrame]]:
    """Apply all stages to ``docs``; each one's result is written, and given with its name, before the next begins."""
    for name, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, folder), snapshot_path(spark, f"corpus/{name}"))
        yield name, docs


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return what the last one made of them."""
    return list(written_stages(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder))[-1][1]


def corpus_report(spark: SparkSession, folder: str) -> DataFrame:
    """By source and language as stored, how many documents each stage dropped and how many remained.

    A stage may correct a document's language, so every document carries its stored values
    along. Packing returns pieces; a document remains there if it has any.
    """
    origin = F.struct("source", "lang").alias("stored_as")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text", origin)
    counted, names = [docs.groupBy("stored_as").agg(F.count(F.lit(1)).alias("n"))], []
    for name, left in written_stages(spark, docs, folder):
        names.append(name.replace("-", "_"))
        if "stored_as" not in left.columns:
            packed = left.select(F.col("doc_id").alias("packed"))
            left = docs.join(packed, F.col("doc_id").eqNullSafe(F.col("packed")), "left_semi")
        docs = left
        counted.append(docs.groupBy("stored_as").agg(F.count(F.lit(1)).alias("n")))
    rows = reduce(DataFrame.union, (df.select("stored_as", "n", F.lit(k).alias("k")) for k, df in enumerate(counted)))
    left = [F.sum(F.when(F.col("k") == k, F.col("n")).otherwise(0)) for k in range(len(counted))]
    groups = rows.groupBy("stored_as").agg(F.array(*left).alias("left"))
    after = lambda k: F.col("left")[k]
    stages = F.array(*(F.struct(F.lit(name).alias("stage"), after(0).alias("documents"), (after(k - 1) - after(k)).alias("dropped"),
                                after(k).alias("remaining")) for k, name in enumerate(names, 1)))
    return groups.select("stored_as.*", F.inline(stages))
