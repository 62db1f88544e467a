"""Credentials in texts, told from widely copied examples by who owns them.

A scan finds everything that is written like a credential. Counting in how many
repositories and by how many owners each value appears then separates values
that many people copied, such as those of tutorials, from values that belong to
one owner and look live.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.llm.texts import filled
from shopsight.sources.snapshots import snapshot_path, write_snapshot

#: What is written like a credential: kind, pattern, and the group that holds the value.
PATTERNS = [
    ("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                          re.IGNORECASE | re.ASCII), 2),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0),
    ("private_key", re.compile(r"-----BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----(?:(?!-----)[\s\S])*+"
                               r"-----END (?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----"), 0),
    ("github", re.compile(r"gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"), 0),
    ("slack", re.compile(r"(?:xox[a-z]|xapp)-[A-Za-z0-9-]{10,}"), 0),
    ("jwt", re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++"), 0),
    # The password may hold an @; the last one before the host counts.
    ("url", re.compile(r"://[^\s:/?#@\"'<>`]*+:([^\s/?#\"'<>`]+)(?=@)"), 1),
]
#: The least number of characters of a value, where the pattern doesn't say it.
LEAST = {"assign": 6, "access": 20, "hex": 24}
#: The kinds that are counted and hashed for each document; the others only add to its spans.
KINDS = ["assign", "access", "hex"]

#: A value that this many owners have is a copied example.
OWNERS = 3
MASK = "[secret]"

SPAN = "struct<kind:string, start:int, end:int, value_start:int, value:bigint, varied:boolean>"


def find_spans(text: str) -> list[dict]:
    """All credential-like spans by start, then kind; offsets count characters."""
    found = []
    for order, (kind, pattern, group) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            value = m[group]
            if len(value) >= LEAST.get(kind, 1):
                found.append((m.start(), order, {
                    "kind": kind, "start": m.start(), "end": m.end(), "value_start": m.start(group),
                    "value": xxhash.xxh3_64_intdigest(value.encode()) - 2**63, "varied": len(set(value)) >= 5}))
    return [span for _, _, span in sorted(found, key=lambda f: f[:2])]


def scan(df: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``spans`` of every text, beside the carried columns; a null text has none."""
    schema = T.StructType([*(df.schema[c] for c in carry),
                           T.StructField("spans", T.ArrayType(T._parse_datatype_string(SPAN)))])
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                     ("value_start", pa.int32()), ("value", pa.int64()), ("varied", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array(map(find_spans, filled(batch.column(0)).to_pylist()), spans_type)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], spans], schema.fieldNames())

    return df.select(text, *carry).mapInArrow(run, schema)


def ownership(found: DataFrame, owners: int = OWNERS) -> DataFrame:
    """For every value: ``repositories``, ``owners`` and ``live``, from columns value, varied, repository, owner.

    A value is live-looking if fewer than ``owners`` owners have it and its characters
    vary. Counting starts from distinct rows, so a value copied a million times costs
    no more than the number of its repositories. A null owner or repository is one of its own.
    """
    by_owner = found.distinct().groupBy("value", "varied", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("value").agg(
        F.sum("repositories").alias("repositories"), F.count("*").alias("owners"),
        (F.max("varied") & (F.count("*") < owners)).alias("live"))


def find_secrets(df: DataFrame, key: str = "doc_id", text: str = "text", repository: str | Column = "doc_id",
                 owner: str | Column = "source", owners: int = OWNERS, out_root: str | None = None) -> DataFrame:
    """``key``, ``spans`` and ``live_spans`` of every text, one row for each row of ``df``.

    repository, owner: who publishes a text, as columns of ``df``. Keys may be null or
    repeated, with the same text or another.
    """
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    named = df.select(F.col(key).alias("k"), F.col(text).alias("t"),
                      as_column(repository).cast("string").alias("repository"),
                      as_column(owner).cast("string").alias("owner"))
    spans = scan(named, "t", ("k", "repository", "owner")).withColumn("row", F.monotonically_increasing_id())
    spans = write_snapshot(spans, snapshot_path(df.sparkSession, "spans", out_root))
    found = spans.select("row", "repository", "owner", F.explode("spans").alias("span"))
    known = ownership(found.select("span.value", "span.varied", "repository", "owner"), owners)
    live = found.join(known.where("live"), F.col("span.value") == known["value"], "left_semi")
    # A text's own spans, so this group is no larger than the text.
    live = live.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("span.start", "span.end", "span.value_start"))).alias("live"))
    # Texts without spans need no partner and stay out of the join.
    empty = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,value_start:int>>")
    joined = spans.where(F.size("spans") > 0).join(live, "row", "left")
    return joined.select(F.col("k").alias(key), "spans", F.coalesce("live", empty).alias("live_spans")).union(
        spans.where(F.size("spans") == 0).select("k", "spans", empty))


def mask_live_secrets(df: DataFrame, key: str = "doc_id", text: str = "text", mask: str = MASK,
                      out_root: str | None = None, **settings) -> DataFrame:
    """``df`` with every live-looking value in ``text`` replaced by ``mask``; copied examples stay.

    Only texts that hold such values change. Columns and rows stay as they are.
    """
    # Keys may be repeated with other texts. Rows that share key and text have the same values masked.
    same = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("hash"))
    rows = df.select(F.struct("*").alias("_df"), same.alias("_key"))
    spans = find_secrets(df.withColumn("_key", same), "_key", text, out_root=out_root, **settings)
    spans = spans.where(F.size("live_spans") > 0).select("_key", "live_spans").dropDuplicates(["_key"])
    # Later values first, so that earlier offsets stay right; values that overlap are masked as one.
    apart = F.expr("""aggregate(live_spans, cast(array() as array<struct<start:int,end:int,value_start:int>>),
        (kept, s) -> if(size(kept) = 0 or s.value_start >= kept[size(kept) - 1].end, array_append(kept, s),
            array_append(slice(kept, 1, size(kept) - 1), named_struct('start', kept[size(kept) - 1].start,
                'end', greatest(kept[size(kept) - 1].end, s.end),
                'value_start', least(kept[size(kept) - 1].value_start, s.value_start)))))""")
    spans = spans.withColumn("live_spans", apart)
    changed = rows.join(spans, "_key", "left").withColumn("_text", F.col("_df")[text])
    masked = F.expr(f"""if(live_spans is null, _text, aggregate(reverse(live_spans), _text, (t, s) ->
        concat(substring(t, 1, s.value_start), '{mask}', substring(t, s.end + 1))))""")
    return changed.select(*(masked.alias(c) if c == text else F.col("_df")[c].alias(c) for c in df.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credential-like spans of every document, and how many of them look live; its source is its owner.

    The counts and ``base_sha256`` cover the spans of KINDS, ``spans`` and ``n_live`` all.
    """
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.size("live_spans").cast("long").alias("n_live"))
