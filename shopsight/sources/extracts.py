"""Parsing of the monthly CSV extract files into typed rows, with a quarantine.

Extract files arrive as raw lines (``source_file``, ``line_number``, ``line``):
a quoted header on line 1, ``;`` between fields, quoted strings and times
(``"yyyy-MM-dd HH:mm:ss"``), bare numbers, a trailing carriage return on each
line and an empty last line. Every line is validated with built-in column
expressions (no Python per row); each malformed line goes to the quarantine
with its file, line number, raw text and the first reason it failed.

An id that appears on several valid lines with identical fields is loaded once,
keeping its first occurrence (lowest file name, then line); an id seen with
different fields is not loaded at all and all its lines are quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.sources.snapshots import snapshot_path, write_snapshot


@dataclass(frozen=True)
class ExtractSpec:
    """Layout of one extract kind: file prefix, fields in file order and their kinds."""

    prefix: str
    fields: tuple[tuple[str, str], ...]  # (column, kind) with kind 'id', 'time', 'money', 'flag', 'text', 'text or null'

    @property
    def key(self) -> str:
        return self.fields[0][0]


ORDER_ITEMS_EXTRACT = ExtractSpec(
    "order_items_",
    (("order_item_id", "id"), ("created_at", "time"), ("order_id", "id"), ("product_id", "id"),
     ("price_usd", "money"), ("cogs_usd", "money"), ("is_primary_item", "flag")),
)

REFUNDS_EXTRACT = ExtractSpec(
    "order_item_refunds_",
    (("order_item_refund_id", "id"), ("created_at", "time"), ("order_item_id", "id"), ("order_id", "id"),
     ("refund_amount_usd", "money")),
)

SESSIONS_EXTRACT = ExtractSpec(
    "website_sessions_",
    (("website_session_id", "id"), ("created_at", "time"), ("user_id", "id"), ("is_repeat_session", "flag"),
     ("utm_source", "text or null"), ("utm_campaign", "text or null"), ("utm_content", "text or null"),
     ("device_type", "text"), ("http_referer", "text or null")),
)

PAGEVIEWS_EXTRACT = ExtractSpec(
    "website_pageviews_",
    (("website_pageview_id", "id"), ("created_at", "time"), ("website_session_id", "id"), ("pageview_url", "text")),
)

TIME_PATTERN = r'^"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})"\z'
ID_PATTERN = r"^[0-9]+\z"
MONEY_PATTERN = r"^[0-9]{1,10}\.[0-9]{1,2}\z"
FLAG_PATTERN = r"^[01]\z"
# Quotes around a text are doubled inside it; line ends never occur there.
TEXT_PATTERN = r'^"(?:[^"]++|"")*+"\z'
FIELD_PATTERN = r'(?:^|;)("(?:[^"]++|"")*+"|[^;"]*+)'


def read_extract_files(spark: SparkSession, paths: str | list[str], out_root: str | None = None) -> DataFrame:
    """Raw extract files as (source_file, line_number, line) rows, line numbers from 1.

    Lines end at line feeds only, so each keeps its carriage return, and a file that
    ends with a line feed has an empty last line. Large files are read by many tasks, a
    range of bytes each. The lines are written once with their place in the range, and
    the ranges before it say how many lines a file has up to there. An empty file has no lines.
    """
    # Spark gives names as in an address, where a plus sign stands for itself.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    read = spark.read.option("lineSep", "\n").text(paths).select(
        name.alias("source_file"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"), F.col("_metadata.file_size").alias("size"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    read = write_snapshot(read, snapshot_path(spark, "extract_file_lines", out_root))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = read.groupBy("source_file", "path", "start").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + F.lit(1).cast("long")).alias("bytes"), F.first("size").alias("size"))
    before = ranges.select("path", "start", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    numbered = read.join(before, ["path", "start"]).select(
        "source_file", (F.col("at") - F.col("first") + F.col("before") + 1).alias("line_number"), "line")
    # Without a line feed at its end, a file is one byte shorter than its lines with theirs.
    last = ranges.groupBy("source_file", "path").agg(
        F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"), F.first("size").alias("size"))
    last = last.where("bytes <= size").select("source_file", (F.col("lines") + 1).alias("line_number"), F.lit("").alias("line"))
    return numbered.unionByName(last)


class ParsedExtract(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def _parse_time(raw: Column) -> Column:
    part = [F.regexp_extract(raw, TIME_PATTERN, i).try_cast("int") for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(
        years=part[0], months=part[1], days=part[2], hours=part[3], mins=part[4],
        secs=part[5].cast("decimal(16,6)"),
    )
    return F.when(raw.rlike(TIME_PATTERN) & (part[5] < 60), ts)


def _typed(raw: Column, kind: str) -> Column:
    if kind.startswith("text"):
        inside = F.substring(raw, F.lit(2), F.length(raw) - 2)
        return F.when(raw.rlike(TEXT_PATTERN), F.replace(inside, F.lit('""'), F.lit('"')))
    if kind == "time":
        return _parse_time(raw)
    if kind == "money":
        return F.when(raw.rlike(MONEY_PATTERN), raw.try_cast("decimal(12,2)"))
    if kind == "flag":
        return F.when(raw.rlike(FLAG_PATTERN), raw.try_cast("bigint"))
    return F.when(raw.rlike(ID_PATTERN), raw.try_cast("bigint"))


def _fields(text: Column, spec: ExtractSpec) -> Column:
    """The fields of a line; a semicolon inside quotes parts none.

    A line whose quotes don't pair up matches in part only and is split at every
    semicolon, so that some field turns out invalid.
    """
    plain = F.split(text, ";", -1)
    if not any(kind.startswith("text") for _, kind in spec.fields):
        return plain
    quoted = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), F.lit(1))
    return F.when(F.array_join(quoted, ";") == text, quoted).otherwise(plain)


def line_id(spec: ExtractSpec) -> Column:
    """The id that a line (column ``line``) names; null for headers and lines without a valid one."""
    return _typed(F.get(_fields(F.regexp_replace("line", r"\r\z", ""), spec), 0), "id")


def data_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files with ``prefix`` minus headers and empty lines; ``text`` has
    one trailing carriage return removed."""
    text = F.regexp_replace("line", r"\r\z", "")
    return (lines.where(F.col("source_file").startswith(prefix))
            .withColumn("text", text)
            .where((F.col("line_number") != 1) & (F.col("text") != "")))


def check_lines(lines: DataFrame, spec: ExtractSpec) -> DataFrame:
    """The data lines of one extract kind with their typed fields (``_t_`` and the name) and the ``reason`` if one is invalid."""
    d = data_lines(lines, spec.prefix)
    parts = _fields(F.col("text"), spec)
    n = len(spec.fields)
    typed = {name: _typed(F.get(parts, i), kind) for i, (name, kind) in enumerate(spec.fields)}
    reason = F.when(F.size(parts) != n, F.lit(f"expected {n} fields"))
    for i, (name, kind) in enumerate(spec.fields):
        missing = F.col(f"_t_{name}").isNull()
        if kind == "text or null":
            missing &= F.get(parts, i) != "NULL"
        reason = reason.when(missing, F.lit(f"invalid {name}"))
    return (d.withColumns({f"_t_{name}": col for name, col in typed.items()})
            .withColumn("reason", reason).drop("text"))


def parse_extract(lines: DataFrame, spec: ExtractSpec, write_to: str | None = None) -> ParsedExtract:
    """Typed rows (one per id) and quarantined lines of one extract kind.

    With ``write_to``, a new folder, the checked lines are written there, so that using
    both results parses each line once.
    """
    checked = check_lines(lines, spec)
    if write_to:
        checked = write_snapshot(checked, write_to)
    names = [name for name, _ in spec.fields]

    valid = checked.where(F.col("reason").isNull()).select(
        "source_file", "line_number", "line", *[F.col(f"_t_{c}").alias(c) for c in names])
    values = F.struct(*[F.col(c) for c in names[1:]])
    per_id = valid.groupBy(spec.key).agg(
        F.min(values).alias("_lo"), F.max(values).alias("_hi"),
        F.min(F.struct("source_file", "line_number")).alias("_first"),
    )
    clean = per_id.where(F.col("_lo") == F.col("_hi")).select(
        spec.key, *[F.col(f"_lo.{c}").alias(c) for c in names[1:]],
        F.col("_first.source_file").alias("source_file"), F.col("_first.line_number").alias("line_number"),
    )
    clashing = per_id.where(F.col("_lo") != F.col("_hi")).select(spec.key)
    bad = checked.where(F.col("reason").isNotNull()).select("source_file", "line_number", "line", "reason")
    conflicts = (valid.join(clashing, spec.key, "left_semi")
                 .select("source_file", "line_number", "line",
                         F.lit(f"{spec.key} repeated with different values").alias("reason")))
    return ParsedExtract(clean, bad.unionByName(conflicts))
