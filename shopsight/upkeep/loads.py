"""Table loads and mutations: extract import and merge, order-summary refresh,
column backfill, source normalisation and the monthly load.

Every job writes its result as a new snapshot (``shopsight.sources.snapshots``)
and returns the written table, never overwriting the table it reads. Merges
are keyed joins on the table id; the extract side is small next to the
history, so adaptive execution broadcasts it when its measured size allows.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.plans.common import tables_of
from shopsight.sources.extracts import (
    ORDER_ITEMS_EXTRACT, PAGEVIEWS_EXTRACT, REFUNDS_EXTRACT, SESSIONS_EXTRACT, ExtractSpec, ParsedExtract, parse_extract,
    read_extract_files,
)
from shopsight.sources.schemas import ORDER_ITEM_REFUNDS, ORDER_ITEMS, SHOP_ORDERS, WEBSITE_SESSIONS
from shopsight.sources.snapshots import snapshot_path, write_snapshot
from shopsight.sources.tables import ShopTables
from shopsight.upkeep.checks import audit

ITEM_COLS = ORDER_ITEMS.fieldNames()
REFUND_COLS = ORDER_ITEM_REFUNDS.fieldNames()
ORDER_COLS = SHOP_ORDERS.fieldNames()


def _parse_once(lines: DataFrame, spec: ExtractSpec, name: str, out_root: str | None) -> ParsedExtract:
    return parse_extract(lines, spec, snapshot_path(lines.sparkSession, f"{name}_lines", out_root))


def _imported(lines: DataFrame, spec: ExtractSpec, name: str, out_root: str | None) -> DataFrame:
    parsed = _parse_once(lines, spec, name, out_root)
    write_snapshot(parsed.quarantine, snapshot_path(lines.sparkSession, f"{name}_quarantine", out_root))
    return parsed.rows


def import_order_item_extracts(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Typed order-item rows from the extract files; malformed lines are quarantined."""
    return _imported(tables_of(spark, source).extract_lines, ORDER_ITEMS_EXTRACT, "order_items_extract", out_root)


def import_refund_extracts(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Typed refund rows from the extract files; malformed lines are quarantined."""
    return _imported(tables_of(spark, source).extract_lines, REFUNDS_EXTRACT, "refunds_extract", out_root)


def import_session_extracts(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Typed visits from the traffic extract files; malformed lines are quarantined."""
    return _imported(tables_of(spark, source).traffic_extract_lines, SESSIONS_EXTRACT, "sessions_extract", out_root)


def import_pageview_extracts(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Typed page hits from the traffic extract files; malformed lines are quarantined."""
    return _imported(tables_of(spark, source).traffic_extract_lines, PAGEVIEWS_EXTRACT, "pageviews_extract", out_root)


def import_extract_folder(spark: SparkSession, paths: str | list[str], out_root: str | None = None) -> DataFrame:
    """Import real extract files of all kinds, told apart by their names, and return every rejected line.

    Writes the valid rows of each kind as a typed table and the rejected lines as another:
    ``source_file``, ``line_number``, ``line`` without its carriage return, ``reason``.
    """
    lines = read_extract_files(spark, paths, out_root)
    rejected = []
    for spec in (ORDER_ITEMS_EXTRACT, REFUNDS_EXTRACT, SESSIONS_EXTRACT, PAGEVIEWS_EXTRACT):
        name = f"{spec.prefix}imported"
        parsed = _parse_once(lines, spec, name, out_root)
        write_snapshot(parsed.rows, snapshot_path(spark, name, out_root))
        rejected.append(parsed.quarantine)
    rejected = reduce(DataFrame.unionByName, rejected).withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    return write_snapshot(rejected, snapshot_path(spark, "rejected_lines", out_root))


def append_rows(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """``existing`` plus the ``incoming`` rows with new keys, and a ``status`` per row:
    'existing', 'appended', or 'clash' where an incoming key was already present
    (the existing row is kept)."""
    cols = existing.columns
    incoming_keys = incoming.select(key).distinct().withColumn("_incoming", F.lit(1))
    old = (existing.join(incoming_keys, key, "left")
           .select(*cols, F.when(F.col("_incoming") == 1, F.lit("clash")).otherwise(F.lit("existing")).alias("status")))
    new = (incoming.join(existing.select(key), key, "left_anti")
           .select(*cols).withColumn("status", F.lit("appended")))
    return old.unionByName(new)


def merge_order_item_extracts(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Order items with the imported extract rows appended; clashing ids keep the stored row."""
    t = tables_of(spark, source)
    merged = append_rows(t.order_items, import_order_item_extracts(spark, source, out_root), "order_item_id")
    return write_snapshot(merged, snapshot_path(spark, "order_items_merged", out_root), sort_by=["created_at"])


def _differs(a: str, b: str):
    return ~F.col(a).eqNullSafe(F.col(b))


def upsert(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Rows of both inputs keyed by ``key``; incoming values win. ``change`` is
    'inserted', 'updated' (some value differs) or 'unchanged'."""
    cols = [c for c in existing.columns if c != key]
    old = existing.select(key, *[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(1).alias("_in_old"))
    new = incoming.select(key, *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(1).alias("_in_new"))
    j = old.join(new, key, "full_outer")
    any_diff = None
    for c in cols:
        d = _differs(f"_o_{c}", f"_n_{c}")
        any_diff = d if any_diff is None else any_diff | d
    change = (F.when(F.col("_in_old").isNull(), F.lit("inserted"))
              .when(F.col("_in_new").isNotNull() & any_diff, F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    values = [F.when(F.col("_in_new") == 1, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c) for c in cols]
    return j.select(key, *values, change.alias("change"))


def merge_refund_extracts(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Refunds upserted with the imported extract rows (extract values are corrections)."""
    t = tables_of(spark, source)
    imported = import_refund_extracts(spark, source, out_root).select(*REFUND_COLS)
    merged = upsert(t.order_item_refunds, imported, "order_item_refund_id")
    return write_snapshot(merged, snapshot_path(spark, "refunds_merged", out_root), sort_by=["created_at"])


def summarize_orders(items: DataFrame) -> DataFrame:
    """One summary row per order of ``items``: count, summed price and cost, earliest
    time, and the primary product (lowest flagged item, else lowest item)."""
    # min_by keeps fixed-width buffers, so this stays a hash aggregation; rows whose
    # ordering is NULL (unflagged items) are skipped by the first one.
    first_flagged = F.min_by("product_id", F.when(F.col("is_primary_item") == 1, F.col("order_item_id")))
    first_any = F.min_by("product_id", "order_item_id")
    return items.groupBy("order_id").agg(
        F.min("created_at").alias("created_at"),
        F.coalesce(first_flagged, first_any).alias("primary_product_id"),
        F.count(F.lit(1)).alias("items_purchased"),
        F.sum("price_usd").cast("decimal(12,2)").alias("price_usd"),
        F.sum("cogs_usd").cast("decimal(12,2)").alias("cogs_usd"),
    )


def refresh_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``orders`` rebuilt from ``items``, with ``changed`` = 'new', 'fixed' or 'same'.
    The session id comes from the stored order; orders without items are dropped."""
    summary = summarize_orders(items)
    stored = orders.select("order_id", *[F.col(c).alias(f"_s_{c}") for c in ORDER_COLS if c != "order_id"],
                           F.lit(1).alias("_stored"))
    j = summary.join(stored, "order_id", "left")
    compared = ["created_at", "primary_product_id", "items_purchased", "price_usd", "cogs_usd"]
    fixed = None
    for c in compared:
        d = _differs(c, f"_s_{c}")
        fixed = d if fixed is None else fixed | d
    changed = (F.when(F.col("_stored").isNull(), F.lit("new"))
               .when(fixed, F.lit("fixed")).otherwise(F.lit("same")))
    return j.select(
        "order_id", "created_at", F.col("_s_website_session_id").alias("website_session_id"),
        "primary_product_id", "items_purchased", "price_usd", "cogs_usd", changed.alias("changed"))


def _all_items(t, imported: DataFrame) -> DataFrame:
    existing = t.order_items.select(*ITEM_COLS)
    return existing.unionByName(imported.select(*ITEM_COLS).join(existing.select("order_item_id"), "order_item_id",
                                                                  "left_anti").select(*ITEM_COLS))


def refresh_order_summary(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """The shop_orders summary rebuilt from all items, newly imported ones included."""
    t = tables_of(spark, source)
    items = _all_items(t, import_order_item_extracts(spark, source, out_root))
    refreshed = refresh_orders(t.shop_orders, items)
    return write_snapshot(refreshed, snapshot_path(spark, "shop_orders_refreshed", out_root), sort_by=["created_at"])


class LoadResult(NamedTuple):
    order_items: DataFrame
    order_item_refunds: DataFrame
    shop_orders: DataFrame
    audit: DataFrame


def run_monthly_load(spark: SparkSession, source, out_root: str | None = None) -> LoadResult:
    """Import and merge both extract kinds, refresh the order summary, write the three
    tables and audit the written tables."""
    t = tables_of(spark, source)
    items_in = import_order_item_extracts(spark, source, out_root)
    refunds_in = import_refund_extracts(spark, source, out_root).select(*REFUND_COLS)
    merged_items = append_rows(t.order_items, items_in, "order_item_id")
    clashes = merged_items.where(F.col("status") == "clash")
    write_snapshot(clashes, snapshot_path(spark, "order_items_clashes", out_root))
    items = write_snapshot(merged_items.select(*ITEM_COLS), snapshot_path(spark, "order_items", out_root),
                           sort_by=["created_at"])
    refunds = write_snapshot(upsert(t.order_item_refunds, refunds_in, "order_item_refund_id").select(*REFUND_COLS),
                             snapshot_path(spark, "order_item_refunds", out_root), sort_by=["created_at"])
    orders = write_snapshot(refresh_orders(t.shop_orders, items).select(*ORDER_COLS),
                            snapshot_path(spark, "shop_orders", out_root), sort_by=["created_at"])
    report = (audit(items, "order_items").unionByName(audit(refunds, "order_item_refunds"))
              .unionByName(audit(orders, "shop_orders")))
    return LoadResult(items, refunds, orders, report)


def monthly_load(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """The monthly load; returns the audit of the three written tables."""
    return run_monthly_load(spark, source, out_root).audit


class TrafficLoad(NamedTuple):
    table: DataFrame
    clashes: DataFrame
    quarantine: DataFrame
    report: DataFrame


def append_traffic(existing: DataFrame, parsed: ParsedExtract, name: str, out_root: str | None = None) -> TrafficLoad:
    """Write ``existing`` with the imported rows of new ids appended, and what became of the others.

    Stored rows stay as they are. An imported id that is stored already is 'identical' if
    all its values are the same and 'clashing' if not; only the latter are reported as
    clashes. The report is the audit of the new table with the number of each.
    """
    spark, columns, key = existing.sparkSession, existing.columns, existing.columns[0]
    quarantine = write_snapshot(parsed.quarantine, snapshot_path(spark, f"{name}_quarantine", out_root))
    incoming = parsed.rows.select(*columns, "source_file", "line_number")
    stored = (existing.join(incoming.select(key), key, "left_semi").dropDuplicates([key])
              .select(key, F.struct(*columns[1:]).alias("_stored")))
    status = (F.when(F.col("_stored").isNull(), F.lit("appended"))
              .when(F.struct(*columns[1:]).eqNullSafe(F.col("_stored")), F.lit("identical"))
              .otherwise(F.lit("clashing")))
    checked = write_snapshot(incoming.join(stored, key, "left").withColumn("status", status).drop("_stored"),
                             snapshot_path(spark, f"{name}_import", out_root))
    clashes = write_snapshot(checked.where("status = 'clashing'").drop("status"),
                             snapshot_path(spark, f"{name}_clashes", out_root))
    table = write_snapshot(existing.unionByName(checked.where("status = 'appended'").select(*columns)),
                           snapshot_path(spark, name, out_root), sort_by=["created_at"])
    number = lambda df: df.agg(F.count(F.lit(1))).scalar()
    counts = [number(checked.where(F.col("status") == s)).alias(f"{s}_rows") for s in ("appended", "identical", "clashing")]
    report = audit(table, name).select("table_name", *counts, number(quarantine).alias("quarantined_lines"),
                                       "total_records", "distinct_ids", "recent_date")
    return TrafficLoad(table, clashes, quarantine, report)


def load_traffic(t: ShopTables, spec: ExtractSpec, name: str, out_root: str | None = None) -> TrafficLoad:
    """``append_traffic`` of one table with the extract files of its kind."""
    return append_traffic(t.table(name), _parse_once(t.traffic_extract_lines, spec, name, out_root), name, out_root)


def monthly_traffic_load(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Append the visits and page hits of the traffic extract files to their tables; returns
    for both what was appended, known, clashing or malformed, and the new totals."""
    t = tables_of(spark, source)
    loads = [load_traffic(t, spec, name, out_root)
             for name, spec in (("website_sessions", SESSIONS_EXTRACT), ("website_pageviews", PAGEVIEWS_EXTRACT))]
    return loads[0].report.unionByName(loads[1].report)


def add_column(df: DataFrame, name: str, dtype: str, value=None) -> DataFrame:
    """``df`` with column ``name`` of type ``dtype`` added when absent (NULL, or ``value``)."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(value).cast(dtype))


def update_where(df: DataFrame, condition, assignments: dict) -> DataFrame:
    """``df`` with ``assignments`` (column -> new value) applied where ``condition``
    holds; other rows keep their values. The result is a new DataFrame to write as a
    new snapshot, never in place."""
    return df.withColumns({c: F.when(condition, v).otherwise(F.col(c)) for c, v in assignments.items()})


def backfill_primary_item_flag(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """order_items with ``is_primary_item`` added if absent and NULLs backfilled with 1."""
    items = add_column(tables_of(spark, source).order_items, "is_primary_item", "bigint")
    flagged = update_where(items, F.col("is_primary_item").isNull(), {"is_primary_item": F.lit(1).cast("bigint")})
    return write_snapshot(flagged.select(*ITEM_COLS), snapshot_path(spark, "order_items_backfilled", out_root),
                          sort_by=["created_at"])


TRAFFIC_TEXT = ("utm_source", "utm_campaign", "utm_content", "http_referer")


def normalize_text(col: str):
    """Outer white space (any Unicode space) removed, then lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def normalize_traffic_sources(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """website_sessions with traffic-source text trimmed and lower-cased, as a new snapshot."""
    sessions = tables_of(spark, source).website_sessions
    normal = sessions.withColumns({c: normalize_text(c) for c in TRAFFIC_TEXT}).select(*WEBSITE_SESSIONS.fieldNames())
    return write_snapshot(normal, snapshot_path(spark, "website_sessions_normalized", out_root),
                          sort_by=["created_at"])


# --- DuckDB statements of the expected results -------------------------------------------

_TEXT = '"([^"]|"")*"'


def _import_sql(spec, table: str = "extract_lines") -> str:
    """DuckDB statement of the typed rows of one extract kind."""
    checks, typed = [], []
    fields = "string_split(text, ';')"
    if any(kind.startswith("text") for _, kind in spec.fields):  # a semicolon inside quotes parts no fields
        quoted = f"regexp_extract_all(text, '(?:^|;)({_TEXT}|[^;\"]*)', 1)"
        fields = f"CASE WHEN array_to_string({quoted}, ';') = text THEN {quoted} ELSE {fields} END"
    for i, (name, kind) in enumerate(spec.fields, start=1):
        f = f"f[{i}]"
        if kind == "id":
            checks.append(f"regexp_full_match({f}, '[0-9]{{1,18}}')")
            typed.append(f"CAST({f} AS BIGINT) AS {name}")
        elif kind == "time":
            checks.append(f"regexp_full_match({f}, '\"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\"')"
                          f" AND try_strptime({f}, '\"%Y-%m-%d %H:%M:%S\"') IS NOT NULL")
            typed.append(f"CAST(try_strptime({f}, '\"%Y-%m-%d %H:%M:%S\"') AS TIMESTAMP) AS {name}")
        elif kind == "money":
            checks.append(f"regexp_full_match({f}, '[0-9]{{1,10}}\\.[0-9]{{1,2}}')")
            typed.append(f"CAST({f} AS DECIMAL(12,2)) AS {name}")
        elif kind.startswith("text"):
            null = f" OR {f} = 'NULL'" if kind == "text or null" else ""
            checks.append(f"(regexp_full_match({f}, '{_TEXT}'){null})")
            typed.append(f"CASE WHEN starts_with({f}, '\"') THEN replace({f}[2:-2], '\"\"', '\"') END AS {name}")
        else:
            checks.append(f"{f} IN ('0', '1')")
            typed.append(f"CAST({f} AS BIGINT) AS {name}")
    key = spec.key
    rest = ", ".join(n for n, _ in spec.fields[1:])
    cols = ", ".join(n for n, _ in spec.fields)
    return f"""
  (WITH l AS (SELECT source_file, line_number, regexp_replace(line, '\\r$', '') AS text FROM {table}
              WHERE starts_with(source_file, '{spec.prefix}') AND line_number <> 1),
   d AS (SELECT source_file, line_number, {fields} AS f FROM l WHERE text <> ''),
   v AS (SELECT source_file, line_number, {", ".join(typed)} FROM d
         WHERE len(f) = {len(spec.fields)} AND {" AND ".join(checks)}),
   g AS (SELECT {key} FROM v GROUP BY {key} HAVING COUNT(DISTINCT ({rest})) = 1),
   r AS (SELECT v.*, row_number() OVER (PARTITION BY {key} ORDER BY source_file, line_number) AS rn
         FROM v WHERE {key} IN (SELECT {key} FROM g))
   SELECT {cols}, source_file, line_number FROM r WHERE rn = 1)
"""


_ITEMS_IMPORT = _import_sql(ORDER_ITEMS_EXTRACT)
_REFUNDS_IMPORT = _import_sql(REFUNDS_EXTRACT)
SESSIONS_IMPORT = _import_sql(SESSIONS_EXTRACT, "traffic_extract_lines")
_ITEM_LIST = ", ".join(ITEM_COLS)

IMPORT_ORDER_ITEM_EXTRACTS_SQL = f"SELECT * FROM {_ITEMS_IMPORT}"
IMPORT_REFUND_EXTRACTS_SQL = f"SELECT * FROM {_REFUNDS_IMPORT}"

_MERGED_ITEMS = f"""
  (SELECT {_ITEM_LIST}, CASE WHEN EXISTS (SELECT 1 FROM {_ITEMS_IMPORT} i WHERE i.order_item_id = o.order_item_id)
            THEN 'clash' ELSE 'existing' END AS status
   FROM order_items o
   UNION ALL
   SELECT {_ITEM_LIST}, 'appended' AS status FROM {_ITEMS_IMPORT} i
   WHERE NOT EXISTS (SELECT 1 FROM order_items o WHERE o.order_item_id = i.order_item_id))
"""

MERGE_ORDER_ITEM_EXTRACTS_SQL = f"SELECT * FROM {_MERGED_ITEMS}"

_REFUND_VALUES = [c for c in REFUND_COLS if c != "order_item_refund_id"]
_MERGED_REFUNDS = f"""
  (SELECT COALESCE(i.order_item_refund_id, r.order_item_refund_id) AS order_item_refund_id,
     {", ".join(f"CASE WHEN i.order_item_refund_id IS NOT NULL THEN i.{c} ELSE r.{c} END AS {c}" for c in _REFUND_VALUES)},
     CASE WHEN r.order_item_refund_id IS NULL THEN 'inserted'
          WHEN i.order_item_refund_id IS NOT NULL AND ({" OR ".join(f"i.{c} IS DISTINCT FROM r.{c}" for c in _REFUND_VALUES)})
          THEN 'updated' ELSE 'unchanged' END AS change
   FROM order_item_refunds r FULL OUTER JOIN {_REFUNDS_IMPORT} i ON i.order_item_refund_id = r.order_item_refund_id)
"""

MERGE_REFUND_EXTRACTS_SQL = f"SELECT * FROM {_MERGED_REFUNDS}"

_REFRESHED = f"""
  (WITH items AS (SELECT {_ITEM_LIST} FROM order_items
                  UNION ALL
                  SELECT {_ITEM_LIST} FROM {_ITEMS_IMPORT} i
                  WHERE NOT EXISTS (SELECT 1 FROM order_items o WHERE o.order_item_id = i.order_item_id)),
   s AS (SELECT order_id, MIN(created_at) AS created_at,
           COALESCE(arg_min(product_id, order_item_id) FILTER (WHERE is_primary_item = 1),
                    arg_min(product_id, order_item_id)) AS primary_product_id,
           COUNT(*) AS items_purchased, SUM(price_usd) AS price_usd, SUM(cogs_usd) AS cogs_usd
         FROM items GROUP BY order_id)
   SELECT s.order_id, s.created_at, o.website_session_id, s.primary_product_id::BIGINT AS primary_product_id,
     s.items_purchased::BIGINT AS items_purchased, s.price_usd::DECIMAL(12,2) AS price_usd,
     s.cogs_usd::DECIMAL(12,2) AS cogs_usd,
     CASE WHEN o.order_id IS NULL THEN 'new'
          WHEN s.created_at IS DISTINCT FROM o.created_at OR s.primary_product_id IS DISTINCT FROM o.primary_product_id
            OR s.items_purchased IS DISTINCT FROM o.items_purchased OR s.price_usd IS DISTINCT FROM o.price_usd
            OR s.cogs_usd IS DISTINCT FROM o.cogs_usd THEN 'fixed'
          ELSE 'same' END AS changed
   FROM s LEFT JOIN shop_orders o ON o.order_id = s.order_id)
"""

REFRESH_ORDER_SUMMARY_SQL = f"SELECT * FROM {_REFRESHED}"

MONTHLY_LOAD_SQL = f"""
SELECT 'order_items' AS table_name, COUNT(*)::BIGINT AS total_records, COUNT(DISTINCT order_item_id)::BIGINT AS distinct_ids,
       MAX(created_at) AS recent_date FROM {_MERGED_ITEMS}
UNION ALL
SELECT 'order_item_refunds', COUNT(*)::BIGINT, COUNT(DISTINCT order_item_refund_id)::BIGINT, MAX(created_at) FROM {_MERGED_REFUNDS}
UNION ALL
SELECT 'shop_orders', COUNT(*)::BIGINT, COUNT(DISTINCT order_id)::BIGINT, MAX(created_at) FROM {_REFRESHED}
"""

BACKFILL_PRIMARY_ITEM_FLAG_SQL = """
SELECT order_item_id, created_at, order_id, product_id, price_usd, cogs_usd,
       COALESCE(is_primary_item, 1)::BIGINT AS is_primary_item
FROM order_items
"""
