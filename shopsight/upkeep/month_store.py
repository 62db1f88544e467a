"""Tables stored by calendar month, with monthly figures that are kept beside them.

A correction or a load reads and rewrites only the months whose rows it changes, and
only their figures are summed up again. Rows and figures change in one commit, so
readers never see figures that don't fit the tables, and the figures outlive the session.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.plans.common import tables_of
from shopsight.sources.blocks import NO_ID, BlockStore
from shopsight.sources.schemas import SCHEMAS
from shopsight.sources.snapshots import snapshot_path, write_snapshot
from shopsight.upkeep.loads import (
    BACKFILL_PRIMARY_ITEM_FLAG_SQL, REFRESH_ORDER_SUMMARY_SQL, SESSIONS_IMPORT, import_order_item_extracts,
    import_session_extracts, update_where,
)
from shopsight.upkeep.month_end import FIGURES, MONTH, monthly_figures
from shopsight.upkeep.order_store import create_order_store, load_items, stored_orders

TIME = "created_at"
STORED_FIGURES = "month_start date, year long, month long, sessions long, monthly_orders long, monthly_revenue double"


@dataclass(frozen=True)
class MonthStore(BlockStore):
    """A block store whose blocks are calendar months of a time column; rows without a time share one."""

    def block_of(self, key: str | Column) -> Column:
        return F.coalesce((12 * F.year(key) + F.month(key) - 1).cast("long"), F.lit(NO_ID))


def update_months(store: MonthStore, table: str, condition: Column, assignments: dict[str, Column]) -> list[int]:
    """Apply ``assignments`` where ``condition`` holds and return the months rewritten: those with such rows.

    The time that decides a row's month can't be assigned. A column that the stored files
    lack reads as NULL, so a new column needs no rewrite before it is filled.
    """
    if TIME in assignments:
        raise ValueError(f"{TIME} decides where a row is stored; load the changed rows instead")
    schema = SCHEMAS[table]
    months = store.blocks_of(store.read(table, schema).where(condition), TIME)
    if months:
        store.commit({table: (update_where(store.read(table, schema, months), condition, assignments), TIME, months)})
    return months


def stored_rows(store: MonthStore, table: str, ids: DataFrame) -> DataFrame:
    """The rows stored under ``ids`` (one column). A load's ids are close together, so their range skips most files."""
    key = ids.columns[0]
    low, high = ids.agg(F.min(key), F.max(key)).first()
    return store.read(table, SCHEMAS[table]).where(F.col(key).between(F.lit(low), F.lit(high))).join(ids, key, "left_semi")


def replacement(store: MonthStore, table: str, incoming: DataFrame) -> tuple[DataFrame, str, list[int]]:
    """What to commit so that ``incoming`` rows (one an id) take the place of those with their ids, whatever their month."""
    names = SCHEMAS[table].fieldNames()
    incoming = write_snapshot(incoming.select(*names), snapshot_path(store.spark, f"incoming_{table}", store.root))
    before = stored_rows(store, table, incoming.select(names[0]))
    changed = write_snapshot(incoming.subtract(before), snapshot_path(store.spark, f"changed_{table}", store.root))
    ids = changed.select(names[0])
    months = sorted({*store.blocks_of(changed, TIME), *store.blocks_of(before.join(ids, names[0], "left_semi"), TIME)})
    kept = store.read(table, SCHEMAS[table], months).join(ids, names[0], "left_anti")
    return kept.unionByName(changed), TIME, months


def dated(figures: DataFrame) -> DataFrame:
    return figures.select(F.make_date("year", "month", F.lit(1)).alias("month_start"), *MONTH, *FIGURES)


def create_month_store(store: MonthStore, sessions: DataFrame, orders: DataFrame) -> int:
    """Store all sessions and orders, and the figures of every month."""
    return store.commit({"website_sessions": (sessions, TIME, None), "shop_orders": (orders, TIME, None),
                         "monthly_figures": (dated(monthly_figures(sessions, orders)), "month_start", None)})


def load_months(store: MonthStore, incoming: dict[str, DataFrame]) -> list[int]:
    """Add or replace rows of 'website_sessions' and 'shop_orders' by their ids; returns the months whose rows changed.

    Rows that are stored just so already change nothing, so a load can be repeated.
    """
    changes = {table: replacement(store, table, rows) for table, rows in incoming.items()}
    changes = {table: change for table, change in changes.items() if change[2]}
    months = sorted({month for _, _, touched in changes.values() for month in touched})
    if not months:
        return []

    def current(table: str) -> DataFrame:
        if table not in changes:
            return store.read(table, SCHEMAS[table], months)
        rows, _, touched = changes[table]
        return rows.unionByName(store.read(table, SCHEMAS[table], [m for m in months if m not in touched]))

    figures = dated(monthly_figures(current("website_sessions"), current("shop_orders")))
    store.commit(changes | {"monthly_figures": (figures, "month_start", months)})
    return months


def stored_figures(store: MonthStore, version: int | None = None) -> DataFrame:
    """Sessions, orders and revenue by month as of a load, by default the last; reads no session or order."""
    return store.read("monthly_figures", STORED_FIGURES, version=version).select(*MONTH, *FIGURES)


def refresh_monthly_figures(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """The monthly figures after the extract files were loaded, summed up again only for months that the load changed.

    Visits whose id is known stay as they are; orders follow their items.
    """
    t = tables_of(spark, source)
    orders = BlockStore(spark, snapshot_path(spark, "order_store", out_root))
    months = MonthStore(spark, snapshot_path(spark, "month_store", out_root))
    create_order_store(orders, t.order_items, t.shop_orders)
    create_month_store(months, t.website_sessions, stored_orders(orders))
    visits = import_session_extracts(spark, source, out_root)
    ids = visits.select("website_session_id")
    known = stored_rows(months, "website_sessions", ids).select("website_session_id")
    load = load_items(orders, import_order_item_extracts(spark, source, out_root))
    load_months(months, {"website_sessions": visits.join(known, "website_session_id", "left_anti"),
                         "shop_orders": load.changed_orders})
    return stored_figures(months)


def backfill_touched_months(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """order_items with missing ``is_primary_item`` flags set to 1; months without such items keep their files."""
    store = MonthStore(spark, snapshot_path(spark, "item_months", out_root))
    store.commit({"order_items": (tables_of(spark, source).order_items, TIME, None)})
    update_months(store, "order_items", F.col("is_primary_item").isNull(), {"is_primary_item": F.lit(1).cast("bigint")})
    return store.read("order_items", SCHEMAS["order_items"])


BACKFILL_TOUCHED_MONTHS_SQL = BACKFILL_PRIMARY_ITEM_FLAG_SQL

REFRESH_MONTHLY_FIGURES_SQL = f"""
WITH r AS (
  SELECT created_at, 1 AS s, 0 AS o, NULL AS price_usd FROM website_sessions
  UNION ALL
  SELECT created_at, 1, 0, NULL FROM {SESSIONS_IMPORT} i
  WHERE NOT EXISTS (SELECT 1 FROM website_sessions w WHERE w.website_session_id = i.website_session_id)
  UNION ALL
  SELECT created_at, 0, 1, price_usd FROM ({REFRESH_ORDER_SUMMARY_SQL}))
SELECT year(created_at)::BIGINT AS year, month(created_at)::BIGINT AS month, SUM(s)::BIGINT AS sessions,
       SUM(o)::BIGINT AS monthly_orders, SUM(price_usd)::DOUBLE AS monthly_revenue
FROM r GROUP BY 1, 2
"""
