"""Month-end close: load what has arrived, publish the monthly figures and show which months changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.metrics import money
from shopsight.functions.time import month_of, year_of
from shopsight.plans.common import tables_of
from shopsight.sources.extracts import PAGEVIEWS_EXTRACT, SESSIONS_EXTRACT
from shopsight.sources.snapshots import snapshot_path, write_snapshot
from shopsight.sources.tables import ShopTables
from shopsight.upkeep.loads import load_traffic, run_monthly_load

MONTH = ["year", "month"]
FIGURES = ["sessions", "monthly_orders", "monthly_revenue"]


def monthly_figures(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and revenue of each calendar month that has any: each table's rows are summed by month first."""
    month = [year_of("created_at").alias("year"), month_of("created_at").alias("month")]
    sums = sessions.groupBy(*month).agg(F.count(F.lit(1)).alias("s"), F.lit(0).alias("o"), F.lit(None).cast("decimal(22,2)").alias("r"))
    sums = sums.unionByName(orders.groupBy(*month).agg(F.lit(0).alias("s"), F.count(F.lit(1)).alias("o"), F.sum("price_usd").alias("r")))
    return sums.groupBy(*MONTH).agg(
        F.sum("s").alias("sessions"), F.sum("o").alias("monthly_orders"), money(F.sum("r")).alias("monthly_revenue"))


def changed_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """The figures of ``new`` for all months of either, and whether a month is new, changed or the same."""
    was = old.select(*MONTH, F.struct(*FIGURES).alias("was"))
    now = new.select(*MONTH, F.struct(*FIGURES).alias("now"))
    change = (F.when(F.col("was").isNull(), F.lit("new"))
              .when(F.col("was").eqNullSafe(F.col("now")), F.lit("same")).otherwise(F.lit("changed")))
    count = lambda name: F.coalesce(F.col(f"now.{name}"), F.lit(0)).cast("bigint").alias(name)
    return was.join(now, MONTH, "full_outer").select(
        *MONTH, count("sessions"), count("monthly_orders"), F.col("now.monthly_revenue").alias("monthly_revenue"), change.alias("change"))


def run_month_end(spark: SparkSession, source, out_root: str | None = None) -> tuple[DataFrame, ShopTables]:
    """Close the month: the published figures, and the tables with all extract files loaded."""
    t = tables_of(spark, source)
    sales = run_monthly_load(spark, source, out_root)
    loaded = (t.with_table("order_items", sales.order_items).with_table("order_item_refunds", sales.order_item_refunds)
              .with_table("shop_orders", sales.shop_orders))
    for name, spec in (("website_sessions", SESSIONS_EXTRACT), ("website_pageviews", PAGEVIEWS_EXTRACT)):
        loaded = loaded.with_table(name, load_traffic(t, spec, name, out_root).table)
    figures = changed_months(monthly_figures(t.website_sessions, t.shop_orders),
                             monthly_figures(loaded.website_sessions, loaded.shop_orders))
    return write_snapshot(figures, snapshot_path(spark, "monthly_figures", out_root)), loaded


def month_end_close(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Monthly sessions, orders and revenue after loading all extract files, and which months the load changed."""
    return run_month_end(spark, source, out_root)[0]
