"""Growth review: monthly volume and conversion by source, campaign, device and channel.

All reports cover sessions before a cutoff (default 2012-11-27) and bucket them
by calendar month (year included); ``date`` is the earliest session date
present in the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight import config as c
from shopsight.functions.channels import direct_untagged, is_gsearch_nonbrand, is_source_campaign
from shopsight.functions.metrics import count_where, ratio
from shopsight.functions.time import before, month_start
from shopsight.operators.sessions import conversion_metrics, session_facts
from shopsight.plans import sqltext as q
from shopsight.plans.common import tables_of

END = "2012-11-27"


def _monthly_facts(spark, source, session_filter, end):
    t = tables_of(spark, source)
    sessions = t.website_sessions.where(session_filter & before("created_at", end))
    return session_facts(sessions, t.shop_orders)


def _month_key():
    return [month_start("created_at").alias("_month")]


def _orders_where(pred):
    return F.coalesce(F.sum(F.when(pred, F.col("orders"))), F.lit(0)).cast("bigint")


def growth_source_monthly(spark: SparkSession, source, end: str = END, utm_source: str = c.GSEARCH) -> DataFrame:
    """Monthly sessions, orders and conversion of one traffic source (any campaign)."""
    facts = _monthly_facts(spark, source, F.col("utm_source") == utm_source, end)
    m = conversion_metrics(facts, _month_key(), extra={"date": F.min(F.to_date("created_at"))})
    return m.select("date", "sessions", "orders", ratio("orders", "sessions").alias("conv_rt")).orderBy("date")


def growth_campaign_monthly(spark: SparkSession, source, end: str = END) -> DataFrame:
    """Monthly gsearch sessions and orders, nonbrand and brand campaigns."""
    cond = (F.col("utm_source") == c.GSEARCH) & F.col("utm_campaign").isin(c.NONBRAND, c.BRAND)
    facts = _monthly_facts(spark, source, cond, end)
    nb = F.col("utm_campaign") == c.NONBRAND
    br = F.col("utm_campaign") == c.BRAND
    return facts.groupBy(*_month_key()).agg(
        F.min(F.to_date("created_at")).alias("date"),
        count_where(nb).alias("nonbrand_sessions"), _orders_where(nb).alias("nonbrand_orders"),
        count_where(br).alias("brand_sessions"), _orders_where(br).alias("brand_orders"),
    ).drop("_month").orderBy("date")


def growth_device_monthly(spark: SparkSession, source, end: str = END) -> DataFrame:
    """Monthly gsearch nonbrand sessions and orders per device, with all GN orders."""
    facts = _monthly_facts(spark, source, is_gsearch_nonbrand(), end)
    dt = F.col("device_type") == c.DESKTOP
    mo = F.col("device_type") == c.MOBILE
    return facts.groupBy(*_month_key()).agg(
        F.min(F.to_date("created_at")).alias("date"),
        count_where(dt).alias("nonbrand_desktop_sessions"), _orders_where(dt).alias("nonbrand_desktop_orders"),
        count_where(mo).alias("nonbrand_mobile_sessions"), _orders_where(mo).alias("nonbrand_mobile_orders"),
        F.sum("orders").cast("bigint").alias("total_orders"),
    ).drop("_month").orderBy("date")


def growth_source_catalog(spark: SparkSession, source, end: str = END) -> DataFrame:
    """Distinct (source, campaign, referrer) combinations seen before ``end``, as stored."""
    s = tables_of(spark, source).website_sessions.where(before("created_at", end))
    return s.select("utm_source", "utm_campaign", "http_referer").distinct()


def growth_channel_monthly(spark: SparkSession, source, end: str = END) -> DataFrame:
    """Monthly sessions per engine and campaign, organic search per engine and direct traffic."""
    s = tables_of(spark, source).website_sessions.where(before("created_at", end))
    untagged = F.col("utm_source").isNull() & F.col("utm_campaign").isNull()
    return s.groupBy(*_month_key()).agg(
        F.min(F.to_date("created_at")).alias("date"),
        F.count(F.lit(1)).alias("total_sessions"),
        count_where(is_source_campaign(c.GSEARCH, c.NONBRAND)).alias("gsearch_nonbrand_sessions"),
        count_where(is_source_campaign(c.GSEARCH, c.BRAND)).alias("gsearch_brand_sessions"),
        count_where(is_source_campaign(c.BSEARCH, c.NONBRAND)).alias("bsearch_nonbrand_sessions"),
        count_where(is_source_campaign(c.BSEARCH, c.BRAND)).alias("bsearch_brand_sessions"),
        count_where(untagged & (F.col("http_referer") == c.SEARCH_REFERRERS[0])).alias("gsearch_http_referer_sessions"),
        count_where(untagged & (F.col("http_referer") == c.SEARCH_REFERRERS[1])).alias("bsearch_http_referer_sessions"),
        count_where(direct_untagged()).alias("other_sessions"),
    ).drop("_month").orderBy("date")


def growth_conversion_monthly(spark: SparkSession, source, end: str = END) -> DataFrame:
    """Monthly sessions, orders and conversion of all traffic."""
    facts = _monthly_facts(spark, source, F.lit(True), end)
    m = conversion_metrics(facts, _month_key(), extra={"date": F.min(F.to_date("created_at"))})
    return m.select("date", "sessions", "orders", ratio("orders", "sessions").alias("conv_rt")).orderBy("date")


# --- DuckDB statements of the expected results -------------------------------------------

_M = "date_trunc('month', s.created_at)"
_FROM = """FROM website_sessions s LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27'"""


def _cs(cond: str) -> str:
    return f"COUNT(DISTINCT CASE WHEN {cond} THEN s.website_session_id END)::BIGINT"


def _co(cond: str) -> str:
    return f"COUNT(DISTINCT CASE WHEN {cond} THEN o.order_id END)::BIGINT"


GROWTH_SOURCE_MONTHLY_SQL = f"""
SELECT MIN(CAST(s.created_at AS DATE)) AS date, COUNT(DISTINCT s.website_session_id)::BIGINT AS sessions,
       COUNT(DISTINCT o.order_id)::BIGINT AS orders,
       {q.rate('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT s.website_session_id)')} AS conv_rt
{_FROM} AND s.utm_source = 'gsearch' GROUP BY {_M}
"""

GROWTH_CAMPAIGN_MONTHLY_SQL = f"""
SELECT MIN(CAST(s.created_at AS DATE)) AS date,
  {_cs("s.utm_campaign = 'nonbrand'")} AS nonbrand_sessions, {_co("s.utm_campaign = 'nonbrand'")} AS nonbrand_orders,
  {_cs("s.utm_campaign = 'brand'")} AS brand_sessions, {_co("s.utm_campaign = 'brand'")} AS brand_orders
{_FROM} AND s.utm_source = 'gsearch' AND s.utm_campaign IN ('nonbrand', 'brand') GROUP BY {_M}
"""

GROWTH_DEVICE_MONTHLY_SQL = f"""
SELECT MIN(CAST(s.created_at AS DATE)) AS date,
  {_cs("s.device_type = 'desktop'")} AS nonbrand_desktop_sessions, {_co("s.device_type = 'desktop'")} AS nonbrand_desktop_orders,
  {_cs("s.device_type = 'mobile'")} AS nonbrand_mobile_sessions, {_co("s.device_type = 'mobile'")} AS nonbrand_mobile_orders,
  COUNT(DISTINCT o.order_id)::BIGINT AS total_orders
{_FROM} AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' GROUP BY {_M}
"""

GROWTH_SOURCE_CATALOG_SQL = """
SELECT DISTINCT utm_source, utm_campaign, http_referer FROM website_sessions
WHERE created_at < TIMESTAMP '2012-11-27'
"""

GROWTH_CHANNEL_MONTHLY_SQL = f"""
SELECT MIN(CAST(s.created_at AS DATE)) AS date, COUNT(DISTINCT s.website_session_id)::BIGINT AS total_sessions,
  {_cs("s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'")} AS gsearch_nonbrand_sessions,
  {_cs("s.utm_source = 'gsearch' AND s.utm_campaign = 'brand'")} AS gsearch_brand_sessions,
  {_cs("s.utm_source = 'bsearch' AND s.utm_campaign = 'nonbrand'")} AS bsearch_nonbrand_sessions,
  {_cs("s.utm_source = 'bsearch' AND s.utm_campaign = 'brand'")} AS bsearch_brand_sessions,
  {_cs("s.utm_source IS NULL AND s.utm_campaign IS NULL AND s.http_referer = 'https://www.gsearch.com'")} AS gsearch_http_referer_sessions,
  {_cs("s.utm_source IS NULL AND s.utm_campaign IS NULL AND s.http_referer = 'https://www.bsearch.com'")} AS bsearch_http_referer_sessions,
  {_cs("s.utm_source IS NULL AND s.utm_campaign IS NULL AND s.http_referer IS NULL")} AS other_sessions
FROM website_sessions s WHERE s.created_at < TIMESTAMP '2012-11-27' GROUP BY {_M}
"""

GROWTH_CONVERSION_MONTHLY_SQL = f"""
SELECT MIN(CAST(s.created_at AS DATE)) AS date, COUNT(DISTINCT s.website_session_id)::BIGINT AS sessions,
       COUNT(DISTINCT o.order_id)::BIGINT AS orders,
       {q.rate('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT s.website_session_id)')} AS conv_rt
{_FROM} GROUP BY {_M}
"""
