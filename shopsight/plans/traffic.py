"""Traffic sources and channel portfolio: where sessions come from and how they convert.

All reports filter sessions on stored columns first (pushed into the Parquet
scan), attach per-session order counts with one left join, and aggregate with
conditional sums. Weeks start on Sunday and are keyed by their start date;
the label shown is the earliest session date present in the week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight import config as c
from shopsight.functions.channels import direct_untagged, is_gsearch_nonbrand, organic_untagged
from shopsight.functions.metrics import count_where, ratio
from shopsight.functions.time import before, in_window, month_of, week_start, year_of
from shopsight.operators.pivot import segment_pivot
from shopsight.operators.sessions import conversion_metrics, session_facts
from shopsight.plans import sqltext as q
from shopsight.plans.common import tables_of

SESSION = "website_session_id"
SOURCE_KEYS = ["utm_source", "utm_campaign", "http_referer"]


def _conversion(spark, source, session_filter, by, rate_name):
    t = tables_of(spark, source)
    sessions = t.website_sessions.where(session_filter)
    m = conversion_metrics(session_facts(sessions, t.shop_orders), by)
    return m.select(*by, "sessions", "orders", ratio("orders", "sessions").alias(rate_name))


def traffic_content_conversion(spark: SparkSession, source, first_id: int = 1000, last_id: int = 2000) -> DataFrame:
    """Conversion per ad content for sessions with ids in [first_id, last_id]."""
    return _conversion(
        spark, source, F.col(SESSION).between(first_id, last_id), ["utm_content"], "session_to_order_conv_rt"
    ).orderBy(F.desc("sessions"))


def traffic_top_sources(spark: SparkSession, source, end: str = "2012-04-12") -> DataFrame:
    """Sessions per (source, campaign, referrer) before ``end``, values as stored."""
    s = tables_of(spark, source).website_sessions.where(before("created_at", end))
    return s.groupBy(*SOURCE_KEYS).agg(F.count(F.lit(1)).alias("sessions")).orderBy(F.desc("sessions"))


def traffic_source_conversion(spark: SparkSession, source, end: str = "2012-04-14") -> DataFrame:
    """Gsearch nonbrand conversion per (source, campaign, referrer) before ``end``."""
    return _conversion(
        spark, source, is_gsearch_nonbrand() & before("created_at", end), SOURCE_KEYS, "session_to_order_conv_rt"
    ).orderBy(F.desc("orders"))


def _weekly(df: DataFrame, label: str, *aggs) -> DataFrame:
    return (df.groupBy(week_start("created_at").alias("_week"))
            .agg(F.min(F.to_date("created_at")).alias(label), *aggs)
            .drop("_week").orderBy(label))


def traffic_weekly_sessions(spark: SparkSession, source, end: str = "2012-05-10") -> DataFrame:
    """Weekly gsearch nonbrand sessions before ``end``."""
    s = tables_of(spark, source).website_sessions.where(is_gsearch_nonbrand() & before("created_at", end))
    return _weekly(s, "week_started_at", F.count(F.lit(1)).alias("sessions"))


def traffic_device_conversion(spark: SparkSession, source, end: str = "2012-05-11") -> DataFrame:
    """Gsearch nonbrand conversion per device before ``end``."""
    return _conversion(
        spark, source, is_gsearch_nonbrand() & before("created_at", end), ["device_type"], "session_to_order_conv_rt"
    )


def traffic_weekly_devices(spark: SparkSession, source, start: str = "2012-04-15", end: str = "2012-06-09") -> DataFrame:
    """Weekly gsearch nonbrand sessions on desktop and mobile, window closed at both ends."""
    s = tables_of(spark, source).website_sessions.where(
        is_gsearch_nonbrand() & in_window("created_at", start, end, "both"))
    return _weekly(
        s, "week_start_date",
        count_where(F.col("device_type") == c.DESKTOP).alias("dtop_sessions"),
        count_where(F.col("device_type") == c.MOBILE).alias("mob_sessions"),
    )


def channel_weekly_sessions(spark: SparkSession, source, start: str = "2012-08-22", end: str = "2012-11-29") -> DataFrame:
    """Weekly nonbrand sessions in total and per search engine, window open at both ends."""
    s = tables_of(spark, source).website_sessions.where(
        (F.col("utm_campaign") == c.NONBRAND) & in_window("created_at", start, end, "neither"))
    return _weekly(
        s, "date",
        F.count(F.lit(1)).alias("total_sessions"),
        count_where(F.col("utm_source") == c.GSEARCH).alias("gsearch_sessions"),
        count_where(F.col("utm_source") == c.BSEARCH).alias("bsearch_sessions"),
    )


def channel_mobile_share(spark: SparkSession, source, start: str = "2012-08-22", end: str = "2012-11-30") -> DataFrame:
    """Mobile share of nonbrand sessions per source."""
    s = tables_of(spark, source).website_sessions.where(
        (F.col("utm_campaign") == c.NONBRAND) & in_window("created_at", start, end, "neither"))
    return (s.groupBy("utm_source")
            .agg(F.count(F.lit(1)).alias("sessions"), count_where(F.col("device_type") == c.MOBILE).alias("mobile_sessions"))
            .select("utm_source", "sessions", "mobile_sessions", ratio("mobile_sessions", "sessions").alias("pct_mobile")))


def channel_device_conversion(spark: SparkSession, source, start: str = "2012-08-22", end: str = "2012-09-19") -> DataFrame:
    """Nonbrand conversion per device and engine, window closed at both ends."""
    cond = ((F.col("utm_campaign") == c.NONBRAND) & F.col("utm_source").isin(c.GSEARCH, c.BSEARCH)
            & in_window("created_at", start, end, "both"))
    return _conversion(spark, source, cond, ["device_type", "utm_source"], "conv_rate")


def channel_weekly_device_ratio(spark: SparkSession, source, start: str = "2012-11-04", end: str = "2012-12-22") -> DataFrame:
    """Weekly bsearch nonbrand sessions relative to gsearch, per device."""
    s = tables_of(spark, source).website_sessions.where(
        (F.col("utm_campaign") == c.NONBRAND) & F.col("utm_source").isin(c.GSEARCH, c.BSEARCH)
        & in_window("created_at", start, end, "neither"))

    def n(src, dev):
        return count_where((F.col("utm_source") == src) & (F.col("device_type") == dev))

    w = _weekly(
        s, "week_start_date",
        n(c.GSEARCH, c.DESKTOP).alias("g_dtop_sessions"), n(c.BSEARCH, c.DESKTOP).alias("b_dtop_sessions"),
        n(c.GSEARCH, c.MOBILE).alias("g_mob_sessions"), n(c.BSEARCH, c.MOBILE).alias("b_mob_sessions"),
    )
    return w.select(
        "week_start_date", "g_dtop_sessions", "b_dtop_sessions",
        ratio("b_dtop_sessions", "g_dtop_sessions").alias("b_pct_of_g_dtop"),
        "g_mob_sessions", "b_mob_sessions",
        ratio("b_mob_sessions", "g_mob_sessions").alias("b_pct_of_g_mob"),
    )


def channel_free_vs_paid(spark: SparkSession, source, end: str = "2012-12-23") -> DataFrame:
    """Monthly brand, direct and organic sessions relative to nonbrand paid sessions."""
    s = tables_of(spark, source).website_sessions.where(before("created_at", end))
    segments = {"nonbrand": F.col("utm_campaign") == c.NONBRAND, "brand": F.col("utm_campaign") == c.BRAND,
                "direct": direct_untagged(), "organic": organic_untagged()}
    m = segment_pivot(s, [year_of("created_at").alias("yr"), month_of("created_at").alias("mo")], segments,
                      {"sessions": None}, name="{segment}", baseline="nonbrand")
    return m.select(
        "yr", "mo", "nonbrand",
        "brand", "brand_pct_of_nonbrand", "direct", "direct_pct_of_nonbrand",
        "organic", "organic_pct_of_nonbrand",
    ).orderBy("yr", "mo")


# --- DuckDB statements of the expected results -------------------------------------------

def _conv_sql(where: str, keys: str, rate_name: str) -> str:
    return f"""
SELECT {keys}, COUNT(DISTINCT s.website_session_id)::BIGINT AS sessions,
       COUNT(DISTINCT o.order_id)::BIGINT AS orders,
       {q.rate('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT s.website_session_id)')} AS {rate_name}
FROM website_sessions s LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE {where} GROUP BY {keys}
"""


TRAFFIC_CONTENT_CONVERSION_SQL = _conv_sql(
    "s.website_session_id BETWEEN 1000 AND 2000", "s.utm_content", "session_to_order_conv_rt")
TRAFFIC_SOURCE_CONVERSION_SQL = _conv_sql(
    "s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' AND s.created_at < TIMESTAMP '2012-04-14'",
    "s.utm_source, s.utm_campaign, s.http_referer", "session_to_order_conv_rt")
TRAFFIC_DEVICE_CONVERSION_SQL = _conv_sql(
    "s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' AND s.created_at < TIMESTAMP '2012-05-11'",
    "s.device_type", "session_to_order_conv_rt")
CHANNEL_DEVICE_CONVERSION_SQL = _conv_sql(
    "s.utm_campaign = 'nonbrand' AND s.utm_source IN ('gsearch', 'bsearch') "
    "AND s.created_at BETWEEN TIMESTAMP '2012-08-22' AND TIMESTAMP '2012-09-19'",
    "s.device_type, s.utm_source", "conv_rate")

TRAFFIC_TOP_SOURCES_SQL = """
SELECT utm_source, utm_campaign, http_referer, COUNT(DISTINCT website_session_id)::BIGINT AS sessions
FROM website_sessions WHERE created_at < TIMESTAMP '2012-04-12' GROUP BY 1, 2, 3
"""

TRAFFIC_WEEKLY_SESSIONS_SQL = f"""
SELECT MIN(CAST(created_at AS DATE)) AS week_started_at, COUNT(DISTINCT website_session_id)::BIGINT AS sessions
FROM website_sessions WHERE {q.GN} AND created_at < TIMESTAMP '2012-05-10'
GROUP BY {q.week_start('created_at')}
"""

TRAFFIC_WEEKLY_DEVICES_SQL = f"""
SELECT MIN(CAST(created_at AS DATE)) AS week_start_date,
       COUNT(DISTINCT CASE WHEN device_type = 'desktop' THEN website_session_id END)::BIGINT AS dtop_sessions,
       COUNT(DISTINCT CASE WHEN device_type = 'mobile' THEN website_session_id END)::BIGINT AS mob_sessions
FROM website_sessions
WHERE {q.GN} AND created_at BETWEEN TIMESTAMP '2012-04-15' AND TIMESTAMP '2012-06-09'
GROUP BY {q.week_start('created_at')}
"""

CHANNEL_WEEKLY_SESSIONS_SQL = f"""
SELECT MIN(CAST(created_at AS DATE)) AS date,
       COUNT(DISTINCT website_session_id)::BIGINT AS total_sessions,
       COUNT(DISTINCT CASE WHEN utm_source = 'gsearch' THEN website_session_id END)::BIGINT AS gsearch_sessions,
       COUNT(DISTINCT CASE WHEN utm_source = 'bsearch' THEN website_session_id END)::BIGINT AS bsearch_sessions
FROM website_sessions
WHERE utm_campaign = 'nonbrand' AND created_at > TIMESTAMP '2012-08-22' AND created_at < TIMESTAMP '2012-11-29'
GROUP BY {q.week_start('created_at')}
"""

CHANNEL_MOBILE_SHARE_SQL = f"""
SELECT utm_source, COUNT(DISTINCT website_session_id)::BIGINT AS sessions,
       COUNT(DISTINCT CASE WHEN device_type = 'mobile' THEN website_session_id END)::BIGINT AS mobile_sessions,
       {q.rate("COUNT(DISTINCT CASE WHEN device_type = 'mobile' THEN website_session_id END)", 'COUNT(DISTINCT website_session_id)')} AS pct_mobile
FROM website_sessions
WHERE utm_campaign = 'nonbrand' AND created_at > TIMESTAMP '2012-08-22' AND created_at < TIMESTAMP '2012-11-30'
GROUP BY 1
"""


def _cd(cond: str) -> str:
    return f"COUNT(DISTINCT CASE WHEN {cond} THEN website_session_id END)"


CHANNEL_WEEKLY_DEVICE_RATIO_SQL = f"""
SELECT MIN(CAST(created_at AS DATE)) AS week_start_date,
  {_cd("utm_source = 'gsearch' AND device_type = 'desktop'")}::BIGINT AS g_dtop_sessions,
  {_cd("utm_source = 'bsearch' AND device_type = 'desktop'")}::BIGINT AS b_dtop_sessions,
  {q.rate(_cd("utm_source = 'bsearch' AND device_type = 'desktop'"), _cd("utm_source = 'gsearch' AND device_type = 'desktop'"))} AS b_pct_of_g_dtop,
  {_cd("utm_source = 'gsearch' AND device_type = 'mobile'")}::BIGINT AS g_mob_sessions,
  {_cd("utm_source = 'bsearch' AND device_type = 'mobile'")}::BIGINT AS b_mob_sessions,
  {q.rate(_cd("utm_source = 'bsearch' AND device_type = 'mobile'"), _cd("utm_source = 'gsearch' AND device_type = 'mobile'"))} AS b_pct_of_g_mob
FROM website_sessions
WHERE utm_campaign = 'nonbrand' AND utm_source IN ('gsearch', 'bsearch')
  AND created_at > TIMESTAMP '2012-11-04' AND created_at < TIMESTAMP '2012-12-22'
GROUP BY {q.week_start('created_at')}
"""

_NB = _cd("utm_campaign = 'nonbrand'")
_BR = _cd("utm_campaign = 'brand'")
_DI = _cd("utm_source IS NULL AND utm_campaign IS NULL AND http_referer IS NULL")
_OR = _cd("utm_source IS NULL AND utm_campaign IS NULL "
          "AND http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com')")

CHANNEL_FREE_VS_PAID_SQL = f"""
SELECT year(created_at)::BIGINT AS yr, month(created_at)::BIGINT AS mo,
  {_NB}::BIGINT AS nonbrand, {_BR}::BIGINT AS brand, {q.rate(_BR, _NB)} AS brand_pct_of_nonbrand,
  {_DI}::BIGINT AS direct, {q.rate(_DI, _NB)} AS direct_pct_of_nonbrand,
  {_OR}::BIGINT AS organic, {q.rate(_OR, _NB)} AS organic_pct_of_nonbrand
FROM website_sessions WHERE created_at < TIMESTAMP '2012-12-23'
GROUP BY 1, 2
"""
