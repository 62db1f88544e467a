"""Seasonality and business patterns: monthly and weekly volume, hour-by-weekday load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.time import in_window, month_of, week_start, year_of
from shopsight.operators.seasonality import WEEKDAYS, hour_weekday_profile
from shopsight.operators.sessions import conversion_metrics, session_facts
from shopsight.plans import sqltext as q
from shopsight.plans.common import tables_of

def _facts(spark, source, start, end):
    t = tables_of(spark, source)
    sessions = t.website_sessions.where(in_window("created_at", start, end, "both")).select(
        "website_session_id", "created_at")
    return session_facts(sessions, t.shop_orders)


def season_monthly_volume(spark: SparkSession, source, start: str = "2012-01-01", end: str = "2012-12-31") -> DataFrame:
    """Monthly sessions and their orders, window closed at both ends."""
    m = conversion_metrics(_facts(spark, source, start, end),
                           [year_of("created_at").alias("yr"), month_of("created_at").alias("mo")])
    return m.select("yr", "mo", "sessions", "orders").orderBy("yr", "mo")


def season_weekly_volume(spark: SparkSession, source, start: str = "2012-01-01", end: str = "2012-12-31") -> DataFrame:
    """Weekly sessions and their orders, labelled by the first session date of the week."""
    m = conversion_metrics(_facts(spark, source, start, end), [week_start("created_at").alias("_week")],
                           extra={"week_start_date": F.min(F.to_date("created_at"))})
    return m.select("week_start_date", "sessions", "orders").orderBy("week_start_date")


def season_hour_weekday(spark: SparkSession, source, start: str = "2012-09-15", end: str = "2012-11-15") -> DataFrame:
    """Average sessions per hour of day for each weekday, for support staffing."""
    s = tables_of(spark, source).website_sessions.where(in_window("created_at", start, end, "both"))
    return hour_weekday_profile(s.select("created_at"))


_BASE = """
FROM website_sessions s LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at BETWEEN TIMESTAMP '2012-01-01' AND TIMESTAMP '2012-12-31'
"""

SEASON_MONTHLY_VOLUME_SQL = f"""
SELECT year(s.created_at)::BIGINT AS yr, month(s.created_at)::BIGINT AS mo,
       COUNT(DISTINCT s.website_session_id)::BIGINT AS sessions, COUNT(DISTINCT o.order_id)::BIGINT AS orders
{_BASE} GROUP BY 1, 2
"""

SEASON_WEEKLY_VOLUME_SQL = f"""
SELECT MIN(CAST(s.created_at AS DATE)) AS week_start_date,
       COUNT(DISTINCT s.website_session_id)::BIGINT AS sessions, COUNT(DISTINCT o.order_id)::BIGINT AS orders
{_BASE} GROUP BY {q.week_start('s.created_at')}
"""

SEASON_HOUR_WEEKDAY_SQL = """
WITH d AS (
  SELECT CAST(created_at AS DATE) AS dt, hour(created_at) AS hr, isodow(created_at) - 1 AS wd,
         COUNT(DISTINCT website_session_id) AS n
  FROM website_sessions WHERE created_at BETWEEN TIMESTAMP '2012-09-15' AND TIMESTAMP '2012-11-15'
  GROUP BY 1, 2, 3)
SELECT hr::BIGINT AS hr, """ + ", ".join(
    f"CASE WHEN COUNT(CASE WHEN wd = {i} THEN 1 END) = 0 THEN NULL ELSE "
    f"((2 * SUM(CASE WHEN wd = {i} THEN n END) * 10 + COUNT(CASE WHEN wd = {i} THEN 1 END)) "
    f"// (2 * COUNT(CASE WHEN wd = {i} THEN 1 END)))::DOUBLE / 10 END AS {name}"
    for i, name in enumerate(WEEKDAYS)
) + " FROM d GROUP BY hr ORDER BY hr"
