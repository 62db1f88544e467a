"""Published views and the agent workload lookup.

The two monthly views are registered as temporary views under their own
names, so SQL users can query them; the functions return the view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.metrics import money
from shopsight.functions.time import month_of, year_of
from shopsight.plans.common import tables_of


def publish(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def monthly_orders_revenue(spark: SparkSession, source) -> DataFrame:
    """View of orders and revenue per calendar month of the order."""
    orders = tables_of(spark, source).shop_orders
    df = orders.groupBy(year_of("created_at").alias("year"), month_of("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("monthly_orders"), money(F.sum("price_usd")).alias("monthly_revenue"))
    return publish(df, "monthly_orders_revenue")


def monthly_website_sessions(spark: SparkSession, source) -> DataFrame:
    """View of sessions per calendar month."""
    sessions = tables_of(spark, source).website_sessions
    df = sessions.groupBy(year_of("created_at").alias("year"), month_of("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"))
    return publish(df, "monthly_website_sessions")


def chats_handled(spark: SparkSession, source, support_member_id: int = 1,
                  start: str = "2014-01-01", end: str = "2014-01-31") -> DataFrame:
    """One row: chats of one agent on the calendar dates from ``start`` to ``end``, both whole days."""
    chats = tables_of(spark, source).chat_sessions
    day = F.to_date("created_at")
    hit = (F.col("support_member_id") == support_member_id) & day.between(F.lit(start).cast("date"),
                                                                           F.lit(end).cast("date"))
    return chats.where(hit).agg(F.count(F.lit(1)).alias("chats_handled"))


MONTHLY_ORDERS_REVENUE_SQL = """
SELECT year(created_at)::BIGINT AS year, month(created_at)::BIGINT AS month, COUNT(*)::BIGINT AS monthly_orders,
       SUM(price_usd)::DOUBLE AS monthly_revenue
FROM shop_orders GROUP BY 1, 2
"""

MONTHLY_WEBSITE_SESSIONS_SQL = """
SELECT year(created_at)::BIGINT AS year, month(created_at)::BIGINT AS month, COUNT(*)::BIGINT AS sessions
FROM website_sessions GROUP BY 1, 2
"""

CHATS_HANDLED_SQL = """
SELECT COUNT(*)::BIGINT AS chats_handled FROM chat_sessions
WHERE support_member_id = 1 AND CAST(created_at AS DATE) BETWEEN DATE '2014-01-01' AND DATE '2014-01-31'
"""
