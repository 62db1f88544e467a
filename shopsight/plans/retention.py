"""Repeat visitors: how often users come back, how soon, from where, and what they are worth.

A new session is one with ``is_repeat_session`` 0; its repeats are the same
user's later sessions (higher session id) flagged 1. "Later sessions of the
same user" is answered by ``later_aggregate``, which splits each user's
session ids into blocks, so an automated user with a large share of all
visits never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.channels import REPEAT_CHANNEL_RULES, classify_channel
from shopsight.functions.metrics import count_where, money_ratio, ratio
from shopsight.functions.time import in_window
from shopsight.operators.retention import repeat_visits
from shopsight.operators.sequence import DEFAULT_BLOCK, later_aggregate
from shopsight.operators.sessions import conversion_metrics, session_facts
from shopsight.plans import sqltext as q
from shopsight.plans.common import tables_of

SESSION = "website_session_id"
USER = "user_id"
YEAR_START = "2014-01-01"


def _window(spark, source, start, end) -> DataFrame:
    return tables_of(spark, source).website_sessions.where(in_window("created_at", start, end, "left"))


def user_repeat_histogram(spark: SparkSession, source, start: str = YEAR_START, end: str = "2014-11-01",
                          block_size: int | None = DEFAULT_BLOCK) -> DataFrame:
    """Users by the number of repeat sessions after their first new session."""
    s = _window(spark, source, start, end)
    firsts = (s.where(F.col("is_repeat_session") == 0)
              .groupBy(USER).agg(F.min(SESSION).alias(SESSION)))
    events = s.where(F.col("is_repeat_session") == 1).select(USER, SESSION, F.lit(1).alias("_r"))
    per_user = later_aggregate(firsts, events, [USER], SESSION, {"repeat_sessions": ("_r", "count")}, block_size,
                               prune=False)
    return (per_user.groupBy("repeat_sessions").agg(F.count(F.lit(1)).alias("users"))
            .orderBy("repeat_sessions"))


def user_days_to_return(spark: SparkSession, source, start: str = YEAR_START, end: str = "2014-11-03",
                        block_size: int | None = DEFAULT_BLOCK) -> DataFrame:
    """Average, minimum and maximum calendar days from a new session to its first repeat."""
    visits = repeat_visits(_window(spark, source, start, end), block_size)
    days = F.datediff("first_repeat_date", "first_date")
    returned = visits.where(F.col("first_repeat_date").isNotNull()).select(days.alias("_days"))
    return returned.agg(
        ratio(F.sum("_days"), F.count("_days")).alias("avg_days_first_to_second"),
        F.min("_days").cast("bigint").alias("min_days_first_to_second"),
        F.max("_days").cast("bigint").alias("max_days_first_to_second"),
    )


def _new_and_repeat(df: DataFrame, by) -> DataFrame:
    return df.groupBy(*by).agg(
        count_where(F.col("is_repeat_session") == 0).alias("new_sessions"),
        count_where(F.col("is_repeat_session") == 1).alias("repeat_sessions"),
    ).orderBy(F.desc("repeat_sessions"))


def user_repeat_by_source(spark: SparkSession, source, start: str = YEAR_START, end: str = "2014-11-05") -> DataFrame:
    """New and repeat sessions per raw (source, campaign, referrer)."""
    return _new_and_repeat(_window(spark, source, start, end), ["utm_source", "utm_campaign", "http_referer"])


def user_repeat_by_channel(spark: SparkSession, source, start: str = YEAR_START, end: str = "2014-11-05") -> DataFrame:
    """New and repeat sessions per marketing channel group."""
    s = _window(spark, source, start, end).withColumn("channel_group", classify_channel(REPEAT_CHANNEL_RULES))
    return _new_and_repeat(s, ["channel_group"])


def user_repeat_conversion(spark: SparkSession, source, start: str = YEAR_START, end: str = "2014-11-08") -> DataFrame:
    """Conversion and revenue per session of new versus repeat sessions."""
    t = tables_of(spark, source)
    s = _window(spark, source, start, end).select(SESSION, "is_repeat_session")
    m = conversion_metrics(session_facts(s, t.shop_orders), ["is_repeat_session"])
    return m.select("is_repeat_session", "sessions", ratio("orders", "sessions").alias("conv_rate"),
                    money_ratio("revenue", "sessions").alias("revenue_per_session")).orderBy("is_repeat_session")


def user_cohort_retention(spark: SparkSession, source) -> DataFrame:
    """Users of each first-visit month that come back in later months, with their sessions, orders and revenue.

    Sessions are first summed by user and month, so an automated user is one row a
    month when the first visit is looked up.
    """
    t = tables_of(spark, source)
    sessions = t.website_sessions.select(SESSION, USER, F.trunc("created_at", "month").alias("_month"))
    monthly = session_facts(sessions, t.shop_orders).groupBy(USER, "_month").agg(
        F.count(F.lit(1)).alias("_sessions"), F.sum("orders").alias("_orders"), F.sum("revenue").alias("_revenue"))
    first = monthly.groupBy(USER).agg(F.min("_month").alias("cohort_month"))
    months = lambda day: 12 * F.year(day) + F.month(day)
    cells = monthly.join(first, USER).groupBy(
        "cohort_month", (months(F.col("_month")) - months(F.col("cohort_month"))).cast("bigint").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("_sessions").alias("sessions"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("double").alias("revenue_usd"))
    cohorts = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return cells.join(cohorts, "cohort_month").select(
        "cohort_month", "months_since", "cohort_users", "active_users", ratio("active_users", "cohort_users").alias("retention_rt"),
        "sessions", "orders", "revenue_usd").orderBy("cohort_month", "months_since")


# --- DuckDB statements of the expected results -------------------------------------------

USER_COHORT_RETENTION_SQL = f"""
WITH f AS (SELECT user_id, date_trunc('month', MIN(created_at))::DATE AS cohort_month FROM website_sessions GROUP BY 1),
o AS (SELECT website_session_id, COUNT(*) AS n, SUM(price_usd) AS usd FROM shop_orders GROUP BY 1),
c AS (SELECT cohort_month, COUNT(*) AS cohort_users FROM f GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, s.created_at)::BIGINT AS months_since,
       MAX(cohort_users)::BIGINT AS cohort_users, COUNT(DISTINCT user_id)::BIGINT AS active_users,
       {q.rate('COUNT(DISTINCT user_id)', 'MAX(cohort_users)')} AS retention_rt, COUNT(*)::BIGINT AS sessions,
       COALESCE(SUM(n), 0)::BIGINT AS orders, COALESCE(SUM(usd), 0)::DOUBLE AS revenue_usd
FROM website_sessions s JOIN f USING (user_id) JOIN c USING (cohort_month) LEFT JOIN o USING (website_session_id)
GROUP BY 1, 2
"""


def _w(end: str) -> str:
    return (f"w AS (SELECT * FROM website_sessions WHERE created_at >= TIMESTAMP '2014-01-01' "
            f"AND created_at < TIMESTAMP '{end}')")


USER_REPEAT_HISTOGRAM_SQL = f"""
WITH {_w('2014-11-01')},
n AS (SELECT user_id, MIN(website_session_id) AS first_id FROM w WHERE is_repeat_session = 0 GROUP BY 1),
r AS (SELECT n.user_id, COUNT(DISTINCT x.website_session_id) AS k
      FROM n LEFT JOIN w x ON x.user_id = n.user_id AND x.is_repeat_session = 1 AND x.website_session_id > n.first_id
      GROUP BY 1)
SELECT k::BIGINT AS repeat_sessions, COUNT(*)::BIGINT AS users FROM r GROUP BY 1
"""

USER_DAYS_TO_RETURN_SQL = f"""
WITH {_w('2014-11-03')},
p AS (SELECT n.website_session_id,
             datediff('day', CAST(n.created_at AS DATE), MIN(CAST(x.created_at AS DATE))) AS days
      FROM w n JOIN w x ON x.user_id = n.user_id AND x.is_repeat_session = 1
                       AND x.website_session_id > n.website_session_id
      WHERE n.is_repeat_session = 0 GROUP BY n.website_session_id, n.created_at)
SELECT {q.rate('SUM(days)', 'COUNT(*)')} AS avg_days_first_to_second,
       MIN(days)::BIGINT AS min_days_first_to_second, MAX(days)::BIGINT AS max_days_first_to_second
FROM p
"""

_NR = """COUNT(DISTINCT CASE WHEN is_repeat_session = 0 THEN website_session_id END)::BIGINT AS new_sessions,
  COUNT(DISTINCT CASE WHEN is_repeat_session = 1 THEN website_session_id END)::BIGINT AS repeat_sessions"""

USER_REPEAT_BY_SOURCE_SQL = f"""
WITH {_w('2014-11-05')}
SELECT utm_source, utm_campaign, http_referer, {_NR} FROM w GROUP BY 1, 2, 3
"""

USER_REPEAT_BY_CHANNEL_SQL = f"""
WITH {_w('2014-11-05')},
g AS (SELECT CASE
        WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com') THEN 'organic_search'
        WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
        WHEN utm_campaign = 'brand' THEN 'paid_brand'
        WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
        WHEN utm_source = 'socialbook' THEN 'paid_social' END AS channel_group, *
      FROM w)
SELECT channel_group, {_NR} FROM g GROUP BY 1
"""

USER_REPEAT_CONVERSION_SQL = f"""
WITH {_w('2014-11-08')}
SELECT w.is_repeat_session, COUNT(DISTINCT w.website_session_id)::BIGINT AS sessions,
  {q.rate('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT w.website_session_id)')} AS conv_rate,
  {q.money_rate('SUM(o.price_usd)', 'COUNT(DISTINCT w.website_session_id)')} AS revenue_per_session
FROM w LEFT JOIN shop_orders o ON o.website_session_id = w.website_session_id GROUP BY 1
"""
