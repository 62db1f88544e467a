"""Chat support: agent workload, how fast customers get a first reply, and whether chats sell.

Chats belong to the agent named on the chat session; a chat with no agent was
never picked up and is reported under a NULL agent. Message authors follow the
chat tables' rule: a customer message names only a user, an agent message only
an agent; messages naming both or neither are left out of response times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.metrics import count_where, money, money_ratio, ratio
from shopsight.functions.time import month_of, month_start, year_of
from shopsight.operators.sessions import SESSION, conversion_metrics, session_facts
from shopsight.plans import sqltext as q
from shopsight.plans.common import tables_of

CHAT = "chat_session_id"


def agent_monthly_workload(spark: SparkSession, source) -> DataFrame:
    """Chats and distinct customers per agent and calendar month of the chat."""
    chats = tables_of(spark, source).chat_sessions
    return (chats.groupBy(year_of("created_at").alias("yr"), month_of("created_at").alias("mo"), "support_member_id")
            .agg(F.count(F.lit(1)).alias("chats"), F.count_distinct("user_id").alias("customers"))
            .orderBy("yr", "mo", "support_member_id"))


def chat_response_times(spark: SparkSession, source) -> DataFrame:
    """Per agent and month of the chat: chats, chats with an agent reply after the
    customer's first message, and the mean seconds to that first reply (1 decimal)."""
    t = tables_of(spark, source)
    msgs = t.chat_messages  # first-message times are minima, so stored copies change nothing
    customer = F.col("user_id").isNotNull() & F.col("support_member_id").isNull()
    agent = F.col("support_member_id").isNotNull() & F.col("user_id").isNull()
    first_ask = (msgs.where(customer).groupBy(CHAT).agg(F.min("created_at").alias("_asked")))
    replies = (msgs.where(agent).select(CHAT, F.col("created_at").alias("_reply"))
               .join(first_ask, CHAT)
               .where(F.col("_reply") >= F.col("_asked"))
               .groupBy(CHAT, "_asked").agg(F.min("_reply").alias("_first_reply")))
    waits = replies.select(CHAT, F.timestamp_diff("SECOND", "_asked", "_first_reply").alias("_wait"))
    chats = t.chat_sessions.select(CHAT, "created_at", "support_member_id").join(waits, CHAT, "left")
    m = chats.groupBy(year_of("created_at").alias("yr"), month_of("created_at").alias("mo"), "support_member_id").agg(
        F.count(F.lit(1)).alias("chats"),
        count_where(F.col("_wait").isNotNull()).alias("answered"),
        F.sum("_wait").alias("_total_wait"),
    )
    return m.select("yr", "mo", "support_member_id", "chats", "answered",
                    ratio("_total_wait", "answered", 1).alias("avg_first_response_seconds")
                    ).orderBy("yr", "mo", "support_member_id")


def chat_conversion_monthly(spark: SparkSession, source) -> DataFrame:
    """Conversion and revenue of visits with an answered chat, only unanswered chats or none, by
    month of the visit, from the month of the first visit with a chat on.

    A chat is answered if it names an agent. Chats are reduced to one row per session first.
    """
    t = tables_of(spark, source)
    chats = t.chat_sessions.groupBy(SESSION).agg(F.max(F.col("support_member_id").isNotNull()).alias("answered"))
    sessions = t.website_sessions.select(SESSION, "created_at")
    began = sessions.join(chats, SESSION).agg(month_start(F.min("created_at")).cast("timestamp_ntz")).scalar()
    visits = session_facts(sessions.where(F.col("created_at") >= began), t.shop_orders).join(chats, SESSION, "left")
    chat = (F.when(F.col("answered"), F.lit("answered")).when(~F.col("answered"), F.lit("unanswered"))
            .otherwise(F.lit("none")))
    m = conversion_metrics(visits, [month_start("created_at").alias("month"), chat.alias("chat")])
    revenue = F.coalesce("revenue", F.lit(0))
    return m.select("month", "chat", "sessions", "orders", money(revenue).alias("revenue_usd"),
                    ratio("orders", "sessions").alias("conv_rt"),
                    money_ratio(revenue, "sessions").alias("revenue_per_session")).orderBy("month", "chat")


AGENT_MONTHLY_WORKLOAD_SQL = """
SELECT year(created_at)::BIGINT AS yr, month(created_at)::BIGINT AS mo, support_member_id,
       COUNT(*)::BIGINT AS chats, COUNT(DISTINCT user_id)::BIGINT AS customers
FROM chat_sessions GROUP BY 1, 2, 3
"""

CHAT_RESPONSE_TIMES_SQL = """
WITH m AS (SELECT DISTINCT * FROM chat_messages),
a AS (SELECT chat_session_id, MIN(created_at) AS asked FROM m
      WHERE user_id IS NOT NULL AND support_member_id IS NULL GROUP BY 1),
r AS (SELECT a.chat_session_id, datediff('second', a.asked, MIN(m.created_at)) AS wait
      FROM a JOIN m ON m.chat_session_id = a.chat_session_id
      WHERE m.support_member_id IS NOT NULL AND m.user_id IS NULL AND m.created_at >= a.asked
      GROUP BY a.chat_session_id, a.asked)
SELECT year(c.created_at)::BIGINT AS yr, month(c.created_at)::BIGINT AS mo, c.support_member_id,
       COUNT(*)::BIGINT AS chats, COUNT(r.wait)::BIGINT AS answered,
       CASE WHEN COUNT(r.wait) = 0 THEN NULL
            ELSE ((2 * SUM(r.wait) * 10 + COUNT(r.wait)) // (2 * COUNT(r.wait)))::DOUBLE / 10 END
         AS avg_first_response_seconds
FROM chat_sessions c LEFT JOIN r ON r.chat_session_id = c.chat_session_id
GROUP BY 1, 2, 3
"""

CHAT_CONVERSION_MONTHLY_SQL = f"""
WITH v AS (SELECT date_trunc('month', s.created_at)::DATE AS month,
             CASE WHEN EXISTS (SELECT 1 FROM chat_sessions c WHERE c.website_session_id = s.website_session_id
                               AND c.support_member_id IS NOT NULL) THEN 'answered'
                  WHEN EXISTS (SELECT 1 FROM chat_sessions c WHERE c.website_session_id = s.website_session_id)
                  THEN 'unanswered' ELSE 'none' END AS chat,
             COALESCE(o.n_orders, 0) AS n_orders, COALESCE(o.revenue, 0) AS revenue
           FROM website_sessions s LEFT JOIN {q.ORDERS_PER_SESSION} o ON o.website_session_id = s.website_session_id)
SELECT month, chat, COUNT(*)::BIGINT AS sessions, SUM(n_orders)::BIGINT AS orders, SUM(revenue)::DOUBLE AS revenue_usd,
       {q.rate('SUM(n_orders)', 'COUNT(*)')} AS conv_rt, {q.money_rate('SUM(revenue)', 'COUNT(*)')} AS revenue_per_session
FROM v WHERE month >= (SELECT MIN(month) FROM v WHERE chat <> 'none') GROUP BY 1, 2
"""
