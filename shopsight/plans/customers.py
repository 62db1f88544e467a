"""Customers as a whole: what each one's visits, orders, refunds and chats add up to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.channels import REPEAT_CHANNEL_RULES, classify_channel
from shopsight.functions.metrics import money
from shopsight.operators.sessions import SESSION, order_facts
from shopsight.plans.common import tables_of
from shopsight.plans.visits import CHANNEL_SQL, session_refunds
from shopsight.sources.snapshots import snapshot_path, write_snapshot

USER = "user_id"


def customer_summary(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """One row for each registered or visiting user: visits, first channel, orders, revenue,
    margin, refunds and chats, written as a table.

    Orders and refunds belong to the user whose visit led to the order. They are summed up by
    session first; then visits, users and chats meet in one aggregation by user, which adds up
    a very frequent visitor's rows before they are shuffled.
    """
    t = tables_of(spark, source)
    # The channel goes by its number, as text would turn the aggregation into a sort.
    labels = [label for label, _ in REPEAT_CHANNEL_RULES]
    channel = classify_channel([(n, rule) for n, (_, rule) in enumerate(REPEAT_CHANNEL_RULES)])
    orders = order_facts(t.shop_orders, {"first_order_at": F.min("created_at"), "last_order_at": F.max("created_at")})
    visits = (t.website_sessions.select(USER, SESSION, F.col("created_at").alias("visit_at"), channel.alias("channel"))
              .join(orders, SESSION, "left").join(session_refunds(t), SESSION, "left"))
    rows = (visits.withColumns({"listed": F.lit(1), "visit": F.lit(1)})
            .unionByName(t.users.select(USER, F.lit(1).alias("listed")), allowMissingColumns=True)
            .unionByName(t.chat_sessions.select(USER, F.lit(1).alias("chat")), allowMissingColumns=True))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    users = rows.groupBy(USER).agg(
        F.count("visit").alias("sessions"), F.min("visit_at").alias("first_visit_at"), F.max("visit_at").alias("last_visit_at"),
        F.min_by("channel", SESSION).alias("channel"), total("orders").alias("orders"),
        F.min("first_order_at").alias("first_order_at"), F.max("last_order_at").alias("last_order_at"),
        money(total("revenue")).alias("revenue_usd"), money(total(F.col("revenue") - F.col("cogs"))).alias("margin_usd"),
        money(total("refunded")).alias("refunds_usd"), F.count("chat").alias("chats"), F.count("listed").alias("listed"))
    summary = users.where("listed > 0").select(
        USER, "sessions", "first_visit_at", "last_visit_at",
        F.get(F.array(*map(F.lit, labels)), F.col("channel")).alias("first_channel"), "orders", "first_order_at",
        "last_order_at", "revenue_usd", "margin_usd", "refunds_usd", "chats")
    return write_snapshot(summary, snapshot_path(spark, "customer_summary", out_root))


CUSTOMER_SUMMARY_SQL = f"""
WITH u AS (SELECT user_id FROM users UNION SELECT user_id FROM website_sessions),
v AS (SELECT user_id, COUNT(*) AS sessions, MIN(created_at) AS first_at, MAX(created_at) AS last_at,
        MIN(website_session_id) AS first_id FROM website_sessions GROUP BY 1),
o AS (SELECT s.user_id, COUNT(*) AS orders, MIN(o.created_at) AS first_at, MAX(o.created_at) AS last_at,
        SUM(o.price_usd) AS revenue, SUM(o.price_usd - o.cogs_usd) AS margin
      FROM shop_orders o JOIN website_sessions s ON s.website_session_id = o.website_session_id GROUP BY 1),
r AS (SELECT s.user_id, SUM(r.refund_amount_usd) AS refunds FROM order_item_refunds r
      JOIN order_items i ON i.order_item_id = r.order_item_id JOIN shop_orders o ON o.order_id = i.order_id
      JOIN website_sessions s ON s.website_session_id = o.website_session_id GROUP BY 1),
c AS (SELECT user_id, COUNT(*) AS chats FROM chat_sessions GROUP BY 1)
SELECT u.user_id, COALESCE(v.sessions, 0)::BIGINT AS sessions, v.first_at AS first_visit_at, v.last_at AS last_visit_at,
  (SELECT {CHANNEL_SQL} FROM website_sessions s WHERE s.website_session_id = v.first_id) AS first_channel,
  COALESCE(o.orders, 0)::BIGINT AS orders, o.first_at AS first_order_at, o.last_at AS last_order_at,
  COALESCE(o.revenue, 0)::DOUBLE AS revenue_usd, COALESCE(o.margin, 0)::DOUBLE AS margin_usd,
  COALESCE(r.refunds, 0)::DOUBLE AS refunds_usd, COALESCE(c.chats, 0)::BIGINT AS chats
FROM u LEFT JOIN v USING (user_id) LEFT JOIN o USING (user_id) LEFT JOIN r USING (user_id) LEFT JOIN c USING (user_id)
"""
