"""Visits as a whole: one summary row per visit, the flow from page to page, and the
marketing channels that brought the buyers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight import config as c
from shopsight.functions.channels import REPEAT_CHANNEL_RULES, classify_channel
from shopsight.functions.metrics import money, ratio
from shopsight.functions.time import month_start
from shopsight.operators.paths import distinct_pageviews
from shopsight.operators.sequence import DEFAULT_BLOCK, later_aggregate, ordered_steps, successions
from shopsight.operators.sessions import order_facts
from shopsight.plans import sqltext as q
from shopsight.plans.common import tables_of
from shopsight.sources.snapshots import snapshot_path, write_snapshot
from shopsight.sources.tables import ShopTables

SESSION = "website_session_id"
PV = "website_pageview_id"
USER = "user_id"

#: The steps that a visit's summary flags, and the pages that count as each.
VISIT_STEPS = {
    "saw_products": [c.PRODUCTS],
    "saw_product_page": ["/the-original-mr-fuzzy", "/the-forever-love-bear", "/the-birthday-party-panda",
                         "/the-pocket-travel-bear"],
    "saw_cart": [c.CART],
    "saw_shipping": [c.SHIPPING],
    "saw_billing": [c.BILLING, c.BILLING_2],
    "saw_thankyou": [c.THANK_YOU],
}


def session_refunds(t: ShopTables) -> DataFrame:
    """Money ``refunded`` for the items of each session's orders, for sessions with any."""
    by_item = t.order_item_refunds.groupBy("order_item_id").agg(F.sum("refund_amount_usd").alias("refunded"))
    return (by_item.join(t.order_items.select("order_item_id", "order_id"), "order_item_id")
            .join(t.shop_orders.select("order_id", SESSION), "order_id")
            .groupBy(SESSION).agg(F.sum("refunded").alias("refunded")))


def session_summary(spark: SparkSession, source, out_root: str | None = None) -> DataFrame:
    """Each visit with its channel, landing and exit page, funnel steps, orders, revenue
    and refunds, written as a table.

    A refund belongs to the visit whose order holds the refunded item. Pageviews, orders
    and refunds are reduced to one row per session before they meet the sessions.
    """
    t = tables_of(spark, source)
    pages = distinct_pageviews(t.website_pageviews).groupBy(SESSION).agg(
        F.min_by("pageview_url", PV).alias("landing_page"), F.max_by("pageview_url", PV).alias("exit_page"),
        F.count(F.lit(1)).alias("pageviews"),
        *[F.max(F.col("pageview_url").isin(*urls).cast("bigint")).alias(step) for step, urls in VISIT_STEPS.items()])
    visits = (t.website_sessions.withColumn("channel_group", classify_channel(REPEAT_CHANNEL_RULES))
              .join(pages, SESSION, "left")
              .join(order_facts(t.shop_orders).select(SESSION, "orders", "revenue"), SESSION, "left")
              .join(session_refunds(t), SESSION, "left"))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    summary = visits.select(
        SESSION, "created_at", USER, "device_type", "channel_group", "landing_page", "exit_page",
        *[zero(name).cast("bigint").alias(name) for name in ("pageviews", *VISIT_STEPS, "orders")],
        money(zero("revenue")).alias("revenue_usd"), money(zero("refunded")).alias("refunds_usd"))
    return write_snapshot(summary, snapshot_path(spark, "session_summary", out_root), sort_by=["created_at"])


def site_page_flow(spark: SparkSession, source, block_size: int | None = DEFAULT_BLOCK) -> DataFrame:
    """How often each page was followed by each other page of the same session, or by none,
    and its share of all views of the page."""
    steps = successions(tables_of(spark, source).website_pageviews, [SESSION], PV, "pageview_url", block_size)
    flow = steps.groupBy(F.col("value").alias("from_url"), F.col("next_value").alias("to_url")).agg(
        F.count(F.lit(1)).alias("views"))
    total = F.sum("views").over(Window.partitionBy("from_url"))
    return flow.select("from_url", "to_url", "views", ratio("views", total).alias("share"))


def ordered_purchase_funnel(spark: SparkSession, source, block_size: int | None = DEFAULT_BLOCK) -> DataFrame:
    """By month, how many visits took each purchase step after the one before it, and the median seconds in between.

    A visit belongs to the month in which it reached the first step.
    """
    steps = list(VISIT_STEPS.values())
    number = F.coalesce(*(F.when(F.col("pageview_url").isin(*urls), F.lit(k)) for k, urls in enumerate(steps, 1)))
    views = tables_of(spark, source).website_pageviews.where(F.col("pageview_url").isin(*sum(steps, [])))
    visits = ordered_steps(views.withColumn("step", number), [SESSION], PV, "created_at", "step", len(steps), block_size)
    months = visits.select(month_start(F.col("times")[0]).alias("month"), "times", F.explode(
        F.sequence(F.lit(1), F.lit(len(steps)))).alias("step"))
    seconds = F.timestamp_diff("SECOND", F.get("times", F.col("step") - 2), F.get("times", F.col("step") - 1))
    counted = months.groupBy("month", F.col("step").cast("bigint").alias("step")).agg(
        F.count_if(F.size("times") >= F.col("step")).alias("sessions"), F.median(seconds).alias("median_seconds"))
    before = F.lag("sessions").over(Window.partitionBy("month").orderBy("step"))
    return counted.select("month", "step", "sessions", ratio("sessions", before).alias("step_rt"), "median_seconds")


def order_touches(sessions: DataFrame, orders: DataFrame, block_size: int | None = DEFAULT_BLOCK) -> DataFrame:
    """Sessions with orders: their channel, orders and revenue, the channel of the user's first
    session, and ``touches``, the number of the user's sessions up to and including this one."""
    users = sessions.groupBy(USER).agg(F.min_by("channel_group", SESSION).alias("first_channel"),
                                       F.count(F.lit(1)).alias("_visits"))
    buying = sessions.join(order_facts(orders).select(SESSION, "orders", "revenue"), SESSION)
    visits = sessions.select(USER, SESSION, F.lit(1).alias("_visit"))
    later = later_aggregate(buying, visits, [USER], SESSION, {"_later": ("_visit", "count")}, block_size)
    return later.join(users, USER).withColumn("touches", F.col("_visits") - F.col("_later")).drop("_visits", "_later")


def channel_revenue_attribution(spark: SparkSession, source, block_size: int | None = DEFAULT_BLOCK,
                                out_root: str | None = None) -> DataFrame:
    """Orders and revenue by the channel of the buyer's first visit, by that of the visit with
    the order, and revenue shared equally among all visits up to the order.

    No pairs of visits and orders are formed. An order gives each of its visits the same
    amount, so what a visit receives is the sum of these amounts over its user's orders
    from that visit on.
    """
    t = tables_of(spark, source)
    sessions = t.website_sessions.select(USER, SESSION, classify_channel(REPEAT_CHANNEL_RULES).alias("channel_group"))
    buying = write_snapshot(order_touches(sessions, t.shop_orders, block_size),
                            snapshot_path(spark, "order_touches", out_root))
    part = (F.col("revenue").cast("double") / F.col("touches")).alias("part")
    parts = buying.select(USER, SESSION, part)
    visits = sessions.join(parts.select(SESSION, F.col("part").alias("own")), SESSION, "left")
    shared = later_aggregate(visits, parts, [USER], SESSION, {"later": ("part", "sum")}, block_size)
    shared = shared.where(F.col("own").isNotNull() | F.col("later").isNotNull())

    zero = F.lit(0)
    credits = buying.select(F.col("first_channel").alias("channel_group"), F.col("orders").alias("first_orders"),
                            F.col("revenue").alias("first_revenue"), zero.alias("last_orders"),
                            zero.cast("decimal(12,2)").alias("last_revenue"), zero.cast("double").alias("shared"))
    credits = credits.union(buying.select("channel_group", zero, zero, "orders", "revenue", zero.cast("double")))
    credits = credits.union(shared.select(
        "channel_group", zero, zero, zero, zero, F.coalesce("own", F.lit(0.0)) + F.coalesce("later", F.lit(0.0))))
    return credits.groupBy("channel_group").agg(
        F.sum("first_orders").alias("first_touch_orders"), money(F.sum("first_revenue")).alias("first_touch_revenue"),
        F.sum("last_orders").alias("last_touch_orders"), money(F.sum("last_revenue")).alias("last_touch_revenue"),
        F.sum("shared").alias("shared_revenue"))


# --- DuckDB statements of the expected results -------------------------------------------

CHANNEL_SQL = """CASE
        WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com') THEN 'organic_search'
        WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
        WHEN utm_campaign = 'brand' THEN 'paid_brand'
        WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
        WHEN utm_source = 'socialbook' THEN 'paid_social' END"""

_STEP_FLAGS = ", ".join(
    f"""COALESCE((SELECT MAX(1) FROM website_pageviews p WHERE p.website_session_id = s.website_session_id
        AND p.pageview_url IN ({", ".join(f"'{u}'" for u in urls)})), 0)::BIGINT AS {step}"""
    for step, urls in VISIT_STEPS.items())

SESSION_SUMMARY_SQL = f"""
SELECT s.website_session_id, s.created_at, s.user_id, s.device_type, {CHANNEL_SQL} AS channel_group,
  (SELECT arg_min(pageview_url, website_pageview_id) FROM website_pageviews p
   WHERE p.website_session_id = s.website_session_id) AS landing_page,
  (SELECT arg_max(pageview_url, website_pageview_id) FROM website_pageviews p
   WHERE p.website_session_id = s.website_session_id) AS exit_page,
  (SELECT COUNT(DISTINCT website_pageview_id) FROM website_pageviews p
   WHERE p.website_session_id = s.website_session_id)::BIGINT AS pageviews,
  {_STEP_FLAGS},
  (SELECT COUNT(*) FROM shop_orders o WHERE o.website_session_id = s.website_session_id)::BIGINT AS orders,
  COALESCE((SELECT SUM(price_usd) FROM shop_orders o
            WHERE o.website_session_id = s.website_session_id), 0)::DOUBLE AS revenue_usd,
  COALESCE((SELECT SUM(r.refund_amount_usd) FROM order_item_refunds r
            JOIN order_items i ON i.order_item_id = r.order_item_id JOIN shop_orders o ON o.order_id = i.order_id
            WHERE o.website_session_id = s.website_session_id), 0)::DOUBLE AS refunds_usd
FROM website_sessions s
"""

SITE_PAGE_FLOW_SQL = f"""
WITH pv AS (SELECT website_pageview_id, ANY_VALUE(website_session_id) AS sid, ANY_VALUE(pageview_url) AS url
            FROM website_pageviews GROUP BY 1),
n AS (SELECT url AS from_url, LEAD(url) OVER (PARTITION BY sid ORDER BY website_pageview_id) AS to_url FROM pv),
g AS (SELECT from_url, to_url, COUNT(*)::BIGINT AS views FROM n GROUP BY 1, 2),
f AS (SELECT from_url, COUNT(*) AS total FROM n GROUP BY 1)
SELECT g.from_url, g.to_url, g.views, {q.rate('g.views', 'f.total')} AS share FROM g JOIN f USING (from_url)
"""

CHANNEL_REVENUE_ATTRIBUTION_SQL = f"""
WITH s AS (SELECT website_session_id AS sid, user_id, {CHANNEL_SQL} AS ch FROM website_sessions),
touch AS (
  SELECT o.order_id, o.price_usd::DOUBLE AS price, v.ch, v.sid = b.sid AS is_last,
         v.sid = MIN(v.sid) OVER (PARTITION BY o.order_id) AS is_first, COUNT(*) OVER (PARTITION BY o.order_id) AS n
  FROM shop_orders o JOIN s b ON b.sid = o.website_session_id JOIN s v ON v.user_id = b.user_id AND v.sid <= b.sid)
SELECT ch AS channel_group, COUNT(*) FILTER (WHERE is_first)::BIGINT AS first_touch_orders,
       COALESCE(SUM(price) FILTER (WHERE is_first), 0) AS first_touch_revenue,
       COUNT(*) FILTER (WHERE is_last)::BIGINT AS last_touch_orders,
       COALESCE(SUM(price) FILTER (WHERE is_last), 0) AS last_touch_revenue, SUM(price / n) AS shared_revenue
FROM touch GROUP BY 1
"""


def _ordered_funnel_sql() -> str:
    steps = [", ".join(f"'{u}'" for u in urls) for urls in VISIT_STEPS.values()]
    reached = ["s0 AS (SELECT DISTINCT website_session_id AS sid, -1 AS id FROM website_pageviews)"]
    for k, urls in enumerate(steps, 1):
        reached.append(f"s{k} AS (SELECT p.website_session_id AS sid, MIN(p.website_pageview_id) AS id FROM website_pageviews p "
                       f"JOIN s{k - 1} ON sid = p.website_session_id AND p.website_pageview_id > id WHERE pageview_url IN ({urls}) GROUP BY 1)")
    times = " UNION ALL ".join(f"SELECT sid, {k} AS step, created_at AS at FROM s{k} JOIN v USING (id)" for k in range(1, len(steps) + 1))
    return f"""
WITH v AS (SELECT DISTINCT website_pageview_id AS id, created_at FROM website_pageviews), {", ".join(reached)},
t AS ({times}),
g AS (SELECT CAST(date_trunc('month', f.at) AS DATE) AS month, t.step, date_diff('second', b.at, t.at) AS secs
      FROM t JOIN t f ON f.sid = t.sid AND f.step = 1 LEFT JOIN t b ON b.sid = t.sid AND b.step = t.step - 1),
n AS (SELECT month, step, COUNT(*) AS sessions, median(secs)::DOUBLE AS median_seconds FROM g GROUP BY 1, 2),
m AS (SELECT month, step::BIGINT AS step, COALESCE(sessions, 0)::BIGINT AS sessions, median_seconds
      FROM (SELECT DISTINCT month FROM n) CROSS JOIN (SELECT unnest(range(1, {len(steps) + 1})) AS step) LEFT JOIN n USING (month, step)),
w AS (SELECT *, lag(sessions) OVER (PARTITION BY month ORDER BY step) AS b FROM m)
SELECT month, step, sessions, {q.rate("sessions", "b")} AS step_rt, median_seconds FROM w
"""


ORDERED_PURCHASE_FUNNEL_SQL = _ordered_funnel_sql()
