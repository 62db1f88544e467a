"""Whole-history business review: quarterly volume, efficiency and channel mix.

Sessions are bucketed by their own ``created_at``; their orders follow them
(an order is dated by its session here). No time filter is applied and an
incomplete last quarter is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight import config as c
from shopsight.functions import channels
from shopsight.functions.metrics import count_where, money_ratio, ratio
from shopsight.functions.time import month_of, quarter_of, year_of
from shopsight.operators.pivot import segment_pivot
from shopsight.operators.products import cross_sell, product_sales
from shopsight.operators.sessions import conversion_metrics, order_facts, session_facts
from shopsight.plans import sqltext as q
from shopsight.plans.common import tables_of


def _quarter_key():
    return [year_of("created_at").alias("yr"), quarter_of("created_at").alias("qtr")]


def _quarterly(spark: SparkSession, source) -> DataFrame:
    t = tables_of(spark, source)
    sessions = t.website_sessions.select("website_session_id", "created_at")
    facts = session_facts(sessions, t.shop_orders)
    return conversion_metrics(facts, _quarter_key())


def quarterly_volume(spark: SparkSession, source) -> DataFrame:
    """Sessions and their orders per year and quarter of the session."""
    m = _quarterly(spark, source)
    return m.select("yr", "qtr", "sessions", "orders").orderBy("yr", "qtr")


def quarterly_efficiency(spark: SparkSession, source) -> DataFrame:
    """Quarterly conversion, revenue per order and revenue per session."""
    m = _quarterly(spark, source)
    return m.select(
        "yr",
        "qtr",
        ratio("orders", "sessions").alias("session_to_order_conv_rate"),
        money_ratio("revenue", "orders").alias("revenue_per_order"),
        money_ratio("revenue", "sessions").alias("revenue_per_session"),
    ).orderBy("yr", "qtr")


def _channel_quarters(spark: SparkSession, source) -> DataFrame:
    t = tables_of(spark, source)
    sessions = t.website_sessions.select(
        "website_session_id", "created_at", "utm_source", "utm_campaign", "http_referer"
    )
    facts = session_facts(sessions, t.shop_orders)
    segments = {label: pred() for label, pred in channels.REVIEW_CHANNELS}
    return segment_pivot(facts, _quarter_key(), segments, {"orders": F.col("orders"), "sessions": None})


def quarterly_channel_orders(spark: SparkSession, source) -> DataFrame:
    """Orders per quarter of the sessions of five marketing channels."""
    p = _channel_quarters(spark, source)
    cols = [F.coalesce(F.col(f"{label}_orders"), F.lit(0)).cast("bigint").alias(f"{label}_orders")
            for label, _ in channels.REVIEW_CHANNELS]
    return p.select("yr", "qtr", *cols).orderBy("yr", "qtr")


def quarterly_channel_conversion(spark: SparkSession, source) -> DataFrame:
    """Per quarter, each channel's orders over its own sessions."""
    p = _channel_quarters(spark, source)
    cols = [ratio(F.coalesce(F.col(f"{label}_orders"), F.lit(0)), f"{label}_sessions").alias(f"{label}_conv_rt")
            for label, _ in channels.REVIEW_CHANNELS]
    return p.select("yr", "qtr", *cols).orderBy("yr", "qtr")


def monthly_product_margin(spark: SparkSession, source) -> DataFrame:
    """Monthly revenue and margin per product and in total, by month of the item sale."""
    items = tables_of(spark, source).order_items
    sales = product_sales(items, [year_of("created_at").alias("yr"), month_of("created_at").alias("mo")],
                          c.PRODUCT_LABELS)
    return sales.drop("number_of_sales").orderBy("yr", "mo")


def monthly_catalog_clickthrough(spark: SparkSession, source) -> DataFrame:
    """Per month of the ``/products`` view: sessions there, those that clicked further, and orders.

    A session clicked further when its highest pageview id exceeds its first
    catalog view of the month, so no pageview is compared with another.
    """
    t = tables_of(spark, source)
    pv = t.website_pageviews
    anchors = (pv.where(F.col("pageview_url") == c.PRODUCTS)
               .groupBy(year_of("created_at").alias("yr"), month_of("created_at").alias("mo"), "website_session_id")
               .agg(F.min("website_pageview_id").alias("_anchor")))
    last_pv = pv.groupBy("website_session_id").agg(F.max("website_pageview_id").alias("_last_pv"))
    rows = (anchors.join(last_pv, "website_session_id")
            .join(order_facts(t.shop_orders).select("website_session_id", "orders"), "website_session_id", "left"))
    m = rows.groupBy("yr", "mo").agg(
        F.count(F.lit(1)).alias("sessions_to_product_page"),
        count_where(F.col("_last_pv") > F.col("_anchor")).alias("clicked_to_next_page"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
    )
    return m.select(
        "yr", "mo", "sessions_to_product_page", "clicked_to_next_page",
        ratio("clicked_to_next_page", "sessions_to_product_page").alias("clickthrough_rt"),
        "orders", ratio("orders", "sessions_to_product_page").alias("products_to_order_rt"),
    ).orderBy("yr", "mo")


def _cross_sell_orders(t, start: str):
    return t.shop_orders.where(F.col("created_at") > F.lit(start).cast("timestamp_ntz"))


def _cross_sold_items(t):
    return t.order_items.where(F.col("is_primary_item") == 0)


def cross_sell_pairs(spark: SparkSession, source, start: str = "2014-12-05") -> DataFrame:
    """Each order after ``start`` with each of its cross-sold (non-primary) items, or NULL."""
    t = tables_of(spark, source)
    orders = _cross_sell_orders(t, start).select("order_id", "primary_product_id", F.col("created_at").alias("ordered_at"))
    items = _cross_sold_items(t).select("order_id", F.col("product_id").alias("cross_sell_product_id"))
    return orders.join(items, "order_id", "left").select(
        "order_id", "primary_product_id", "ordered_at", "cross_sell_product_id")


def cross_sell_matrix(spark: SparkSession, source, start: str = "2014-12-05") -> DataFrame:
    """How often each primary product sells with each add-on product, orders after ``start``."""
    t = tables_of(spark, source)
    return cross_sell(_cross_sell_orders(t, start), _cross_sold_items(t)).orderBy("primary_product_id")


def cross_sell_attach_rates(spark: SparkSession, source, start: str = "2014-12-05") -> DataFrame:
    """How often each add-on product, whatever it is, sells with each primary product, orders after ``start``."""
    t = tables_of(spark, source)
    orders = _cross_sell_orders(t, start).select("order_id", "primary_product_id")
    totals = orders.groupBy("primary_product_id").agg(F.count(F.lit(1)).alias("total_orders"))
    items = _cross_sold_items(t).select("order_id", F.col("product_id").alias("addon_product_id")).distinct()
    sold = orders.join(items, "order_id").groupBy("primary_product_id", "addon_product_id").agg(
        F.count(F.lit(1)).alias("addon_orders"))
    return totals.join(sold, "primary_product_id", "left").select(
        "primary_product_id", "addon_product_id", "total_orders", F.coalesce("addon_orders", F.lit(0)).alias("addon_orders"),
        ratio(F.coalesce("addon_orders", F.lit(0)), "total_orders").alias("attach_rt"),
    ).orderBy("primary_product_id", "addon_product_id")


CROSS_SELL_ATTACH_RATES_SQL = f"""
WITH o AS (SELECT order_id, primary_product_id FROM shop_orders WHERE created_at > TIMESTAMP '2014-12-05'),
t AS (SELECT primary_product_id, COUNT(*) AS n FROM o GROUP BY 1),
a AS (SELECT primary_product_id, product_id, COUNT(DISTINCT order_id) AS k
      FROM o JOIN order_items i USING (order_id) WHERE is_primary_item = 0 GROUP BY 1, 2)
SELECT t.primary_product_id, a.product_id AS addon_product_id, n::BIGINT AS total_orders,
       COALESCE(k, 0)::BIGINT AS addon_orders, {q.rate('COALESCE(k, 0)', 'n')} AS attach_rt
FROM t LEFT JOIN a ON a.primary_product_id = t.primary_product_id
"""


_QUARTER_BASE = f"""
  SELECT year(s.created_at) AS yr, quarter(s.created_at) AS qtr,
         COUNT(DISTINCT s.website_session_id) AS sessions,
         COUNT(DISTINCT o.order_id) AS orders,
         SUM(o.price_usd) AS revenue
  FROM website_sessions s LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
  GROUP BY 1, 2
"""

QUARTERLY_VOLUME_SQL = f"""
SELECT yr::BIGINT AS yr, qtr::BIGINT AS qtr, sessions::BIGINT AS sessions, orders::BIGINT AS orders
FROM ({_QUARTER_BASE}) ORDER BY yr, qtr
"""

QUARTERLY_EFFICIENCY_SQL = f"""
SELECT yr::BIGINT AS yr, qtr::BIGINT AS qtr,
       {q.rate('orders', 'sessions')} AS session_to_order_conv_rate,
       {q.money_rate('revenue', 'orders')} AS revenue_per_order,
       {q.money_rate('revenue', 'sessions')} AS revenue_per_session
FROM ({_QUARTER_BASE}) ORDER BY yr, qtr
"""

_CHANNEL_CASES = {
    "gsearch_nonbrand": "s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'",
    "bsearch_nonbrand": "s.utm_source = 'bsearch' AND s.utm_campaign = 'nonbrand'",
    "brand_search": "s.utm_campaign = 'brand'",
    "organic_search": "s.utm_source IS NULL AND s.http_referer IS NOT NULL",
    "direct_type_in": "s.utm_source IS NULL AND s.http_referer IS NULL",
}

_CHANNEL_BASE = (
    "SELECT year(s.created_at) AS yr, quarter(s.created_at) AS qtr, "
    + ", ".join(
        f"COUNT(DISTINCT CASE WHEN {cond} THEN o.order_id END) AS {k}_o, "
        f"COUNT(DISTINCT CASE WHEN {cond} THEN s.website_session_id END) AS {k}_s"
        for k, cond in _CHANNEL_CASES.items()
    )
    + " FROM website_sessions s LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id"
    " GROUP BY 1, 2"
)

QUARTERLY_CHANNEL_ORDERS_SQL = (
    "SELECT yr::BIGINT AS yr, qtr::BIGINT AS qtr, "
    + ", ".join(f"{k}_o::BIGINT AS {k}_orders" for k in _CHANNEL_CASES)
    + f" FROM ({_CHANNEL_BASE}) ORDER BY yr, qtr"
)

QUARTERLY_CHANNEL_CONVERSION_SQL = (
    "SELECT yr::BIGINT AS yr, qtr::BIGINT AS qtr, "
    + ", ".join(f"{q.rate(k + '_o', k + '_s')} AS {k}_conv_rt" for k in _CHANNEL_CASES)
    + f" FROM ({_CHANNEL_BASE}) ORDER BY yr, qtr"
)

_NAMES = {1: "mrfuzzy", 2: "lovebear", 3: "birthdaybear", 4: "minibear"}

MONTHLY_PRODUCT_MARGIN_SQL = (
    "SELECT year(created_at)::BIGINT AS yr, month(created_at)::BIGINT AS mo, "
    + ", ".join(
        f"SUM(CASE WHEN product_id = {n} THEN price_usd END)::DOUBLE AS {k}_rev, "
        f"SUM(CASE WHEN product_id = {n} THEN price_usd - cogs_usd END)::DOUBLE AS {k}_marg"
        for n, k in _NAMES.items()
    )
    + ", SUM(price_usd)::DOUBLE AS total_revenue, SUM(price_usd - cogs_usd)::DOUBLE AS total_margin"
    " FROM order_items GROUP BY 1, 2 ORDER BY 1, 2"
)

MONTHLY_CATALOG_CLICKTHROUGH_SQL = f"""
WITH a AS (SELECT year(created_at) AS yr, month(created_at) AS mo, website_session_id, website_pageview_id
           FROM website_pageviews WHERE pageview_url = '/products'),
f AS (SELECT a.yr, a.mo, a.website_session_id,
             MAX(CASE WHEN p.website_pageview_id IS NOT NULL THEN 1 ELSE 0 END) AS clicked
      FROM a LEFT JOIN website_pageviews p
        ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.website_pageview_id
      GROUP BY 1, 2, 3),
g AS (SELECT f.yr, f.mo, COUNT(DISTINCT f.website_session_id) AS n, SUM(f.clicked) AS c,
             SUM((SELECT COUNT(*) FROM shop_orders o WHERE o.website_session_id = f.website_session_id)) AS ords
      FROM f GROUP BY 1, 2)
SELECT yr::BIGINT AS yr, mo::BIGINT AS mo, n::BIGINT AS sessions_to_product_page, c::BIGINT AS clicked_to_next_page,
       {q.rate('c', 'n')} AS clickthrough_rt, ords::BIGINT AS orders, {q.rate('ords', 'n')} AS products_to_order_rt
FROM g
"""

CROSS_SELL_PAIRS_SQL = """
SELECT o.order_id, o.primary_product_id, o.created_at AS ordered_at, i.product_id AS cross_sell_product_id
FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.order_id AND i.is_primary_item = 0
WHERE o.created_at > TIMESTAMP '2014-12-05'
"""

CROSS_SELL_MATRIX_SQL = (
    "WITH p AS (" + CROSS_SELL_PAIRS_SQL + ") SELECT primary_product_id, COUNT(DISTINCT order_id)::BIGINT AS total_orders, "
    + ", ".join(f"COUNT(DISTINCT CASE WHEN cross_sell_product_id = {n} THEN order_id END)::BIGINT AS _xsold_p{n}"
                for n in _NAMES)
    + ", "
    + ", ".join(q.rate(f"COUNT(DISTINCT CASE WHEN cross_sell_product_id = {n} THEN order_id END)",
                       "COUNT(DISTINCT order_id)") + f" AS p{n}_xsell_rt" for n in _NAMES)
    + " FROM p GROUP BY 1"
)
