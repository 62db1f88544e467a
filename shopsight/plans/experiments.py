"""A/B tests: the landing-page test (``/home`` vs ``/lander-1``) and the billing-page
test (``/billing`` vs ``/billing-2``), their funnels, and the value of each change.

Lift reports are one-row results computed from the reported rates and volumes
of the other reports in the same lazy plan; the test boundaries (first
treatment view, last control session) are derived from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight import config as c
from shopsight.functions.channels import is_gsearch_nonbrand
from shopsight.functions.metrics import money_ratio, ratio
from shopsight.functions.time import before, in_window
from shopsight.operators.experiments import conversion_gain, lift, revenue_gain, variant_metrics
from shopsight.operators.paths import distinct_pageviews, funnel_flags, funnel_rates, funnel_summary, page_flags
from shopsight.operators.sessions import order_facts
from shopsight.plans import sqltext as q
from shopsight.plans.common import tables_of
from shopsight.plans.website import BILLING_VERSION_VIEWS, billing_version_views, lander_test_landings

SESSION = "website_session_id"
PV = "website_pageview_id"
TEST_END = "2012-07-28"
REVIEW_END = "2012-11-27"

LANDER_PAGES = {
    "homepage": c.HOME,
    "custom_lander": c.LANDER_1,
    "products_page": c.PRODUCTS,
    "mrfuzzy_page": c.MRFUZZY,
    "cart_page": c.CART,
    "shipping_page": c.SHIPPING,
    "billing_page": c.BILLING,
    "thankyou_page": c.THANK_YOU,
}
LANDER_STEPS = ["products", "mrfuzzy", "cart", "shipping", "billing", "thankyou"]


def lander_test_conversion(spark: SparkSession, source, end: str = TEST_END, test_start_id=None) -> DataFrame:
    """Order conversion of ``/home`` and ``/lander-1`` landings in the GN lander test."""
    t = tables_of(spark, source)
    kept = lander_test_landings(spark, source, end, strict=False, test_start_id=test_start_id)
    m = variant_metrics(kept, t.shop_orders, "landing_page")
    return m.select("landing_page", "sessions", "orders", ratio("orders", "sessions").alias("conv_rate"))


def _last_control_session(t, end: str):
    home_sessions = (t.website_pageviews.where(F.col("pageview_url") == c.HOME)
                     .select(SESSION).distinct())
    gn = t.website_sessions.where(is_gsearch_nonbrand() & before("created_at", end)).select(SESSION)
    return gn.join(home_sessions, SESSION, "left_semi").agg(
        F.max(SESSION).alias("most_recent_gsearch_nonbrand_home_pageview"))


def lander_last_control_session(spark: SparkSession, source, end: str = REVIEW_END) -> DataFrame:
    """Highest GN session id (before ``end``) that still viewed ``/home``."""
    return _last_control_session(tables_of(spark, source), end)


def _sessions_since(t, end: str) -> DataFrame:
    last = _last_control_session(t, end).select("most_recent_gsearch_nonbrand_home_pageview").scalar()
    gn = t.website_sessions.where(is_gsearch_nonbrand() & before("created_at", end))
    return gn.agg(F.coalesce(F.sum(F.when(F.col(SESSION) > last, F.lit(1))), F.lit(0)).cast("bigint")
                  .alias("sessions_since_test"))


def lander_sessions_since_test(spark: SparkSession, source, end: str = REVIEW_END) -> DataFrame:
    """GN sessions after the last ``/home`` session, i.e. since the switch to the lander."""
    return _sessions_since(tables_of(spark, source), end)


def lander_test_lift(spark: SparkSession, source) -> DataFrame:
    """Incremental orders of the new lander: conversion lift times sessions since the switch."""
    t = tables_of(spark, source)
    conv = lander_test_conversion(spark, source)
    return lift(conv, "landing_page", "conv_rate", c.HOME, c.LANDER_1, _sessions_since(t, REVIEW_END),
                "sessions_since_test",
                ("control_rate", "treatment_rate", "lift", "sessions_since_test", "incremental_orders"))


def _lander_test_sessions(t, start: str, end: str) -> DataFrame:
    window = in_window("created_at", start, end, "neither")
    return t.website_sessions.where(is_gsearch_nonbrand() & window).select(SESSION)


def lander_funnel_pageviews(spark: SparkSession, source, start: str = "2012-06-19", end: str = TEST_END) -> DataFrame:
    """Eight page flags on each pageview of the GN sessions of the lander test window."""
    t = tables_of(spark, source)
    sessions = _lander_test_sessions(t, start, end)
    pv = distinct_pageviews(t.website_pageviews.join(sessions, SESSION, "left_semi")).select(SESSION, "pageview_url")
    rows = sessions.join(pv, SESSION, "left")
    return page_flags(rows, LANDER_PAGES).orderBy(SESSION, "pageview_url")


def lander_funnel_counts(spark: SparkSession, source, start: str = "2012-06-19", end: str = TEST_END,
                         fallback: str = c.FALLBACK_SEGMENT) -> DataFrame:
    """Funnel counts per lander segment (saw ``/home``, else saw ``/lander-1``, else fallback)."""
    t = tables_of(spark, source)
    steps = {"home": [c.HOME], "lander": [c.LANDER_1], "products": [c.PRODUCTS], "mrfuzzy": [c.MRFUZZY],
             "cart": [c.CART], "shipping": [c.SHIPPING], "billing": [c.BILLING], "thankyou": [c.THANK_YOU]}
    flags = funnel_flags(t.website_pageviews, steps)
    per_session = _lander_test_sessions(t, start, end).join(flags, SESSION, "left").fillna(0, subset=list(steps))
    seg = (F.when(F.col("home") == 1, F.lit("saw_homepage"))
           .when(F.col("lander") == 1, F.lit("saw_custom_lander"))
           .otherwise(F.lit(fallback)))
    return funnel_summary(per_session.withColumn("segment", seg), LANDER_STEPS, by=["segment"])


def lander_funnel_rates(spark: SparkSession, source, start: str = "2012-06-19", end: str = TEST_END,
                        fallback: str = c.FALLBACK_SEGMENT) -> DataFrame:
    """Step-to-step click rates per lander segment."""
    counts = lander_funnel_counts(spark, source, start, end, fallback)
    return funnel_rates(
        counts, [f"to_{s}" for s in LANDER_STEPS],
        ["lander_click_rt", "products_click_rt", "mrfuzzy_click_rt", "cart_click_rt",
         "shipping_click_rt", "billing_click_rt"],
        keys=["segment"],
    )


def _billing_test_views(t, start: str, end: str) -> DataFrame:
    return t.website_pageviews.where(
        F.col("pageview_url").isin(c.BILLING, c.BILLING_2) & in_window("created_at", start, end, "neither"))


def _billing_revenue(spark, source, start, end, per_view: bool) -> DataFrame:
    t = tables_of(spark, source)
    views = _billing_test_views(t, start, end).withColumnRenamed("pageview_url", "billing_version_seen")
    if per_view:
        per_session = views.groupBy("billing_version_seen", SESSION).agg(F.count(F.lit(1)).alias("_views"))
        facts = per_session.join(order_facts(t.shop_orders).select(SESSION, "revenue"), SESSION, "left")
        m = facts.groupBy("billing_version_seen").agg(
            F.count(F.lit(1)).alias("sessions"), F.sum(F.col("revenue") * F.col("_views")).alias("revenue"))
    else:
        m = variant_metrics(views, t.shop_orders, "billing_version_seen")
    return m.select("billing_version_seen", "sessions",
                    money_ratio("revenue", "sessions").alias("revenue_per_billing_page_seen"))


def billing_test_revenue(spark: SparkSession, source, start: str = "2012-09-10", end: str = "2012-11-10") -> DataFrame:
    """Revenue per session for each billing page version (each session counted once)."""
    return _billing_revenue(spark, source, start, end, per_view=False)


def billing_test_revenue_as_written(spark: SparkSession, source, start: str = "2012-09-10",
                                    end: str = "2012-11-10") -> DataFrame:
    """Revenue per billing session as the original script sums it: once per billing view row."""
    return _billing_revenue(spark, source, start, end, per_view=True)


def _recent_billing(t, start: str, end: str) -> DataFrame:
    return t.website_pageviews.where(
        F.col("pageview_url").isin(c.BILLING, c.BILLING_2) & in_window("created_at", start, end, "both"))


def billing_recent_sessions(spark: SparkSession, source, start: str = "2012-10-27", end: str = REVIEW_END) -> DataFrame:
    """Sessions that reached either billing page in the month before ``end``."""
    views = _recent_billing(tables_of(spark, source), start, end)
    return views.select(SESSION).distinct().agg(F.count(F.lit(1)).alias("billing_sessions_past_month"))


def billing_recent_sessions_as_written(spark: SparkSession, source, start: str = "2012-10-27",
                                       end: str = REVIEW_END) -> DataFrame:
    """Recent billing volume as the original script counts it: billing pageview rows."""
    views = _recent_billing(tables_of(spark, source), start, end)
    return views.agg(F.count(F.lit(1)).alias("billing_sessions_past_month"))


def billing_test_lift(spark: SparkSession, source) -> DataFrame:
    """Value of ``/billing-2``: revenue lift per billing session times recent billing sessions."""
    rev = billing_test_revenue(spark, source)
    recent = billing_recent_sessions(spark, source)
    return lift(rev, "billing_version_seen", "revenue_per_billing_page_seen", c.BILLING, c.BILLING_2,
                recent, "billing_sessions_past_month",
                ("control_revenue", "treatment_revenue", "lift", "billing_sessions", "incremental_revenue"))


def _both_tests(spark: SparkSession, source, gain) -> DataFrame:
    """``gain`` of the landing-page and of the billing-page test, one row each."""
    t = tables_of(spark, source)
    landings = lander_test_landings(spark, source, TEST_END, strict=False)
    billings = billing_version_views(spark, source, "2012-11-10")
    gains = [gain(landings, t.shop_orders, "landing_page", c.HOME, c.LANDER_1).withColumn("test", F.lit("landing_page")),
             gain(billings, t.shop_orders, "pageview_url", c.BILLING, c.BILLING_2).withColumn("test", F.lit("billing_page"))]
    return gains[0].unionByName(gains[1]).select("test", *gains[0].columns[:-1])


def experiment_confidence(spark: SparkSession, source) -> DataFrame:
    """Conversion of both sides of the landing-page and billing-page tests, and the gain
    with its 95% confidence interval."""
    return _both_tests(spark, source, conversion_gain)


def experiment_revenue_confidence(spark: SparkSession, source) -> DataFrame:
    """Revenue per session of both sides of the same tests, and the gain with its 95% interval."""
    return _both_tests(spark, source, revenue_gain)


# --- DuckDB statements of the expected results -------------------------------------------

_LANDER_LANDED = f"""
WITH x AS (SELECT MIN(website_pageview_id) AS x FROM website_pageviews WHERE pageview_url = '/lander-1'),
s AS (SELECT website_session_id FROM website_sessions WHERE {q.GN} AND created_at < TIMESTAMP '2012-07-28'),
firsts AS (
  SELECT p.website_session_id, MIN(p.website_pageview_id) AS first_pv
  FROM website_pageviews p JOIN s USING (website_session_id), x
  WHERE p.website_pageview_id >= x.x GROUP BY 1),
landed AS (
  SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
  FROM firsts f JOIN website_pageviews p ON p.website_pageview_id = f.first_pv
  WHERE p.pageview_url IN ('/home', '/lander-1')),
conv AS (
  SELECT l.landing_page, COUNT(DISTINCT l.website_session_id)::BIGINT AS sessions,
         COUNT(DISTINCT o.order_id)::BIGINT AS orders,
         {q.rate('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT l.website_session_id)')} AS conv_rate
  FROM landed l LEFT JOIN shop_orders o ON o.website_session_id = l.website_session_id GROUP BY 1)
"""

LANDER_TEST_CONVERSION_SQL = _LANDER_LANDED + "SELECT * FROM conv"

_LAST_HOME = f"""
  SELECT MAX(s.website_session_id) AS v FROM website_sessions s
  WHERE {q.GN} AND s.created_at < TIMESTAMP '2012-11-27'
    AND EXISTS (SELECT 1 FROM website_pageviews p
                WHERE p.website_session_id = s.website_session_id AND p.pageview_url = '/home')
"""

LANDER_LAST_CONTROL_SESSION_SQL = f"""
SELECT v::BIGINT AS most_recent_gsearch_nonbrand_home_pageview FROM ({_LAST_HOME})
"""

_SINCE = f"""
SELECT COUNT(CASE WHEN s.website_session_id > l.v THEN 1 END)::BIGINT AS sessions_since_test
FROM website_sessions s, ({_LAST_HOME}) l
WHERE {q.GN} AND s.created_at < TIMESTAMP '2012-11-27'
"""

LANDER_SESSIONS_SINCE_TEST_SQL = _SINCE

LANDER_TEST_LIFT_SQL = _LANDER_LANDED + f"""
, r AS (SELECT MAX(CASE WHEN landing_page = '/home' THEN conv_rate END) AS c,
               MAX(CASE WHEN landing_page = '/lander-1' THEN conv_rate END) AS t FROM conv),
n AS ({_SINCE})
SELECT r.c AS control_rate, r.t AS treatment_rate, r.t - r.c AS lift, n.sessions_since_test,
       ((r.t - r.c) * n.sessions_since_test)::DOUBLE AS incremental_orders
FROM r, n
"""

_LANDER_SESSIONS = f"""
WITH s AS (SELECT website_session_id FROM website_sessions
           WHERE {q.GN} AND created_at > TIMESTAMP '2012-06-19' AND created_at < TIMESTAMP '2012-07-28'),
pv AS (SELECT s.website_session_id, p.pageview_url
       FROM s LEFT JOIN (SELECT DISTINCT * FROM website_pageviews) p USING (website_session_id))
"""

LANDER_FUNNEL_PAGEVIEWS_SQL = _LANDER_SESSIONS + "SELECT website_session_id, pageview_url, " + ", ".join(
    f"(CASE WHEN pageview_url = '{url}' THEN 1 ELSE 0 END)::BIGINT AS {name}" for name, url in LANDER_PAGES.items()
) + " FROM pv ORDER BY website_session_id, pageview_url"

_LANDER_SEGMENTS = _LANDER_SESSIONS + ", f AS (SELECT website_session_id, " + ", ".join(
    f"MAX(CASE WHEN pageview_url = '{url}' THEN 1 ELSE 0 END) AS {name}" for name, url in LANDER_PAGES.items()
) + """ FROM pv GROUP BY 1),
g AS (SELECT CASE WHEN homepage = 1 THEN 'saw_homepage' WHEN custom_lander = 1 THEN 'saw_custom_lander'
                  ELSE 'uh oh... check logic' END AS segment, * FROM f),
cnt AS (SELECT segment, COUNT(DISTINCT website_session_id)::BIGINT AS sessions,
  COUNT(DISTINCT CASE WHEN products_page = 1 THEN website_session_id END)::BIGINT AS to_products,
  COUNT(DISTINCT CASE WHEN mrfuzzy_page = 1 THEN website_session_id END)::BIGINT AS to_mrfuzzy,
  COUNT(DISTINCT CASE WHEN cart_page = 1 THEN website_session_id END)::BIGINT AS to_cart,
  COUNT(DISTINCT CASE WHEN shipping_page = 1 THEN website_session_id END)::BIGINT AS to_shipping,
  COUNT(DISTINCT CASE WHEN billing_page = 1 THEN website_session_id END)::BIGINT AS to_billing,
  COUNT(DISTINCT CASE WHEN thankyou_page = 1 THEN website_session_id END)::BIGINT AS to_thankyou
  FROM g GROUP BY 1)
"""

LANDER_FUNNEL_COUNTS_SQL = _LANDER_SEGMENTS + "SELECT * FROM cnt"

LANDER_FUNNEL_RATES_SQL = _LANDER_SEGMENTS + f"""
SELECT segment, {q.rate('to_products', 'sessions')} AS lander_click_rt,
  {q.rate('to_mrfuzzy', 'to_products')} AS products_click_rt, {q.rate('to_cart', 'to_mrfuzzy')} AS mrfuzzy_click_rt,
  {q.rate('to_shipping', 'to_cart')} AS cart_click_rt, {q.rate('to_billing', 'to_shipping')} AS shipping_click_rt,
  {q.rate('to_thankyou', 'to_billing')} AS billing_click_rt
FROM cnt
"""

_BILLING_TEST = """
WITH v AS (SELECT * FROM website_pageviews WHERE pageview_url IN ('/billing', '/billing-2')
           AND created_at > TIMESTAMP '2012-09-10' AND created_at < TIMESTAMP '2012-11-10'),
vs AS (SELECT DISTINCT pageview_url, website_session_id FROM v)
"""

_BILLING_REVENUE = _BILLING_TEST + f""",
rev AS (SELECT vs.pageview_url AS billing_version_seen, COUNT(DISTINCT vs.website_session_id)::BIGINT AS sessions,
        {q.money_rate('SUM(o.price_usd)', 'COUNT(DISTINCT vs.website_session_id)')} AS revenue_per_billing_page_seen
        FROM vs LEFT JOIN shop_orders o ON o.website_session_id = vs.website_session_id GROUP BY 1)
"""

BILLING_TEST_REVENUE_SQL = _BILLING_REVENUE + "SELECT * FROM rev"

BILLING_TEST_REVENUE_AS_WRITTEN_SQL = _BILLING_TEST + f"""
SELECT v.pageview_url AS billing_version_seen, COUNT(DISTINCT v.website_session_id)::BIGINT AS sessions,
       {q.money_rate('SUM(o.price_usd)', 'COUNT(DISTINCT v.website_session_id)')} AS revenue_per_billing_page_seen
FROM v LEFT JOIN shop_orders o ON o.website_session_id = v.website_session_id GROUP BY 1
"""

_RECENT = """
SELECT COUNT(DISTINCT website_session_id)::BIGINT AS billing_sessions_past_month FROM website_pageviews
WHERE pageview_url IN ('/billing', '/billing-2')
  AND created_at BETWEEN TIMESTAMP '2012-10-27' AND TIMESTAMP '2012-11-27'
"""

BILLING_RECENT_SESSIONS_SQL = _RECENT

BILLING_RECENT_SESSIONS_AS_WRITTEN_SQL = """
SELECT COUNT(*)::BIGINT AS billing_sessions_past_month FROM website_pageviews
WHERE pageview_url IN ('/billing', '/billing-2')
  AND created_at BETWEEN TIMESTAMP '2012-10-27' AND TIMESTAMP '2012-11-27'
"""

BILLING_TEST_LIFT_SQL = _BILLING_REVENUE + f"""
, r AS (SELECT MAX(CASE WHEN billing_version_seen = '/billing' THEN revenue_per_billing_page_seen END) AS c,
               MAX(CASE WHEN billing_version_seen = '/billing-2' THEN revenue_per_billing_page_seen END) AS t FROM rev),
n AS ({_RECENT})
SELECT r.c AS control_revenue, r.t AS treatment_revenue, r.t - r.c AS lift,
       n.billing_sessions_past_month AS billing_sessions,
       ((r.t - r.c) * n.billing_sessions_past_month)::DOUBLE AS incremental_revenue
FROM r, n
"""

_GAIN = """
SELECT '{test}' AS test, *, pt - pc AS lift, pt - pc - 1.96 * e AS lift_low, pt - pc + 1.96 * e AS lift_high
FROM (SELECT *, sqrt(pc * (1 - pc) / control_sessions + pt * (1 - pt) / treatment_sessions) AS e
      FROM (SELECT *, control_converted::DOUBLE / NULLIF(control_sessions, 0) AS pc,
                   treatment_converted::DOUBLE / NULLIF(treatment_sessions, 0) AS pt
            FROM (SELECT COUNT(DISTINCT x.sid) FILTER (WHERE x.url = '{control}') AS control_sessions,
                         COUNT(DISTINCT o.website_session_id) FILTER (WHERE x.url = '{control}') AS control_converted,
                         COUNT(DISTINCT x.sid) FILTER (WHERE x.url = '{treatment}') AS treatment_sessions,
                         COUNT(DISTINCT o.website_session_id) FILTER (WHERE x.url = '{treatment}') AS treatment_converted
                  FROM ({exposed}) x LEFT JOIN shop_orders o ON o.website_session_id = x.sid)))
"""
_LANDING_GAIN = _GAIN.format(test="landing_page", control=c.HOME, treatment=c.LANDER_1,
                             exposed=_LANDER_LANDED + "SELECT website_session_id AS sid, landing_page AS url FROM landed")
_BILLING_GAIN = _GAIN.format(test="billing_page", control=c.BILLING, treatment=c.BILLING_2,
                             exposed=BILLING_VERSION_VIEWS + "SELECT website_session_id AS sid, pageview_url AS url FROM v")

EXPERIMENT_CONFIDENCE_SQL = f"""
SELECT test, control_sessions, control_converted, treatment_sessions, treatment_converted, lift, lift_low, lift_high
FROM ({_LANDING_GAIN} UNION ALL {_BILLING_GAIN})
"""
