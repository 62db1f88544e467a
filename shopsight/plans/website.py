"""Website performance: top and entry pages, bounces, lander and billing tests, funnels.

Per-session facts come from one aggregation over *all* pageviews (partial
aggregation before the shuffle), which is then joined one-to-one with the
filtered sessions. Pageview ids that mark the start of a test (the first
``/lander-1`` or ``/billing-2`` view) are derived from the data as scalar
subqueries, so they fit any data set and cost no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight import config as c
from shopsight.functions.channels import is_gsearch_nonbrand
from shopsight.functions.metrics import count_where, flag, ratio
from shopsight.functions.time import before, in_window, week_start
from shopsight.operators.paths import (
    distinct_pageviews, first_seen, funnel_flags, funnel_rates, funnel_summary, session_entries,
)
from shopsight.operators.sequence import later_aggregate
from shopsight.operators.experiments import variant_metrics
from shopsight.plans import sqltext as q
from shopsight.plans.common import tables_of

SESSION = "website_session_id"
PV = "website_pageview_id"

SITE_FUNNEL_STEPS = {
    "products": [c.PRODUCTS],
    "mrfuzzy": [c.MRFUZZY],
    "cart": [c.CART],
    "shipping": [c.SHIPPING],
    "billing": [c.BILLING],
    "order_placed": [c.THANK_YOU],
}


def site_top_pages(spark: SparkSession, source, end: str = "2012-06-09") -> DataFrame:
    """Distinct sessions per page URL among pageviews before ``end``."""
    pv = tables_of(spark, source).website_pageviews.where(before("created_at", end))
    pairs = pv.select("pageview_url", SESSION).distinct()
    return pairs.groupBy("pageview_url").agg(F.count(F.lit(1)).alias("sessions")).orderBy(F.desc("sessions"))


def site_entry_pages(spark: SparkSession, source, end: str = "2012-06-12") -> DataFrame:
    """Sessions per landing page, the landing page taken among pageviews before ``end``."""
    pv = tables_of(spark, source).website_pageviews.where(before("created_at", end))
    entries = session_entries(pv)
    return (entries.groupBy(F.col("landing_page").alias("landing_page_url"))
            .agg(F.count(F.lit(1)).alias("sessions_hitting_page"))
            .orderBy(F.desc("sessions_hitting_page")))


def site_bounce_rate(spark: SparkSession, source, end: str = "2012-06-14", page: str = c.HOME) -> DataFrame:
    """Share of sessions landing on ``page`` (landings before ``end``) with a single pageview.

    The date limits only which pageview is the landing; the page count for the
    bounce test covers all of the session's pageviews.
    """
    pv = tables_of(spark, source).website_pageviews
    entries = session_entries(pv, landing_filter=before("created_at", end), pages=[page])
    landed = entries.where(F.col("landing_page") == page)
    return landed.agg(
        F.count(F.lit(1)).alias("sessions"),
        count_where(F.col("bounced") == 1).alias("bounced_sessions"),
    ).select("sessions", "bounced_sessions", ratio("bounced_sessions", "sessions").alias("bounced_rate"))


def site_page_first_seen(spark: SparkSession, source, url: str = c.LANDER_1) -> DataFrame:
    """Earliest time and lowest pageview id of a URL (each taken independently)."""
    return first_seen(tables_of(spark, source).website_pageviews, url)


def _first_view_id(pageviews: DataFrame, url: str):
    return first_seen(pageviews, url).select("first_pageview_id").scalar()


def lander_test_landings(spark: SparkSession, source, end: str, strict: bool, test_start_id=None) -> DataFrame:
    """GN sessions before ``end`` with their landing page among pageviews from the
    first ``/lander-1`` view on (after it when ``strict``), kept when the landing
    is ``/home`` or ``/lander-1``."""
    t = tables_of(spark, source)
    pv = t.website_pageviews
    start = F.lit(test_start_id) if test_start_id is not None else _first_view_id(pv, c.LANDER_1)
    cond = F.col(PV) > start if strict else F.col(PV) >= start
    entries = session_entries(pv, landing_filter=cond, pages=[c.HOME, c.LANDER_1])
    sessions = t.website_sessions.where(is_gsearch_nonbrand() & before("created_at", end)).select(SESSION)
    return (sessions.join(entries, SESSION)
            .where(F.col("landing_page").isin(c.HOME, c.LANDER_1)))


def site_lander_bounce_test(spark: SparkSession, source, end: str = "2012-07-28", test_start_id=None) -> DataFrame:
    """Bounce rate of ``/home`` and ``/lander-1`` landings in the gsearch nonbrand lander test."""
    kept = lander_test_landings(spark, source, end, strict=False, test_start_id=test_start_id)
    return (kept.groupBy(F.col("landing_page"))
            .agg(F.count(F.lit(1)).alias("sessions"), count_where(F.col("bounced") == 1).alias("bounced_sessions"))
            .select("landing_page", "sessions", "bounced_sessions",
                    ratio("bounced_sessions", "sessions").alias("bounced_rate")))


def site_lander_bounce_test_as_written(spark: SparkSession, source, end: str = "2012-07-28") -> DataFrame:
    """The lander bounce test with the original script's two defects: the test's
    first view is excluded from the landing search, and each page is credited
    with the bounces of both pages."""
    kept = lander_test_landings(spark, source, end, strict=True)
    pages = [c.HOME, c.LANDER_1]
    totals = kept.agg(
        *[count_where(F.col("landing_page") == page).alias(f"_s{i}") for i, page in enumerate(pages)],
        count_where(F.col("bounced") == 1).alias("bounced_sessions"),
    )
    per_page = F.explode(F.array(*[F.struct(F.lit(page).alias("landing_page"), F.col(f"_s{i}").alias("sessions"))
                                   for i, page in enumerate(pages)])).alias("_p")
    rows = totals.select(per_page, "bounced_sessions").where(F.col("_p.sessions") > 0)
    return rows.select(
        F.col("_p.landing_page").alias("landing_page"), F.col("_p.sessions").alias("sessions"), "bounced_sessions",
        ratio("bounced_sessions", "_p.sessions").alias("bounced_rate"),
    )


def _gn_sessions(t, start: str, end: str, closed: str = "neither") -> DataFrame:
    return t.website_sessions.where(is_gsearch_nonbrand() & in_window("created_at", start, end, closed)).select(SESSION)


def site_lander_weekly(spark: SparkSession, source, start: str = "2012-06-01", end: str = "2012-08-31") -> DataFrame:
    """Weekly GN bounce rate and landings on ``/home`` and ``/lander-1``; weeks of the landing pageview."""
    t = tables_of(spark, source)
    entries = session_entries(t.website_pageviews, pages=[c.HOME, c.LANDER_1])
    kept = (_gn_sessions(t, start, end).join(entries, SESSION)
            .where(F.col("landing_page").isin(c.HOME, c.LANDER_1)))
    weekly = kept.groupBy(week_start("landed_at").alias("_week")).agg(
        F.min(F.to_date("landed_at")).alias("week_start_date"),
        F.count(F.lit(1)).alias("_sessions"),
        count_where(F.col("bounced") == 1).alias("_bounced"),
        count_where(F.col("landing_page") == c.HOME).alias("home_sessions"),
        count_where(F.col("landing_page") == c.LANDER_1).alias("lander_sessions"),
    )
    return weekly.select(
        "week_start_date", ratio("_bounced", "_sessions", 5).alias("bounce_rate"),
        "home_sessions", "lander_sessions",
    ).orderBy("week_start_date")


def site_lander_weekly_as_written(spark: SparkSession, source, start: str = "2012-06-01", end: str = "2012-08-31") -> DataFrame:
    """The weekly lander trend as the original script groups it: every ``/home`` or
    ``/lander-1`` view of a session counts as a landing, and sessions with
    neither fall into one NULL week."""
    t = tables_of(spark, source)
    pv = t.website_pageviews
    bounce = session_entries(pv, pages=[c.HOME]).select(SESSION, "bounced")
    lander_views = (pv.where(F.col("pageview_url").isin(c.HOME, c.LANDER_1))
                    .groupBy(SESSION, week_start("created_at").alias("_week"))
                    .agg(F.min(F.to_date("created_at")).alias("_date"),
                         F.max(flag(F.col("pageview_url") == c.HOME)).alias("_home"),
                         F.max(flag(F.col("pageview_url") == c.LANDER_1)).alias("_lander")))
    sessions = (_gn_sessions(t, start, end)
                .join(bounce, SESSION, "left")
                .join(lander_views, SESSION, "left"))
    weekly = sessions.groupBy("_week").agg(
        F.min("_date").alias("week_start_date"),
        F.count(F.lit(1)).alias("_sessions"),
        count_where(F.col("bounced") == 1).alias("_bounced"),
        count_where(F.col("_home") == 1).alias("home_sessions"),
        count_where(F.col("_lander") == 1).alias("lander_sessions"),
    )
    return weekly.select(
        "week_start_date", ratio("_bounced", "_sessions", 5).alias("bounce_rate"),
        "home_sessions", "lander_sessions",
    )


def _site_funnel(spark: SparkSession, source, session_filter, start: str, end: str) -> DataFrame:
    t = tables_of(spark, source)
    steps = dict(SITE_FUNNEL_STEPS)
    base_pages = [c.LANDER_1] + [u for urls in SITE_FUNNEL_STEPS.values() for u in urls]
    flags = funnel_flags(t.website_pageviews, {"_base": base_pages, **steps})
    sessions = t.website_sessions.where(session_filter & in_window("created_at", start, end, "neither")).select(SESSION)
    base = sessions.join(flags, SESSION).where(F.col("_base") == 1)
    return funnel_summary(base, list(steps))


def site_funnel_counts(spark: SparkSession, source, start: str = "2012-08-05", end: str = "2012-09-05") -> DataFrame:
    """GN sessions of the window that reached each step of the purchase funnel."""
    return _site_funnel(spark, source, is_gsearch_nonbrand(), start, end)


def site_funnel_counts_as_written(spark: SparkSession, source, start: str = "2012-08-05", end: str = "2012-09-05") -> DataFrame:
    """The funnel counts with the original script's source filter, which admits all gsearch traffic."""
    return _site_funnel(spark, source, F.col("utm_source").isin(c.GSEARCH, c.NONBRAND), start, end)


def site_funnel_rates(spark: SparkSession, source, start: str = "2012-08-05", end: str = "2012-09-05") -> DataFrame:
    """Click-through rate of each funnel step over the step before it."""
    counts = site_funnel_counts(spark, source, start, end)
    return funnel_rates(
        counts,
        ["to_products", "to_mrfuzzy", "to_cart", "to_shipping", "to_billing", "to_order_placed"],
        ["lander_click_rt", "products_click_rt", "mrfuzzy_click_rt", "cart_click_rt",
         "shipping_click_rt", "billing_click_rt"],
    )


def billing_version_views(spark: SparkSession, source, end: str, test_start_id=None) -> DataFrame:
    """Views of either billing page from the first ``/billing-2`` view on, before ``end``."""
    t = tables_of(spark, source)
    pv = t.website_pageviews
    start = F.lit(test_start_id) if test_start_id is not None else _first_view_id(pv, c.BILLING_2)
    return pv.where(F.col("pageview_url").isin(c.BILLING, c.BILLING_2)
                    & before("created_at", end) & (F.col(PV) >= start))


def site_billing_exposures(spark: SparkSession, source, end: str = "2012-11-10", test_start_id=None) -> DataFrame:
    """Each billing-page view of the billing test with each order of its session, or NULL."""
    t = tables_of(spark, source)
    views = distinct_pageviews(billing_version_views(spark, source, end, test_start_id))
    orders = t.shop_orders.select(SESSION, "order_id")
    return (views.join(orders, SESSION, "left")
            .select(SESSION, F.col("pageview_url").alias("billing_version_seen"), "order_id"))


def site_billing_test(spark: SparkSession, source, end: str = "2012-11-10", test_start_id=None) -> DataFrame:
    """Order rate of sessions per billing page version during the billing test."""
    t = tables_of(spark, source)
    exposed = (billing_version_views(spark, source, end, test_start_id)
               .select(F.col("pageview_url").alias("billing_version_seen"), SESSION))
    m = variant_metrics(exposed, t.shop_orders, "billing_version_seen")
    return m.select("billing_version_seen", "sessions", "orders",
                    ratio("orders", "sessions").alias("billing_to_order_rt"))


CHECKOUT_STEPS = {"shipping": [c.SHIPPING], "billing": [c.BILLING, c.BILLING_2], "thankyou": [c.THANK_YOU]}


def cart_abandonment_monthly(spark: SparkSession, source, block_size=None) -> DataFrame:
    """Checkout drop-off per month of each session's first ``/cart`` view: sessions
    reaching the cart, and those with a later shipping, billing (either page) and
    thank-you pageview, with each step's rate over the step before."""
    pv = tables_of(spark, source).website_pageviews
    carts = (pv.where(F.col("pageview_url") == c.CART).groupBy(SESSION)
             .agg(F.min(PV).alias(PV), F.min_by("created_at", PV).alias("_carted_at")))
    step_urls = [u for urls in CHECKOUT_STEPS.values() for u in urls]
    events = (pv.where(F.col("pageview_url").isin(*step_urls))
              .select(SESSION, PV, *[F.when(F.col("pageview_url").isin(*urls), F.lit(1)).alias(f"_{s}")
                                     for s, urls in CHECKOUT_STEPS.items()]))
    reached = later_aggregate(carts, events, [SESSION], PV, {s: (f"_{s}", "max") for s in CHECKOUT_STEPS}, block_size)
    m = reached.groupBy(F.year("_carted_at").cast("bigint").alias("yr"),
                        F.month("_carted_at").cast("bigint").alias("mo")).agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        *[count_where(F.col(s) == 1).alias(f"to_{s}") for s in CHECKOUT_STEPS])
    return m.select(
        "yr", "mo", "cart_sessions", "to_shipping", "to_billing", "to_thankyou",
        ratio("to_shipping", "cart_sessions").alias("shipping_rt"),
        ratio("to_billing", "to_shipping").alias("billing_rt"),
        ratio("to_thankyou", "to_billing").alias("thankyou_rt"),
    ).orderBy("yr", "mo")


CRAWLER_PAGES = ("/robots.txt", "/sitemap.xml")


def crawler_sessions(spark: SparkSession, source, pages=CRAWLER_PAGES) -> DataFrame:
    """Sessions that fetched a crawler page (``/robots.txt``, ``/sitemap.xml``), with their
    user, distinct pageviews, crawler hits and first and last hit time, largest first.

    Only the sessions that a crawler page names are read further. Stored copies of a pageview collapse in a first aggregation on (session, id),
    shuffled by both columns and so even for a crawler session; the per-session
    counts that follow are partial aggregates, and no row is expanded per
    distinct count.
    """
    t = tables_of(spark, source)
    found = t.website_pageviews.where(F.col("pageview_url").isin(*pages)).select(SESSION).distinct()
    pv = t.website_pageviews.join(found, SESSION, "left_semi")
    views = pv.repartition(SESSION, PV).groupBy(SESSION, PV).agg(
        F.max(flag(F.col("pageview_url").isin(*pages))).alias("_crawler"),
        F.min("created_at").alias("_at"))
    per_session = views.groupBy(SESSION).agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.sum("_crawler").cast("bigint").alias("crawler_hits"),
        F.min("_at").alias("first_hit_at"),
        F.max("_at").alias("last_hit_at"),
    ).where(F.col("crawler_hits") > 0)
    users = t.website_sessions.select(SESSION, "user_id")
    return (per_session.join(users, SESSION, "left")
            .select(SESSION, "user_id", "pageviews", "crawler_hits", "first_hit_at", "last_hit_at")
            .orderBy(F.desc("pageviews"), SESSION))


# --- DuckDB statements of the expected results -------------------------------------------

_PV = "(SELECT DISTINCT * FROM website_pageviews)"

SITE_TOP_PAGES_SQL = """
SELECT pageview_url, COUNT(DISTINCT website_session_id)::BIGINT AS sessions
FROM website_pageviews WHERE created_at < TIMESTAMP '2012-06-09' GROUP BY 1
"""

SITE_ENTRY_PAGES_SQL = f"""
WITH firsts AS (
  SELECT website_session_id, MIN(website_pageview_id) AS first_pv
  FROM website_pageviews WHERE created_at < TIMESTAMP '2012-06-12' GROUP BY 1)
SELECT p.pageview_url AS landing_page_url, COUNT(DISTINCT f.website_session_id)::BIGINT AS sessions_hitting_page
FROM firsts f JOIN {_PV} p ON p.website_pageview_id = f.first_pv
GROUP BY 1
"""

SITE_BOUNCE_RATE_SQL = f"""
WITH firsts AS (
  SELECT website_session_id, MIN(website_pageview_id) AS first_pv
  FROM website_pageviews WHERE created_at < TIMESTAMP '2012-06-14' GROUP BY 1),
home AS (
  SELECT f.website_session_id FROM firsts f JOIN {_PV} p ON p.website_pageview_id = f.first_pv
  WHERE p.pageview_url = '/home'),
counts AS (
  SELECT h.website_session_id, COUNT(DISTINCT p.website_pageview_id) AS n
  FROM home h JOIN website_pageviews p ON p.website_session_id = h.website_session_id GROUP BY 1)
SELECT COUNT(*)::BIGINT AS sessions,
       COUNT(CASE WHEN n = 1 THEN 1 END)::BIGINT AS bounced_sessions,
       {q.rate('COUNT(CASE WHEN n = 1 THEN 1 END)', 'COUNT(*)')} AS bounced_rate
FROM counts
"""

SITE_PAGE_FIRST_SEEN_SQL = """
SELECT MIN(created_at) AS first_created_at, MIN(website_pageview_id)::BIGINT AS first_pageview_id
FROM website_pageviews WHERE pageview_url = '/lander-1'
"""


def _lander_test_sql(op: str) -> str:
    return f"""
WITH x AS (SELECT MIN(website_pageview_id) AS x FROM website_pageviews WHERE pageview_url = '/lander-1'),
s AS (SELECT website_session_id FROM website_sessions
      WHERE {q.GN} AND created_at < TIMESTAMP '2012-07-28'),
firsts AS (
  SELECT p.website_session_id, MIN(p.website_pageview_id) AS first_pv
  FROM website_pageviews p JOIN s ON s.website_session_id = p.website_session_id, x
  WHERE p.website_pageview_id {op} x.x GROUP BY 1),
landed AS (
  SELECT f.website_session_id, p.pageview_url AS landing_page
  FROM firsts f JOIN {_PV} p ON p.website_pageview_id = f.first_pv
  WHERE p.pageview_url IN ('/home', '/lander-1')),
counted AS (
  SELECT l.website_session_id, l.landing_page, COUNT(DISTINCT p.website_pageview_id) AS n
  FROM landed l JOIN website_pageviews p ON p.website_session_id = l.website_session_id GROUP BY 1, 2)
"""


SITE_LANDER_BOUNCE_TEST_SQL = _lander_test_sql(">=") + f"""
SELECT landing_page, COUNT(*)::BIGINT AS sessions,
       COUNT(CASE WHEN n = 1 THEN 1 END)::BIGINT AS bounced_sessions,
       {q.rate('COUNT(CASE WHEN n = 1 THEN 1 END)', 'COUNT(*)')} AS bounced_rate
FROM counted GROUP BY 1
"""

SITE_LANDER_BOUNCE_TEST_AS_WRITTEN_SQL = _lander_test_sql(">") + f"""
, tot AS (SELECT COUNT(CASE WHEN n = 1 THEN 1 END) AS b FROM counted)
SELECT landing_page, COUNT(*)::BIGINT AS sessions, MIN(tot.b)::BIGINT AS bounced_sessions,
       {q.rate('MIN(tot.b)', 'COUNT(*)')} AS bounced_rate
FROM counted, tot GROUP BY 1
"""

SITE_LANDER_WEEKLY_SQL = f"""
WITH s AS (SELECT website_session_id FROM website_sessions
           WHERE {q.GN} AND created_at > TIMESTAMP '2012-06-01' AND created_at < TIMESTAMP '2012-08-31'),
m AS (SELECT p.website_session_id, MIN(p.website_pageview_id) AS first_pv,
             COUNT(DISTINCT p.website_pageview_id) AS n
      FROM website_pageviews p JOIN s USING (website_session_id) GROUP BY 1),
l AS (SELECT m.website_session_id, m.n, p.pageview_url AS landing_page, p.created_at
      FROM m JOIN {_PV} p ON p.website_pageview_id = m.first_pv
      WHERE p.pageview_url IN ('/home', '/lander-1'))
SELECT MIN(CAST(created_at AS DATE)) AS week_start_date,
       {q.rate('COUNT(DISTINCT CASE WHEN n = 1 THEN website_session_id END)', 'COUNT(DISTINCT website_session_id)', 5)} AS bounce_rate,
       COUNT(DISTINCT CASE WHEN landing_page = '/home' THEN website_session_id END)::BIGINT AS home_sessions,
       COUNT(DISTINCT CASE WHEN landing_page = '/lander-1' THEN website_session_id END)::BIGINT AS lander_sessions
FROM l GROUP BY {q.week_start('created_at')}
"""

SITE_LANDER_WEEKLY_AS_WRITTEN_SQL = f"""
WITH s AS (SELECT website_session_id FROM website_sessions
           WHERE {q.GN} AND created_at > TIMESTAMP '2012-06-01' AND created_at < TIMESTAMP '2012-08-31'),
m AS (SELECT s.website_session_id, COUNT(DISTINCT p.website_pageview_id) AS n
      FROM s LEFT JOIN website_pageviews p USING (website_session_id) GROUP BY 1),
l AS (SELECT m.website_session_id, m.n, p.pageview_url AS landing_page, p.created_at
      FROM m LEFT JOIN website_pageviews p
        ON p.website_session_id = m.website_session_id AND p.pageview_url IN ('/home', '/lander-1'))
SELECT MIN(CAST(created_at AS DATE)) AS week_start_date,
       {q.rate('COUNT(DISTINCT CASE WHEN n = 1 THEN website_session_id END)', 'COUNT(DISTINCT website_session_id)', 5)} AS bounce_rate,
       COUNT(DISTINCT CASE WHEN landing_page = '/home' THEN website_session_id END)::BIGINT AS home_sessions,
       COUNT(DISTINCT CASE WHEN landing_page = '/lander-1' THEN website_session_id END)::BIGINT AS lander_sessions
FROM l GROUP BY {q.week_start('created_at')}
"""


def _funnel_sql(session_filter: str) -> str:
    return f"""
WITH s AS (SELECT website_session_id FROM website_sessions
           WHERE {session_filter} AND created_at > TIMESTAMP '2012-08-05' AND created_at < TIMESTAMP '2012-09-05'),
f AS (SELECT s.website_session_id,
        MAX(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS a,
        MAX(CASE WHEN p.pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS b,
        MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS c,
        MAX(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS d,
        MAX(CASE WHEN p.pageview_url = '/billing' THEN 1 ELSE 0 END) AS e,
        MAX(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS g
      FROM s JOIN website_pageviews p USING (website_session_id)
      WHERE p.pageview_url IN ('/lander-1', '/products', '/the-original-mr-fuzzy', '/cart', '/shipping',
                               '/billing', '/thank-you-for-your-order')
      GROUP BY 1)
"""


_FUNNEL_COUNTS = """
SELECT COUNT(*)::BIGINT AS sessions, SUM(a)::BIGINT AS to_products, SUM(b)::BIGINT AS to_mrfuzzy,
       SUM(c)::BIGINT AS to_cart, SUM(d)::BIGINT AS to_shipping, SUM(e)::BIGINT AS to_billing,
       SUM(g)::BIGINT AS to_order_placed
FROM f
"""

SITE_FUNNEL_COUNTS_SQL = _funnel_sql(q.GN) + _FUNNEL_COUNTS
SITE_FUNNEL_COUNTS_AS_WRITTEN_SQL = _funnel_sql("utm_source IN ('gsearch', 'nonbrand')") + _FUNNEL_COUNTS
SITE_FUNNEL_RATES_SQL = _funnel_sql(q.GN) + f"""
SELECT {q.rate('SUM(a)', 'COUNT(*)')} AS lander_click_rt, {q.rate('SUM(b)', 'SUM(a)')} AS products_click_rt,
       {q.rate('SUM(c)', 'SUM(b)')} AS mrfuzzy_click_rt, {q.rate('SUM(d)', 'SUM(c)')} AS cart_click_rt,
       {q.rate('SUM(e)', 'SUM(d)')} AS shipping_click_rt, {q.rate('SUM(g)', 'SUM(e)')} AS billing_click_rt
FROM f
"""

BILLING_VERSION_VIEWS = f"""
WITH x AS (SELECT MIN(website_pageview_id) AS x FROM website_pageviews WHERE pageview_url = '/billing-2'),
v AS (SELECT DISTINCT p.* FROM website_pageviews p, x
      WHERE p.pageview_url IN ('/billing', '/billing-2') AND p.created_at < TIMESTAMP '2012-11-10'
        AND p.website_pageview_id >= x.x)
"""

SITE_BILLING_EXPOSURES_SQL = BILLING_VERSION_VIEWS + """
SELECT v.website_session_id, v.pageview_url AS billing_version_seen, o.order_id
FROM v LEFT JOIN shop_orders o ON o.website_session_id = v.website_session_id
"""

SITE_BILLING_TEST_SQL = BILLING_VERSION_VIEWS + f"""
SELECT v.pageview_url AS billing_version_seen, COUNT(DISTINCT v.website_session_id)::BIGINT AS sessions,
       COUNT(DISTINCT o.order_id)::BIGINT AS orders,
       {q.rate('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT v.website_session_id)')} AS billing_to_order_rt
FROM v LEFT JOIN shop_orders o ON o.website_session_id = v.website_session_id
GROUP BY 1
"""

CART_ABANDONMENT_MONTHLY_SQL = f"""
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
c AS (SELECT website_session_id, MIN(website_pageview_id) AS cart_id FROM pv WHERE pageview_url = '/cart' GROUP BY 1),
ct AS (SELECT c.website_session_id, c.cart_id, p.created_at AS carted_at
       FROM c JOIN pv p ON p.website_pageview_id = c.cart_id),
f AS (SELECT ct.website_session_id, ct.carted_at,
        MAX(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS a,
        MAX(CASE WHEN p.pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS b,
        MAX(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS t
      FROM ct LEFT JOIN pv p ON p.website_session_id = ct.website_session_id AND p.website_pageview_id > ct.cart_id
      GROUP BY 1, 2)
SELECT year(carted_at)::BIGINT AS yr, month(carted_at)::BIGINT AS mo, COUNT(*)::BIGINT AS cart_sessions,
       SUM(a)::BIGINT AS to_shipping, SUM(b)::BIGINT AS to_billing, SUM(t)::BIGINT AS to_thankyou,
       {q.rate('SUM(a)', 'COUNT(*)')} AS shipping_rt, {q.rate('SUM(b)', 'SUM(a)')} AS billing_rt,
       {q.rate('SUM(t)', 'SUM(b)')} AS thankyou_rt
FROM f GROUP BY 1, 2
"""

CRAWLER_SESSIONS_SQL = """
WITH p AS (SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pageviews,
                  COUNT(DISTINCT CASE WHEN pageview_url IN ('/robots.txt', '/sitemap.xml') THEN website_pageview_id END)
                    AS crawler_hits,
                  MIN(created_at) AS first_hit_at, MAX(created_at) AS last_hit_at
           FROM website_pageviews GROUP BY 1)
SELECT p.website_session_id, s.user_id, p.pageviews::BIGINT AS pageviews, p.crawler_hits::BIGINT AS crawler_hits,
       p.first_hit_at, p.last_hit_at
FROM p LEFT JOIN website_sessions s USING (website_session_id)
WHERE p.crawler_hits > 0
"""
