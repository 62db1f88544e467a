"""Visit summaries, page flow, attribution and traffic loads on small invented shops, with the results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopsight.operators.experiments import conversion_gain
from shopsight.plans.visits import channel_revenue_attribution, session_summary, site_page_flow
from shopsight.sources.extracts import SESSIONS_EXTRACT, parse_extract
from shopsight.sources.schemas import SCHEMAS
from shopsight.upkeep.loads import append_traffic
from tests.tiny import make_folder, money, order, pageview, session, ts

DAY = "2013-01-01 10:00:00"


def test_page_flow_shares(spark, tmp_path):
    folder = make_folder(spark, tmp_path, {"website_pageviews": [
        pageview(1, DAY, 1, "/home"), pageview(2, DAY, 1, "/home"), pageview(3, DAY, 1, "/cart"), pageview(4, DAY, 2, "/home")]})
    got = {(r.from_url, r.to_url): (r.views, r.share) for r in site_page_flow(spark, folder).collect()}
    assert got == {("/home", "/home"): (1, 0.3333), ("/home", "/cart"): (1, 0.3333), ("/home", None): (1, 0.3333),
                   ("/cart", None): (1, 1.0)}


def test_revenue_is_shared_among_all_visits_up_to_the_order(spark, tmp_path):
    folder = make_folder(spark, tmp_path, {
        "website_sessions": [
            session(1, DAY, user=7), session(2, DAY, user=7, campaign="brand"), session(3, DAY, user=7),
            session(4, DAY, user=7, source="socialbook", campaign="x"), session(5, DAY, user=8)],
        # The second visit has two orders; the third one's order is shared among three visits.
        "shop_orders": [order(1, DAY, 2, price=10), order(2, DAY, 2, price=20), order(3, DAY, 3, price=60), order(4, DAY, 99)]})
    got = {r.channel_group: tuple(r)[1:] for r in channel_revenue_attribution(spark, folder, 2).collect()}
    assert got == {"paid_nonbrand": (3, 90.0, 1, 60.0, 55.0), "paid_brand": (0, 0.0, 2, 30.0, 35.0)}


def test_refund_counts_for_the_visit_that_bought_the_item(spark, tmp_path):
    folder = make_folder(spark, tmp_path, {
        "website_sessions": [session(1, DAY), session(2, DAY)],
        "website_pageviews": [pageview(9, DAY, 1, "/billing-2"), pageview(9, DAY, 1, "/billing-2"), pageview(5, DAY, 1, "/home")],
        "shop_orders": [order(1, DAY, 1, price=50)],
        "order_items": [(11, ts(DAY), 1, 1, money(50), money(20), 1)],
        "order_item_refunds": [(1, ts(DAY), 11, 999, money(5)), (2, ts(DAY), 11, 1, money(6)), (3, ts(DAY), 12, 1, money(7))]})
    rows = {r.website_session_id: r for r in session_summary(spark, folder, str(tmp_path)).collect()}
    one, two = rows[1], rows[2]
    assert (one.landing_page, one.exit_page, one.pageviews, one.saw_billing, one.saw_cart) == ("/home", "/billing-2", 2, 1, 0)
    assert (one.orders, one.revenue_usd, one.refunds_usd) == (1, 50.0, 11.0)
    assert (two.landing_page, two.pageviews, two.saw_billing, two.orders, two.refunds_usd) == (None, 0, 0, 0, 0.0)


def test_conversion_gain_and_its_interval(spark):
    seen = spark.createDataFrame([("a", i) for i in range(100)] + [("b", i) for i in range(50, 150)] + [("b", 60)],
                                 "page string, website_session_id long")
    bought = spark.createDataFrame([(i,) for i in (1, 1, 2, 70, 120, 121, 122)], "website_session_id long")
    row = conversion_gain(seen, bought, "page", "a", "b").first()
    assert tuple(row)[:4] == (100, 3, 100, 4)
    error = (0.03 * 0.97 / 100 + 0.04 * 0.96 / 100) ** 0.5
    assert tuple(row)[4:] == pytest.approx((0.01, 0.01 - 1.96 * error, 0.01 + 1.96 * error))
    none = conversion_gain(seen.where("page = 'a'"), bought, "page", "a", "b").first()
    assert tuple(none) == (100, 3, 0, 0, None, None, None)


def test_traffic_load_appends_new_visits_once(spark, tmp_path):
    stored = spark.createDataFrame([session(1, DAY), session(2, DAY)], SCHEMAS["website_sessions"])
    # Invented extract lines: visit 1 as stored, visit 2 on another device, a new visit, a broken line.
    line = lambda sid, device: f'{sid};"{DAY}";1;0;"gsearch";"nonbrand";NULL;"{device}";"https://www.gsearch.com"'
    texts = ["header", line(1, "desktop"), line(2, "mobile"), line(3, "desktop"), "4;broken"]
    lines = spark.createDataFrame([(f"{SESSIONS_EXTRACT.prefix}2015_04.csv", i, t) for i, t in enumerate(texts, 1)],
                                  SCHEMAS["traffic_extract_lines"])
    parsed = parse_extract(lines, SESSIONS_EXTRACT)
    load = append_traffic(stored, parsed, "website_sessions", str(tmp_path))
    assert tuple(load.report.first()) == ("website_sessions", 1, 1, 1, 1, 3, 3, ts(DAY))
    assert [r.website_session_id for r in load.clashes.collect()] == [2]
    assert load.table.where(F.col("website_session_id") == 2).first().device_type == "desktop"
    again = append_traffic(load.table, parsed, "website_sessions", str(tmp_path))
    assert tuple(again.report.first()) == ("website_sessions", 0, 2, 1, 1, 3, 3, ts(DAY))
