"""Hand-computed cases for the rules the reports must keep."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from shopsight.functions.metrics import money_ratio, ratio
from shopsight.functions.time import in_window, label_period, time_bucket, week_start
from shopsight.plans import experiments, seasonality, website
from tests.tiny import make_folder, order, pageview, session


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_ratio_rounds_half_up_in_decimal(spark):
    row = one(spark.range(1).select(
        ratio(F.lit(57), F.lit(800)).alias("a"),
        ratio(F.lit(1), F.lit(0)).alias("b"),
        ratio(F.lit(5), F.lit(1)).alias("c"),
        money_ratio(F.lit(10.005).cast("decimal(12,3)"), F.lit(1)).alias("d"),
        ratio(F.lit(1), F.lit(8), 5).alias("e"),
    ))
    assert row.a == 0.0713
    assert row.b is None
    assert row.c == 5.0
    assert row.e == 0.125


def test_weeks_start_on_sunday_and_keep_the_year(spark):
    df = spark.createDataFrame([("2012-01-01",), ("2012-01-07",), ("2012-01-08",), ("2013-01-01",)], "d string")
    got = [r[0].isoformat() for r in df.select(week_start(F.col("d").cast("timestamp_ntz"))).collect()]
    assert got == ["2012-01-01", "2012-01-01", "2012-01-08", "2012-12-30"]


def test_window_ends_and_cutover(spark):
    df = spark.createDataFrame([("2012-06-09 00:00:00",), ("2012-06-09 00:00:01",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    closed = [r[0] for r in df.select(in_window("t", "2012-06-01", "2012-06-09", "both")).collect()]
    assert closed == [True, False]
    with pytest.raises(ValueError):
        in_window("t", "2012-06-01", "2012-06-09", "closed")
    labels = [r[0] for r in df.select(label_period("t", ["2012-06-09"], ["A", "B"])).collect()]
    assert labels == ["B", "B"]


@pytest.fixture()
def folder(spark, tmp_path):
    sessions = [
        session(1, "2012-06-01 10:00:00"),
        session(2, "2012-06-01 11:00:00"),
        session(3, "2012-06-02 12:00:00"),
    ]
    pageviews = [
        # Session 1 lands on /home: the late hit with a higher id carries an earlier time.
        pageview(10, "2012-06-01 10:00:00", 1, "/home"),
        pageview(13, "2012-06-01 09:59:00", 1, "/products"),
        # Session 2 bounces; its row is stored twice.
        pageview(11, "2012-06-01 11:00:00", 2, "/home"),
        pageview(11, "2012-06-01 11:00:00", 2, "/home"),
        # Session 3 lands on /lander-1 and skips straight to /cart.
        pageview(12, "2012-06-02 12:00:00", 3, "/lander-1"),
        pageview(14, "2012-06-02 12:01:00", 3, "/cart"),
    ]
    return pageviews, sessions


def test_landing_is_lowest_id_and_copies_count_once(spark, tmp_path, folder):
    pageviews, sessions = folder
    path = make_folder(spark, tmp_path, {"website_pageviews": pageviews, "website_sessions": sessions})
    entries = {r.landing_page_url: r.sessions_hitting_page for r in website.site_entry_pages(spark, path).collect()}
    assert entries == {"/home": 2, "/lander-1": 1}
    row = one(website.site_bounce_rate(spark, path))
    assert (row.sessions, row.bounced_sessions, row.bounced_rate) == (2, 1, 0.5)


def test_lander_test_starts_at_first_lander_view(spark, tmp_path, folder):
    pageviews, sessions = folder
    path = make_folder(spark, tmp_path, {"website_pageviews": pageviews, "website_sessions": sessions})
    # The first /lander-1 view is id 12, so sessions 1 and 2 (ids below 12) have no landing in the test.
    rows = {r.landing_page: (r.sessions, r.bounced_sessions) for r in website.site_lander_bounce_test(spark, path).collect()}
    assert rows == {"/lander-1": (1, 0)}
    # As written, the strict cutoff drops the test's first view as well.
    assert website.site_lander_bounce_test_as_written(spark, path).count() == 0


def test_funnel_is_presence_not_order(spark, tmp_path):
    sessions = [session(1, "2012-08-10 10:00:00"), session(2, "2012-08-10 11:00:00", source="gsearch", campaign="brand")]
    pageviews = [
        pageview(1, "2012-08-10 10:00:00", 1, "/lander-1"),
        pageview(2, "2012-08-10 10:01:00", 1, "/cart"),
        pageview(3, "2012-08-10 11:00:00", 2, "/lander-1"),
        pageview(4, "2012-08-10 11:01:00", 2, "/products"),
    ]
    path = make_folder(spark, tmp_path, {"website_pageviews": pageviews, "website_sessions": sessions})
    row = one(website.site_funnel_counts(spark, path))
    assert (row.sessions, row.to_products, row.to_cart) == (1, 0, 1)
    rates = one(website.site_funnel_rates(spark, path))
    assert rates.lander_click_rt == 0.0 and rates.mrfuzzy_click_rt is None
    loose = one(website.site_funnel_counts_as_written(spark, path))
    assert (loose.sessions, loose.to_products) == (2, 1)


def test_billing_revenue_counts_sessions_once_unless_as_written(spark, tmp_path):
    pageviews = [
        pageview(1, "2012-10-01 10:00:00", 1, "/billing-2"),
        pageview(2, "2012-10-01 10:01:00", 1, "/billing-2"),
        pageview(3, "2012-10-01 11:00:00", 2, "/billing"),
    ]
    orders = [order(1, "2012-10-01 10:02:00", 1, price=50.0)]
    path = make_folder(spark, tmp_path, {"website_pageviews": pageviews, "shop_orders": orders})
    fixed = {r.billing_version_seen: r.revenue_per_billing_page_seen
             for r in experiments.billing_test_revenue(spark, path).collect()}
    loose = {r.billing_version_seen: r.revenue_per_billing_page_seen
             for r in experiments.billing_test_revenue_as_written(spark, path).collect()}
    assert fixed == {"/billing-2": 50.0, "/billing": None}
    assert loose == {"/billing-2": 100.0, "/billing": None}
    lift = one(experiments.billing_test_lift(spark, path))
    assert lift.control_revenue is None and lift.incremental_revenue is None


def test_hour_profile_skips_hours_without_sessions(spark, tmp_path):
    sessions = [
        session(1, "2012-09-17 10:00:00"), session(2, "2012-09-17 10:30:00"),  # Monday, 2 in hour 10
        session(3, "2012-09-24 10:15:00"),                                     # next Monday, 1 in hour 10
        session(4, "2012-09-24 11:15:00"),                                     # that Monday, hour 11 only
    ]
    path = make_folder(spark, tmp_path, {"website_sessions": sessions})
    rows = {r.hr: r for r in seasonality.season_hour_weekday(spark, path).collect()}
    assert rows[10].mon == 1.5 and rows[11].mon == 1.0 and rows[10].tue is None


def test_ratio_matches_decimal_half_up_on_random_pairs(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randint(0, 10**6), rnd.randint(0, 10**4), Decimal(rnd.randint(0, 10**9)) / 100) for _ in range(2000)]
    df = spark.createDataFrame(pairs, "n long, d long, m decimal(12,2)")
    got = df.select("n", "d", "m", ratio("n", "d").alias("r"), money_ratio("m", "d").alias("mr")).collect()
    for row in got:
        if row.d == 0:
            assert row.r is None and row.mr is None
            continue
        want = (Decimal(row.n) / Decimal(row.d)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        want_m = (row.m / Decimal(row.d)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        assert row.r == float(want) and row.mr == float(want_m)


def test_week_start_on_every_day_2000_to_2030(spark):
    days = spark.range(1).select(F.explode(F.sequence(F.lit("2000-01-01").cast("date"),
                                                      F.lit("2030-12-31").cast("date"))).alias("d"))
    got = days.select("d", week_start(F.col("d").cast("timestamp_ntz")).alias("w")).collect()
    assert len(got) == 11323
    for row in got:
        assert row.w == row.d - dt.timedelta(days=(row.d.weekday() + 1) % 7)


def test_time_buckets(spark):
    df = spark.createDataFrame([("2013-05-15 13:45:00",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    row = one(df.select(*[time_bucket("t", g).alias(g) for g in ("day", "week", "month", "quarter")]))
    assert [row.day, row.week, row.month, row.quarter] == [
        dt.date(2013, 5, 15), dt.date(2013, 5, 12), dt.date(2013, 5, 1), dt.date(2013, 4, 1)]
    with pytest.raises(ValueError):
        time_bucket("t", "hour")
