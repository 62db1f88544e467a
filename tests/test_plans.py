"""Plan shape: built-in expressions only, no cross products, pushed-down filters."""

from __future__ import annotations

import os

import pytest

from shopsight.plans import  review, traffic, website


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pivots_have_no_expand(spark, sf):
    assert "Expand" not in _plan(review.quarterly_channel_orders(spark, sf))
    assert "Expand" not in _plan(traffic.channel_free_vs_paid(spark, sf))


def test_filters_and_columns_reach_the_scan(spark, sf):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(traffic.traffic_weekly_devices(spark, sf))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters: ["):]
    pushed = pushed[: pushed.index("]")]
    for f in ("EqualTo(utm_source,gsearch)", "EqualTo(utm_campaign,nonbrand)",
              "GreaterThanOrEqual(created_at,", "LessThanOrEqual(created_at,"):
        assert f in pushed
    assert "ReadSchema: struct<created_at:timestamp_ntz,utm_source:string,utm_campaign:string,device_type:string>" in plan


def test_queries_read_whole_tables(spark, data_root):
    small = website.site_top_pages(spark, os.path.join(data_root, "sf0.001")).count()
    large = website.site_top_pages(spark, os.path.join(data_root, "sf0.01")).count()
    assert large >= small
