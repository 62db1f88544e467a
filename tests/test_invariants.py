"""Invariants: results do not depend on partitioning, exclusive segments add up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopsight.functions.time import in_window
from shopsight.plans import retention, review
from shopsight.sources.tables import ShopTables


def test_channel_groups_partition_the_sessions(spark, sf):
    rows = retention.user_repeat_by_channel(spark, sf).collect()
    total = sum(r.new_sessions + r.repeat_sessions for r in rows)
    s = ShopTables(spark, sf).website_sessions.where(in_window("created_at", "2014-01-01", "2014-11-05", "left"))
    assert total == s.where(F.col("is_repeat_session").isin(0, 1)).count()


def test_quarterly_volume_covers_every_session(spark, sf):
    rows = review.quarterly_volume(spark, sf).collect()
    t = ShopTables(spark, sf)
    assert sum(r.sessions for r in rows) == t.website_sessions.count()
    matched = t.shop_orders.join(t.website_sessions.select("website_session_id"), "website_session_id", "left_semi")
    assert sum(r.orders for r in rows) == matched.count()
