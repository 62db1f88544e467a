"""Corrections and loads by month against full recomputation."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from shopsight.sources.schemas import ORDER_ITEMS, SHOP_ORDERS, WEBSITE_SESSIONS
from shopsight.upkeep.month_end import FIGURES, MONTH, monthly_figures, run_month_end
from shopsight.upkeep.month_store import (
    TIME, MonthStore, create_month_store, load_months, refresh_monthly_figures, stored_figures, update_months,
)
from tests.tiny import money, order, session, ts

#: Months count from the year 0.
JAN, FEB, MAR, APR = (12 * 2015 + m for m in range(4))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def day(rng):
    return f"2015-{rng.randint(1, 4):02d}-{rng.randint(1, 28):02d} {rng.randint(0, 23):02d}:00:00"


def test_figures_follow_loads_and_equal_a_full_sum(spark, tmp_path):
    rng = random.Random(8)
    sessions = {i: session(i, day(rng)) for i in range(200)}
    orders = {i: order(i, day(rng), i, price=rng.randint(1, 99)) for i in range(60)} | {60: order(60, "2015-05-01", 1)}
    frame = lambda rows, schema: spark.createDataFrame(list(rows), schema)
    store = MonthStore(spark, f"{tmp_path}/store")
    create_month_store(store, frame(sessions.values(), WEBSITE_SESSIONS), frame(orders.values(), SHOP_ORDERS))
    in_january = next(i for i, o in orders.items() if o[1].month == 1)
    # An order moves from January to March, the only one of May goes to March too, and one visit is new.
    new = {in_january: order(in_january, "2015-03-05", 1, price=7), 60: order(60, "2015-03-01", 1)}
    visit = {500: session(500, "2015-03-31 23:59:59")}
    load = {"website_sessions": frame([*visit.values(), sessions[3]], WEBSITE_SESSIONS), "shop_orders": frame(new.values(), SHOP_ORDERS)}
    assert load_months(store, load) == [JAN, MAR, JAN + 4]
    sessions, orders = frame((sessions | visit).values(), WEBSITE_SESSIONS), frame((orders | new).values(), SHOP_ORDERS)
    assert rows(stored_figures(store)) == rows(monthly_figures(sessions, orders))
    assert rows(store.read("shop_orders", SHOP_ORDERS)) == rows(orders)
    assert rows(store.read("website_sessions", WEBSITE_SESSIONS)) == rows(sessions)
    old, now = store.folders(0), store.folders(1)
    assert {key for key in now if old.get(key) == now[key]} == {
        *((t, m) for t in ("monthly_figures", "shop_orders") for m in (FEB, APR)), *(("website_sessions", m) for m in (JAN, FEB, APR))}
    assert load_months(store, load) == [] and store.version() == 1
    assert load_months(store, {"shop_orders": frame([], SHOP_ORDERS)}) == []
    assert stored_figures(store, version=0).where("month = 5").count() == 1


def test_correction_rewrites_only_months_with_matching_rows(spark, tmp_path):
    item = lambda i, at, flag: (i, at and ts(at), i, 1, money(10), money(5), flag)
    items = [item(1, "2015-01-31 23:59:59", None), item(2, "2015-01-02", 0), item(3, "2015-02-01", 1), item(4, None, None), item(4, None, None)]
    store = MonthStore(spark, f"{tmp_path}/store")
    store.commit({"order_items": (spark.createDataFrame(items, ORDER_ITEMS), TIME, None)})
    unset, one = F.col("is_primary_item").isNull(), {"is_primary_item": F.lit(1).cast("long")}
    assert len(update_months(store, "order_items", unset, one)) == 2  # January, and the rows without a time
    assert store.folders(0)["order_items", FEB] == store.folders(1)["order_items", FEB]
    assert rows(store.read("order_items", ORDER_ITEMS)) == sorted(((*i[:6], 1 if i[6] is None else i[6]) for i in items), key=repr)
    assert update_months(store, "order_items", unset, one) == [] and store.version() == 1
    with pytest.raises(ValueError, match="created_at"):
        update_months(store, "order_items", unset, {TIME: F.lit(None)})
    with pytest.raises(Exception, match="stopped"):
        update_months(store, "order_items", F.lit(True), {"product_id": F.raise_error(F.lit("stopped")).cast("long")})
    assert store.read("order_items", ORDER_ITEMS).count() == 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_months_equal_the_month_end_close(spark, data_root, tmp_path, folder):
    source = os.path.join(data_root, folder)
    closed = run_month_end(spark, source, str(tmp_path))[0].where("sessions + monthly_orders > 0")
    assert rows(refresh_monthly_figures(spark, source, str(tmp_path))) == rows(closed.select(*MONTH, *FIGURES))
