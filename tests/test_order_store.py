"""Loads into the block store against full rebuilds."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from shopsight.sources.blocks import BlockStore
from shopsight.sources.schemas import ORDER_ITEMS, SHOP_ORDERS
from shopsight.upkeep.loads import refresh_orders
from shopsight.upkeep.order_store import ITEM_IDS, ORDER_COLS, create_order_store, load_items, stored_orders
from tests.tiny import money, order, ts


def item(i, order_id, product=1, flag=1, day=1):
    return (i, ts(f"2015-01-{day:02d}"), order_id, product, money(10 + product), money(product), flag)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_loads_equal_a_full_rebuild_and_touch_few_blocks(spark, tmp_path):
    rng = random.Random(4)
    items = [item(i, i // 2, rng.randint(1, 4), rng.choice([0, 1, None])) for i in range(400)]
    orders = spark.createDataFrame([order(i, "2015-01-01", i) for i in range(180)], SHOP_ORDERS)
    store = BlockStore(spark, f"{tmp_path}/store", width=20)
    create_order_store(store, spark.createDataFrame(items, ORDER_ITEMS), orders)
    # New orders, one more item for an old order, and an id that is taken by another order.
    new = [item(i, i // 2, 2) for i in range(400, 420)] + [item(900, 3, 4), item(7, 150, 4)]
    done = load_items(store, spark.createDataFrame(new, ORDER_ITEMS))
    assert sorted(done.order_blocks) == [0, 10]
    assert [r.order_item_id for r in done.clashes.collect()] == [7]
    assert sorted(r.order_id for r in done.changed_orders.collect()) == [3, *range(200, 210)]
    whole = spark.createDataFrame(items + new[:-1], ORDER_ITEMS)
    assert rows(stored_orders(store)) == rows(refresh_orders(orders, whole).select(*ORDER_COLS))
    assert rows(store.read("order_items", ORDER_ITEMS)) == rows(whole)
    # Blocks that the load didn't touch still have their first files.
    first, last = store.folders(0), store.folders(1)
    assert {k[1] for k in last if k[0] == "shop_orders" and first.get(k) != last[k]} == {0, 10}
    # The same load again changes nothing.
    assert load_items(store, spark.createDataFrame(new, ORDER_ITEMS)).version == 1
    assert stored_orders(store, version=0).where("order_id >= 200").isEmpty()


def test_failed_load_leaves_the_store_readable(spark, tmp_path):
    store = BlockStore(spark, f"{tmp_path}/store", width=10)
    create_order_store(store, spark.createDataFrame([item(1, 1), item(2, 15)], ORDER_ITEMS), spark.createDataFrame([], SHOP_ORDERS))
    broken = store.read("shop_orders", SHOP_ORDERS).withColumn("price_usd", F.raise_error(F.lit("stopped")).cast("decimal(12,2)"))
    with pytest.raises(Exception, match="stopped"):
        store.commit({"order_items": (spark.createDataFrame([item(3, 1)], ORDER_ITEMS), "order_id", [0]),
                      "shop_orders": (broken, "order_id", [0])})
    assert store.version() == 0 and store.read("order_items", ORDER_ITEMS).count() == 2


def test_blocks_without_ids_or_rows(spark, tmp_path):
    store = BlockStore(spark, f"{tmp_path}/store", width=10)
    assert store.version() == -1 and store.read("t", ITEM_IDS).count() == 0
    ids = spark.createDataFrame([(None, 1), (-1, 2), (25, 3)], ITEM_IDS)
    store.commit({"t": (ids, "order_item_id", None)})
    assert rows(store.read("t", ITEM_IDS)) == rows(ids)
    store.commit({"t": (ids.limit(0), "order_item_id", [-1, 2])})
    assert [tuple(r) for r in store.read("t", ITEM_IDS).collect()] == [(None, 1)]
    assert not os.path.exists(f"{tmp_path}/store/commits/version=2")
