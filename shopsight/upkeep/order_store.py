"""Orders and their items in a block store, which loads keep in step order by order.

The full refresh sums up every order again. Here a load of new items reads and
rewrites only the blocks that hold its orders, and the outcome is the same.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.plans.common import tables_of
from shopsight.sources.blocks import BlockStore
from shopsight.sources.schemas import ORDER_ITEMS, SHOP_ORDERS
from shopsight.sources.snapshots import snapshot_path, write_snapshot
from shopsight.upkeep.loads import REFRESH_ORDER_SUMMARY_SQL, import_order_item_extracts, refresh_orders

ITEM_COLS, ORDER_COLS = ORDER_ITEMS.fieldNames(), SHOP_ORDERS.fieldNames()
#: Which order an item belongs to, stored by item id to find ids that are taken.
ITEM_IDS = "order_item_id long, order_id long"


class ItemLoad(NamedTuple):
    """What one load did: new items, items whose id was taken, the orders it changed, and the blocks it read."""

    appended: DataFrame
    clashes: DataFrame
    changed_orders: DataFrame
    order_blocks: list[int]
    version: int


def create_order_store(store: BlockStore, items: DataFrame, orders: DataFrame) -> int:
    """Store all items, and the orders rebuilt from them."""
    items = items.select(*ITEM_COLS)
    return store.commit({
        "order_items": (items, "order_id", None),
        "order_item_ids": (items.select("order_item_id", "order_id"), "order_item_id", None),
        "shop_orders": (refresh_orders(orders, items).select(*ORDER_COLS), "order_id", None),
    })


def load_items(store: BlockStore, incoming: DataFrame) -> ItemLoad:
    """Add items (one row an id) and bring their orders up to date.

    An item whose id is stored already stays as stored and is reported as a clash, so
    loading the same items again changes nothing. An order that is new has no session,
    as in the full refresh.
    """
    spark = store.spark
    incoming = write_snapshot(incoming.select(*ITEM_COLS), snapshot_path(spark, "incoming", store.root))
    id_blocks = store.blocks_of(incoming, "order_item_id")
    ids = store.read("order_item_ids", ITEM_IDS, id_blocks)
    appended = incoming.join(ids.select("order_item_id"), "order_item_id", "left_anti").select(*ITEM_COLS)
    clashes = incoming.join(ids.select("order_item_id"), "order_item_id", "left_semi").select(*ITEM_COLS)
    blocks = store.blocks_of(appended, "order_id")
    if not blocks:
        return ItemLoad(appended, clashes, store.read("shop_orders", SHOP_ORDERS, []), [], store.version())
    items = store.read("order_items", ORDER_ITEMS, blocks).unionByName(appended)
    before = store.read("shop_orders", SHOP_ORDERS, blocks)
    orders = refresh_orders(before, items)
    version = store.commit({
        "order_items": (items, "order_id", blocks),
        "order_item_ids": (ids.unionByName(appended.select("order_item_id", "order_id")), "order_item_id", id_blocks),
        "shop_orders": (orders.select(*ORDER_COLS), "order_id", blocks),
    })
    return ItemLoad(appended, clashes, orders.where("changed <> 'same'"), blocks, version)


def stored_orders(store: BlockStore, version: int | None = None) -> DataFrame:
    """The order summary as of a load, by default the last."""
    return store.read("shop_orders", SHOP_ORDERS, version=version)


def refresh_touched_orders(spark: SparkSession, source, out_root: str | None = None, width: int = 1_000_000) -> DataFrame:
    """The order summary after the extract files were loaded into stored tables, touching only their orders' blocks."""
    t = tables_of(spark, source)
    store = BlockStore(spark, snapshot_path(spark, "order_store", out_root), width)
    create_order_store(store, t.order_items, t.shop_orders)
    load_items(store, import_order_item_extracts(spark, source, out_root))
    return stored_orders(store)


REFRESH_TOUCHED_ORDERS_SQL = f"SELECT {', '.join(ORDER_COLS)} FROM ({REFRESH_ORDER_SUMMARY_SQL})"
