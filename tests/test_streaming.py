"""Stream ingestion survives a failed batch and equals the batch merge."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopsight.sources.extracts import REFUNDS_EXTRACT, parse_extract
from shopsight.sources.schemas import EXTRACT_LINES, ORDER_ITEM_REFUNDS, ORDER_ITEMS, SHOP_ORDERS
from shopsight.streaming.extracts import current_refunds, start_refund_stream, stream_order_item_extracts, stream_refund_extracts
from shopsight.upkeep.loads import upsert

HEADER = '"order_item_refund_id";"created_at";"order_item_id";"order_id";"refund_amount_usd"\r'

# Invented refund extract files; one line in the second file is malformed.
FILES = {
    "order_item_refunds_2015_02_t.csv": [HEADER, '1;"2015-01-25 00:00:00";10;5;25.00\r', '3;"2015-02-02 00:00:00";12;7;24.99\r', ""],
    "order_item_refunds_2015_03_t.csv": [HEADER, '4;"2015-03-02 00:00:00";13;8;9.99\r', '5;"2015-03-31 25:00:00";14;9;1.00\r', ""],
    "order_item_refunds_2015_04_t.csv": [HEADER, '3;"2015-02-02 00:00:00";12;7;24.99\r', '6;"2015-04-01 00:00:00";15;9;5.00\r', ""],
}


def _lines(spark, name):
    return spark.createDataFrame([(name, i + 1, text) for i, text in enumerate(FILES[name])], EXTRACT_LINES)


def test_refund_stream_recovers_from_a_failed_batch(spark, tmp_path):
    stored = spark.createDataFrame(
        [(1, dt.datetime(2015, 1, 25), 10, 5, Decimal("49.99")), (2, dt.datetime(2015, 1, 26), 11, 6, Decimal("20.00"))],
        ORDER_ITEM_REFUNDS)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    names = sorted(FILES)
    for name in names[:2]:
        _lines(spark, name).coalesce(1).write.parquet(f"{landing}/{name[:-4]}")

    def fail_second(batch_id):
        if batch_id == 1:
            raise RuntimeError("simulated executor loss after writing batch 1")

    with pytest.raises(Exception):
        stream_refund_extracts(spark, f"{landing}/*/*.parquet", stored, root, after_batch=fail_second)
    _lines(spark, names[2]).coalesce(1).write.parquet(f"{landing}/{names[2][:-4]}")
    final = stream_refund_extracts(spark, f"{landing}/*/*.parquet", stored, root)

    all_lines = _lines(spark, names[0]).unionByName(_lines(spark, names[1])).unionByName(_lines(spark, names[2]))
    want = upsert(stored, parse_extract(all_lines, REFUNDS_EXTRACT).rows.select(*ORDER_ITEM_REFUNDS.fieldNames()),
                  "order_item_refund_id").drop("change")
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, want.collect()))
    assert {r.order_item_refund_id for r in final.collect()} == {1, 2, 3, 4, 6}
    quarantine = spark.read.parquet(f"{root}/tables/refund_quarantine")
    assert [(r.source_file, r.line_number) for r in quarantine.collect()] == [("order_item_refunds_2015_03_t.csv", 3)]


def test_long_running_refund_stream(spark, tmp_path):
    stored = spark.createDataFrame([(2, dt.datetime(2015, 1, 26), 11, 6, Decimal("20.00"))], ORDER_ITEM_REFUNDS)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    name = sorted(FILES)[0]
    _lines(spark, name).coalesce(1).write.parquet(f"{landing}/{name[:-4]}")
    query = start_refund_stream(spark, f"{landing}/*/*.parquet", stored, root, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert {r.order_item_refund_id for r in current_refunds(spark, root, stored).collect()} == {1, 2, 3}


def test_order_item_stream_reports_each_clash_and_bad_line_once(spark, tmp_path):
    """Invented item extracts: item 1 is stored already, one line is cut short, and both come before later files."""
    at = dt.datetime(2015, 1, 25)
    items = spark.createDataFrame([(1, at, 10, 1, Decimal("49.99"), Decimal("20.00"), 1)], ORDER_ITEMS)
    orders = spark.createDataFrame([(10, at, 5, 1, 1, Decimal("49.99"), Decimal("20.00"))], SHOP_ORDERS)
    line = lambda item, order: f'{item};"2015-02-03 00:00:00";{order};2;59.99;22.00;1\r'
    files = [["h\r", line(1, 10), "7;broken\r", ""], ["h\r", line(2, 11), ""], ["h\r", line(3, 12), ""]]
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    for n, lines in enumerate(files):
        rows = [(f"order_items_2015_0{n}.csv", i + 1, text) for i, text in enumerate(lines)]
        spark.createDataFrame(rows, EXTRACT_LINES).coalesce(1).write.parquet(f"{landing}/{n}")
        result = stream_order_item_extracts(spark, f"{landing}/*/*.parquet", items, orders, root)
    assert {r.order_id: r.primary_product_id for r in result.collect()} == {10: 1, 11: 2, 12: 2}
    assert [r.order_item_id for r in spark.read.parquet(f"{root}/tables/order_item_clashes").collect()] == [1]
    assert [r.line_number for r in spark.read.parquet(f"{root}/tables/order_item_quarantine").collect()] == [3]


def test_a_later_line_takes_an_item_back(spark, tmp_path):
    """Invented item extracts: item 2 comes first in order 11, then with another price in order 12, so neither counts.
    Order 10 isn't touched, and no batch writes it."""
    at = dt.datetime(2015, 1, 25)
    items = spark.createDataFrame([(1, at, 10, 1, Decimal("49.99"), Decimal("20.00"), 1)], ORDER_ITEMS)
    orders = spark.createDataFrame([(10, at, 5, 1, 1, Decimal("49.99"), Decimal("20.00"))], SHOP_ORDERS)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    wanted = [{10, 11}, {10, 13}]
    for n, lines in enumerate([["h", '2;"2015-02-03 00:00:00";11;2;59.99;22.00;1'],
                               ["h", '2;"2015-02-03 00:00:00";12;2;49.99;22.00;1', '3;"2015-02-03 00:00:00";13;2;59.99;22.00;1']]):
        rows = [(f"order_items_2015_0{n}.csv", i + 1, text) for i, text in enumerate(lines)]
        spark.createDataFrame(rows, EXTRACT_LINES).coalesce(1).write.parquet(f"{landing}/{n}")
        result = stream_order_item_extracts(spark, f"{landing}/*/*.parquet", items, orders, root)
        assert {r.order_id for r in result.collect()} == wanted[n]
    quarantine = spark.read.parquet(f"{root}/tables/order_item_quarantine").collect()
    assert sorted((r.source_file, r.line_number) for r in quarantine) == [("order_items_2015_00.csv", 2), ("order_items_2015_01.csv", 2)]
    changes = spark.read.parquet(f"{root}/tables/shop_orders_changes").collect()
    assert sorted((r.batch_id, r.order_id, r.row is None) for r in changes) == [(0, 11, False), (1, 11, True), (1, 13, False)]
