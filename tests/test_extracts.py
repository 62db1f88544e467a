"""Extract parsing and merging on made-up lines, including malformed ones."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from shopsight.sources.extracts import ORDER_ITEMS_EXTRACT, REFUNDS_EXTRACT, parse_extract, read_extract_files
from shopsight.sources.schemas import EXTRACT_LINES, ORDER_ITEM_REFUNDS
from shopsight.upkeep.loads import append_rows, upsert

HEADER = '"order_item_id";"created_at";"order_id";"product_id";"price_usd";"cogs_usd";"is_primary_item"\r'

# Invented extract lines, several deliberately malformed.
ITEM_LINES = [
    ("order_items_2015_02_a.csv", 1, HEADER),
    ("order_items_2015_02_a.csv", 2, '900;"2015-02-01 17:05:08";669;2;59.99;22.00;1\r'),
    ("order_items_2015_02_a.csv", 3, '900;"2015-02-01 17:05:08";669;2;59.99;22.00;1\r'),       # sent twice
    ("order_items_2015_02_a.csv", 4, '901;"2015-02-01 17:05:08";669;4;24,99;9.75;0\r'),        # decimal comma
    ("order_items_2015_02_a.csv", 5, '902;"2015-02-30 10:00:00";670;1;49.99;20.00;1\r'),       # no such day
    ("order_items_2015_02_a.csv", 6, '903;"2015-02-03 24:00:00";671;1;49.99;20.00;1\r'),       # no such hour
    ("order_items_2015_02_a.csv", 7, '904;"2015-02-03 10:00:00";672;1;49.99;20.00\r'),         # missing field
    ("order_items_2015_02_a.csv", 8, '905;"2015-02-03 10:00:00";672;1;49.99;20.00;1;7\r'),     # extra field
    ("order_items_2015_02_a.csv", 9, "ERROR 1205: lock wait timeout exceeded\r"),
    ("order_items_2015_02_a.csv", 10, '906;"2015-02-03 11:00:00";673;3;44.99;15.25;1\r'),
    ("order_items_2015_02_a.csv", 11, ""),
    ("order_items_2015_03_a.csv", 1, HEADER),
    ("order_items_2015_03_a.csv", 2, '906;"2015-02-03 11:00:00";673;3;44.99;15.25;0\r'),       # 906 again, differs
    ("order_items_2015_03_a.csv", 3, '907;"2015-03-01 00:00:00";674;1;49.99;20.00;2\r'),       # flag not 0/1
    ("order_items_2015_03_a.csv", 4, '908;"2015-03-08 02:30:00";675;1;49.99;20.00;1'),         # no carriage return
    ("order_item_refunds_2015_03_a.csv", 2, '1;"2015-03-02 10:00:00";908;675;49.99\r'),        # other kind
]


def test_item_lines_parse_and_quarantine(spark):
    lines = spark.createDataFrame(ITEM_LINES, EXTRACT_LINES)
    parsed = parse_extract(lines, ORDER_ITEMS_EXTRACT)
    rows = {r.order_item_id: r for r in parsed.rows.collect()}
    assert set(rows) == {900, 908}
    assert rows[900].created_at == dt.datetime(2015, 2, 1, 17, 5, 8)
    assert rows[900].price_usd == Decimal("59.99")
    assert (rows[900].source_file, rows[900].line_number) == ("order_items_2015_02_a.csv", 2)
    assert rows[908].created_at == dt.datetime(2015, 3, 8, 2, 30)
    bad = {(r.source_file, r.line_number): r.reason for r in parsed.quarantine.collect()}
    assert set(bad) == {("order_items_2015_02_a.csv", n) for n in (4, 5, 6, 7, 8, 9, 10)} | {
        ("order_items_2015_03_a.csv", 2), ("order_items_2015_03_a.csv", 3)}
    assert "price_usd" in bad[("order_items_2015_02_a.csv", 4)]
    assert "fields" in bad[("order_items_2015_02_a.csv", 7)]
    assert "different" in bad[("order_items_2015_03_a.csv", 2)]


def test_refund_upsert_is_idempotent(spark):
    stored = spark.createDataFrame(
        [(1, dt.datetime(2015, 1, 25), 10, 5, Decimal("49.99")), (2, dt.datetime(2015, 1, 26), 11, 6, Decimal("20.00"))],
        ORDER_ITEM_REFUNDS)
    lines = spark.createDataFrame([
        ("order_item_refunds_2015_02_a.csv", 1, '"order_item_refund_id";"created_at";"order_item_id";"order_id";"refund_amount_usd"\r'),
        ("order_item_refunds_2015_02_a.csv", 2, '1;"2015-01-25 00:00:00";10;5;25.00\r'),   # a correction
        ("order_item_refunds_2015_02_a.csv", 3, '2;"2015-01-26 00:00:00";11;6;20.00\r'),   # a repeat
        ("order_item_refunds_2015_02_a.csv", 4, '3;"2015-02-02 00:00:00";12;7;24.99\r'),   # new
    ], EXTRACT_LINES)
    incoming = parse_extract(lines, REFUNDS_EXTRACT).rows.select(*ORDER_ITEM_REFUNDS.fieldNames())
    first = upsert(stored, incoming, "order_item_refund_id")
    changes = {r.order_item_refund_id: (r.change, r.refund_amount_usd) for r in first.collect()}
    assert changes == {1: ("updated", Decimal("25.00")), 2: ("unchanged", Decimal("20.00")),
                       3: ("inserted", Decimal("24.99"))}
    again = upsert(first.drop("change"), incoming, "order_item_refund_id")
    assert {r.change for r in again.collect()} == {"unchanged"}


def test_append_reports_clashes_and_is_repeatable(spark):
    existing = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    incoming = spark.createDataFrame([(2, "x"), (3, "c")], "id long, v string")
    once = append_rows(existing, incoming, "id")
    assert {(r.id, r.v, r.status) for r in once.collect()} == {(1, "a", "existing"), (2, "b", "clash"), (3, "c", "appended")}
    twice = append_rows(once.drop("status"), incoming, "id")
    assert {(r.id, r.v, r.status) for r in twice.collect()} == {(1, "a", "existing"), (2, "b", "clash"), (3, "c", "clash")}


def test_extract_files_read_as_numbered_lines(spark, tmp_path):
    # Invented file in the extract layout: CRLF line ends and an empty last line.
    path = tmp_path / "order_items_2015_04_x.csv"
    path.write_bytes(HEADER.encode() + b"\n" + b'950;"2015-04-01 10:00:00";800;1;49.99;20.00;1\r\n')

    lines = read_extract_files(spark, str(path))
    got = sorted((r.line_number, r.line) for r in lines.collect())
    assert got == [(1, HEADER), (2, '950;"2015-04-01 10:00:00";800;1;49.99;20.00;1\r'), (3, "")]
    rows = parse_extract(lines, ORDER_ITEMS_EXTRACT).rows.collect()
    assert [(r.order_item_id, r.source_file, r.line_number) for r in rows] == [(950, "order_items_2015_04_x.csv", 2)]


def test_large_files_are_cut_anywhere(spark, tmp_path):
    # Invented lines of all lengths; some are empty, one is longer than several ranges.
    rng = random.Random(8)
    files = {f"order items {k}%20.csv": ["é" * rng.choice([0, 1, 7, 40]) + str(i) * (i % 3) + "\r" * (i % 2) for i in range(300)]
             for k in range(3)}
    files["order items 1%20.csv"][100] = "x" * 5000
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    (tmp_path / "empty+last é.csv").write_bytes(b"a\n\n")
    files["empty+last é.csv"] = ["a", "", ""]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("701", "64m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found = read_extract_files(spark, str(tmp_path), f"{tmp_path}-out").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert sorted(map(tuple, found)) == sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1))


def test_random_refund_lines_round_trip_and_corruptions_are_quarantined(spark):
    rnd = random.Random(5)
    good, bad = [], []
    for i in range(300):
        ts = dt.datetime(2015, rnd.randint(1, 12), rnd.randint(1, 28), rnd.randint(0, 23), rnd.randint(0, 59),
                         rnd.randint(0, 59))
        amount = Decimal(rnd.randint(0, 999999)) / 100
        good.append((1000 + i, ts, rnd.randint(1, 10**6), rnd.randint(1, 10**6), amount))
    lines = [("order_item_refunds_2015_05_r.csv", 1, '"order_item_refund_id";"x"\r')]
    for n, (rid, ts, item, order, amount) in enumerate(good, start=2):
        lines.append(("order_item_refunds_2015_05_r.csv", n, f'{rid};"{ts:%Y-%m-%d %H:%M:%S}";{item};{order};{amount:.2f}\r'))
    # Made-up corruptions of valid lines: a dropped field, a decimal comma, a bad month, text in an id.
    corruptions = [lambda t: t.rsplit(";", 1)[0], lambda t: t.replace(".", ","),
                   lambda t: re.sub(r'"2015-\d{2}-', '"2015-13-', t, count=1), lambda t: "x" + t]
    for j in range(60):
        src = lines[1 + rnd.randrange(len(good))][2].rstrip("\r")
        bad.append(("order_item_refunds_2015_06_r.csv", j + 2, corruptions[j % 4](src) + "\r"))
    df = spark.createDataFrame(lines + bad, EXTRACT_LINES)
    parsed = parse_extract(df, REFUNDS_EXTRACT)
    got = {(r.order_item_refund_id, r.created_at, r.order_item_id, r.order_id, r.refund_amount_usd)
           for r in parsed.rows.collect()}
    assert got == set(good)
    assert parsed.quarantine.count() == len(bad)
