"""Invariants of the upkeep jobs on the odd folder (nulls, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopsight.sources.schemas import ALL_TABLES, WEBSITE_SESSIONS
from shopsight.sources.tables import ShopTables
from shopsight.upkeep import backup, loads


def test_backup_then_restore_is_the_identity(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    rows = {r.table_name: r for r in backup.backup_restore_check(spark, odd, out_root=str(tmp_path)).collect()}
    assert set(rows) == set(ALL_TABLES)
    for r in rows.values():
        assert r.restored_rows == r.source_rows and r.missing_rows == 0 and r.extra_rows == 0


def test_refresh_twice_changes_nothing(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    first = loads.refresh_order_summary(spark, odd, out_root=str(tmp_path))
    t = ShopTables(spark, odd)
    items = loads._all_items(t, loads.import_order_item_extracts(spark, odd, out_root=str(tmp_path)))
    second = loads.refresh_orders(first.drop("changed"), items)
    assert second.where(F.col("changed") != "same").count() == 0
    assert first.where(F.col("changed") == "fixed").count() > 0


def test_normalised_sources_are_stable_and_case_free(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    once = loads.normalize_traffic_sources(spark, odd, out_root=str(tmp_path))
    raw = ShopTables(spark, odd).website_sessions
    assert once.count() == raw.count()
    twice = once.withColumns({c: loads.normalize_text(c) for c in loads.TRAFFIC_TEXT}).select(*WEBSITE_SESSIONS.fieldNames())
    assert once.exceptAll(twice).count() == 0
    sources = {r[0] for r in once.select("utm_source").distinct().collect()}
    assert sources <= {None, "gsearch", "bsearch", "socialbook"}
    assert once.where(F.col("utm_source").isNull()).count() == raw.where(F.col("utm_source").isNull()).count()


def test_backfill_keeps_rows_and_fills_flags(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    out = loads.backfill_primary_item_flag(spark, odd, out_root=str(tmp_path))
    raw = ShopTables(spark, odd).order_items
    assert out.count() == raw.count()
    assert out.where(F.col("is_primary_item").isNull()).count() == 0
    kept = raw.where(F.col("is_primary_item").isNotNull())
    assert kept.exceptAll(out).count() == 0


def test_diff_counts_by_multiplicity(spark):
    src = spark.createDataFrame([(1, "a\t"), (1, "a\t"), (2, None), (3, "é")], "k long, v string")
    got = spark.createDataFrame([(1, "a\t"), (2, None), (3, "é"), (4, "x")], "k long, v string")
    row = backup.diff_tables(src, got, "t").collect()[0]
    assert (row.source_rows, row.restored_rows, row.missing_rows, row.extra_rows) == (4, 4, 1, 1)


def test_csv_backup_round_trips_odd_text(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    rows = backup.backup_restore_check(spark, odd, out_root=str(tmp_path), fmt="csv").collect()
    for r in rows:
        assert (r.table_name, r.missing_rows, r.extra_rows) == (r.table_name, 0, 0)
        assert r.restored_rows == r.source_rows


def test_csv_backup_keeps_null_empty_and_line_breaks(spark, tmp_path):
    # Made-up rows: text with outer spaces, a tab, CR and LF, an empty string and a NULL.
    df = spark.createDataFrame([(1, " a\tb "), (2, "x\r\ny"), (3, ""), (4, None), (5, 'say "hi";')],
                               "k long, v string")
    path = backup.backup_table(df, str(tmp_path / "b"), "csv")
    back = backup.restore_table(spark, path)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_csv_backup_refuses_the_null_marker(spark, tmp_path):
    df = spark.createDataFrame([(1, "\\N")], "k long, v string")
    with pytest.raises(ValueError):
        backup.backup_table(df, str(tmp_path / "m"), "csv")
