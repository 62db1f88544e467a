"""Ids up to 64 bits, stray carriage returns, quoted fields and repeated refunds; all rows are made up."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from shopsight.operators.paths import session_entries
from shopsight.sources.extracts import PAGEVIEWS_EXTRACT, REFUNDS_EXTRACT, SESSIONS_EXTRACT, parse_extract
from shopsight.sources.schemas import SCHEMAS

TIME = '"2015-03-16 10:00:00"'


def parsed(spark, spec, lines):
    rows = [(f"{spec.prefix}2015_03.csv", n, line) for n, line in enumerate(["header", *lines], start=1)]
    result = parse_extract(spark.createDataFrame(rows, "source_file string, line_number long, line string"), spec)
    return {r[0]: r for r in result.rows.collect()}, {r.line_number - 2 for r in result.quarantine.collect()}


def test_refund_lines(spark):
    big = 1234567890123456789
    lines = [f"{big};{TIME};2;3;4.50\r", f"5;{TIME};2;3;4.50\r\r", "\r\r", "\r", f"6;{TIME}\r;2;3;4.50\r",
             f"99999999999999999999;{TIME};2;3;4.50\r", f"7;{TIME};2;3;4.50"]
    rows, bad = parsed(spark, REFUNDS_EXTRACT, lines)
    assert set(rows) == {big, 7} and bad == {1, 2, 4, 5}


def test_session_lines(spark):
    lines = [f'1;{TIME};2;0;"a;b";NULL;"say ""hi""";"desktop";NULL\r', f'2;{TIME};2;0;"NULL";"";"x";NULL;NULL\r',
             f'3;{TIME};2;2;NULL;NULL;NULL;"mobile";NULL\r', f'4;{TIME};2;1;"a"b";NULL;NULL;"mobile";NULL\r',
             f'5;{TIME};2;1;"NULL";"";NULL;"mobile";NULL\r', f'5;{TIME};2;1;"NULL";"";NULL;"mobile";NULL\r']
    rows, bad = parsed(spark, SESSIONS_EXTRACT, lines)
    assert set(rows) == {1, 5} and bad == {1, 2, 3}
    assert rows[1][4:9] == ("a;b", None, 'say "hi"', "desktop", None) and rows[5][4:7] == ("NULL", "", None)
    assert rows[5].line_number == 6


def test_pageview_lines(spark):
    rows, bad = parsed(spark, PAGEVIEWS_EXTRACT, [f'1;{TIME};2;"/a;b?""q"""\r', f"2;{TIME};2;NULL\r", f'3;{TIME};2;"/x";\r'])
    assert rows[1].pageview_url == '/a;b?"q"' and set(rows) == {1} and bad == {1, 2}


@pytest.fixture
def huge_ids(spark):
    """Two sessions whose pageview ids need more than 57 bits."""
    at, top = datetime(2013, 2, 1), 2**62
    rows = [(top + 1, at, 1, "/products"), (top + 2, at, 1, "/the-original-mr-fuzzy"), (top + 3, at, 2, "/products")]
    return spark.createDataFrame(rows, SCHEMAS["website_pageviews"])


def test_landing_with_huge_ids(huge_ids):
    rows = {r.website_session_id: r for r in session_entries(huge_ids, pages=["/home", "/products"]).collect()}
    assert rows[1].first_pageview_id == 2**62 + 1 and rows[1].landing_page == "/products"
    assert (rows[1].bounced, rows[2].bounced) == (0, 1)
