"""Keys and references against plain counts, with ids on both sides of zero and at the ends of their range."""

from __future__ import annotations

import collections
import random

import pytest

from shopsight.sources.schemas import ALL_TABLES, FOREIGN_KEYS
from shopsight.sources.tables import ShopTables
from shopsight.upkeep import chat, checks, keys
from tests.tiny import make_folder, order, pageview, session, ts

EDGES = [None, -2**63, 2**63 - 1, -65, -64, -1, 0, 63, 64]


@pytest.fixture(scope="module")
def ids():
    rng = random.Random(5)
    some = lambda n: [rng.choice([rng.randrange(-200, 200), rng.choice(EDGES)]) for _ in range(n)]
    return some(150), some(300)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, ids):
    sessions, viewed = ids
    day = "2014-01-01"
    return make_folder(spark, tmp_path_factory.mktemp("keys"), {
        "website_sessions": [session(i, day) for i in sessions],
        "website_pageviews": [pageview(n, day, i, "/home") for n, i in enumerate(viewed)],
        "users": [(1, ts(day), "Ann", "Lee")]})


@pytest.mark.parametrize("broadcast", [10**6, 0])
def test_violations_equal_plain_counts(spark, folder, ids, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(keys, "BROADCAST_BLOCKS", broadcast)
    sessions, viewed = ids
    repeated = {(i, n) for i, n in collections.Counter(sessions).items() if i is None or n > 1}
    found = checks.check_primary_keys(spark, folder, str(tmp_path)).collect()
    assert len(found) == len(repeated)
    assert {tuple(r) for r in found} == {("website_sessions", *r) for r in repeated}
    orphans = {(i, n) for i, n in collections.Counter(viewed).items() if i is not None and i not in sessions}
    found = checks.check_foreign_keys(spark, folder, out_root=str(tmp_path)).collect()
    assert len(found) == len(orphans) > 0
    assert {tuple(r) for r in found} == {("website_pageviews", "website_session_id", *r) for r in orphans}


def test_audit_counts_ids(spark, folder, ids):
    found = {r.table_name: (r.total_records, r.distinct_ids) for r in checks.load_audit(spark, folder).collect()}
    assert found["website_sessions"] == (150, len({*ids[0]} - {None}))
    assert found["shop_orders"] == (0, 0)


def test_clean_tables_need_no_second_look(spark, tmp_path):
    day = "2014-01-01"
    clean = make_folder(spark, tmp_path, {
        "website_sessions": [session(i, day) for i in range(100)], "users": [(1, ts(day), "Ann", "Lee")],
        "products": [(1, ts(day), "Bear")], "shop_orders": [order(i, day, i) for i in range(50)]})
    t = ShopTables(spark, clean)
    assert keys.repeated_keys(t, ALL_TABLES, str(tmp_path)) == {}
    assert keys.missing_parents(t, list(FOREIGN_KEYS), str(tmp_path)) == {}
    assert {r.violations for r in chat.load_chat_tables(spark, clean, str(tmp_path)).collect()} == {0}
