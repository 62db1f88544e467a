"""Customer totals and chat conversion on small invented shops, with the results worked out by hand."""

from __future__ import annotations

import datetime as dt

from shopsight.plans.customers import customer_summary
from shopsight.plans.support import chat_conversion_monthly
from tests.tiny import make_folder, money, order, session, ts

DAY, NEXT = "2013-01-01 10:00:00", "2013-01-02 10:00:00"


def test_customer_totals(spark, tmp_path):
    folder = make_folder(spark, tmp_path, {
        "users": [(7, ts(DAY), "Ann", "A"), (8, ts(DAY), "Bo", None)],  # 9 visits without being registered
        "website_sessions": [session(2, DAY, user=7, campaign="brand"), session(1, NEXT, user=7, campaign="other"), session(3, DAY, user=9)],
        "shop_orders": [order(1, DAY, 1, price=50, cogs=20), order(2, NEXT, 2, price=30, cogs=10), order(3, NEXT, 2, price=5, cogs=1),
                        order(4, DAY, 99, price=1000)],
        "order_items": [(11, ts(DAY), 1, 1, money(50), money(20), 1)],
        "order_item_refunds": [(1, ts(DAY), 11, 4, money(5)), (2, ts(DAY), 12, 1, money(6))],
        "chat_sessions": [(1, ts(DAY), 7, None, 2), (2, ts(DAY), 10, None, 2)]})
    got = {r.user_id: tuple(r)[1:] for r in customer_summary(spark, folder, str(tmp_path)).collect()}
    # The first visit is the one with the lowest id; its campaign belongs to no channel.
    assert got == {
        7: (2, ts(DAY), ts(NEXT), None, 3, ts(DAY), ts(NEXT), 85.0, 54.0, 5.0, 1),
        8: (0, None, None, None, 0, None, None, 0.0, 0.0, 0.0, 0),
        9: (1, ts(DAY), ts(DAY), "paid_nonbrand", 0, None, None, 0.0, 0.0, 0.0, 0)}


def test_chats_split_visits_from_the_first_months_on(spark, tmp_path):
    shop = {
        "website_sessions": [session(1, "2012-12-31"), session(2, "2013-01-01"), session(3, "2013-01-20"), session(4, "2013-02-01"),
                             session(5, "2013-02-02"), session(6, "2013-02-03")],
        "shop_orders": [order(1, "2013-03-01", 3, price=10), order(2, "2013-02-01", 4, price=20), order(3, "2013-02-01", 4, price=5)],
        "chat_sessions": [(1, ts(DAY), 7, None, 3), (2, ts(DAY), 7, 1, 3), (3, ts(DAY), 7, None, 5), (4, ts("2012-01-01"), 7, 1, 99)]}
    got = sorted(map(tuple, chat_conversion_monthly(spark, make_folder(spark, tmp_path, shop)).collect()))
    jan, feb = dt.date(2013, 1, 1), dt.date(2013, 2, 1)
    assert got == [(jan, "answered", 1, 1, 10.0, 1.0, 10.0), (jan, "none", 1, 0, 0.0, 0.0, 0.0),
                   (feb, "none", 2, 2, 25.0, 1.0, 12.5), (feb, "unanswered", 1, 0, 0.0, 0.0, 0.0)]
    shop["chat_sessions"] = shop["chat_sessions"][3:]
    assert chat_conversion_monthly(spark, make_folder(spark, tmp_path, shop)).isEmpty()
