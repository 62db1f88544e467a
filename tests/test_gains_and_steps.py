"""Revenue intervals, ordered steps and the month-end close on small invented rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsight.operators.experiments import revenue_gain
from shopsight.sources.schemas import SHOP_ORDERS, WEBSITE_SESSIONS
from shopsight.upkeep.month_end import changed_months, monthly_figures, run_month_end
from tests.tiny import order, session


def test_revenue_interval_agrees_with_redrawing_sessions(spark):
    rng = np.random.default_rng(5)
    seen = [(i, "a" if i % 2 else "b") for i in range(3000)] + [(i, "a") for i in range(0, 400, 2)]  # some saw both
    paid = {i: round(float(p), 2) for i, p in enumerate(rng.choice([0, 0, 0, 0, 24.99, 49.99, 109.98], 3000)) if p}
    orders = spark.createDataFrame([order(i, "2015-01-01", i, price=p) for i, p in paid.items()], SHOP_ORDERS)
    exposures = spark.createDataFrame([(s, v) for s, v in seen + seen[:50]], "website_session_id long, v string")
    row = revenue_gain(exposures, orders, "v", "a", "b").first()
    on, revenue = np.zeros((2, 3000)), np.array([paid.get(i, 0) for i in range(3000)])
    for s, v in seen:
        on["ab".index(v), s] = 1
    mean = lambda w: [(w * side * revenue).sum() / (w * side).sum() for side in on]
    plain = mean(1)
    assert (row.control_sessions, row.treatment_sessions) == tuple(on.sum(1))
    assert np.allclose([row.control_revenue, row.treatment_revenue, row.lift], [*plain, plain[1] - plain[0]])
    lifts = [b - a for a, b in (mean(np.bincount(rng.integers(0, 3000, 3000), minlength=3000)) for _ in range(4000))]
    low, high = np.quantile(lifts, [0.025, 0.975])
    assert abs(row.lift_low - low) < 0.06 * (high - low) and abs(row.lift_high - high) < 0.06 * (high - low)
    assert revenue_gain(exposures.repartition(7), orders, "v", "a", "b").first() == row
    empty = revenue_gain(exposures.where("v = 'a'"), orders, "v", "a", "b").first()
    assert (empty.treatment_sessions, empty.treatment_revenue, empty.lift, empty.lift_low, empty.lift_high) == (0, None, None, None, None)


def test_months_are_new_changed_or_the_same(spark):
    sessions = lambda *days: spark.createDataFrame([session(i, d) for i, d in enumerate(days)], WEBSITE_SESSIONS)
    orders = lambda *rows: spark.createDataFrame([order(i, d, i, price=p) for i, (d, p) in enumerate(rows)], SHOP_ORDERS)
    old = monthly_figures(sessions("2015-01-03", "2015-01-04", "2015-02-01"), orders(("2015-02-02", 5), ("2014-12-31", 7)))
    new = monthly_figures(sessions("2015-01-03", "2015-01-04", "2015-02-01", "2015-03-01"), orders(("2015-02-02", 6)))
    assert sorted(map(tuple, changed_months(old, new).collect())) == [
        (2014, 12, 0, 0, None, "changed"), (2015, 1, 2, 0, None, "same"), (2015, 2, 1, 1, 6.0, "changed"), (2015, 3, 1, 0, None, "new")]


def test_second_close_changes_nothing(spark, data_root, tmp_path):
    first, loaded = run_month_end(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    assert first.where("change <> 'same'").count() > 0
    assert first.agg(F.sum("sessions")).first()[0] == loaded.website_sessions.count()
    assert first.agg(F.sum("monthly_orders")).first()[0] == loaded.shop_orders.count()
    assert run_month_end(spark, loaded, str(tmp_path))[0].where("change <> 'same'").isEmpty()
