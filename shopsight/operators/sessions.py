"""Session-grain facts and conversion metrics.

Orders are aggregated to one row per session *before* they meet the sessions,
so the join is one-to-one on ``website_session_id`` (no fan-out, no distinct
counts afterwards). The order side is a fraction of the sessions; adaptive
execution turns the join into a broadcast at run time when its measured size
allows, and otherwise it is a sort-merge join on the session id, which is
unique on both sides and therefore not skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SESSION = "website_session_id"


def order_facts(orders: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per session with orders: orders, revenue, items and cost.

    ``extra`` adds named aggregates over the session's order rows, e.g.
    ``{"product_one_orders": count_where(col("primary_product_id") == 1)}``.
    """
    aggs = [
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_usd").alias("revenue"),
        F.sum("items_purchased").alias("items"),
        F.sum("cogs_usd").alias("cogs"),
    ]
    aggs += [c.alias(name) for name, c in (extra or {}).items()]
    return orders.where(F.col(SESSION).isNotNull()).groupBy(SESSION).agg(*aggs)


def session_facts(
    sessions: DataFrame,
    orders: DataFrame,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Each session with its orders: ``orders`` and extra counts default to 0,
    ``revenue``, ``items`` and ``cogs`` stay NULL for a session without orders."""
    facts = order_facts(orders, extra)
    out = sessions.join(facts, SESSION, "left")
    zero_cols = ["orders"] + list((extra or {}).keys())
    return out.fillna(0, subset=zero_cols)


def conversion_metrics(facts: DataFrame, by: Sequence[str | Column],
                       extra: dict[str, Column] | None = None) -> DataFrame:
    """Per group: sessions, orders, revenue, items (NULL revenue when no orders)."""
    aggs = [
        F.count(F.lit(1)).alias("sessions"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("items").alias("items"),
    ]
    aggs += [c.alias(name) for name, c in (extra or {}).items()]
    return facts.groupBy(*by).agg(*aggs)
