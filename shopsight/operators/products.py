"""Product sales, cross-sell and refund operators.

All are single keyed aggregations: refunds are first reduced to one row per
item and add-ons to one row per order, so every join is one-to-one on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight import config as c
from shopsight.functions.metrics import count_where, flag, money, ratio


def product_sales(rows: DataFrame, by, products: dict[int, str] | None = None) -> DataFrame:
    """Sales rows, revenue and margin (price minus cost) per group, in total and, with
    ``products`` (product id -> label), per product as ``<label>_rev`` and
    ``<label>_marg`` (NULL where the product sold nothing in the group)."""
    margin = F.col("price_usd") - F.col("cogs_usd")
    per_product = []
    for pid, label in (products or {}).items():
        is_p = F.col("product_id") == pid
        per_product += [money(F.sum(F.when(is_p, F.col("price_usd")))).alias(f"{label}_rev"),
                        money(F.sum(F.when(is_p, margin))).alias(f"{label}_marg")]
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("number_of_sales"),
        *per_product,
        money(F.sum("price_usd")).alias("total_revenue"),
        money(F.sum(margin)).alias("total_margin"),
    )


def refund_rates(items: DataFrame, refunds: DataFrame, by, products=c.PRODUCT_IDS,
                 any_product: bool = False) -> DataFrame:
    """Items sold and refund records per item, per group and product.

    Refunds are matched to items by ``order_item_id`` and dated by the sale.
    With ``any_product`` each product's numerator counts the refunds of all
    items of the group (the original script's defect, kept for parity).
    """
    per_item = refunds.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("_refunds"))
    rows = items.join(per_item, "order_item_id", "left").fillna(0, subset=["_refunds"])
    aggs = [F.sum("_refunds").alias("_all_refunds")]
    for n in products:
        is_n = F.col("product_id") == n
        aggs.append(count_where(is_n).alias(f"p{n}_orders"))
        aggs.append(F.coalesce(F.sum(F.when(is_n, F.col("_refunds"))), F.lit(0)).alias(f"_p{n}_refunds"))
    m = rows.groupBy(*by).agg(*aggs)
    cols = []
    for n in products:
        num = "_all_refunds" if any_product else f"_p{n}_refunds"
        cols += [f"p{n}_orders", ratio(num, f"p{n}_orders").alias(f"p{n}_refund_rt")]
    keys = m.columns[:len(by)]
    return m.select(*keys, *cols)


def cross_sell(orders: DataFrame, items: DataFrame, products=c.PRODUCT_IDS) -> DataFrame:
    """Per primary product: orders, and orders holding each add-on product at least once."""
    per_order = items.groupBy("order_id").agg(
        *[F.max(flag(F.col("product_id") == n)).alias(f"_has_{n}") for n in products])
    rows = orders.select("order_id", "primary_product_id").join(per_order, "order_id", "left")
    m = rows.groupBy("primary_product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        *[count_where(F.col(f"_has_{n}") == 1).alias(f"_xsold_p{n}") for n in products],
    )
    return m.select("primary_product_id", "total_orders", *[f"_xsold_p{n}" for n in products],
                    *[ratio(f"_xsold_p{n}", "total_orders").alias(f"p{n}_xsell_rt") for n in products])
