"""A/B test operators: per-variant metrics and the value of a change."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.metrics import count_where
from shopsight.operators.sessions import order_facts

SESSION = "website_session_id"


def variant_metrics(exposures: DataFrame, orders: DataFrame, variant: str) -> DataFrame:
    """Per variant: distinct exposed sessions, their orders and revenue.

    ``exposures`` holds (variant, website_session_id) rows, repeats allowed; a
    session exposed to two variants counts in both. Orders are reduced to one
    row per session before the join.
    """
    exposed = exposures.select(variant, SESSION).distinct()
    facts = exposed.join(order_facts(orders).select(SESSION, "orders", "revenue"), SESSION, "left")
    return facts.groupBy(variant).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )


def lift(metrics: DataFrame, key: str, value: str, control: str, treatment: str,
         volume: DataFrame, volume_col: str, names: tuple[str, str, str, str, str]) -> DataFrame:
    """One row: control and treatment values, their difference, a volume and difference × volume."""
    both = metrics.agg(
        F.max(F.when(F.col(key) == control, F.col(value))).alias(names[0]),
        F.max(F.when(F.col(key) == treatment, F.col(value))).alias(names[1]),
    )
    vol = volume.select(volume_col).scalar()
    return both.select(
        names[0], names[1], (F.col(names[1]) - F.col(names[0])).alias(names[2]),
        vol.cast("bigint").alias(names[3]),
        ((F.col(names[1]) - F.col(names[0])) * vol).cast("double").alias(names[4]),
    )


#: Standard errors on either side of a gain that hold it in 95 of 100 cases.
Z_95 = 1.96


def conversion_gain(exposures: DataFrame, orders: DataFrame, variant: str, control: str, treatment: str) -> DataFrame:
    """One row: sessions and converted sessions of both variants, and how much more of the
    treatment's sessions converted (``lift``), with its 95% confidence interval.

    ``exposures`` are as for ``variant_metrics``. Several orders of a session count once.
    The three gains are NULL if a variant has no sessions.
    """
    buyers = orders.select(SESSION).where(F.col(SESSION).isNotNull()).distinct().withColumn("_bought", F.lit(True))
    facts = exposures.select(variant, SESSION).distinct().join(buyers, SESSION, "left")
    sides = {"control": F.col(variant) == control, "treatment": F.col(variant) == treatment}
    counts = facts.agg(*[count for name, side in sides.items() for count in (
        count_where(side).alias(f"{name}_sessions"), count_where(side & F.col("_bought")).alias(f"{name}_converted"))])
    share = {name: F.try_divide(F.col(f"{name}_converted").cast("double"), F.col(f"{name}_sessions")) for name in sides}
    error = F.sqrt(sum((F.try_divide(p * (1 - p), F.col(f"{name}_sessions")) for name, p in share.items()), F.lit(0.0)))
    gain = share["treatment"] - share["control"]
    return counts.select("*", gain.alias("lift"), (gain - Z_95 * error).alias("lift_low"),
                         (gain + Z_95 * error).alias("lift_high"))


#: Redrawn tests that an interval is read from; more make its bounds steadier.
REDRAWS = 10_000


def revenue_gain(exposures: DataFrame, orders: DataFrame, variant: str, control: str, treatment: str,
                 redraws: int = REDRAWS) -> DataFrame:
    """One row: sessions and mean revenue per session of both variants, and how much more the
    treatment's sessions bring (``lift``), with its 95% interval.

    ``exposures`` are as for ``variant_metrics``. The interval comes from redrawing the test's
    sessions: in each redraw a session counts a Poisson number of times, on both sides alike if
    it was exposed to both. Equal sessions are drawn together, so the work depends on how many
    different revenues there are. Their draws are seeded by the revenue and all sums are whole
    cents, so the same rows always give the same bounds. Means, lift and bounds are NULL if a
    variant has no sessions.
    """
    sides = exposures.groupBy(SESSION).agg(
        F.max((F.col(variant) == control).cast("long")).alias("control"),
        F.max((F.col(variant) == treatment).cast("long")).alias("treatment"))
    revenue = order_facts(orders).select(SESSION, (F.col("revenue") * 100).cast("long").alias("cents"))
    equal = sides.where("control + treatment > 0").join(revenue, SESSION, "left").groupBy(
        "control", "treatment", F.coalesce("cents", F.lit(0).cast("long")).alias("cents")).agg(F.count(F.lit(1)).alias("n"))
    names = ["draw", "control_n", "control_cents", "treatment_n", "treatment_cents"]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, redraws + 1), np.int64)  # the last column is the test as it was
        for batch in batches:
            for on_control, on_treatment, cents, n in zip(*(c.to_pylist() for c in batch.columns)):
                rng = np.random.default_rng([on_control, on_treatment, cents % 2**63, cents < 0])
                times = np.append(rng.poisson(n, redraws), n)
                sums += np.outer([on_control, on_control * cents, on_treatment, on_treatment * cents], times)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(redraws + 1)), *map(pa.array, sums)], names)

    drawn = equal.mapInArrow(draw, ", ".join(f"{n} long" for n in names)).groupBy("draw").agg(
        *(F.sum(n).alias(n) for n in names[1:]))
    mean = {side: F.try_divide(F.col(f"{side}_cents") / 100, F.col(f"{side}_n")) for side in ("control", "treatment")}
    actual = F.col("draw") == redraws
    gain = mean["treatment"] - mean["control"]
    rows = drawn.agg(
        *(F.coalesce(F.max(F.when(actual, F.col(f"{side}_n"))), F.lit(0)).alias(f"{side}_sessions") for side in mean),
        *(F.max(F.when(actual, m)).alias(f"{side}_revenue") for side, m in mean.items()),
        F.max(F.when(actual, gain)).alias("lift"),
        F.percentile(F.when(~actual, gain), F.array(F.lit(0.025), F.lit(0.975))).alias("bounds"))
    known = F.col("lift").isNotNull()
    return rows.select(
        "control_sessions", "control_revenue", "treatment_sessions", "treatment_revenue", "lift",
        F.when(known, F.least("lift", F.col("bounds")[0])).alias("lift_low"),
        F.when(known, F.greatest("lift", F.col("bounds")[1])).alias("lift_high"))
