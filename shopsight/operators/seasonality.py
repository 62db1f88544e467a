"""Load profile by hour of day and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.metrics import ratio

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def hour_weekday_profile(df, ts: str = "created_at") -> DataFrame:
    """Mean rows per hour for each weekday, over the dates of that weekday that
    have rows in that hour (hours without rows are left out, not counted as 0)."""
    per_hour = df.groupBy(F.to_date(ts).alias("_date"), F.hour(ts).cast("bigint").alias("hr")).agg(
        F.count(F.lit(1)).alias("_n"))
    wd = F.weekday("_date")
    cols = []
    for i, name in enumerate(WEEKDAYS):
        hit = wd == i
        cols.append(ratio(F.sum(F.when(hit, F.col("_n"))), F.count(F.when(hit, F.lit(1))), 1).alias(name))
    return per_hour.groupBy("hr").agg(*cols).orderBy("hr")
