"""Segment pivots: one column per named predicate and measure.

Counts use conditional sums rather than ``pivot().count()``, so an empty cell
is 0, segments may overlap, and the aggregate stays a single partial/final
hash aggregation (no ``Expand`` of each row per distinct count).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.metrics import ratio


def segment_pivot(
    df: DataFrame,
    by: Sequence[str | Column],
    segments: Mapping[str, Column],
    measures: Mapping[str, Column | None],
    name: str = "{segment}_{measure}",
    baseline: str | None = None,
    share_name: str = "{segment}_pct_of_{baseline}",
) -> DataFrame:
    """Per group, for each segment and measure, the measure summed over the
    segment's rows; a measure of None counts the rows. Counts default to 0.

    With ``baseline`` (one of the segments), every other segment also gets its
    first measure as a share of the baseline's, rounded half up to 4 decimals and
    NULL when the baseline is 0.
    """
    aggs = []
    for seg, pred in segments.items():
        for meas, value in measures.items():
            label = name.format(segment=seg, measure=meas)
            if value is None:
                agg = F.coalesce(F.sum(F.when(pred, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")
            else:
                agg = F.sum(F.when(pred, value))
            aggs.append(agg.alias(label))
    out = df.groupBy(*by).agg(*aggs)
    if baseline is None:
        return out
    first = next(iter(measures))
    base_col = name.format(segment=baseline, measure=first)
    shares = {share_name.format(segment=seg, baseline=baseline):
              ratio(name.format(segment=seg, measure=first), base_col)
              for seg in segments if seg != baseline}
    return out.withColumns(shares)
