"""Time predicates, calendar buckets and period labels.

A date given as text means midnight of that day, so ``before("2012-04-12")``
excludes all of 12 April and a closed window ending on a date keeps only the
first instant of its last day. Comparisons are on the bare stored column so
that Parquet scans can push them down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsight.functions.columns import as_column


def instant(value) -> Column:
    """A literal date or datetime text as a TIMESTAMP_NTZ (a bare date is midnight)."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("timestamp_ntz")


def in_window(ts, start=None, end=None, closed: str = "left") -> Column:
    """Whether ``ts`` lies in a window; either end may be open-ended (None).

    ``closed`` is one of 'both', 'left' ([start, end)), 'right' ((start, end])
    or 'neither' ((start, end)).
    """
    if closed not in ("both", "left", "right", "neither"):
        raise ValueError(f"closed must be 'both', 'left', 'right' or 'neither', not {closed!r}")
    c = as_column(ts)
    conds = []
    if start is not None:
        lo = instant(start)
        conds.append(c >= lo if closed in ("both", "left") else c > lo)
    if end is not None:
        hi = instant(end)
        conds.append(c <= hi if closed in ("both", "right") else c < hi)
    if not conds:
        return F.lit(True)
    out = conds[0]
    for cond in conds[1:]:
        out = out & cond
    return out


def before(ts, end) -> Column:
    """ts < end."""
    return in_window(ts, None, end, "left")


def week_start(ts) -> Column:
    """The Sunday that starts the week of ``ts``, as a DATE (year included)."""
    d = F.to_date(as_column(ts))
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(ts) -> Column:
    """First day of the calendar month of ``ts``."""
    return F.trunc(F.to_date(as_column(ts)), "month")


def quarter_start(ts) -> Column:
    """First day of the calendar quarter of ``ts``."""
    return F.trunc(F.to_date(as_column(ts)), "quarter")


def time_bucket(ts, grain: str) -> Column:
    """Bucket key of ``ts`` for grain 'day', 'week' (Sunday start), 'month' or 'quarter'."""
    if grain == "day":
        return F.to_date(as_column(ts))
    if grain == "week":
        return week_start(ts)
    if grain == "month":
        return month_start(ts)
    if grain == "quarter":
        return quarter_start(ts)
    raise ValueError(f"unknown grain {grain!r}")


def year_of(ts) -> Column:
    return F.year(as_column(ts)).cast("bigint")


def month_of(ts) -> Column:
    return F.month(as_column(ts)).cast("bigint")


def quarter_of(ts) -> Column:
    return F.quarter(as_column(ts)).cast("bigint")


def label_period(ts, cutovers: Sequence, labels: Sequence[str]) -> Column:
    """Label of the period holding ``ts``: ``labels[i]`` before ``cutovers[i]``.

    The cutover instant itself belongs to the later period, and the last label
    covers everything from the last cutover on.
    """
    if len(labels) != len(cutovers) + 1:
        raise ValueError("need one label more than cutovers")
    c = as_column(ts)
    out = None
    for cut, label in zip(cutovers, labels[:-1]):
        cond = c < instant(cut)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return F.lit(labels[-1])
    return out.otherwise(F.lit(labels[-1]))
