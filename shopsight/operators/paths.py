"""Landing pages, bounces and funnels at session grain.

Everything here is one hash/sort aggregation keyed by session over the
pageviews, built only from decomposable aggregates (min, max, conditional
max). Partial aggregation runs before the shuffle, so a session holding a
large share of all hits is reduced to one row per map task, and repeated
copies of a pageview row (same id) change nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.metrics import ratio

SESSION = "website_session_id"
PV = "website_pageview_id"


def page_code(pages: Sequence[str]) -> Column:
    """1-based position of the pageview's URL in ``pages``, 0 for any other URL."""
    code = F.lit(0)
    for i, url in reversed(list(enumerate(pages, start=1))):
        code = F.when(F.col("pageview_url") == url, F.lit(i)).otherwise(code)
    return code


def session_entries(pageviews: DataFrame, landing_filter: Column | None = None,
                    pages: Sequence[str] | None = None) -> DataFrame:
    """Per session: the landing pageview and whether the session bounced.

    The landing pageview is the lowest pageview id (not the earliest time)
    among the pageviews matching ``landing_filter`` (all when None); its URL
    and time are ``landing_page`` and ``landed_at``. ``bounced`` is 1 when the
    session has exactly one distinct pageview id over *all* its pageviews.
    Sessions with no matching pageview have a NULL landing page.

    With ``pages``, only landings on those URLs are named and any other landing
    page is NULL. The landing page is then carried as a small number, so the whole
    aggregation is a hash aggregation with fixed-width buffers instead of a
    sort-based one.
    """
    pv = F.col(PV)
    ordering = pv if landing_filter is None else F.when(landing_filter, pv)
    if pages is None:
        entry = F.struct(pv.alias("id"), F.col("pageview_url").alias("url"))
        if landing_filter is not None:
            entry = F.when(landing_filter, entry)
        landing = [F.min(entry).alias("_entry")]
    else:
        landing = [F.min(ordering).alias("_id"), F.min_by(page_code(pages), ordering).alias("_page")]
    agg = pageviews.groupBy(SESSION).agg(
        *landing,
        F.min_by("created_at", ordering).alias("landed_at"),
        F.min(PV).alias("_first_any"),
        F.max(PV).alias("last_pageview_id"),
    )
    if pages is None:
        first_id, url = F.col("_entry.id"), F.col("_entry.url")
    else:
        first_id, code = F.col("_id"), F.col("_page")
        url = F.lit(None).cast("string")
        for i, page in enumerate(pages, start=1):
            url = F.when(code == i, F.lit(page)).otherwise(url)
    return agg.select(
        SESSION,
        first_id.alias("first_pageview_id"),
        url.alias("landing_page"),
        "landed_at",
        "last_pageview_id",
        F.when(F.col("_first_any") == F.col("last_pageview_id"), F.lit(1)).otherwise(F.lit(0))
        .cast("bigint").alias("bounced"),
    )


def funnel_flags(pageviews: DataFrame, steps: Mapping[str, Sequence[str]], by: Sequence[str] = (SESSION,)) -> DataFrame:
    """0/1 per step and group: whether any pageview's URL is one of the step's URLs.

    Presence, not order: a session may skip a step or reach it twice. Groups without
    any step have no row, so only the steps' pages are read.
    """
    pageviews = pageviews.where(F.col("pageview_url").isin(sorted({u for urls in steps.values() for u in urls})))
    aggs = [
        F.max(F.when(F.col("pageview_url").isin(*urls), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(name)
        for name, urls in steps.items()
    ]
    return pageviews.groupBy(*by).agg(*aggs)


def page_flags(pageviews: DataFrame, pages: Mapping[str, str]) -> DataFrame:
    """0/1 columns on each pageview row, one per named page URL."""
    return pageviews.withColumns(
        {name: F.when(F.col("pageview_url") == url, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
         for name, url in pages.items()}
    )


def funnel_summary(flags: DataFrame, steps: Sequence[str], by: Sequence[str] = (), prefix: str = "to_") -> DataFrame:
    """Sessions per group and the number reaching each step."""
    aggs = [F.count(F.lit(1)).alias("sessions")]
    aggs += [F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(f"{prefix}{s}") for s in steps]
    return flags.groupBy(*by).agg(*aggs)


def funnel_rates(counts: DataFrame, steps: list[str], names: list[str], keys: list[str] = ()) -> DataFrame:
    """Each step count over the one before it (the first over ``sessions``)."""
    chain = ["sessions"] + steps
    cols = [ratio(num, den).alias(name) for name, den, num in zip(names, chain, chain[1:])]
    return counts.select(*keys, *cols)


def first_seen(pageviews: DataFrame, url: str) -> DataFrame:
    """One row: earliest time and lowest pageview id of a URL, taken independently."""
    return pageviews.where(F.col("pageview_url") == url).agg(
        F.min("created_at").alias("first_created_at"),
        F.min(PV).alias("first_pageview_id"),
    )


def distinct_pageviews(pageviews: DataFrame) -> DataFrame:
    """One row per pageview id (stored copies of a row collapse to one).

    Rows are dealt out by session and id first. Otherwise a partitioning by session
    would be kept, with all rows of a crawler's session in one task.
    """
    return pageviews.repartition(SESSION, PV).dropDuplicates([SESSION, PV])
