"""Marketing-channel classification from the traffic-source columns.

The shop's analyses use three different notions of "organic search", so each
report names the rule set it means. A rule set is an ordered list of
(label, predicate builder); the first match wins and no match gives NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsight import config

Rule = tuple[str, Callable[[], Column]]


def is_gsearch_nonbrand() -> Column:
    return (F.col("utm_source") == config.GSEARCH) & (F.col("utm_campaign") == config.NONBRAND)


def is_source_campaign(source: str, campaign: str) -> Column:
    return (F.col("utm_source") == source) & (F.col("utm_campaign") == campaign)


def is_search_referrer() -> Column:
    return F.col("http_referer").isin(*config.SEARCH_REFERRERS)


def organic_untagged() -> Column:
    """Organic search: no source and no campaign, referred by a known engine."""
    return F.col("utm_source").isNull() & F.col("utm_campaign").isNull() & is_search_referrer()


def organic_no_source() -> Column:
    """Organic search: no source, referred by a known engine."""
    return F.col("utm_source").isNull() & is_search_referrer()


def organic_any_referrer() -> Column:
    """Organic search: no source, any referrer."""
    return F.col("utm_source").isNull() & F.col("http_referer").isNotNull()


def direct_untagged() -> Column:
    """Direct traffic: no source, no campaign and no referrer."""
    return F.col("utm_source").isNull() & F.col("utm_campaign").isNull() & F.col("http_referer").isNull()


def direct_no_source() -> Column:
    """Direct traffic: no source and no referrer."""
    return F.col("utm_source").isNull() & F.col("http_referer").isNull()


# Channel groups of the repeat-visitor analysis, in matching order.
REPEAT_CHANNEL_RULES: Sequence[Rule] = (
    ("organic_search", organic_no_source),
    ("paid_nonbrand", lambda: F.col("utm_campaign") == config.NONBRAND),
    ("paid_brand", lambda: F.col("utm_campaign") == config.BRAND),
    ("direct_type_in", direct_no_source),
    ("paid_social", lambda: F.col("utm_source") == config.SOCIALBOOK),
)

# The five channels of the whole-history review (not exclusive in general).
REVIEW_CHANNELS: Sequence[Rule] = (
    ("gsearch_nonbrand", lambda: is_source_campaign(config.GSEARCH, config.NONBRAND)),
    ("bsearch_nonbrand", lambda: is_source_campaign(config.BSEARCH, config.NONBRAND)),
    ("brand_search", lambda: F.col("utm_campaign") == config.BRAND),
    ("organic_search", organic_any_referrer),
    ("direct_type_in", direct_no_source),
)


def classify_channel(rules: Sequence[Rule] = REPEAT_CHANNEL_RULES) -> Column:
    """Label of the first matching rule, else NULL."""
    out = None
    for label, pred in rules:
        out = F.when(pred(), F.lit(label)) if out is None else out.when(pred(), F.lit(label))
    return out if out is not None else F.lit(None).cast("string")
