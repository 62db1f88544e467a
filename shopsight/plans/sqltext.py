"""Building blocks for the DuckDB statements that state each report's result.

Every report module keeps, next to its DataFrame code, a SQL statement over
the same tables written in the plain join and ``COUNT(DISTINCT)`` style. The
statements serve as an independent check of the DataFrame plans. DuckDB's
``round`` works in binary floating point, so rates are rounded half up with
integer arithmetic here: ``(2*n*10^s + d) // (2*d)`` / 10^s.
"""

from __future__ import annotations


def rate(num: str, den: str, scale: int = 4) -> str:
    """SQL for num / den (non-negative counts), half up to ``scale`` decimals, NULL on 0."""
    p = 10**scale
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"((2 * CAST({num} AS HUGEINT) * {p} + ({den})) // (2 * CAST({den} AS HUGEINT)))::DOUBLE / {p} END)"
    )


def money_rate(num: str, den: str, scale: int = 6) -> str:
    """SQL for a money amount over a count, half up to ``scale`` decimals, NULL on 0."""
    p = 10 ** (scale - 2)
    cents = f"CAST(round(({num}) * 100) AS HUGEINT)"
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"((2 * {cents} * {p} + ({den})) // (2 * CAST({den} AS HUGEINT)))::DOUBLE / {10**scale} END)"
    )


def week_start(ts: str) -> str:
    """SQL for the Sunday starting the week of ``ts``."""
    return f"(CAST({ts} AS DATE) - CAST(dayofweek({ts}) AS INTEGER))"


GN = "utm_source = 'gsearch' AND utm_campaign = 'nonbrand'"

# Orders per session, joined to sessions as ``o``.
ORDERS_PER_SESSION = (
    "(SELECT website_session_id, COUNT(*) AS n_orders, SUM(price_usd) AS revenue, "
    "SUM(items_purchased) AS items FROM shop_orders GROUP BY website_session_id)"
)
