"""Repeat-visit operators over a user's sequence of sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.operators.sequence import DEFAULT_BLOCK, later_aggregate

SESSION = "website_session_id"
USER = "user_id"


def repeat_visits(sessions: DataFrame, block_size: int | None = DEFAULT_BLOCK) -> DataFrame:
    """Per new session: the number of the user's later repeat sessions and the
    earliest date among them (NULL without repeats)."""
    anchors = sessions.where(F.col("is_repeat_session") == 0).select(
        USER, SESSION, F.to_date("created_at").alias("first_date"))
    events = sessions.where(F.col("is_repeat_session") == 1).select(
        USER, SESSION, F.lit(1).alias("_r"), F.to_date("created_at").alias("_d"))
    return later_aggregate(anchors, events, [USER], SESSION,
                           {"repeat_sessions": ("_r", "count"), "first_repeat_date": ("_d", "min")}, block_size,
                           prune=False)
