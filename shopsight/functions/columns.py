"""Small column conversions shared by the function modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value) -> Column:
    """A Column for a Column or a column name."""
    return value if isinstance(value, Column) else F.col(value)
