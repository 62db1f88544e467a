"""Shared plumbing for the report modules: where the tables come from."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shopsight.sources.tables import ShopTables


def tables_of(spark: SparkSession, source) -> ShopTables:
    """``source`` is a data folder path or an existing ``ShopTables``."""
    if isinstance(source, ShopTables):
        return source
    return ShopTables(spark, str(source))
