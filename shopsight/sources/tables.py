"""Lazy access to the shop tables stored as Parquet under one folder.

``ShopTables(spark, folder).website_sessions`` is a DataFrame read with the
declared schema; nothing is scanned until an action runs, so filters and
column pruning reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopsight.sources.schemas import SCHEMAS


class ShopTables:
    """The shop and chat tables of one data folder (``<folder>/<table>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._overrides = dict(overrides or {})

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def with_table(self, name: str, df: DataFrame) -> ShopTables:
        """A copy where ``name`` is replaced by ``df`` (e.g. a freshly loaded snapshot)."""
        return ShopTables(self.spark, self.folder, {**self._overrides, name: df})

    @property
    def website_sessions(self) -> DataFrame:
        return self.table("website_sessions")

    @property
    def website_pageviews(self) -> DataFrame:
        return self.table("website_pageviews")

    @property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def order_item_refunds(self) -> DataFrame:
        return self.table("order_item_refunds")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def support_members(self) -> DataFrame:
        return self.table("support_members")

    @property
    def chat_sessions(self) -> DataFrame:
        return self.table("chat_sessions")

    @property
    def chat_messages(self) -> DataFrame:
        return self.table("chat_messages")

    @property
    def extract_lines(self) -> DataFrame:
        return self.table("extract_lines")

    @property
    def traffic_extract_lines(self) -> DataFrame:
        return self.table("traffic_extract_lines")
