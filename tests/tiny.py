"""Small hand-built shop folders for rule tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from pyspark.sql import SparkSession

from shopsight.sources.schemas import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def make_folder(spark: SparkSession, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table (missing ones empty) as ``<folder>/<name>.parquet``."""
    folder = os.path.join(str(root), uuid.uuid4().hex)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def session(sid, created, user=1, repeat=0, source="gsearch", campaign="nonbrand", device="desktop",
            referer="https://www.gsearch.com", content=None):
    return (sid, ts(created), user, repeat, source, campaign, content, device, referer)


def pageview(pid, created, sid, url):
    return (pid, ts(created), sid, url)


def order(oid, created, sid, product=1, items=1, price=49.99, cogs=20.0):
    return (oid, ts(created), sid, product, items, money(price), money(cogs))
