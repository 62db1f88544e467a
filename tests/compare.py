"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

from shopsight.sources.schemas import SCHEMAS


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def same_rows(a: list[tuple], b: list[tuple], tol: float = 1e-9) -> str | None:
    """None when both are equal as multisets (floats within tol), else a message."""
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    sa = sorted((tuple(_norm(x) for x in r) for r in a), key=lambda r: [str(x) for x in r])
    sb = sorted((tuple(_norm(x) for x in r) for r in b), key=lambda r: [str(x) for x in r])
    for ra, rb in zip(sa, sb):
        if len(ra) != len(rb):
            return f"width {len(ra)} != {len(rb)}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
                if abs(float(x) - float(y)) > tol * max(1.0, abs(float(x))):
                    return f"value {ra} != {rb}"
            elif x != y:
                return f"value {ra} != {rb}"
    return None


def compare(df: DataFrame, folder: str, sql: str) -> str | None:
    cols, expected = duck_rows(folder, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    return same_rows(got, expected)
