"""Compare a Spark result with a DuckDB result as multisets of rows.

Doubles compare within a relative tolerance, NaN equals NaN and NULL equals
NULL; arrays compare element-wise in order; maps compare as sorted items.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ["flight_rows", "airport_rows", "landed_files", "file_manifests", "stage_runs", "stored_versions",
          "served_carrier_rows"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v, digits: int):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(e, tuple) for e in v):
            return tuple(sorted((_norm(a, digits), _norm(b, digits)) for a, b in v))
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df: DataFrame, digits: int) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str, digits: int) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.sql(sql).fetchall())


def diff(df: DataFrame, con, sql: str, digits: int = 9) -> tuple[int, list, list]:
    """(row count, rows only in Spark, rows only in DuckDB), at ``digits`` significant digits."""
    a, b = rows_of_spark(df, digits), rows_of_duck(con, sql, digits)
    cols = con.sql(sql).columns
    if list(cols) != list(df.columns):
        raise AssertionError(f"columns differ: spark {df.columns} duckdb {cols}")
    return sum(a.values()), list((a - b).elements())[:5], list((b - a).elements())[:5]
