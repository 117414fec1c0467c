"""Shared helpers for tests: DuckDB check runs and row-multiset comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

RETAIL_VIEWS = ("retail_sales", "retail_inventory", "retail_calendar", "retail_product",
                "retail_store", "landing_objects", "feed_lines", "job_triggers")


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables (``sf0.001``, ``sf0.01``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RETAIL_VIEWS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, folder: str, columns: list[str] | None = None) -> int:
    """Assert a Spark DataFrame and a DuckDB query return the same multiset of rows."""
    cols, expected = duck_rows(sql, folder)
    wanted = columns or spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in wanted], (cols, wanted)
    got = [tuple(r) for r in spark_df.select(*wanted).collect()]
    a, b = normalise(got), normalise(expected)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum((a - b).values())} rows only in Spark, e.g. {only_spark}; "
            f"{sum((b - a).values())} rows only in DuckDB, e.g. {only_duck}")
    return len(got)
