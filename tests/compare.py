"""Comparing a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(files: dict[str, str], sql: str) -> tuple[list[str], list[tuple]]:
    """Run a statement over views of Parquet files, given by view name."""
    con = duckdb.connect()
    for name, path in files.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", float(value), value.normalize())
    if isinstance(value, (int, float)):
        return ("num", float(value), None)
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None))
    return value


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and a[0] == "num" and isinstance(b, tuple) and b[0] == "num":
        if a[2] is not None and b[2] is not None:
            return a[2] == b[2]
        return math.isclose(a[1], b[1], rel_tol=1e-12, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v[1]) if isinstance(v, tuple) else str(v)) for v in row)


def assert_same_rows(spark_df: DataFrame, files: dict[str, str], sql: str, ordered: bool = False) -> int:
    """Assert the Spark frame and the DuckDB statement return the same columns
    (names and order) and the same multiset of rows; return the row count."""
    cols, expected = duckdb_rows(files, sql)
    assert spark_df.columns == cols, f"columns differ:\n spark {spark_df.columns}\n duck  {cols}"
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"row counts differ: spark {len(actual)} duck {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        bad = [c for c, x, y in zip(cols, a, e) if not _same(x, y)]
        assert not bad, f"row {i} differs in {bad}:\n spark {a}\n duck  {e}"
    return len(actual)
