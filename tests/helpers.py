"""Comparison of Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from ratecraft.reference_sql import reference_sql
from ratecraft.sources.schemas import TABLES


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables; the parent comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, v) for v in row)


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return [tuple(_norm(v) for v in r) for r in res]


def same_rows(a, b, rel=1e-9, abs_=1e-9):
    """Multiset equality with a float tolerance; returns (ok, first difference)."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa, sb = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for x, y in zip(sa, sb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and not isinstance(v, bool):
                if not math.isclose(u, float(v), rel_tol=rel, abs_tol=abs_):
                    return False, f"{x} != {y}"
            elif isinstance(v, float) and isinstance(u, int) and not isinstance(u, bool):
                if not math.isclose(float(u), v, rel_tol=rel, abs_tol=abs_):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""


def assert_matches_reference(df, name: str, tables_dir: str, sql: str | None = None):
    """The Spark result equals the reference SQL's result as a multiset of rows."""
    columns = df.columns
    con = duck(tables_dir)
    expected = rows_of_sql(con, sql or reference_sql(name), columns)
    got = rows_of_spark(df, columns)
    ok, why = same_rows(got, expected)
    assert ok, f"{name}: {why}"
    return got
