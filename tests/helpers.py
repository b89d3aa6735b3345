"""Comparison helpers: run reference SQL in DuckDB over the stored tables and compare."""

from __future__ import annotations

import glob
import math
import os

import duckdb

TABLES = ("rating_log", "catalog", "genre_list", "page_lines", "hourly_rides", "rec_requests", "embeddings")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _plain(v):
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def canon(rows, digits=6):
    """Rows as plain tuples, sorted by their values rounded to ``digits``."""
    plain = [_plain(tuple(r)) for r in rows]
    return sorted(plain, key=lambda r: repr(_norm(r, digits)))


def close(x, y, tol=1e-9) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b, tol) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_df, data_dir: str, sql: str, tol: float = 1e-9):
    cols, expected = sql_rows(data_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    a, b = canon(spark_df.collect()), canon(expected)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert close(x, y, tol), (x, y)
