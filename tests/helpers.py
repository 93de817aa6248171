"""Comparison helpers: Spark results against DuckDB over the same tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("stock_moves", "moves_snapshot", "count_tasks", "pick_tasks", "score_weights")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual, expected, rel: float = 1e-9):
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)), f"{x} != {y}"


def assert_matches_sql(df, data_dir: str, sql: str, rel: float = 1e-9):
    assert_same_rows(rows_of(df), duck(data_dir).execute(sql).fetchall(), rel)
