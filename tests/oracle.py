"""Run a reference SQL statement in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row


def duck(data_dir: str):
    con = duckdb.connect()
    for file in sorted(os.listdir(data_dir)):
        table, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, file)}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, Row):  # DuckDB returns a struct as a dict
        return norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(norm(x) for x in r) for r in res.fetchall()]


def assert_same(df, data_dir: str, sql: str, ordered: bool = False):
    cols, expected = sql_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    if ordered:
        assert got == expected
        return
    if Counter(got) != Counter(expected):
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {list(missing)[:3]} "
                             f"extra {list(extra)[:3]}")
