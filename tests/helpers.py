"""Comparison helpers: DuckDB over the same Parquet tables, and order-free row comparison."""

from __future__ import annotations

import math
import os

import duckdb


def duck(base: str):
    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    con.execute("SET TimeZone='UTC'")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(base: str, sql: str, columns: list[str]) -> list[tuple]:
    res = duck(base).execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)


def same_rows(df, base: str, sql: str) -> tuple[list, list]:
    return rows_of(df), sql_rows(base, sql, df.columns)
