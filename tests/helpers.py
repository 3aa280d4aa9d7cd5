"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb


def _plain(value):
    if isinstance(value, dict):
        return tuple(sorted((k, _plain(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_plain(v) for v in value)
    return value


def _sort_key(row):
    def key(v):
        if isinstance(v, float):
            return ("f", "nan" if math.isnan(v) else f"{v:.3e}")
        return (type(v).__name__, repr(v))

    return tuple(key(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_plain(v) for v in row) for row in df.collect()), key=_sort_key)


def duckdb_rows(sql: str, tables_dir: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(tables_dir, t + ".parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_plain(v) for v in row) for row in rows), key=_sort_key)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> bool:
    if len(got) != len(want):
        return False
    return all(_close(a, b, rel) for a, b in zip(got, want))


def first_difference(got: list[tuple], want: list[tuple], rel: float = 1e-9):
    for a, b in zip(got, want):
        if not _close(a, b, rel):
            return a, b
    return (len(got), len(want))
