"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("questions", "answers", "stopwords", "taxi_trips", "pm10_hourly")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v) + 0.0
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row) -> str:
    # Floats are rounded coarsely for ordering only; values are compared with a tolerance.
    return repr(tuple(round(float(x), 3) if isinstance(x, (float, decimal.Decimal)) and not math.isnan(x) else x
                      for x in row))


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(got_records, want_records) -> int:
    got, want = rows_of(got_records), rows_of(want_records)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"
    return len(got)


def assert_same(df, sql: str, tables_dir: str) -> int:
    return assert_rows_equal(df.collect(), duck(tables_dir).execute(sql).fetchall())
