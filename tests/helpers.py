"""Comparison helpers: run reference SQL on DuckDB over the test tables and compare
row multisets with a Spark result, tolerant to float rounding."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

TABLES = ("subscriber_churn", "offer_responses", "model_scores", "export_lines", "run_configs")


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.sql(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return _norm(float(value), digits)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalise(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str):
    return duck(tables_dir).sql(sql).fetchall()


def _close(a, b, digits: int) -> bool:
    """Equal but for the last digit kept: a value halfway may round either way."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1.01 * 10.0 ** (1 - digits))
    return a == b


def assert_same(df, tables_dir: str, sql: str, digits: int = 9):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    got = normalise(spark_rows(df), digits)
    want = normalise(duck_rows(tables_dir, sql), digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w or _close(g, w, digits), f"{g} != {w}"
