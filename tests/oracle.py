"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(f"{data_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", round(float(value), 6))
    if isinstance(value, float):
        if math.isnan(value):
            return ("num", "nan")
        return ("num", round(value, 6))
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dict):
        return ("map", tuple(sorted((norm(k), norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("seq", tuple(norm(v) for v in value))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bin", bytes(value))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if hasattr(value, "asDict"):
        return norm(tuple(value))
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    try:
        return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_same_rows(actual, expected, ordered: bool = False):
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    if actual != expected:
        missing = [r for r in expected if r not in actual][:5]
        extra = [r for r in actual if r not in expected][:5]
        raise AssertionError(f"{len(actual)} rows vs {len(expected)} expected\n"
                             f"missing (first 5): {missing}\nextra (first 5): {extra}")


def assert_matches_sql(df, data_dir: str, sql: str, ordered: bool = False):
    assert_same_rows(rows_of_spark(df), rows_of_sql(data_dir, sql), ordered)
