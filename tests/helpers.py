"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math

import duckdb

CRASH_TABLES = ("units", "primary_person", "charges", "damages", "endorse", "restricts")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the crash tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in CRASH_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=_key)


def assert_same_rows(spark_rows, expected_rows):
    got, exp = rows_of(spark_rows), rows_of(expected_rows)
    if got != exp:
        only_got = [r for r in got if r not in exp][:5]
        only_exp = [r for r in exp if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)}; only ours {only_got}; only expected {only_exp}")
