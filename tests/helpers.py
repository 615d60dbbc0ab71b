"""Comparing Spark results with DuckDB results and with plain Python rows."""

from __future__ import annotations

import decimal
import math

import duckdb

RAW_TABLES = (
    "order_events",
    "user_snapshots",
    "driver_snapshots",
    "device_snapshots",
    "rate_feeds",
    "rate_dumps",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize())
    return value


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, expected_rows, expected_columns=None) -> None:
    got = rows_of(spark_df.collect())
    want = rows_of(expected_rows)
    if expected_columns is not None:
        assert list(spark_df.columns) == list(expected_columns)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; unexpected {extra}; missing {missing}")
