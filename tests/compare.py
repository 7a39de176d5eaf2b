"""Comparing a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

TABLES = ["warc_records", "warc_archives", "crawl_listing", "run_ledger", "stored_rules"]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(normal(v) for v in row) for row in df.collect())


def duckdb_rows(con, sql: str, columns) -> collections.Counter:
    quoted = ", ".join(f'"{c}"' for c in columns)
    result = con.execute(f"SELECT {quoted} FROM ({sql}) AS q").fetchall()
    return collections.Counter(tuple(normal(v) for v in row) for row in result)


def difference(df, con, sql: str, sample: int = 3):
    """None when equal, else a short description of the rows that differ."""
    left = spark_rows(df)
    right = duckdb_rows(con, sql, df.columns)
    if left == right:
        return None
    only_spark = list((left - right).items())[:sample]
    only_sql = list((right - left).items())[:sample]
    return (
        f"spark {sum(left.values())} rows, sql {sum(right.values())} rows; "
        f"only in spark: {only_spark}; only in sql: {only_sql}"
    )
