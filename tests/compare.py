"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    """A hashable, comparable form of a result value; floats to 6 decimals, times naive UTC."""
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(df) -> list:
    return sorted((normal(tuple(r)) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list:
    return sorted((normal(r) for r in con.sql(sql).fetchall()), key=repr)
