"""Comparable rows of query results, and DuckDB views of the test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["account_applications", "incoming_applications", "case_states", "network_edges", "saved_cpts"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalise(value, places: int = 9):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        v = float(value)
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, places)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(records, places: int = 9) -> list[tuple]:
    out = [tuple(normalise(v, places) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
