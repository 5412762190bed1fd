"""Row comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["daily_bars", "bar_loads", "price_payloads", "symbol_file_lines", "tickers", "market_bars", "splits"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table registered as a view of its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v) for v in row)


def normalised(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, label=""):
    a = normalised(actual)
    e = normalised(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"{label}: row {i} differs: {x} != {y}"
