"""Rows of DataFrames and of DuckDB queries in one form, for comparison."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["report_lines", "topic_messages", "stored_cells", "daily_facts", "index_documents", "place_aliases", "events"]


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the test tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "item") and not hasattr(v, "isoformat"):
        return _norm(v.item())
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()[:19]
    return v


def rows_of(df) -> list[tuple]:
    cols = df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def sql_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    out = con.execute(sql).fetchdf()
    return sorted((tuple(_norm(x) for x in row) for row in out[cols].itertuples(index=False)), key=_key)


def _key(row):
    return tuple((x is None, str(x)) for x in row)
