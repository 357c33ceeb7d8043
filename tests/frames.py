"""Comparing Spark results with DuckDB results as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["ledger", "transfer_feed", "case_requests", "bank_directory"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB connection with one view per table of ``data_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
        return ("num", str(d.normalize()) if d != 0 else "0")
    if isinstance(v, float):
        return ("num", f"{v:.6g}")
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same columns and rows; else a short report."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).elements())[:limit]
        only_d = list((d_rows - s_rows).elements())[:limit]
        n_s, n_d = sum(s_rows.values()), sum(d_rows.values())
        return f"rows differ ({n_s} vs {n_d}); only spark: {only_s}; only sql: {only_d}"
    return None
