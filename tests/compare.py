"""Order-insensitive comparison of query results with tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = [
    "ledger_lines", "card_pages", "storage_charges", "stock_counts", "intake_charges", "ad_debits",
    "ad_stats", "cost_sheet", "seller_rates", "fetch_log",
]


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 4) if isinstance(x, float) else x))
                 for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not (
            isinstance(a, bool) or isinstance(b, bool)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(left, right, columns, limit=5):
    """Rows present in one multiset but not matched in the other, after sorting."""
    left = sorted(rows_of(left, columns), key=_key)
    right = sorted(rows_of(right, columns), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"{a}\n  != {b}")
            if len(problems) >= limit:
                break
    return problems


def spark_records(df):
    return [r.asDict() for r in df.collect()]


def duck_records(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]
