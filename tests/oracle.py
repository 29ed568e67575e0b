"""Helpers to run a job's DuckDB statement over the same tables and compare results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["clinical_intake", "ct_features", "pet_features", "blood_panel", "scored_rows", "round_log", "client_params"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def normalize(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def run_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def close_enough(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close_enough(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, duck_rows, tol=1e-6):
    """Multiset comparison after rounding; returns a message or None."""
    a, b = normalize(spark_rows), normalize(duck_rows)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if not all(close_enough(p, q, tol) for p, q in zip(x, y)):
            return f"first difference: spark {x} vs duckdb {y}"
    return None
