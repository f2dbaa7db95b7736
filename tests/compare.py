"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["members", "payments", "user_logs", "churn_labels"]


def duck(data_dir: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, (int, bool)) and not isinstance(v, bool):
            out.append((1, f"{float(v):.6f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for a, b in zip(left, right):
        bad = [c for c, x, y in zip(columns, a, b) if not _close(x, y)]
        assert not bad, f"rows differ in {bad}:\n spark     {a}\n reference {b}"


def check_against_sql(spark_df, data_dir: str, sql: str):
    columns = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    con = duck(data_dir)
    rel = con.execute(f"SELECT * FROM ({sql}) AS q")
    duck_cols = [d[0] for d in rel.description]
    assert duck_cols == columns, f"columns differ: spark {columns} vs reference {duck_cols}"
    assert_same_rows(spark_rows, rel.fetchall(), columns)
