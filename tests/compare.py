"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

VIEWS = ["user_purchases", "app_events", "purchase_feed", "csv_lines", "campaign_spend", "orders"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[dict]]:
    con = duckdb.connect()
    for v in VIEWS:
        path = os.path.join(data_dir, f"{v}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, data_dir: str, sql: str):
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    exp_cols, exp_rows = duck(data_dir, sql)
    assert exp_cols == cols, (exp_cols, cols)
    exp = rows_of(exp_rows, cols)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
