"""Helpers for comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["user_behavior", "web_logs", "logins", "order_events", "order_status", "sensor_readings",
          "currency_rates", "product_dim", "product_mutations", "cdc_order_messages", "user_writes", "documents"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.datetime64):
        return norm(pd.Timestamp(v))
    if isinstance(v, (decimal.Decimal, float, np.floating)):
        return round(float(v), 4)
    if isinstance(v, (int, np.integer)):
        return round(float(v), 4)
    return v


def rows_of(pdf: pd.DataFrame) -> Counter:
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(norm(x) for x in rec)] += 1
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    cols = df.columns
    out = Counter()
    for r in rows:
        out[tuple(norm(_py(x)) for x in r)] += 1
    return cols, out


def _py(x):
    if hasattr(x, "asDict"):
        return tuple(_py(v) for v in x)
    if isinstance(x, list):
        return [_py(v) for v in x]
    return x


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    out = Counter()
    for r in rows:
        out[tuple(norm(x) for x in r)] += 1
    return cols, out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only={only_a}\nsql-only={only_b}\nsizes={sum(a.values())} vs {sum(b.values())}"
