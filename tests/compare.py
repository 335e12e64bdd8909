"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "unopenedcommitmentstored",
    "openedcommitmentstored",
    "commitmentprocessed",
    "newl1block",
    "l1_chain_txs",
    "l1_transactions",
    "l1_landings",
    "chain_transactions",
]


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, bool):
        return v
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), repr(x) if not isinstance(x, float) else f"{x:.6e}") for x in r))


def _close(a, b, rel) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, sql: str, base_dir: str, rel: float = 1e-9) -> int:
    """Assert equal multisets of rows; returns the row count."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, base_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    a, b = _rows(got, cols), _rows(want, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert _close(ra, rb, rel), f"row differs:\n spark  {ra}\n duckdb {rb}"
    return len(a)


def moved_rows(df) -> int:
    """Rows that a plan sent to other tasks, except what it sent to all of them."""
    df.collect()
    plan, found = df._jdf.queryExecution().executedPlan(), 0
    nodes = [plan.finalPhysicalPlan() if hasattr(plan, "finalPhysicalPlan") else plan]
    while nodes:
        node = nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "BroadcastQueryStageExec":
            continue
        if name == "ShuffleQueryStageExec":
            node = node.plan()
        if node.getClass().getSimpleName() == "ShuffleExchangeExec":
            found += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return found
