"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from commitlens import jobs, schemas
from commitlens.sources import tables as store


def rank_error(sorted_values, got, q) -> float:
    """Smallest distance, as a fraction of n, between a rank of ``got`` and ceil(q * n)."""
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == got]
    assert ranks, f"{got} is not a value of the group"
    return min(abs(r - target) for r in ranks) / n


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_distinct_bidders_estimate_within_five_percent(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    exact = {r["day"]: r["bidders"] for r in jobs.distinct_bidders_daily(spark, base).collect()}
    approx = {r["day"]: r["bidders_estimate"] for r in jobs.approx_distinct_bidders_daily(spark, base).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, (day, n, approx[day])


def test_bid_quantiles_rank_error(spark, sf001):
    opened = store.read_table(spark, sf001, "openedcommitmentstored")
    logs = opened.select("transaction_hash", "log_index", "committer", (F.col("bid").cast("double") / 1e18).alias("v")).distinct()
    values = {}
    for r in logs.collect():
        values.setdefault(r["committer"], []).append(r["v"])
    rows = jobs.approx_bid_quantiles(spark, sf001).collect()
    assert {r["committer"] for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r["committer"]])
        assert r["n"] == len(v)
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            assert rank_error(v, got, q) <= 0.01


def test_ingest_lag_quantiles(spark, sf001):
    events = store.read_tables(spark, sf001, schemas.EVENT_TABLES)
    lags = {}
    for name, df in events.items():
        firsts = df.groupBy("transaction_hash", "log_index", "timestamp").agg(F.min("landed_at").alias("f"))
        for r in firsts.select(
            (F.col("timestamp") / 86_400_000).cast("long").alias("d"), (F.unix_millis("f") - F.col("timestamp")).alias("lag")
        ).collect():
            lags.setdefault((name, r["d"]), []).append(r["lag"])
    rows = jobs.ingest_lag_quantiles(spark, sf001).collect()
    assert len(rows) == len(lags)
    for r in rows:
        v = sorted(lags[(r["event_type"], (r["day"].toordinal() - 719163))])
        assert r["logs"] == len(v) and r["max_lag_ms"] == v[-1]
        assert rank_error(v, r["lag_p50_ms"], 0.5) <= 0.01
        assert rank_error(v, r["lag_p99_ms"], 0.99) <= 0.01
