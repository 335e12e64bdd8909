"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from commitlens import jobs, oracle
from tests.compare import assert_same

SQL = oracle.all_sql()
NAMES = sorted(n for n in SQL if hasattr(jobs, n))


def test_every_sql_file_has_a_job():
    assert set(NAMES) == set(SQL), set(SQL) - set(NAMES)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    if name == "commitments_page":
        # the page's order among rows tied on the compared columns is free
        df = df.drop("position")
        sql = f"SELECT * EXCLUDE (position) FROM ({SQL[name]})"
    else:
        sql = SQL[name]
    assert_same(df, sql, sf001) >= 0


@pytest.mark.parametrize("name", NAMES)
def test_matches_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    sql = SQL[name]
    if name == "commitments_page":
        df = df.drop("position")
        sql = f"SELECT * EXCLUDE (position) FROM ({sql})"
    assert_same(df, sql, odd_dir)


@pytest.mark.parametrize("name", ["dedupe_events", "bid_decay", "enrich_events", "ingest_lag_quantiles"])
def test_one_row_per_log_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    key = {"ingest_lag_quantiles": ["event_type", "day"], "enrich_events": ["event_type", "transaction_hash", "log_index"]}.get(
        name, ["transaction_hash", "log_index"]
    )
    assert df.count() == df.select(*key).distinct().count()
