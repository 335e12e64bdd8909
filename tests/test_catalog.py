"""Inventories, previews and incremental reads over the stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commitlens import jobs, schemas
from commitlens.sources import tables as store


def test_table_inventory_counts_every_row(spark, sf001):
    rows = {r["table_name"]: r for r in jobs.table_inventory(spark, sf001).collect()}
    assert set(rows) == set(schemas.STORED_TABLES)
    for name, r in rows.items():
        assert r["row_count"] == store.read_table(spark, sf001, name).count()
        assert 0 < r["compressed_size_mb"] <= r["uncompressed_size_mb"] * 2


def test_column_inventory_profiles_columns_in_order(spark, sf001):
    profile = jobs.column_inventory(spark, sf001, ["openedcommitmentstored"]).orderBy("ordinal").collect()
    table = store.read_table(spark, sf001, "openedcommitmentstored", declared=False)
    assert [r["column_name"] for r in profile] == table.columns
    assert [r["ordinal"] for r in profile] == list(range(1, len(table.columns) + 1))
    assert [r["data_type"] for r in profile] == [f.dataType.simpleString() for f in table.schema.fields]
    for r in profile:
        assert r["non_null_count"] == table.where(F.col(r["column_name"]).isNotNull()).count()


def test_column_inventory_unknown_table_is_not_found(spark, sf001):
    with pytest.raises(store.TableNotFound):
        jobs.column_inventory(spark, sf001, ["openedcommitmentstored", "nosuchtable"])


def test_table_preview_rows_are_stored_rows(spark, sf001):
    preview = jobs.table_preview(spark, sf001)
    table = store.read_table(spark, sf001, "openedcommitmentstored", declared=False)
    assert preview.count() == 50
    assert preview.exceptAll(table).count() == 0


def test_incremental_read_from_a_cursor(spark, sf001):
    table = store.read_table(spark, sf001, "openedcommitmentstored", declared=False)
    middle = table.agg(F.percentile_approx("block_number", 0.5)).first()[0]
    got = jobs.incremental_event_read(spark, sf001, cursor=middle)
    assert got.count() == table.where(F.col("block_number") >= middle).count()
    assert got.exceptAll(table.where(F.col("block_number") >= middle)).count() == 0
    assert jobs.incremental_event_read(spark, sf001, cursor=10**18).count() == 0
    assert jobs.incremental_event_read(spark, sf001).count() == table.count()


def test_resume_cursor_is_max_plus_one(spark, sf001):
    got = {r["table_name"]: r["cursor"] for r in jobs.resume_cursor(spark, sf001).collect()}
    for name, cursor in got.items():
        assert cursor == store.read_table(spark, sf001, name).agg(F.max("block_number")).first()[0] + 1
