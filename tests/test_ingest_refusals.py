"""Ingest refuses what it cannot store, one event type at a time."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from commitlens import schemas, session
from commitlens.operators import ingest, quality
from commitlens.sources import tables as store

PROCESSED = "commitmentprocessed"


@pytest.fixture
def landing(spark, sf0001):
    return {name: store.read_table(spark, sf0001, name, declared=False) for name in schemas.EVENT_TABLES}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_a_bad_value_fails_only_its_own_type(spark, landing, ansi):
    # the text number is deliberately corrupted for this test
    landing[PROCESSED] = landing[PROCESSED].withColumn("log_index", F.lit("x7"))
    work = session.new_run_dir(spark, "refusals")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        statuses = {s.event_type: s for s in ingest.event_ingest(spark, landing, work)}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert "log_index" in statuses.pop(PROCESSED).error
    assert all(s.error is None and s.rows_appended > 0 for s in statuses.values())
    assert store.read_if_exists(spark, work, PROCESSED) is None


def test_an_unknown_column_and_an_unreadable_table_fail_only_their_types(spark, landing):
    landing[PROCESSED] = landing[PROCESSED].withColumn("surprise", F.lit(1))
    work = session.new_run_dir(spark, "refusals")
    local = store.table_path(work, "newl1block").removeprefix("file:")
    os.makedirs(local)
    with open(f"{local}/part-0.parquet", "w") as file:
        file.write("made up for the test, not Parquet")
    statuses = {s.event_type: s for s in ingest.event_ingest(spark, landing, work)}
    assert "surprise" in statuses[PROCESSED].error
    assert statuses["newl1block"].error
    assert statuses["openedcommitmentstored"].rows_appended > 0


def test_a_hash_with_a_line_break_has_not_the_form(spark):
    made_up = "0x" + "a" * 64
    rows = spark.createDataFrame([(made_up,), (made_up + "\n",)], "h string")
    assert [r[0] for r in rows.select(F.col("h").rlike(quality.HASH_FORM)).collect()] == [True, False]
