"""Stored reports equal a batch run whatever the order of arrival, and survive a stop at any step."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from commitlens.plans import view
from commitlens.sources import logs
from tests import builders as b

LATER = b.T0 + dt.timedelta(hours=5)


def stage_rows(n: int) -> list[list[dict]]:
    parts = [b.full_commitment(i, block_number_l1=10 - i // 3, start=0, end=1000, dispatch=90 * i, ts=1_771_000_000_000 + i * 40_000_000) for i in range(n)]
    return [sum((x[k] for x in parts), []) for k in range(4)]


def test_new_logs_are_moved_once_to_be_compared_with_stored_ones(spark):
    logs_of = lambda rows: b.frame(spark, "commitmentprocessed", rows)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = logs.not_stored(logs.first_landings(logs_of([b.processed(1), b.processed(2), b.processed(2)])), logs_of([b.processed(1)]))
        assert new._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert [r.commitmentIndex for r in new.collect()] == [b.processed(2)["commitmentIndex"]]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
