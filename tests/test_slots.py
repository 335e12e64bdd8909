"""Rows left out by a summary of keys are never rows that a join needs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from commitlens.sources import logs, slots
from tests import builders as b


@pytest.mark.parametrize("count", [slots.SLOTS, 128])
def test_rows_within_and_outside(spark, monkeypatch, count):
    """Also when many keys share a slot, every key of the summary is within it, and no row is lost or repeated."""
    monkeypatch.setattr(slots, "SLOTS", count)
    rows = spark.range(300).selectExpr("cast(id as string) key", "id")
    marked = slots.summary(rows.where("id % 10 = 0").select(slots.slot("key")))
    inside = {r.id for r in slots.within(rows, marked, "key").collect()}
    rest = [r.id for r in slots.outside(rows, marked, "key").collect()]
    assert inside >= set(range(0, 300, 10)) and sorted([*inside, *rest]) == list(range(300))
    assert slots.within(rows, marked.limit(0), "key").count() == 0


@pytest.mark.parametrize("count", [slots.SLOTS, 4])
def test_new_logs(spark, monkeypatch, count):
    """Copies collapse to the earliest and stored logs are left out, whether or not other logs share their slots."""
    monkeypatch.setattr(slots, "SLOTS", count)
    late = b.T0 + dt.timedelta(hours=1)
    frame = lambda rows: b.frame(spark, "commitmentprocessed", rows)
    arrived = frame([b.processed(i, landed=at) for i in range(20) for at in ([late, b.T0] if i % 5 == 0 else [late])])
    new = logs.new_logs(arrived, frame([b.processed(i) for i in range(0, 20, 4)]))
    assert sorted((r.commitmentIndex, r.landed_at.hour) for r in new.collect()) == sorted(
        (b.ci(i), r.landed_at.hour) for i in range(20) if i % 4 for r in logs.first_landings(arrived).where(f"commitmentIndex = '{b.ci(i)}'").collect())
    assert logs.new_logs(arrived, None).count() == 20


def test_lacking_keys(spark):
    """A key with a null part equals no other, as in a join."""
    rows = spark.createDataFrame([("a", 1), ("a", 11), ("a1", 1), ("b", None)], "t string, i int")
    stored = rows.where("t = 'b' or i = 1")
    found = slots.within(rows, slots.lacking(rows, stored, "t", "i"), "t", "i")
    assert {tuple(r) for r in found.collect()} == {("a", 11), ("b", None)}
