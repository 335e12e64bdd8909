"""Stored summaries, indexes and co-located tables: exact or within their bounds, kept current by additions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from commitlens import schemas, session
from commitlens.operators import announcements, by_commitment, summaries
from commitlens.plans import view
from commitlens.sources import logs, tables
from tests import builders as b

OPENED = "openedcommitmentstored"


def test_stages_stored_by_commitment_join_in_place(spark, sf001):
    path = session.new_run_dir(spark, "by_commitment")
    stages = tables.read_tables(spark, sf001, schemas.STAGE_TABLES)
    for half in (F.col("block_number") % 2 == 0, F.lit(True), F.lit(True)):
        by_commitment.add_logs(spark, path, {name: rows.where(half) for name, rows in stages.items()}, parts=8)
    stored = [by_commitment.read_stage(spark, path, name, 8) for name in schemas.STAGE_TABLES]
    l1 = tables.read_table(spark, sf001, "l1_transactions")
    expected, got = view.commitments_view(*stages.values(), l1), view.commitments_view(*stored, l1, one_row_per_log=True)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = view.stage_join(*stored, one_row_per_log=True)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    counts = by_commitment.stored_commitments(spark, path, 8)
    for column, rows in zip(("unopened_logs", "opened_logs", "processed_logs"), stages.values()):
        assert counts.agg(F.sum(column)).first()[0] == rows.select(*logs.LOG_KEY).distinct().count()
    assert counts.select("commitmentIndex").distinct().count() == counts.count() and counts.where("storage_part is null").count() == 0


def test_announcement_in_force_with_ties_and_gaps(spark):
    hour = 3_600_000
    base = {"window": 1, "landed_at": b.T0, "block_number": 1}
    told = [(10, 5, "a"), (10, 5, "b"), (10, 4, "z"), (9 * hour, 7, "c")]  # made up: three at one instant, then a long gap
    blocks = [dict(base, timestamp=t, blockNumber=n, winner=w, log_index=i, transaction_hash="t") for i, (t, n, w) in enumerate(told)]
    times = [9, 10, hour, 9 * hour - 1, 9 * hour, 20 * hour]
    opened = b.frame(spark, OPENED, [b.opened(i, ts=t) for i, t in enumerate(times)] * 2)
    rows = announcements.announcement_at_opening(opened, b.frame(spark, "newl1block", blocks)).collect()
    got = {r.commitmentIndex: (r.announced_block, r.winner, r.age_ms) for r in rows}
    assert len(rows) == 6
    assert [got[b.ci(i)] for i in range(6)] == [
        (None, None, None), (5, "b", 0), (5, "b", hour - 10), (5, "b", 9 * hour - 11), (7, "c", 0), (7, "c", 11 * hour)]
