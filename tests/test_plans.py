"""Plan shape: the view runs in the JVM without Cartesian products, and lookups reach the scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from commitlens import jobs


def plan_text(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_view_has_no_python_or_cartesian_step(spark, sf001):
    text = plan_text(jobs.commitments_view(spark, sf001))
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert forbidden not in text


def test_lookup_filters_reach_the_scans(spark, sf001):
    text = plan_text(jobs.by_bid_hash(spark, sf001, "0xabc"))
    assert "EqualTo(bidHash,0xabc)" in text
    text = plan_text(jobs.by_l1_block(spark, sf001, 123))
    assert "EqualTo(block_number,123)" in text


def test_lookups_are_narrowed_before_copies_are_dropped(spark, sf001):
    """Every other stage table and the L1 table meet the wanted logs in a semi-join below their aggregate."""
    for df in [jobs.by_bid_hash(spark, sf001, "0xabc"), jobs.by_l1_block(spark, sf001, 123), jobs.by_txn_hash(spark, sf001, "0xabc")]:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("LeftSemi") >= 3
        for line, after in zip(plan.splitlines(), plan.splitlines()[1:]):
            assert not ("LeftSemi" in line and "Aggregate" in after)


def test_projection_is_pruned(spark, sf001):
    """The rollup reads no signature, secret or revert-list column from the opened table."""
    text = plan_text(jobs.daily_rollup(spark, sf001))
    for unused in ["sharedSecretKey", "bidSignature", "commitmentSignature", "revertingTxHashes", "bidHash"]:
        assert unused not in text


def test_daily_counts_add_up_to_the_view(spark, sf001):
    total = jobs.daily_rollup(spark, sf001).agg(F.sum("preconf_count")).first()[0]
    assert total == jobs.commitments_view(spark, sf001).count()


def test_reports_do_not_depend_on_the_session_zone(spark, sf001):
    names = ["daily_rollup", "provider_daily_stats", "ingest_lag_quantiles", "preconf_fee_premium"]
    before = {n: sorted(str(tuple(r)) for r in getattr(jobs, n)(spark, sf001).collect()) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        after = {n: sorted(str(tuple(r)) for r in getattr(jobs, n)(spark, sf001).collect()) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
