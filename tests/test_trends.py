"""Reports on changes over time agree with the reports they refine, and links between bidders carry on."""

from __future__ import annotations

from pyspark.sql import functions as F

from commitlens import jobs
from commitlens.operators import bidders, quality


def test_last_restatement_of_each_day_is_the_rollup(spark, sf0001):
    final = {r["group_by_value"]: r["preconf_count"] for r in jobs.daily_rollup(spark, sf0001).collect()}
    added = jobs.rollup_restatements(spark, sf0001).groupBy("group_by_value").agg(
        F.sum("new_commitments").alias("added"), F.max_by("preconf_count", "known_on").alias("last")
    )
    assert {r["group_by_value"]: (r["added"], r["last"]) for r in added.collect()} == {k: (n, n) for k, n in final.items()}


def test_a_chain_of_shared_transactions_is_one_cluster(spark):
    n = 9
    links = [(f"b{i}", f"{prefix}t{i + step}") for i in range(n) for step, prefix in ((0, "0x"), (1, ""))]
    rows = spark.createDataFrame([*links, *links[:3], ("lone", ""), ("other", "0x")], "bidder string, txnHash string")
    got = {r["bidder"]: (r["cluster"], r["cluster_size"]) for r in bidders.bidder_clusters(rows).collect()}
    assert got == {f"b{i}": ("b0", n) for i in range(n)} | {"lone": ("lone", 1), "other": ("other", 1)}


def test_split_by_contract_keeps_every_row(spark, sf0001, tmp_path):
    view = jobs.commitments_view(spark, sf0001)
    valid, rejected = quality.split_by_contract(view, str(tmp_path / "valid"), str(tmp_path / "rejected"))
    assert valid + rejected == view.count() and rejected == quality.contract_violations(view).count()
    assert spark.read.parquet(str(tmp_path / "valid")).columns == view.columns
