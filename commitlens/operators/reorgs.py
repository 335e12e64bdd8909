"""Commitments whose L1 transaction was in a block that a chain reorganisation discarded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.functions import hexcodec
from commitlens.sources import logs


def reorged_commitments(opened: DataFrame, processed: DataFrame, l1_landings: DataFrame) -> DataFrame:
    """Per opened log with a withdrawn transaction: was it on time before, where is it now, and was it slashed.

    A transaction's copies are told apart by their block; a withdrawal counts whatever landed first. `slashed` is null while
    the commitment is not processed.
    """
    copies = l1_landings.groupBy("hash", "block_hash").agg(
        F.max(F.coalesce("removed", F.lit(False))).alias("withdrawn"), F.max("block_number").alias("block_number")
    )
    gone = F.col("withdrawn")
    hashes = copies.groupBy("hash").agg(
        F.collect_set(F.when(gone, F.col("block_number"))).alias("left_blocks"), F.max(F.when(~gone, F.col("block_number"))).alias("final_block")
    ).where(F.size("left_blocks") > 0)
    found = logs.distinct_logs(opened, ["commitmentIndex", "committer", "blockNumber", "txnHash"])
    outcome = processed.groupBy("commitmentIndex").agg(F.max("isSlash").alias("slashed"))
    joined = found.withColumn("hash", hexcodec.lookup_form("txnHash")).join(hashes, "hash").join(outcome, "commitmentIndex", "left")
    target = F.col("blockNumber")
    return joined.select(
        *logs.LOG_KEY, "commitmentIndex", "committer", "blockNumber", F.array_contains("left_blocks", target).alias("on_time_before"),
        "final_block", F.coalesce(F.col("final_block") == target, F.lit(False)).alias("on_time_after"), "slashed",
    )
