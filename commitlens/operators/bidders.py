"""Bidder reports.

Groupings by bidder see one hot bidder with a large share of rows; every
aggregate here is algebraic or a distinct count, so Spark combines partial
results map-side before the shuffle and the hot key never reaches one task
as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlens.functions import hexcodec, timecols
from commitlens.operators import graph


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0))


def bidder_daily_stats(view: DataFrame) -> DataFrame:
    """Per bidder and UTC day: commitments, distinct bids, bid value, slashes."""
    return view.groupBy("bidder", timecols.day_of("date").alias("day")).agg(
        F.count(F.lit(1)).alias("commitments"),
        F.count_distinct("bidHash").alias("bids"),
        _sum0("bid_eth").alias("total_bid_eth"),
        F.count_if("isSlash").alias("slashes"),
    )


def bidder_spend(view: DataFrame) -> DataFrame:
    """Per bidder over the whole period."""
    return view.groupBy("bidder").agg(
        F.count(F.lit(1)).alias("commitments"),
        F.count_distinct("bidHash").alias("bids"),
        F.count_distinct("committer").alias("providers"),
        _sum0("bid_eth").alias("total_bid_eth"),
        _sum0("decayed_bid_eth").alias("total_decayed_bid_eth"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def top_bidders(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` bidders with the largest total bid value, ties by bidder."""
    totals = view.groupBy("bidder").agg(
        _sum0("bid_eth").alias("total_bid_eth"), F.count(F.lit(1)).alias("commitments")
    )
    order = [F.col("total_bid_eth").desc(), F.col("bidder").asc()]
    top = totals.orderBy(*order).limit(int(k))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "bidder", "total_bid_eth", "commitments"
    )


def bidder_provider_pairs(view: DataFrame) -> DataFrame:
    """Per bidder and provider: commitments, slashes and bid value."""
    return view.groupBy("bidder", "committer").agg(
        F.count(F.lit(1)).alias("commitments"),
        F.count_if("isSlash").alias("slashes"),
        _sum0("bid_eth").alias("total_bid_eth"),
        _sum0("decayed_bid_eth").alias("total_decayed_bid_eth"),
    )


def distinct_bidders_daily(opened: DataFrame) -> DataFrame:
    """Exact daily distinct bidders, providers, commitments and bids.

    Copies of a log cannot change a distinct count, so no de-duplication pass.
    """
    return opened.groupBy(timecols.day_of_millis("timestamp").alias("day")).agg(
        F.count_distinct("bidder").alias("bidders"),
        F.count_distinct("committer").alias("providers"),
        F.count_distinct("commitmentIndex").alias("commitments"),
        F.count_distinct("bidHash").alias("bids"),
    )


def approx_distinct_bidders_daily(opened: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Daily distinct bidders from a HyperLogLog++ sketch (relative s.d. ``rsd``).

    The default keeps 2^16 registers per day (48 KiB), so small days are
    counted nearly exactly and large ones within a fraction of a percent.
    """
    return opened.groupBy(timecols.day_of_millis("timestamp").alias("day")).agg(
        F.approx_count_distinct("bidder", rsd).alias("bidders_estimate")
    )


def bidder_clusters(opened: DataFrame) -> DataFrame:
    """Each bidder with the group of bidders that it shares transactions with, directly or through others.

    ``cluster`` is the smallest address of the group. Every bidder of a
    transaction is linked to its smallest one, not to all others, so a
    transaction wanted by many bidders brings as many links as bidders.
    """
    txn = hexcodec.with_prefix(F.lower("txnHash"))
    bids = opened.select("bidder", txn.alias("txn")).distinct()
    wanted = bids.where(F.col("txn") != "0x")
    least = wanted.groupBy("txn").agg(F.min("bidder").alias("b"))
    linked = graph.components(wanted.join(least, "txn").select(F.col("bidder").alias("a"), "b"))
    grouped = opened.select("bidder").distinct().join(linked.withColumnRenamed("node", "bidder"), "bidder", "left")
    clusters = grouped.select("bidder", F.coalesce("component", "bidder").alias("cluster"))
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster").select("bidder", "cluster", "cluster_size")
