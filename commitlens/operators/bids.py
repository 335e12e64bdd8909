"""Per-bid and per-commitment computations on the opened logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.functions import decay, hexcodec
from commitlens.sources import logs

DECAY_OUTPUT = [
    "transaction_hash",
    "log_index",
    "commitmentIndex",
    "bid_eth",
    "decay_range",
    "dispatch_range",
    "decay_multiplier",
    "decayed_bid_eth",
]

# Quantile accuracy for percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def bid_decay(opened: DataFrame, clamp: bool = False) -> DataFrame:
    """Each opened log's bid in ETH, decay window, dispatch range and decayed bid."""
    rows = logs.distinct_logs(
        opened, ["commitmentIndex", "bid", "decayStartTimeStamp", "decayEndTimeStamp", "dispatchTimestamp"]
    )
    return decay.with_decay(rows, clamp=clamp).select(*DECAY_OUTPUT)


def bid_competition(opened: DataFrame) -> DataFrame:
    """Per bid hash: committing providers, commitments, bidder and bid value."""
    return opened.groupBy("bidHash").agg(
        F.count_distinct("committer").alias("providers"),
        F.count_distinct("commitmentIndex").alias("commitments"),
        F.min("bidder").alias("bidder"),
        decay.wei_to_eth(F.max("bid")).alias("bid_eth"),
    )


def txn_reuse(opened: DataFrame) -> DataFrame:
    """L1 transactions that more than one bid tried to get preconfirmed."""
    per_txn = opened.groupBy(hexcodec.lookup_form("txnHash").alias("txn_hash")).agg(
        F.count_distinct("bidHash").alias("bids"), F.count_distinct("bidder").alias("bidders")
    )
    return per_txn.where(F.col("bids") > 1)


def reverting_hashes(opened: DataFrame) -> DataFrame:
    """One row per log and hash of its comma list of transactions allowed to revert."""
    rows = logs.distinct_logs(opened, ["revertingTxHashes"])
    pieces = F.filter(
        F.transform(
            F.split("revertingTxHashes", ","),
            lambda p: F.lower(F.regexp_replace(p, r"^\s+|\s+$", "")),
        ),
        lambda p: p != F.lit(""),
    )
    return rows.select("transaction_hash", "log_index", F.posexplode(pieces).alias("pos", "reverting_hash")).select(
        "transaction_hash", "log_index", (F.col("pos") + 1).cast("int").alias("position"), "reverting_hash"
    )


# Decay multiplier buckets, in display order.
MULTIPLIER_BUCKETS = ["null", "<0", "[0,0.25)", "[0.25,0.5)", "[0.5,0.75)", "[0.75,1]", ">1"]


def multiplier_bucket(m="decay_multiplier"):
    m = F.col(m)
    return (
        F.when(m.isNull(), "null")
        .when(m < 0, "<0")
        .when(m < 0.25, "[0,0.25)")
        .when(m < 0.5, "[0.25,0.5)")
        .when(m < 0.75, "[0.5,0.75)")
        .when(m <= 1, "[0.75,1]")
        .otherwise(">1")
    )


def decay_multiplier_histogram(view: DataFrame) -> DataFrame:
    """View rows and bid value per decay-multiplier bucket."""
    return view.groupBy(multiplier_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("commitments"),
        F.coalesce(F.sum("bid_eth"), F.lit(0.0)).alias("total_bid_eth"),
    )


def approx_bid_quantiles(opened: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per provider: exact log count and approximate p50, p90, p99 of bid_eth.

    percentile_approx keeps a bounded sketch per group and merges sketches
    across tasks, so a provider with a large share of bids costs no more
    memory than a small one.
    """
    rows = logs.distinct_logs(opened, ["committer", "bid"])
    q = F.percentile_approx(decay.wei_to_eth("bid"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("committer").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "committer", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
