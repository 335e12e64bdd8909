"""Small stored summaries of each day's bids, which answer questions about any range of days without the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.functions import decay, timecols
from commitlens.sources.versions import VersionedStore

SUMMARIES = "bid_summaries"
WINDOW_DAYS = (1, 7, 30)

#: Sketch sizes: bidder estimates are off by about 0.8 percent, ranks of quantiles by about 0.3 percent.
BIDDER_BITS = 14
QUANTILE_SIZE = 1000


def daily_summaries(opened: DataFrame) -> DataFrame:
    """Per UTC day of opened logs: their number, a sketch of the bidders and one of the bids in ETH."""
    return opened.groupBy(timecols.day_of_millis("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("commitments"), F.hll_sketch_agg("bidder", F.lit(BIDDER_BITS)).alias("bidders"),
        F.kll_sketch_agg_double(decay.wei_to_eth("bid"), F.lit(QUANTILE_SIZE)).alias("bids"),
    )


def add_logs(store: VersionedStore, opened: DataFrame, once: tuple[str, int] | None = None) -> None:
    """Add logs that were not added before, each once. Only the days that they belong to gain a row."""
    store.append(SUMMARIES, daily_summaries(opened), once=once)


def rolling(store: VersionedStore, window_days: tuple[int, ...] = WINDOW_DAYS) -> DataFrame:
    """For each day with logs and each window that ends with it: commitments, bidders and typical bids.

    Sketches merge without losing accuracy, so the logs are not read, and a late log shows in every window over its day.
    """
    stored = store.read(SUMMARIES)
    windows = F.array(*[F.lit(n) for n in window_days])
    reached = stored.withColumn("window_days", F.explode(windows)).withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)))
    reached = reached.withColumn("day", F.date_add("day", F.col("ahead"))).join(stored.select("day").distinct(), "day", "left_semi")
    merged = reached.groupBy("day", "window_days").agg(
        F.sum("commitments").alias("commitments"), F.hll_sketch_estimate(F.hll_union_agg("bidders")).alias("bidders_estimate"),
        F.kll_merge_agg_double("bids").alias("bids"),
    )
    quantile = lambda q: F.kll_sketch_get_quantile_double("bids", F.lit(q))
    return merged.select("day", "window_days", "commitments", "bidders_estimate", quantile(0.5).alias("p50"), quantile(0.99).alias("p99"))
