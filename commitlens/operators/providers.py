"""Provider reports: daily activity, ranking, reliability and stage latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlens.functions import hexcodec, timecols
from commitlens.sources import logs
from commitlens.sources import tables as store


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0.0))


def provider_daily_stats(view: DataFrame) -> DataFrame:
    """Per provider and UTC day (truncated): commitments, slashes, rate and bid value."""
    daily = view.groupBy("committer", timecols.day_of("date").alias("day")).agg(
        F.count(F.lit(1)).alias("commitments"),
        F.count_if("isSlash").alias("slashes"),
        _sum0("bid_eth").alias("total_bid_eth"),
        _sum0("decayed_bid_eth").alias("total_decayed_bid_eth"),
    )
    return daily.select(
        "committer",
        "day",
        "commitments",
        "slashes",
        (F.col("slashes") / F.col("commitments")).alias("slash_rate"),
        "total_bid_eth",
        "total_decayed_bid_eth",
    )


def provider_daily_rank(view: DataFrame) -> DataFrame:
    """Providers ranked within each UTC day by total decayed bid value.

    The window runs over the daily totals, one row per provider and day, not
    over view rows.
    """
    daily = view.groupBy(timecols.day_of("date").alias("day"), "committer").agg(
        _sum0("decayed_bid_eth").alias("total_decayed_bid_eth")
    )
    order = Window.partitionBy("day").orderBy(F.col("total_decayed_bid_eth").desc(), F.col("committer").asc())
    return daily.withColumn("rank", F.row_number().over(order))


def provider_cumulative_bids(view: DataFrame) -> DataFrame:
    """Daily and running bid value per provider, over its days in order."""
    daily = view.groupBy("committer", timecols.day_of("date").alias("day")).agg(
        _sum0("bid_eth").alias("daily_bid_eth")
    )
    running = Window.partitionBy("committer").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_bid_eth", F.sum("daily_bid_eth").over(running))


def decay_loss(view: DataFrame) -> DataFrame:
    """Bid value lost or gained through dispatch timing, per provider and day."""
    rated = view.where(F.col("decay_multiplier").isNotNull())
    return rated.groupBy("committer", timecols.day_of("date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        _sum0(F.col("bid_eth") - F.col("decayed_bid_eth")).alias("lost_eth"),
        F.count_if(F.col("decay_multiplier") < 0).alias("late_dispatch"),
        F.count_if(F.col("decay_multiplier") > 1).alias("early_dispatch"),
    )


def inclusion_delay(view: DataFrame) -> DataFrame:
    """Commitments per provider by L1 blocks between requested and actual inclusion."""
    delay = (F.col("block_number_l1") - F.col("inc_block_number")).alias("delay_blocks")
    return view.groupBy("committer", delay).agg(F.count(F.lit(1)).alias("commitments"))


def commitment_outcomes(opened: DataFrame, processed: DataFrame) -> DataFrame:
    """Per commitmentIndex: whether it was opened, processed, and slashed in any log.

    Built as one union and one aggregate keyed on commitmentIndex, so the
    stages are combined in a single shuffle. Columns: commitmentIndex,
    has_opened, has_processed, slashed (null when not processed).
    """
    marks = opened.select("commitmentIndex", F.lit(True).alias("o"), F.lit(None).cast("boolean").alias("s")).unionByName(
        processed.select("commitmentIndex", F.lit(None).cast("boolean").alias("o"), F.col("isSlash").alias("s"))
    )
    return marks.groupBy("commitmentIndex").agg(
        F.coalesce(F.max("o"), F.lit(False)).alias("has_opened"),
        F.max(F.col("s").isNotNull()).alias("has_processed"),
        F.max("s").alias("slashed"),
    )


def provider_reliability(unopened: DataFrame, opened: DataFrame, processed: DataFrame,
                         l1_chain: DataFrame) -> DataFrame:
    """Per provider: committed, opened, processed, slashed, on time, and slash rate."""
    on_time_logs = opened.select("commitmentIndex", hexcodec.lookup_form("txnHash").alias("hash"), "blockNumber").join(
        l1_chain.select("hash", F.col("block_number").alias("l1_block")), "hash"
    )
    on_time = (
        on_time_logs.where(F.col("l1_block") == F.col("blockNumber"))
        .select("commitmentIndex")
        .distinct()
        .withColumn("on_time", F.lit(True))
    )
    outcomes = commitment_outcomes(opened, processed)
    committed = unopened.select("committer", "commitmentIndex").distinct()
    flags = committed.join(outcomes, "commitmentIndex", "left").join(on_time, "commitmentIndex", "left")
    opened_c = F.coalesce(F.col("has_opened"), F.lit(False))
    processed_c = opened_c & F.coalesce(F.col("has_processed"), F.lit(False))
    slashed_c = processed_c & F.coalesce(F.col("slashed"), F.lit(False))
    on_time_c = opened_c & F.coalesce(F.col("on_time"), F.lit(False))
    stats = flags.groupBy("committer").agg(
        F.count(F.lit(1)).alias("committed"),
        F.count_if(opened_c).alias("opened"),
        F.count_if(processed_c).alias("processed"),
        F.count_if(slashed_c).alias("slashed"),
        F.count_if(on_time_c).alias("on_time"),
    )
    return stats.withColumn("slash_rate", F.try_divide(F.col("slashed"), F.col("processed")).cast("double"))


def stage_latency(unopened: DataFrame, opened: DataFrame, processed: DataFrame) -> DataFrame:
    """Per provider, exact p50 and p90 of unopened-to-opened and opened-to-processed delays.

    A commitment's provider is that of its earliest unopened log (ties: the
    smallest address). Percentiles are discrete: the smallest value with at
    least a fraction q of values at or below it. Delays are counted first; ranks
    are summed up over whole seconds and then inside each second, so no task
    holds all delays of a provider.
    """
    first_unopened = unopened.groupBy("commitmentIndex").agg(
        F.min(F.struct("timestamp", "committer")).alias("_u")
    ).select("commitmentIndex", F.col("_u.timestamp").alias("t_u"), F.col("_u.committer").alias("committer"))
    first_opened = opened.groupBy("commitmentIndex").agg(F.min("timestamp").alias("t_o"))
    first_processed = processed.groupBy("commitmentIndex").agg(F.min("timestamp").alias("t_p"))
    times = first_unopened.join(first_opened, "commitmentIndex", "left").join(
        first_processed, "commitmentIndex", "left"
    )
    stages = F.array(
        F.struct(F.lit("open").alias("stage"), (F.col("t_o") - F.col("t_u")).alias("delay")),
        F.struct(F.lit("process").alias("stage"), (F.col("t_p") - F.col("t_o")).alias("delay")),
    )
    counts = times.select("committer", F.inline(stages)).groupBy("committer", "stage", "delay").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("second", F.floor(F.col("delay") / 1000))

    in_stage = Window.partitionBy("committer", "stage")
    earlier = in_stage.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = counts.where("delay is not null").groupBy("committer", "stage", "second").agg(F.sum("n").alias("in_second"))
    seconds = seconds.select(
        "committer", "stage", "second",
        F.coalesce(F.sum("in_second").over(earlier), F.lit(0)).alias("before"),
        F.sum("in_second").over(in_stage).alias("total"),
    )
    inside = Window.partitionBy("committer", "stage", "second").orderBy("delay")
    ranked = counts.withColumn("rank", F.sum("n").over(inside)).join(seconds, ["committer", "stage", "second"], "left")

    def percentile(stage: str, percent: int):
        reached = (F.col("before") + F.col("rank")) * 100 >= F.col("total") * percent
        return F.min(F.when((F.col("stage") == stage) & reached, F.col("delay")))

    opened_delays = F.when((F.col("stage") == "open") & F.col("delay").isNotNull(), F.col("n")).otherwise(0)
    return ranked.groupBy("committer").agg(
        F.sum(opened_delays).alias("opened_commitments"),
        percentile("open", 50).alias("open_p50_ms"),
        percentile("open", 90).alias("open_p90_ms"),
        percentile("process", 50).alias("process_p50_ms"),
        percentile("process", 90).alias("process_p90_ms"),
    )


def announced_blocks(new_l1_block: DataFrame) -> DataFrame:
    """One row per announced L1 block with its winner (the smallest if copies differ)."""
    return new_l1_block.groupBy("blockNumber").agg(F.min("winner").alias("winner"))


def provider_winner_share(new_l1_block: DataFrame) -> DataFrame:
    """Per winner: announced blocks won and share of all announced blocks."""
    won = new_l1_block.groupBy("winner").agg(F.count_distinct("blockNumber").alias("blocks_won"))
    total = new_l1_block.agg(F.count_distinct("blockNumber").alias("n")).first()["n"]
    return won.withColumn("share", F.try_divide(F.col("blocks_won"), F.lit(total)).cast("double"))


def winner_commitments(new_l1_block: DataFrame, opened: DataFrame) -> DataFrame:
    """Per announced block: winner, commitments targeting it, and those by the winner.

    Opened logs are reduced to distinct (block, commitment, provider) and
    counted per announced block before the small per-block result is joined
    back to the announcements, so a heavily targeted block is aggregated in
    parallel instead of landing in one task of an outer join.
    """
    blocks = announced_blocks(new_l1_block)
    targeted = opened.select("blockNumber", "commitmentIndex", "committer").distinct().join(blocks, "blockNumber")
    counts = targeted.groupBy("blockNumber").agg(
        F.count_distinct("commitmentIndex").alias("commitments"),
        F.count_distinct(F.when(F.col("committer") == F.col("winner"), F.col("commitmentIndex"))).alias("by_winner"),
    )
    return blocks.join(counts, "blockNumber", "left").select(
        "blockNumber",
        "winner",
        F.coalesce("commitments", F.lit(0)).alias("commitments"),
        F.coalesce("by_winner", F.lit(0)).alias("by_winner"),
    )


def slash_by_inclusion(opened: DataFrame, processed: DataFrame, l1_chain: DataFrame) -> DataFrame:
    """Slash rate of processed commitments by when their transaction landed on L1."""
    opened_logs = logs.distinct_logs(opened, ["commitmentIndex", "txnHash", "blockNumber"])
    outcomes = processed.groupBy("commitmentIndex").agg(F.max("isSlash").alias("slashed"))
    settled = opened_logs.join(outcomes, "commitmentIndex")
    landed = settled.withColumn("hash", hexcodec.lookup_form("txnHash")).join(
        l1_chain.select("hash", F.col("block_number").alias("l1_block")), "hash", "left"
    )
    outcome = (
        F.when(F.col("l1_block").isNull(), "missing")
        .when(F.col("l1_block") == F.col("blockNumber"), "on_time")
        .when(F.col("l1_block") > F.col("blockNumber"), "late")
        .otherwise("early")
    )
    stats = landed.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("processed"), F.count_if("slashed").alias("slashed")
    )
    return stats.withColumn("slash_rate", (F.col("slashed") / F.col("processed")).cast("double"))


def commitment_lifecycle(unopened: DataFrame, opened: DataFrame, processed: DataFrame, l1_chain: DataFrame) -> DataFrame:
    """One row per commitment seen in any stage: when each stage first appeared,
    its provider, target and actual L1 block, and the slash outcome.

    Stage times come from one union and one aggregate keyed on
    commitmentIndex; the L1 block of the earliest opened log's transaction is
    then attached with a single join on the L1 hash.
    """
    none_l, none_b = F.lit(None).cast("long"), F.lit(None).cast("boolean")
    unopened_marks = unopened.select(
        "commitmentIndex", F.struct("timestamp", "committer").alias("u"), none_l.alias("t_p"), none_b.alias("s"),
        F.lit(None).cast("struct<timestamp:bigint,txnHash:string,blockNumber:bigint>").alias("o"),
    )
    opened_marks = opened.select(
        "commitmentIndex", F.lit(None).cast("struct<timestamp:bigint,committer:string>").alias("u"),
        none_l.alias("t_p"), none_b.alias("s"), F.struct("timestamp", "txnHash", "blockNumber").alias("o"),
    )
    processed_marks = processed.select(
        "commitmentIndex", F.lit(None).cast("struct<timestamp:bigint,committer:string>").alias("u"),
        F.col("timestamp").alias("t_p"), F.col("isSlash").alias("s"),
        F.lit(None).cast("struct<timestamp:bigint,txnHash:string,blockNumber:bigint>").alias("o"),
    )
    per = store.union_all([unopened_marks, opened_marks, processed_marks]).groupBy("commitmentIndex").agg(
        F.min("u").alias("u"), F.min("o").alias("o"), F.min("t_p").alias("first_processed_ms"), F.max("s").alias("slashed")
    )
    lifecycle = per.select(
        "commitmentIndex",
        F.col("u.committer").alias("committer"),
        F.col("u.timestamp").alias("first_unopened_ms"),
        F.col("o.timestamp").alias("first_opened_ms"),
        "first_processed_ms",
        "slashed",
        F.col("o.blockNumber").alias("target_block"),
        hexcodec.lookup_form(F.col("o.txnHash")).alias("hash"),
    )
    blocks = l1_chain.select("hash", F.col("block_number").alias("included_block"))
    return lifecycle.join(blocks, "hash", "left").select(
        "commitmentIndex", "committer", "first_unopened_ms", "first_opened_ms", "first_processed_ms",
        "slashed", "target_block", "included_block",
    )
