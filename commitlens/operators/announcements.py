"""The L1 block announcement in force when a commitment was opened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlens.sources import logs

#: Announcements and opened logs meet by ranges of time of this length, in milliseconds.
RANGE_MS = 300_000


def _in_force(new_l1_block: DataFrame, until: int) -> DataFrame:
    """One row per instant with an announcement: the one that counts and `ends`, when the next takes over.

    Instants are put in order within time ranges; only the first instant of each range is put in order over all of them.
    """
    found = logs.distinct_logs(new_l1_block, ["timestamp", "blockNumber", "winner"])
    best = found.groupBy("timestamp").agg(F.max(F.struct("blockNumber", "winner")).alias("best"))
    ranged = best.withColumn("range", F.floor(F.col("timestamp") / RANGE_MS))
    firsts = ranged.groupBy("range").agg(F.min("timestamp").alias("first"))
    firsts = firsts.select("range", F.lead("first", 1, until).over(Window.orderBy("range")).alias("next_range"))
    following = F.lead("timestamp").over(Window.partitionBy("range").orderBy("timestamp"))
    return ranged.withColumn("following", following).join(firsts, "range").select(
        F.col("timestamp").alias("starts"), F.coalesce("following", "next_range").alias("ends"),
        F.col("best.blockNumber").alias("announced_block"), F.col("best.winner").alias("winner"),
    )


def announcement_at_opening(opened: DataFrame, new_l1_block: DataFrame) -> DataFrame:
    """Per opened log the latest announcement at or before its time, its winner and its age; nulls before the first one.

    Every announcement is listed under each time range in which it holds, so opened logs find theirs by an equal range
    and are neither sorted nor gathered by time.
    """
    found = logs.distinct_logs(opened, ["commitmentIndex", "committer", "timestamp"])
    last = opened.agg(F.max("timestamp")).first()[0] or 0
    holds = _in_force(new_l1_block, last + 1).where(F.col("starts") <= last)
    ranges = F.sequence(F.floor(F.col("starts") / RANGE_MS), F.floor((F.least("ends", F.lit(last + 1)) - 1) / RANGE_MS))
    holds = holds.withColumn("range", F.explode(ranges))
    at = F.col("timestamp")
    joined = found.withColumn("range_opened", F.floor(at / RANGE_MS)).join(
        holds, (F.col("range_opened") == F.col("range")) & (at >= F.col("starts")) & (at < F.col("ends")), "left"
    )
    return joined.select(*logs.LOG_KEY, "commitmentIndex", "committer", "announced_block", "winner", (at - F.col("starts")).alias("age_ms"))
