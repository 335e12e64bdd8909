"""Bursts of activity: a bidder's commitments that follow each other closely.

Time is cut into cells as long as the gap that ends a burst, so two logs of one cell always belong to one burst. A bidder
has no more cells than the time span has, however many commitments, and only cells are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlens.sources import logs
from commitlens.sources import tables as store_tables
from commitlens.sources.versions import VersionedStore

#: A log that comes so many milliseconds after the one before it, or later, starts a new burst.
GAP_MS = 600_000

LOGS, BURSTS, VOIDS = "burst_logs", "bursts", "burst_voids"
COLUMNS = ["bidder", "timestamp", "bidHash", "bid", "block_number"]


def _cell(time: str | Column) -> Column:
    return F.floor((F.col(time) if isinstance(time, str) else time) / GAP_MS)


def _merged(spans: DataFrame) -> DataFrame:
    """`spans` (`bidder`, `first`, `last`) with the first and last time of the burst that each belongs to."""
    by_time = Window.partitionBy("bidder").orderBy("first", "last")
    before = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("first") - before >= GAP_MS).cast("int"), F.lit(1))
    numbered = spans.withColumn("begins", begins).withColumn("burst", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy("bidder", "burst")
    return numbered.withColumns({"burst_first": F.min("first").over(whole), "burst_last": F.max("last").over(whole)})


def _current(store: VersionedStore) -> DataFrame | None:
    rows, voids = store.read(BURSTS), store.read(VOIDS)
    if rows is None or voids is None:
        return rows
    last = voids.groupBy("bidder", "first").agg(F.max("step").alias("void_before"))
    return rows.join(last, ["bidder", "first"], "left").where("void_before is null or step > void_before").drop("void_before")


def add_logs(store: VersionedStore, opened: DataFrame, once: tuple[str, int] | None = None) -> None:
    """Add opened logs in any order; a late one extends a burst, or joins two.

    Only bursts near a new log are worked out again, from the stored logs of their time.
    """
    base = store.latest()
    if store.has(once, base):
        return
    folder = store.put(LOGS, logs.not_stored(logs.distinct_logs(opened, COLUMNS), store.read(LOGS, base)))
    new, number = store.read_folders([folder]), base.number + 1
    spans = new.groupBy("bidder", _cell("timestamp").alias("cell")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    spans, known = spans.select("bidder", "first", "last", F.lit(True).alias("new")), _current(store)
    if known is not None:
        near = known.join(spans.select("bidder").distinct(), "bidder", "left_semi")
        spans = spans.unionByName(near.select("bidder", "first", "last", F.lit(False).alias("new")))
    merged = _merged(spans).withColumn("changed", F.max("new").over(Window.partitionBy("bidder", "burst")))
    with store_tables.held(merged.where("changed")) as changed:
        void = changed.where("not new").select("bidder", "first", F.lit(base.number).cast("long").alias("step"))
        bursts = changed.select("bidder", "burst_first", "burst_last").distinct()
        cells = bursts.withColumn("cell", F.explode(F.sequence(_cell("burst_first"), _cell("burst_last"))))
        every = store_tables.union_all([new, store.read(LOGS, base)])
        inside = (F.col("timestamp") >= F.col("burst_first")) & (F.col("timestamp") <= F.col("burst_last"))
        found = every.withColumn("cell", _cell("timestamp")).join(cells, ["bidder", "cell"]).where(inside)
        rows = found.groupBy("bidder", F.col("burst_first").alias("first"), F.col("burst_last").alias("last")).agg(
            F.count(F.lit(1)).alias("commitments"), F.countDistinct("bidHash").alias("bids"), F.sum("bid").alias("total_bid"))
        add = {LOGS: [folder], BURSTS: [store.put(BURSTS, rows.withColumn("step", F.lit(number).cast("long")))], VOIDS: [store.put(VOIDS, void)]}
    store.commit("bursts", add, once=once, expected=base.number)


def read_bursts(store: VersionedStore) -> DataFrame:
    """The current bursts; one that was extended or joined shows only as it is now."""
    return _current(store).select(
        "bidder", F.timestamp_millis("first").alias("burst_start"), F.timestamp_millis("last").alias("burst_end"), "commitments", "bids",
        (F.col("total_bid").cast("double") / 1e18).alias("total_bid_eth"),
    )
