"""Hot keys: a log landed many times and a bidder with most rows stay spread across tasks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from commitlens.operators import bidders
from commitlens.sources import logs
from tests import builders as b


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_group_of_copies_collapses_map_side(spark):
    hot = b.opened(0)
    copies = [dict(hot, landed_at=b.T0 + dt.timedelta(seconds=i)) for i in range(3000)]
    others = [b.opened(i) for i in range(1, 6001)]
    df = b.frame(spark, "openedcommitmentstored", copies + others).repartition(8)
    deduped = logs.first_landings(df)
    assert deduped.count() == 6001
    first = deduped.where(F.col("commitmentIndex") == hot["commitmentIndex"]).first()
    assert first["landed_at"] == b.T0.replace(tzinfo=None)
    assert "partial_min_by" in plan_text(logs.distinct_logs(df, ["bid"]))


def test_hot_bidder_aggregates_partially_before_the_shuffle(spark):
    hot = "0x" + "99" * 20
    rows = [b.opened(i, bidder=hot if i % 3 else b.ADDR) for i in range(3000)]
    view_like = b.frame(spark, "openedcommitmentstored", rows).select(
        "bidder", "bidHash", "committer", (F.col("bid").cast("double") / 1e18).alias("bid_eth"),
        F.lit(0.0).alias("decayed_bid_eth"), F.timestamp_millis("timestamp").alias("date"),
    )
    spend = bidders.bidder_spend(view_like)
    counts = {r["bidder"]: r["commitments"] for r in spend.collect()}
    assert counts == {hot: 2000, b.ADDR: 1000}
    text = plan_text(spend)
    assert "partial_count" in text or "partial_sum" in text
