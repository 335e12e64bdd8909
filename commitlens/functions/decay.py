"""Bid value and time decay.

A bid decays linearly over its window ``[decayStart, decayEnd]``; the share a
provider earns is the part of the window left at dispatch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEI_PER_ETH = 1e18


def wei_to_eth(c="bid") -> Column:
    """Wei (decimal(38,0), beyond the long range) as ETH in a double."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double") / F.lit(WEI_PER_ETH)


def decay_multiplier(end="decayEndTimeStamp", start="decayStartTimeStamp",
                     dispatch="dispatchTimestamp", clamp: bool = False) -> Column:
    """(end - dispatch) / (end - start); null for a zero-length window.

    Without ``clamp`` a dispatch after the window end gives a negative value and
    one before its start a value above 1. ``clamp`` floors negatives at 0 and
    keeps nulls null.
    """
    m = F.try_divide(F.col(end) - F.col(dispatch), F.col(end) - F.col(start)).cast("double")
    if clamp:
        m = F.when(m < 0, F.lit(0.0)).otherwise(m)
    return m


def with_decay(df: DataFrame, clamp: bool = False) -> DataFrame:
    """Add bid_eth, decay_range, dispatch_range, decay_multiplier, decayed_bid_eth."""
    return df.withColumns(
        {
            "bid_eth": wei_to_eth("bid"),
            "decay_range": F.col("decayEndTimeStamp") - F.col("decayStartTimeStamp"),
            "dispatch_range": F.col("decayEndTimeStamp") - F.col("dispatchTimestamp"),
            "decay_multiplier": decay_multiplier(clamp=clamp),
        }
    ).withColumn("decayed_bid_eth", F.col("decay_multiplier") * F.col("bid_eth"))
