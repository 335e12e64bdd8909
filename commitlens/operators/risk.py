"""How likely a commitment is to be slashed, from the outcomes of earlier ones.

Providers differ in how often they are slashed, and all are slashed more often when the transaction missed its block. The
model is a small table: earlier commitments and slashes per provider and inclusion. Rates of few commitments lean towards
those of the inclusion alone, and these towards the rate of all.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlens.functions import hexcodec

LOG = logging.getLogger(__name__)

#: A rate counts for as much as the rate it leans towards once it rests on so many commitments.
PRIOR_COMMITMENTS = 20


def features(opened: DataFrame, processed: DataFrame, l1: DataFrame) -> DataFrame:
    """Per opened commitment when it was opened, its provider, its `inclusion` and, once processed, whether it was `slashed`."""
    first = F.min(F.struct("timestamp", "committer", "txnHash", "blockNumber")).alias("first")
    commitments = opened.groupBy("commitmentIndex").agg(first).select("commitmentIndex", "first.*")
    outcomes = processed.groupBy("commitmentIndex").agg(F.max("isSlash").alias("slashed"))
    blocks = l1.groupBy("hash").agg(F.max("block_number").alias("included"))
    joined = commitments.withColumn("hash", hexcodec.lookup_form("txnHash")).join(blocks, "hash", "left").join(outcomes, "commitmentIndex", "left")
    behind = F.col("included") - F.col("blockNumber")
    inclusion = F.when(behind.isNull(), "never").when(behind > 0, "late").when(behind < 0, "early").otherwise("on time")
    return joined.select("commitmentIndex", "timestamp", "committer", inclusion.alias("inclusion"), "slashed")


def learn(known: DataFrame) -> DataFrame:
    """The model: known commitments and slashes per provider and inclusion."""
    return known.where("slashed is not null").groupBy("committer", "inclusion").agg(
        F.count(F.lit(1)).alias("commitments"), F.count_if("slashed").alias("slashed"))


def _leaning(rate_of: str, towards: Column) -> Column:
    n, slashed = F.coalesce(f"{rate_of}_n", F.lit(0)), F.coalesce(f"{rate_of}_slashed", F.lit(0))
    return (slashed + PRIOR_COMMITMENTS * towards) / (n + PRIOR_COMMITMENTS)


def score(commitments: DataFrame, model: DataFrame) -> DataFrame:
    """`commitmentIndex` and `slash_probability`; without any known outcome it is one half."""
    total = model.agg(((F.coalesce(F.sum("slashed"), F.lit(0)) + 1) / (F.coalesce(F.sum("commitments"), F.lit(0)) + 2)).alias("overall"))
    by_inclusion = model.groupBy("inclusion").agg(F.sum("commitments").alias("inclusion_n"), F.sum("slashed").alias("inclusion_slashed"))
    own = model.select("committer", "inclusion", F.col("commitments").alias("own_n"), F.col("slashed").alias("own_slashed"))
    found = commitments.join(own, ["committer", "inclusion"], "left").join(by_inclusion, "inclusion", "left")
    risk = _leaning("own", _leaning("inclusion", F.lit(total.first()["overall"])))
    return found.select("commitmentIndex", risk.alias("slash_probability"))


def log_loss(scores: DataFrame, outcomes: DataFrame, constant: float) -> tuple[float, float]:
    """Mean log loss of `scores` over the known `outcomes`, and that of giving each the rate `constant`."""
    loss = lambda p: F.avg(-F.log(F.when(F.col("slashed"), p).otherwise(1 - p)))
    held = lambda p: F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    known = scores.join(outcomes.where("slashed is not null").select("commitmentIndex", "slashed"), "commitmentIndex")
    return tuple(known.agg(loss(held(F.col("slash_probability"))), loss(held(F.lit(constant)))).first())


def slash_risk(opened: DataFrame, processed: DataFrame, l1: DataFrame, since: dt.datetime, model_path: str) -> DataFrame:
    """The risk of every commitment opened from `since` on, learned from those before; the model is stored at `model_path`."""
    found = features(opened, processed, l1)
    recent = F.col("timestamp") >= int(since.timestamp() * 1000)
    learn(found.where(~recent)).write.parquet(model_path)
    model = opened.sparkSession.read.parquet(model_path)
    scores = score(found.where(recent), model)
    n, slashed = model.agg(F.sum("commitments"), F.sum("slashed")).first()
    if n:
        LOG.info("log loss %s; of the constant rate %s", *log_loss(scores, found.where(recent), slashed / n))
    return scores
