"""Slash risk on commitments whose outcome was not learned from."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from commitlens import jobs, session
from commitlens.operators import risk
from commitlens.sources import tables


def test_risk_beats_the_constant_rate_on_later_commitments(spark, data_root):
    since = dt.datetime(2026, 2, 22, tzinfo=dt.timezone.utc)
    stored = tables.read_tables(spark, os.path.join(data_root, "sf0.1"), ["openedcommitmentstored", "commitmentprocessed", "l1_chain_txs"])
    scores = risk.slash_risk(*stored.values(), since, f"{session.new_run_dir(spark, 'risk')}/model").persist()
    found = risk.features(*stored.values())
    later = found.where(F.col("timestamp") >= since.timestamp() * 1000)
    assert scores.count() == later.count() == scores.select("commitmentIndex").distinct().count()
    known = found.where((F.col("timestamp") < since.timestamp() * 1000) & F.col("slashed").isNotNull())
    constant = known.agg(F.avg(F.col("slashed").cast("int"))).first()[0]
    reached, plain = risk.log_loss(scores, later, constant)
    assert reached < 0.8 * plain


def test_without_known_outcomes_all_risks_are_equal(spark, sf0001):
    rows = jobs.slash_risk(spark, sf0001, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).select("slash_probability").distinct().collect()
    assert [r[0] for r in rows] == [0.5]
