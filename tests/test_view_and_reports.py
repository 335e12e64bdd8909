"""The commitments view, the listing and the rollup on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from commitlens.operators import quality
from commitlens.plans import view
from tests import builders as b


def build(spark, u, o, p, l1, **kw):
    return view.view_from_tables(b.tables(spark, u, o, p, l1), **kw)


def test_missing_and_repeated_processed_stage(spark):
    u, o, _, l1 = b.full_commitment(1)
    assert build(spark, u, o, [], l1).count() == 0
    two = [b.processed(1), b.processed(1, log_index=1)]
    assert build(spark, u, o, two, l1).count() == 2


def test_copies_of_a_log_count_once(spark):
    u, o, p, l1 = b.full_commitment(1)
    later = dict(o[0], landed_at=b.T0 + dt.timedelta(hours=3))
    rows = build(spark, u + u, o + [later], p + p, l1 + l1).collect()
    assert len(rows) == 1


def test_committer_comes_from_unopened(spark):
    u, o, p, l1 = b.full_commitment(1, committer="0x" + "22" * 20)
    row = build(spark, u, o, p, l1).first()
    assert row["committer"] == b.ADDR


def test_prefixed_hash_drops_unless_normalized(spark):
    o = b.opened(1, txn_hash="0x" + b.txn(1))
    t = ([b.unopened(1)], [o], [b.processed(1)], [b.l1_row("0x" + b.txn(1))])
    assert build(spark, *t).count() == 0
    rows = build(spark, *t, normalize_hash=True).collect()
    assert len(rows) == 1 and rows[0]["txnHash"] == "0x" + b.txn(1)


def test_zero_window_row_is_kept_and_reported(spark):
    u, o, p, l1 = b.full_commitment(1, start=5, end=5, dispatch=1)
    v = build(spark, u, o, p, l1)
    row = v.first()
    assert row["decay_multiplier"] is None and row["decayed_bid_eth"] is None
    bad = quality.contract_violations(v).first()
    assert bad["violations"] == ["decayed_bid_eth", "decay_multiplier"]


def test_null_to_and_null_reverting_list(spark):
    u, o, p, l1 = b.full_commitment(1)
    l1 = [dict(l1[0], to=None)]
    violations = quality.contract_violations(build(spark, u, o, p, l1)).first()["violations"]
    assert violations == ["to_l1"]


def five_rows_one_block(spark):
    parts = [b.full_commitment(i, block_number_l1=7) for i in range(5)]
    return build(spark, *[sum((p[k] for p in parts), []) for k in range(4)])
