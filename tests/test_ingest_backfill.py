"""Ingest, conform, cursors, backfill and landing reports on small tables."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from commitlens import schemas
from commitlens.operators import backfill, bids, ingest, inventory, quality
from commitlens.sources import tables as store
from tests import builders as b


def test_cursor_missing_empty_and_max(spark, tmp_path):
    base = str(tmp_path)
    empty = b.frame(spark, "commitmentprocessed", [])
    empty.write.parquet(store.table_path(base, "commitmentprocessed"))
    b.frame(spark, "newl1block", []).limit(0)
    rows = [b.opened(1, block=41), b.opened(2, block=7)]
    b.frame(spark, "openedcommitmentstored", rows).write.parquet(store.table_path(base, "openedcommitmentstored"))
    got = {
        r["table_name"]: r["cursor"]
        for r in inventory.resume_cursors(
            spark, base, ["unopenedcommitmentstored", "commitmentprocessed", "openedcommitmentstored"]
        ).collect()
    }
    assert got == {"unopenedcommitmentstored": 0, "commitmentprocessed": 0, "openedcommitmentstored": 42}


def test_column_inventory_unknown_table(spark, tmp_path):
    with pytest.raises(store.TableNotFound):
        inventory.column_inventory(spark, str(tmp_path), ["no_such_table"])


def test_conform_text_batch_exact_and_strict(spark):
    rows = [b.opened(1, bid_wei=60 * 10**18 + 1)]
    typed = b.frame(spark, "openedcommitmentstored", rows)
    text = typed.select(*[F.col(c).cast("string").alias(c) for c in typed.columns]).withColumn(
        "landed_at", F.lit("2026-02-01T00:00:00.000001Z")
    )
    out = ingest.conform(text, schemas.OPENED).first()
    assert int(out["bid"]) == 60 * 10**18 + 1
    assert out["landed_at"] == dt.datetime(2026, 2, 1, 0, 0, 0, 1)
    with pytest.raises(Exception):
        ingest.conform(text.withColumn("bid", F.lit("12.5")), schemas.OPENED).collect()
    with pytest.raises(Exception):
        ingest.conform(text.withColumn("blockNumber", F.lit("x")), schemas.OPENED).collect()
    with pytest.raises(ingest.UnknownColumns):
        ingest.conform(text.withColumn("surprise", F.lit(1)), schemas.OPENED)
    missing = ingest.conform(text.drop("revertingTxHashes"), schemas.OPENED).first()
    assert missing["revertingTxHashes"] is None


def test_event_ingest_pass(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    first = [b.opened(1, block=10), b.opened(2, block=11)]
    b.frame(spark, "openedcommitmentstored", first).write.parquet(store.table_path(store_dir, "openedcommitmentstored"))
    late = b.opened(3, block=9)
    new = [b.opened(4, block=12), dict(b.opened(4, block=12), landed_at=b.T0 + dt.timedelta(hours=2)), b.opened(5, block=11)]
    landing = {
        "openedcommitmentstored": b.frame(spark, "openedcommitmentstored", first + [late] + new),
        "commitmentprocessed": b.frame(spark, "commitmentprocessed", []),
        "newl1block": b.frame(spark, "newl1block", []).withColumn("surprise", F.lit(1)),
    }
    statuses = {s.event_type: s for s in ingest.event_ingest(spark, landing, store_dir)}
    opened_status = statuses["openedcommitmentstored"]
    assert (opened_status.cursor, opened_status.rows_appended, opened_status.stored_rows) == (12, 1, 3)
    assert statuses["commitmentprocessed"].rows_appended == 0
    assert store.read_if_exists(spark, store_dir, "commitmentprocessed") is None
    assert statuses["newl1block"].error is not None
    assert store.read_if_exists(spark, store_dir, "newl1block") is None
    again = {s.event_type: s for s in ingest.event_ingest(spark, landing, store_dir)}
    assert again["openedcommitmentstored"].rows_appended == 0


def test_backfill_appends_each_hash_once(spark, tmp_path):
    store_dir = str(tmp_path)
    opened = b.frame(spark, "openedcommitmentstored", [
        b.opened(1, txn_hash=b.txn(7)), b.opened(2, txn_hash=b.txn(7)), b.opened(3, txn_hash="0x" + b.txn(8)),
        b.opened(4, txn_hash=b.txn(9)),
    ])
    source = b.frame(spark, "l1_chain_txs", [b.l1_row("0x" + b.txn(7)), b.l1_row("0x" + b.txn(8)), b.l1_row("0x" + b.txn(10))])
    first = backfill.l1_backfill(spark, opened, store_dir, source)
    assert sorted(r["hash"] for r in first.collect()) == ["0x" + b.txn(7), "0x" + b.txn(8)]
    assert backfill.l1_backfill(spark, opened, store_dir, source).count() == 0
    assert store.read_table(spark, store_dir, "l1_transactions").count() == 2
    with pytest.raises(ValueError):
        backfill.l1_backfill(spark, opened.drop("txnHash"), store_dir, source)


def test_pending_commitments_cursor_gap(spark):
    stored = b.frame(spark, "l1_transactions", [b.l1_row("0x" + b.txn(1), block=100)])
    opened = b.frame(spark, "openedcommitmentstored", [b.opened(i, block_number_l1=n) for i, n in [(1, 100), (2, 101), (3, 102)]])
    got = [r["blockNumber"] for r in backfill.pending_commitments(opened, stored).collect()]
    assert got == [102]


def test_reverting_hashes_split(spark):
    opened = b.frame(spark, "openedcommitmentstored", [
        b.opened(1, reverting=" AA, ,bb,AA ,"), b.opened(2, reverting=None), b.opened(3, reverting=""),
    ])
    rows = bids.reverting_hashes(opened).orderBy("position").collect()
    assert [(r["position"], r["reverting_hash"]) for r in rows] == [(1, "aa"), (2, "bb"), (3, "aa")]


def brute_late(rows):
    """Late logs by direct comparison of every pair of rows."""
    firsts = {}
    for r in rows:
        k = (r["transaction_hash"], r["log_index"])
        firsts[k] = min(firsts.get(k, r["landed_at"]), r["landed_at"])
    out = {}
    for r in rows:
        k = (r["transaction_hash"], r["log_index"])
        f = firsts[k]
        before = [x["block_number"] for x in rows if x["landed_at"] < f]
        if before and max(before) > r["block_number"]:
            out[k] = (r["block_number"], f, max(before))
    return out


def test_late_landings_against_brute_force(spark):
    base = b.T0
    spans = [0, 30, 59, 60, 61, 125, 3600, 3601, 7200]
    rows = []
    for i, (sec, block) in enumerate(itertools.product(spans, [5, 9, 3])):
        rows.append(b.opened(i, block=block + i % 4, landed=base + dt.timedelta(seconds=sec, microseconds=i % 3)))
    rows.append(dict(rows[0], landed_at=base + dt.timedelta(hours=5)))
    df = b.frame(spark, "openedcommitmentstored", rows)
    got = {
        (r["transaction_hash"], r["log_index"]): (r["block_number"], r["first_landed_at"].replace(tzinfo=dt.timezone.utc), r["max_block_before"])
        for r in quality.late_landings({"openedcommitmentstored": df}).collect()
    }
    assert got == brute_late(rows)


def test_hex_check_counts_match_single_pass_counts(spark, sf001, tmp_path):
    tables = store.read_tables(spark, sf001, schemas.STORED_TABLES)
    quarantined = quality.hex_check(tables, str(tmp_path / "q.parquet"))
    direct = quality.hex_format_counts(tables)
    assert sorted(tuple(r) for r in quarantined.collect()) == sorted(tuple(r) for r in direct.collect())
    offenders = spark.read.parquet(str(tmp_path / "q.parquet"))
    assert offenders.count() > 0 and set(offenders.columns) == {"table_name", "failing_columns", "row_json"}
