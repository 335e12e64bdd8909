"""Streaming jobs over small landings: restarts, late and out-of-order logs, replays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from commitlens.plans import view
from commitlens.sources import logs
from commitlens.sources import tables as store
from commitlens.streaming import backfill_stream, hourly, ingest_stream, landing
from tests import builders as b


def drain(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def land(spark, landing_dir, name, rows):
    b.frame(spark, name, rows).write.mode("append").parquet(f"{landing_dir}/{name}")


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_ingest_stream_restarts_and_late_logs(spark, tmp_path):
    landing_dir, store_dir, ckpt = str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    early = [b.opened(1, block=10), b.opened(2, block=12)]
    late = [b.opened(3, block=9, landed=b.T0 + dt.timedelta(hours=30)), dict(early[0], landed_at=b.T0 + dt.timedelta(hours=2))]
    land(spark, landing_dir, "openedcommitmentstored", early)
    drain(ingest_stream.start_event_ingest(spark, landing_dir, store_dir, ckpt, trigger=None, names=["openedcommitmentstored"]))
    land(spark, landing_dir, "openedcommitmentstored", late + early[1:])
    drain(ingest_stream.start_event_ingest(spark, landing_dir, store_dir, ckpt, trigger=None, names=["openedcommitmentstored"]))
    drain(ingest_stream.start_event_ingest(spark, landing_dir, store_dir, ckpt, trigger=None, names=["openedcommitmentstored"]))
    stored = store.read_table(spark, store_dir, "openedcommitmentstored")
    expected = logs.first_landings(b.frame(spark, "openedcommitmentstored", early + late + early[1:]))
    cols = ["transaction_hash", "log_index", "block_number", "landed_at"]
    assert rows_of(stored, cols) == rows_of(expected, cols)


def test_ingest_stream_refuses_undeclared_columns_and_takes_declared_types(spark, tmp_path):
    """`note` and `bids` are made up for the test."""
    rows = b.frame(spark, "commitmentprocessed", [b.processed(1), b.processed(1)]).withColumn("note", F.lit("n"))
    store_dir = str(tmp_path / "store")
    for fmt in ("parquet", "json"):
        rows.write.format(fmt).save(f"{tmp_path}/{fmt}/commitmentprocessed")
        rows.write.format(fmt).save(f"{tmp_path}/{fmt}/bids")
        start = lambda name, **kwargs: ingest_stream.start_event_ingest(
            spark, f"{tmp_path}/{fmt}", store_dir, f"{tmp_path}/ckpt-{fmt}", trigger=None, names=[name], fmt=fmt, **kwargs)[0]
        with pytest.raises(Exception, match="note"):
            start("commitmentprocessed").awaitTermination()
        drain(start("bids", declared={"bids": rows.schema}))
    assert store.read_if_exists(spark, store_dir, "commitmentprocessed") is None
    assert [r.note for r in store.read_table(spark, store_dir, "bids").collect()] == ["n"]


def test_replayed_batch_appends_nothing(spark, tmp_path):
    batch = b.frame(spark, "commitmentprocessed", [b.processed(1), b.processed(1), b.processed(2, block=11)])
    assert landing.append_new_logs(spark, batch, "commitmentprocessed", str(tmp_path)) == 2
    assert landing.append_new_logs(spark, batch, "commitmentprocessed", str(tmp_path)) == 0


def test_backfill_stream_finds_late_indexed_rows(spark, tmp_path):
    landing_dir, store_dir, work, ckpt = (str(tmp_path / n) for n in ["landing", "store", "work", "ckpt"])
    land(spark, landing_dir, "openedcommitmentstored", [b.opened(1), b.opened(2)])
    land(spark, landing_dir, "l1_chain_txs", [b.l1_row("0x" + b.txn(1))])
    drain(backfill_stream.start_l1_backfill(spark, landing_dir, store_dir, work, ckpt, trigger=None))
    assert store.read_table(spark, store_dir, "l1_transactions").count() == 1
    land(spark, landing_dir, "l1_chain_txs", [b.l1_row("0x" + b.txn(2)), b.l1_row("0x" + b.txn(99))])
    drain(backfill_stream.start_l1_backfill(spark, landing_dir, store_dir, work, ckpt, trigger=None))
    stored = store.read_table(spark, store_dir, "l1_transactions")
    assert sorted(r["hash"] for r in stored.collect()) == ["0x" + b.txn(1), "0x" + b.txn(2)]


def test_hourly_counts_with_copies_and_late_logs(spark, tmp_path):
    landing_dir, store_dir, ckpt = str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    hour = 3_600_000
    first = [b.opened(1, ts=0), b.opened(2, ts=hour + 5)]
    second = [dict(first[0], landed_at=b.T0 + dt.timedelta(hours=9)), b.opened(3, ts=10)]
    land(spark, landing_dir, "openedcommitmentstored", first)
    drain(hourly.start_hourly_commitments(spark, landing_dir, store_dir, ckpt, trigger=None))
    land(spark, landing_dir, "openedcommitmentstored", second)
    drain(hourly.start_hourly_commitments(spark, landing_dir, store_dir, ckpt, trigger=None))
    got = {r["window_start"]: (r["commitments"], r["total_bid_eth"]) for r in hourly.read_hourly(spark, store_dir).collect()}
    assert sorted(got.values()) == [(1, 1.0), (2, 2.0)]


def test_ingest_stream_reads_json_landings(spark, tmp_path):
    landing_dir, store_dir, ckpt = str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    rows = [b.processed(1, block=5), b.processed(2, block=6), b.processed(2, block=6)]
    df = b.frame(spark, "commitmentprocessed", rows)
    df.withColumn("landed_at", F.date_format("landed_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")).write.json(
        f"{landing_dir}/commitmentprocessed"
    )
    drain(ingest_stream.start_event_ingest(spark, landing_dir, store_dir, ckpt, trigger=None,
                                           names=["commitmentprocessed"], fmt="json"))
    stored = store.read_table(spark, store_dir, "commitmentprocessed")
    assert stored.count() == 2
    assert rows_of(stored, ["landed_at"])[0][0] == b.T0.replace(tzinfo=None)
    batch = store.read_landed(spark, landing_dir, "commitmentprocessed", fmt="json")
    assert batch.count() == 3 and batch.schema["landed_at"].dataType.simpleString() == "timestamp"


def test_json_text_numbers_are_stored_exactly_and_bad_ones_refused(spark, tmp_path):
    landing_dir, store_dir = str(tmp_path / "landing"), str(tmp_path / "store")
    df = b.frame(spark, "commitmentprocessed", [b.processed(1, block=5), b.processed(2, block=6)])
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    text.write.json(f"{landing_dir}/commitmentprocessed")
    for i in range(2):  # the second start replays the same files
        drain(ingest_stream.start_event_ingest(spark, landing_dir, store_dir, str(tmp_path / f"ckpt{i}"), trigger=None,
                                               names=["commitmentprocessed"], fmt="json"))
        stored = store.read_table(spark, store_dir, "commitmentprocessed")
        assert sorted(r.block_number for r in stored.collect()) == [5, 6]
    # a value corrupted on purpose must not become null
    text.limit(1).withColumn("block_number", F.lit("six")).write.json(f"{tmp_path}/bad/commitmentprocessed")
    bad = store.read_landed(spark, f"{tmp_path}/bad", "commitmentprocessed", fmt="json")
    with pytest.raises(Exception, match="block_number"):
        bad.collect()
