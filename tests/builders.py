"""Small hand-built stage and L1 tables for unit tests.

All hashes, addresses and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from commitlens import schemas

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
H = "0x" + "ab" * 32
ADDR = "0x" + "11" * 20
SIG = "0x" + "cd" * 65


def ci(i: int) -> str:
    return "0x" + f"{i:064x}"


def txn(i: int) -> str:
    return f"{i + 1000:064x}"


def log_tail(i: int, block: int = 100, ts: int = 1_771_000_000_000, landed: dt.datetime | None = None, log_index=0):
    return {
        "block_number": block,
        "log_index": log_index,
        "transaction_hash": "0x" + f"{i + 5000:064x}",
        "timestamp": ts,
        "landed_at": landed or T0,
    }


def unopened(i: int, committer: str = ADDR, **tail):
    return {
        "commitmentIndex": ci(i),
        "committer": committer,
        "commitmentDigest": H,
        "commitmentSignature": SIG,
        "dispatchTimestamp": 0,
        **log_tail(i, **tail),
    }


def opened(i: int, bid_wei: int | None = 10**18, start=0, end=1000, dispatch=0, txn_hash=None,
           bidder=ADDR, committer=ADDR, block_number_l1=10, reverting=None, bid_hash=None, **tail):
    return {
        "commitmentIndex": ci(i),
        "bidder": bidder,
        "committer": committer,
        "bid": None if bid_wei is None else Decimal(bid_wei),
        "blockNumber": block_number_l1,
        "bidHash": bid_hash or ci(i + 900),
        "decayStartTimeStamp": start,
        "decayEndTimeStamp": end,
        "dispatchTimestamp": dispatch,
        "txnHash": txn_hash or txn(i),
        "revertingTxHashes": reverting,
        "commitmentSignature": SIG,
        "bidSignature": SIG,
        "sharedSecretKey": H,
        **log_tail(i + 100, **tail),
    }


def processed(i: int, slash: bool = False, **tail):
    return {"commitmentIndex": ci(i), "isSlash": slash, **log_tail(i + 200, **tail)}


def l1_row(hash_: str, block: int = 10, extra="0x707265636f6e662e6275696c646572"):
    return {
        "hash": hash_,
        "block_number": block,
        "extra_data": extra,
        "to": ADDR,
        "from": ADDR,
        "nonce": 1,
        "type": 2,
        "block_hash": H,
        "timestamp": 1_771_000_000,
        "base_fee_per_gas": 10,
        "gas_used_block": 1000,
        "parent_beacon_block_root": H,
        "max_priority_fee_per_gas": 2,
        "max_fee_per_gas": 20,
        "effective_gas_price": 12,
        "gas_used": 21000,
    }


def frame(spark, name: str, rows: list[dict]):
    schema = schemas.TABLE_SCHEMAS[name]
    nullable = schema.__class__([f.__class__(f.name, f.dataType, True) for f in schema.fields])
    return spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], nullable)


def tables(spark, unopened_rows, opened_rows, processed_rows, l1_rows):
    return {
        "unopenedcommitmentstored": frame(spark, "unopenedcommitmentstored", unopened_rows),
        "openedcommitmentstored": frame(spark, "openedcommitmentstored", opened_rows),
        "commitmentprocessed": frame(spark, "commitmentprocessed", processed_rows),
        "l1_transactions": frame(spark, "l1_transactions", l1_rows),
    }


def full_commitment(i: int, **opened_kwargs):
    """One commitment with all three stages and its L1 row."""
    o = opened(i, **opened_kwargs)
    return [unopened(i)], [o], [processed(i)], [l1_row("0x" + o["txnHash"])]
