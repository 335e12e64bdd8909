"""The commitments view.

One row per combination of an unopened, an opened and a processed log that
share a ``commitmentIndex``, joined to the stored L1 transaction of the opened
log's ``txnHash``. All joins are inner, as the reporting layer defines them, so
a commitment missing a stage or an L1 row is left out, and distinct logs
sharing a key multiply rows.

Plan shape: each stage table is projected and de-duplicated per log with a
map-side combine, so copies of a log collapse before any shuffle. The three
de-duplicated stages are then shuffled once on ``commitmentIndex`` and joined
by sort-merge (or broadcast when Spark's size check allows), which leaves the
joins directly on shuffle stages where adaptive execution can split a skewed
key. The L1 table is compacted per hash, which partitions it on the L1 join
key; only the joined stages are shuffled again, on the transaction hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens import schemas
from commitlens.functions import decay, hexcodec, timecols
from commitlens.sources import logs

UNOPENED_COLUMNS = ["commitmentIndex", "committer", "commitmentDigest"]
OPENED_COLUMNS = [
    "commitmentIndex",
    "bidder",
    "commitmentSignature",
    "bid",
    "blockNumber",
    "bidHash",
    "decayStartTimeStamp",
    "decayEndTimeStamp",
    "dispatchTimestamp",
    "txnHash",
    "revertingTxHashes",
    "bidSignature",
    "sharedSecretKey",
    "block_number",
    "timestamp",
]
PROCESSED_COLUMNS = ["commitmentIndex", "isSlash"]

# L1 columns as named in the view.
L1_RENAMES = {
    "block_number": "block_number_l1",
    "extra_data": "extra_data_l1",
    "to": "to_l1",
    "from": "from_l1",
    "nonce": "nonce_l1",
    "type": "type_l1",
    "block_hash": "block_hash_l1",
    "timestamp": "timestamp_l1",
    "base_fee_per_gas": "base_fee_per_gas_l1",
    "gas_used_block": "gas_used_block_l1",
    "parent_beacon_block_root": "parent_beacon_block_root",
    "max_priority_fee_per_gas": "max_priority_fee_per_gas_l1",
    "max_fee_per_gas": "max_fee_per_gas_l1",
    "effective_gas_price": "effective_gas_price_l1",
    "gas_used": "gas_used_l1",
}

_L1_KEY = "_l1_hash"


def compact_l1(l1: DataFrame) -> DataFrame:
    """One row per L1 hash.

    Exact copies collapse; when stored copies of a hash differ, the one with
    the highest block_number wins, then the largest block_hash, then the
    largest remaining values in column order.
    """
    order = ["block_number", "block_hash"] + [
        c for c in schemas.L1_TRANSACTION.fieldNames() if c not in ("hash", "block_number", "block_hash")
    ]
    best = l1.groupBy("hash").agg(F.max(F.struct(*order)).alias("_best"))
    return best.select("hash", *[F.col(f"_best.{c}").alias(c) for c in order]).select(
        *schemas.L1_TRANSACTION.fieldNames()
    )


def stage_join(unopened: DataFrame, opened: DataFrame, processed: DataFrame, one_row_per_log: bool = False) -> DataFrame:
    """Unopened, opened and processed logs joined on commitmentIndex, each log once.

    With ``one_row_per_log`` the tables hold no copies, and their rows need not be brought together by log first.
    The logs' first landings are kept as ``_landed_u``, ``_landed_o`` and ``_landed_p``.
    """
    key = "commitmentIndex"

    def stage(events: DataFrame, columns: list[str], landed: str) -> DataFrame:
        if one_row_per_log:
            return events.select(*columns, F.col("landed_at").alias(landed))
        return logs.earliest_copies(events, columns).drop(*logs.LOG_KEY).withColumnRenamed("landed_at", landed)

    u = stage(unopened, UNOPENED_COLUMNS, "_landed_u")
    o = stage(opened, OPENED_COLUMNS, "_landed_o")
    p = stage(processed, PROCESSED_COLUMNS, "_landed_p")
    return u.join(o, key).join(p, key)


def commitments_view(
    unopened: DataFrame,
    opened: DataFrame,
    processed: DataFrame,
    l1_transactions: DataFrame,
    normalize_hash: bool = False,
    with_known_at: bool = False,
    one_row_per_log: bool = False,
) -> DataFrame:
    """The 37-column commitments view.

    ``txnHash`` is ``0x`` plus the stored value, so an already-prefixed hash
    becomes ``0x0x...`` and finds no L1 row. With ``normalize_hash`` the prefix
    is added only when missing, so such rows join too. Case is kept either way.
    ``one_row_per_log`` says that the stage tables hold no copies of a log.
    ``with_known_at`` adds the instant at which the last of a row's three logs first landed.
    """
    stages = stage_join(unopened, opened, processed, one_row_per_log)
    form = hexcodec.with_prefix if normalize_hash else hexcodec.always_prefixed
    stages = stages.withColumn("txnHash", form("txnHash"))
    l1 = compact_l1(l1_transactions).select(
        F.col("hash").alias(_L1_KEY), *[F.col(src).alias(dst) for src, dst in L1_RENAMES.items()]
    )
    joined = stages.join(l1, stages["txnHash"] == l1[_L1_KEY]).drop(_L1_KEY)
    derived = decay.with_decay(joined).withColumns(
        {
            "inc_block_number": F.col("blockNumber"),
            "date": timecols.millis_to_timestamp("timestamp"),
            "builder_graffiti": hexcodec.graffiti("extra_data_l1"),
        }
    )
    known_at = [F.greatest("_landed_u", "_landed_o", "_landed_p").alias("known_at")] if with_known_at else []
    return derived.select(*schemas.VIEW_COLUMNS, *known_at)


def narrow_to_opened(tables: dict[str, DataFrame], opened: DataFrame, normalize_hash: bool = False) -> dict[str, DataFrame]:
    """The tables cut down to rows that can meet the given opened logs.

    Semi-joins run before any de-duplication, so a lookup moves only its own
    commitments' rows through the view.
    """
    form = hexcodec.with_prefix if normalize_hash else hexcodec.always_prefixed
    keys, hashes = opened.select("commitmentIndex"), opened.select(form("txnHash").alias("hash"))
    return {
        "unopenedcommitmentstored": tables["unopenedcommitmentstored"].join(keys, "commitmentIndex", "left_semi"),
        "openedcommitmentstored": opened,
        "commitmentprocessed": tables["commitmentprocessed"].join(keys, "commitmentIndex", "left_semi"),
        "l1_transactions": tables["l1_transactions"].join(hashes, "hash", "left_semi"),
    }


def view_from_tables(tables: dict[str, DataFrame], normalize_hash: bool = False, with_known_at: bool = False) -> DataFrame:
    return commitments_view(
        tables["unopenedcommitmentstored"],
        tables["openedcommitmentstored"],
        tables["commitmentprocessed"],
        tables["l1_transactions"],
        normalize_hash=normalize_hash,
        with_known_at=with_known_at,
    )
