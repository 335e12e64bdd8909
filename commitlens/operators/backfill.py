"""L1 backfill: find committed transactions not yet stored and append them once.

Pending work is found by an anti-join of the wanted hashes against the stored
ones, not by a block cursor, so a transaction included after a later block is
still found, and a rerun appends nothing. The hash list never reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens import schemas
from commitlens.functions import hexcodec
from commitlens.operators import inventory
from commitlens.sources import tables as store


def wanted_hashes(opened: DataFrame) -> DataFrame:
    """Distinct opened txnHash values with ``0x`` added only when missing, case kept."""
    if "txnHash" not in opened.columns:
        raise ValueError("opened commitments carry no txnHash column")
    return opened.select(hexcodec.with_prefix("txnHash").alias("hash")).distinct()


def l1_lookup(l1_source: DataFrame, wanted: DataFrame) -> DataFrame:
    """Source rows whose hash is wanted, all columns; unknown hashes give nothing."""
    return l1_source.join(wanted.select("hash"), "hash", "left_semi")


def pending_hashes(opened: DataFrame, stored: DataFrame | None) -> DataFrame:
    wanted = wanted_hashes(opened)
    if stored is None:
        return wanted
    return wanted.join(stored.select("hash"), "hash", "left_anti")


def backfill_rows(opened: DataFrame, stored: DataFrame | None, l1_source: DataFrame) -> DataFrame:
    """Source rows for the wanted hashes that are not stored yet, one per hash."""
    found = l1_lookup(l1_source, pending_hashes(opened, stored))
    return found.dropDuplicates(["hash"]).select(*schemas.L1_TRANSACTION.fieldNames())


def l1_backfill(spark: SparkSession, opened: DataFrame, store_dir: str, l1_source: DataFrame,
                table: str = "l1_transactions") -> DataFrame:
    """Run one backfill pass into ``store_dir/<table>``; returns the appended rows.

    The rows to append are checkpointed first, so the returned frame is what
    was written and does not change once the table holds those hashes.
    """
    stored = store.read_if_exists(spark, store_dir, table)
    rows = backfill_rows(opened, stored, l1_source).checkpoint()
    if not rows.isEmpty():
        rows.write.mode("append").parquet(store.table_path(store_dir, table))
    return rows


def pending_commitments(opened: DataFrame, l1_stored: DataFrame) -> DataFrame:
    """Opened rows whose target block is strictly above the stored L1 cursor.

    This is the cursor selection of the original backfill, kept for reports:
    the cursor is already max + 1, so a target equal to it is not pending.
    """
    cursor = inventory.next_block(l1_stored)
    return opened.where(F.col("blockNumber") > F.lit(cursor)).select("commitmentIndex", "txnHash", "blockNumber")
