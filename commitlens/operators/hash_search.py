"""An index of every hash in the stored tables: where does it occur?"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.functions import hexcodec
from commitlens.sources import tables as store_tables
from commitlens.sources.versions import VersionedStore

INDEX = "hash_index"
HASH_COLUMNS = ["commitmentIndex", "commitmentDigest", "bidHash", "txnHash", "transaction_hash", "hash", "block_hash"]
LIST_COLUMN = "revertingTxHashes"

#: Rows per file of the index, about; a lookup reads one file of each addition.
FILE_ROWS = 5_000_000


def occurrences(name: str, rows: DataFrame) -> DataFrame:
    """`hash_value`, `table_name`, `column_name` and `row_count` for the rows of one table.

    Values are trimmed, in lower case and start with 0x. A list that repeats a hash counts once. All columns are read in one
    pass, and equal values of a task are counted before they are sent on.
    """
    form = lambda value: hexcodec.lookup_form(F.regexp_replace(value, r"^\s+|\s+$", ""))
    found = [F.array(F.struct(F.lit(c).alias("column_name"), form(F.col(c)).alias("hash_value"))) for c in HASH_COLUMNS if c in rows.columns]
    if LIST_COLUMN in rows.columns:
        pieces = F.array_distinct(F.transform(F.split(F.coalesce(LIST_COLUMN, F.lit("")), ","), form))
        found.append(F.transform(pieces, lambda value: F.struct(F.lit(LIST_COLUMN).alias("column_name"), value.alias("hash_value"))))
    each = rows.select(F.inline(F.concat(*found))).where("hash_value != '0x'")
    counted = each.groupBy("hash_value", "column_name").agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select("hash_value", F.lit(name).alias("table_name"), "column_name", "row_count")


def add_rows(store: VersionedStore, tables: Mapping[str, DataFrame], once: tuple[str, int] | None = None) -> None:
    """Index new rows of some tables. What was indexed before is not read again; counts of a hash add up.

    Each addition is sorted by hash over its files, so their statistics lead a lookup to the one that can hold it.
    """
    if store.has(once):
        return
    found = store_tables.union_all(occurrences(name, rows) for name, rows in tables.items()).persist()
    try:
        files = max(1, -(-found.count() // FILE_ROWS))
        in_order = found.repartitionByRange(files, "hash_value").sortWithinPartitions("hash_value")
        store.commit("index", {INDEX: [store.put(INDEX, in_order)]}, once=once)
    finally:
        found.unpersist()


def read_index(store: VersionedStore) -> DataFrame:
    """The whole index, one row per hash, table and column."""
    return store.read(INDEX).groupBy("hash_value", "table_name", "column_name").agg(F.sum("row_count").alias("row_count"))


def look_up(store: VersionedStore, value: str) -> DataFrame:
    """Where one hash occurs, whatever its case, prefix or surrounding white space."""
    value = value.strip().lower()
    return read_index(store).where(F.col("hash_value") == F.lit(value if value.startswith("0x") else f"0x{value}"))
