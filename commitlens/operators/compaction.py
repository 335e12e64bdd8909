"""Rewrite tables of a versioned store; readers see the old or the new table, never a mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens import schemas
from commitlens.plans import view
from commitlens.sources.versions import VersionedStore

L1 = "l1_transactions"


def compact_event_files(store: VersionedStore, names=None) -> DataFrame:
    """Rewrite each stored event table into few files, keeping every row.

    Returns `table_name`, `row_count` and the number of files holding rows before and after. Rows are put in block order, so
    that later reads of a block range skip row groups by their statistics.
    """
    out = []
    for name in names or schemas.EVENT_TABLES:
        files = lambda: store.read(name).select(F.input_file_name()).distinct().count()
        if store.read(name) is not None:
            before = files()
            store.compact(name, "block_number")
            out.append((name, store.read(name).count(), before, files()))
    return store.spark.createDataFrame(out, "table_name string, row_count long, files_before long, files_after long")


def compact_l1_transactions(store: VersionedStore) -> DataFrame:
    """Rewrite the stored L1 table with one row per hash; a rerun changes nothing."""
    base = store.latest()
    if base.operation != "compact hashes" and L1 in base.tables:
        rows = view.compact_l1(store.read(L1, base, schemas.L1_TRANSACTION))
        base = store.commit("compact hashes", {L1: [store.put(L1, rows)]}, {L1: base.tables[L1]})
    return store.read(L1, base, schemas.L1_TRANSACTION)
