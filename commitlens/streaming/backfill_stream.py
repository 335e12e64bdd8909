"""Continuous L1 backfill driven by opened commitments and newly indexed L1 rows.

One query reads the union of both streams, so batches run one at a time.
Each batch records the wanted hashes and the indexed L1 rows it brings, then
recomputes every still-missing hash against all indexed rows. An L1 row that
is indexed after the commitment wanting it is therefore found by the batch
that brings it, and a replayed batch appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitlens import schemas
from commitlens.functions import hexcodec
from commitlens.operators import backfill
from commitlens.sources import tables as store
from commitlens.streaming import landing

OPENED = "openedcommitmentstored"
SOURCE = "l1_chain_txs"
WANTED_TABLE = "l1_wanted_hashes"
INDEXED_TABLE = "l1_indexed"


def backfill_batch(spark: SparkSession, batch: DataFrame, store_dir: str, work_dir: str,
                   table: str = "l1_transactions") -> int:
    """Record the batch's wanted hashes and indexed rows, then append what is found."""
    wanted = batch.where(F.col("_source") == OPENED).select(
        hexcodec.with_prefix("txnHash").alias("hash")
    ).distinct()
    indexed = batch.where(F.col("_source") == SOURCE).select(*schemas.L1_TRANSACTION.fieldNames())
    wanted.write.mode("append").parquet(store.table_path(work_dir, WANTED_TABLE))
    indexed.write.mode("append").parquet(store.table_path(work_dir, INDEXED_TABLE))
    all_wanted = store.read_table(spark, work_dir, WANTED_TABLE, declared=False)
    all_indexed = store.read_table(spark, work_dir, INDEXED_TABLE)
    stored = store.read_if_exists(spark, store_dir, table)
    pending = all_wanted.distinct()
    if stored is not None:
        pending = pending.join(stored.select("hash"), "hash", "left_anti")
    with store.held(backfill.l1_lookup(all_indexed, pending).dropDuplicates(["hash"])) as found:
        n = found.count()
        if n:
            found.write.mode("append").parquet(store.table_path(store_dir, table))
    return n


def start_l1_backfill(spark: SparkSession, landing_dir: str, store_dir: str, work_dir: str,
                      checkpoint_dir: str, trigger: str | None = landing.DEFAULT_TRIGGER,
                      max_files: int | None = landing.MAX_FILES_PER_BATCH) -> StreamingQuery:
    """Start the backfill query over the opened and L1 landing folders."""
    opened = landing.read_landing_stream(spark, landing_dir, OPENED, max_files).select("txnHash")
    indexed = landing.read_landing_stream(spark, landing_dir, SOURCE, max_files)
    both = landing.union_tagged({OPENED: opened, SOURCE: indexed})

    def write_batch(batch, batch_id):
        backfill_batch(spark, batch, store_dir, work_dir)

    return (
        both.writeStream.queryName("l1_backfill")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(**landing.trigger_kwargs(trigger))
        .start()
    )
