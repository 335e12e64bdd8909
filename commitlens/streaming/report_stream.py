"""Keep the stored reports current while stage logs and L1 transactions stream in.

One query reads all landing folders together, so its batches run one at a time. Each batch is one step of the versioned
store (:mod:`commitlens.operators.upkeep`): its new logs, the L1 rows they want, and every change to the view, the
rollup and the page index become visible together, under the batch's number. A batch that is replayed after a stop is
recognised by that number, or starts again from nothing if it was not published. Logs may arrive hours late and in any
order; the stored tables are the only state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitlens import schemas
from commitlens.operators import upkeep
from commitlens.sources.versions import VersionedStore
from commitlens.streaming import landing

L1_LANDINGS = "l1_landings"


def store_batch(store: VersionedStore, batch: dict[str, DataFrame], once: tuple[str, int], l1_table: str | None = None) -> upkeep.Step | None:
    """Store one batch of landed rows by table and update the reports; None if the store has this step already.

    `l1_table` names a Parquet table to look up wanted L1 transactions in. It is read anew for every batch, so rows that
    were added to it in the meantime are found, also those that earlier logs wanted.
    """
    base = store.latest()
    if store.has(once, base):
        return None
    fresh = {name: store.put(name, upkeep.new_logs(store, base, name, batch[name])) for name in schemas.STAGE_TABLES if name in batch}
    if l1_table:
        opened = store.read_folders([fresh[upkeep.OPENED]], schemas.OPENED) if upkeep.OPENED in fresh else None
        source = store.spark.read.schema(schemas.L1_TRANSACTION).parquet(l1_table)
        fresh[upkeep.L1] = store.put(upkeep.L1, upkeep.wanted_l1(store, base, source, opened, None))
    if L1_LANDINGS in batch:
        landed, columns = batch[L1_LANDINGS], schemas.L1_TRANSACTION.fieldNames()
        fresh[upkeep.L1] = store.put(upkeep.L1, landed.where("removed is not true").select(*columns).distinct())
        fresh[upkeep.WITHDRAWN] = store.put(upkeep.WITHDRAWN, landed.where("removed").select("hash", "block_hash").distinct())
    return upkeep.publish(store, base, fresh, "batch", once=once)


def start_report_upkeep(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str, l1_table: str | None = None,
                        trigger: str | None = landing.DEFAULT_TRIGGER, max_files: int | None = landing.MAX_FILES_PER_BATCH) -> StreamingQuery:
    """Start the query that maintains the reports in the versioned store `store_dir`.

    L1 transactions come from `l1_table`, or else from the landing folder `l1_landings`, where they may be withdrawn.
    """
    names = [*schemas.STAGE_TABLES, *([] if l1_table else [L1_LANDINGS])]
    streams = {name: landing.read_landing_stream(spark, landing_dir, name, max_files) for name in names}
    # Tables share column names but not always types, so each row travels as a struct of its own table.
    packed = {name: rows.select(F.struct(*schemas.TABLE_SCHEMAS[name].fieldNames()).alias(name)) for name, rows in streams.items()}
    writer = f"reports from {checkpoint_dir}"

    def write_batch(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            parts = {name: batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in streams}
            store_batch(VersionedStore(spark, store_dir), parts, (writer, number), l1_table)
        finally:
            batch.unpersist()

    return (
        landing.union_tagged(packed)
        .writeStream.queryName("report_upkeep")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(**landing.trigger_kwargs(trigger))
        .start()
    )
