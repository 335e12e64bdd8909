"""Hourly commitment counts by event time, kept current from the opened stream.

A stateful streaming aggregation: copies of a log are dropped by key, then
logs are counted per UTC hour of their block time. No watermark is set,
because logs may land any time after their block and none may be dropped;
the state therefore keeps one key per log, which the RocksDB state store
holds on local disk and checkpoints incrementally. Each trigger appends the
hours it changed, tagged with the batch id, to a changelog table; the current
hourly table is the newest row of each hour (:func:`read_hourly`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitlens.functions import decay
from commitlens.sources import logs
from commitlens.sources import tables as store
from commitlens.streaming import landing

OPENED = "openedcommitmentstored"
HOURLY_TABLE = "hourly_commitments"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def hourly_commitments(opened: DataFrame) -> DataFrame:
    """Per UTC hour of block time: distinct logs and their bid value in ETH."""
    unique = opened.dropDuplicates(logs.LOG_KEY)
    hour = F.window(F.timestamp_millis("timestamp"), "1 hour")
    return unique.groupBy(hour.alias("w")).agg(
        F.count(F.lit(1)).alias("commitments"),
        F.coalesce(F.sum(decay.wei_to_eth("bid")), F.lit(0.0)).alias("total_bid_eth"),
    ).select(F.col("w.start").alias("window_start"), "commitments", "total_bid_eth")


def start_hourly_commitments(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                             trigger: str | None = landing.DEFAULT_TRIGGER,
                             max_files: int | None = landing.MAX_FILES_PER_BATCH) -> StreamingQuery:
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    stream = landing.read_landing_stream(spark, landing_dir, OPENED, max_files)
    path = store.table_path(store_dir, HOURLY_TABLE)

    def write_batch(batch, batch_id):
        store.append_version(batch, path, batch_id)

    return (
        hourly_commitments(stream)
        .writeStream.queryName("hourly_commitments")
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(**landing.trigger_kwargs(trigger))
        .start()
    )


def read_hourly(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current hourly table: the newest row of each hour."""
    changelog = store.read_table(spark, store_dir, HOURLY_TABLE, declared=False)
    return store.latest_rows(changelog, "window_start").orderBy("window_start")
