"""Keep bidding bursts current while opened logs stream in, hours late or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from commitlens.operators import bursts
from commitlens.sources.versions import VersionedStore
from commitlens.streaming import landing


def start_bursts(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str, trigger: str | None = landing.DEFAULT_TRIGGER,
                 max_files: int | None = landing.MAX_FILES_PER_BATCH) -> StreamingQuery:
    """Start the query; each batch is one step of the store, so a replay changes nothing."""

    def write_batch(batch: DataFrame, number: int) -> None:
        bursts.add_logs(VersionedStore(spark, store_dir), batch, (f"bursts from {checkpoint_dir}", number))

    return (
        landing.read_landing_stream(spark, landing_dir, "openedcommitmentstored", max_files)
        .writeStream.queryName("bidding_bursts")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(**landing.trigger_kwargs(trigger))
        .start()
    )
