"""Continuous ingest of an event type that the library knows only from its declaration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from commitlens.operators import declarations
from commitlens.sources.versions import VersionedStore
from commitlens.streaming import landing


def start_declared_ingest(spark: SparkSession, landing_dir: str, name: str, store_dir: str, checkpoint_dir: str,
                          trigger: str | None = landing.DEFAULT_TRIGGER, max_files: int = landing.MAX_FILES_PER_BATCH) -> StreamingQuery:
    """Start storing what lands of the declared type `name`.

    The stream tells which files are new. Each batch then reads its files whole, so that a column which the declaration in
    force lacks is noticed instead of being left out.
    """

    def write_batch(batch: DataFrame, number: int) -> None:
        declarations.store_files(VersionedStore(spark, store_dir), name, landing.batch_files(batch), (f"{name} from {checkpoint_dir}", number))

    return (
        landing.read_file_stream(spark, landing_dir, name, max_files)
        .writeStream.queryName(f"ingest_{name}")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(**landing.trigger_kwargs(trigger))
        .start()
    )
