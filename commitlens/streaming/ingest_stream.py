"""Continuous event ingest: one streaming query per event type.

Each query reads its type's landing folder, and every micro-batch appends the
logs the stored table does not hold yet. Progress lives in the checkpoint, so
a restarted query resumes where it stopped, and a replayed batch appends
nothing because of the anti-join on the log key. Late logs are ingested like
any other: selection is by log identity, not by a block cursor.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from commitlens import schemas
from commitlens.operators import ingest
from commitlens.streaming import landing


def start_event_ingest(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                       trigger: str | None = landing.DEFAULT_TRIGGER, names=None,
                       max_files: int | None = landing.MAX_FILES_PER_BATCH, fmt: str = "parquet",
                       declared: dict[str, T.StructType] | None = None) -> list[StreamingQuery]:
    """Start one ingest query per event type; returns the running queries.

    ``fmt`` is the format of the landed files, Parquet or JSON lines. ``declared`` maps further event types to their
    columns. A batch whose files have a column that the type does not declare fails its query and stores nothing.
    """
    queries = []
    known = {**schemas.EVENT_SCHEMAS, **(declared or {})}
    for name in names or known:

        def write_batch(batch, batch_id, name=name):
            files = landing.batch_files(batch)
            if files:
                landing.append_new_logs(spark, ingest.conform_files(spark, files, known[name], fmt), name, store_dir, known[name])

        query = (
            landing.read_file_stream(spark, landing_dir, name, max_files, fmt)
            .writeStream.queryName(f"ingest_{name}")
            .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
            .foreachBatch(write_batch)
            .trigger(**landing.trigger_kwargs(trigger))
            .start()
        )
        queries.append(query)
    return queries
