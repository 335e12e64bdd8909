"""Shared pieces of the streaming jobs: landing-folder sources and idempotent appends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitlens import schemas
from commitlens.operators import ingest
from commitlens.sources import logs
from commitlens.sources import tables as store

DEFAULT_TRIGGER = "30 seconds"
# Landed files taken per micro-batch, so that a backlog after a stop is worked
# off in bounded batches instead of one batch holding all of it.
MAX_FILES_PER_BATCH = 1000


def landing_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}"


LANDING_FORMATS = ("parquet", "json")


def read_landing_stream(spark: SparkSession, landing_dir: str, name: str, max_files: int | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Stream of one table's landed files (Parquet, or JSON lines).

    Parquet is read with the declared schema. JSON landings carry wei amounts and
    times as text or numbers; all are read as text, and :func:`append_new_logs`
    conforms every batch, refusing values that do not convert.
    """
    if fmt not in LANDING_FORMATS:
        raise ValueError(f"landing format must be one of {LANDING_FORMATS}")
    reader = spark.readStream.schema(store.landed_schema(name, fmt)).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing_path(landing_dir, name))


def read_file_stream(spark: SparkSession, landing_dir: str, name: str, max_files: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream of the paths (`file`) of landed files, for batches that read their files whole."""
    if fmt not in LANDING_FORMATS:
        raise ValueError(f"landing format must be one of {LANDING_FORMATS}")
    reader = spark.readStream.schema("block_number long").format("parquet") if fmt == "parquet" else spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing_path(landing_dir, name)).select("_metadata.file_path").toDF("file")


def batch_files(batch: DataFrame) -> list[str]:
    """The files of one batch of :func:`read_file_stream`."""
    return sorted(r[0] for r in batch.select("file").distinct().collect())


def trigger_kwargs(trigger: str | None) -> dict:
    """``None`` drains what has landed and stops; otherwise a processing-time trigger."""
    if trigger is None:
        return {"availableNow": True}
    return {"processingTime": trigger}


def append_new_logs(spark: SparkSession, batch: DataFrame, name: str, store_dir: str, schema: T.StructType | None = None) -> int:
    """Append the batch's logs that the stored table lacks, each once.

    The batch is conformed to the declared schema, copies within it collapse to
    the earliest landing, and logs already stored are removed by an anti-join
    on the log key, so replaying a micro-batch after a failure appends nothing.
    Copies of a log share its block number, so only stored rows inside the
    batch's block range can match; that range filter reaches the Parquet scan
    and skips row groups of older history by their statistics.
    """
    schema = schema or schemas.TABLE_SCHEMAS[name]
    rows = logs.first_landings(ingest.conform(batch, schema))
    with store.held(rows) as rows:
        lo, hi = rows.agg(F.min("block_number"), F.max("block_number")).first()
        if lo is None:
            return 0
        stored = store.read_if_exists(spark, store_dir, name)  # an unknown type is read as stored
        new = rows
        if stored is not None:
            candidates = stored.where(F.col("block_number").between(lo, hi)).select(*logs.LOG_KEY, "block_number")
            new = rows.join(candidates, [*logs.LOG_KEY, "block_number"], "left_anti")
        with store.held(new) as kept:
            return ingest.append_if_any(kept, store.table_path(store_dir, name))


def union_tagged(streams: dict[str, DataFrame], tag: str = "_source") -> DataFrame:
    """One stream over several sources with a column naming each row's source."""
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in streams.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
