"""Event ingest: conform landed batches and append them to stored tables."""

from __future__ import annotations

import dataclasses
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitlens import schemas
from commitlens.functions.convert import convert
from commitlens.operators import inventory
from commitlens.sources import logs
from commitlens.sources import tables as store

LOG = logging.getLogger(__name__)


class UnknownColumns(ValueError):
    """A batch carries columns its table does not declare."""


def conform(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast a landed batch to the declared ``schema``.

    Unknown columns raise :class:`UnknownColumns` before anything runs; a
    missing nullable column becomes null, a missing required one raises. A
    nested value declared as text is stored as its JSON.
    An unconvertible value fails the whole batch, whatever the session's ANSI setting,
    and whole-number text becomes an exact decimal with no rounding.
    """
    declared = {f.name: f for f in schema.fields}
    unknown = [c for c in batch.columns if c not in declared]
    if unknown:
        raise UnknownColumns(f"columns not declared by the table: {unknown}")
    present = {f.name: f.dataType for f in batch.schema.fields}
    out = []
    for field in schema.fields:
        if field.name in present:
            out.append(convert(field.name, present[field.name], field.dataType).alias(field.name))
        elif field.nullable:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"required column {field.name} is missing")
    return batch.select(*out)


def conform_files(spark: SparkSession, files: list[str], schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Landed files read with every column they have, then conformed; so an undeclared column is refused, not left out.

    Files that differ in their columns or types are read apart. `files` is one batch of a stream, a bounded list.
    """
    reader, groups = spark.read.option("primitivesAsString", True).format(fmt), {}
    for file in files:
        groups.setdefault(reader.load(file).schema.json() if fmt == "parquet" else fmt, []).append(file)
    return store.union_all(conform(reader.load(group), schema) for group in groups.values())


@dataclasses.dataclass
class IngestStatus:
    event_type: str
    cursor: int | None
    rows_appended: int
    stored_rows: int | None
    error: str | None = None


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("cursor", T.LongType()),
        T.StructField("rows_appended", T.LongType()),
        T.StructField("stored_rows", T.LongType()),
    ]
)


def append_if_any(rows: DataFrame, path: str) -> int:
    """Append ``rows`` (already materialised) to a Parquet table; nothing is created when empty."""
    n = rows.count()
    if n:
        rows.write.mode("append").parquet(path)
    return n


def stored_cursor(spark: SparkSession, store_dir: str, name: str) -> int:
    """Next block to fetch for a stored table: max + 1, or 0 when missing or empty."""
    stored = store.read_if_exists(spark, store_dir, name)
    return 0 if stored is None else inventory.next_block(stored)


def ingest_type(spark: SparkSession, name: str, landing: DataFrame, store_dir: str, cursor: int,
                schema: T.StructType | None = None) -> IngestStatus:
    """One ingest pass for one event type: read from the cursor, conform, append once.

    ``schema`` declares a type that the library does not know.
    """
    new_logs = logs.first_landings(landing.where(F.col("block_number") >= F.lit(cursor)))
    # The rows depend only on the landing data and the cursor value, so a lost
    # cached block recomputes to the same rows even after the append started.
    with store.held(conform(new_logs, schema or schemas.EVENT_SCHEMAS[name])) as rows:
        appended = append_if_any(rows, store.table_path(store_dir, name))
    after = store.read_if_exists(spark, store_dir, name)
    return IngestStatus(name, cursor, appended, 0 if after is None else after.count())


def _ingest_one(spark: SparkSession, name: str, batch: DataFrame, store_dir: str,
                schema: T.StructType | None) -> IngestStatus:
    cursor = None
    try:
        cursor = stored_cursor(spark, store_dir, name)
        return ingest_type(spark, name, batch, store_dir, cursor, schema)
    except Exception as exc:
        LOG.exception("ingest of %s failed; its table is left as it was", name)
        return IngestStatus(name, cursor, 0, _rows_if_readable(spark, store_dir, name), f"{type(exc).__name__}: {exc}")


def _rows_if_readable(spark: SparkSession, store_dir: str, name: str) -> int | None:
    try:
        stored = store.read_if_exists(spark, store_dir, name)
        return 0 if stored is None else stored.count()
    except Exception:
        LOG.exception("the stored table %s cannot be read", name)
        return None


def event_ingest(spark: SparkSession, landing: dict[str, DataFrame], store_dir: str,
                 declared: dict[str, T.StructType] | None = None) -> list[IngestStatus]:
    """One pass over every event type; a failing type is reported and the others go on.

    ``declared`` maps further event types to their columns; each has at least
    the columns common to all event tables.

    The types write separate tables, so their jobs are submitted concurrently
    and share the cluster instead of running one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(landing))) as pool:
        futures = [pool.submit(_ingest_one, spark, name, batch, store_dir, (declared or {}).get(name)) for name, batch in landing.items()]
        return [f.result() for f in futures]


def statuses_frame(spark: SparkSession, statuses: list[IngestStatus]) -> DataFrame:
    return spark.createDataFrame(
        [(s.event_type, s.cursor, s.rows_appended, s.stored_rows) for s in statuses], STATUS_SCHEMA
    )


def dedupe_events(spark: SparkSession, events: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each event table with one row per log, earliest landing kept.

    Tables are written by concurrent jobs into ``out_dir``, which must not hold
    them yet; the result depends only on the input, so a rerun into a new
    folder gives the same tables.
    """
    def write(name: str, df: DataFrame) -> tuple[str, str]:
        path = store.table_path(out_dir, name)
        logs.first_landings(df).write.mode("errorifexists").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, len(events))) as pool:
        return dict(pool.map(lambda item: write(*item), events.items()))
