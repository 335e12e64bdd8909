"""Event types known only from declarations, which may gain columns and widen integers over time."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitlens.operators import ingest
from commitlens.sources import logs
from commitlens.sources.versions import Version, VersionedStore

HISTORY = "declarations"
_HISTORY = "event_type string, number long, declared string"

#: Whole numbers from narrow to wide.
WIDTHS = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]


class Refused(ValueError):
    """A declaration that stored rows would not fit."""


def check_change(before: T.StructType, after: T.StructType) -> None:
    """Raise :class:`Refused` unless rows stored under `before` can be read as `after` without a rewrite."""
    new = {f.name: f for f in after}
    for field in before:
        if field.name not in new:
            raise Refused(f"column {field.name} is missing")
        old, now = field.dataType, new[field.name].dataType
        wider = old in WIDTHS and now in WIDTHS and WIDTHS.index(now) >= WIDTHS.index(old)
        if old != now and not wider:
            raise Refused(f"column {field.name} cannot change from {old.simpleString()} to {now.simpleString()}")
        if field.nullable and not new[field.name].nullable:
            raise Refused(f"column {field.name} may hold nulls")
    added = [f.name for f in after if f.name not in before.fieldNames() and not f.nullable]
    if added:
        raise Refused(f"new columns must allow nulls: {added}")


def history(store: VersionedStore, name: str, version: Version | None = None) -> list[T.StructType]:
    """All declarations of an event type, oldest first."""
    rows = store.read(HISTORY, version)
    if rows is None:
        return []
    found = rows.where(F.col("event_type") == F.lit(name)).orderBy("number").collect()
    return [T.StructType.fromJson(json.loads(r["declared"])) for r in found]


def declare(store: VersionedStore, name: str, schema: T.StructType) -> None:
    """Declare an event type, or change its declaration; stored rows stay as they are."""
    base = store.latest()
    known = history(store, name, base)
    if known and known[-1] == schema:
        return
    if known:
        check_change(known[-1], schema)
    row = store.spark.createDataFrame([(name, len(known), schema.json())], _HISTORY)
    store.commit("declare", {HISTORY: [store.put(HISTORY, row)]}, expected=base.number)


def read(store: VersionedStore, name: str) -> DataFrame:
    """The stored rows of a type under its last declaration; columns declared later are null in earlier rows."""
    declared = history(store, name)[-1]
    rows = store.read(name, schema=declared)
    return rows if rows is not None else store.spark.createDataFrame([], declared)


def store_files(store: VersionedStore, name: str, files: list[str], once: tuple[str, int]) -> None:
    """Store the logs of some landed Parquet files, each log once as it first landed.

    Files are read with all their own columns. One that the newest declaration lacks raises, and nothing of the batch is stored.
    """
    base = store.latest()
    if store.has(once, base) or not files:
        return
    declared = history(store, name, base)[-1]
    rows = ingest.conform_files(store.spark, files, declared)
    new = logs.not_stored(logs.first_landings(rows), store.read(name, base, declared))
    store.commit(f"append {name}", {name: [store.put(name, new)]}, once=once, expected=base.number)
