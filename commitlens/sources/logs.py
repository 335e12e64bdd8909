"""One row per event log.

The landing area delivers some logs more than once: a re-landed copy arrives
later, and some copies are exact duplicates. A log is identified by
``(transaction_hash, log_index)``; of its copies, the earliest landed one is
kept. Copies are expected to agree on every column but ``landed_at``, but if
they do not, the earliest copy still decides, so each log yields one row.

All functions group on the log key and take each column with ``min_by`` over
``landed_at``: Spark combines copies inside each task before the shuffle, so a
log landed many times never reaches one task as all its copies, and since
every column is its own aggregate, Catalyst drops the ones a report does not
use and they are never read from Parquet. Copies landed at the same instant
are exact copies, so the columns of one log always come from one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.sources import slots, tables

LOG_KEY = ["transaction_hash", "log_index"]


def _earliest(events: DataFrame, columns: list[str]) -> DataFrame:
    if "landed_at" not in events.columns:
        return events.select(*LOG_KEY, *columns).dropDuplicates(LOG_KEY)
    picks = [F.min_by(c, "landed_at").alias(c) for c in columns]
    return events.groupBy(*LOG_KEY).agg(F.min("landed_at").alias("landed_at"), *picks)


def earliest_copies(events: DataFrame, columns) -> DataFrame:
    """Each log once: its key, earliest ``landed_at`` and ``columns`` of that copy."""
    wanted = [c for c in dict.fromkeys(columns) if c not in LOG_KEY and c != "landed_at"]
    return _earliest(events, wanted)


def first_landings(events: DataFrame) -> DataFrame:
    """Each log once with all its columns, from its earliest landed copy."""
    others = [c for c in events.columns if c not in (*LOG_KEY, "landed_at")]
    return _earliest(events, others).select(*events.columns)


def distinct_logs(events: DataFrame, columns) -> DataFrame:
    """Each log once, projected to ``columns`` plus the log key, from its earliest copy."""
    wanted = [c for c in dict.fromkeys(columns) if c not in LOG_KEY and c != "landed_at"]
    return _earliest(events, wanted).select(*LOG_KEY, *wanted)


def not_stored(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The logs of `rows` that `stored` lacks.

    Copies of a log share its block, so only stored rows within the block range of `rows` are read: Parquet statistics
    skip the others. The join is on the log key alone, by which `rows` are already dealt out when their copies were just
    brought together, so they are not moved again.
    """
    if stored is None:
        return rows
    low, high = rows.agg(F.min("block_number"), F.max("block_number")).first()
    if low is None:
        return rows
    known = stored.where(F.col("block_number").between(low, high)).select(*LOG_KEY)
    return rows.join(known, LOG_KEY, "left_anti")


def new_logs(events: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The logs of `events` that `stored` lacks, each once with all its columns, from its earliest landed copy.

    Most logs land once, so only the slots of all keys are brought together. Rows that are alone in theirs stay where
    they are; copies are sought among the others, first by digests of their keys, as nearly all may be stored. Of `stored`,
    only the block range of `events` is read.
    """
    keys, known = [events.select(slots.slot(*LOG_KEY))], None
    if stored is not None:
        low, high = events.agg(F.min("block_number"), F.max("block_number")).first()
        if low is None:
            return events
        known = stored.where(F.col("block_number").between(low, high)).select(*LOG_KEY)
        keys.append(known.select(slots.slot(*LOG_KEY)))
    shared = slots.summary(tables.union_all(keys).groupBy("slot").count().where("count > 1"))
    copied = slots.within(events, shared, *LOG_KEY)
    if known is None:
        copied = first_landings(copied)
    else:
        wanted = slots.lacking(copied, slots.within(known, shared, *LOG_KEY), *LOG_KEY)
        copied = first_landings(slots.within(copied, wanted, *LOG_KEY)).join(slots.within(known, wanted, *LOG_KEY), LOG_KEY, "left_anti")
    return slots.outside(events, shared, *LOG_KEY).unionByName(copied)
