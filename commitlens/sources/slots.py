"""Small summaries of the keys of a table, to leave rows out of a join before they are moved.

Keys are dealt to a fixed number of slots by their hash. A summary has one bit per slot, so it stays small enough to
send to every task however many keys it stands for. A key whose bit is not set is surely not among them. One whose bit
is set may only share a slot with one, so where that matters, the rows that remain need an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most 2^20 rows of 64 bits. With 4 million keys, 6 percent of the others share a slot with one of them.
SLOTS = 1 << 26


def slot(*key: str | Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS)).cast("int").alias("slot")


def digest(*key: str) -> Column:
    """16 bytes of a SHA-256 that stand for a key where only its equality matters; null if a part of the key is.

    Keys are mostly hashes in hexadecimal digits, several times as long. Parts after the first have to be numbers.
    """
    parts = [part for name in key for part in (F.lit(" "), F.col(name).cast("string"))]
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16).alias("digest")


def summary(slots: DataFrame) -> DataFrame:
    """The summary of the values of the column `slot`."""
    bit = F.expr("shiftleft(1L, slot % 64)")
    return slots.groupBy(F.shiftright("slot", 6).alias("slot_row")).agg(F.bit_or(bit).alias("slot_bits"))


def _join(rows: DataFrame, marked: DataFrame, key: tuple[str | Column, ...], how: str) -> DataFrame:
    at = slot(*key)
    return rows.join(F.broadcast(marked), (F.shiftright(at, 6) == F.col("slot_row")) & (F.getbit("slot_bits", at % 64) == 1), how)


def within(rows: DataFrame, marked: DataFrame, *key: str | Column) -> DataFrame:
    """The rows whose key has a slot of the summary `marked`."""
    return _join(rows, marked, key, "left_semi")


def outside(rows: DataFrame, marked: DataFrame, *key: str | Column) -> DataFrame:
    """The rows whose key has no slot of the summary `marked`."""
    return _join(rows, marked, key, "left_anti")


def lacking(rows: DataFrame, stored: DataFrame, *key: str) -> DataFrame:
    """The summary of the keys of `rows` that `stored` lacks; only digests of the keys are brought together."""
    missing = rows.select(slot(*key), digest(*key)).join(stored.select(digest(*key)), "digest", "left_anti")
    return summary(missing.select("slot"))
