"""UTC day arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000
HALF_DAY_US = 43_200_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day_number(value: Column, per_day: int) -> Column:
    return F.date_from_unix_date(F.floor(value / F.lit(per_day)).cast("int"))


def day_of_millis(c) -> Column:
    """UTC calendar day of epoch milliseconds."""
    return _day_number(_col(c), MS_PER_DAY)


def day_of_seconds(c) -> Column:
    """UTC calendar day of epoch seconds."""
    return _day_number(_col(c), 86_400)


def day_of(ts) -> Column:
    """UTC calendar day of a timestamp (truncated)."""
    return _day_number(F.unix_micros(_col(ts)), US_PER_DAY)


def nearest_day(ts) -> Column:
    """Timestamp rounded to the nearest UTC day: from 12:00:00 on, the next day."""
    return _day_number(F.unix_micros(_col(ts)) + F.lit(HALF_DAY_US), US_PER_DAY)


def day_label(day) -> Column:
    """ISO label of a day bucket, such as 2024-10-22T00:00:00."""
    return F.concat(F.date_format(_col(day), "yyyy-MM-dd"), F.lit("T00:00:00"))


def millis_to_timestamp(c) -> Column:
    return F.timestamp_millis(_col(c))
