"""Date arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The monthly merge starts on the first of the month at this hour.
CYCLE_START_HOUR = 2


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def cycle_start(timestamp: Column) -> Column:
    """Return the start of the monthly merge cycle that contains the timestamp."""
    offset = F.expr(f"INTERVAL {CYCLE_START_HOUR} HOURS")
    return month_start(timestamp - offset).cast("timestamp_ntz") + offset


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractions; negative if ``end`` is earlier."""
    return (end - start).cast("decimal(20, 6)").cast("double")


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that orders timestamps descending, with nulls last."""
    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - timestamp
    return F.struct(timestamp.isNull().alias("unknown"), age.alias("age"))
