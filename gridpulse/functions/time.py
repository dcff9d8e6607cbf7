"""Time expressions: elapsed hours, day numbers, weekend flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.functions.text import as_col


def hour_start(c: Column | str) -> Column:
    """Truncate a timestamp to its clock hour (UTC session)."""
    return F.date_trunc("hour", as_col(c))


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed hours from ``start`` to ``end``; partial hours dropped."""
    return F.timestamp_diff("HOUR", as_col(start), as_col(end))


def day_number(hours_elapsed: Column | str) -> Column:
    """Day 1 holds hours 0-23 after the anchor, day 2 hours 24-47, and so on."""
    return (F.floor(as_col(hours_elapsed) / F.lit(24)) + F.lit(1)).cast("int")


def is_weekend(c: Column | str) -> Column:
    """Saturday or Sunday (``weekday`` is 0 for Monday)."""
    return F.weekday(as_col(c)) >= F.lit(5)


def add_hours(ts: Column | str, hours: Column | str | int) -> Column:
    h = F.lit(hours) if isinstance(hours, int) else as_col(hours)
    return F.timestamp_add("HOUR", h, as_col(ts))
