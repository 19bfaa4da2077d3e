"""Time helpers.  Stored timestamps are UTC, whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds(ts: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.date_trunc("second", ts)


def parse_iso(text: Column) -> Column:
    """An ISO-8601 text as a timestamp (offsets honoured), null if unreadable."""
    return text.try_cast("timestamp")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` after truncating both to seconds."""
    return (F.unix_seconds(seconds(end)) - F.unix_seconds(seconds(start))).cast("bigint")
