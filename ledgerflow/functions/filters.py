"""Optional filters of searches and reports; a filter that is not set lets every row pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(*tests: Column | None) -> Column:
    """True where all set tests hold."""
    return reduce(lambda a, b: a & b, [t for t in tests if t is not None], F.lit(True))


def equal(name: str, value) -> Column | None:
    return None if value is None else F.col(name) == F.lit(value)


def same_text(name: str, value: str | None) -> Column | None:
    """Equal texts, case ignored."""
    return None if value is None else F.upper(name) == F.upper(F.lit(value))


def holds_text(name: str, value: str | None) -> Column | None:
    """Texts that contain ``value``, case ignored; no character of it is a wildcard."""
    return None if value is None else F.contains(F.upper(name), F.upper(F.lit(value)))


def between(name: str, start=None, end=None) -> list[Column]:
    """Tests of a time against UTC timestamps, both ends inclusive."""
    time = F.col(name)
    return ([time >= F.lit(start).cast("timestamp")] if start is not None else []) + (
        [time <= F.lit(end).cast("timestamp")] if end is not None else [])
