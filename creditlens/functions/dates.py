"""Date and time expressions for timestamps without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp (no time zone applied)."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))


def day_text(c: str | Column) -> Column:
    """The date of a timestamp as ``yyyy-MM-dd``."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def second_text(c: str | Column) -> Column:
    """A timestamp cut to the second as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")
