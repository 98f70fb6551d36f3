"""Event times stored as text (``YYYY-MM-DD HH:MM:SS[.ffffff]``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_day(c: str | Column) -> Column:
    """The calendar day written in the first ten characters, or NULL."""
    return F.substring(_col(c), 1, 10).try_cast("date")


def text_wall_clock(c: str | Column) -> Column:
    """The wall-clock time written in the text as ``timestamp_ntz``, or NULL.

    Fractions of seconds are optional; no time zone is applied.
    """
    return _col(c).try_cast("timestamp_ntz")


def text_instant_utc(c: str | Column) -> Column:
    """The text read as a UTC instant (``timestamp``), whatever the session zone.

    Streaming watermarks need a ``timestamp``; reading the text as UTC keeps day
    windows aligned with the dates written in it.
    """
    return F.concat(_col(c), F.lit("Z")).try_cast("timestamp")
