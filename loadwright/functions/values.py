"""Literal helpers: timestamps without zone, dates and empty-value tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: str | dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal (no session time zone involved)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def date(value: str | dt.date | None) -> Column:
    if value is None:
        return F.lit(None).cast("date")
    return F.lit(str(value)).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end`` (zone-free for ``timestamp_ntz``)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def month_start(ts_col: Column) -> Column:
    return F.trunc(ts_col.cast("date"), "month")
