"""Incremental reads by stored high-water marks and payload replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.values import ts


def incremental_by_time(df: DataFrame, time_col: str, last_mark: str | dt.datetime | None, now: str | dt.datetime, offset_minutes: int = 0) -> tuple[DataFrame, Column]:
    """Rows with ``time >= last_mark`` (all rows when there is no mark), and the next mark.

    The filter is a literal comparison, so it reaches the Parquet scan. The next
    mark is the clock plus the offset, taken before reading; a negative offset
    re-reads rows that arrived late. Store it only after the rows are written.
    """
    rows = df if last_mark is None else df.where(F.col(time_col) >= ts(last_mark))
    next_mark = ts(now) + F.make_dt_interval(mins=F.lit(offset_minutes))
    return rows, next_mark


def incremental_by_query(df: DataFrame, time_col: str, current_mark: DataFrame, last_mark: str | dt.datetime | None) -> DataFrame:
    """Rows with ``last_mark < time <= current_mark``; the current mark is a one-value query.

    ``current_mark`` is a one-row frame with column ``current_mark``; it is
    used as a scalar subquery, computed once.
    """
    rows = df.withColumn("current_mark", current_mark.select("current_mark").scalar())
    cond = F.col(time_col) <= F.col("current_mark")
    if last_mark is not None:
        cond = cond & (F.col(time_col) > ts(last_mark))
    return rows.where(cond)


def missed_by_daily_loads(rows: DataFrame, changed: str, landed: str, first: str, last: str) -> DataFrame:
    """The rows that no daily load reads, since they landed after the load that asked for their time.

    Loads run at midnight of each day from ``first`` to ``last``. The first reads all that has landed before it, each later one what has
    landed before it and changed since the load before. Adds ``missed_by``, the first load after the row landed, and ``offset_minutes``, by which that
    load's mark would have to be earlier, in whole minutes. If that load misses a row, so do all later ones, whose marks are later still.
    Rows that land after the last load are not missed yet.
    """
    load = F.greatest(F.date_add(F.to_date(landed), 1), F.lit(first).cast("date"))
    mark = F.date_sub("missed_by", 1).cast("timestamp_ntz")
    late = F.unix_micros(mark.cast("timestamp")) - F.unix_micros(F.col(changed).cast("timestamp"))
    found = rows.withColumn("missed_by", load).where((F.col("missed_by") > F.lit(first).cast("date")) & (F.col("missed_by") <= F.lit(last).cast("date")))
    return found.where(F.col(changed) < mark).withColumn("offset_minutes", F.ceil(late / 60_000_000).cast("bigint"))
