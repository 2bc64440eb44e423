"""Date dimension: one row per day from a generated range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_dimension(spark: SparkSession, today: dt.date | str, days_back: int = 0, days_forward: int = 365) -> DataFrame:
    """Calendar rows from ``today - days_back`` to ``today + days_forward``, both included.

    Columns: id (yyyymmdd), date, year, month, day, quarter, ISO week_no (paired
    with the calendar year, as the classic generator does), weekday_no
    (Monday = 0) and weekend_flag.
    """
    start = F.date_sub(F.lit(str(today)).cast("date"), days_back)
    days = spark.range(0, days_back + days_forward + 1).select(F.date_add(start, F.col("id").cast("int")).alias("date"))
    return calendar_columns(days, "date")


def calendar_between(bounds: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Calendar rows for every day from ``start_col`` to ``end_col`` of a one-row frame (both included).

    The days are generated from the bounds inside the job, so the span can
    come from data (for example the first and last day of a log).
    """
    days = bounds.select(F.explode(F.sequence(F.col(start_col).cast("date"), F.col(end_col).cast("date"))).alias("date"))
    return calendar_columns(days, "date")


def calendar_columns(days: DataFrame, date_col: str = "date") -> DataFrame:
    """The calendar columns of a frame of dates."""
    d = F.col(date_col)
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("id"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_no"),
        F.weekday(d).alias("weekday_no"),
        F.when(F.weekday(d) >= 5, 1).otherwise(0).alias("weekend_flag"),
    )
