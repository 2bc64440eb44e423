"""Reading stored tables with projection, filter and sort left to Catalyst."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored below ``base_dir``, with the files it has now."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_table(
    source: DataFrame,
    columns: Iterable[str | Column] | None = None,
    where: Column | str | None = None,
    order_by: Iterable[str | Column] | None = None,
) -> DataFrame:
    """Projection, filter and sort of a table.

    The filter is applied before the projection so that it can reach the scan
    as a pushed filter even on columns that are not returned.
    """
    df = source
    if where is not None:
        df = df.where(F.expr(where) if isinstance(where, str) else where)
    if columns is not None:
        df = df.select(*columns)
    if order_by:
        df = df.orderBy(*order_by)
    return df


def publish(rows: DataFrame, folder: str) -> None:
    """Write a table's next version below its folder, then name it as the current one.

    Readers that use ``read_current`` see either the old version or the whole new one. Old versions stay until someone deletes them.
    """
    version = f"version-{uuid.uuid4().hex}"
    rows.write.parquet(f"{folder}/{version}")
    named = rows.sparkSession.createDataFrame([(time.time_ns(), version)], "written_at bigint, version string")
    named.coalesce(1).write.mode("append").parquet(f"{folder}/current")


def read_current(spark: SparkSession, folder: str) -> DataFrame | None:
    """The version of a table that was published last, None before the first."""
    try:
        newest = spark.read.parquet(f"{folder}/current").orderBy("written_at", ascending=False).first()
    except AnalysisException:
        return None
    return spark.read.parquet(f"{folder}/{newest['version']}")
