"""Helpers of this subpackage for table columns, batches and working tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.session import work_root


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def without(df: DataFrame, *names: str) -> DataFrame:
    """The table without columns whose names, in any case, are those of a result about to be added."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in taken])


def unused_name(df: DataFrame, name: str) -> str:
    """The name, with underscores before it for as long as a column of the table has it, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def saved(df: DataFrame) -> DataFrame:
    """The table as written below the shared folder of ``spark.checkpoint.dir``, so that later steps never redo it."""
    work_root(df.sparkSession)
    return df.checkpoint()


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str, at_end: Callable[[], None] | None = None,
) -> DataFrame:
    """Apply a function from one Arrow batch to several over all partitions, and call ``at_end`` after each partition with rows."""

    def run(batches):
        worked = False
        for batch in batches:
            if batch.num_rows:
                worked = True
                yield from function(batch)
        if worked and at_end is not None:
            at_end()

    return df.mapInArrow(run, schema)
