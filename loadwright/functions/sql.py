"""User SQL over named tables with bound parameters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_transform(spark: SparkSession, statement: str, tables: Mapping[str, DataFrame], params: Mapping[str, object] | None = None) -> DataFrame:
    """Runs ``statement`` (Spark SQL) with ``tables`` visible under their names and ``:name`` parameters bound.

    Parameters are bound by Spark, never pasted into the text, so values cannot
    change the statement. Values may be Python literals or literal columns
    (for example a ``timestamp_ntz`` literal).
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    args = {k: v for k, v in (params or {}).items()}
    return spark.sql(statement, args=args)
