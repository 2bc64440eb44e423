"""JSON export, paged envelopes and envelope merging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators.ordered import global_row_index


def record_struct(properties: Mapping[str, Column]) -> Column:
    """A struct holding exactly the declared properties, in declaration order."""
    return F.struct(*[c.alias(name) for name, c in properties.items()])


def json_export(df: DataFrame, properties: Mapping[str, Column], keep: Sequence[str] = (), record_col: str = "record") -> DataFrame:
    """One JSON object per row with only the declared properties; NULLs are written as null."""
    return df.select(*keep, F.to_json(record_struct(properties), {"ignoreNullFields": "false"}).alias(record_col))


def json_envelope(
    records: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    row: Column,
    constants: Mapping[str, Column] | None = None,
    rows_field: str = "rows",
    doc_col: str = "doc",
) -> DataFrame:
    """One document per key: the ordered records under ``rows_field`` beside typed constants.

    Records are collected per key with their order columns and sorted, so the
    order never depends on partitioning. Keys must bound the group size (use
    ``paged_documents`` for one large stream of records).
    """
    pairs = F.array_sort(F.collect_list(F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)], row.alias("__row"))))
    grouped = records.groupBy(*group_by).agg(pairs.alias("__pairs"))
    fields = [c.alias(n) for n, c in (constants or {}).items()]
    return grouped.select(*group_by, F.struct(*fields, F.transform("__pairs", lambda p: p["__row"]).alias(rows_field)).alias(doc_col))


def paged_documents(records: DataFrame, order_by: Sequence[str], row: Column, limit: int, rows_col: str = "rows") -> DataFrame:
    """Records in ``order_by`` order cut into pages of ``limit``.

    One row per non-empty page: page_offset, page_limit and the page's rows.
    Positions come from a distributed global index, so every page collects at
    most ``limit`` rows.
    """
    indexed = global_row_index(records, order_by, "__ix")
    paged = indexed.select((F.floor(F.col("__ix") / limit) * limit).cast("bigint").alias("page_offset"), "__ix", row.alias("__row"))
    grouped = paged.groupBy("page_offset").agg(F.array_sort(F.collect_list(F.struct("__ix", "__row"))).alias("__pairs"))
    return grouped.select("page_offset", F.lit(limit).cast("int").alias("page_limit"), F.transform("__pairs", lambda p: p["__row"]).alias(rows_col))


def merge_envelopes(first: DataFrame, second: DataFrame, on: str, arrays: Sequence[str], scalars: Sequence[str]) -> DataFrame:
    """Combines two exports of the same documents.

    Arrays concatenate (first, then second); a scalar takes the second's value
    where the second has the document; documents found on one side only stay.
    """
    a = first.select(F.col(on).alias("__k"), *[F.col(c).alias(f"__a_{c}") for c in [*arrays, *scalars]], F.lit(True).alias("__ha"))
    b = second.select(F.col(on).alias("__k"), *[F.col(c).alias(f"__b_{c}") for c in [*arrays, *scalars]], F.lit(True).alias("__hb"))
    j = a.join(b, "__k", "full_outer")
    out = [F.col("__k").alias(on)]
    for c in scalars:
        out.append(F.when(F.col("__hb").isNotNull(), F.col(f"__b_{c}")).otherwise(F.col(f"__a_{c}")).alias(c))
    for c in arrays:
        empty = F.array().cast(first.schema[c].dataType)
        out.append(F.concat(F.coalesce(F.col(f"__a_{c}"), empty), F.coalesce(F.col(f"__b_{c}"), empty)).alias(c))
    return j.select(*out)
