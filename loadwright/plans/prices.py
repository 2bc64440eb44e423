"""Price tables: one price per material and period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadwright.operators.merging import Period, merge_where


def merge_price_list(prices: DataFrame, new_list: DataFrame) -> DataFrame:
    """The price table after a new list: periods that it touches take its price, its other periods are added.

    Both have ``material``, ``valid_from``, ``valid_to`` (outside the period) and ``price``. Where several new periods
    touch one of the table, the latest counts, then the highest price.
    """
    return merge_where(
        new_list, prices, "s.material = t.material", ["price"], prefer=["valid_from", "price"], period=Period("valid_from", "valid_to"), equal=["material"])


def write_price_list(prices: DataFrame, new_list: DataFrame, path: str) -> DataFrame:
    """Write the price table's next state to a new folder, and read it from there."""
    merge_price_list(prices, new_list).write.parquet(path)
    return prices.sparkSession.read.parquet(path)
