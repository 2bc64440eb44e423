"""Order lists that arrive as one large workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.sources.large_workbooks import workbook_rows
from loadwright.sources.workbooks import excel_date

ORDER_COLUMNS = ("order_uid", "number", "order_date", "status", "total", "currency")


def import_order_workbook(spark: SparkSession, path: str) -> DataFrame:
    """The orders of all sheets of a workbook with the headers of ``ORDER_COLUMNS``, typed, with their sheet and row."""
    typed = {"order_date": excel_date, "total": lambda text, _: text.try_cast("decimal(14,2)")}
    columns = [typed.get(name, lambda text, _: text)(F.col(f"t{i}"), F.col(f"n{i}")).alias(name) for i, name in enumerate(ORDER_COLUMNS)]
    return workbook_rows(spark, path, ORDER_COLUMNS).select("sheet", "row_no", *columns)
