"""Undoing order imports that were invalidated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.loads import update_from
from loadwright.plans import order_rules as R
from loadwright.session import new_work_dir
from loadwright.sources.tables import table

RESTORED = ("order_date", "status", "total", "currency")


def valid_values(orders: DataFrame, runs: DataFrame, requests: DataFrame) -> DataFrame:
    """For each order last written by an invalidated flow run, the values of its last record from a valid run.

    ``order_uid``, ``request_oid`` and the ``RESTORED`` columns, NULL for an order that no valid run has a valid record of. Only records
    of the orders to undo are compared, so finished requests are parsed once and most records go at once.
    """
    invalid = runs.where("invalidated_flag = 1").select(F.col("flow_run_oid").alias("invalid_run")).distinct()
    undone = orders.join(invalid, orders["flow_run_oid"] == invalid["invalid_run"], "left_semi").select("order_uid", "number")
    finished = requests.where((F.col("status") == R.DONE) & F.col("flow_run_uid").isNotNull())
    records = R.order_records(finished.join(invalid, finished["flow_run_uid"] == invalid["invalid_run"], "left_anti"))
    values = F.struct(
        "request_oid", R.parse_order_date(F.col("date_text")).alias("order_date"), "status",
        F.col("total_text").try_cast("decimal(14,2)").alias("total"), "currency",
    )
    last = F.max_by(values, F.struct("created_on", "request_oid", "position")).alias("last")
    found = records.where("date_ok and total_ok").join(undone.select("number").distinct(), "number", "left_semi").groupBy("number").agg(last)
    return undone.join(found, "number", "left").select("order_uid", *[f"last.{c}" for c in ("request_oid", *RESTORED)])


def undo_imports_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Writes the ``undone`` orders and the next ``order_target`` below a new folder; returns the former.

    Undone orders without a ``request_oid`` have no valid record and stay as they are; someone has to look at them.
    """
    orders = table(spark, tables_dir, "order_target")
    valid_values(orders, table(spark, tables_dir, "step_runs"), table(spark, tables_dir, "web_requests")).write.parquet(f"{out_dir}/undone")
    undone = spark.read.parquet(f"{out_dir}/undone")
    update_from(orders, undone.where("request_oid is not null"), ["order_uid"], RESTORED).write.parquet(f"{out_dir}/order_target")
    return undone


def undo_invalidated_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order that an invalidated import wrote last, with the values that the newest valid request holds for it."""
    return undo_imports_job(spark, tables_dir, new_work_dir(spark, "undo-imports"))


UNDO_INVALIDATED_IMPORTS_SQL = R.ORDER_RECORDS_SQL.replace("{requests}", """(
  SELECT * FROM web_requests WHERE status = 99 AND flow_run_uid IS NOT NULL
    AND flow_run_uid NOT IN (SELECT flow_run_oid FROM step_runs WHERE invalidated_flag = 1))""") + """,
good AS (
  SELECT *, row_number() OVER (PARTITION BY number ORDER BY created_on DESC, request_oid DESC, position DESC) AS rn FROM records
  WHERE date_ok AND total_kind IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR') AND coalesce(TRY_CAST(total_text AS DOUBLE) >= 0, false))
SELECT o.order_uid, g.request_oid, CAST(strptime(g.date_text, '%d.%m.%Y') AS DATE) AS order_date, g.status, TRY_CAST(g.total_text AS DECIMAL(14,2)) AS total, g.currency
FROM order_target o LEFT JOIN good g ON g.number = o.number AND g.rn = 1
WHERE o.flow_run_oid IN (SELECT flow_run_oid FROM step_runs WHERE invalidated_flag = 1)
"""
