"""Versions of orders over time, from the records that requests brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.ordered import with_neighbour
from loadwright.plans import order_rules as R
from loadwright.plans.order_imports import checked_order_records

VALUES = ("order_date", "supplier_no", "status", "total", "currency")


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order with the period in which it was valid (``valid_to`` is NULL for the current one)."""
    return order_versions(_observations(checked_order_records(spark, tables_dir)))


def _observations(checked: DataFrame) -> DataFrame:
    """What the accepted records say about each order at each time; of several at one time the last counts."""
    values = F.struct(
        R.parse_order_date(F.col("date_text")).alias("order_date"), "supplier_no", "status",
        F.col("total_text").try_cast("decimal(14,2)").alias("total"), "currency")
    return checked.where(F.size("reasons") == 0).groupBy("number", F.col("created_on").alias("valid_from")).agg(
        F.max_by(values, F.struct("request_oid", "position")).alias("values"))


def order_versions(observations: DataFrame) -> DataFrame:
    """Versions from one struct ``values`` per ``number`` and ``valid_from``: a version lasts while the values stay the same."""
    seen = with_neighbour(observations, ["number"], ["valid_from"], ["values"], "before")
    starts = seen.where(~F.col("values").eqNullSafe(F.col("before.values"))).drop("before")
    dated = with_neighbour(starts, ["number"], ["valid_from"], ["valid_from"], "after", step=1)
    return dated.select("number", "valid_from", F.col("after.valid_from").alias("valid_to"), *[f"values.{c}" for c in VALUES])


def extend_history(history: DataFrame, checked: DataFrame) -> DataFrame:
    """A stored history with further checked records merged in.

    Only the versions valid at or after an order's first new record are worked
    out again; all others stay as they are. A record that arrives late splits the
    version valid at its time, which then ends there.
    """
    new = _observations(checked)
    first = new.groupBy(F.col("number").alias("__number")).agg(F.min("valid_from").alias("__first"))
    stored = history.join(first, history["number"] == first["__number"], "left")
    open_ = F.coalesce(F.col("__first") <= F.coalesce("valid_to", "__first"), F.lit(False))
    again = stored.where(open_).select("number", "valid_from", F.struct(*VALUES).alias("values"))
    again = again.join(new, ["number", "valid_from"], "left_anti")
    return stored.where(~open_).select(*history.columns).unionByName(order_versions(again.unionByName(new)))


# Reference SQL (DuckDB dialect) over views named like the tables.
ORDER_HISTORY_SQL = R.ORDER_RECORDS_SQL.replace("{requests}", f"(SELECT * FROM {R.ORDER_ROUTE_REQUESTS_SQL} WHERE status <> 90)") + """,
seen AS (
  SELECT r.number, r.created_on, CAST(strptime(date_text, '%d.%m.%Y') AS DATE) AS order_date, r.supplier_no, r.status,
    TRY_CAST(total_text AS DECIMAL(14,2)) AS total, r.currency
  FROM records r
  WHERE NOT number_missing AND date_ok AND total_kind IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR') AND coalesce(TRY_CAST(total_text AS DOUBLE) >= 0, false)
    AND coalesce(r.supplier_no NOT IN (SELECT partner_no FROM partners GROUP BY partner_no HAVING count(*) > 1), true)
  QUALIFY row_number() OVER (PARTITION BY r.number, r.created_on ORDER BY r.request_oid DESC, r.position DESC) = 1),
marked AS (
  SELECT *, row(order_date, supplier_no, status, total, currency) AS v,
    lag(row(order_date, supplier_no, status, total, currency)) OVER w AS before, row_number() OVER w AS n
  FROM seen WINDOW w AS (PARTITION BY number ORDER BY created_on))
SELECT number, created_on AS valid_from, lead(created_on) OVER (PARTITION BY number ORDER BY created_on) AS valid_to,
  order_date, supplier_no, status, total, currency
FROM marked WHERE n = 1 OR v IS DISTINCT FROM before
"""
