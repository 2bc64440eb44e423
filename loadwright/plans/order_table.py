"""Jobs and reports over the order table: checks, exports, staging, incremental transfers and SQL sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.sql import sql_transform as run_sql
from loadwright.functions.values import ts
from loadwright.operators.incremental import incremental_by_time
from loadwright.operators.lookups import lookup_scalar as scalar_lookup
from loadwright.operators.mapping import set_additional_columns as set_columns, stamp_run_ids as stamp
from loadwright.operators.ordered import paginate as page_of
from loadwright.operators.quality import Check, SqlCheck, check_mark as mark, check_remove as remove, check_report as report, sql_checks
from loadwright.session import new_work_dir
from loadwright.sources.export import json_export as export_json, paged_documents
from loadwright.sources.jdbc import read_jdbc, write_jdbc_batches
from loadwright.sources.tables import table

ORDER_CHECKS = [
    Check("negative_total", "total < 0", stop_on_check_failed=True),
    Check("no_supplier", "supplier_uid IS NULL"),
]


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "order_target")


def check_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its validity and the checks it fails; nothing removed."""
    return mark(orders(spark, tables_dir), ORDER_CHECKS).select("number", "is_valid", "failed_checks")


def check_remove(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with whether the checks kept it and which check removed it."""
    out = remove(orders(spark, tables_dir), ORDER_CHECKS)
    return out.select("number", F.col("removed_by").isNull().alias("kept"), "removed_by")


def check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per check and whether the step stops."""
    return report(orders(spark, tables_dir), ORDER_CHECKS)


def run_sql_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message per offending order and check, with the flow's stop decision."""
    orders(spark, tables_dir).createOrReplaceTempView("order_target")
    checks = [
        ("no_supplier", "SELECT number FROM order_target WHERE supplier_uid IS NULL"),
        ("no_total", "SELECT number FROM order_target WHERE total IS NULL"),
        ("negative_total", "SELECT number FROM order_target WHERE total < 0"),
    ]
    parts = [SqlCheck(name, sql, F.concat(F.lit("Order "), F.col("number"), F.lit(f" failed {name}"))) for name, sql in checks]
    return sql_checks(spark, parts, keep=["number"]).select("check_name", "number", "message", "stop_flow")


def lookup_scalar(spark: SparkSession, tables_dir: str, partner_no: str = "K-100000") -> DataFrame:
    """Every order with the uid of one fixed partner, as a lookup formula puts it."""
    out = scalar_lookup(orders(spark, tables_dir).select("number"), table(spark, tables_dir, "partners"), "uid",
                        F.col("partner_no") == partner_no, "default_partner_uid")
    return out.select("number", "default_partner_uid")


def paginate(spark: SparkSession, tables_dir: str, limit: int | None = 50, offset: int = 100) -> DataFrame:
    """One page of orders, newest change first, numbered on the page."""
    out = page_of(orders(spark, tables_dir), "order_uid", limit, offset, [F.col("modified_on").desc()])
    return out.select("row_no", "order_uid", "number", "modified_on")


def _partner_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "partners").groupBy(F.col("uid").alias("__uid")).agg(
        F.min("partner_no").alias("__partner_no"), F.min("name").alias("__partner_name")
    )


def json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON record per order with only the declared properties, nulls written."""
    o = orders(spark, tables_dir)
    joined = o.join(_partner_names(spark, tables_dir), o["supplier_uid"] == F.col("__uid"), "left")
    return export_json(joined, {
        "Number": F.col("number"),
        "Date": F.date_format("order_date", "yyyy-MM-dd"),
        "Supplier": F.col("__partner_name"),
        "Total": F.col("total"),
        "Open": F.coalesce(F.col("status") == "open", F.lit(False)),
    }, keep=["number"])


def export_orders_json(spark: SparkSession, tables_dir: str, limit: int = 1000) -> DataFrame:
    """Orders with their supplier as pages of ``limit``, sorted by number."""
    o = orders(spark, tables_dir)
    joined = o.join(_partner_names(spark, tables_dir), o["supplier_uid"] == F.col("__uid"), "left")
    row = F.struct(
        F.col("number").alias("Number"), F.col("order_date").alias("Date"), F.col("__partner_no").alias("SupplierNo"),
        F.col("__partner_name").alias("SupplierName"), F.col("status").alias("Status"), F.col("total").alias("Total"),
        F.col("currency").alias("Currency"),
    )
    return paged_documents(joined, ["number"], row, limit)


def write_pages(pages: DataFrame, path: str) -> None:
    """Writes one JSON document per page, nulls kept."""
    pages.select(F.to_json(F.struct("page_offset", "page_limit", "rows"), {"ignoreNullFields": "false"}).alias("value")).write.mode("errorifexists").text(path)


def set_additional_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging columns overwritten: a constant currency, upper-cased status and a label template."""
    out = set_columns(orders(spark, tables_dir), {
        "currency": "EUR",
        "status": F.upper(F.col("status")),
        "label": "[#number#]/[#status#]",
    })
    return out.select("number", "currency", "status", "label")


def stamp_run_ids(spark: SparkSession, tables_dir: str, flow_run_id: str = "run-A", step_run_id: str = "step-A", since: str = "2026-06-01 00:00:00") -> DataFrame:
    """Orders changed since a date, stamped with the run ids, written to staging by run and read back for that run."""
    changed = orders(spark, tables_dir).where(F.col("modified_on") >= ts(since)).select("number")
    stamped = stamp(changed, flow_run_id, step_run_id)
    path = new_work_dir(spark, "staging-orders")
    stamped.write.mode("append").partitionBy("flow_run_oid").parquet(path)
    back = spark.read.parquet(path).where(F.col("flow_run_oid") == flow_run_id)
    return back.select("number", "flow_run_oid", "step_run_oid")


def sql_transform(spark: SparkSession, tables_dir: str, run_id: str = "run-B", last_mark: str = "2026-05-01 00:00:00") -> DataFrame:
    """A user statement over the order and partner tables with the run id and mark bound as parameters."""
    statement = (
        "SELECT o.number, p.partner_no, :run_id AS run_id FROM order_target o "
        "JOIN partners p ON p.uid = o.supplier_uid WHERE o.modified_on >= CAST(:last_mark AS TIMESTAMP_NTZ)"
    )
    return run_sql(spark, statement, {"order_target": orders(spark, tables_dir), "partners": table(spark, tables_dir, "partners")},
                   {"run_id": run_id, "last_mark": last_mark})


def incremental_order_transfer(spark: SparkSession, tables_dir: str, last_mark: str | None = "2026-06-01 00:00:00",
                               now: str = "2026-07-01 00:00:00", offset_minutes: int = -60) -> DataFrame:
    """Orders changed since the last mark, each with the next mark (clock plus offset)."""
    rows, next_mark = incremental_by_time(orders(spark, tables_dir), "modified_on", last_mark, now, offset_minutes)
    return rows.withColumn("next_mark", next_mark)


def catch_up_runs(spark: SparkSession, first_mark: str, first_run: str, runs: int, every_hours: int = 24, offset_minutes: int = -60) -> DataFrame:
    """The schedule of incremental runs: run number, run time and the mark each run starts from.

    The first run starts at ``first_mark``; each later run starts at the previous
    run's time plus the (negative) offset. Its size is the number of runs.
    """
    start = ts(first_run)
    ids = spark.range(0, runs).select(F.col("id").cast("int").alias("run_no"))
    run_time = start + F.make_dt_interval(hours=F.col("run_no") * every_hours)
    prev = start + F.make_dt_interval(hours=(F.col("run_no") - 1) * every_hours) + F.make_dt_interval(mins=F.lit(offset_minutes))
    return ids.select("run_no", run_time.alias("run_time"), F.when(F.col("run_no") == 0, ts(first_mark)).otherwise(prev).alias("mark"))


def incremental_catch_up(spark: SparkSession, tables_dir: str, first_mark: str = "2026-06-01 00:00:00",
                         first_run: str = "2026-06-02 00:00:00", runs: int = 30, every_hours: int = 24,
                         offset_minutes: int = -60) -> DataFrame:
    """Replays daily incremental transfers: per order, how many runs read it and the first run's date.

    A row changed at time m can only be read by the run whose period holds m
    and its neighbours (the offset is shorter than a period), so each row is
    paired with those candidate run numbers and equi-joined to the schedule;
    the exact window test then decides. No row is compared with every run.
    """
    schedule = catch_up_runs(spark, first_mark, first_run, runs, every_hours, offset_minutes)
    o = orders(spark, tables_dir).select("order_uid", "modified_on")
    period = every_hours * 3600
    k = F.floor(F.timestamp_diff("SECOND", ts(first_run), F.col("modified_on")) / period).cast("int") + 1
    candidates = o.select("order_uid", "modified_on", F.explode(F.array(k - 1, k, k + 1)).alias("run_no"))
    hits = candidates.join(schedule, "run_no").where((F.col("modified_on") >= F.col("mark")) & (F.col("modified_on") < F.col("run_time")))
    return hits.groupBy("order_uid").agg(F.count(F.lit(1)).cast("int").alias("reads"), F.to_date(F.min("run_time")).alias("first_run"))


def write_orders_jdbc(spark: SparkSession, tables_dir: str, url: str | None = None, table_name: str = "ORDER_TARGET", rows_per_query: int = 500) -> DataFrame:
    """Writes the order table to an SQL database in batches of ``rows_per_query`` rows and reads it back.

    Without ``url`` an in-memory Derby database inside this JVM is used
    (embedded, no server); on a cluster pass the URL of a shared database.
    The read-back is split into ``order_date`` ranges (bounds from a one-row
    aggregate), one connection per range, instead of one task reading all rows.
    """
    src = orders(spark, tables_dir)
    if url is None and not spark.sparkContext.master.startswith("local["):
        raise ValueError("pass the url of a database that all executors reach")
    url = url or f"jdbc:derby:memory:loadwright_{uuid.uuid4().hex[:12]};create=true"
    driver = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    write_jdbc_batches(src, url, table_name, rows_per_query, mode="overwrite", properties=driver)
    bounds = src.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).collect()[0]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if bounds["lo"] is not None and bounds["lo"] < bounds["hi"]:
        back = read_jdbc(spark, url, table_name, driver, partition_column="order_date", lower_bound=str(bounds["lo"]),
                         upper_bound=str(bounds["hi"]), num_partitions=partitions, ntz=True)
    else:
        back = read_jdbc(spark, url, table_name, driver, ntz=True)
    lower = {c.lower(): c for c in back.columns}
    return back.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in src.schema.fields])


# Reference SQL (DuckDB dialect) over views named like the tables.
CHECK_MARK_SQL = """
SELECT number, NOT (coalesce(total < 0, false) OR supplier_uid IS NULL) AS is_valid,
  list_filter([CASE WHEN total < 0 THEN 'negative_total' END, CASE WHEN supplier_uid IS NULL THEN 'no_supplier' END], lambda x: x IS NOT NULL) AS failed_checks
FROM order_target
"""

CHECK_REMOVE_SQL = """
SELECT number, removed_by IS NULL AS kept, removed_by FROM (
  SELECT number, CASE WHEN total < 0 THEN 'negative_total' WHEN supplier_uid IS NULL THEN 'no_supplier' END AS removed_by FROM order_target)
"""

CHECK_REPORT_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE total < 0) AS neg,
                  count(*) FILTER (WHERE NOT coalesce(total < 0, false) AND supplier_uid IS NULL) AS nos,
                  count(*) FILTER (WHERE NOT coalesce(total < 0, false) AND supplier_uid IS NOT NULL) AS kept FROM order_target)
SELECT 'negative_total' AS check_name, neg AS failures, (neg > 0 OR kept = 0) AS stop FROM c
UNION ALL SELECT 'no_supplier', nos, (neg > 0 OR kept = 0) FROM c
"""

RUN_SQL_CHECKS_SQL = """
WITH m AS (
  SELECT 'no_supplier' AS check_name, number FROM order_target WHERE supplier_uid IS NULL
  UNION ALL SELECT 'no_total', number FROM order_target WHERE total IS NULL
  UNION ALL SELECT 'negative_total', number FROM order_target WHERE total < 0)
SELECT check_name, number, 'Order ' || number || ' failed ' || check_name AS message, (SELECT count(*) > 0 FROM m) AS stop_flow FROM m
"""

LOOKUP_SCALAR_SQL = """
SELECT number, (SELECT min(uid) FROM partners WHERE partner_no = 'K-100000') AS default_partner_uid FROM order_target
"""

PAGINATE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY modified_on DESC, order_uid) AS INTEGER) AS row_no, order_uid, number, modified_on FROM (
  SELECT * FROM order_target ORDER BY modified_on DESC, order_uid LIMIT 50 OFFSET 100)
"""

SET_ADDITIONAL_COLUMNS_SQL = """
SELECT number, 'EUR' AS currency, upper(status) AS status, coalesce(number, '') || '/' || coalesce(status, '') AS label FROM order_target
"""

STAMP_RUN_IDS_SQL = """
SELECT number, 'run-A' AS flow_run_oid, 'step-A' AS step_run_oid FROM order_target WHERE modified_on >= TIMESTAMP '2026-06-01 00:00:00'
"""

SQL_TRANSFORM_SQL = """
SELECT o.number, p.partner_no, 'run-B' AS run_id FROM order_target o JOIN partners p ON p.uid = o.supplier_uid
WHERE o.modified_on >= TIMESTAMP '2026-05-01 00:00:00'
"""

INCREMENTAL_ORDER_TRANSFER_SQL = """
SELECT *, TIMESTAMP '2026-06-30 23:00:00' AS next_mark FROM order_target WHERE modified_on >= TIMESTAMP '2026-06-01 00:00:00'
"""

INCREMENTAL_CATCH_UP_SQL = """
WITH runs AS (
  SELECT TIMESTAMP '2026-06-02 00:00:00' + to_days(CAST(k AS INTEGER)) AS run_time,
         CASE WHEN k = 0 THEN TIMESTAMP '2026-06-01 00:00:00' ELSE TIMESTAMP '2026-06-02 00:00:00' + to_days(CAST(k - 1 AS INTEGER)) - INTERVAL 60 MINUTE END AS mark
  FROM range(0, 30) t(k))
SELECT o.order_uid, CAST(count(*) AS INTEGER) AS reads, CAST(min(r.run_time) AS DATE) AS first_run
FROM order_target o JOIN runs r ON o.modified_on >= r.mark AND o.modified_on < r.run_time GROUP BY o.order_uid
"""

WRITE_ORDERS_JDBC_SQL = "SELECT * FROM order_target"

JSON_EXPORT_RECORD_SQL = """
SELECT o.number, json_object('Number', o.number, 'Date', strftime(o.order_date, '%Y-%m-%d'), 'Supplier', p.name,
  'Total', o.total, 'Open', coalesce(o.status = 'open', false))::VARCHAR AS record
FROM order_target o LEFT JOIN partners p ON p.uid = o.supplier_uid
"""
