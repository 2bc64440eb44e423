"""Import of order lines: a second object taken from the order requests, described by a declaration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import json as J
from loadwright.operators.declared import ImportObject, ObjectField, checked_records, latest_accepted
from loadwright.operators.loads import split_creates_updates
from loadwright.plans import order_rules as R
from loadwright.sources.payloads import payload_records
from loadwright.sources.tables import table

ORDER_LINES = ImportObject(
    fields=(
        ObjectField("pos", "Pos", "integer", required=True),
        ObjectField("material", "Material"),
        ObjectField("qty", "Qty", "integer"),
        ObjectField("price", "Price", "number"),
    ),
    match=("number", "pos"),
)
ORDER = ("created_on", "request_oid", "position", "line_index")


def checked_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line of the importable requests with typed columns and the reasons to reject it."""
    requests = R.order_requests(spark, tables_dir).where(F.col("status") != R.CANCELED)
    records = payload_records(requests, select=[
        "request_oid", "position", "created_on", R.number_text().alias("number"),
        F.try_variant_get(F.col("f.Lines"), "$", "array<variant>").alias("lines")])
    lines = records.select("request_oid", "position", "created_on", "number", F.posexplode("lines").alias("line_index", "line"))
    return checked_records(lines.where(J.is_object(F.col("line"))), "line", ORDER_LINES)


def _with_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return lines.join(orders.select("number", "order_uid"), "number", "left").select(
        "number", "pos", "material", "qty", "price", "order_uid")


def import_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order line table after one import: per number and position the last accepted line, with its order's id."""
    return _with_order(latest_accepted(checked_order_lines(spark, tables_dir), ORDER_LINES, ORDER), table(spark, tables_dir, "order_target"))


def import_order_lines_job(spark: SparkSession, tables_dir: str, output_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Writes ``order_lines``, ``rejected_lines`` and a log entry in ``step_notes`` below a new folder, and returns the entry.

    ``current`` is the line table so far, empty if None; imported lines replace those of their number and position. The entry counts lines
    read and rejected, and rows created and updated. Bodies are parsed once: the checked lines are saved first and all outputs come from them.
    """
    checked_order_lines(spark, tables_dir).write.parquet(f"{output_dir}/checked_lines")
    checked = spark.read.parquet(f"{output_dir}/checked_lines")
    checked.where(F.size("reasons") > 0).write.parquet(f"{output_dir}/rejected_lines")
    imported = _with_order(latest_accepted(checked, ORDER_LINES, ORDER), table(spark, tables_dir, "order_target"))
    before = imported.limit(0) if current is None else current
    tagged = split_creates_updates(imported, before, ["number", "pos"], op_col="op")
    tagged.unionByName(before.join(imported, ["number", "pos"], "left_anti").withColumn("op", F.lit("keep"))).write.parquet(f"{output_dir}/imported_lines")
    lines = spark.read.parquet(f"{output_dir}/imported_lines")
    lines.drop("op").write.parquet(f"{output_dir}/order_lines")
    written = lines.agg(F.count_if(F.col("op") == "create").alias("count_creates"), F.count_if(F.col("op") == "update").alias("count_updates"))
    read = checked.agg(F.count(F.lit(1)).alias("count_reads"), F.count_if(F.size("reasons") > 0).alias("count_errors"))
    row = {**read.first().asDict(), **written.first().asDict()}
    note = {"message": "Order line import", "message_type": "info", **row, "count_writes": row["count_creates"] + row["count_updates"]}
    entry = spark.createDataFrame([note], "message string, message_type string, " + ", ".join(f"{c} bigint" for c in note if c.startswith("count_")))
    entry.withColumn("created_on", F.localtimestamp()).write.parquet(f"{output_dir}/step_notes")
    return spark.read.parquet(f"{output_dir}/step_notes")


# Reference SQL (DuckDB dialect) over views named like the tables.
IMPORT_ORDER_LINES_SQL = R.ORDER_RECORDS_SQL.replace("{requests}", f"(SELECT * FROM {R.ORDER_ROUTE_REQUESTS_SQL} WHERE status <> 90)") + """,
ls AS (SELECT request_oid, position, created_on, number, CAST(json_extract(rec, '$.Lines[*]') AS JSON[]) AS a
       FROM records WHERE json_type(rec, '$.Lines') = 'ARRAY' AND NOT number_missing),
x AS (SELECT request_oid, position, created_on, number, unnest(a) AS l, generate_subscripts(a, 1) AS i FROM ls),
ok AS (SELECT *, CAST(l->>'Pos' AS BIGINT) AS pos FROM x
       WHERE json_type(l) = 'OBJECT' AND json_type(l, '$.Pos') IN ('UBIGINT', 'BIGINT')
         AND coalesce(json_type(l, '$.Qty'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT')
         AND coalesce(json_type(l, '$.Price'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')),
last AS (SELECT number, pos, arg_max(l, (created_on, request_oid, position, i)) AS l FROM ok GROUP BY number, pos)
SELECT last.number, pos, l->>'Material' AS material, CAST(l->>'Qty' AS BIGINT) AS qty, CAST(l->>'Price' AS DOUBLE) AS price, o.order_uid
FROM last LEFT JOIN order_target o ON o.number = last.number
"""
