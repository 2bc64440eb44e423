"""Reference integrity and lookup-table quality reports over the flow tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.sources.tables import table

# Relations checked: (relation name, child table, child column, parent table, parent column).
RELATIONS = [
    ("step_runs.step_oid -> flow_steps.oid", "step_runs", "step_oid", "flow_steps", "oid"),
    ("step_runs.flow_oid -> flows.oid", "step_runs", "flow_oid", "flows", "oid"),
    ("flow_steps.flow_oid -> flows.oid", "flow_steps", "flow_oid", "flows", "oid"),
    ("step_notes.step_run_oid -> step_runs.oid", "step_notes", "step_run_oid", "step_runs", "oid"),
    ("web_requests.route_oid -> service_routes.oid", "web_requests", "route_oid", "service_routes", "oid"),
    ("service_routes.webservice_oid -> web_services.oid", "service_routes", "webservice_oid", "web_services", "oid"),
    ("service_routes.flow_oid -> flows.oid", "service_routes", "flow_oid", "flows", "oid"),
    ("file_uploads.file_flow_oid -> file_flows.oid", "file_uploads", "file_flow_oid", "file_flows", "oid"),
    ("order_target.supplier_uid -> partners.uid", "order_target", "supplier_uid", "partners", "uid"),
]


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per relation: child rows, rows with a reference, and references that find no parent row.

    Each relation is one left join of the child's reference column to the
    parent's distinct keys; rows are counted, never listed.
    """
    parts = []
    for name, child, ccol, parent, pcol in RELATIONS:
        keys = table(spark, tables_dir, parent).select(F.col(pcol).alias("__key")).distinct().withColumn("__hit", F.lit(True))
        c = table(spark, tables_dir, child).select(F.col(ccol).alias("__ref"))
        joined = c.join(keys, c["__ref"] == keys["__key"], "left")
        parts.append(joined.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("__ref").alias("with_reference"),
            F.count_if(F.col("__ref").isNotNull() & F.col("__hit").isNull()).alias("dangling"),
        ).select(F.lit(name).alias("relation"), "rows", "with_reference", "dangling"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def ambiguous_partner_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner numbers that are not a clean key: shared by several partners, or equal only after trimming and upper-casing.

    One row per normalised number (trimmed, upper-cased) with more than one
    partner or more than one spelling: the number, partners, spellings, and
    whether an exact spelling is itself shared by several partners.
    """
    p = table(spark, tables_dir, "partners").select("uid", "partner_no")
    per_spelling = p.groupBy("partner_no").agg(F.count(F.lit(1)).alias("__n"))
    norm = p.join(per_spelling, "partner_no").withColumn("normalized_no", F.upper(F.trim("partner_no")))
    out = norm.groupBy("normalized_no").agg(
        F.count(F.lit(1)).alias("partners"),
        F.count_distinct("partner_no").alias("spellings"),
        (F.max("__n") > 1).alias("exact_duplicate"),
    )
    return out.where((F.col("partners") > 1) | (F.col("spellings") > 1))


# Reference SQL (DuckDB dialect) over views named like the tables.
DANGLING_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS relation, count(*) AS rows, count(c.{ccol}) AS with_reference, "
    f"count(*) FILTER (WHERE c.{ccol} IS NOT NULL AND c.{ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS dangling "
    f"FROM {child} c"
    for name, child, ccol, parent, pcol in RELATIONS
)

AMBIGUOUS_PARTNER_NUMBERS_SQL = """
WITH s AS (SELECT partner_no, count(*) AS n FROM partners GROUP BY partner_no)
SELECT upper(trim(p.partner_no)) AS normalized_no, count(*) AS partners, count(DISTINCT p.partner_no) AS spellings,
  max(s.n) > 1 AS exact_duplicate
FROM partners p JOIN s ON s.partner_no = p.partner_no GROUP BY 1
HAVING count(*) > 1 OR count(DISTINCT p.partner_no) > 1
"""
