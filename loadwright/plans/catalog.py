"""Reports over flows, steps, services and their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators import lineage as LN
from loadwright.operators.ordered import best_version as best
from loadwright.operators.runlog import aggregate_list as agg_list
from loadwright.sources.export import json_envelope as envelope, merge_envelopes as merge
from loadwright.sources.tables import table


def object_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table of a flow classed as extract, transform or load, with its level."""
    return LN.object_roles(table(spark, tables_dir, "flow_steps"))


def lineage_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage chart edges with levels: steps, inbound services and uploads, outbound services."""
    return LN.lineage_edges(
        table(spark, tables_dir, "flow_steps"), table(spark, tables_dir, "web_services"),
        table(spark, tables_dir, "service_routes"), table(spark, tables_dir, "file_flows"),
    )


def lineage_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All upstream tables of every table across flows, with the fewest steps between them."""
    steps = table(spark, tables_dir, "flow_steps")
    edges = steps.where(
        (F.col("type") != "G") & F.col("from_object_oid").isNotNull() & F.col("to_object_oid").isNotNull()
        & (F.col("from_object_oid") != F.col("to_object_oid"))
    ).select(F.col("from_object_oid").alias("from_oid"), F.col("to_object_oid").alias("to_oid"))
    return LN.lineage_closure(edges)


def best_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flow alias, the flow with the highest semantic version."""
    out = best(table(spark, tables_dir, "flows"), "alias", "version", "oid")
    return out.select("alias", F.col("oid").alias("flow_oid"), "version")


def aggregate_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web service: its distinct routes as sorted text, and its route count."""
    services = table(spark, tables_dir, "web_services").select(F.col("oid").alias("webservice_oid"))
    routes = table(spark, tables_dir, "service_routes")
    lists = agg_list(routes, ["webservice_oid"], "route", distinct=True, delimiter=", ", alias="routes")
    counts = routes.groupBy("webservice_oid").agg(F.count(F.lit(1)).alias("route_count"))
    out = services.join(lists, "webservice_oid", "left").join(counts, "webservice_oid", "left")
    return out.select("webservice_oid", "routes", F.coalesce("route_count", F.lit(0)).cast("bigint").alias("route_count"))


def json_envelope(spark: SparkSession, tables_dir: str, limit: int = 100, offset: int = 0) -> DataFrame:
    """Per flow, one document with paging values and its steps in order."""
    flows = table(spark, tables_dir, "flows").select(F.col("oid").alias("flow_oid"), "alias")
    steps = table(spark, tables_dir, "flow_steps")
    docs = envelope(
        steps, ["flow_oid"], ["step_flow_sequence", "oid"],
        F.struct("name", "type", "disabled"),
        {"limit": F.lit(limit).cast("int"), "offset": F.lit(offset).cast("int")},
    )
    out = flows.join(docs, "flow_oid", "left")
    empty = F.struct(
        F.lit(limit).cast("int").alias("limit"), F.lit(offset).cast("int").alias("offset"),
        F.array().cast("array<struct<name:string,type:string,disabled:int>>").alias("rows"),
    )
    return out.select("flow_oid", "alias", F.coalesce(F.col("doc"), empty).alias("doc"))


def merge_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two exports of the flows merged: step arrays concatenated, the later name wins."""
    flows = table(spark, tables_dir, "flows")
    steps = table(spark, tables_dir, "flow_steps")

    def names(where) -> DataFrame:
        picked = steps.where(where).groupBy("flow_oid").agg(
            F.array_sort(F.collect_list(F.struct("step_flow_sequence", "oid", "name"))).alias("__s")
        )
        return picked.select("flow_oid", F.transform("__s", lambda s: s["name"]).alias("steps"))

    first_steps = names(F.col("type").isin("E", "T"))
    first = flows.select(F.col("oid").alias("flow_oid"), "name").join(first_steps, "flow_oid", "left").withColumn(
        "steps", F.coalesce("steps", F.array().cast("array<string>"))
    )
    second = names(F.col("type") == "L").join(flows.select(F.col("oid").alias("flow_oid"), F.col("alias").alias("name")), "flow_oid", "inner")
    return merge(first, second.select("flow_oid", "name", "steps"), "flow_oid", ["steps"], ["name"]).select("flow_oid", "name", "steps")


# Reference SQL (DuckDB dialect) over views named like the tables.
_ROLES = """
WITH ends AS (
  SELECT flow_oid, type, from_object_oid AS object_oid, 'read' AS e FROM flow_steps WHERE type <> 'G'
  UNION ALL SELECT flow_oid, type, to_object_oid, 'write' FROM flow_steps WHERE type <> 'G'),
roles AS (
  SELECT flow_oid, object_oid,
    CASE WHEN bool_or(type = 'E' AND e = 'read') THEN 'E'
         WHEN bool_or(type = 'L' AND e = 'write') THEN 'L'
         WHEN bool_or(type = 'T' AND e = 'read') AND NOT bool_or(e = 'write') THEN 'L'
         ELSE 'T' END AS role
  FROM ends WHERE object_oid IS NOT NULL GROUP BY 1, 2),
leveled AS (SELECT *, CAST(CASE role WHEN 'E' THEN 1 WHEN 'L' THEN 3 ELSE 2 END AS INTEGER) AS level FROM roles)
"""

OBJECT_ROLES_SQL = _ROLES + "SELECT flow_oid, object_oid, role, level FROM leveled"

LINEAGE_EDGES_SQL = _ROLES + """,
steps AS (
  SELECT s.oid, s.flow_oid, s.from_object_oid, s.to_object_oid, a.level AS sl, b.level AS tl
  FROM flow_steps s LEFT JOIN leveled a ON a.flow_oid = s.flow_oid AND a.object_oid = s.from_object_oid
  LEFT JOIN leveled b ON b.flow_oid = s.flow_oid AND b.object_oid = s.to_object_oid WHERE s.type <> 'G'),
bounds AS (SELECT flow_oid, min(level) AS lo, max(level) AS hi FROM leveled GROUP BY 1),
svc AS (SELECT r.oid, r.flow_oid, w.flow_direction FROM service_routes r JOIN web_services w ON w.oid = r.webservice_oid)
SELECT DISTINCT * FROM (
  SELECT flow_oid, 'object' AS source_type, from_object_oid AS source_oid, 'object' AS target_type, to_object_oid AS target_oid,
         sl AS source_level, tl AS target_level, oid AS step_oid FROM steps WHERE sl IS NOT NULL AND tl IS NOT NULL
  UNION ALL
  SELECT s.flow_oid, 'object', s.to_object_oid, 'route', v.oid, b.hi, b.hi + 1, NULL
  FROM steps s JOIN bounds b ON b.flow_oid = s.flow_oid JOIN svc v ON v.flow_oid = s.flow_oid AND v.flow_direction = 'OUT' WHERE s.tl = b.hi
  UNION ALL
  SELECT s.flow_oid, 'route', v.oid, 'object', s.from_object_oid, b.lo - 1, b.lo, NULL
  FROM steps s JOIN bounds b ON b.flow_oid = s.flow_oid JOIN svc v ON v.flow_oid = s.flow_oid AND v.flow_direction = 'IN' WHERE s.sl = b.lo
  UNION ALL
  SELECT s.flow_oid, 'upload', f.oid, 'object', s.from_object_oid, b.lo - 1, b.lo, NULL
  FROM steps s JOIN bounds b ON b.flow_oid = s.flow_oid JOIN file_flows f ON f.flow_oid = s.flow_oid WHERE s.sl = b.lo)
"""

AGGREGATE_LIST_SQL = """
SELECT w.oid AS webservice_oid,
  (SELECT string_agg(DISTINCT route, ', ' ORDER BY route) FROM service_routes r WHERE r.webservice_oid = w.oid AND route IS NOT NULL) AS routes,
  (SELECT count(*) FROM service_routes r WHERE r.webservice_oid = w.oid) AS route_count
FROM web_services w
"""

BEST_VERSION_SQL = r"""
WITH v AS (
  SELECT oid, alias, version,
    CASE WHEN version IS NULL THEN 0 WHEN regexp_full_match(version, '[0-9]+(\.[0-9]+)*') THEN 2 ELSE 1 END AS klass,
    CASE WHEN regexp_full_match(version, '[0-9]+(\.[0-9]+)*')
         THEN list_transform(string_split(version, '.'), lambda p: CAST(p AS DECIMAL(38,0))) END AS parts FROM flows),
p AS (SELECT *, CASE WHEN parts IS NOT NULL THEN list_concat(parts, list_transform(range(greatest(0, 16 - len(parts))), lambda i: CAST(0 AS DECIMAL(38,0)))) END AS padded FROM v)
SELECT alias, oid AS flow_oid, version FROM (
  SELECT *, row_number() OVER (PARTITION BY alias ORDER BY klass DESC, padded DESC NULLS LAST, oid DESC) AS rn FROM p) WHERE rn = 1
"""

LINEAGE_CLOSURE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT from_object_oid AS f, to_object_oid AS t FROM flow_steps
  WHERE type <> 'G' AND from_object_oid IS NOT NULL AND to_object_oid IS NOT NULL AND from_object_oid <> to_object_oid),
n AS (SELECT count(DISTINCT x) AS c FROM (SELECT f AS x FROM e UNION SELECT t FROM e)),
paths(object_oid, upstream_oid, hops) AS (
  SELECT t, f, 1 FROM e
  UNION
  SELECT p.object_oid, e.f, p.hops + 1 FROM paths p JOIN e ON e.t = p.upstream_oid WHERE p.hops < (SELECT c FROM n))
SELECT object_oid, upstream_oid, CAST(min(hops) AS INTEGER) AS hops FROM paths GROUP BY 1, 2
"""
