"""Lineage of tables across flows and its transitive closure.

The step table is scanned once: each step is exploded into its two ends and
the roles are conditional aggregates per (flow, object).
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.session import work_root

ROLE_LEVELS = {"E": 1, "T": 2, "L": 3}


def object_roles(steps: DataFrame) -> DataFrame:
    """Classifies each object of a flow as E (level 1), T (2) or L (3).

    First match wins: read by an E step gives E; written by an L step gives L;
    read by a T step and never written gives L; anything else gives T. Group
    steps and NULL objects are left out.
    """
    ends = steps.where(F.col("type") != "G").select(
        "flow_oid", "type",
        F.explode(F.array(
            F.struct(F.col("from_object_oid").alias("object_oid"), F.lit("read").alias("end")),
            F.struct(F.col("to_object_oid").alias("object_oid"), F.lit("write").alias("end")),
        )).alias("e"),
    ).select("flow_oid", "type", "e.object_oid", "e.end").where(F.col("object_oid").isNotNull())
    t, end = F.col("type"), F.col("end")
    agg = ends.groupBy("flow_oid", "object_oid").agg(
        F.count_if((t == "E") & (end == "read")).alias("__er"),
        F.count_if((t == "L") & (end == "write")).alias("__lw"),
        F.count_if((t == "T") & (end == "read")).alias("__tr"),
        F.count_if(end == "write").alias("__w"),
    )
    role = (
        F.when(F.col("__er") > 0, "E")
        .when(F.col("__lw") > 0, "L")
        .when((F.col("__tr") > 0) & (F.col("__w") == 0), "L")
        .otherwise("T")
    )
    level = F.when(role == "E", 1).when(role == "L", 3).otherwise(2)
    return agg.select("flow_oid", "object_oid", role.alias("role"), level.cast("int").alias("level"))


def lineage_edges(steps: DataFrame, services: DataFrame, routes: DataFrame, file_flows: DataFrame) -> DataFrame:
    """Edge list with levels.

    Step edges link classified objects; routes of OUT services follow steps
    writing to an object at the flow's top level; routes of IN services and
    file flows precede steps reading an object at the lowest level. Edges are
    distinct.
    """
    roles = object_roles(steps)
    real = steps.where(F.col("type") != "G").select("oid", "flow_oid", "from_object_oid", "to_object_oid")
    fr = roles.select(F.col("flow_oid").alias("__ff"), F.col("object_oid").alias("__fo"), F.col("level").alias("source_level"))
    to = roles.select(F.col("flow_oid").alias("__tf"), F.col("object_oid").alias("__to"), F.col("level").alias("target_level"))
    leveled = (
        real.join(fr, (real["flow_oid"] == fr["__ff"]) & (real["from_object_oid"] == fr["__fo"]), "left")
        .join(to, (real["flow_oid"] == to["__tf"]) & (real["to_object_oid"] == to["__to"]), "left")
        .select("oid", "flow_oid", "from_object_oid", "to_object_oid", "source_level", "target_level")
    )
    bounds = roles.groupBy(F.col("flow_oid").alias("__bf")).agg(F.min("level").alias("__min"), F.max("level").alias("__max"))
    step_edges = leveled.where(F.col("source_level").isNotNull() & F.col("target_level").isNotNull()).select(
        "flow_oid", F.lit("object").alias("source_type"), F.col("from_object_oid").alias("source_oid"),
        F.lit("object").alias("target_type"), F.col("to_object_oid").alias("target_oid"),
        "source_level", "target_level", F.col("oid").alias("step_oid"),
    )
    with_bounds = leveled.join(bounds, leveled["flow_oid"] == bounds["__bf"], "inner")
    svc = routes.join(services.select(F.col("oid").alias("__ws"), "flow_direction"), routes["webservice_oid"] == F.col("__ws"), "inner")
    out_routes = svc.where(F.col("flow_direction") == "OUT").select(F.col("flow_oid").alias("__rf"), F.col("oid").alias("__route"))
    in_routes = svc.where(F.col("flow_direction") == "IN").select(F.col("flow_oid").alias("__rf"), F.col("oid").alias("__route"))
    top = with_bounds.where(F.col("target_level") == F.col("__max"))
    outbound = top.join(out_routes, top["flow_oid"] == out_routes["__rf"], "inner").select(
        "flow_oid", F.lit("object").alias("source_type"), F.col("to_object_oid").alias("source_oid"),
        F.lit("route").alias("target_type"), F.col("__route").alias("target_oid"),
        F.col("__max").alias("source_level"), (F.col("__max") + 1).alias("target_level"), F.lit(None).cast("string").alias("step_oid"),
    )
    bottom = with_bounds.where(F.col("source_level") == F.col("__min"))
    inbound = bottom.join(in_routes, bottom["flow_oid"] == in_routes["__rf"], "inner").select(
        "flow_oid", F.lit("route").alias("source_type"), F.col("__route").alias("source_oid"),
        F.lit("object").alias("target_type"), F.col("from_object_oid").alias("target_oid"),
        (F.col("__min") - 1).alias("source_level"), F.col("__min").alias("target_level"), F.lit(None).cast("string").alias("step_oid"),
    )
    uploads_src = file_flows.select(F.col("flow_oid").alias("__uf"), F.col("oid").alias("__upload"))
    uploads = bottom.join(uploads_src, bottom["flow_oid"] == uploads_src["__uf"], "inner").select(
        "flow_oid", F.lit("upload").alias("source_type"), F.col("__upload").alias("source_oid"),
        F.lit("object").alias("target_type"), F.col("from_object_oid").alias("target_oid"),
        (F.col("__min") - 1).alias("source_level"), F.col("__min").alias("target_level"), F.lit(None).cast("string").alias("step_oid"),
    )
    edges = step_edges.unionByName(outbound).unionByName(inbound).unionByName(uploads)
    return edges.withColumns({"source_level": F.col("source_level").cast("int"), "target_level": F.col("target_level").cast("int")}).distinct()


def lineage_closure(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """All upstream objects of every object with the fewest hops (breadth-first, one join per hop).

    ``edges`` has ``from_oid`` and ``to_oid``. Each round extends the newest
    paths by one edge and keeps only pairs not seen before, so the loop ends
    after the longest shortest path; an object on a cycle reaches itself. The
    new pairs are checkpointed every round to keep plans short; the driver only
    learns whether there were any.
    """
    spark: SparkSession = edges.sparkSession
    if checkpoint:
        work_root(spark)
    e = edges.select(F.col("from_oid").alias("__from"), F.col("to_oid").alias("__to")).distinct()
    known = e.select(F.col("__to").alias("object_oid"), F.col("__from").alias("upstream_oid"), F.lit(1).alias("hops"))
    frontier = known
    if checkpoint:
        known = known.checkpoint()
        frontier = known
    while True:
        step = frontier.join(e, frontier["upstream_oid"] == e["__to"], "inner").select(
            "object_oid", F.col("__from").alias("upstream_oid"), (F.col("hops") + 1).alias("hops")
        ).dropDuplicates(["object_oid", "upstream_oid"])
        new = step.join(known.select("object_oid", "upstream_oid"), ["object_oid", "upstream_oid"], "left_anti")
        new = new.checkpoint() if checkpoint else new.cache()
        if new.isEmpty():
            return known.withColumn("hops", F.col("hops").cast("int"))
        known = known.unionByName(new)
        frontier = new


def _missing_column(row: DataFrame, expression: str) -> str | None:
    """The first column that an SQL expression needs and the rows lack."""
    log = logging.getLogger("SQLQueryContextLogger")
    before, log.disabled = log.disabled, True  # a missing column is what is asked for here, no error to report
    try:
        row.selectExpr(expression)
    except AnalysisException as problem:
        if not (problem.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        return problem.getMessageParameters()["objectName"].split("`")[1]
    finally:
        log.disabled = before
    return None


def expression_columns(spark: SparkSession, expression: str, types: Mapping[str, str] | None = None) -> list[str]:
    """The columns that an SQL expression reads, as Spark's own analysis finds them.

    ``types`` names those of columns other than texts, where the expression needs one, such as an array; a wrong type is an error.
    """
    found: list[str] = []
    while True:
        row = spark.range(1).select(*[F.lit(None).cast((types or {}).get(c, "string")).alias(c) for c in found])
        name = _missing_column(row, expression)
        if name is None:
            return found
        found.append(name)


def column_lineage(steps: DataFrame, mapping: str = "mapping", types: Mapping[str, str] | None = None) -> DataFrame:
    """For each column, every column that it is derived from, in any number of steps.

    ``steps`` has ``from_object_oid``, ``to_object_oid`` and a map of target columns to SQL expressions over the
    source's columns; each different expression is analysed once. Gives ``object_oid``, ``column_name``, ``source_object_oid``,
    ``source_column``, ``hops`` (the fewest steps between them) and ``origin``: whether the source column itself comes
    from no column. A column on a cycle lists itself. ``types`` are as in ``expression_columns``.
    """
    spark = steps.sparkSession
    mapped = steps.select("from_object_oid", "to_object_oid", F.explode(mapping).alias("column_name", "expression"))
    expressions = [r[0] for r in mapped.select("expression").distinct().collect() if r[0] is not None]  # of a control table
    read = spark.createDataFrame([(e, expression_columns(spark, e, types)) for e in expressions], "expression string, columns array<string>")
    edges = mapped.join(read, "expression").withColumn("column", F.explode("columns")).select(
        F.struct(F.col("from_object_oid").alias("object"), "column").alias("from_oid"),
        F.struct(F.col("to_object_oid").alias("object"), F.col("column_name").alias("column")).alias("to_oid"),
    ).distinct()
    closure = lineage_closure(edges)
    derived = edges.select(F.col("to_oid").alias("upstream_oid"), F.lit(False).alias("origin")).distinct()
    return closure.join(derived, "upstream_oid", "left").select(
        F.col("object_oid.object").alias("object_oid"), F.col("object_oid.column").alias("column_name"),
        F.col("upstream_oid.object").alias("source_object_oid"), F.col("upstream_oid.column").alias("source_column"),
        "hops", F.coalesce("origin", F.lit(True)).alias("origin"),
    )
