"""Runs to repeat because they worked on data that was invalidated later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.run_origins import runs_on_bad_data
from loadwright.sources.tables import table


def runs_on_invalidated_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid step run whose input came from an invalidated run, directly or through other steps of any flow.

    A run reads its step's source table when it starts and writes the target table when it ends. ``source_oid`` is the nearest
    invalidated run, ``hops`` how many steps back it lies.
    """
    steps = table(spark, tables_dir, "flow_steps").select(
        F.col("oid").alias("step_oid"), F.col("from_object_oid").alias("reads"), F.col("to_object_oid").alias("writes"))
    done = table(spark, tables_dir, "step_runs").where("success_flag = 1 and end_time >= start_time")
    runs = done.join(steps, "step_oid").select("oid", "reads", "writes", "start_time", "end_time", (F.col("invalidated_flag") == 1).alias("bad"))
    tainted = runs_on_bad_data(runs)
    named = table(spark, tables_dir, "step_runs").select("oid", "step_oid").join(tainted, "oid")
    return named.select("oid", "step_oid", F.col("source").alias("source_oid"), F.col("hops").cast("int").alias("hops"))


RUNS_ON_INVALIDATED_DATA_SQL = """
WITH RECURSIVE good AS (
  SELECT r.oid, r.step_oid, r.start_time, r.end_time, r.invalidated_flag = 1 AS bad, s.from_object_oid AS reads, s.to_object_oid AS writes
  FROM step_runs r JOIN flow_steps s ON s.oid = r.step_oid WHERE r.success_flag = 1 AND r.end_time >= r.start_time),
writes AS (SELECT writes AS object, end_time, max(oid) AS writer FROM good WHERE writes IS NOT NULL GROUP BY ALL),
links AS (
  SELECT g.oid, g.step_oid, w.writer FROM good g ASOF JOIN writes w ON g.reads = w.object AND g.start_time > w.end_time WHERE NOT g.bad),
tainted AS (
  SELECT l.oid, l.step_oid, l.writer AS source_oid, 1 AS hops FROM links l JOIN good g ON g.oid = l.writer WHERE g.bad
  UNION ALL
  SELECT l.oid, l.step_oid, t.source_oid, t.hops + 1 FROM tainted t JOIN links l ON l.writer = t.oid)
SELECT * FROM tainted
"""
