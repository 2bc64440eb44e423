"""Health of the flows: outages of steps, steps behind their source, stuck requests, and log rows a database would refuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions.values import ts
from loadwright.operators.declared import ColumnRule, column_violations
from loadwright.operators.incremental import missed_by_daily_loads
from loadwright.sources.tables import table

CLOCK = "2026-07-01 00:00:00"
PROCESSING, FAILED, DONE = 20, 70, 99


def step_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outage of a step: failed runs with no good run between them, and when the step recovered.

    Failed runs belong together when the same good run follows them. It is
    searched within the step's day first; days without one take the first good
    run of a later day from a table of one row per step and day. A step with
    very many runs is thereby split by day.
    """
    runs = table(spark, tables_dir, "step_runs").where((F.col("error_flag") == 1) | (F.col("success_flag") == 1)).select(
        "step_oid", F.to_date("start_time").alias("day"), "start_time", "oid", "error_flag", "error_message",
        F.when(F.col("error_flag") == 0, F.struct("start_time", "oid")).alias("good"))
    later_in_day = Window.partitionBy("step_oid", "day").orderBy("start_time", "oid").rowsBetween(1, Window.unboundedFollowing)
    later_days = Window.partitionBy("step_oid").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = runs.groupBy("step_oid", "day").agg(F.min("good").alias("first_good")).select(
        "step_oid", "day", F.min("first_good").over(later_days).alias("later_good"))
    failed = runs.withColumn("next_good", F.min("good").over(later_in_day)).where(F.col("error_flag") == 1)
    joined = failed.join(days, ["step_oid", "day"]).withColumn("next_good", F.coalesce("next_good", "later_good"))
    return joined.groupBy("step_oid", "next_good").agg(
        F.min(F.struct("start_time", "oid")).alias("first"),
        F.count(F.lit(1)).alias("failed_runs"),
        F.count_distinct("error_message").alias("messages"),
    ).select("step_oid", F.col("first.oid").alias("first_run_oid"), F.col("first.start_time").alias("started_at"), "failed_runs",
             F.col("next_good.start_time").alias("recovered_at"), "messages")


def steps_behind_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per enabled step that reads another table: its last read, the last load of that table, and whether it is behind."""
    steps = table(spark, tables_dir, "flow_steps").where(F.col("type") != "G")
    good = table(spark, tables_dir, "step_runs").where(
        (F.col("success_flag") == 1) & (F.col("invalidated_flag") == 0) & F.col("end_time").isNotNull())
    per_step = good.groupBy("step_oid").agg(F.max("start_time").alias("last_read"), F.max("end_time").alias("last_end"))
    loads = steps.select(F.col("oid").alias("step_oid"), F.col("to_object_oid").alias("from_object_oid")).join(per_step, "step_oid")
    loaded = loads.groupBy("from_object_oid").agg(F.max("last_end").alias("source_loaded"))
    readers = steps.where((F.col("disabled") == 0) & F.col("from_object_oid").isNotNull()
                          & ~F.col("from_object_oid").eqNullSafe(F.col("to_object_oid")))
    out = readers.select(F.col("oid").alias("step_oid"), "flow_oid", "from_object_oid").join(
        per_step.select("step_oid", "last_read"), "step_oid", "left").join(loaded, "from_object_oid", "left")
    behind = F.coalesce(F.col("source_loaded") > F.col("last_read"), F.col("source_loaded").isNotNull())
    return out.select("step_oid", "flow_oid", "last_read", "source_loaded", behind.alias("behind"))


def settle_stuck_requests(spark: SparkSession, tables_dir: str, now: str = CLOCK) -> DataFrame:
    """The final status of requests still marked as processing although no step of their flow run is running.

    Failed (70) when a step timed out or a stopping step had an error, else
    done (99). Requests without a run are left alone.
    """
    stuck = table(spark, tables_dir, "web_requests").where(F.col("status") == PROCESSING).select("oid", "flow_run_uid").distinct()
    steps = table(spark, tables_dir, "flow_steps").select(F.col("oid").alias("step_oid"), "stop_flow_on_error")
    runs = table(spark, tables_dir, "step_runs").withColumnRenamed("flow_run_oid", "flow_run_uid")
    runs = runs.join(stuck, "flow_run_uid", "left_semi").join(steps, "step_oid", "left")
    no_flag = F.greatest("success_flag", "error_flag", "skipped_flag", "step_disabled_flag") == 0
    unfinished = F.col("end_time").isNull() & no_flag
    in_time = F.col("start_time") + F.make_dt_interval(secs=F.col("timeout_seconds")) >= ts(now)
    stopped = (F.col("error_flag") == 1) & (F.coalesce("stop_flow_on_error", F.lit(1)) == 1)
    per_run = runs.groupBy("flow_run_uid").agg(
        F.bool_or(unfinished & in_time).alias("running"), F.bool_or((unfinished & ~in_time) | stopped).alias("failed"))
    return stuck.join(per_run.where(~F.col("running")), "flow_run_uid").select(
        "oid", "flow_run_uid", F.when(F.col("failed"), FAILED).otherwise(DONE).cast("int").alias("new_status"))


def settle_stuck_requests_job(spark: SparkSession, tables_dir: str, output_path: str, now: str = CLOCK) -> DataFrame:
    """Writes the request log with settled statuses to a new path, and returns it as written."""
    settled = settle_stuck_requests(spark, tables_dir, now).select("oid", "new_status")
    requests = table(spark, tables_dir, "web_requests")
    written = requests.join(settled, "oid", "left").withColumn("status", F.coalesce("new_status", "status")).select(*requests.columns)
    written.write.parquet(output_path)
    return spark.read.parquet(output_path)


# What the columns of the log database accept.
LOG_SCHEMA = {
    "step_runs": [
        ColumnRule("oid", uuid=True), ColumnRule("step_oid", uuid=True), ColumnRule("flow_oid", uuid=True),
        ColumnRule("flow_run_oid", uuid=True), ColumnRule("error_message", max_length=200),
        ColumnRule("error_log_id", max_length=10), ColumnRule("result_count", maximum=2147483647),
    ],
    "step_notes": [
        ColumnRule("oid", uuid=True), ColumnRule("flow_run_oid", uuid=True), ColumnRule("step_run_oid", uuid=True),
        ColumnRule("message", max_length=400), ColumnRule("message_code", max_length=10), ColumnRule("message_type", max_length=20),
    ],
}


def validate_log_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per value of the run log or its notes that the log database would refuse. Copies of a note count once."""
    runs, notes = (
        column_violations(table(spark, tables_dir, name), rules, ["oid"]).select(F.lit(name).alias("table_name"), "oid", "property", "rule")
        for name, rules in LOG_SCHEMA.items())
    return runs.unionByName(notes.distinct())


def late_arrivals(spark: SparkSession, tables_dir: str, first: str = "2026-01-02", last: str = "2026-07-01") -> DataFrame:
    """Log rows that daily incremental loads never read because they arrived late, and the offset that would have caught them."""
    names = ("step_runs", "web_requests")
    rows = [table(spark, tables_dir, n).select(F.lit(n).alias("table_name"), "oid", "modified_on").distinct() for n in names]
    arrived = rows[0].unionByName(rows[1]).join(table(spark, tables_dir, "arrivals"), ["table_name", "oid"])
    missed = missed_by_daily_loads(arrived, "modified_on", "landed_at", first, last)
    return missed.select("table_name", "oid", "modified_on", "landed_at", "missed_by", "offset_minutes")



# Reference SQL (DuckDB dialect) over views named like the tables.
STEP_INCIDENTS_SQL = """
WITH r AS (
  SELECT *, count(*) FILTER (WHERE error_flag = 0) OVER (PARTITION BY step_oid ORDER BY start_time, oid) AS series
  FROM step_runs WHERE error_flag = 1 OR success_flag = 1),
good AS (SELECT step_oid, series, start_time FROM r WHERE error_flag = 0)
SELECT f.step_oid, arg_min(f.oid, (f.start_time, f.oid)) AS first_run_oid, min(f.start_time) AS started_at, count(*) AS failed_runs,
  any_value(g.start_time) AS recovered_at, count(DISTINCT f.error_message) AS messages
FROM r f LEFT JOIN good g ON g.step_oid = f.step_oid AND g.series = f.series + 1
WHERE f.error_flag = 1 GROUP BY f.step_oid, f.series
"""

STEPS_BEHIND_SOURCE_SQL = """
WITH good AS (SELECT * FROM step_runs WHERE success_flag = 1 AND invalidated_flag = 0 AND end_time IS NOT NULL),
x AS (
  SELECT s.oid AS step_oid, s.flow_oid,
    (SELECT max(start_time) FROM good WHERE good.step_oid = s.oid) AS last_read,
    (SELECT max(g.end_time) FROM good g JOIN flow_steps l ON l.oid = g.step_oid
     WHERE l.type <> 'G' AND l.to_object_oid = s.from_object_oid) AS source_loaded
  FROM flow_steps s
  WHERE s.disabled = 0 AND s.type <> 'G' AND s.from_object_oid IS NOT NULL AND s.from_object_oid IS DISTINCT FROM s.to_object_oid)
SELECT *, source_loaded IS NOT NULL AND (last_read IS NULL OR source_loaded > last_read) AS behind FROM x
"""

SETTLE_STUCK_REQUESTS_SQL = """
WITH s AS (
  SELECT r.*, st.stop_flow_on_error AS stops,
    end_time IS NULL AND success_flag = 0 AND error_flag = 0 AND skipped_flag = 0 AND step_disabled_flag = 0 AS unfinished,
    start_time + to_seconds(timeout_seconds) >= TIMESTAMP '2026-07-01 00:00:00' AS in_time
  FROM step_runs r LEFT JOIN flow_steps st ON st.oid = r.step_oid)
SELECT q.oid, q.flow_run_uid,
  CAST(CASE WHEN bool_or((unfinished AND NOT in_time) OR (error_flag = 1 AND coalesce(stops, 1) = 1)) THEN 70 ELSE 99 END AS INTEGER) AS new_status
FROM (SELECT DISTINCT oid, flow_run_uid FROM web_requests WHERE status = 20) q JOIN s ON s.flow_run_oid = q.flow_run_uid
GROUP BY q.oid, q.flow_run_uid HAVING NOT bool_or(unfinished AND in_time)
"""

_UUID_SQL = "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'"

VALIDATE_LOG_SCHEMA_SQL = " UNION ALL ".join(
    [f"SELECT 'step_runs' AS table_name, oid, '{c}' AS property, 'format' AS rule FROM step_runs WHERE NOT regexp_full_match({c}, {_UUID_SQL})"
     for c in ("oid", "step_oid", "flow_oid", "flow_run_oid")]
    + [f"SELECT 'step_runs', oid, '{c}', 'maxLength' FROM step_runs WHERE length({c}) > {n}" for c, n in (("error_message", 200), ("error_log_id", 10))]
    + ["SELECT 'step_runs', oid, 'result_count', 'maximum' FROM step_runs WHERE result_count > 2147483647"]
    + [f"SELECT DISTINCT 'step_notes', oid, '{c}', 'format' FROM step_notes WHERE NOT regexp_full_match({c}, {_UUID_SQL})"
       for c in ("oid", "flow_run_oid", "step_run_oid")]
    + [f"SELECT DISTINCT 'step_notes', oid, '{c}', 'maxLength' FROM step_notes WHERE length({c}) > {n}"
       for c, n in (("message", 400), ("message_code", 10), ("message_type", 20))]
)

LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT 'step_runs' AS table_name, oid, modified_on FROM step_runs UNION SELECT 'web_requests', oid, modified_on FROM web_requests),
a AS (SELECT r.*, landed_at FROM r JOIN arrivals a ON a.oid = r.oid AND a.table_name = r.table_name),
loads AS (SELECT CAST(d AS TIMESTAMP) AS due, CAST(d AS TIMESTAMP) - INTERVAL 1 DAY AS mark FROM range(DATE '2026-01-02', DATE '2026-07-02', INTERVAL 1 DAY) t(d)),
first AS (SELECT a.oid, a.table_name, min(due) AS due FROM a JOIN loads ON due > landed_at GROUP BY ALL)
SELECT a.table_name, a.oid, modified_on, landed_at, CAST(f.due AS DATE) AS missed_by,
  CAST(ceil(epoch_us(f.due - INTERVAL 1 DAY - modified_on) / 60000000) AS BIGINT) AS offset_minutes
FROM a JOIN first f ON f.oid = a.oid AND f.table_name = a.table_name
WHERE NOT EXISTS (SELECT 1 FROM loads l WHERE landed_at < l.due AND (l.due = TIMESTAMP '2026-01-02' OR modified_on >= l.mark))
"""
