"""Reports and jobs over the step run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions.values import seconds_between, ts, whole_seconds_between
from loadwright.operators.filters import Condition, filter_rows as filter_conditions
from loadwright.operators.incremental import incremental_by_query as incremental_query
from loadwright.operators.lookups import ChildAggregate, Hop, related_aggregates as related_aggs, related_columns as related_cols
from loadwright.operators.mapping import derive_columns as derive
from loadwright.operators.ordered import last_good_marks as good_marks, lower_median
from loadwright.operators.quality import evaluate_view
from loadwright.operators import runlog as RL
from loadwright.sources.tables import read_table as read_projected, table

CLOCK = "2026-07-01 00:00:00"


def step_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "step_runs")


def flow_run_summary(spark: SparkSession, tables_dir: str, now: str = CLOCK) -> DataFrame:
    """Per flow run: step outcomes, validity, valid rows, times and greatest error message."""
    return RL.flow_run_summary(step_runs(spark, tables_dir), ts(now))


def latest_flow_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flow, the run owning the latest step start."""
    return RL.latest_flow_run(step_runs(spark, tables_dir))


def daily_run_stats(spark: SparkSession, tables_dir: str, now: str = CLOCK, days: int = 30) -> DataFrame:
    """Per start date over the last days: valid and invalid runs, rows and mean duration."""
    summary = RL.flow_run_summary(step_runs(spark, tables_dir), ts(now))
    return RL.daily_run_stats(summary, ts(now), days)


def flow_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flow: steps, disabled steps, routes and latest run."""
    return RL.flow_overview(
        table(spark, tables_dir, "flows"), table(spark, tables_dir, "flow_steps"),
        table(spark, tables_dir, "service_routes"), step_runs(spark, tables_dir),
    )


def invalidate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log with every flow's latest run invalidated."""
    runs = step_runs(spark, tables_dir)
    out = RL.invalidate_runs(runs, RL.latest_runs_scope(runs))
    return out.select("oid", "invalidated_flag")


def busiest_flow(runs: DataFrame) -> DataFrame:
    """The flow with most run-log rows (ties: greatest oid), as a one-row frame."""
    counts = runs.groupBy("flow_oid").agg(F.count(F.lit(1)).alias("__n"))
    return counts.agg(F.max(F.struct("__n", "flow_oid")).alias("__b")).select(F.col("__b.flow_oid").alias("flow_oid"))


def _busiest_flow_since(runs: DataFrame, since: str) -> tuple[DataFrame, DataFrame]:
    """The busiest flow's step runs, and the ids of its flow runs that started since a date."""
    of_flow = runs.join(F.broadcast(busiest_flow(runs)), "flow_oid", "left_semi")
    run_starts = of_flow.groupBy("flow_run_oid").agg(F.min("start_time").alias("__start"))
    return of_flow, run_starts.where(F.col("__start") >= ts(since)).select("flow_run_oid")


def rewound_run_log(spark: SparkSession, tables_dir: str, since: str = "2026-06-01 00:00:00") -> DataFrame:
    """The whole run log after the busiest flow's runs since a date are invalidated."""
    runs = table(spark, tables_dir, "step_runs")
    return RL.invalidate_runs(runs, _busiest_flow_since(runs, since)[1])


def rewind_marks_after_invalidation(spark: SparkSession, tables_dir: str, since: str = "2026-06-01 00:00:00") -> DataFrame:
    """Invalidate the busiest flow's runs started since a date; report each step's restored mark."""
    of_flow, scope = _busiest_flow_since(step_runs(spark, tables_dir), since)
    changed = RL.invalidate_runs(of_flow, scope)
    before = of_flow.select("oid", F.col("invalidated_flag").alias("__was"))
    flagged = changed.join(before, "oid").withColumn("__new", (F.col("invalidated_flag") == 1) & (F.col("__was") != 1))
    good = (F.col("success_flag") == 1) & (F.col("invalidated_flag") == 0)
    per_step = flagged.groupBy("step_oid").agg(
        F.max(F.when(good, F.struct("start_time", "oid", "increment_value"))).alias("__best"),
        F.count_if("__new").alias("invalidated_runs"),
    )
    return per_step.select("step_oid", F.col("__best.increment_value").alias("mark"), "invalidated_runs")


def last_good_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step, the mark of its newest successful, non-invalidated run."""
    return good_marks(step_runs(spark, tables_dir))


def stale_incremental_steps(spark: SparkSession, tables_dir: str, now: str = CLOCK, max_age_days: int = 7) -> DataFrame:
    """Incremental steps whose last good mark is older than ``max_age_days`` or missing."""
    steps = table(spark, tables_dir, "flow_steps")
    cfg = F.try_parse_json(F.col("config_uxon"))
    incremental = steps.where(F.coalesce(F.try_variant_get(cfg, "$.incremental", "boolean"), F.lit(False))
                              & (F.schema_of_variant(F.try_variant_get(cfg, "$.incremental", "variant")) == "BOOLEAN"))
    marks = good_marks(step_runs(spark, tables_dir)).select(F.col("step_oid").alias("__s"), F.col("mark"))
    joined = incremental.join(marks, incremental["oid"] == marks["__s"], "left")
    mark = F.col("mark").try_cast("timestamp_ntz")
    stale = mark.isNull() | (mark < ts(now) - F.make_dt_interval(days=F.lit(max_age_days)))
    return joined.where(stale).select(F.col("oid").alias("step_oid"), "flow_oid", mark.alias("mark"))


def step_duration_profile(spark: SparkSession, tables_dir: str, now: str = CLOCK) -> DataFrame:
    """Per step: runs, errors, timeouts and exact duration statistics."""
    runs = step_runs(spark, tables_dir)
    dur = seconds_between(F.col("start_time"), F.col("end_time"))
    open_ = (F.col("success_flag") == 0) & F.col("end_time").isNull()
    deadline = F.col("start_time") + F.make_dt_interval(secs=F.col("timeout_seconds"))
    stats = runs.groupBy("step_oid").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("error_flag") == 1).alias("errors"),
        F.count_if(open_ & (deadline < ts(now))).alias("timed_out"),
        F.count_if(open_ & (deadline >= ts(now))).alias("running"),
        F.avg(dur).alias("mean_seconds"),
        F.max(dur).alias("max_seconds"),
    )
    finished = runs.where(F.col("end_time").isNotNull()).select("step_oid", "oid", dur.alias("__d"))
    medians = lower_median(finished, "step_oid", "__d", "oid").withColumnRenamed("__d", "median_seconds")
    return stats.join(medians, "step_oid", "left")


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step: finished runs and approximate median and 95th percentile of durations.

    ``percentile_approx`` keeps a bounded summary per group (accuracy 1000 ->
    rank error at most 0.1% of the count), so a hot step costs no more memory.
    """
    runs = step_runs(spark, tables_dir).where(F.col("end_time").isNotNull())
    dur = seconds_between(F.col("start_time"), F.col("end_time"))
    return runs.groupBy("step_oid").agg(
        F.count(F.lit(1)).alias("finished"),
        F.percentile_approx(dur, [0.5, 0.95], 1000).alias("__q"),
    ).select("step_oid", "finished", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))


def aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped SUM, COUNT, COUNT_IF, AVG, MIN and MAX per flow."""
    return RL.aggregate(step_runs(spark, tables_dir), ["flow_oid"], {
        "runs": F.count(F.lit(1)),
        "errors": F.count_if(F.col("error_flag") == 1),
        "rows_sum": F.sum("result_count").cast("bigint"),
        "rows_avg": F.avg("result_count"),
        "first_start": F.min("start_time"),
        "last_end": F.max("end_time"),
    })


def related_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each step run with its step's name and its flow's alias, following two relations."""
    runs = step_runs(spark, tables_dir).select("oid", "step_oid")
    steps = table(spark, tables_dir, "flow_steps")
    flows = table(spark, tables_dir, "flows")
    out = related_cols(runs, [
        Hop(steps, "step_oid", "oid", {"name": "step_name", "flow_oid": "__step_flow"}),
        Hop(flows, "__step_flow", "oid", {"alias": "flow_alias"}),
    ])
    return out.select("oid", "step_name", "flow_alias")


def related_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flow: its steps, its run-log rows and their result counts, each child aggregated on its own."""
    flows = table(spark, tables_dir, "flows").select(F.col("oid").alias("flow_oid"))
    out = related_aggs(flows, "flow_oid", [
        ChildAggregate(table(spark, tables_dir, "flow_steps"), "flow_oid", {"step_count": F.count(F.lit(1))}, {"step_count": 0}),
        ChildAggregate(step_runs(spark, tables_dir), "flow_oid",
                       {"step_runs": F.count(F.lit(1)), "rows_processed": F.sum("result_count").cast("bigint")},
                       {"step_runs": 0, "rows_processed": 0}),
    ])
    return out.select("flow_oid", F.col("step_count").cast("bigint"), F.col("step_runs").cast("bigint"), F.col("rows_processed").cast("bigint"))


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log with a duration in whole seconds and a readable label."""
    out = derive(step_runs(spark, tables_dir), {
        "duration_seconds": whole_seconds_between(F.col("start_time"), F.col("end_time")),
        "label": "concat('pos ', flow_run_pos, ': ', CASE error_flag WHEN 1 THEN 'error' ELSE 'ok' END)",
    })
    return out.select("oid", "duration_seconds", "label")


RUN_FILTER = [
    Condition("success_flag", "==", 1),
    Condition("timeout_seconds", "in", (300, 600)),
    Condition("increment_value", "not_null"),
    Condition("result_count", "between", (10, 1000)),
]


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-log rows meeting an AND group of equality, in-list, null test and range."""
    return filter_conditions(step_runs(spark, tables_dir), RUN_FILTER).select("oid", "result_count")


def read_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed step runs of June with their message, ordered by start then id."""
    return read_projected(
        step_runs(spark, tables_dir),
        columns=["oid", "step_oid", "start_time", "error_message"],
        where=(F.col("error_flag") == 1) & (F.col("start_time") >= ts("2026-06-01 00:00:00")) & (F.col("start_time") < ts("2026-07-01 00:00:00")),
        order_by=["start_time", "oid"],
    )


def evaluate_run_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the run-duration view, computing every column; no row if a value can't be computed.

    ``check_run_view_job`` fails with the error instead.
    """
    return evaluate_view(run_duration_view(spark, tables_dir), on_error="empty")


def run_duration_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration and rows a second of every finished run. Under strict arithmetic, a run of zero whole seconds is a division by zero."""
    finished = step_runs(spark, tables_dir).where(F.col("end_time").isNotNull())
    return finished.select(
        "oid", "result_count", whole_seconds_between(F.col("start_time"), F.col("end_time")).alias("duration_seconds"),
    ).withColumn("rows_per_second", F.col("result_count") / F.col("duration_seconds"))


def incremental_by_query(spark: SparkSession, tables_dir: str, last_mark: str | None = "2026-06-20 00:00:00") -> DataFrame:
    """Run-log rows between the last mark and the current one, taken as max(modified_on)."""
    runs = step_runs(spark, tables_dir)
    current = runs.agg(F.max("modified_on").alias("current_mark"))
    return incremental_query(runs, "modified_on", current, last_mark).select("oid", "current_mark")


def top_error_messages(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most frequent step error messages with the steps and flows they hit."""
    errors = step_runs(spark, tables_dir).where((F.col("error_flag") == 1) & F.col("error_message").isNotNull())
    per_msg = errors.groupBy(F.col("error_message").alias("message")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("step_oid").alias("steps"),
        F.count_distinct("flow_oid").alias("flows"),
        F.max("start_time").alias("last_seen"),
    )
    top = per_msg.orderBy(F.col("occurrences").desc(), F.col("message").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("occurrences").desc(), F.col("message").asc())).cast("int")).select(
        "rank", "message", "occurrences", "steps", "flows", "last_seen"
    )


# Reference SQL (DuckDB dialect) over views named like the tables: what the reports above compute.
_CLOCK_SQL = "TIMESTAMP '2026-07-01 00:00:00'"

FLOW_RUN_SUMMARY_SQL = f"""
SELECT flow_run_oid, flow_oid,
  count(*) AS steps_started,
  sum(success_flag + error_flag) AS steps_run,
  sum(error_flag) AS errors, sum(step_disabled_flag) AS steps_disabled, sum(skipped_flag) AS steps_skipped,
  sum(invalidated_flag) AS steps_invalidated,
  count(*) FILTER (WHERE success_flag = 0 AND end_time IS NULL AND start_time + to_seconds(timeout_seconds) >= {_CLOCK_SQL}) AS running,
  count(*) FILTER (WHERE success_flag = 0 AND end_time IS NULL AND start_time + to_seconds(timeout_seconds) < {_CLOCK_SQL}) AS timed_out,
  sum(success_flag + step_disabled_flag + skipped_flag - invalidated_flag) = count(*) AS valid,
  CASE WHEN sum(success_flag + step_disabled_flag + skipped_flag - invalidated_flag) = count(*) THEN coalesce(sum(result_count), 0) ELSE 0 END AS valid_rows,
  min(start_time) AS start_time, max(end_time) AS end_time,
  CAST(trunc(date_diff('microsecond', min(start_time), max(end_time)) / 1000000) AS BIGINT) AS duration_seconds,
  max(error_message) AS error_message
FROM step_runs GROUP BY flow_run_oid, flow_oid
"""

LATEST_FLOW_RUN_SQL = """
SELECT flow_oid, max(flow_run_oid) AS flow_run_oid, start_time
FROM (SELECT flow_oid, flow_run_oid, start_time, max(start_time) OVER (PARTITION BY flow_oid) AS m FROM step_runs)
WHERE start_time = m GROUP BY flow_oid, start_time
"""

DAILY_RUN_STATS_SQL = f"""
WITH runs AS (
  SELECT flow_run_oid, flow_oid, min(start_time) AS s, max(end_time) AS e,
         sum(success_flag + step_disabled_flag + skipped_flag) - sum(invalidated_flag) = count(*) AS valid,
         sum(result_count) AS rows_sum
  FROM step_runs GROUP BY flow_run_oid, flow_oid)
SELECT CAST(s AS DATE) AS day,
  count(*) FILTER (WHERE valid) AS valid_runs, count(*) FILTER (WHERE NOT valid) AS invalid_runs,
  coalesce(sum(CASE WHEN valid THEN rows_sum ELSE 0 END), 0) AS valid_rows,
  avg(trunc(date_diff('microsecond', s, e) / 1000000)) AS mean_duration_seconds
FROM runs WHERE s >= {_CLOCK_SQL} - INTERVAL 30 DAY GROUP BY 1
"""

FLOW_OVERVIEW_SQL = """
WITH latest AS (
  SELECT flow_oid, max(flow_run_oid) AS latest_run_oid
  FROM (SELECT flow_oid, flow_run_oid, start_time, max(start_time) OVER (PARTITION BY flow_oid) AS m FROM step_runs)
  WHERE start_time = m GROUP BY flow_oid)
SELECT f.oid AS flow_oid, f.alias, f.version,
  (SELECT count(*) FROM flow_steps s WHERE s.flow_oid = f.oid) AS steps,
  (SELECT count(*) FROM flow_steps s WHERE s.flow_oid = f.oid AND s.disabled = 1) AS disabled_steps,
  (SELECT count(*) FROM service_routes r WHERE r.flow_oid = f.oid) AS routes,
  l.latest_run_oid
FROM flows f LEFT JOIN latest l ON l.flow_oid = f.oid
"""

INVALIDATE_RUNS_SQL = """
WITH latest AS (
  SELECT flow_oid, max(flow_run_oid) AS run
  FROM (SELECT flow_oid, flow_run_oid, start_time, max(start_time) OVER (PARTITION BY flow_oid) AS m FROM step_runs)
  WHERE start_time = m GROUP BY flow_oid)
SELECT oid, CASE WHEN flow_run_oid IN (SELECT run FROM latest) THEN 1 ELSE invalidated_flag END AS invalidated_flag FROM step_runs
"""

REWIND_MARKS_AFTER_INVALIDATION_SQL = """
WITH busiest AS (SELECT flow_oid FROM step_runs GROUP BY flow_oid ORDER BY count(*) DESC, flow_oid DESC LIMIT 1),
runs AS (SELECT * FROM step_runs WHERE flow_oid = (SELECT flow_oid FROM busiest)),
scope AS (SELECT flow_run_oid FROM runs GROUP BY flow_run_oid HAVING min(start_time) >= TIMESTAMP '2026-06-01 00:00:00'),
changed AS (
  SELECT *, CASE WHEN flow_run_oid IN (SELECT flow_run_oid FROM scope) THEN 1 ELSE invalidated_flag END AS inv,
         (flow_run_oid IN (SELECT flow_run_oid FROM scope) AND invalidated_flag <> 1) AS newly FROM runs)
SELECT step_oid,
  arg_max(increment_value, (start_time, oid)) FILTER (WHERE success_flag = 1 AND inv = 0) AS mark,
  count(*) FILTER (WHERE newly) AS invalidated_runs
FROM changed GROUP BY step_oid
"""

LAST_GOOD_MARKS_SQL = """
SELECT step_oid, oid AS run_oid, increment_value AS mark, start_time FROM (
  SELECT *, row_number() OVER (PARTITION BY step_oid ORDER BY start_time DESC, oid DESC) AS rn
  FROM step_runs WHERE success_flag = 1 AND invalidated_flag = 0) WHERE rn = 1
"""

STALE_INCREMENTAL_STEPS_SQL = f"""
WITH marks AS (
  SELECT step_oid, increment_value FROM (
    SELECT *, row_number() OVER (PARTITION BY step_oid ORDER BY start_time DESC, oid DESC) AS rn
    FROM step_runs WHERE success_flag = 1 AND invalidated_flag = 0) WHERE rn = 1),
inc AS (SELECT oid, flow_oid FROM flow_steps
        WHERE json_valid(config_uxon) AND json_type(config_uxon::JSON, '$.incremental') = 'BOOLEAN'
          AND json_extract(config_uxon::JSON, '$.incremental')::BOOLEAN)
SELECT i.oid AS step_oid, i.flow_oid, TRY_CAST(m.increment_value AS TIMESTAMP) AS mark
FROM inc i LEFT JOIN marks m ON m.step_oid = i.oid
WHERE TRY_CAST(m.increment_value AS TIMESTAMP) IS NULL OR TRY_CAST(m.increment_value AS TIMESTAMP) < {_CLOCK_SQL} - INTERVAL 7 DAY
"""

STEP_DURATION_PROFILE_SQL = f"""
WITH d AS (SELECT *, date_diff('microsecond', start_time, end_time) / 1000000.0 AS dur,
                  success_flag = 0 AND end_time IS NULL AS open_, start_time + to_seconds(timeout_seconds) AS deadline FROM step_runs),
ranked AS (SELECT step_oid, dur, row_number() OVER (PARTITION BY step_oid ORDER BY dur, oid) - 1 AS i, count(*) OVER (PARTITION BY step_oid) AS n
           FROM d WHERE end_time IS NOT NULL),
med AS (SELECT step_oid, dur AS median_seconds FROM ranked WHERE i = (n - 1) // 2)
SELECT d.step_oid, count(*) AS runs, count(*) FILTER (WHERE error_flag = 1) AS errors,
  count(*) FILTER (WHERE open_ AND deadline < {_CLOCK_SQL}) AS timed_out,
  count(*) FILTER (WHERE open_ AND deadline >= {_CLOCK_SQL}) AS running,
  avg(dur) AS mean_seconds, max(dur) AS max_seconds, any_value(med.median_seconds) AS median_seconds
FROM d LEFT JOIN med ON med.step_oid = d.step_oid GROUP BY d.step_oid
"""

AGGREGATE_SQL = """
SELECT flow_oid, count(*) AS runs, count(*) FILTER (WHERE error_flag = 1) AS errors, sum(result_count) AS rows_sum,
  avg(result_count) AS rows_avg, min(start_time) AS first_start, max(end_time) AS last_end
FROM step_runs GROUP BY flow_oid
"""

RELATED_COLUMNS_SQL = """
SELECT r.oid, s.name AS step_name, f.alias AS flow_alias
FROM step_runs r LEFT JOIN flow_steps s ON s.oid = r.step_oid LEFT JOIN flows f ON f.oid = s.flow_oid
"""

RELATED_AGGREGATES_SQL = """
SELECT f.oid AS flow_oid,
  (SELECT count(*) FROM flow_steps s WHERE s.flow_oid = f.oid) AS step_count,
  (SELECT count(*) FROM step_runs r WHERE r.flow_oid = f.oid) AS step_runs,
  (SELECT coalesce(sum(result_count), 0) FROM step_runs r WHERE r.flow_oid = f.oid) AS rows_processed
FROM flows f
"""

DERIVE_COLUMNS_SQL = """
SELECT oid, CAST(trunc(date_diff('microsecond', start_time, end_time) / 1000000) AS BIGINT) AS duration_seconds,
  'pos ' || flow_run_pos || ': ' || CASE error_flag WHEN 1 THEN 'error' ELSE 'ok' END AS label
FROM step_runs
"""

FILTER_ROWS_SQL = """
SELECT oid, result_count FROM step_runs
WHERE success_flag = 1 AND timeout_seconds IN (300, 600) AND increment_value IS NOT NULL AND result_count BETWEEN 10 AND 1000
"""

READ_TABLE_SQL = """
SELECT oid, step_oid, start_time, error_message FROM step_runs
WHERE error_flag = 1 AND start_time >= TIMESTAMP '2026-06-01 00:00:00' AND start_time < TIMESTAMP '2026-07-01 00:00:00'
ORDER BY start_time, oid
"""

EVALUATE_RUN_VIEW_SQL = """
SELECT count(*) AS view_rows FROM step_runs WHERE end_time IS NOT NULL
HAVING count(*) FILTER (WHERE trunc(date_diff('microsecond', start_time, end_time) / 1000000) = 0) = 0
"""

INCREMENTAL_BY_QUERY_SQL = """
SELECT oid, (SELECT max(modified_on) FROM step_runs) AS current_mark FROM step_runs
WHERE modified_on > TIMESTAMP '2026-06-20 00:00:00' AND modified_on <= (SELECT max(modified_on) FROM step_runs)
"""

TOP_ERROR_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, message) AS INTEGER) AS rank, * FROM (
  SELECT error_message AS message, count(*) AS occurrences, count(DISTINCT step_oid) AS steps, count(DISTINCT flow_oid) AS flows,
         max(start_time) AS last_seen
  FROM step_runs WHERE error_flag = 1 AND error_message IS NOT NULL GROUP BY error_message)
ORDER BY occurrences DESC, message LIMIT 20
"""


def run_log_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days spanning the run log, each with the flow runs and step runs started that day.

    The span comes from the log itself (first to last start day); days without
    runs are kept with zero counts, which is what a daily dashboard needs.
    """
    from loadwright.sources.calendar import calendar_between

    runs = step_runs(spark, tables_dir)
    bounds = runs.agg(F.min("start_time").alias("first"), F.max("start_time").alias("last"))
    days = calendar_between(bounds, "first", "last")
    flow_starts = runs.groupBy("flow_run_oid").agg(F.to_date(F.min("start_time")).alias("__d")).groupBy("__d").agg(
        F.count(F.lit(1)).alias("flow_runs")
    )
    step_starts = runs.groupBy(F.to_date("start_time").alias("__d2")).agg(F.count(F.lit(1)).alias("step_runs"))
    out = days.join(flow_starts, days["date"] == flow_starts["__d"], "left").join(step_starts, days["date"] == step_starts["__d2"], "left")
    return out.select(
        "id", "date", "year", "month", "day", "quarter", "week_no", "weekday_no", "weekend_flag",
        F.coalesce("flow_runs", F.lit(0)).cast("bigint").alias("flow_runs"),
        F.coalesce("step_runs", F.lit(0)).cast("bigint").alias("step_runs"),
    )


RUN_LOG_CALENDAR_SQL = """
WITH b AS (SELECT CAST(min(start_time) AS DATE) AS f, CAST(max(start_time) AS DATE) AS l FROM step_runs),
d AS (SELECT CAST(unnest(generate_series(b.f, b.l, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
fr AS (SELECT CAST(min(start_time) AS DATE) AS d, flow_run_oid FROM step_runs GROUP BY flow_run_oid),
frc AS (SELECT d, count(*) AS n FROM fr GROUP BY d),
src AS (SELECT CAST(start_time AS DATE) AS d, count(*) AS n FROM step_runs GROUP BY 1)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS id, date, year(date) AS year, month(date) AS month, day(date) AS day,
  quarter(date) AS quarter, weekofyear(date) AS week_no, isodow(date) - 1 AS weekday_no,
  CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS weekend_flag,
  coalesce(frc.n, 0) AS flow_runs, coalesce(src.n, 0) AS step_runs
FROM d LEFT JOIN frc ON frc.d = d.date LEFT JOIN src ON src.d = d.date
"""


def flow_run_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step run, where it sits on its flow run's timeline: seconds from the run's first start, and its duration.

    The run starts are one aggregate joined back on the run id, so a flow with
    many runs is never gathered into one task. Unfinished steps have no duration.
    """
    runs = step_runs(spark, tables_dir)
    starts = runs.groupBy(F.col("flow_run_oid").alias("__run")).agg(F.min("start_time").alias("__run_start"))
    joined = runs.join(starts, runs["flow_run_oid"] == starts["__run"], "inner")
    return joined.select(
        "flow_run_oid", "flow_oid", F.col("oid").alias("step_run_oid"), "step_oid", "flow_run_pos",
        seconds_between(F.col("__run_start"), F.col("start_time")).alias("offset_seconds"),
        seconds_between(F.col("start_time"), F.col("end_time")).alias("duration_seconds"),
    )


FLOW_RUN_TIMELINE_SQL = """
SELECT r.flow_run_oid, r.flow_oid, r.oid AS step_run_oid, r.step_oid, r.flow_run_pos,
  date_diff('microsecond', s.st, r.start_time) / 1000000.0 AS offset_seconds,
  date_diff('microsecond', r.start_time, r.end_time) / 1000000.0 AS duration_seconds
FROM step_runs r JOIN (SELECT flow_run_oid, min(start_time) AS st FROM step_runs GROUP BY 1) s ON s.flow_run_oid = r.flow_run_oid
"""
