"""Run-log analytics: summaries, latest runs, daily stats, invalidation.

Everything is one ``groupBy`` with conditional sums or a ``max`` of a struct,
which Spark combines map-side; one flow holding a large share of the log
therefore never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.values import whole_seconds_between
from loadwright.operators.ordered import newest_per_group


def aggregate(df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]) -> DataFrame:
    """Grouped SUM, COUNT, COUNT_IF, AVG, MIN, MAX."""
    return df.groupBy(*by).agg(*[c.alias(n) for n, c in aggregates.items()])


def aggregate_list(df: DataFrame, by: Sequence[str], column: str, distinct: bool = True, delimiter: str = ", ", alias: str = "list") -> DataFrame:
    """LIST / LIST_DISTINCT: values sorted by code point and joined; NULL when there are none."""
    values = F.collect_set(column) if distinct else F.collect_list(column)
    joined = F.array_join(F.array_sort(values), delimiter)
    return df.groupBy(*by).agg(F.when(F.size(values) > 0, joined).alias(alias))


def load_counters(changes: DataFrame, by: Sequence[str], op_col: str = "_op") -> DataFrame:
    """Audit row per load: reads, creates, updates, writes, deletes and errors from tagged rows.

    ``op_col`` holds create, update, delete or error for each row read.
    """
    op = F.col(op_col)
    return changes.groupBy(*by).agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_if(op == "create").alias("creates"),
        F.count_if(op == "update").alias("updates"),
        F.count_if(op.isin("create", "update")).alias("writes"),
        F.count_if(op == "delete").alias("deletes"),
        F.count_if(op == "error").alias("errors"),
    )


def _unfinished(now: Column) -> tuple[Column, Column]:
    open_ = (F.col("success_flag") == 0) & F.col("end_time").isNull()
    deadline = F.col("start_time") + F.make_dt_interval(secs=F.col("timeout_seconds"))
    return open_ & (deadline >= now), open_ & (deadline < now)


def flow_run_summary(step_runs: DataFrame, now: Column) -> DataFrame:
    """Per flow run: step counts by outcome, validity, valid rows, times and greatest error.

    A run is valid when success + disabled + skipped - invalidated equals the
    steps started; an unfinished step is running until start + timeout passes
    ``now`` and timed out after.
    """
    running, timed_out = _unfinished(now)
    s = F.sum
    agg = step_runs.groupBy("flow_run_oid", "flow_oid").agg(
        F.count(F.lit(1)).alias("steps_started"),
        s(F.col("success_flag") + F.col("error_flag")).cast("bigint").alias("steps_run"),
        s("error_flag").cast("bigint").alias("errors"),
        s("step_disabled_flag").cast("bigint").alias("steps_disabled"),
        s("skipped_flag").cast("bigint").alias("steps_skipped"),
        s("invalidated_flag").cast("bigint").alias("steps_invalidated"),
        F.count_if(running).alias("running"),
        F.count_if(timed_out).alias("timed_out"),
        s(F.col("success_flag") + F.col("step_disabled_flag") + F.col("skipped_flag") - F.col("invalidated_flag")).alias("__ok"),
        s("result_count").cast("bigint").alias("__rows"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.max("error_message").alias("error_message"),
    )
    valid = F.col("__ok") == F.col("steps_started")
    return agg.select(
        "flow_run_oid", "flow_oid", "steps_started", "steps_run", "errors", "steps_disabled", "steps_skipped",
        "steps_invalidated", "running", "timed_out", valid.alias("valid"),
        F.when(valid, F.coalesce(F.col("__rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("valid_rows"),
        "start_time", "end_time",
        whole_seconds_between(F.col("start_time"), F.col("end_time")).alias("duration_seconds"),
        "error_message",
    )


def latest_flow_run(step_runs: DataFrame) -> DataFrame:
    """Per flow, the run owning the latest step start; ties go to the greatest run id."""
    return newest_per_group(step_runs, ["flow_oid"], ["start_time", "flow_run_oid"], ["flow_run_oid", "start_time"])


def daily_run_stats(summary: DataFrame, now: Column, days: int = 30) -> DataFrame:
    """Per start date: valid and invalid runs, rows processed and mean duration, over the last ``days``."""
    since = now - F.make_dt_interval(days=F.lit(days))
    recent = summary.where(F.col("start_time") >= since)
    return recent.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count_if(F.col("valid")).alias("valid_runs"),
        F.count_if(~F.col("valid")).alias("invalid_runs"),
        F.sum("valid_rows").cast("bigint").alias("valid_rows"),
        F.avg("duration_seconds").alias("mean_duration_seconds"),
    )


def flow_overview(flows: DataFrame, steps: DataFrame, routes: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Per flow: steps, disabled steps, routes and the latest run."""
    step_counts = steps.groupBy(F.col("flow_oid").alias("__f1")).agg(
        F.count(F.lit(1)).alias("steps"), F.count_if(F.col("disabled") == 1).alias("disabled_steps")
    )
    route_counts = routes.groupBy(F.col("flow_oid").alias("__f2")).agg(F.count(F.lit(1)).alias("routes"))
    latest = latest_flow_run(step_runs).select(F.col("flow_oid").alias("__f3"), F.col("flow_run_oid").alias("latest_run_oid"))
    out = (
        flows.join(step_counts, flows["oid"] == step_counts["__f1"], "left")
        .join(route_counts, flows["oid"] == route_counts["__f2"], "left")
        .join(latest, flows["oid"] == latest["__f3"], "left")
    )
    return out.select(
        F.col("oid").alias("flow_oid"), "alias", "version",
        F.coalesce("steps", F.lit(0)).cast("bigint").alias("steps"),
        F.coalesce("disabled_steps", F.lit(0)).cast("bigint").alias("disabled_steps"),
        F.coalesce("routes", F.lit(0)).cast("bigint").alias("routes"),
        "latest_run_oid",
    )


def invalidate_runs(step_runs: DataFrame, scope: DataFrame, run_col: str = "flow_run_oid") -> DataFrame:
    """Flags every step run of the runs in ``scope`` as invalidated; other columns stay.

    ``scope`` holds the flow run ids to invalidate; it is made distinct before
    the join so rows are never multiplied.
    """
    hits = scope.select(F.col(run_col).alias("__scope")).distinct().withColumn("__hit", F.lit(True))
    joined = step_runs.join(hits, step_runs[run_col] == hits["__scope"], "left")
    flag = F.when(F.col("__hit"), F.lit(1)).otherwise(F.col("invalidated_flag")).cast(step_runs.schema["invalidated_flag"].dataType)
    return joined.withColumn("invalidated_flag", flag).select(*step_runs.columns)


def latest_runs_scope(step_runs: DataFrame, flows: DataFrame | None = None) -> DataFrame:
    """Scope of a flow's latest run, for ``invalidate_runs``; limited to ``flows`` when given."""
    latest = latest_flow_run(step_runs)
    if flows is not None:
        latest = latest.join(flows.select(F.col("flow_oid")), "flow_oid", "left_semi")
    return latest.select("flow_run_oid")


def stitched_record(df: DataFrame, by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group, the newest non-NULL value of each column, all columns in one pass.

    Each column is a ``max_by`` of the value over the ordering, taken only
    where the value is present.
    """
    order = F.struct(*[F.col(c) for c in order_by])
    return df.groupBy(*by).agg(*[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in columns])
