"""A flow run with a run log: steps in sequence, marks, stop on error, one log row and notes per step.

Each step is a Python function that launches Spark jobs and reports its row
count, its new mark and its notes. The runner reads the step's last good mark
from the run log (a filtered read of a Parquet table), runs the step, and
appends the log row only after the step's output is written, so a mark is
never ahead of the data. Only these control values pass through the driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loadwright.operators.ordered import last_good_marks
from loadwright.operators.quality import group_errors
from loadwright.plans import order_imports, order_rules as R
from loadwright.session import new_work_dir
from loadwright.sources.tables import table

RUN_LOG_SCHEMA = (
    "oid string, step_oid string, flow_oid string, flow_run_oid string, flow_run_pos int, start_time timestamp_ntz, "
    "end_time timestamp_ntz, timeout_seconds int, result_count bigint, increment_value string, incremental_flag int, "
    "step_disabled_flag int, success_flag int, skipped_flag int, invalidated_flag int, error_flag int, "
    "error_message string, error_log_id string, modified_on timestamp_ntz"
)
NOTE_SCHEMA = "oid string, flow_run_oid string, step_run_oid string, ordering_id int, message string, message_type string, count_reads int, count_writes int, count_creates int, count_updates int, count_errors int, created_on timestamp_ntz"


@dataclass
class Note:
    message: str
    message_type: str = "info"
    reads: int | None = None
    writes: int | None = None
    creates: int | None = None
    updates: int | None = None
    errors: int | None = None


@dataclass
class StepContext:
    spark: SparkSession
    flow_run_oid: str
    step_run_oid: str
    last_mark: str | None
    now: dt.datetime
    outputs: dict = field(default_factory=dict)


@dataclass
class StepResult:
    result_count: int
    increment_value: str | None = None
    notes: list[Note] = field(default_factory=list)


@dataclass
class Step:
    """A step of a flow. ``oid`` is its stored id, under which the run log keeps its marks; without one it is made from the name."""

    name: str
    run: Callable[[StepContext], StepResult]
    incremental: bool = False
    stop_flow_on_error: bool = True
    timeout_seconds: int = 300
    oid: str | None = None


def _id(*parts: str) -> str:
    h = hashlib.md5("|".join(parts).encode("utf-8")).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def last_mark(run_log: DataFrame | None, step_oid: str) -> str | None:
    """The mark of the step's newest good run (one small filtered read)."""
    if run_log is None:
        return None
    rows = last_good_marks(run_log.where(F.col("step_oid") == step_oid)).select("mark").collect()
    return rows[0]["mark"] if rows else None


def run_flow(
    spark: SparkSession,
    flow_oid: str,
    steps: Sequence[Step],
    run_log_path: str,
    notes_path: str,
    flow_run_oid: str,
    history: DataFrame | None = None,
    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(),
    outputs: dict | None = None,
) -> DataFrame:
    """Runs ``steps`` in order and returns this run's rows of the run log.

    ``history`` is an earlier run log to take marks from besides the log at
    ``run_log_path``. A failing step is logged with its error; a stopping step
    ends the run. ``outputs`` receives what the steps pass on, such as the
    paths of the tables they wrote.
    """
    outputs = {} if outputs is None else outputs
    for pos, step in enumerate(steps, start=1):
        step_oid = step.oid or _id(flow_oid, step.name)
        step_run_oid = _id(flow_run_oid, step.name)
        logged = _read_or_none(spark, run_log_path)
        known = logged if history is None else (history.unionByName(logged) if logged is not None else history)
        mark = last_mark(known, step_oid) if step.incremental else None
        start = clock()
        ctx = StepContext(spark, flow_run_oid, step_run_oid, mark, start, outputs)
        error = None
        try:
            result = step.run(ctx)
        except Exception as exc:  # the failure is logged as the step's outcome
            error = f"{type(exc).__name__}: {exc}"
            result = StepResult(0, None, [Note(error, "error")])
        end = clock()
        row = (
            step_run_oid, step_oid, flow_oid, flow_run_oid, pos, start, end if error is None else end, step.timeout_seconds,
            int(result.result_count), result.increment_value if error is None else None, int(step.incremental), 0,
            int(error is None), 0, 0, int(error is not None), error, None, end,
        )
        notes = [
            (_id(step_run_oid, str(i)), flow_run_oid, step_run_oid, i, n.message, n.message_type, n.reads, n.writes, n.creates, n.updates, n.errors, end)
            for i, n in enumerate(result.notes)
        ]
        if notes:
            spark.createDataFrame(notes, NOTE_SCHEMA).write.mode("append").parquet(notes_path)
        spark.createDataFrame([row], RUN_LOG_SCHEMA).write.mode("append").parquet(run_log_path)
        if error is not None and step.stop_flow_on_error:
            break
    return spark.read.parquet(run_log_path).where(F.col("flow_run_oid") == flow_run_oid)


def order_import_steps(tables_dir: str, staging: str, orders: DataFrame | None = None, requests: DataFrame | None = None,
                       step_oids: Mapping[str, str] | None = None) -> list[Step]:
    """The order import as a flow: extract records incrementally, check them, load the order table, set request statuses.

    Bodies are parsed once, by the first step; the others work on its saved
    records. ``orders`` is the order table to update, by default the stored
    one; pass the table an earlier run wrote to continue from it. ``requests``
    limits the import to some order requests. ``step_oids`` maps the kinds of
    steps (E, T and L) to stored step ids. Each step writes a table below
    ``staging/<flow run>`` and puts its path into the outputs: ``records``,
    ``checked``, ``quarantine``, ``order_table`` and ``request_status``.
    """
    step_oids = step_oids or {}

    def save(ctx: StepContext, name: str, rows: DataFrame) -> DataFrame:
        path = f"{staging}/{ctx.flow_run_oid}/{name}"
        rows.write.parquet(path)
        ctx.outputs[name] = path
        return ctx.spark.read.parquet(path)

    def extract(ctx: StepContext) -> StepResult:
        changed = (R.order_requests(ctx.spark, tables_dir) if requests is None else requests).where(F.col("status") != R.CANCELED)
        if ctx.last_mark is not None:
            changed = changed.where(F.col("modified_on") >= F.lit(ctx.last_mark).cast("timestamp_ntz"))
        records = save(ctx, "records", R.all_request_records(changed))
        n, mark = records.agg(F.count_if("is_record"), F.date_format(F.max("modified_on"), "yyyy-MM-dd HH:mm:ss")).first()
        return StepResult(n, mark or ctx.last_mark, [Note(f"{n} order records read", "info", reads=n)])

    def check(ctx: StepContext) -> StepResult:
        records = ctx.spark.read.parquet(ctx.outputs["records"])
        checked = save(ctx, "checked", order_imports.check_records(records, table(ctx.spark, tables_dir, "partners")))
        quarantined = save(ctx, "quarantine", checked.where(F.col("is_record") & (F.size("reasons") > 0)).select(
            "request_oid", "position", "number", "reasons"))
        reasons = quarantined.select(F.lit(ctx.step_run_oid).alias("step_run_oid"), F.explode("reasons").alias("reason"))
        messages = group_errors(reasons.withColumn("message", F.concat(F.lit("Rejected: "), F.col("reason"))), ["step_run_oid"], "message")
        notes = [Note(r["message"] + (f" ({r['occurrences']} records)" if r["grouped"] else ""), "error", errors=int(r["occurrences"]))
                 for r in messages.collect()]
        return StepResult(quarantined.count(), None, notes)

    def load(ctx: StepContext) -> StepResult:
        before = table(ctx.spark, tables_dir, "order_target") if orders is None else orders
        checked = ctx.spark.read.parquet(ctx.outputs["checked"]).where("is_record")
        now = F.lit(ctx.now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        after = save(ctx, "order_table", order_imports.import_newer_orders(checked, before, ctx.flow_run_oid, now))
        n, written = after.agg(F.count(F.lit(1)), F.count_if(F.col("flow_run_oid") == ctx.flow_run_oid)).first()
        created = n - before.count()
        return StepResult(written, None, [Note(f"{written} orders written", "success", writes=written, creates=created, updates=written - created)])

    def set_status(ctx: StepContext) -> StepResult:
        statuses = save(ctx, "request_status", order_imports.request_statuses(ctx.spark.read.parquet(ctx.outputs["checked"])))
        changed = statuses.where(F.col("old_status") != F.col("new_status")).count()
        return StepResult(changed, None, [Note(f"{changed} request statuses changed", "info", writes=changed)])

    return [Step("extract order records", extract, incremental=True, oid=step_oids.get("E")), Step("check order records", check, oid=step_oids.get("T")),
            Step("load orders", load, oid=step_oids.get("L")), Step("set request status", set_status)]


def stored_steps(spark: SparkSession, tables_dir: str, flow_oid: str) -> dict[str, str]:
    """The id of a flow's first enabled step of each type."""
    steps = table(spark, tables_dir, "flow_steps").where((F.col("flow_oid") == flow_oid) & (F.col("disabled") == 0))
    first = steps.groupBy("type").agg(F.min_by("oid", F.struct("step_flow_sequence", "oid")).alias("oid"))
    return {r["type"]: r["oid"] for r in first.collect()}


def run_flow_with_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the order import flow once, from the marks of its stored steps, and returns the run-log rows it appended."""
    work = new_work_dir(spark, "flow-run")
    route = table(spark, tables_dir, "service_routes").where(F.col("route") == R.ORDER_ROUTE).select("flow_oid").first()
    flow_oid = route["flow_oid"] if route else _id("orders")
    steps = order_import_steps(tables_dir, f"{work}/staging", step_oids=stored_steps(spark, tables_dir, flow_oid))
    return run_flow(spark, flow_oid, steps, f"{work}/step_runs", f"{work}/step_notes", _id(flow_oid, work),
                    history=table(spark, tables_dir, "step_runs").select(*[c.split()[0] for c in RUN_LOG_SCHEMA.split(", ")]))
