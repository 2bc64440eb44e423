"""Jobs that write their results: purge, export, SQL files, quarantine, kept/rejected rows and incremental transfers.

Each job writes below an output folder passed by the caller and returns what
it wrote (or the rows a report needs), so the same plans serve reports and
scheduled runs. Writes use new folders; nothing is rewritten in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loadwright.operators.incremental import incremental_by_time
from loadwright.operators.loads import update_from
from loadwright.operators.mapping import stamp_run_ids
from loadwright.operators.ordered import last_good_marks
from loadwright.operators.quality import evaluate_view, kept_rows, removed_rows
from loadwright.plans import notes, order_imports, order_rules as R, order_table, partners, request_log, run_log
from loadwright.plans.flow_runner import NOTE_SCHEMA, RUN_LOG_SCHEMA, order_import_steps, run_flow
from loadwright.sources.sqltext import write_statements
from loadwright.sources.tables import publish, read_current, table


def purge_job(spark: SparkSession, tables_dir: str, out_dir: str, today: str = request_log.TODAY, days_to_keep: int = 90,
              batch: int | None = None) -> DataFrame:
    """Publishes the request log without its expired rows in ``out_dir/web_requests`` and returns the deleted rows.

    The next purge goes on from there. Readers get the log in force from ``read_current``.
    """
    from loadwright.operators.loads import retention_cutoff, retention_purge
    from loadwright.functions.values import date

    log = read_current(spark, f"{out_dir}/web_requests")
    remaining, deleted = retention_purge(table(spark, tables_dir, "web_requests") if log is None else log, "created_on",
                                         retention_cutoff(date(today), days_to_keep), "oid", batch=batch)
    publish(remaining, f"{out_dir}/web_requests")
    return deleted


def check_run_view_job(spark: SparkSession, tables_dir: str) -> int:
    """Computes every column of the run-duration view; fails with the first calculation error, else returns the row count."""
    return evaluate_view(run_log.run_duration_view(spark, tables_dir)).first()[0]


def export_pages_job(spark: SparkSession, tables_dir: str, out_dir: str, limit: int = 1000) -> int:
    """Writes one JSON document per page of orders (nulls kept); returns the number of pages."""
    pages = order_table.export_orders_json(spark, tables_dir, limit).cache()
    try:
        order_table.write_pages(pages, f"{out_dir}/pages")
        return pages.count()
    finally:
        pages.unpersist()


def insert_statements_job(spark: SparkSession, tables_dir: str, out_dir: str, rows_per_query: int = 500) -> None:
    """Writes the partner INSERT statements as text files."""
    write_statements(partners.render_insert_statements(spark, tables_dir, rows_per_query), f"{out_dir}/partner_inserts")


def affected_rows_csv_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Exports every failing row number of every error or warning note as CSV (note_oid, row_number)."""
    rows = notes.affected_rows(spark, tables_dir)
    rows.select("note_oid", F.explode("row_numbers").alias("row_number")).write.option("header", True).csv(f"{out_dir}/affected_rows")


def quarantine_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Writes quarantined order records with reasons to their own table; returns the records to load."""
    flagged = order_imports.quarantine_invalid(spark, tables_dir).cache()
    flagged.where("quarantined").write.parquet(f"{out_dir}/quarantine")
    return flagged.where(~F.col("quarantined"))


def check_remove_job(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[int, int]:
    """Writes the orders kept by the row checks and those removed (with the removing check) to separate tables."""
    from loadwright.operators.quality import check_remove

    checked = check_remove(order_table.orders(spark, tables_dir), order_table.ORDER_CHECKS).cache()
    kept_rows(checked).write.parquet(f"{out_dir}/kept")
    removed_rows(checked).write.parquet(f"{out_dir}/rejected")
    k, r = spark.read.parquet(f"{out_dir}/kept").count(), spark.read.parquet(f"{out_dir}/rejected").count()
    checked.unpersist()
    return k, r


def incremental_transfer_job(spark: SparkSession, tables_dir: str, staging: str, run_log: str, step_oid: str, run_id: str,
                             now: str, offset_minutes: int = -60) -> DataFrame:
    """One incremental transfer of changed orders into staging.

    The last mark is read from the run log (newest good run of the step); the
    rows are appended to staging stamped with the run id; only then the run-log
    row carrying the next mark (clock plus offset) is appended. A failed write
    therefore leaves the old mark in place and the next run reads the rows again.
    """
    try:
        log = spark.read.parquet(run_log)
        marks = last_good_marks(log.where(F.col("step_oid") == step_oid)).collect()
        last = marks[0]["mark"] if marks else None
    except AnalysisException:
        last = None
    rows, next_mark = incremental_by_time(order_table.orders(spark, tables_dir), "modified_on", last, now, offset_minutes)
    stamped = stamp_run_ids(rows, run_id)
    stamped.write.mode("append").partitionBy("flow_run_oid").parquet(staging)
    written = spark.read.parquet(staging).where(F.col("flow_run_oid") == run_id).count()
    mark_text = spark.range(1).select(F.date_format(next_mark, "yyyy-MM-dd HH:mm:ss").alias("m")).collect()[0]["m"]
    started = dt.datetime.strptime(now, "%Y-%m-%d %H:%M:%S")
    row = (run_id + "/transfer", step_oid, "orders", run_id, 1, started, dt.datetime.now(), 300, written, mark_text, 1, 0, 1, 0, 0, 0,
           None, None, dt.datetime.now())
    spark.createDataFrame([row], RUN_LOG_SCHEMA).write.mode("append").parquet(run_log)
    return spark.read.parquet(run_log).where(F.col("flow_run_oid") == run_id)


class FlowStopped(RuntimeError):
    """Raised after a job has saved its messages, when its checks decide that the flow stops."""


def activity_import_job(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[int, int]:
    """Imports all uploaded activity workbooks: the staged ``activities`` of each upload, the ``activity_table``, the rows without an
    id in ``quarantine``, and in ``notes`` one error per unreadable upload.

    The workbooks are decoded once (cached) for all outputs. Returns (staged rows, notes).
    """
    from loadwright.plans.uploads import activity_sheet_rows, latest_activities, typed_activities, workbook_problems

    decoded, events = activity_sheet_rows(spark, tables_dir)
    decoded = decoded.cache()
    try:
        typed_activities(decoded, events).write.parquet(f"{out_dir}/activities")
        latest_activities(decoded, events, table(spark, tables_dir, "file_uploads")).write.parquet(f"{out_dir}/activity_table")
        staged = spark.read.parquet(f"{out_dir}/activities")
        staged.where("coalesce(activity_id, '') = ''").withColumn("reason", F.lit("no activity id")).write.parquet(f"{out_dir}/quarantine")
        workbook_problems(decoded).write.parquet(f"{out_dir}/notes")
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{out_dir}/activities").count(), spark.read.parquet(f"{out_dir}/notes").count()


def sql_checks_job(spark: SparkSession, tables_dir: str, out_dir: str) -> int:
    """Saves one message per offending row of every SQL check, then stops the flow when a check hit."""
    messages = order_table.run_sql_checks(spark, tables_dir)
    messages.write.parquet(f"{out_dir}/check_messages")
    saved = spark.read.parquet(f"{out_dir}/check_messages")
    if saved.where("stop_flow").limit(1).count() > 0:
        raise FlowStopped(f"{saved.count()} check messages saved; the flow stops")
    return saved.count()


def check_report_job(spark: SparkSession, tables_dir: str, out_dir: str) -> list:
    """Writes one note per check with its failure count; after all checks ran, stops the step when asked to."""
    report = order_table.check_report(spark, tables_dir)
    report.select(F.concat(F.col("check_name"), F.lit(": "), F.col("failures"), F.lit(" rows failed")).alias("message"),
                  F.when(F.col("failures") > 0, "warning").otherwise("info").alias("message_type"),
                  F.col("failures").cast("int").alias("count_errors"), "stop").write.parquet(f"{out_dir}/check_notes")
    notes_written = spark.read.parquet(f"{out_dir}/check_notes").collect()
    if any(r["stop"] for r in notes_written):
        raise FlowStopped("row checks failed; the step stops")
    return notes_written


def import_log_job(spark: SparkSession, tables_dir: str, run_log_path: str, notes_path: str, run_id: str, step_oid: str) -> None:
    """Appends what one full order import has to say to a stored run log: its run entry, and its notes under the same run id.

    An import that accepts no record is logged as failed.
    """
    entries = order_imports.import_job_run_log(spark, tables_dir).collect()  # one run and a few notes
    run, now = next(e for e in entries if e["entry"] == "run"), dt.datetime.now()
    notes = [(f"{run_id}/{i}", run_id, run_id, i, f"Rejected: {e['reason']} ({e['occurrences']} records)", "error", None, None, None, None, e["occurrences"], now)
             for i, e in enumerate(e for e in entries if e["entry"] == "note")]
    counts = (f"{run_id}/{len(notes)}", run_id, run_id, len(notes), "Order import", "info", run["reads"], run["creates"] + run["updates"],
              run["creates"], run["updates"], run["rejects"], now)
    spark.createDataFrame([*notes, counts], NOTE_SCHEMA).write.mode("append").parquet(notes_path)
    row = (run_id, step_oid, "orders", run_id, 1, now, now, 300, run["creates"] + run["updates"], None, 0, 0, int(run["success"]), 0, 0,
           int(not run["success"]), None if run["success"] else "no record accepted", None, now)
    spark.createDataFrame([row], RUN_LOG_SCHEMA).write.mode("append").parquet(run_log_path)


def load_counters_job(spark: SparkSession, tables_dir: str, notes_path: str, run_id: str) -> None:
    """Appends one note per order request with the records it read, created, updated and rejected."""
    counters = order_imports.load_counters(spark, tables_dir)
    counters.select(
        F.concat_ws("/", F.lit(run_id), "request_oid").alias("oid"), F.lit(run_id).alias("flow_run_oid"), F.lit(run_id).alias("step_run_oid"),
        F.lit(0).alias("ordering_id"), F.concat(F.lit("Request "), "request_oid").alias("message"), F.lit("info").alias("message_type"),
        *[F.col(c).cast("int").alias(f"count_{c}") for c in ("reads", "writes", "creates", "updates", "errors")],
        F.localtimestamp().alias("created_on"),
    ).write.mode("append").parquet(notes_path)


def replay_job(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str) -> dict[str, str]:
    """Imports the records of failed order requests again; returns the paths of the tables written.

    The requests are noted as being processed before the import starts. After it,
    ``web_requests`` is the next request log, where each has the status of its
    new import.
    """
    failed = R.order_requests(spark, tables_dir).where(F.col("status") == R.FAILED)
    failed.select(F.col("oid").alias("request_oid"), F.lit(R.PROCESSING).alias("status")).distinct().write.parquet(f"{out_dir}/processing")
    written: dict[str, str] = {"processing": f"{out_dir}/processing"}
    steps = order_import_steps(tables_dir, out_dir, requests=failed)
    log = run_flow(spark, "replay", steps, f"{out_dir}/step_runs", f"{out_dir}/step_notes", run_id, outputs=written)
    errors = [r["error_message"] for r in log.where("error_flag = 1").collect()]
    if errors:
        raise FlowStopped(errors[0])
    statuses = spark.read.parquet(written["request_status"]).select(F.col("request_oid").alias("oid"), F.col("new_status").alias("status"))
    written["web_requests"] = f"{out_dir}/web_requests"
    update_from(table(spark, tables_dir, "web_requests"), statuses, ["oid"], ["status"]).write.parquet(written["web_requests"])
    return written


def rewind_marks_job(spark: SparkSession, tables_dir: str, out_dir: str, since: str) -> None:
    """Writes the run log in which the busiest flow's runs since a date are invalidated, so that its steps read from older marks."""
    run_log.rewound_run_log(spark, tables_dir, since).write.parquet(f"{out_dir}/step_runs")


def invalidate_runs_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Writes the run log with every flow's latest run invalidated, as a new table."""
    from loadwright.operators import runlog

    runs = table(spark, tables_dir, "step_runs")
    runlog.invalidate_runs(runs, runlog.latest_runs_scope(runs)).write.parquet(f"{out_dir}/step_runs")
