"""Jobs that write their results, run against the sf0.01 tables into fresh folders."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from loadwright.plans import jobs, order_imports, order_undo, run_log
from loadwright.sources.tables import read_current


def test_purge_job_writes_remaining_log(spark, sf001):
    out = tempfile.mkdtemp(prefix="purge-")
    deleted = jobs.purge_job(spark, sf001, out, batch=100)
    remaining = read_current(spark, f"{out}/web_requests")
    total = spark.read.parquet(f"{sf001}/web_requests.parquet").count()
    assert remaining.count() + deleted.count() == total
    assert 0 < deleted.count() <= 100
    more = jobs.purge_job(spark, sf001, out)  # goes on from the purged log
    assert read_current(spark, f"{out}/web_requests").count() + more.count() == total - 100


def test_view_errors_reach_the_caller(spark, sf001):
    with pytest.raises(ArithmeticException):
        jobs.check_run_view_job(spark, sf001)


def test_export_and_statement_files(spark, sf001):
    out = tempfile.mkdtemp(prefix="export-")
    n = jobs.export_pages_job(spark, sf001, out)
    docs = [json.loads(line) for line in spark.read.text(f"{out}/pages").toPandas()["value"]]
    assert len(docs) == n and all("rows" in d for d in docs)
    assert sum(len(d["rows"]) for d in docs) == spark.read.parquet(f"{sf001}/order_target.parquet").count()
    jobs.insert_statements_job(spark, sf001, out)
    lines = spark.read.text(f"{out}/partner_inserts").collect()
    assert all(line.value.startswith("INSERT INTO partner") and line.value.endswith(";") for line in lines)


def test_quarantine_and_kept_rejected(spark, sf001):
    out = tempfile.mkdtemp(prefix="quarantine-")
    to_load = jobs.quarantine_job(spark, sf001, out)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    total = order_imports.quarantine_invalid(spark, sf001).count()
    assert to_load.count() + quarantined.count() == total
    kept, rejected = jobs.check_remove_job(spark, sf001, out)
    assert kept + rejected == spark.read.parquet(f"{sf001}/order_target.parquet").count()
    jobs.affected_rows_csv_job(spark, sf001, out)
    assert spark.read.option("header", True).csv(f"{out}/affected_rows").count() > 0


def test_incremental_transfer_reads_from_the_stored_mark(spark, sf001):
    work = tempfile.mkdtemp(prefix="incr-")
    staging, log = f"{work}/staging", f"{work}/run_log"
    first = jobs.incremental_transfer_job(spark, sf001, staging, log, "step-x", "run-1", "2026-06-15 00:00:00").collect()[0]
    assert first["increment_value"] == "2026-06-14 23:00:00"
    second = jobs.incremental_transfer_job(spark, sf001, staging, log, "step-x", "run-2", "2026-07-01 00:00:00").collect()[0]
    orders = spark.read.parquet(f"{sf001}/order_target.parquet")
    expected = orders.where(F.col("modified_on") >= F.lit("2026-06-14 23:00:00").cast("timestamp_ntz")).count()
    assert second["result_count"] == expected
    assert first["result_count"] == orders.count()


def test_replay_imports_failed_requests_again(spark, sf001):
    out = tempfile.mkdtemp(prefix="replay-")
    written = jobs.replay_job(spark, sf001, out, "replay-1")
    before, after = spark.read.parquet(f"{sf001}/web_requests.parquet"), spark.read.parquet(written["web_requests"])
    replayed = spark.read.parquet(written["processing"])
    assert replayed.count() > 0 and {r["status"] for r in replayed.collect()} == {20}
    statuses = after.join(replayed.drop("status"), after["oid"] == replayed["request_oid"], "left_semi")
    assert {r["status"] for r in statuses.select("status").distinct().collect()} <= {70, 99}
    others = [df.join(replayed, df["oid"] == replayed["request_oid"], "left_anti").select("oid", "status") for df in (before, after)]
    assert after.count() == before.count() and others[0].exceptAll(others[1]).isEmpty()
    orders = spark.read.parquet(written["order_table"])
    records = order_imports.replay_failed_requests(spark, sf001)
    numbers = orders.where("flow_run_oid = 'replay-1'").select("number")
    assert numbers.count() > 0 and numbers.join(records, "number", "left_anti").isEmpty()


def test_import_log_counters_and_rewound_marks_are_stored(spark, sf001):
    out = tempfile.mkdtemp(prefix="log-")
    jobs.import_log_job(spark, sf001, f"{out}/runs", f"{out}/notes", "run-1", "step-1")
    run = spark.read.parquet(f"{out}/runs").first()
    counts = spark.read.parquet(f"{out}/notes").where("message_type = 'info'").first()
    assert run["success_flag"] == 1 and run["result_count"] == counts["count_writes"] == counts["count_creates"] + counts["count_updates"]
    jobs.load_counters_job(spark, sf001, f"{out}/notes", "run-2")
    stored = spark.read.parquet(f"{out}/notes").where("flow_run_oid = 'run-2'")
    assert stored.count() == order_imports.load_counters(spark, sf001).count()
    jobs.rewind_marks_job(spark, sf001, out, "2026-06-01 00:00:00")
    changed = spark.read.parquet(f"{out}/step_runs").agg(F.sum("invalidated_flag")).first()[0]
    before = spark.read.parquet(f"{sf001}/step_runs.parquet").agg(F.sum("invalidated_flag")).first()[0]
    report = run_log.rewind_marks_after_invalidation(spark, sf001)
    assert changed - before == report.agg(F.sum("invalidated_runs")).first()[0]


def test_undone_orders_take_valid_values(spark, sf001, tmp_path):
    undone = order_undo.undo_imports_job(spark, sf001, f"{tmp_path}/undo")
    restored = undone.where("request_oid is not null")
    after = spark.read.parquet(f"{tmp_path}/undo/order_target")
    assert 0 < restored.count() <= undone.count() < after.count() == spark.read.parquet(f"{sf001}/order_target.parquet").count()
    columns = ["order_uid", *order_undo.RESTORED]
    assert restored.select(columns).exceptAll(after.select(columns)).isEmpty()
