"""The flow runner: marks carried between runs, stop on error, one log row per executed step."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

from pyspark.sql import functions as F

from loadwright.plans import order_imports, order_rules as R
from loadwright.plans.flow_runner import Note, Step, StepResult, order_import_steps, run_flow


def _clock():
    ticks = itertools.count()
    return lambda: dt.datetime(2026, 7, 1) + dt.timedelta(seconds=next(ticks))


def test_marks_and_stop_on_error(spark):
    work = tempfile.mkdtemp(prefix="flow-")
    seen = []

    def extract(ctx):
        seen.append(ctx.last_mark)
        return StepResult(3, f"mark-{len(seen)}", [Note("read 3", reads=3)])

    def broken(ctx):
        raise RuntimeError("target unreachable")

    def never(ctx):
        raise AssertionError("must not run after a stopping error")

    steps = [Step("extract", extract, incremental=True), Step("load", broken), Step("report", never)]
    log, notes = f"{work}/log", f"{work}/notes"
    first = {r["flow_run_pos"]: r for r in run_flow(spark, "flow-1", steps, log, notes, "run-1", clock=_clock()).collect()}
    assert sorted(first) == [1, 2]
    assert (first[1]["success_flag"], first[1]["increment_value"]) == (1, "mark-1")
    assert (first[2]["error_flag"], first[2]["success_flag"]) == (1, 0)
    assert "target unreachable" in first[2]["error_message"]
    run_flow(spark, "flow-1", steps, log, notes, "run-2", clock=_clock())
    assert seen == [None, "mark-1"]
    assert spark.read.parquet(notes).where("message_type = 'error'").count() == 2


def test_second_run_reads_only_changes_and_equals_a_full_import(spark, sf001):
    work = tempfile.mkdtemp(prefix="flow-orders-")
    requests = R.order_requests(spark, sf001)
    middle = requests.agg(F.percentile_approx("modified_on", 0.5)).first()[0]
    logs = f"{work}/log", f"{work}/notes"

    def run(part, run_id, orders=None):
        outputs = {}
        steps = order_import_steps(sf001, f"{work}/staging", orders=orders, requests=part, step_oids={"E": "stored-step"})
        log = run_flow(spark, "flow-1", steps, *logs, run_id, outputs=outputs).orderBy("flow_run_pos").collect()
        assert [r["error_message"] for r in log] == [None] * 4
        return log, spark.read.parquet(outputs["order_table"])

    first, orders = run(requests.where(F.col("modified_on") <= middle), "run-1")
    second, orders = run(requests, "run-2", orders)
    assert first[0]["step_oid"] == "stored-step" and first[0]["increment_value"] == middle.strftime("%Y-%m-%d %H:%M:%S")
    full = order_imports.import_order_payloads(spark, sf001)
    assert second[0]["result_count"] < order_imports.checked_order_records(spark, sf001).count()
    columns = [c for c in full.columns if c not in ("flow_run_oid", "modified_on")]
    assert orders.count() == full.count() and orders.select(columns).exceptAll(full.select(columns)).isEmpty()
