"""Calendar, versions, marks, run-log clock edges and payload shapes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadwright.functions.values import ts
from loadwright.operators import runlog
from loadwright.operators.incremental import incremental_by_time
from loadwright.operators.ordered import best_version, last_good_marks
from loadwright.sources.calendar import date_dimension
from loadwright.sources.payloads import payload_records


def test_calendar_iso_week_and_weekday(spark):
    cal = {r["date"]: r for r in date_dimension(spark, "2021-01-03", 2, 2).collect()}
    row = cal[dt.date(2021, 1, 3)]
    assert (row["year"], row["week_no"], row["weekday_no"], row["weekend_flag"], row["id"]) == (2021, 53, 6, 1, 20210103)
    assert len(cal) == 5


def test_versions(spark):
    flows = spark.createDataFrame(
        [("a", "x", "1.9.0"), ("b", "x", "1.10.0"), ("c", "x", None), ("d", "y", None), ("e", "y", "beta"),
         ("f", "z", "2.0"), ("g", "z", "2.0.0"), ("h", "w", "2.0.1"), ("i", "w", "2.0")],
        "oid string, alias string, version string",
    )
    out = {r["alias"]: r["oid"] for r in best_version(flows, "alias", "version", "oid").collect()}
    assert out == {"x": "b", "y": "e", "z": "g", "w": "h"}


def test_mark_row_at_the_mark_is_read_again(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 10)), (2, dt.datetime(2026, 1, 9))], "id int, t timestamp_ntz")
    rows, nxt = incremental_by_time(df, "t", "2026-01-10 00:00:00", "2026-01-20 00:00:00", -60)
    assert [r["id"] for r in rows.collect()] == [1]
    assert spark.range(1).select(nxt.alias("m")).collect()[0]["m"] == dt.datetime(2026, 1, 19, 23, 0)


def _runs(spark, rows):
    schema = ("oid string, step_oid string, flow_oid string, flow_run_oid string, start_time timestamp_ntz, end_time timestamp_ntz, "
              "timeout_seconds int, success_flag int, error_flag int, step_disabled_flag int, skipped_flag int, invalidated_flag int, "
              "result_count long, increment_value string, error_message string")
    return spark.createDataFrame(rows, schema)


def test_invalidating_the_newest_run_restores_the_previous_mark(spark):
    runs = _runs(spark, [
        ("r1", "s", "f", "fr1", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 0, 1), 60, 1, 0, 0, 0, 0, 5, "m1", None),
        ("r2", "s", "f", "fr2", dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 2, 0, 1), 60, 1, 0, 0, 0, 0, 5, "m2", None),
    ])
    assert last_good_marks(runs).collect()[0]["mark"] == "m2"
    invalidated = runlog.invalidate_runs(runs, runlog.latest_runs_scope(runs))
    assert last_good_marks(invalidated).collect()[0]["mark"] == "m1"


def test_step_at_its_deadline_is_still_running_and_ties_pick_greater_run(spark):
    now = dt.datetime(2026, 1, 1, 1, 0)
    runs = _runs(spark, [
        ("r1", "s", "f", "fa", dt.datetime(2026, 1, 1, 0, 0), None, 3600, 0, 0, 0, 0, 0, 0, None, None),
        ("r2", "s", "f", "fb", dt.datetime(2026, 1, 1, 0, 0), None, 3599, 0, 0, 0, 0, 0, 0, None, None),
    ])
    summary = {r["flow_run_oid"]: (r["running"], r["timed_out"]) for r in runlog.flow_run_summary(runs, ts(now)).collect()}
    assert summary == {"fa": (1, 0), "fb": (0, 1)}
    assert runlog.latest_flow_run(runs).collect()[0]["flow_run_oid"] == "fb"


def test_payload_shapes(spark):
    # Made-up request bodies for the test: every shape the reader accepts or ignores.
    bodies = [
        ("arr", "application/json", '[{"Number":"1"},{"Number":"2"}]'),
        ("obj", "application/json", '{"Number":"3"}'),
        ("keyed", "application/json; charset=utf-8", '{"orders":[{"Number":"4"}]}'),
        ("keyed_obj", "application/json", '{"orders":{"Number":"5"}}'),
        ("empty", "application/json", "[]"),
        ("bad", "application/json", '[{"Number":'),
        ("plain", "text/plain", '[{"Number":"6"}]'),
        ("nulls", "application/json", '[{"Number":null,"Extra":1}, {"Date":"x"}]'),
        ("nobody", "application/json", None),
    ]
    df = spark.createDataFrame(bodies, "oid string, http_content_type string, http_body string")
    out = payload_records(df, select=["request_oid", "position", F.col("t.Number").alias("n"), F.col("f.Number").isNotNull().alias("has")])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("arr", 0, "1", True), ("arr", 1, "2", True), ("keyed", 0, "4", True), ("keyed_obj", 0, "5", True),
                   ("nulls", 0, None, True), ("nulls", 1, None, False), ("obj", 0, "3", True)]


def test_large_decimals_keep_their_digits(spark):
    body = '[{"Total": 12345678.9}, {"Total": 12.0}, {"Total": "1.5E7"}, {"Total": -98765432.25}]'
    df = spark.createDataFrame([("r", "application/json", body)], "oid string, http_content_type string, http_body string")
    got = {r["position"]: r["Total"] for r in payload_records(df).collect()}
    assert got == {0: "12345678.9", 1: "12.0", 2: "1.5E7", 3: "-98765432.25"}
