"""Objects imported by their declaration, and the settled request log."""

from __future__ import annotations

from pyspark.sql import functions as F

from loadwright.operators.declared import ImportObject, ObjectField, checked_records, latest_accepted
from loadwright.plans import order_lines, run_health


def test_declared_object_rejects_wrong_types_and_keeps_the_last_record(spark):
    partner = ImportObject((ObjectField("code", "Code", required=True), ObjectField("rank", "Rank", "integer")), ("code",))
    rows = spark.createDataFrame([(1, '{"Code":"a","Rank":1}'), (2, '{"Code":"a"}'), (3, '{"Code":"a","Rank":"x"}'), (4, '{"Rank":2}')],
                                 "seq int, body string").select("seq", F.parse_json("body").alias("record"))
    checked = checked_records(rows, "record", partner)
    assert {r.seq: r.reasons for r in checked.collect()} == {1: [], 2: [], 3: ["rank"], 4: ["code"]}
    assert [tuple(r) for r in latest_accepted(checked, partner, ["seq"]).collect()] == [("a", None)]


def test_line_import_job_writes_what_it_counts(spark, sf001, tmp_path):
    counts = order_lines.import_order_lines_job(spark, sf001, f"{tmp_path}/lines").first()
    assert counts.count_creates == order_lines.import_order_lines(spark, sf001).count() > 0 == counts.count_updates
    assert counts.count_errors == spark.read.parquet(f"{tmp_path}/lines/rejected_lines").count()
    assert counts.count_reads >= counts.count_creates + counts.count_errors
    lines = spark.read.parquet(f"{tmp_path}/lines/order_lines")
    others = lines.limit(1).withColumn("number", F.lit("only here"))
    again = order_lines.import_order_lines_job(spark, sf001, f"{tmp_path}/again", lines.limit(100).unionByName(others)).first()
    assert (again.count_updates, again.count_creates) == (100, counts.count_creates - 100)
    assert spark.read.parquet(f"{tmp_path}/again/order_lines").count() == lines.count() + 1


def test_settled_log_holds_the_new_statuses(spark, sf001, tmp_path):
    settled = {r.oid: r.new_status for r in run_health.settle_stuck_requests(spark, sf001).collect()}
    written = run_health.settle_stuck_requests_job(spark, sf001, f"{tmp_path}/requests")
    assert written.count() == spark.read.parquet(f"{sf001}/web_requests.parquet").count()
    assert {r.oid: r.status for r in written.select("oid", "status").collect() if r.oid in settled} == settled
