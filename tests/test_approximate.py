"""Approximate aggregates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadwright.functions.values import month_start, seconds_between
from loadwright.plans import order_imports, order_rules as R, run_log
from loadwright.sources.payloads import payload_records
from loadwright.sources.tables import table


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def tables(request):
    import os

    from tests.conftest import data_dir

    return os.path.join(data_dir(), request.param)


def test_distinct_numbers_within_bounds(spark, tables):
    approx = {(r["route_oid"], r["month"]): (r["records"], r["distinct_numbers"])
              for r in order_imports.approx_distinct_numbers_per_route(spark, tables).collect()}
    recs = payload_records(table(spark, tables, "web_requests"), select=[
        "request_oid", "position", "route_oid", month_start(F.col("created_on")).alias("month"), R.number_text().alias("number")])
    exact = {(r["route_oid"], r["month"]): (r["n"], r["d"]) for r in
             recs.groupBy("route_oid", "month").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("number").alias("d")).collect()}
    assert approx.keys() == exact.keys()
    for k, (n, d) in exact.items():
        got_n, got_d = approx[k]
        assert got_n == n
        if d < 100:
            assert got_d == d
        else:
            assert abs(got_d - d) <= 0.05 * d


def test_duration_quantiles_within_rank_bounds(spark, tables):
    runs = table(spark, tables, "step_runs").where(F.col("end_time").isNotNull())
    durs = runs.select("step_oid", seconds_between(F.col("start_time"), F.col("end_time")).alias("d")).collect()
    by_step: dict = {}
    for r in durs:
        by_step.setdefault(r["step_oid"], []).append(r["d"])
    approx = {r["step_oid"]: r for r in run_log.approx_duration_quantiles(spark, tables).collect()}
    assert approx.keys() == by_step.keys()
    for step, values in by_step.items():
        values.sort()
        n = len(values)
        row = approx[step]
        assert row["finished"] == n
        tol = max(1, int(0.01 * n))
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            lo = sum(1 for v in values if v < row[col])
            hi = sum(1 for v in values if v <= row[col]) - 1
            target = q * n
            assert lo - tol <= target <= hi + tol + 1, (step, q, lo, hi, target)
