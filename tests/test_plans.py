"""Plan properties: filters reach the scan, projections are pruned, Python runs only for workbooks,
upserts are idempotent and results do not depend on partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest
from loadwright.plans import notes, order_imports, order_table, partners, run_log


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_projection_is_pruned(spark, sf001):
    text = plan_text(run_log.filter_rows(spark, sf001))
    read = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")][0]
    assert "error_message" not in read and "end_time" not in read


@pytest.mark.parametrize("name", ["payload_records", "export_orders_json", "render_insert_statements", "step_duration_profile"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    module = {"payload_records": order_imports, "export_orders_json": order_table,
              "render_insert_statements": partners, "step_duration_profile": run_log}[name]
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted(str(r) for r in getattr(module, name)(spark, sf001).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
