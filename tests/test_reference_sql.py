"""Each report compared with its reference SQL run by DuckDB on the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from loadwright.plans import notes, run_log
from loadwright.plans import order_imports as OI
from loadwright.plans import order_history
from tests.sqlcompare import compare, duck

CASES = {
    "flow_run_summary": (run_log.flow_run_summary, run_log.FLOW_RUN_SUMMARY_SQL),
    "latest_flow_run": (run_log.latest_flow_run, run_log.LATEST_FLOW_RUN_SQL),
    "daily_run_stats": (run_log.daily_run_stats, run_log.DAILY_RUN_STATS_SQL),
    "flow_overview": (run_log.flow_overview, run_log.FLOW_OVERVIEW_SQL),
    "invalidate_runs": (run_log.invalidate_runs, run_log.INVALIDATE_RUNS_SQL),
    "rewind_marks_after_invalidation": (run_log.rewind_marks_after_invalidation, run_log.REWIND_MARKS_AFTER_INVALIDATION_SQL),
    "last_good_marks": (run_log.last_good_marks, run_log.LAST_GOOD_MARKS_SQL),
    "stale_incremental_steps": (run_log.stale_incremental_steps, run_log.STALE_INCREMENTAL_STEPS_SQL),
    "step_duration_profile": (run_log.step_duration_profile, run_log.STEP_DURATION_PROFILE_SQL),
    "aggregate": (run_log.aggregate, run_log.AGGREGATE_SQL),
    "related_columns": (run_log.related_columns, run_log.RELATED_COLUMNS_SQL),
    "related_aggregates": (run_log.related_aggregates, run_log.RELATED_AGGREGATES_SQL),
    "derive_columns": (run_log.derive_columns, run_log.DERIVE_COLUMNS_SQL),
    "filter_rows": (run_log.filter_rows, run_log.FILTER_ROWS_SQL),
    "read_table": (run_log.read_table, run_log.READ_TABLE_SQL),
    "evaluate_run_view": (run_log.evaluate_run_view, run_log.EVALUATE_RUN_VIEW_SQL),
    "incremental_by_query": (run_log.incremental_by_query, run_log.INCREMENTAL_BY_QUERY_SQL),
    "top_error_messages": (run_log.top_error_messages, run_log.TOP_ERROR_MESSAGES_SQL),
    "run_log_calendar": (run_log.run_log_calendar, run_log.RUN_LOG_CALENDAR_SQL),
    "flow_run_timeline": (run_log.flow_run_timeline, run_log.FLOW_RUN_TIMELINE_SQL),
}

ORDERED = {"read_table", "top_error_messages"}




CASES.update({
    name: (getattr(OI, name), getattr(OI, name.upper() + "_SQL"))
    for name in [
        "payload_records", "lookup_replace", "lookup_add", "duplicate_keys", "generate_ids", "supplier_lookup_misses",
        "replay_failed_requests", "order_payload_rejects", "order_import_outcomes", "load_counters", "import_order_payloads",
        "insert_or_update", "replace_rows", "insert_ignore", "cast_to_schema", "quarantine_invalid", "flatten_complex",
        "expand_attribute_group", "nested_child_rows", "validate_schema", "request_status_after_import", "import_job_run_log",
    ]
})


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, sf001, con):
    fn, sql = CASES[name]
    compare(fn(spark, sf001), con, sql, ordered=name in ORDERED)


@pytest.fixture(scope="module")
def odd_dir():
    import os

    from tests.conftest import data_dir

    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_tables(name, spark, odd_dir, odd_con):
    fn, sql = CASES[name]
    compare(fn(spark, odd_dir), odd_con, sql, ordered=name in ORDERED)
