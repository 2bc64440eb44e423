"""Queries returning JSON text or nested rows, compared by value with DuckDB."""

from __future__ import annotations

import json

import pytest

from loadwright.plans import catalog, order_imports, order_rules, order_table
from tests.sqlcompare import duck


def _json_map(rows, key_cols, json_col):
    return {tuple(r[k] for k in key_cols): (json.loads(r[json_col]) if r[json_col] is not None else None) for r in rows}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    import os

    from tests.conftest import data_dir

    return os.path.join(data_dir(), request.param)


def test_json_export(spark, tables):
    got = _json_map(order_table.json_export(spark, tables).collect(), ["number"], "record")
    con = duck(tables)
    rows = con.sql(order_table.JSON_EXPORT_RECORD_SQL).fetchall()
    want = {(n,): json.loads(r) for n, r in rows}
    assert got.keys() == want.keys()
    for k in want:
        a, b = got[k], want[k]
        assert list(a) == ["Number", "Date", "Supplier", "Total", "Open"]
        assert {**a, "Total": None} == {**b, "Total": None}
        assert (a["Total"] is None) == (b["Total"] is None)
        if a["Total"] is not None:
            assert abs(float(a["Total"]) - float(b["Total"])) < 1e-9


def test_trace_source_rows(spark, tables):
    got = _json_map(order_imports.trace_source_rows(spark, tables).collect(), ["request_oid", "position"], "source")
    sql = order_rules.ORDER_RECORDS_SQL.replace("{requests}", "web_requests") + """
    SELECT request_oid, position, rec::VARCHAR AS source FROM records
    WHERE json_type(rec, '$.Date') IS NOT NULL AND json_type(rec, '$.Date') <> 'NULL' AND NOT date_ok
    """
    want = {(a, b): json.loads(c) for a, b, c in duck(tables).sql(sql).fetchall()}
    assert got == want


def test_export_pages(spark, tables):
    pages = sorted(order_table.export_orders_json(spark, tables).collect(), key=lambda r: r["page_offset"])
    numbers = [row["Number"] for p in pages for row in p["rows"]]
    want = [r[0] for r in duck(tables).sql("SELECT number FROM order_target ORDER BY number").fetchall()]
    assert numbers == want
    assert [p["page_offset"] for p in pages] == list(range(0, len(want), 1000))
    assert all(p["page_limit"] == 1000 and 0 < len(p["rows"]) <= 1000 for p in pages)


def test_envelopes(spark, tables):
    docs = {r["flow_oid"]: r["doc"] for r in catalog.json_envelope(spark, tables).collect()}
    con = duck(tables)
    steps = con.sql("SELECT flow_oid, name, type, disabled FROM flow_steps ORDER BY flow_oid, step_flow_sequence, oid").fetchall()
    flows = [r[0] for r in con.sql("SELECT oid FROM flows").fetchall()]
    assert sorted(docs) == sorted(flows)
    for f in flows:
        want = [(n, t, d) for fo, n, t, d in steps if fo == f]
        assert [(r["name"], r["type"], r["disabled"]) for r in docs[f]["rows"]] == want
        assert (docs[f]["limit"], docs[f]["offset"]) == (100, 0)
    merged = {r["flow_oid"]: (r["name"], list(r["steps"])) for r in catalog.merge_envelopes(spark, tables).collect()}
    names = dict(con.sql("SELECT oid, name FROM flows").fetchall())
    aliases = dict(con.sql("SELECT oid, alias FROM flows").fetchall())
    for f in flows:
        first = [n for fo, n, t, d in steps if fo == f and t in ("E", "T")]
        second = [n for fo, n, t, d in steps if fo == f and t == "L"]
        assert merged[f] == ((aliases[f] if second else names[f]), first + second)
