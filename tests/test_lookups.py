"""Lookups never multiply rows; ambiguous and missing keys; relations over hops."""

from __future__ import annotations

from pyspark.sql import functions as F

from loadwright.operators.lookups import ChildAggregate, Hop, lookup_add, lookup_replace, lookup_scalar, related_aggregates, related_columns


def test_lookup_replace_and_add(spark):
    records = spark.createDataFrame([(1, "K-1"), (2, "K-2"), (3, "K-9"), (4, None), (5, "k-1")], "id int, supplier string")
    partners = spark.createDataFrame([("u1", "K-1"), ("u2a", "K-2"), ("u2b", "K-2")], "uid string, partner_no string")
    out = {r["id"]: (r["supplier_uid"], r["ambiguous"]) for r in
           lookup_replace(records, partners, {"supplier": "partner_no"}, "uid", "supplier_uid", ambiguous_col="ambiguous").collect()}
    assert out == {1: ("u1", False), 2: (None, True), 3: (None, False), 4: (None, False), 5: (None, False)}
    added = lookup_add(records, partners, {"supplier": "partner_no"}, "uid", "supplier_uid")
    assert added.count() == 5 and "supplier" in added.columns


def test_lookup_scalar_and_relations(spark):
    rows = spark.createDataFrame([(1,), (2,)], "id int")
    partners = spark.createDataFrame([("b", "K"), ("a", "K"), ("c", "X")], "uid string, partner_no string")
    assert {r["fixed"] for r in lookup_scalar(rows, partners, "uid", F.col("partner_no") == "K", "fixed").collect()} == {"a"}
    runs = spark.createDataFrame([("r1", "s1"), ("r2", "s9")], "oid string, step_oid string")
    steps = spark.createDataFrame([("s1", "load", "f1")], "oid string, name string, flow_oid string")
    flows = spark.createDataFrame([("f1", "orders")], "oid string, alias string")
    out = related_columns(runs, [Hop(steps, "step_oid", "oid", {"name": "step_name", "flow_oid": "sf"}), Hop(flows, "sf", "oid", {"alias": "flow_alias"})])
    assert sorted((r["oid"], r["step_name"], r["flow_alias"]) for r in out.collect()) == [("r1", "load", "orders"), ("r2", None, None)]
    parent = spark.createDataFrame([("f1",), ("f2",)], "flow_oid string")
    child_a = spark.createDataFrame([("f1",), ("f1",)], "flow_oid string")
    child_b = spark.createDataFrame([("f1", 5), ("f1", 7), ("f1", 1)], "flow_oid string, n int")
    agg = related_aggregates(parent, "flow_oid", [
        ChildAggregate(child_a, "flow_oid", {"a": F.count(F.lit(1))}, {"a": 0}),
        ChildAggregate(child_b, "flow_oid", {"b": F.count(F.lit(1)), "s": F.sum("n")}, {"b": 0, "s": 0}),
    ])
    assert sorted((r["flow_oid"], r["a"], r["b"], r["s"]) for r in agg.collect()) == [("f1", 2, 3, 13), ("f2", 0, 0, 0)]
