"""Column dependencies from declared expressions, composed along steps."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from loadwright.operators.lineage import column_lineage, expression_columns


def test_columns_of_expressions(spark):
    cases = {"1": [], "upper(a)": ["a"], "a + `b c` * 2": ["a", "b c"], "concat('x', y, y)": ["y"], "transform(a, x -> x || b)": ["a", "b"], "case when a = 'b' then c end": ["a", "c"]}
    for expression, columns in cases.items():
        assert sorted(expression_columns(spark, expression, {"a": "array<string>"} if "transform" in expression else None)) == columns, expression
    with pytest.raises(AnalysisException):
        expression_columns(spark, "transform(a, x -> x)")


def test_lineage_across_flows(spark):
    steps = [("raw", "stage", {"name": "trim(first || last)", "id": "id"}), ("stage", "mart", {"label": "upper(name)", "kind": "'x'"}), ("mart", "stage", {"name": "label"})]
    got = column_lineage(spark.createDataFrame(steps, "from_object_oid string, to_object_oid string, mapping map<string,string>")).collect()
    rows = {(f"{r[0]}.{r[1]}", f"{r[2]}.{r[3]}", r[4], r[5]) for r in got}
    assert {r for r in rows if r[0] == "mart.label"} == {
        ("mart.label", "stage.name", 1, False), ("mart.label", "raw.first", 2, True), ("mart.label", "raw.last", 2, True), ("mart.label", "mart.label", 2, False)}
    assert ("stage.id", "raw.id", 1, True) in rows and not any(r[0] == "mart.kind" for r in rows)
