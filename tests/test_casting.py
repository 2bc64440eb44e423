"""Declared-type casts record failures instead of failing the job; formulas in calculated columns."""

from __future__ import annotations

import datetime as dt

from loadwright.operators.casting import FieldSpec, cast_to_schema


def test_failed_casts_are_listed(spark):
    df = spark.createDataFrame(
        [("1", "01.02.2026", "12.5", "true", '["a"]'), ("x", "31.02.2026", "", None, "{}"), (None, "", "abc", "maybe", "[1, 2]")],
        "n string, d string, t string, b string, a string",
    )
    out = cast_to_schema(df, [
        FieldSpec("n", "integer"), FieldSpec("d", "date", "dd.MM.yyyy"), FieldSpec("t", "number", scale=2),
        FieldSpec("b", "boolean"), FieldSpec("a", "array"),
    ]).collect()
    assert out[0]["n"] == 1 and out[0]["d"] == dt.date(2026, 2, 1) and float(out[0]["t"]) == 12.5 and out[0]["b"] is True
    assert list(out[0]["_errors"]) == []
    assert list(out[1]["_errors"]) == ["n", "d", "a"]
    assert list(out[2]["_errors"]) == ["t", "b"]
