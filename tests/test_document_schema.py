"""Draft schemas of small documents made up for the test."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from loadwright.operators.document_schema import _profiles, infer_schema


def schema_of(spark, rows):
    documents = spark.createDataFrame(rows, "id string, route string, body string")
    return {(r["route"], r["path"]): (r["occurrences"], r["types"], r["max_length"], r["required"])
            for r in infer_schema(documents, F.col("body"), "id", ["route"]).collect()}


def test_fields_at_any_depth(spark):
    got = schema_of(spark, [
        ("1", "x", '{"a": [{"n": 1, "t": "hé😀"}, {"n": 1.0}], "A": null}'),
        ("1", "x", '{"a": [{"n": 1, "t": "hé😀"}, {"n": 1.0}], "A": null}'),  # a copy counts once
        ("2", "x", '{"a": [], "A": true}'),
        ("3", None, '[-0, 1e3, 123456789012345678901234567890, ""]'),
    ])
    assert got == {
        ("x", "$"): (2, ["object"], None, None),
        ("x", "$.a"): (2, ["array"], None, True),
        ("x", "$.A"): (2, ["boolean", "null"], None, True),
        ("x", "$.a[]"): (2, ["object"], None, None),
        ("x", "$.a[].n"): (2, ["integer", "number"], None, True),
        ("x", "$.a[].t"): (1, ["string"], 3, False),
        (None, "$"): (1, ["array"], None, None),
        (None, "$[]"): (4, ["integer", "number", "string"], 0, None),
    }


def test_property_is_required_only_where_every_parent_is_an_object_that_has_it(spark):
    got = schema_of(spark, [("1", "x", '{"p": {"q": 1}}'), ("2", "x", '{"p": 5}'), ("3", "x", "{}")])
    assert got["x", "$.p"][3] is False and got["x", "$.p.q"][3] is True


def test_repeated_names_dotted_names_and_invalid_texts(spark):
    got = schema_of(spark, [
        ("1", "x", '{"k": 1, "k": "two"}'), ("2", "x", '{"k": NaN}'), ("3", "x", '{"k": '), ("4", "x", None), ("5", "x", ""),
        ("6", "y", '{"a.b": 1, "a": {"b": "z"}}'), ("7", "y", '{"a": {"b": "zz"}}'), ("8", "z", "[" * 100_000),
    ])
    assert got == {
        ("x", "$"): (1, ["object"], None, None), ("x", "$.k"): (2, ["integer", "string"], 3, True),
        ("y", "$"): (2, ["object"], None, None), ("y", "$.a"): (2, ["object"], None, True),
        ("y", "$.a.b"): (3, ["integer", "string"], 2, False),
    }


def test_no_documents(spark):
    assert schema_of(spark, []) == {}


def test_profiles_are_handed_on_a_few_at_a_time():
    handed_on = list(_profiles(iter([pd.Series(["{}"] * 250), pd.Series(["[]", None])])))
    assert [len(part) for part in handed_on] == [100, 100, 50, 2]
    assert handed_on[-1][0][0]["path"] == "$" and handed_on[-1][1] is None
