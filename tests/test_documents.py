"""Nested documents against a validator in plain Python."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from loadwright.operators.documents import validate_documents
from loadwright.plans.order_documents import ORDER_DOCUMENT, validate_order_documents
from loadwright.sources.tables import table

KINDS = {"object": dict, "array": list, "string": str, "number": (int, float), "integer": (int, float), "boolean": bool}


def broken(schema: dict, value, path: str = ""):
    kind = schema["type"]
    right = isinstance(value, KINDS[kind]) and (kind == "boolean" or not isinstance(value, bool)) and (kind != "integer" or value % 1 == 0)
    if not right:
        yield path, "type"
        return
    tests = {
        "pattern": lambda x: not re.fullmatch(x, value), "maxLength": lambda x: len(value) > x, "minLength": lambda x: len(value) < x,
        "enum": lambda x: value not in x, "minimum": lambda x: value < x, "maximum": lambda x: value > x,
    }
    yield from ((path, rule) for rule, test in tests.items() if rule in schema and test(schema[rule]))
    for name, inner in schema.get("properties", {}).items():
        below = f"{path}/{name}".lstrip("/")
        if name in value:
            yield from broken(inner, value[name], below)
        elif name in schema.get("required", ()):
            yield below, "required"
    for i, item in enumerate(value if "items" in schema else ()):
        yield from broken(schema["items"], item, f"{path}/{i}".lstrip("/"))


def test_order_documents(spark, sf001):
    want = set()
    for r in table(spark, sf001, "web_requests").select("oid", "http_body", "http_content_type").collect():
        try:
            body = json.loads(r["http_body"] or "") if (r["http_content_type"] or "").strip().lower().startswith("application/json") else None
        except ValueError:
            continue
        body = body["orders"] if isinstance(body, dict) and "orders" in body else body
        for position, record in enumerate(body if isinstance(body, list) else [body]):
            if isinstance(record, dict):
                want |= {(r["oid"], position, *found) for found in broken(ORDER_DOCUMENT, record)}
    got = validate_order_documents(spark, sf001).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_made_up_documents(spark):
    schema = {"type": "object", "required": ["it's"], "properties": {
        "it's": {"type": "string", "minLength": 2, "enum": ["ab", "ß", "abc"]}, "on": {"type": "boolean"},
        "grid": {"type": "array", "items": {"type": "array", "items": {"type": "integer", "maximum": 3}}},
        "deep": {"type": "object", "properties": {"er": {"type": "object", "required": ["x"], "properties": {"x": {"type": "number", "minimum": -1.5}}}}},
    }}
    documents = [
        {}, [], 7, None, "text", {"it's": "ß", "on": 1}, {"it's": None, "on": None}, {"it's": "ab", "on": True, "grid": [[1, 4, 5.0, 2.5], 3, [], [None, "1"]]},
        {"it's": "abc\n", "deep": {"er": {}}}, {"it's": "abc", "deep": {"er": {"x": -2}, "other": 1}}, {"it's": "abc", "deep": {"er": {"x": "1"}}},
    ]
    df = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(documents)], "id int, body string").withColumn("doc", F.parse_json("body"))
    got = validate_documents(df, F.col("doc"), schema, ["id"]).collect()
    assert sorted(map(tuple, got)) == sorted((i, *found) for i, d in enumerate(documents) for found in broken(schema, d))
    with pytest.raises(ValueError, match="unknown type or rules"):
        validate_documents(df, F.col("doc"), {"type": "string", "minimum": 1}, ["id"])
