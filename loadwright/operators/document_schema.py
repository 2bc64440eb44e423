"""A draft schema of stored JSON documents: every field at any depth, its types, and whether it is always sent."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: JSON types in the order of their bits.
TYPES = ("array", "boolean", "integer", "null", "number", "object", "string")
_BIT = {name: 1 << i for i, name in enumerate(TYPES)}
_INTEGER, _NUMBER = object(), object()  # stand for numbers, whose values don't matter here
HANDED_ON_DOCUMENTS = 100  # profiles that a task gathers before it hands them on, which bounds its memory
PROFILE = "array<struct<parent:string,path:string,occurrences:bigint,holders:bigint,objects:bigint,types:int,max_length:int>>"


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Objects become tuples of pairs, which keep a name that comes twice; arrays are lists.
_DECODER = json.JSONDecoder(
    object_pairs_hook=tuple, parse_int=lambda _: _INTEGER, parse_float=lambda _: _NUMBER, parse_constant=_no_constant)


def _type(value: object) -> str:
    if value is None:
        return "null"
    if value is _INTEGER:
        return "integer"
    if value is _NUMBER:
        return "number"
    return {str: "string", bool: "boolean", list: "array", tuple: "object"}[type(value)]


def document_profile(text: str | None) -> list[dict] | None:
    """What one document holds, a row per path; None when it isn't valid JSON or is nested too deeply to be parsed."""
    try:
        document = _DECODER.decode(text) if text is not None else _no_constant("a missing text")
    except (ValueError, RecursionError):
        return None
    found: dict[tuple[str | None, str], dict] = {}

    def add(parent: str | None, path: str, value: object, first: bool) -> None:
        row = found.get((parent, path))
        if row is None:
            row = found[parent, path] = {
                "parent": parent, "path": path, "occurrences": 0, "holders": 0, "objects": 0, "types": 0, "max_length": None}
        kind = _type(value)
        row["occurrences"] += 1
        row["holders"] += first
        row["objects"] += kind == "object"
        row["types"] |= _BIT[kind]
        if kind == "string":
            row["max_length"] = max(row["max_length"] or 0, len(value))
        elif kind in ("array", "object"):
            waiting.append((path, value))

    waiting: list[tuple[str, list | tuple]] = []
    add(None, "$", document, False)
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, list):
            for item in value:
                add(None, f"{path}[]", item, False)
        else:
            names: set[str] = set()
            for name, member in value:
                add(path, f"{path}.{name}", member, name not in names)
                names.add(name)
    return list(found.values())


def _profiles(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        for start in range(0, len(batch), HANDED_ON_DOCUMENTS):
            yield pd.Series([document_profile(text) for text in batch[start : start + HANDED_ON_DOCUMENTS]], dtype=object)


def infer_schema(documents: DataFrame, text: Column, id_col: str, by: Sequence[str]) -> DataFrame:
    """Per group and path: ``occurrences``, ``types``, ``max_length`` of strings, and whether the field is ``required``.

    A path leads from the document (``$``) through properties (``.name``) and array elements (``[]``). A field is required when every object
    at its parent's path has it; NULL for documents and elements. Numbers of digits alone are integers. Copies of a document (same
    id) count once; invalid JSON is left out.

    Each document is parsed once, where it is read, into one entry per path. Only these entries are shuffled, however long the document
    is, and a large group is added up before it is brought together.
    """
    profile = F.pandas_udf(_profiles, PROFILE).asNondeterministic()  # else the filter below would parse every document a second time
    profiles = documents.select(id_col, *by, profile(text).alias("profile")).where("profile is not null").distinct()
    paths = profiles.select(*by, F.inline("profile")).groupBy(*by, "parent", "path").agg(
        *[F.sum(c).alias(c) for c in ("occurrences", "holders", "objects")], F.bit_or("types").alias("types"), F.max("max_length").alias("max_length"))
    parents = paths.groupBy(*[F.col(c).alias(f"_{c}") for c in by], F.col("path").alias("_path")).agg(F.sum("objects").alias("_objects"))
    same = F.col("parent") == F.col("_path")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    # Names may hold dots, so one path can have several parents.
    merged = paths.join(parents, same, "left").groupBy(*by, "path").agg(
        F.sum("occurrences").alias("occurrences"), F.bit_or("types").alias("types"), F.max("max_length").alias("max_length"),
        F.bool_and(F.when(F.col("parent").isNotNull(), F.col("holders") == F.col("_objects"))).alias("required"))
    names = F.filter(F.array(*[F.when(F.col("types").bitwiseAND(_BIT[t]) > 0, t) for t in TYPES]), lambda t: t.isNotNull())
    return merged.select(*by, "path", "occurrences", names.alias("types"), "max_length", "required")
