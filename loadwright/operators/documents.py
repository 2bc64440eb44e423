"""Validation of whole JSON documents against a declared schema of any depth.

A schema is a dictionary in the manner of JSON Schema: ``type`` (object, array, string, number, integer or boolean) with
``properties`` and ``required`` for objects, ``items`` for arrays, ``pattern``, ``minLength``, ``maxLength`` and ``enum`` for strings, ``minimum`` and
``maximum`` for numbers. It is compiled once into column expressions, so documents are checked where they are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATIONS = "array<struct<path:string,rule:string>>"
KEYWORDS = {
    "object": {"properties", "required"}, "array": {"items"}, "string": {"pattern", "minLength", "maxLength", "enum"},
    "number": {"minimum", "maximum"}, "integer": {"minimum", "maximum"}, "boolean": set(),
}


def _limits(schema: Mapping, value: Column) -> dict[str, Column]:
    """For each rule on a value of the right type, whether it is broken."""
    text, number = F.try_variant_get(value, "$", "string"), F.try_variant_get(value, "$", "double")
    broken = {
        "pattern": lambda x: ~text.rlike(rf"\A(?:{x})\z"), "enum": lambda x: ~text.isin(*x),
        "minLength": lambda x: F.length(text) < x, "maxLength": lambda x: F.length(text) > x,
        "minimum": lambda x: number < x, "maximum": lambda x: number > x,
    }
    return {rule: test(schema[rule]) for rule, test in broken.items() if rule in schema}


def _is(kind: str, value: Column) -> Column:
    """Whether a value has the declared type. Only scalars are asked for their schema, which takes long for whole documents."""
    if kind in ("object", "array"):
        return F.try_variant_get(value, "$", {"object": "struct<_:variant>", "array": "array<variant>"}[kind]).isNotNull()
    schema = F.schema_of_variant(value)
    if kind in ("string", "boolean"):
        return schema == kind.upper()
    number = schema.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return number & (F.try_variant_get(value, "$", "double") % 1 == 0) if kind == "integer" else number


def violations(schema: Mapping, value: Column, path: Column | None = None) -> Column:
    """The broken rules of a JSON value, as an array of ``path`` and ``rule``; empty where all hold.

    A path leads from the document to the value, present or not, as in ``Lines/0/Qty``; the document's own is empty.
    ``required`` is broken by an absent property, ``type`` by a value of another type, JSON null included, which then breaks no other rule. Numbers
    without a fraction, such as ``5.0``, are integers. Patterns must fit the whole text, lengths count characters.
    """
    kind = schema["type"]
    unknown = set(schema) - {"type"} - KEYWORDS.get(kind, set())
    if kind not in KEYWORDS or unknown:
        raise ValueError(f"schema: unknown type or rules for it: {kind} {sorted(unknown)}")

    def at(where: Column, rule: str) -> Column:
        return F.struct(where.alias("path"), F.lit(rule).alias("rule"))

    here = F.lit("") if path is None else path
    right = F.coalesce(_is(kind, value), F.lit(False))
    limits = [F.when(broken, at(here, rule)) for rule, broken in _limits(schema, value).items()]
    found = [F.filter(F.array(*limits), lambda x: x.isNotNull())] if limits else []
    for name, inner in schema.get("properties", {}).items():
        quote = '"' if "'" in name else "'"  # paths know no escapes, so a name can't hold both
        child = F.try_variant_get(value, f"$[{quote}{name}{quote}]", "variant")
        child_path = F.lit(name) if path is None else F.concat(path, F.lit(f"/{name}"))
        absent = F.array(at(child_path, "required")) if name in schema.get("required", ()) else F.array().cast(VIOLATIONS)
        found.append(F.when(child.isNull(), absent).otherwise(violations(inner, child, child_path)))
    if "items" in schema:
        def of_item(item: Column, place: Column) -> Column:
            item_path = place.cast("string") if path is None else F.concat(path, F.lit("/"), place.cast("string"))
            return violations(schema["items"], item, item_path)

        found.append(F.flatten(F.transform(F.try_variant_get(value, "$", "array<variant>"), of_item)))
    inside = F.concat(*found) if found else F.array().cast(VIOLATIONS)
    return F.when(right, inside).otherwise(F.array(at(here, "type"))).cast(VIOLATIONS)


def validate_documents(documents: DataFrame, value: Column, schema: Mapping, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns, ``path`` and ``rule`` for every broken rule of a variant column."""
    found = documents.select(*keep, F.explode(violations(schema, value)).alias("v"))
    return found.select(*keep, "v.path", "v.rule")
