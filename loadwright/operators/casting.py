"""Casting raw values to declared types, recording each failed cast on its row.

ANSI mode makes a bad cast fail the whole job, so every cast here is a
``try_*`` form: a value that was filled before the cast and is NULL after it
is a failure, named in the row's ``_errors`` array.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FieldSpec:
    """A declared property: the raw text column ``name`` and its declared type.

    Types: integer, number (double, or decimal with ``scale``), boolean,
    string, date and datetime (with ``format``), byte (base64), binary,
    array (JSON array) and object (JSON object).
    """

    name: str
    type: str
    format: str | None = None
    scale: int | None = None
    to: str | None = None


def cast_value(raw: Column, spec: FieldSpec) -> Column:
    t = spec.type
    text = raw.cast("string")
    if t == "integer":
        return text.try_cast("bigint")
    if t == "number":
        return text.try_cast(f"decimal(38,{spec.scale})") if spec.scale is not None else text.try_cast("double")
    if t == "boolean":
        return text.try_cast("boolean")
    if t == "string":
        return text
    if t == "date":
        return F.try_to_date(text, spec.format or "yyyy-MM-dd")
    if t == "datetime":
        return F.try_to_timestamp(text, F.lit(spec.format or "yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    if t == "byte":
        return F.try_to_binary(text, F.lit("base64"))
    if t == "binary":
        return raw.cast("binary")
    if t == "array":
        return F.from_json(text, "array<string>")
    if t == "object":
        parsed = F.try_parse_json(text)
        return F.when(F.try_variant_get(parsed, "$", "map<string,variant>").isNotNull(), parsed)
    raise ValueError(f"unsupported declared type {t!r}")


def cast_to_schema(df: DataFrame, fields: Sequence[FieldSpec], errors_col: str = "_errors") -> DataFrame:
    """Typed columns for the declared fields and, per row, the names of the fields that failed to cast.

    Empty values ('' or NULL) are not failures; they become NULL.
    """
    typed = {}
    failures = []
    for spec in fields:
        raw = F.col(spec.name)
        filled = raw.isNotNull() & (raw.cast("string") != "")
        value = F.when(filled, cast_value(raw, spec))
        typed[spec.to or spec.name] = value
        failures.append(F.when(filled & value.isNull(), F.lit(spec.name)))
    errors = F.filter(F.array(*failures), lambda x: x.isNotNull())
    return df.withColumns({**typed, errors_col: errors})
