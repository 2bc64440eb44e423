"""JSON helpers built on Spark's variant type and JSON functions.

A parsed value is a ``VARIANT``. Looking up a key gives SQL NULL when the key
is absent and a variant null when the JSON holds ``null``, so both cases stay
apart. Texts are taken with ``from_json`` string fields, which keep numbers as
Jackson writes them (``12.0`` stays ``12.0``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared JSON kinds, as named by ``json_kind``.
KINDS = ("null", "boolean", "number", "string", "array", "object")


def parse(text: Column) -> Column:
    """Variant of ``text``, NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def is_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>").isNotNull()


def is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def json_kind(value: Column) -> Column:
    """JSON kind of a variant: null, boolean, number, string, array or object.

    SQL NULL (an absent key) stays NULL.
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def present(value: Column) -> Column:
    """True when the key exists, even if it holds JSON null."""
    return value.isNotNull()


def filled(value: Column) -> Column:
    """True when the key exists and holds something other than JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def to_json_text(value: Column) -> Column:
    """JSON text of a variant."""
    return F.to_json(value)


#: What stands before a JSON document's next number: whole strings, and anything else but digits and signs.
_BEFORE_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
#: Numbers that Spark's JSON functions write in another way: with a trailing zero, an exponent, or very large, small or long ones.
REWRITTEN_NUMBER = r"(?<=[:,\[\s])-?([0-9]+\.[0-9]*0(?![0-9])|[0-9]+(\.[0-9]+)?[eE]|[0-9]{7,}\.|0\.000|[0-9.]{16,}|(?<=-)0)"


def numbers_as_texts(text: Column) -> Column:
    """A JSON text with every number in quotes, which keeps its digits as they are written."""
    return F.regexp_replace(text, _BEFORE_NUMBER + r"(-?[0-9][0-9.eE+-]*)", '$1"$2"')


def extract(text: Column, path: str) -> Column:
    """``JsonExtract(column, path)``: the value at a JSONPath as text."""
    return F.get_json_object(text, path)


#: Digits with an optional sign, fraction and exponent.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def numeric_text(text: Column) -> Column:
    """Double from a JSON number's text or from numeric text such as ``12.50``.

    ``12,50``, words, ``NaN`` and the like give NULL instead of an error.
    """
    return F.when(text.rlike(NUMBER), text.try_cast("double"))
