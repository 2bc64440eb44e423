"""JSON payload records: one row per record of stored request bodies.

A body is read when its content type announces JSON and it parses. The records
sit under a first-level key (``orders``) when the body has it, else the body
itself holds them; an array gives its object elements numbered from 0, a lone
object gives itself at position 0, anything else gives nothing. Copies of a
request (same id) are read once.

All work is column expressions on the executors: one ``try_parse_json`` per
body gives the shape and JSON kinds, ``from_json`` with string fields gives the
texts. Copies are removed after the records have been cut down to the
requested columns, so the shuffle carries only those columns, never bodies.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions import json as J

# Declared properties of an order record, in schema order.
ORDER_FIELDS = ("Number", "Date", "SupplierNo", "Country", "Status", "Total", "Currency", "Lines", "CustomAttributes")
# Scalar properties an order record may carry.
ORDER_SCALARS = ("Number", "Date", "SupplierNo", "Country", "Status", "Total", "Currency")

RECORD_KEY = ("request_oid", "position")


def json_content(content_type: Column) -> Column:
    """True when the content type, trimmed and lower-cased, starts with application/json."""
    return F.coalesce(F.lower(F.trim(content_type)).startswith("application/json"), F.lit(False))


def scalar_text(field: str) -> Column:
    """A record's field as text, numbers with the digits that the body has."""
    text, written = F.col(f"t.`{field}`"), F.get_json_object("written", f"$['{field}']")
    return F.when(F.col("written").isNotNull() & (J.json_kind(F.col(f"f.`{field}`")) == "number"), written).otherwise(text)


def _struct_type(fields: Sequence[str], type_name: str) -> str:
    return "struct<" + ",".join(f"`{f}`:{type_name}" for f in fields) + ">"


def payload_records(
    requests: DataFrame,
    select: Iterable[Column | str] | None = None,
    key: str | None = "orders",
    fields: Sequence[str] = ORDER_FIELDS,
    id_col: str = "oid",
    body_col: str = "http_body",
    content_type_col: str | None = "http_content_type",
    dedupe: bool = True,
    outer: bool = False,
) -> DataFrame:
    """Records of JSON bodies, one row each.

    The rows offer ``request_oid``, ``position``, every request column, and:

    - ``rec``: the record as a variant;
    - ``rec_json``: the record as JSON text;
    - ``written``: the same with numbers as texts, in bodies where Spark would write some in another way, else NULL;
    - ``f``: a struct with one variant per declared field (SQL NULL when the
      key is absent, a variant null when it holds JSON null);
    - ``t``: a struct with one text per declared field (strings unquoted,
      numbers and nested values as JSON text, NULL when absent or null).

    ``select`` picks the output columns (default: request_oid, position and
    the texts of the declared fields). Copies are then dropped on
    (request_oid, position).

    ``outer`` also keeps a row for each request without a record. Rows then
    offer ``readable`` (the body was read as JSON) and ``is_record``.
    """
    body = F.col(body_col)
    is_json = body.isNotNull()
    if content_type_col is not None:
        is_json = json_content(F.col(content_type_col)) & is_json
    if outer:
        df = requests.withColumn("_v", F.when(is_json, J.parse(body)))
    else:
        df = requests.where(is_json).withColumn("_v", J.parse(body)).where(F.col("_v").isNotNull())
    if key:
        keyed = F.expr(f"variant_get(_v, '$[\\'{key}\\']')")
        payload = F.coalesce(keyed, F.col("_v"))
        inside = keyed.isNotNull()
    else:
        payload, inside = F.col("_v"), F.lit(False)

    def payload_text(text: Column) -> Column:
        return F.when(inside, F.get_json_object(text, f"$.{key}")).otherwise(text) if key else text

    quoted = F.when(body.rlike(J.REWRITTEN_NUMBER), payload_text(J.numbers_as_texts(body)))
    df = df.withColumns({"_p": payload, "_pt": payload_text(body), "_pw": quoted})
    as_array = F.try_variant_get(F.col("_p"), "$", "array<variant>")
    texts, written = (F.from_json(F.col(c), "array<string>") for c in ("_pt", "_pw"))
    written = F.coalesce(written, F.array().cast("array<string>"))  # zipped, as a function over the elements would parse the body for each of them
    elements = (
        F.when(as_array.isNotNull(), F.arrays_zip(as_array.alias("v"), texts.alias("t"), written.alias("w")))
        .when(J.is_object(F.col("_p")), F.array(F.struct(F.col("_p").alias("v"), F.col("_pt").alias("t"), F.col("_pw").alias("w"))))
    )
    request_cols = [c for c in requests.columns]
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = df.select(*request_cols, F.col("_v").isNotNull().alias("_readable"), explode(elements).alias("position", "_e"))
    variant_struct = _struct_type(fields, "variant")
    text_struct = _struct_type(fields, "string")
    recs = (
        exploded.withColumn("f", F.try_variant_get(F.col("_e.v"), "$", variant_struct))
        .where(F.col("f").isNotNull() | (F.coalesce("position", F.lit(0)) == 0 if outer else F.lit(False)))
        .select(
            F.col(id_col).alias("request_oid"),
            F.col("position").cast("int").alias("position"),
            *[F.col(c) for c in request_cols],
            F.col("_e.v").alias("rec"),
            F.col("_e.t").alias("rec_json"),
            F.col("_e.w").alias("written"),
            F.col("f"),
            F.from_json(F.col("_e.t"), text_struct).alias("t"),
            *([F.col("_readable").alias("readable"), F.col("f").isNotNull().alias("is_record")] if outer else []),
        )
    )
    if select is None:
        select = ["request_oid", "position"] + [scalar_text(f).alias(f) for f in fields if f in ORDER_SCALARS]
    out = recs.select(*select)
    if dedupe:
        out = _distinct_records(out)
    return out


def _groupable(dt) -> bool:
    from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

    if isinstance(dt, (MapType, VariantType)):
        return False
    if isinstance(dt, ArrayType):
        return _groupable(dt.elementType)
    if isinstance(dt, StructType):
        return all(_groupable(f.dataType) for f in dt.fields)
    return True


def _distinct_records(df: DataFrame) -> DataFrame:
    """Copies of a request give identical records: a hash ``distinct`` when every column can be grouped on,
    else one row per (request_oid, position)."""
    if all(_groupable(f.dataType) for f in df.schema.fields):
        return df.distinct()
    return df.dropDuplicates(list(RECORD_KEY))
