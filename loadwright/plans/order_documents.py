"""Checks of whole order documents: their lines and attributes, too, not only the order's own fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.documents import violations
from loadwright.sources.payloads import payload_records
from loadwright.sources.tables import table

ORDER_DOCUMENT = {
    "type": "object",
    "properties": {
        "Lines": {
            "type": "array",
            "items": {
                "type": "object",
                "properties": {
                    "Pos": {"type": "integer"},
                    "Material": {"type": "string", "pattern": "M-[0-9]{5}"},
                    "Qty": {"type": "integer", "minimum": 5, "maximum": 100},
                    "Price": {"type": "number", "maximum": 500},
                },
                "required": ["Pos", "Material", "Price"],
            },
        },
        "CustomAttributes": {
            "type": "object",
            "properties": {"priority": {"type": "integer", "minimum": 1, "maximum": 3}, "incoterm": {"type": "string"}},
            "required": ["incoterm"],
        },
        "Remark": {"type": "string", "maxLength": 200},
    },
}


def validate_order_documents(spark: SparkSession, tables_dir: str, schema: dict = ORDER_DOCUMENT) -> DataFrame:
    """Every broken rule of every order record in the stored requests, with the path of the value."""
    broken = F.explode(violations(schema, F.col("rec"))).alias("v")
    found = payload_records(table(spark, tables_dir, "web_requests"), select=["request_oid", "position", broken], dedupe=False)
    return found.select("request_oid", "position", "v.path", "v.rule").distinct()
