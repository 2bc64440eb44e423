"""Order numbers that come again in a later load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import json as J
from loadwright.operators.seen_keys import KeyHistory, repeated_keys
from loadwright.plans.order_rules import ORDER_RECORDS_SQL, number_missing, number_text
from loadwright.session import new_work_dir
from loadwright.sources.payloads import payload_records
from loadwright.sources.tables import table


def load_month(requests: DataFrame, history: KeyHistory, load: int, on_repeat: str = "warn") -> DataFrame:
    """Check the order numbers of some requests against all loads before, and add them to the history."""
    path = f"{history.folder}/records-{load}"
    usable = ~number_missing() & ((J.json_kind(F.col("f.Number")) == "string") | number_text().rlike(r"^-?[0-9]+$"))
    fields = ["request_oid", "position", F.when(usable, number_text()).alias("key"), F.col("created_on").alias("at")]
    payload_records(requests, select=fields).where("key is not null").write.parquet(path)
    records = requests.sparkSession.read.parquet(path).withColumn("source", F.col("request_oid"))
    return repeated_keys(records, history, load, on_repeat)


def numbers_loaded_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records whose number an earlier request already brought, with the latest such request and their number.

    Requests are loaded month by month. Each month only reads its own bodies and the stored history of order numbers.
    """
    requests = table(spark, tables_dir, "web_requests")
    month = F.trunc(F.to_date("created_on"), "month")
    months = sorted(r[0] for r in requests.select(month.alias("month")).distinct().collect())
    history = KeyHistory(spark, new_work_dir(spark, "order-numbers"))
    for load, first in enumerate(months):
        load_month(requests.where((F.col("created_on") >= F.lit(first)) & (F.col("created_on") < F.add_months(F.lit(first), 1))), history, load)
    if not months:
        return spark.createDataFrame([], "request_oid string, position int, number string, previous_oid string, earlier_loads bigint")
    found = spark.read.parquet(f"{history.folder}/repeats")
    return found.select("request_oid", "position", F.col("key").alias("number"), F.col("previous").alias("previous_oid"), F.col("earlier").alias("earlier_loads"))


NUMBERS_LOADED_BEFORE_SQL = ORDER_RECORDS_SQL.replace("{requests}", "web_requests") + """,
known AS (SELECT * FROM records WHERE coalesce(number, '') <> '' AND json_type(rec, '$.Number') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT')),
loads AS (
  SELECT number, request_oid, lag(request_oid) OVER w AS previous_oid, row_number() OVER w - 1 AS earlier_loads
  FROM (SELECT DISTINCT number, request_oid, created_on FROM known) WINDOW w AS (PARTITION BY number ORDER BY created_on, request_oid))
SELECT request_oid, position, number, previous_oid, earlier_loads FROM known JOIN loads USING (number, request_oid) WHERE earlier_loads > 0
"""
