"""Order versions: long histories of one order, and new records merged into a stored history."""

from __future__ import annotations

from pyspark.sql import functions as F

from loadwright.plans import order_history as H
from loadwright.plans.order_imports import checked_order_records


def test_history_extended_in_time_order_equals_the_whole(spark, sf001):
    checked = checked_order_records(spark, sf001).cache()
    middle = checked.agg(F.percentile_approx("created_on", 0.5)).first()[0]
    whole = H.order_versions(H._observations(checked))
    stored = H.order_versions(H._observations(checked.where(F.col("created_on") < middle)))
    extended = H.extend_history(stored, checked.where(F.col("created_on") >= middle))
    assert extended.count() == whole.count() and extended.exceptAll(whole).isEmpty()
    checked.unpersist()


def test_one_order_with_many_versions(spark):
    """Every third observation repeats the values before it; NULL equals NULL."""
    seen = spark.range(3000).select(
        F.lit("N-1").alias("number"), (F.lit("2026-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("id").cast("int"))).alias("valid_from"),
        F.struct(F.lit(None).cast("date").alias("order_date"), F.lit(None).cast("string").alias("supplier_no"),
                 F.floor((F.col("id") * 2 + 2) / 3).cast("string").alias("status"), F.lit(1).cast("decimal(14,2)").alias("total"),
                 F.lit("EUR").alias("currency")).alias("values"))
    got = H.order_versions(seen).orderBy("valid_from").collect()
    expected = len({(i * 2 + 2) // 3 for i in range(3000)})
    assert len(got) == expected
    assert [r["valid_to"] for r in got[:-1]] == [r["valid_from"] for r in got[1:]] and got[-1]["valid_to"] is None
