"""Global positions over more rows than one sampling pass of range bounds covers, and tables that grow."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from loadwright.functions.json import numeric_text
from loadwright.operators.ordered import global_row_index, paginate
from loadwright.sources.export import paged_documents
from loadwright.sources.tables import table


def test_each_position_once_and_in_order(spark):
    df = spark.range(50_000).select((F.xxhash64("id") % 1000).alias("v"), "id").repartition(7)
    rows = global_row_index(df, ["v", "id"], "at").orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(50_000))
    assert [(r["v"], r["id"]) for r in rows] == sorted((r["v"], r["id"]) for r in rows)


def test_pages_are_full(spark):
    df = spark.range(12_345).withColumn("k", F.xxhash64("id"))
    pages = paged_documents(df, ["k"], F.col("k"), 1000).orderBy("page_offset").collect()
    assert [len(p["rows"]) for p in pages] == [1000] * 12 + [345]
    flat = [k for p in pages for k in p["rows"]]
    assert flat == sorted(flat)
    assert paginate(df, "id").select("row_no").distinct().count() == 12_345


def test_table_sees_files_added_later(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(5).write.parquet(path)
    assert table(spark, str(tmp_path), "t").count() == 5
    spark.range(5).write.mode("append").parquet(path)
    assert table(spark, str(tmp_path), "t").count() == 10
