"""Jobs over the partner lookup table: mapping, defaults, empty values, masking and SQL rendering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.ids import mask_text
from loadwright.operators.mapping import ColumnMapping, fill_base_columns as fill_defaults, map_columns as map_cols, normalize_empty as normalize
from loadwright.sources.sqltext import render_row_batches
from loadwright.sources.tables import table

EMPTY_MARKER = "#NULL#"
EMPTY_MODES = ("as_null", "as_string", "as_is")


def partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "partners")


def map_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner columns mapped to the target names; an absent optional source is skipped."""
    return map_cols(partners(spark, tables_dir), [
        ColumnMapping("PARTNER_UID", source="uid"),
        ColumnMapping("NO", source="partner_no"),
        ColumnMapping("NAME", expr=F.upper(F.col("name"))),
        ColumnMapping("SOURCE", value="partners"),
        ColumnMapping("FAX", source="fax", required=False),
    ])


def fill_base_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defaults for columns empty in every row of a country batch; partly filled columns stay."""
    out = fill_defaults(partners(spark, tables_dir), {"country": "Unknown", "vat_id": "none", "region": "EU"}, scope=["country"])
    return out.select("uid", "country", "vat_id", "region")


def normalize_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and VAT id under each empty-value mode."""
    p = partners(spark, tables_dir).select("uid", "city", "vat_id")
    parts = [normalize(p, ["city", "vat_id"], mode, EMPTY_MARKER).withColumn("mode", F.lit(mode)) for mode in EMPTY_MODES]
    return reduce(lambda a, b: a.unionByName(b), parts).select("uid", "mode", "city", "vat_id")


def mask_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner names and VAT ids scrambled for use as sample data."""
    p = partners(spark, tables_dir)
    return p.select("uid", mask_text(F.col("name")).alias("name_masked"), mask_text(F.col("vat_id")).alias("vat_masked"))


def render_insert_statements(spark: SparkSession, tables_dir: str, rows_per_query: int = 500) -> DataFrame:
    """Partners rendered as INSERT statements of at most ``rows_per_query`` rows, in uid order."""
    return render_row_batches(
        partners(spark, tables_dir),
        "INSERT INTO partner (uid, partner_no, name, country) VALUES ",
        ["uid", "partner_no", "name", "country"],
        ["uid"],
        rows_per_query,
    )


# Reference SQL (DuckDB dialect) over views named like the tables.
MAP_COLUMNS_SQL = "SELECT uid AS PARTNER_UID, partner_no AS NO, upper(name) AS NAME, 'partners' AS SOURCE FROM partners"

FILL_BASE_COLUMNS_SQL = """
WITH b AS (SELECT country AS c, count(*) FILTER (WHERE country IS NOT NULL AND country <> '') AS fc,
                  count(*) FILTER (WHERE vat_id IS NOT NULL AND vat_id <> '') AS fv FROM partners GROUP BY country)
SELECT p.uid, CASE WHEN b.fc = 0 THEN 'Unknown' ELSE p.country END AS country,
       CASE WHEN b.fv = 0 THEN 'none' ELSE p.vat_id END AS vat_id, 'EU' AS region
FROM partners p JOIN b ON b.c IS NOT DISTINCT FROM p.country
"""

NORMALIZE_EMPTY_SQL = """
SELECT uid, 'as_null' AS mode, CASE WHEN city IS NULL OR city IN ('', '#NULL#') THEN NULL ELSE city END AS city,
       CASE WHEN vat_id IS NULL OR vat_id IN ('', '#NULL#') THEN NULL ELSE vat_id END AS vat_id FROM partners
UNION ALL
SELECT uid, 'as_string', CASE WHEN city IS NULL OR city IN ('', '#NULL#') THEN '' ELSE city END,
       CASE WHEN vat_id IS NULL OR vat_id IN ('', '#NULL#') THEN '' ELSE vat_id END FROM partners
UNION ALL
SELECT uid, 'as_is', CASE WHEN city = '#NULL#' THEN NULL ELSE city END, CASE WHEN vat_id = '#NULL#' THEN NULL ELSE vat_id END FROM partners
"""

MASK_VALUES_SQL = r"""
SELECT uid,
  regexp_replace(regexp_replace(regexp_replace(name, '\p{Lu}', 'X', 'g'), '\p{Ll}', 'x', 'g'), '\p{Nd}', 'n', 'g') AS name_masked,
  regexp_replace(regexp_replace(regexp_replace(vat_id, '\p{Lu}', 'X', 'g'), '\p{Ll}', 'x', 'g'), '\p{Nd}', 'n', 'g') AS vat_masked
FROM partners
"""

RENDER_INSERT_STATEMENTS_SQL = """
WITH r AS (
  SELECT uid, (row_number() OVER (ORDER BY uid) - 1) AS i,
    '(' || concat_ws(', ',
      CASE WHEN uid IS NULL OR uid = '' THEN 'NULL' ELSE '''' || replace(uid, '''', '''''') || '''' END,
      CASE WHEN partner_no IS NULL OR partner_no = '' THEN 'NULL' ELSE '''' || replace(partner_no, '''', '''''') || '''' END,
      CASE WHEN name IS NULL OR name = '' THEN 'NULL' ELSE '''' || replace(name, '''', '''''') || '''' END,
      CASE WHEN country IS NULL OR country = '' THEN 'NULL' ELSE '''' || replace(country, '''', '''''') || '''' END) || ')' AS v
  FROM partners)
SELECT CAST(i // 500 AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS row_count,
  'INSERT INTO partner (uid, partner_no, name, country) VALUES ' || string_agg(v, ', ' ORDER BY i) || ';' AS statement
FROM r GROUP BY 1
"""
