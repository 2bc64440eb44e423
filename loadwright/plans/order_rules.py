"""Rules of the order record import: field texts, validity and reasons.

Order records arrive as JSON with the properties Number, Date (dd.MM.yyyy),
SupplierNo, Country, Status, Total, Currency, Lines and CustomAttributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import json as J
from loadwright.sources.payloads import payload_records
from loadwright.sources.tables import table

DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
ORDER_ROUTE = "orders"
CANCELED = 90
PROCESSING = 20
FAILED = 70
DONE = 99


def number_text() -> Column:
    """Number as text: strings unquoted, JSON numbers as written; NULL when absent or null."""
    return F.col("t.Number")


def number_missing() -> Column:
    """Number absent, JSON null or empty text."""
    return F.coalesce(number_text() == "", F.lit(True))


def parse_order_date(text: Column) -> Column:
    """A dd.MM.yyyy date, NULL when the text is not one (impossible dates included)."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "dd.MM.yyyy"))


def date_valid() -> Column:
    return F.coalesce(parse_order_date(F.col("t.Date")).isNotNull(), F.lit(False))


def total_value() -> Column:
    """Total as double from a JSON number or numeric text (``12,50`` is not numeric)."""
    kind = J.json_kind(F.col("f.Total"))
    return F.when(kind.isin("number", "string"), J.numeric_text(F.col("t.Total")))


def total_numeric_ok() -> Column:
    """Total present, numeric and not negative."""
    v = total_value()
    return F.coalesce(v.isNotNull() & (v >= 0), F.lit(False))


def order_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of the ``orders`` route."""
    return on_order_route(table(spark, tables_dir, "web_requests"), table(spark, tables_dir, "service_routes"))


def on_order_route(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """The requests whose route is ``orders``."""
    routes = routes.where(F.col("route") == ORDER_ROUTE).select(F.col("oid").alias("__route"))
    return requests.join(routes, requests["route_oid"] == routes["__route"], "left_semi")


def supplier_candidates(partners: DataFrame) -> DataFrame:
    """Partners reduced to one row per partner number: candidate count, the uid of a single match, and its country."""
    return partners.where(F.col("partner_no").isNotNull()).groupBy("partner_no").agg(
        F.count(F.lit(1)).alias("__candidates"), F.min("uid").alias("__uid"), F.min_by("country", "uid").alias("__country")
    )


def with_supplier(records: DataFrame, partners: DataFrame, supplier_col: str = "supplier_no") -> DataFrame:
    """Adds ``supplier_uid`` and ``supplier_country`` (single exact match) and ``supplier_ambiguous``."""
    cand = supplier_candidates(partners)
    joined = records.join(cand, records[supplier_col] == cand["partner_no"], "left")
    single = F.col("__candidates") == 1
    return joined.withColumns({
        "supplier_uid": F.when(single, F.col("__uid")),
        "supplier_country": F.when(single, F.col("__country")),
        "supplier_ambiguous": F.coalesce(F.col("__candidates") > 1, F.lit(False)),
    }).drop("partner_no", "__candidates", "__uid", "__country")


def order_fields(extra: list[Column | str] | None = None) -> list[Column | str]:
    """The record columns most order queries use."""
    return [
        "request_oid", "position", "created_on",
        number_text().alias("number"),
        F.col("t.Date").alias("date_text"),
        F.col("t.SupplierNo").alias("supplier_no"),
        F.col("t.Status").alias("status"),
        F.col("t.Currency").alias("currency"),
        F.col("t.Total").alias("total_text"),
        number_missing().alias("number_missing"),
        date_valid().alias("date_ok"),
        total_numeric_ok().alias("total_ok"),
        *(extra or []),
    ]


def order_records(requests: DataFrame, extra: list[Column | str] | None = None) -> DataFrame:
    """Order records of the given requests with the common fields, copies read once."""
    return payload_records(requests, select=order_fields(extra))


def all_request_records(requests: DataFrame) -> DataFrame:
    """Order records as by ``order_records``, plus a row for each request without any.

    ``is_record`` tells them apart, ``readable`` whether the body could be read;
    ``request_status`` and ``modified_on`` come from the request.
    """
    extra = [F.col("status").alias("request_status"), "modified_on", "readable", "is_record"]
    return payload_records(requests, select=order_fields(extra), outer=True)


# Reference SQL (DuckDB dialect): the order records of request bodies, one row per record, copies read
# once. ``{requests}`` is replaced by the request rows to read (a table name or a subquery).
ORDER_RECORDS_SQL = """
WITH req AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY oid) AS __rn FROM {requests}) WHERE __rn = 1),
body AS (
  SELECT *, http_body::JSON AS j FROM req
  WHERE http_body IS NOT NULL AND json_valid(http_body)
    AND coalesce(starts_with(lower(trim(http_content_type)), 'application/json'), false)),
payload AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND json_exists(j, '$.orders') THEN json_extract(j, '$.orders') ELSE j END AS p FROM body),
elems AS (
  SELECT *, CASE WHEN json_type(p) = 'ARRAY' THEN CAST(json_extract(p, '$[*]') AS JSON[])
                 WHEN json_type(p) = 'OBJECT' THEN [p] ELSE CAST([] AS JSON[]) END AS arr FROM payload),
exploded AS (SELECT *, unnest(arr) AS rec, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position FROM elems),
records AS (
  SELECT oid AS request_oid, position, created_on, route_oid, status AS request_status, rec,
    rec->>'Number' AS number, rec->>'Date' AS date_text, rec->>'SupplierNo' AS supplier_no, rec->>'Status' AS status,
    rec->>'Currency' AS currency, rec->>'Total' AS total_text, json_type(rec, '$.Total') AS total_kind,
    coalesce(rec->>'Number', '') = '' AS number_missing,
    coalesce(regexp_full_match(rec->>'Date', '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') AND try_strptime(rec->>'Date', '%d.%m.%Y') IS NOT NULL, false) AS date_ok
  FROM exploded WHERE json_type(rec) = 'OBJECT')
"""

ORDER_ROUTE_REQUESTS_SQL = "(SELECT * FROM web_requests WHERE route_oid IN (SELECT oid FROM service_routes WHERE route = 'orders'))"
