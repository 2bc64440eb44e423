"""Draft schemas of what senders put into their requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.document_schema import infer_schema
from loadwright.sources.payloads import json_content
from loadwright.sources.tables import table


def infer_payload_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, every field that request bodies hold at any depth, as a first draft of the route's schema."""
    requests = table(spark, tables_dir, "web_requests").where(json_content(F.col("http_content_type")) & F.col("http_body").isNotNull())
    return infer_schema(requests, F.col("http_body"), "oid", ["route_oid"])


INFER_PAYLOAD_SCHEMA_SQL = r"""
WITH bodies AS (
  SELECT DISTINCT oid, route_oid, http_body FROM web_requests
  WHERE lower(trim(http_content_type)) LIKE 'application/json%' AND json_valid(http_body)),
nodes AS (
  SELECT b.oid, b.route_oid, t.id, t.parent, regexp_replace(t.fullkey, '\[[0-9]+\]', '[]', 'g') AS path, t.type,
    CASE WHEN t.type = 'VARCHAR' THEN length(t.atom ->> '$') END AS chars
  FROM bodies b, json_tree(b.http_body) t),
paths AS (
  SELECT route_oid, path, count(*) AS occurrences, max(chars) AS max_length, count(*) FILTER (type = 'OBJECT') AS objects,
    list_sort(list(DISTINCT CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'integer' END)) AS types
  FROM nodes GROUP BY ALL)
SELECT p.route_oid, p.path, p.occurrences, p.types, p.max_length, p.occurrences = o.objects AS required
FROM paths p LEFT JOIN paths o
  ON o.route_oid IS NOT DISTINCT FROM p.route_oid AND p.path NOT LIKE '%[]' AND o.path = regexp_replace(p.path, '\.[^.]*$', '') AND p.path <> '$'
"""
