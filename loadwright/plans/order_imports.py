"""Order import from stored web requests: the import itself, its side outputs and its checks."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import json as J
from loadwright.functions.ids import stable_id, uuid_text
from loadwright.functions.values import month_start, ts
from loadwright.operators.loads import insert_ignore as insert_ignore_op
from loadwright.operators.loads import insert_or_update as insert_or_update_op
from loadwright.operators.loads import replace_rows as replace_rows_op
from loadwright.operators.loads import upsert_matching
from loadwright.operators.lookups import lookup_values
from loadwright.operators.mapping import expand_attribute_group as expand_attributes
from loadwright.operators.mapping import nested_child_rows as split_children
from loadwright.operators.quality import FieldRule, duplicate_keys as duplicate_key_rows
from loadwright.operators.runlog import load_counters as audit_counters
from loadwright.operators.quality import quarantine_invalid as quarantine
from loadwright.operators.quality import validate_schema as validate
from loadwright.plans import order_rules as R
from loadwright.session import new_work_dir
from loadwright.sources.payloads import ORDER_SCALARS, scalar_text
from loadwright.sources.payloads import payload_records as read_payload_records
from loadwright.sources.tables import table

IMPORT_RUN_ID = "import-2026-07-01"
REPLAY_RUN_ID = "replay-2026-07-01"
CLOCK = "2026-07-01 00:00:00"


def _importable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.order_requests(spark, tables_dir).where(F.col("status") != R.CANCELED)


def _reasons(records: DataFrame) -> DataFrame:
    reasons = F.array(
        F.when(F.col("number_missing"), F.lit("number")),
        F.when(~F.col("date_ok"), F.lit("date")),
        F.when(~F.col("total_ok"), F.lit("total")),
        F.when(F.col("supplier_ambiguous"), F.lit("supplier")),
    )
    return records.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))


def check_records(records: DataFrame, partners: DataFrame) -> DataFrame:
    """Order records with their supplier looked up and the reasons to reject them."""
    return _reasons(R.with_supplier(records, partners))


def checked_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importable order records with supplier lookup and their reject reasons."""
    return check_records(R.order_records(_importable(spark, tables_dir)), table(spark, tables_dir, "partners"))


def order_payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected order record with its request, position and reasons (number, date, total, supplier)."""
    recs = checked_order_records(spark, tables_dir)
    return recs.where(F.size("reasons") > 0).select("request_oid", "position", "number", "reasons")


def order_changes(checked: DataFrame, run_id: str, now: Column) -> DataFrame:
    """Accepted records reduced to the last one per number, as rows for the order table.

    ``received`` (request time, request id, position) tells which record a row comes from.
    """
    received = F.struct("created_on", "request_oid", "position")
    last = checked.where(F.size("reasons") == 0).groupBy("number").agg(
        F.max_by(
            F.struct(
                R.parse_order_date(F.col("date_text")).alias("order_date"),
                F.col("supplier_uid"),
                F.col("status"),
                F.col("total_text").try_cast("decimal(14,2)").alias("total"),
                F.col("currency"),
            ),
            received,
        ).alias("r"),
        F.max(received).alias("received"),
    )
    return last.select(
        "number", "r.order_date", "r.supplier_uid", "r.status", "r.total", "r.currency",
        F.lit(run_id).alias("flow_run_oid"), now.alias("modified_on"), "received",
    )


def _upsert_orders(changes: DataFrame, orders: DataFrame) -> DataFrame:
    merged = upsert_matching(changes, orders, ["number"], unique=True)
    uid = F.coalesce(F.col("order_uid"), uuid_text(stable_id(F.lit("order"), F.col("number"))))
    return merged.withColumn("order_uid", uid).select(*orders.columns)


def import_order_payloads(spark: SparkSession, tables_dir: str, run_id: str = IMPORT_RUN_ID, now: str = CLOCK) -> DataFrame:
    """Next state of the order table after importing all order requests.

    Per number the last accepted record (by request time, request id,
    position) updates its row, keeping the note and id; new numbers are
    created with a stable id derived from the number. Written rows carry the
    run id and the clock.
    """
    changes = order_changes(checked_order_records(spark, tables_dir), run_id, ts(now)).drop("received")
    return _upsert_orders(changes, table(spark, tables_dir, "order_target"))


def import_newer_orders(checked: DataFrame, orders: DataFrame, run_id: str, now: Column) -> DataFrame:
    """Next state of an order table that is imported in several parts, in any order.

    The table keeps in ``received`` which record each order was last written
    from, and only a later record replaces it. Parts that arrive late or twice
    thus give the table that one import of everything would give. A table
    without the column starts with no record applied.
    """
    changes = order_changes(checked, run_id, now)
    if "received" not in orders.columns:
        orders = orders.withColumn("received", F.lit(None).cast(changes.schema["received"].dataType))
    applied = orders.where(F.col("received").isNotNull()).groupBy(F.col("number").alias("__number")).agg(F.max("received").alias("__applied"))
    newer = changes.join(applied, changes["number"] == applied["__number"], "left").where(
        F.col("__applied").isNull() | (F.col("received") > F.col("__applied")))
    return _upsert_orders(newer.drop("__number", "__applied"), orders)


def import_job_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one import of all order requests appends to the run log: a run entry with counts, and its error notes."""
    return import_log_entries(checked_order_records(spark, tables_dir), table(spark, tables_dir, "order_target"))


def import_log_entries(checked: DataFrame, orders: DataFrame, threshold: int = 5) -> DataFrame:
    """One ``run`` entry counting the records, and a ``note`` per error; above ``threshold`` errors, one per reason.

    All counts come from one aggregate, so the notes are unfolded from a single row.
    """
    existing = orders.select(F.col("number").alias("__number")).distinct()
    tagged = checked.join(existing, checked["number"] == existing["__number"], "left")
    accepted, known = F.size("reasons") == 0, F.col("__number").isNotNull()
    errors = F.array(*[
        F.struct(F.lit(r).alias("reason"), F.count_if(F.array_contains("reasons", r)).alias("n")) for r in ("number", "date", "total", "supplier")
    ])
    counts = tagged.agg(
        F.count(F.lit(1)).alias("reads"), F.count_if(accepted & ~known).alias("creates"), F.count_if(accepted & known).alias("updates"),
        F.count_if(~accepted).alias("rejects"), errors.alias("errors"))
    n_errors = F.aggregate("errors", F.lit(0).cast("bigint"), lambda total, e: total + e["n"])
    run = counts.select(F.lit("run").alias("entry"), (F.col("creates") + F.col("updates") > 0).alias("success"), "reads", "creates", "updates", "rejects")
    notes = counts.select(n_errors.alias("total"), F.explode("errors").alias("e")).where(F.col("e.n") > 0)
    grouped = F.col("total") > threshold
    notes = notes.select(
        F.lit("note").alias("entry"), F.col("e.reason").alias("reason"),
        F.explode(F.when(grouped, F.array("e.n")).otherwise(F.array_repeat(F.lit(1).cast("bigint"), F.least("e.n", F.lit(threshold)).cast("int")))).alias("occurrences"))
    return run.unionByName(notes, allowMissingColumns=True)


def order_import_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Created, updated and rejected record counts per supplier country for one import of all order requests."""
    recs = R.order_records(_importable(spark, tables_dir))
    recs = R.with_supplier(recs, table(spark, tables_dir, "partners"))
    numbers = table(spark, tables_dir, "order_target").select(F.col("number").alias("__existing")).distinct()
    tagged = recs.join(numbers, recs["number"] == numbers["__existing"], "left")
    rejected = F.col("number_missing") | ~F.col("date_ok")
    return tagged.groupBy(F.col("supplier_country").alias("country")).agg(
        F.count_if(~rejected & F.col("__existing").isNull()).alias("created"),
        F.count_if(~rejected & F.col("__existing").isNotNull()).alias("updated"),
        F.count_if(rejected).alias("rejected"),
    )


def load_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit row per order request: records read, created, updated, written, deleted and in error."""
    recs = R.order_records(R.order_requests(spark, tables_dir))
    numbers = table(spark, tables_dir, "order_target").select(F.col("number").alias("__existing")).distinct()
    tagged = recs.join(numbers, recs["number"] == numbers["__existing"], "left")
    op = (F.when(F.col("number_missing") | ~F.col("date_ok"), F.lit("error"))
          .when(F.col("__existing").isNotNull(), F.lit("update")).otherwise(F.lit("create")))
    counters = audit_counters(tagged.withColumn("_op", op), ["request_oid"])
    return counters.select("request_oid", "reads", "creates", "updates", "writes", "deletes", "errors")


def replay_failed_requests(spark: SparkSession, tables_dir: str, run_id: str = REPLAY_RUN_ID) -> DataFrame:
    """Records of failed order requests (status 70), stamped with the replay run id."""
    failed = R.order_requests(spark, tables_dir).where(F.col("status") == R.FAILED)
    recs = read_payload_records(failed, select=["request_oid", "position", R.number_text().alias("number")])
    return recs.withColumn("run_id", F.lit(run_id))


def _all_records(spark: SparkSession, tables_dir: str, select: list) -> DataFrame:
    return read_payload_records(table(spark, tables_dir, "web_requests"), select=select)


def payload_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request body as one row per order record, declared properties only, values as text."""
    return _all_records(spark, tables_dir, [
        "request_oid", "position",
        *[scalar_text(f).alias(f) for f in ORDER_SCALARS],
        J.present(F.col("f.Number")).alias("has_number"),
    ])


def _supplier_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _all_records(spark, tables_dir, ["request_oid", "position", F.col("t.SupplierNo").alias("supplier_no")])


def lookup_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier number replaced by the partner uid; misses stay empty, ambiguous numbers are flagged."""
    recs = _supplier_records(spark, tables_dir)
    out = lookup_values(recs, table(spark, tables_dir, "partners"), {"supplier_no": "partner_no"}, "uid", "supplier_uid", ambiguous_col="ambiguous")
    return out.select("request_oid", "position", "supplier_uid", "ambiguous")


def lookup_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner uid looked up beside the supplier number it came from."""
    recs = _supplier_records(spark, tables_dir)
    out = lookup_values(recs, table(spark, tables_dir, "partners"), {"supplier_no": "partner_no"}, "uid", "supplier_uid")
    return out.select("request_oid", "position", "supplier_no", "supplier_uid")


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records sharing an order number with another record across the request log."""
    recs = _all_records(spark, tables_dir, ["request_oid", "position", R.number_text().alias("number")])
    return duplicate_key_rows(recs, ["number"]).select("request_oid", "position", "number", "occurrences")


def _date_reason() -> Column:
    d = F.col("f.Date")
    text = F.col("t.Date")
    return J.filled(d) & (text != "") & R.parse_order_date(text).isNull()


def _total_reason() -> Column:
    tot = F.col("f.Total")
    kind = J.json_kind(tot)
    text_number = (kind == "string") & F.col("t.Total").rlike(r"^\s*[+-]?([0-9]+\.[0-9]*|\.[0-9]+)\s*$")
    return J.filled(tot) & ~((kind == "number") | text_number)


def quarantine_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records flagged as quarantined with reasons (date, total) when invalid rows are skipped."""
    reasons = F.filter(F.array(F.when(_date_reason(), F.lit("date")), F.when(_total_reason(), F.lit("total"))), lambda r: r.isNotNull())
    recs = _all_records(spark, tables_dir, ["request_oid", "position", reasons.alias("reasons")])
    return quarantine(recs, "reasons", skip_invalid_rows=True).select("request_oid", "position", "quarantined", "reasons")


ORDER_SCHEMA_RULES = [
    FieldRule("Number", kind="string", required=True),
    FieldRule("Date", kind="string", required=True, pattern=R.DATE_PATTERN),
    FieldRule("SupplierNo"),
    FieldRule("Country"),
    FieldRule("Status", enum=("open", "confirmed", "shipped", "cancelled", "invoiced")),
    FieldRule("Total", kind="number", required=True, minimum=0),
    FieldRule("Currency", enum=("EUR", "USD", "PLN")),
    FieldRule("Lines", kind="array"),
    FieldRule("CustomAttributes", kind="object"),
]


def validate_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per violation of the declared order record schema."""
    recs = _all_records(spark, tables_dir, ["request_oid", "position", "rec"])
    out = validate(recs, F.col("rec"), ORDER_SCHEMA_RULES, additional_properties=False, keep=["request_oid", "position"])
    return out.select("request_oid", F.col("position").alias("row_no"), "property", "rule")


def _lines_failed() -> Column:
    lines = F.col("f.Lines")
    return J.filled(lines) & F.coalesce(F.col("t.Lines") != "", F.lit(True)) & ~J.is_array(lines)


def cast_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record values cast to the declared types, each failed cast named on its row."""
    date_text = F.col("t.Date")
    order_date = R.parse_order_date(date_text)
    tot = F.col("f.Total")
    kind = J.json_kind(tot)
    text_number = (kind == "string") & F.col("t.Total").rlike(r"^\s*[+-]?([0-9]+\.[0-9]*|\.[0-9]+)\s*$")
    total = F.when((kind == "number") | text_number, J.numeric_text(F.col("t.Total")))
    filled_text = lambda f: J.filled(F.col(f"f.{f}")) & (F.col(f"t.{f}") != "")
    errors = F.array(
        F.when(filled_text("Date") & order_date.isNull(), F.lit("Date")),
        F.when(filled_text("Total") & total.isNull(), F.lit("Total")),
        F.when(_lines_failed(), F.lit("Lines")),
    )
    return _all_records(spark, tables_dir, [
        "request_oid", "position", R.number_text().alias("number"), order_date.alias("order_date"), total.alias("total"),
        F.filter(errors, lambda e: e.isNotNull()).alias("errors"),
    ])


def flatten_complex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines as a delimited list of materials and CustomAttributes as JSON text (keys in their original order)."""
    lines = F.try_variant_get(F.col("f.Lines"), "$", "array<variant>")
    materials = F.array_join(F.transform(lines, lambda x: F.try_variant_get(x, "$.Material", "string")), ",")
    attrs = F.col("f.CustomAttributes")
    return _all_records(spark, tables_dir, [
        "request_oid", "position", materials.alias("materials"),
        F.when(J.filled(attrs), F.col("t.CustomAttributes")).alias("attributes"),
    ])


CUSTOM_ATTRIBUTES = [("cost_center", "string"), ("priority", "bigint"), ("incoterm", "string")]


def expand_attribute_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Custom attributes kept as JSON, one typed column per declared attribute."""
    recs = _all_records(spark, tables_dir, ["request_oid", "position", F.col("f.CustomAttributes").alias("__attrs")])
    obj = F.when(J.is_object(F.col("__attrs")), F.col("__attrs"))
    return expand_attributes(recs, obj, CUSTOM_ATTRIBUTES).select("request_oid", "position", *[n for n, _ in CUSTOM_ATTRIBUTES])


def _integer(v: Column) -> Column:
    d = F.try_variant_get(v, "$", "double")
    return F.when((J.json_kind(v) == "number") & (d == F.floor(d)), F.try_variant_get(v, "$", "bigint"))


def nested_child_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One child row per order line, carrying the record's request, position and number."""
    recs = _all_records(spark, tables_dir, [
        "request_oid", "position", R.number_text().alias("number"),
        F.try_variant_get(F.col("f.Lines"), "$", "array<variant>").alias("__lines"),
    ])
    lines = split_children(recs, ["request_oid", "position", "number"], F.col("__lines"), "line_index", "l")
    l = F.col("l")
    pos = F.try_variant_get(l, "$.Pos", "variant")
    mat = F.try_variant_get(l, "$.Material", "variant")
    qty = F.try_variant_get(l, "$.Qty", "variant")
    price = F.try_variant_get(l, "$.Price", "variant")
    return lines.select(
        "request_oid", "position", "number", "line_index",
        _integer(pos).alias("pos"),
        F.when(J.json_kind(mat) == "string", F.try_variant_get(mat, "$", "string")).alias("material"),
        _integer(qty).alias("qty"),
        F.when(J.json_kind(price) == "number", F.try_variant_get(price, "$", "double")).alias("price"),
    )


def generate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable id per record from its business key: md5 of 'order|' and the number."""
    recs = _all_records(spark, tables_dir, ["request_oid", "position", R.number_text().alias("number")])
    return recs.where(F.col("number").isNotNull() & (F.col("number") != "")).withColumn(
        "record_id", stable_id(F.lit("order"), F.col("number"))
    )


def trace_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records rejected for their date, with their request, position and original JSON."""
    bad_date = J.filled(F.col("f.Date")) & R.parse_order_date(F.col("t.Date")).isNull()
    recs = _all_records(spark, tables_dir, [
        "request_oid", "position", R.number_text().alias("number"), F.col("rec_json").alias("source"), bad_date.alias("__bad"),
    ])
    return recs.where("__bad").drop("__bad")


def supplier_lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier numbers matching no partner, and whether trimming and upper-casing would fix them."""
    recs = _supplier_records(spark, tables_dir).where(F.col("supplier_no").isNotNull())
    partners = table(spark, tables_dir, "partners").select("partner_no")
    known = partners.select(F.col("partner_no").alias("__p")).distinct()
    misses = recs.join(known, recs["supplier_no"] == known["__p"], "left_anti")
    per_value = misses.groupBy("supplier_no").agg(F.count(F.lit(1)).alias("records"), F.count_distinct("request_oid").alias("requests"))
    norm = partners.select(F.upper(F.trim(F.col("partner_no"))).alias("__n")).distinct().withColumn("__fix", F.lit(True))
    out = per_value.join(norm, F.upper(F.trim(per_value["supplier_no"])) == norm["__n"], "left")
    return out.select("supplier_no", "records", "requests", F.coalesce(F.col("__fix"), F.lit(False)).alias("fixable"))


def approx_distinct_numbers_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and an approximate distinct count of order numbers per route and month.

    Distinct numbers come from mergeable HLL sketches (exact below a few
    hundred values, within about 2% above), so the whole log is counted
    without shuffling the numbers themselves.
    """
    recs = _all_records(spark, tables_dir, [
        "request_oid", "position", "route_oid", month_start(F.col("created_on")).alias("month"), R.number_text().alias("number"),
    ])
    return recs.groupBy("route_oid", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("number"), 12)).alias("distinct_numbers"),
    )


def _number_status_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and status of all records, stored first: loads read their source several times, bodies are parsed once."""
    path = new_work_dir(spark, "record-status")
    _parsed_number_status(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def _parsed_number_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _all_records(spark, tables_dir, [
        "request_oid", "position", "created_on", R.number_text().alias("number"), F.col("t.Status").alias("status"),
    ]).select("number", "status", F.col("created_on").alias("__t"), F.col("request_oid").alias("__r"), F.col("position").alias("__p"))


def _order_status_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "order_target").select("number", "status", "note")


def insert_or_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT ... ON DUPLICATE KEY UPDATE of record numbers and statuses into the order table."""
    out = insert_or_update_op(_number_status_source(spark, tables_dir), _order_status_target(spark, tables_dir), ["number"], ["__t", "__r", "__p"])
    return out.select("number", "status", "note")


def replace_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """REPLACE INTO the order table: a record replaces the whole row of its number."""
    src = _number_status_source(spark, tables_dir).where(F.col("number").isNotNull())
    out = replace_rows_op(src, _order_status_target(spark, tables_dir), ["number"], ["__t", "__r", "__p"])
    return out.select("number", "status", "note")


def insert_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT IGNORE: only numbers the order table lacks are added, from their first record."""
    src = _number_status_source(spark, tables_dir).where(F.col("number").isNotNull())
    out = insert_ignore_op(src, _order_status_target(spark, tables_dir), ["number"], ["__t", "__r", "__p"])
    return out.select("number", "status", "note")


# Reference SQL (DuckDB dialect) over views named like the tables.
_ALL = R.ORDER_RECORDS_SQL.replace("{requests}", "web_requests")
_ORDERS = R.ORDER_RECORDS_SQL.replace("{requests}", R.ORDER_ROUTE_REQUESTS_SQL)
_IMPORTABLE = R.ORDER_RECORDS_SQL.replace("{requests}", f"(SELECT * FROM {R.ORDER_ROUTE_REQUESTS_SQL} WHERE status <> 90)")
_CANDIDATES = "(SELECT partner_no, count(*) AS n, min(uid) AS uid, arg_min(country, uid) AS country FROM partners GROUP BY partner_no)"
_TOTAL_OK = "(total_kind IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR') AND coalesce(TRY_CAST(total_text AS DOUBLE) >= 0, false))"

PAYLOAD_RECORDS_SQL = _ALL + """
SELECT request_oid, position, rec->>'Number' AS Number, rec->>'Date' AS Date, rec->>'SupplierNo' AS SupplierNo,
  rec->>'Country' AS Country, rec->>'Status' AS Status, rec->>'Total' AS Total, rec->>'Currency' AS Currency,
  json_exists(rec, '$.Number') AS has_number
FROM records
"""

LOOKUP_REPLACE_SQL = _ALL + f"""
SELECT r.request_oid, r.position, CASE WHEN c.n = 1 THEN c.uid END AS supplier_uid, coalesce(c.n > 1, false) AS ambiguous
FROM records r LEFT JOIN {_CANDIDATES} c ON c.partner_no = r.supplier_no
"""

LOOKUP_ADD_SQL = _ALL + f"""
SELECT r.request_oid, r.position, r.supplier_no, CASE WHEN c.n = 1 THEN c.uid END AS supplier_uid
FROM records r LEFT JOIN {_CANDIDATES} c ON c.partner_no = r.supplier_no
"""

DUPLICATE_KEYS_SQL = _ALL + """
SELECT request_oid, position, number, occurrences FROM (
  SELECT request_oid, position, number, count(*) OVER (PARTITION BY number) AS occurrences FROM records WHERE number IS NOT NULL)
WHERE occurrences > 1
"""

GENERATE_IDS_SQL = _ALL + """
SELECT request_oid, position, number, md5('order|' || number) AS record_id FROM records WHERE coalesce(number, '') <> ''
"""

SUPPLIER_LOOKUP_MISSES_SQL = _ALL + """
SELECT supplier_no, count(*) AS records, count(DISTINCT request_oid) AS requests,
  upper(trim(supplier_no)) IN (SELECT upper(trim(partner_no)) FROM partners) AS fixable
FROM records WHERE supplier_no IS NOT NULL AND supplier_no NOT IN (SELECT partner_no FROM partners) GROUP BY supplier_no
"""

REPLAY_FAILED_REQUESTS_SQL = R.ORDER_RECORDS_SQL.replace("{requests}", f"(SELECT * FROM {R.ORDER_ROUTE_REQUESTS_SQL} WHERE status = 70)") + """
SELECT request_oid, position, number, 'replay-2026-07-01' AS run_id FROM records
"""

ORDER_PAYLOAD_REJECTS_SQL = _IMPORTABLE + f"""
SELECT request_oid, position, number, reasons FROM (
  SELECT r.request_oid, r.position, r.number,
    list_filter([CASE WHEN number_missing THEN 'number' END, CASE WHEN NOT date_ok THEN 'date' END,
                 CASE WHEN NOT {_TOTAL_OK} THEN 'total' END, CASE WHEN c.n > 1 THEN 'supplier' END], lambda x: x IS NOT NULL) AS reasons
  FROM records r LEFT JOIN {_CANDIDATES} c ON c.partner_no = r.supplier_no)
WHERE len(reasons) > 0
"""

ORDER_IMPORT_OUTCOMES_SQL = _IMPORTABLE + f"""
SELECT CASE WHEN c.n = 1 THEN c.country END AS country,
  count(*) FILTER (WHERE NOT (number_missing OR NOT date_ok) AND r.number NOT IN (SELECT number FROM order_target)) AS created,
  count(*) FILTER (WHERE NOT (number_missing OR NOT date_ok) AND r.number IN (SELECT number FROM order_target)) AS updated,
  count(*) FILTER (WHERE number_missing OR NOT date_ok) AS rejected
FROM records r LEFT JOIN {_CANDIDATES} c ON c.partner_no = r.supplier_no GROUP BY 1
"""

LOAD_COUNTERS_SQL = _ORDERS + """
SELECT request_oid, count(*) AS reads,
  count(*) FILTER (WHERE NOT (number_missing OR NOT date_ok) AND number NOT IN (SELECT number FROM order_target)) AS creates,
  count(*) FILTER (WHERE NOT (number_missing OR NOT date_ok) AND number IN (SELECT number FROM order_target)) AS updates,
  count(*) FILTER (WHERE NOT (number_missing OR NOT date_ok)) AS writes, 0 AS deletes,
  count(*) FILTER (WHERE number_missing OR NOT date_ok) AS errors
FROM records GROUP BY request_oid
"""

IMPORT_ORDER_PAYLOADS_SQL = _IMPORTABLE + f""",
accepted AS (
  SELECT r.*, CASE WHEN c.n = 1 THEN c.uid END AS supplier_uid FROM records r LEFT JOIN {_CANDIDATES} c ON c.partner_no = r.supplier_no
  WHERE NOT number_missing AND date_ok AND {_TOTAL_OK} AND coalesce(c.n, 0) <= 1),
last AS (
  SELECT number, arg_max(struct_pack(d := CAST(strptime(date_text, '%d.%m.%Y') AS DATE), s := supplier_uid, st := status,
                                     t := TRY_CAST(total_text AS DECIMAL(14,2)), c := currency), (created_on, request_oid, position)) AS v
  FROM accepted GROUP BY number)
SELECT coalesce(o.order_uid, CASE WHEN o.number IS NULL THEN
         substr(md5('order|' || l.number), 1, 8) || '-' || substr(md5('order|' || l.number), 9, 4) || '-' || substr(md5('order|' || l.number), 13, 4)
         || '-' || substr(md5('order|' || l.number), 17, 4) || '-' || substr(md5('order|' || l.number), 21, 12) END) AS order_uid,
  coalesce(o.number, l.number) AS number,
  CASE WHEN l.number IS NOT NULL THEN l.v.d ELSE o.order_date END AS order_date,
  CASE WHEN l.number IS NOT NULL THEN l.v.s ELSE o.supplier_uid END AS supplier_uid,
  CASE WHEN l.number IS NOT NULL THEN l.v.st ELSE o.status END AS status,
  CASE WHEN l.number IS NOT NULL THEN l.v.t ELSE o.total END AS total,
  CASE WHEN l.number IS NOT NULL THEN l.v.c ELSE o.currency END AS currency,
  o.note,
  CASE WHEN l.number IS NOT NULL THEN 'import-2026-07-01' ELSE o.flow_run_oid END AS flow_run_oid,
  CASE WHEN l.number IS NOT NULL THEN TIMESTAMP '2026-07-01 00:00:00' ELSE o.modified_on END AS modified_on
FROM order_target o FULL OUTER JOIN last l ON l.number = o.number
"""

IMPORT_JOB_RUN_LOG_SQL = _IMPORTABLE + f""",
checked AS (
  SELECT r.number IN (SELECT number FROM order_target) AS known, number_missing AS e1, NOT date_ok AS e2, NOT {_TOTAL_OK} AS e3, coalesce(c.n > 1, false) AS e4
  FROM records r LEFT JOIN {_CANDIDATES} c ON c.partner_no = r.supplier_no),
errors AS (
  SELECT 'number' AS reason FROM checked WHERE e1 UNION ALL SELECT 'date' FROM checked WHERE e2
  UNION ALL SELECT 'total' FROM checked WHERE e3 UNION ALL SELECT 'supplier' FROM checked WHERE e4)
SELECT 'run' AS entry, count(*) FILTER (WHERE NOT (e1 OR e2 OR e3 OR e4)) > 0 AS success, count(*) AS reads,
  count(*) FILTER (WHERE NOT (e1 OR e2 OR e3 OR e4) AND NOT known) AS creates, count(*) FILTER (WHERE NOT (e1 OR e2 OR e3 OR e4) AND known) AS updates,
  count(*) FILTER (WHERE e1 OR e2 OR e3 OR e4) AS rejects, NULL AS reason, NULL AS occurrences FROM checked
UNION ALL SELECT 'note', NULL, NULL, NULL, NULL, NULL, reason, 1 FROM errors WHERE (SELECT count(*) FROM errors) <= 5
UNION ALL SELECT 'note', NULL, NULL, NULL, NULL, NULL, reason, count(*) FROM errors WHERE (SELECT count(*) FROM errors) > 5 GROUP BY reason
"""

_SOURCE = _ALL + """,
src AS (SELECT number, status, row_number() OVER (ORDER BY created_on, request_oid, position) AS seq FROM records)
"""

INSERT_OR_UPDATE_SQL = _SOURCE + """,
last AS (SELECT number, arg_max(status, seq) AS status FROM src WHERE number IS NOT NULL GROUP BY number)
SELECT coalesce(o.number, l.number) AS number, CASE WHEN l.number IS NOT NULL THEN l.status ELSE o.status END AS status, o.note
FROM (SELECT number, status, note FROM order_target) o FULL OUTER JOIN last l ON l.number = o.number
UNION ALL SELECT number, status, NULL FROM src WHERE number IS NULL
"""

REPLACE_ROWS_SQL = _SOURCE + """,
last AS (SELECT number, arg_max(status, seq) AS status FROM src WHERE number IS NOT NULL GROUP BY number)
SELECT number, status, note FROM order_target WHERE number NOT IN (SELECT number FROM last)
UNION ALL SELECT number, status, NULL FROM last
"""

INSERT_IGNORE_SQL = _SOURCE + """,
first AS (SELECT number, arg_min(status, seq) AS status FROM src WHERE number IS NOT NULL GROUP BY number)
SELECT number, status, note FROM order_target
UNION ALL SELECT number, status, NULL FROM first WHERE number NOT IN (SELECT number FROM order_target)
"""

_DOT_NUMBER = r"regexp_full_match(rec->>'Total', '\s*[+-]?([0-9]+\.[0-9]*|\.[0-9]+)\s*')"

CAST_TO_SCHEMA_SQL = _ALL + f""",
c AS (
  SELECT request_oid, position, number,
    CASE WHEN date_ok THEN CAST(strptime(date_text, '%d.%m.%Y') AS DATE) END AS order_date,
    CASE WHEN json_type(rec, '$.Total') IN ('DOUBLE', 'UBIGINT', 'BIGINT') OR (json_type(rec, '$.Total') = 'VARCHAR' AND {_DOT_NUMBER})
         THEN TRY_CAST(rec->>'Total' AS DOUBLE) END AS total,
    rec FROM records)
SELECT request_oid, position, number, order_date, total,
  list_filter([
    CASE WHEN json_type(rec, '$.Date') NOT IN ('NULL') AND rec->>'Date' <> '' AND order_date IS NULL THEN 'Date' END,
    CASE WHEN json_type(rec, '$.Total') NOT IN ('NULL') AND rec->>'Total' <> '' AND total IS NULL THEN 'Total' END,
    CASE WHEN json_type(rec, '$.Lines') NOT IN ('NULL', 'ARRAY') AND coalesce(rec->>'Lines', 'x') <> '' THEN 'Lines' END], lambda x: x IS NOT NULL) AS errors
FROM c
"""

QUARANTINE_INVALID_SQL = _ALL + f"""
SELECT request_oid, position, len(reasons) > 0 AS quarantined, reasons FROM (
  SELECT request_oid, position, list_filter([
    CASE WHEN json_type(rec, '$.Date') <> 'NULL' AND rec->>'Date' <> '' AND NOT date_ok THEN 'date' END,
    CASE WHEN json_type(rec, '$.Total') <> 'NULL' AND NOT (json_type(rec, '$.Total') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         OR (json_type(rec, '$.Total') = 'VARCHAR' AND {_DOT_NUMBER})) THEN 'total' END], lambda x: x IS NOT NULL) AS reasons
  FROM records)
"""

FLATTEN_COMPLEX_SQL = _ALL + """
SELECT request_oid, position,
  CASE WHEN json_type(rec, '$.Lines') = 'ARRAY' THEN
    array_to_string(list_filter(list_transform(CAST(json_extract(rec, '$.Lines[*]') AS JSON[]), lambda l: l->>'Material'), lambda m: m IS NOT NULL), ',') END AS materials,
  CASE WHEN json_type(rec, '$.CustomAttributes') NOT IN ('NULL') THEN json_extract(rec, '$.CustomAttributes')::VARCHAR END AS attributes
FROM records
"""

EXPAND_ATTRIBUTE_GROUP_SQL = _ALL + """
SELECT request_oid, position,
  CASE WHEN json_type(rec, '$.CustomAttributes.cost_center') = 'VARCHAR' THEN rec->'CustomAttributes'->>'cost_center' END AS cost_center,
  CASE WHEN json_type(rec, '$.CustomAttributes.priority') IN ('UBIGINT', 'BIGINT') THEN CAST(rec->'CustomAttributes'->>'priority' AS BIGINT)
       WHEN json_type(rec, '$.CustomAttributes.priority') = 'DOUBLE' AND CAST(rec->'CustomAttributes'->>'priority' AS DOUBLE) = floor(CAST(rec->'CustomAttributes'->>'priority' AS DOUBLE))
       THEN CAST(CAST(rec->'CustomAttributes'->>'priority' AS DOUBLE) AS BIGINT) END AS priority,
  CASE WHEN json_type(rec, '$.CustomAttributes.incoterm') = 'VARCHAR' THEN rec->'CustomAttributes'->>'incoterm' END AS incoterm
FROM records WHERE TRUE
"""

NESTED_CHILD_ROWS_SQL = _ALL + """,
lines AS (SELECT request_oid, position, number, CAST(json_extract(rec, '$.Lines[*]') AS JSON[]) AS ls FROM records WHERE json_type(rec, '$.Lines') = 'ARRAY'),
x AS (SELECT request_oid, position, number, unnest(ls) AS l, CAST(generate_subscripts(ls, 1) - 1 AS INTEGER) AS line_index FROM lines)
SELECT request_oid, position, number, line_index,
  CASE WHEN json_type(l, '$.Pos') IN ('UBIGINT', 'BIGINT') THEN CAST(l->>'Pos' AS BIGINT) END AS pos,
  CASE WHEN json_type(l, '$.Material') = 'VARCHAR' THEN l->>'Material' END AS material,
  CASE WHEN json_type(l, '$.Qty') IN ('UBIGINT', 'BIGINT') THEN CAST(l->>'Qty' AS BIGINT) END AS qty,
  CASE WHEN json_type(l, '$.Price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(l->>'Price' AS DOUBLE) END AS price
FROM x
"""

VALIDATE_SCHEMA_SQL = _ALL + r""",
k AS (SELECT request_oid, position, rec,
        json_type(rec, '$.Number') AS tn, json_type(rec, '$.Date') AS td, json_type(rec, '$.Total') AS tt,
        json_type(rec, '$.Lines') AS tl, json_type(rec, '$.CustomAttributes') AS tc,
        json_type(rec, '$.SupplierNo') AS ts, json_type(rec, '$.Country') AS tco, json_type(rec, '$.Status') AS tst,
        json_type(rec, '$.Currency') AS tcu FROM records),
v AS (
  SELECT request_oid, position, 'Number' AS property, 'required' AS rule FROM k WHERE tn IS NULL
  UNION ALL SELECT request_oid, position, 'Date', 'required' FROM k WHERE td IS NULL
  UNION ALL SELECT request_oid, position, 'Total', 'required' FROM k WHERE tt IS NULL
  UNION ALL SELECT request_oid, position, p, 'nullable' FROM k, (VALUES ('Number'), ('Date'), ('SupplierNo'), ('Country'), ('Status'),
            ('Total'), ('Currency'), ('Lines'), ('CustomAttributes')) AS props(p)
            WHERE json_type(rec, '$.' || p) = 'NULL'
  UNION ALL SELECT request_oid, position, 'Number', 'type' FROM k WHERE tn NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT request_oid, position, 'Date', 'type' FROM k WHERE td NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT request_oid, position, 'Total', 'type' FROM k WHERE tt NOT IN ('NULL', 'DOUBLE', 'UBIGINT', 'BIGINT')
  UNION ALL SELECT request_oid, position, 'Lines', 'type' FROM k WHERE tl NOT IN ('NULL', 'ARRAY')
  UNION ALL SELECT request_oid, position, 'CustomAttributes', 'type' FROM k WHERE tc NOT IN ('NULL', 'OBJECT')
  UNION ALL SELECT request_oid, position, 'Date', 'pattern' FROM k WHERE td = 'VARCHAR' AND NOT regexp_full_match(rec->>'Date', '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
  UNION ALL SELECT request_oid, position, 'Total', 'minimum' FROM k WHERE tt IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND CAST(rec->>'Total' AS DOUBLE) < 0
  UNION ALL SELECT request_oid, position, 'Status', 'enum' FROM k
            WHERE tst IS NOT NULL AND tst <> 'NULL' AND NOT (tst = 'VARCHAR' AND rec->>'Status' IN ('open', 'confirmed', 'shipped', 'cancelled', 'invoiced'))
  UNION ALL SELECT request_oid, position, 'Currency', 'enum' FROM k
            WHERE tcu IS NOT NULL AND tcu <> 'NULL' AND NOT (tcu = 'VARCHAR' AND rec->>'Currency' IN ('EUR', 'USD', 'PLN'))
  UNION ALL SELECT request_oid, position, key, 'additionalProperties' FROM (SELECT request_oid, position, unnest(json_keys(rec)) AS key FROM k)
            WHERE key NOT IN ('Number', 'Date', 'SupplierNo', 'Country', 'Status', 'Total', 'Currency', 'Lines', 'CustomAttributes'))
SELECT request_oid, position AS row_no, property, rule FROM v
"""



def request_status_after_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status each order request takes after one import of all order requests.

    Canceled requests (90) keep their status. Otherwise a request is done (99)
    when its body was read as JSON and none of its records was rejected, and
    failed (70) when the body could not be read (wrong content type, invalid
    JSON) or any record was rejected. One row per request: request_oid,
    old_status, new_status, records, rejected.
    """
    requests = R.order_requests(spark, tables_dir)
    importable = requests.withColumn("http_body", F.when(F.col("status") != R.CANCELED, F.col("http_body")))
    return request_statuses(check_records(R.all_request_records(importable), table(spark, tables_dir, "partners")))


def request_statuses(checked: DataFrame) -> DataFrame:
    """The status after the import for each request of checked rows that include the requests without records."""
    per_request = checked.groupBy("request_oid").agg(
        F.max("request_status").alias("old_status"), F.bool_or("readable").alias("readable"),
        F.count_if("is_record").alias("records"), F.count_if(F.col("is_record") & (F.size("reasons") > 0)).alias("rejected"),
    )
    new_status = (
        F.when(F.col("old_status") == R.CANCELED, F.col("old_status"))
        .when(~F.col("readable") | (F.col("rejected") > 0), F.lit(R.FAILED))
        .otherwise(F.lit(R.DONE))
    )
    return per_request.select("request_oid", "old_status", new_status.cast("int").alias("new_status"), "records", "rejected")


REQUEST_STATUS_AFTER_IMPORT_SQL = _IMPORTABLE.replace(
    "WITH req AS", "WITH readable AS (SELECT DISTINCT oid FROM web_requests WHERE http_body IS NOT NULL AND json_valid(http_body) "
    "AND coalesce(starts_with(lower(trim(http_content_type)), 'application/json'), false)), req AS", 1) + f""",
checked AS (
  SELECT r.request_oid,
    NOT (NOT number_missing AND date_ok AND {_TOTAL_OK} AND coalesce(c.n, 0) <= 1) AS bad
  FROM records r LEFT JOIN {_CANDIDATES} c ON c.partner_no = r.supplier_no),
per AS (SELECT request_oid, count(*) AS records, count(*) FILTER (WHERE bad) AS rejected FROM checked GROUP BY 1),
q AS (SELECT DISTINCT oid, status FROM {R.ORDER_ROUTE_REQUESTS_SQL})
SELECT q.oid AS request_oid, q.status AS old_status,
  CAST(CASE WHEN q.status = 90 THEN q.status
            WHEN q.oid NOT IN (SELECT oid FROM readable) OR coalesce(per.rejected, 0) > 0 THEN 70 ELSE 99 END AS INTEGER) AS new_status,
  coalesce(per.records, 0) AS records, coalesce(per.rejected, 0) AS rejected
FROM q LEFT JOIN per ON per.request_oid = q.oid
"""
