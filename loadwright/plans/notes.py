"""Reports over step notes: grouped errors, affected rows, newest notes, stitched records, counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.values import month_start
from loadwright.operators.error_families import family_table, message_families
from loadwright.operators.mapping import transpose_columns as transpose
from loadwright.operators.ordered import newest_n
from loadwright.operators.quality import affected_rows as affected, group_errors as group
from loadwright.operators.runlog import stitched_record as stitch
from loadwright.session import new_work_dir
from loadwright.sources.tables import table

COUNTERS = ["count_reads", "count_writes", "count_creates", "count_updates", "count_deletes", "count_errors", "count_warnings"]


def distinct_notes(spark: SparkSession, tables_dir: str, columns: list | None = None) -> DataFrame:
    """Step notes with copies (same oid) read once.

    Copies are exact, so rows are cut to ``columns`` (possibly derived on the
    map side) and made distinct with a hash aggregate over those columns only.
    """
    notes = table(spark, tables_dir, "step_notes")
    if columns is None:
        return notes.dropDuplicates(["oid"])
    return notes.select(*columns).distinct()


def group_errors(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Error notes as messages: one per error up to the threshold, else one per distinct message."""
    errors = distinct_notes(spark, tables_dir, ["oid", "step_run_oid", "message", "message_type"]).where(F.col("message_type") == "error")
    return group(errors, ["step_run_oid"], "message", threshold).select("step_run_oid", "message", "occurrences", "grouped")


def store_error_families(messages: DataFrame, folder: str) -> DataFrame:
    """Write ``messages`` with the template of their family, and the table of ``families``, to a new folder; returns the former."""
    message_families(messages).write.parquet(f"{folder}/messages")
    stored = messages.sparkSession.read.parquet(f"{folder}/messages")
    family_table(stored).write.parquet(f"{folder}/families")
    return stored


def error_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The family of every error message of step runs and notes, so that messages differing only in values count as one."""
    runs = table(spark, tables_dir, "step_runs").where("error_flag = 1").select("oid", F.col("error_message").alias("message"))
    errors = distinct_notes(spark, tables_dir, ["oid", "message", "message_type"]).where("message_type = 'error'").select("oid", "message")
    both = runs.withColumn("table_name", F.lit("step_runs")).unionByName(errors.withColumn("table_name", F.lit("step_notes")))
    return store_error_families(both, new_work_dir(spark, "error-families")).select("table_name", "oid", "template")


def affected_rows(spark: SparkSession, tables_dir: str, sample: int = 10) -> DataFrame:
    """Per error or warning note: sample size and all failing row numbers."""
    notes = table(spark, tables_dir, "step_notes").where(F.col("message_type").isin("error", "warning"))
    notes = notes.withColumn("__ctx", F.try_parse_json(F.col("context_data"))).where(F.col("__ctx").isNotNull())
    return affected(notes, F.col("__ctx"), sample, keep=[F.col("oid").alias("note_oid")]).distinct()


def latest_notes(spark: SparkSession, tables_dir: str, limit: int = 500) -> DataFrame:
    """Each flow run's notes numbered from newest, only the newest ``limit`` kept."""
    notes = distinct_notes(spark, tables_dir, ["oid", "flow_run_oid", "created_on"])
    ranked = newest_n(notes, ["flow_run_oid"], [F.col("created_on").desc(), F.col("oid").desc()], limit)
    return ranked.select("flow_run_oid", F.col("oid").alias("note_oid"), "rank")


def stitched_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step run, the newest non-NULL message code, context and read count, possibly from different notes."""
    notes = table(spark, tables_dir, "step_notes")
    return stitch(notes, ["step_run_oid"], ["created_on", "oid"], ["message_code", "context_data", "count_reads"])


def transpose_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Note counters as rows: one per note and non-NULL counter."""
    notes = table(spark, tables_dir, "step_notes")
    out = transpose(notes.select(F.col("oid").alias("note_oid"), *COUNTERS), ["note_oid"], COUNTERS, "counter", "value", strip_prefix="count_")
    return out.select("note_oid", "counter", F.col("value").cast("int"))


def note_counter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sums of note counters per flow, notes joined to their step runs."""
    notes = distinct_notes(spark, tables_dir, ["oid", "step_run_oid", "created_on", *COUNTERS])
    runs = table(spark, tables_dir, "step_runs").select(F.col("oid").alias("__run"), "flow_oid")
    joined = notes.join(runs, notes["step_run_oid"] == runs["__run"], "inner")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c.removeprefix("count_")) for c in COUNTERS]
    return joined.groupBy("flow_oid", month_start(F.col("created_on")).alias("month")).agg(F.count(F.lit(1)).alias("notes"), *sums)


# Reference SQL (DuckDB dialect) over views named like the tables.
_DISTINCT_NOTES = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY oid) AS __rn FROM step_notes) WHERE __rn = 1)"

GROUP_ERRORS_SQL = f"""
WITH e AS (SELECT * FROM {_DISTINCT_NOTES} WHERE message_type = 'error'),
t AS (SELECT step_run_oid, count(*) AS n FROM e GROUP BY step_run_oid)
SELECT e.step_run_oid, e.message, 1 AS occurrences, false AS grouped
FROM e JOIN t ON t.step_run_oid IS NOT DISTINCT FROM e.step_run_oid WHERE t.n <= 5
UNION ALL
SELECT e.step_run_oid, e.message, count(*) AS occurrences, true AS grouped
FROM e JOIN t ON t.step_run_oid IS NOT DISTINCT FROM e.step_run_oid WHERE t.n > 5 GROUP BY e.step_run_oid, e.message
"""

LATEST_NOTES_SQL = f"""
SELECT flow_run_oid, note_oid, rank FROM (
  SELECT flow_run_oid, oid AS note_oid,
         CAST(row_number() OVER (PARTITION BY flow_run_oid ORDER BY created_on DESC, oid DESC) AS INTEGER) AS rank
  FROM {_DISTINCT_NOTES}) WHERE rank <= 500
"""

STITCHED_RECORD_SQL = """
SELECT step_run_oid,
  arg_max(message_code, (created_on, oid)) FILTER (WHERE message_code IS NOT NULL) AS message_code,
  arg_max(context_data, (created_on, oid)) FILTER (WHERE context_data IS NOT NULL) AS context_data,
  arg_max(count_reads, (created_on, oid)) FILTER (WHERE count_reads IS NOT NULL) AS count_reads
FROM step_notes GROUP BY step_run_oid
"""

TRANSPOSE_COLUMNS_SQL = """
SELECT note_oid, counter, value FROM (
  SELECT oid AS note_oid, 'reads' AS counter, count_reads AS value FROM step_notes
  UNION ALL SELECT oid, 'writes', count_writes FROM step_notes
  UNION ALL SELECT oid, 'creates', count_creates FROM step_notes
  UNION ALL SELECT oid, 'updates', count_updates FROM step_notes
  UNION ALL SELECT oid, 'deletes', count_deletes FROM step_notes
  UNION ALL SELECT oid, 'errors', count_errors FROM step_notes
  UNION ALL SELECT oid, 'warnings', count_warnings FROM step_notes) WHERE value IS NOT NULL
"""

NOTE_COUNTER_TOTALS_SQL = f"""
SELECT r.flow_oid, CAST(date_trunc('month', n.created_on) AS DATE) AS month, count(*) AS notes,
  coalesce(sum(count_reads), 0) AS reads, coalesce(sum(count_writes), 0) AS writes, coalesce(sum(count_creates), 0) AS creates,
  coalesce(sum(count_updates), 0) AS updates, coalesce(sum(count_deletes), 0) AS deletes, coalesce(sum(count_errors), 0) AS errors,
  coalesce(sum(count_warnings), 0) AS warnings
FROM {_DISTINCT_NOTES} n JOIN step_runs r ON r.oid = n.step_run_oid GROUP BY 1, 2
"""

AFFECTED_ROWS_SQL = f"""
SELECT oid AS note_oid,
  CAST(least(coalesce(json_array_length(context_data::JSON, '$.rows'), 0), 10) AS INTEGER) AS sample_size,
  coalesce(list_sort(list_distinct(list_filter(
     list_transform(CAST(json_extract(context_data::JSON, '$.row_numbers[*]') AS JSON[]), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL))), []) AS row_numbers
FROM {_DISTINCT_NOTES} WHERE message_type IN ('error', 'warning') AND json_valid(context_data)
"""
