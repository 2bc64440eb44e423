"""SQL statements rendered from rows, written as text for another database."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators.ordered import global_row_index


def sql_literal(col: Column) -> Column:
    """A value as an SQL literal: single-quoted with quotes doubled; empty or NULL gives bare NULL."""
    text = col.cast("string")
    return F.when(text.isNull() | (text == ""), F.lit("NULL")).otherwise(
        F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))
    )


_PLACEHOLDER = re.compile(r"'\[#([^#\]]+)#\]'|\[#([^#\]]+)#\]")


def row_template(template: str) -> Column:
    """A row rendered through an SQL template with ``[#column#]`` placeholders.

    A quoted placeholder (``'[#name#]'``) becomes a quoted, escaped literal, or
    bare NULL when the value is empty; an unquoted one is inserted as text,
    or NULL when empty.
    """
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        if m.group(1) is not None:
            parts.append(sql_literal(F.col(m.group(1))))
        else:
            text = F.col(m.group(2)).cast("string")
            parts.append(F.when(text.isNull() | (text == ""), F.lit("NULL")).otherwise(text))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def template_columns(template: str) -> list[str]:
    return [a or b for a, b in _PLACEHOLDER.findall(template)]


def render_row_batches(
    df: DataFrame,
    statement: str,
    columns: Sequence[str] | str,
    order_by: Sequence[str],
    rows_per_query: int = 500,
    delimiter: str = ", ",
    terminator: str = ";",
) -> DataFrame:
    """Renders rows and joins each batch of rows into one statement.

    ``columns`` is either a list of columns, rendered as ``(v1, v2, ...)``
    tuples of SQL literals, or a row template (see ``row_template``). Rows get
    a distributed global position in ``order_by`` order; batch
    ``position // rows_per_query`` collects at most ``rows_per_query`` rows,
    so no group is unbounded. Output: batch_no, row_count, statement.
    """
    if isinstance(columns, str):
        rendered = row_template(columns)
        columns = template_columns(columns)
    else:
        rendered = F.concat(F.lit("("), F.concat_ws(", ", *[sql_literal(F.col(c)) for c in columns]), F.lit(")"))
    needed = list(dict.fromkeys([*order_by, *columns]))
    indexed = global_row_index(df.select(*needed), order_by, "__ix")
    batches = indexed.select((F.col("__ix") / rows_per_query).cast("int").alias("batch_no"), F.col("__ix"), rendered.alias("__row"))
    grouped = batches.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("row_count"),
        F.array_sort(F.collect_list(F.struct(F.col("__ix"), F.col("__row")))).alias("__rows"),
    )
    body = F.array_join(F.transform(F.col("__rows"), lambda r: r["__row"]), delimiter)
    return grouped.select("batch_no", "row_count", F.concat(F.lit(statement), body, F.lit(terminator)).alias("statement"))


def write_statements(statements: DataFrame, path: str) -> None:
    """Writes one statement per line as text files, ordered by batch within each file."""
    statements.sortWithinPartitions("batch_no").select("statement").write.mode("errorifexists").text(path)
