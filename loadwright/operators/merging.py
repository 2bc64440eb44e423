"""Merges on any condition, such as periods that overlap.

``merge_into`` in ``loads`` matches on equal keys. Here a condition decides, so a row can meet several rows of the other
side. A condition on periods alone would compare every row with every other one of the same key. Periods are therefore
put into cells of time first: cells come in sizes that grow eightfold, a period takes the size just above its length and so at most two
cells, and another period's first moment lies in one cell of each size. Two periods overlap if one begins
within the other, so rows only meet if a beginning falls into a cell of the other's period, however long that is.

Cells send each row to many places. Where matched rows also agree in some columns, such as a material, and few rows share
their values, rows are sent once by these values and compared there; only crowded values need cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cell sizes, as powers of eight days or seconds; the largest one takes every period up to the year 9999.
DAY_SIZES, SECOND_SIZES = 8, 13
#: Rows of both tables with the same values of the ``equal`` columns that are compared without cells, at most.
GROUP_ROWS = 1_000


@dataclass(frozen=True)
class Period:
    """Columns of a period's first moment and the first one after it: dates or timestamps."""

    begins: str
    ends: str


def _moment(rows: DataFrame, side: str, column: str) -> Column:
    value = F.col(f"{side}.{column}")
    if rows.schema[side].dataType[column].dataType.typeName() == "date":
        return F.unix_date(value).cast("long")
    return F.unix_seconds(value.cast("timestamp"))


def _beginning_within(periods: DataFrame, points: DataFrame, own: str, other: str, period: Period, sizes: int) -> DataFrame:
    """Pairs of a row of ``periods`` and one of ``points`` whose first moment shares a cell with the period."""
    first, after = _moment(periods, own, period.begins), _moment(periods, own, period.ends)
    size = F.least(F.floor(F.log2(after - first + 1) / 3).cast("int") + 1, F.lit(sizes))
    cells = F.array_distinct(F.array(*[F.call_function("shiftright", x, 3 * F.col("size")) for x in (first, after)]))
    large = periods.withColumn("size", size).withColumn("cell", F.explode(cells))
    start = _moment(points, other, period.begins)
    each = F.transform(F.sequence(F.lit(1), F.lit(sizes)), lambda k: F.struct(k.alias("size"), F.call_function("shiftright", start, 3 * k).alias("cell")))
    return large.join(points.withColumn("c", F.explode(each)).select(other, "c.*"), ["size", "cell"])


def _overlaps_in_cells(s: DataFrame, t: DataFrame, period: Period, sizes: int) -> DataFrame:
    begins, ends = period.begins, period.ends
    source_first = _beginning_within(s, t, "s", "t", period, sizes).where(f"t.`{begins}` >= s.`{begins}` and t.`{begins}` < s.`{ends}`")
    target_first = _beginning_within(t, s, "t", "s", period, sizes).where(f"s.`{begins}` > t.`{begins}` and s.`{begins}` < t.`{ends}`")
    return source_first.select("s", "t").union(target_first.select("s", "t"))


def matches(source: DataFrame, target: DataFrame, on: str, period: Period | None = None, equal: Sequence[str] = ()) -> DataFrame:
    """Pairs (``s``, ``t``) of different source and target rows, as structs, for which the condition holds.

    ``on`` is SQL over ``s.column`` and ``t.column``. With ``period``, columns that both tables have, the two
    periods must also share a moment; an empty period, or one with a NULL bound, shares none. The rows must also have the same
    values, not NULL, in the columns ``equal``; naming them makes a match on periods cheaper than stating this in ``on``.
    """
    s, t = source.select(F.struct(*source.columns).alias("s")).distinct(), target.select(F.struct(*target.columns).alias("t")).distinct()
    same = " and ".join([f"s.`{c}` = t.`{c}`" for c in equal]) or "true"
    if period is None:
        return s.join(t, F.expr(f"({on}) and {same}")).select("s", "t")
    begins, ends = period.begins, period.ends
    sizes = DAY_SIZES if source.schema[begins].dataType.typeName() == "date" else SECOND_SIZES
    known = {name: " and ".join([f"{name}.`{begins}` < {name}.`{ends}`", *[f"{name}.`{c}` is not null" for c in equal]]) for name in "st"}
    s, t = s.where(known["s"]), t.where(known["t"])
    if not equal:
        return _overlaps_in_cells(s, t, period, sizes).where(on)
    values = [side.select(*[F.col(f"{name}.`{c}`").alias(f"v{i}") for i, c in enumerate(equal)]) for side, name in ((s, "s"), (t, "t"))]
    names = values[0].columns
    crowded = F.broadcast(values[0].union(values[1]).groupBy(*names).count().where(F.col("count") > GROUP_ROWS).select(*names))

    def part(side: DataFrame, name: str, how: str) -> DataFrame:
        return side.join(crowded, F.expr(" and ".join(f"{name}.`{c}` = v{i}" for i, c in enumerate(equal))), how)

    overlap = f"s.`{begins}` < t.`{ends}` and t.`{begins}` < s.`{ends}`"
    direct = part(s, "s", "left_anti").join(part(t, "t", "left_anti"), F.expr(f"{same} and {overlap}")).select("s", "t")
    in_cells = _overlaps_in_cells(part(s, "s", "left_semi"), part(t, "t", "left_semi"), period, sizes).where(same)
    return direct.union(in_cells).where(on)


def merge_where(
    source: DataFrame, target: DataFrame, on: str, set_columns: Sequence[str], prefer: Sequence[str] | None = None, period: Period | None = None,
    equal: Sequence[str] = (),
) -> DataFrame:
    """The target after a ``MERGE`` on any condition: matched rows updated, unmatched source rows inserted, none deleted.

    A matched target row takes ``set_columns`` from the source row that is greatest by ``prefer``, NULLs being least;
    without ``prefer``, a second match fails the job. Source rows that meet no target row are inserted as they are, repeats included.
    Rows match as in ``matches``.
    """
    missing = [c for c in (*set_columns, *(prefer or ())) if c not in source.columns]
    if missing:
        raise ValueError(f"merge: columns missing from the source: {missing}")
    pairs = matches(source, target, on, period, equal)
    values = F.struct(*[F.col(f"s.{c}").alias(c) for c in set_columns])
    if prefer is None:
        twice = F.raise_error(F.lit("merge: a target row is matched by more than one source row"))
        best = F.when(F.count("*") > 1, twice).otherwise(F.first(values))
    else:
        best = F.max_by(values, F.struct(*[F.col(f"s.{c}") for c in prefer], values))
    chosen = pairs.groupBy("t").agg(best.alias("new"))
    rows = target.select(F.struct(*target.columns).alias("t")).join(chosen, "t", "left")
    updated = rows.select(*[
        (F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(f"t.{c}")) if c in set_columns else F.col(f"t.{c}")).alias(c)
        for c in target.columns
    ])
    new = source.select(F.struct(*source.columns).alias("s")).join(pairs.select("s").distinct(), "s", "left_anti").select("s.*")
    return updated.unionByName(new, allowMissingColumns=True)
