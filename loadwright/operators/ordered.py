"""Ordered operations: pages, newest rows, best versions, samples.

Nothing here uses a window over the whole table or over a group that may be
huge. Per-group "newest n" filters are written as ``row_number() <= n``, which
Spark plans with a partial group limit before the shuffle; per-group "newest
one" is a ``max`` of a struct, an aggregate that combines map-side; a global
position uses range partitioning plus per-partition counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.session import work_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _sort_cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def global_row_index(df: DataFrame, order_by: Sequence[Column | str], index_col: str = "_index", partitions: int | None = None) -> DataFrame:
    """Adds the 0-based position of each row in the total order ``order_by``.

    Rows are range-partitioned and sorted within partitions, and saved once with
    their places there: a second pass could sample other partition bounds. Each
    partition's row count is a tiny aggregate whose running total is joined
    back. No step puts all rows in one task. ``order_by`` must be a total order
    (break ties).
    """
    work_root(df.sparkSession)
    cols = _sort_cols(order_by)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    ids = ranged.withColumn("__mid", F.monotonically_increasing_id())
    ids = ids.withColumn("__pid", F.shiftright(F.col("__mid"), _ROW_BITS)).withColumn(
        "__rix", F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ).checkpoint()
    sizes = ids.groupBy("__pid").agg((F.max("__rix") + 1).alias("__n"))
    offsets = sizes.withColumn(
        "__off", F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("__pid", "__off")
    return ids.join(F.broadcast(offsets), "__pid").withColumn(index_col, F.col("__off") + F.col("__rix")).drop(
        "__mid", "__pid", "__rix", "__off"
    )


def with_neighbour(df: DataFrame, by: Sequence[str], order_by: Sequence[str], columns: Sequence[str], alias: str, step: int = -1) -> DataFrame:
    """Adds ``alias``, a struct of ``columns`` from the row ``step`` places away in the same group; NULL when there is none.

    Like LAG and LEAD, but rows are paired by their position in one distributed
    order of all groups, so a group of any size is spread over many tasks.
    ``by`` and ``order_by`` together must be a total order.
    """
    placed = global_row_index(df, [*by, *order_by], "__place")
    other = placed.select((F.col("__place") - step).alias("__place"), F.struct(*by).alias("__group"), F.struct(*columns).alias(alias))
    same = F.struct(*by).eqNullSafe(F.col("__group"))
    return placed.join(other, "__place", "left").withColumn(alias, F.when(same, F.col(alias))).drop("__place", "__group")


def paginate(df: DataFrame, uid: str, limit: int | None = None, offset: int = 0, order_by: Sequence[Column | str] | None = None, row_col: str = "row_no") -> DataFrame:
    """One sorted page; sorts by ``uid`` when no order is given, ``uid`` breaks ties.

    With a limit this is a top-(offset+limit) per partition, never a full sort.
    Without a limit every row after the offset is returned, numbered by a
    distributed global index.
    """
    order = _sort_cols(order_by or []) + [F.col(uid).asc()]
    if limit is not None:
        page = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
        w = Window.orderBy(*order)
        return page.withColumn(row_col, F.row_number().over(w).cast("int"))
    indexed = global_row_index(df, order, "__g")
    return indexed.where(F.col("__g") >= offset).withColumn(row_col, (F.col("__g") - offset + 1).cast("int")).drop("__g")


def newest_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], columns: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Per group, the columns of its newest row by ``order_by`` (ties broken by the later order columns).

    A ``max`` over a struct of (order..., values...): an aggregate, so a group
    holding a third of all rows is combined on the map side.
    """
    src = df.where(where) if where is not None else df
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    best = F.max(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c).alias(c) for c in columns])).alias("__best")
    return src.groupBy(*by).agg(best).select(*by, *[F.col(f"__best.{c}").alias(c) for c in columns])


def last_good_marks(step_runs: DataFrame, step_col: str = "step_oid") -> DataFrame:
    """Per step, the newest successful, non-invalidated run: its id, mark and start."""
    good = (F.col("success_flag") == 1) & (F.col("invalidated_flag") == 0)
    out = newest_per_group(step_runs, [step_col], ["start_time", "oid"], ["oid", "increment_value", "start_time"], where=good)
    return out.select(step_col, F.col("oid").alias("run_oid"), F.col("increment_value").alias("mark"), "start_time")


def version_rank(version: Column) -> Column:
    """Sort key of a semantic version: numeric versions by their parts, then text versions, then NULL.

    Parts compare as integers with missing parts counting as 0 (``2.0`` equals
    ``2.0.0``); a version with a non-digit part ranks below every numeric one.
    """
    numeric = version.rlike(r"^[0-9]+(\.[0-9]+)*$")
    ints = F.transform(F.split(F.regexp_replace(version, r"(\.0+)+$", ""), r"\."), lambda p: p.cast("decimal(38,0)"))
    klass = F.when(version.isNull(), F.lit(0)).when(numeric, F.lit(2)).otherwise(F.lit(1))
    return F.struct(klass.alias("k"), F.when(numeric, ints).alias("parts"))


def best_version(df: DataFrame, key: str, version_col: str, id_col: str, prefix: str | None = None) -> DataFrame:
    """Per key, the row with the highest semantic version; ties go to the greatest id."""
    src = df.where(F.col(key).startswith(prefix)) if prefix else df
    ranked = src.withColumn("__rank", version_rank(F.col(version_col)))
    return newest_per_group(ranked, [key], ["__rank", id_col], [id_col, version_col])


def newest_n(df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Numbers rows within each group from the first by ``order_by`` and keeps ranks up to ``n``.

    ``row_number() <= n`` lets Spark cut each group to n rows per partition
    before the shuffle, so a hot group costs at most n rows per map task.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n).withColumn(rank_col, F.col(rank_col).cast("int"))


def filled_count(columns: Sequence[str]) -> Column:
    """Number of non-NULL values among ``columns``."""
    return sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))


def richest_record(df: DataFrame, by: Sequence[str], order_by: Sequence[Column], id_col: str, sample: int = 40,
                   columns: Sequence[str] | None = None, filled_col: str | None = None) -> DataFrame:
    """Per group, among its ``sample`` newest rows, the one with the most filled columns.

    The newer row wins ties. The sample is a group limit; the pick is an
    aggregate over (filled, newness). ``filled_col`` names a precomputed count.
    """
    if filled_col is None:
        df = df.withColumn("__filled", filled_count(list(columns or df.columns)))
    elif filled_col != "__filled":
        df = df.withColumnRenamed(filled_col, "__filled")
    ranked = newest_n(df, by, order_by, sample, "__rank")
    best = ranked.groupBy(*by).agg(
        F.max(F.struct(F.col("__filled").alias("f"), (-F.col("__rank")).alias("r"), F.col(id_col).alias("id"))).alias("__b")
    )
    return best.select(*by, F.col("__b.id").alias(id_col), F.col("__b.f").cast("int").alias("filled"))


def lower_median(df: DataFrame, by: str, value: str, tie: str) -> DataFrame:
    """Per group, the exact lower median of ``value`` (the lower middle value for an even count).

    Rows are placed in one distributed order (group, value, tie); the median's
    position is the group's first position plus (n - 1) // 2. A large group is
    spread over many range partitions instead of being sorted in one task.
    """
    indexed = global_row_index(df.select(by, value, tie), [by, value, tie], "__g")
    bounds = indexed.groupBy(by).agg(F.min("__g").alias("__first"), F.count(F.lit(1)).alias("__n"))
    target = bounds.select(F.col(by).alias("__by"), (F.col("__first") + F.floor((F.col("__n") - 1) / 2)).alias("__at"))
    picked = indexed.join(target, (indexed[by].eqNullSafe(target["__by"])) & (indexed["__g"] == target["__at"]), "inner")
    return picked.select(by, value)
