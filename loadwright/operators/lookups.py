"""Lookups and relations.

Lookup tables are first reduced to one row per key (with the number of
candidates), so a join never multiplies rows and an ambiguous key is a flag,
not a fan-out. The join is a plain equi-join: adaptive execution broadcasts the
reduced side when its measured size is under the broadcast threshold and
otherwise keeps a shuffle join, splitting partitions of hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reduce_lookup(lookup: DataFrame, keys: Sequence[str], value: str, pick: str = "min") -> DataFrame:
    """One row per lookup key: ``__n`` candidates and one candidate value ``__v``."""
    agg = F.min(value) if pick == "min" else F.max(value)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return lookup.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), agg.alias("__v"))


def lookup_values(
    df: DataFrame,
    lookup: DataFrame,
    matches: Mapping[str, str],
    lookup_column: str,
    to: str,
    ambiguous_col: str | None = None,
    if_not_found: str = "leave_empty",
    not_found_col: str | None = None,
) -> DataFrame:
    """Adds ``to`` = the lookup value of the row's key, matched exactly on all columns.

    One candidate gives its value; none gives NULL (``leave_empty``); several
    give NULL and set ``ambiguous_col`` when it is named. A NULL source value
    never matches. ``if_not_found="error"`` flags misses in ``not_found_col``.
    """
    missing = [s for s in matches if s not in df.columns]
    if missing:
        raise ValueError(f"lookup source columns missing: {missing}")
    src_cols = list(matches.keys())
    lk_cols = list(matches.values())
    reduced = reduce_lookup(lookup, lk_cols, lookup_column)
    renamed = reduced.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(lk_cols)], "__n", "__v")
    cond = None
    for i, s in enumerate(src_cols):
        c = df[s] == F.col(f"__k{i}")
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, "left")
    out = {to: F.when(F.col("__n") == 1, F.col("__v"))}
    if ambiguous_col:
        out[ambiguous_col] = F.coalesce(F.col("__n") > 1, F.lit(False))
    if if_not_found == "error" and not_found_col:
        any_src = reduce(lambda a, b: a & b, [F.col(s).isNotNull() for s in src_cols])
        out[not_found_col] = any_src & F.col("__n").isNull()
    return joined.withColumns(out).drop(*[f"__k{i}" for i in range(len(lk_cols))], "__n", "__v")


def lookup_replace(df: DataFrame, lookup: DataFrame, matches: Mapping[str, str], lookup_column: str, to: str, **kw) -> DataFrame:
    """Replaces the natural key by the looked-up value: the source columns are dropped."""
    out = lookup_values(df, lookup, matches, lookup_column, to, **kw)
    return out.drop(*[s for s in matches if s != to])


def lookup_add(df: DataFrame, lookup: DataFrame, matches: Mapping[str, str], lookup_column: str, to: str, **kw) -> DataFrame:
    """As ``lookup_replace`` but keeps the incoming value beside the result."""
    return lookup_values(df, lookup, matches, lookup_column, to, **kw)


def lookup_scalar(df: DataFrame, lookup: DataFrame, column: str, where: Column | str | None, to: str, pick: str = "min") -> DataFrame:
    """The ``=Lookup(...)`` formula: one value from another table on every row.

    The value is a scalar subquery (a one-row aggregate computed once).
    """
    src = lookup.where(F.expr(where) if isinstance(where, str) else where) if where is not None else lookup
    agg = F.min(column) if pick == "min" else F.max(column)
    return df.withColumn(to, src.agg(agg).scalar())


@dataclass(frozen=True)
class Hop:
    """One many-to-one relation: ``left_key`` of the current rows to ``key`` of ``table``."""

    table: DataFrame
    left_key: str
    key: str
    columns: Mapping[str, str] = field(default_factory=dict)  # table column -> output name


def related_columns(df: DataFrame, hops: Sequence[Hop]) -> DataFrame:
    """Follows many-to-one relations over several hops; all left rows are kept.

    Each related table is reduced to one row per key first, so a duplicated
    key could never multiply rows.
    """
    out = df
    for i, hop in enumerate(hops):
        wanted = {hop.key, *hop.columns.keys()}
        keep = [c for c in hop.table.columns if c in wanted]
        side = hop.table.select(*keep).groupBy(hop.key).agg(
            *[F.min(c).alias(n) for c, n in hop.columns.items()]
        ).withColumnRenamed(hop.key, f"__hop{i}")
        out = out.join(side, out[hop.left_key] == side[f"__hop{i}"], "left").drop(f"__hop{i}")
    return out


@dataclass(frozen=True)
class ChildAggregate:
    """Aggregates of a child table whose ``foreign_key`` refers to the parent key."""

    table: DataFrame
    foreign_key: str
    aggregates: Mapping[str, Column]
    defaults: Mapping[str, object] = field(default_factory=dict)


def related_aggregates(parent: DataFrame, key: str, children: Sequence[ChildAggregate]) -> DataFrame:
    """Aggregates one-to-many relations onto the parent.

    Each child is aggregated on its own before the join, so children never
    multiply each other and the aggregation combines on the map side.
    """
    out = parent
    for i, child in enumerate(children):
        agg = child.table.groupBy(F.col(child.foreign_key).alias(f"__fk{i}")).agg(
            *[c.alias(n) for n, c in child.aggregates.items()]
        )
        out = out.join(agg, out[key] == agg[f"__fk{i}"], "left").drop(f"__fk{i}")
        if child.defaults:
            out = out.withColumns({n: F.coalesce(F.col(n), F.lit(v)) for n, v in child.defaults.items()})
    return out
