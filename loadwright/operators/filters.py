"""Condition groups and parameter-bound conditions."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """``column comparator value``; comparators: == != < <= > >= in not_in is_null not_null between."""

    column: str
    comparator: str
    value: Any = None


def _lit(v: Any) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def condition_column(c: Condition) -> Column:
    col = F.col(c.column)
    op = c.comparator
    if op == "==":
        return col == _lit(c.value)
    if op == "!=":
        return col != _lit(c.value)
    if op == "<":
        return col < _lit(c.value)
    if op == "<=":
        return col <= _lit(c.value)
    if op == ">":
        return col > _lit(c.value)
    if op == ">=":
        return col >= _lit(c.value)
    if op == "in":
        return col.isin(list(c.value))
    if op == "not_in":
        return ~col.isin(list(c.value))
    if op == "is_null":
        return col.isNull()
    if op == "not_null":
        return col.isNotNull()
    if op == "between":
        lo, hi = c.value
        return col.between(_lit(lo), _lit(hi))
    raise ValueError(f"unknown comparator {op!r}")


def combine(conditions: Sequence[Column], operator: str = "AND") -> Column:
    if not conditions:
        return F.lit(True)
    op = operator.upper()
    if op == "AND":
        return reduce(lambda a, b: a & b, conditions)
    if op == "OR":
        return reduce(lambda a, b: a | b, conditions)
    raise ValueError(f"unknown operator {operator!r}")


def filter_rows(df: DataFrame, conditions: Sequence[Condition | Column], operator: str = "AND") -> DataFrame:
    """Keeps rows meeting the condition group; one ``where`` that reaches the scan."""
    cols = [c if isinstance(c, Column) else condition_column(c) for c in conditions]
    return df.where(combine(cols, operator))


_PARAM = re.compile(r"^\[#([^#\]]+)#\]$")


def bind_parameters(conditions: Sequence[Condition], params: Mapping[str, Any]) -> list[Condition]:
    """Replaces ``[#name#]`` values by run parameters; a condition whose value is empty is dropped."""
    bound = []
    for c in conditions:
        m = _PARAM.match(c.value) if isinstance(c.value, str) else None
        if m is None:
            bound.append(c)
            continue
        value = params.get(m.group(1))
        if value is None or (isinstance(value, str) and value == ""):
            continue
        bound.append(Condition(c.column, c.comparator, value))
    return bound


def filter_by_parameters(df: DataFrame, conditions: Sequence[Condition], params: Mapping[str, Any], operator: str = "AND") -> DataFrame:
    """Binds run parameters into conditions and filters."""
    return filter_rows(df, bind_parameters(conditions, params), operator)
