"""Merges on any condition, against plain loops over random periods."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadwright.operators import merging
from loadwright.operators.merging import Period, merge_where

FOREVER = dt.date(9999, 12, 31)


def made_up_periods(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        begin = dt.date(1950, 1, 1) + dt.timedelta(rng.randrange(40_000))
        end = FOREVER if rng.random() < 0.05 else begin + dt.timedelta(rng.choice([0, 1, 7, 8, 64, 365, 3000]))
        rows.append((rng.choice([1, 2, None]), begin if rng.random() < 0.97 else None, end, float(rng.randrange(99))))
    return rows + rows[:5]


@pytest.mark.parametrize("kind", ["date", "timestamp_ntz"])
def test_periods(spark, kind):
    old, new = made_up_periods(1, 150), made_up_periods(2, 120)
    schema = "k int, a date, b date, price double"
    tables = [spark.createDataFrame(rows, schema).selectExpr("k", f"cast(a as {kind}) a", f"cast(b as {kind}) b", "price") for rows in (old, new)]
    got = merge_where(tables[1], tables[0], "s.k = t.k", ["price"], prefer=["a", "price"], period=Period("a", "b"))

    def meet(t: tuple, s: tuple) -> bool:
        known = t[0] is not None and t[0] == s[0] and t[1] is not None and s[1] is not None
        return known and max(t[1], s[1]) < min(t[2], s[2])

    want = Counter(s for s in new if not any(meet(t, s) for t in old))
    for t in old:
        found = [(s[1], s[3]) for s in new if meet(t, s)]
        want[(*t[:3], max(found)[1] if found else t[3])] += 1
    rows = got.selectExpr("k", "cast(a as date)", "cast(b as date)", "price").collect()
    assert Counter(map(tuple, rows)) == want


def test_any_condition(spark):
    target = spark.createDataFrame([(1, "low"), (50, "mid"), (99, "high")], "level int, name string")
    source = spark.createDataFrame([(40, 60, "near"), (200, 300, "far")], "low int, high int, name string")
    got = merge_where(source, target, "t.level between s.low and s.high", ["name"]).collect()
    assert {(r["level"], r["name"], r["low"]) for r in got} == {(1, "low", None), (50, "near", None), (99, "high", None), (None, "far", 200)}
    with pytest.raises(Exception, match="more than one"):
        merge_where(source.unionAll(source.selectExpr("low", "high + 1", "name")), target, "t.level between s.low and s.high", ["name"]).collect()
    with pytest.raises(ValueError, match="missing"):
        merge_where(source, target, "true", ["price"])


@pytest.mark.parametrize("group_rows", [0, 40, 1000])
def test_periods_of_equal_keys_whether_crowded_or_not(spark, monkeypatch, group_rows):
    """Rows compared within their key, in cells, or partly both give the pairs that the condition alone gives."""
    monkeypatch.setattr(merging, "GROUP_ROWS", group_rows)
    old, new = [
        spark.createDataFrame(made_up_periods(seed, 150), "k int, a date, b date, price double").withColumn("k", F.expr("if(price < 10, 3, k)"))
        for seed in (3, 4)]
    period = Period("a", "b")
    want = merge_where(new, old, "s.k = t.k", ["price"], prefer=["a", "price"], period=period)
    got = merge_where(new, old, "true", ["price"], prefer=["a", "price"], period=period, equal=["k"])
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
