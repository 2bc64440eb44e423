"""Changes between two stored states, and keys that earlier loads brought."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loadwright.operators import seen_keys, states

SCHEMA = "id string, part int, name string, amount double"


def test_changes_lead_to_the_new_state(spark, tmp_path):
    rng = random.Random(7)
    old = {f"k{i}": (i % 3, rng.choice([None, "", "a", "A"]), float(i)) for i in range(500)}
    new = {k: v for k, v in old.items() if k != "k7"} | {"k9": (0, "changed", None), "k11": (2, old["k11"][1], 11.5), "new": (None, None, None)}
    new["k20"] = (old["k20"][0], "" if old["k20"][1] is None else None, 20.0)
    tables = [spark.createDataFrame([(k, *v) for k, v in rows.items()], SCHEMA) for rows in (old, new)]
    changes = states.sync_copy(*tables, str(tmp_path), ["id"], ranges=8)
    names = ("part", "name", "amount")
    want = {(k, "insert" if k not in old else "delete" if k not in new else "update",
             tuple(n for n, a, b in zip(names, old[k], new[k], strict=True) if a != b) if k in old and k in new else ())
            for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {(r["id"], r["change"], tuple(r["changed_columns"])) for r in changes.collect()} == want
    after = states.read_state(spark, str(tmp_path / "next"))
    assert after.count() == len(new) and after.exceptAll(tables[1]).isEmpty()
    assert states.changed_blocks(spark, str(tmp_path / "next"), str(tmp_path / "source")).isEmpty()
    assert 1 <= states.changed_blocks(spark, str(tmp_path / "copy"), str(tmp_path / "source")).count() <= len(want)


def test_states_of_other_ranges_are_refused(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, "x", 1.0)], SCHEMA)
    states.store_state(rows, str(tmp_path / "a"), ["id"], ranges=2)
    states.store_state(rows, str(tmp_path / "b"), ["id"], ranges=4)
    with pytest.raises(ValueError, match="numbers of ranges"):
        states.changed_blocks(spark, str(tmp_path / "a"), str(tmp_path / "b"))


def test_filters_find_all_seen_keys(spark):
    loads = [spark.createDataFrame([(f"{load}-{i}",) for i in range(900)], "key string") for load in range(3)]
    merged = seen_keys.merge_filters(seen_keys.key_filter(loads[0], 4).union(seen_keys.key_filter(loads[1], 4)))
    found = [seen_keys.maybe_seen(load, merged, 4).count() for load in loads]
    assert found[:2] == [900, 900] and found[2] < 50


def test_repeats_across_loads(spark, tmp_path):
    history = seen_keys.KeyHistory(spark, str(tmp_path), bitmaps=2)
    day = dt.datetime(2026, 1, 1)
    loads = [[("a", "r1"), ("a", "r1"), ("b", "r2"), ("a", "r3")], [("c", "r4"), ("a", "r5"), ("b", "r5")], [("d", "r6"), ("a", "r6")]]
    want = [{("a", "r3", "r1", 1)}, {("a", "r5", "r3", 2), ("b", "r5", "r2", 1)}, {("a", "r6", "r5", 3)}]
    for load, rows in enumerate(loads):
        records = spark.createDataFrame([(k, s, day + dt.timedelta(load, int(s[1]))) for k, s in rows], "key string, source string, at timestamp_ntz")
        for _ in range(2):  # a repeated load gives the same again
            got = seen_keys.repeated_keys(records, history, load)
            assert {(r["key"], r["source"], r["previous"], r["earlier"]) for r in got.collect()} == want[load]
    with pytest.raises(ValueError, match="loaded before"):
        seen_keys.repeated_keys(records, history, 3, on_repeat="fail")
    assert history.earlier(records.select("key").distinct(), 9).count() == 2
