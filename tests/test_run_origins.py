"""Runs that read data of bad runs, compared with a plain walk back from run to run."""

from __future__ import annotations

import datetime as dt
import random

from loadwright.operators.run_origins import runs_on_bad_data, writers_of_reads

SCHEMA = "oid string, reads string, writes string, start_time timestamp_ntz, end_time timestamp_ntz, bad boolean"


def at(minutes: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minutes)


def walk_back(runs):
    def writer(run):
        earlier = [w for w in runs if run[1] is not None and w[2] == run[1] and w[4] < run[3]]
        return max(earlier, key=lambda w: (w[4], w[0]), default=None)

    found = set()
    for run in runs:
        hops, source = 1, writer(run)
        while source is not None and not source[5]:
            hops, source = hops + 1, writer(source)
        if source is not None and not run[5]:
            found.add((run[0], source[0], hops))
    return found


def test_random_runs_equal_a_walk_back(spark):
    rng = random.Random(6)
    tables = ["a", "b", "c"]
    runs = []
    for i in range(250):
        start = rng.randrange(600)
        runs.append((f"r{i:03}", rng.choice(tables * 10 + [None]), rng.choice([*tables, None]), at(start), at(start + rng.randrange(4)), rng.random() < 0.03))
    want = walk_back(runs)
    assert len(want) > 20 and max(hops for _, _, hops in want) > 4
    got = runs_on_bad_data(spark.createDataFrame(runs, SCHEMA)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_long_chain_over_many_hours(spark):
    runs = [(f"r{i:03}", "t", "t", at(50 * i), at(50 * i + 1), i == 1) for i in range(70)]
    got = {r["oid"]: (r["source"], r["hops"]) for r in runs_on_bad_data(spark.createDataFrame(runs, SCHEMA)).collect()}
    assert got == {f"r{i:03}": ("r001", i - 1) for i in range(2, 70)}


def test_writes_at_the_start_are_too_late_and_ties_go_to_the_greatest_oid(spark):
    runs = [("w1", None, "t", at(0), at(5), False), ("w2", None, "t", at(1), at(5), True), ("w3", None, "t", at(1), at(9), False),
            ("r1", "t", None, at(9), at(10), False), ("r0", "t", None, at(5), at(6), False)]
    got = [tuple(r) for r in writers_of_reads(spark.createDataFrame(runs, SCHEMA)).collect()]
    assert got == [("r1", False, "w2", True)]


def test_no_runs(spark):
    assert runs_on_bad_data(spark.createDataFrame([], SCHEMA)).collect() == []
