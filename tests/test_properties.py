"""Generated inputs checked against plain Python models of the same rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadwright.functions.ids import mask_text
from loadwright.operators.ordered import best_version, global_row_index
from loadwright.sources.sqltext import render_row_batches

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(-5, 5), min_size=0, max_size=60))
def test_global_index_is_the_sorted_position(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["_index"] for r in global_row_index(df, ["v", "id"], partitions=4).collect()}
    want = {i: pos for pos, (v, i) in enumerate(sorted((v, i) for i, v in enumerate(values)))}
    assert got == want


def _version_key(v):
    if v is None:
        return (0, ())
    parts = v.split(".")
    if all(p.isdigit() and p.isascii() for p in parts):
        ints = [int(p) for p in parts]
        while ints and ints[-1] == 0:
            ints.pop()
        return (2, tuple(ints))
    return (1, ())


versions = st.one_of(st.none(), st.lists(st.integers(0, 12), min_size=1, max_size=4).map(lambda xs: ".".join(map(str, xs))),
                     st.sampled_from(["beta", "1.x", "", "2.0-rc1"]))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), versions), min_size=1, max_size=12))
def test_best_version_matches_the_rule(spark, rows):
    data = [(f"o{i:02d}", alias, v) for i, (alias, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "oid string, alias string, version string")
    got = {r["alias"]: r["oid"] for r in best_version(df, "alias", "version", "oid").collect()}
    want = {}
    for alias in {a for _, a, _ in data}:
        best = max((r for r in data if r[1] == alias), key=lambda r: (_version_key(r[2]), r[0]))
        want[alias] = best[0]
    assert got == want


texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab' ÄéŁ1,;()\"")), max_size=8))


@SETTINGS
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=25), st.integers(1, 7))
def test_rendered_statements(spark, rows, per_batch):
    data = [(f"u{i:03d}", a, b) for i, (a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "uid string, a string, b string")
    out = sorted(render_row_batches(df, "INSERT INTO t (uid, a, b) VALUES ", ["uid", "a", "b"], ["uid"], per_batch).collect())

    def lit(v):
        return "NULL" if v is None or v == "" else "'" + v.replace("'", "''") + "'"

    want = []
    for start in range(0, len(data), per_batch):
        chunk = data[start:start + per_batch]
        body = ", ".join("(" + ", ".join(lit(x) for x in row) + ")" for row in chunk)
        want.append((start // per_batch, len(chunk), f"INSERT INTO t (uid, a, b) VALUES {body};"))
    assert [tuple(r) for r in out] == want


@SETTINGS
@given(st.text(alphabet=st.sampled_from(list("aZ09 .-ÄßéŁł_/")), max_size=20))
def test_mask_keeps_length_and_classes(spark, text):
    got = spark.range(1).select(mask_text(F.lit(text)).alias("m")).collect()[0]["m"]
    want = "".join("X" if c.isupper() else "x" if c.islower() else "n" if c.isdecimal() else c for c in text)
    assert got == want


def test_row_template_quotes_and_nulls(spark):
    df = spark.createDataFrame([("u1", "O'Neil", 5), ("u2", "", None)], "uid string, name string, n int")
    out = render_row_batches(df, "INSERT INTO p VALUES ", "('[#uid#]', '[#name#]', [#n#])", ["uid"], 500).collect()[0]
    assert out["statement"] == "INSERT INTO p VALUES ('u1', 'O''Neil', 5), ('u2', NULL, NULL);"


def test_zero_parameter_is_kept(spark):
    from loadwright.operators.filters import Condition, filter_by_parameters

    df = spark.createDataFrame([(0, "a"), (1, "b")], "status int, m string")
    out = filter_by_parameters(df, [Condition("status", "==", "[#s#]"), Condition("m", "==", "[#m#]")], {"s": 0, "m": ""})
    assert [r["m"] for r in out.collect()] == ["a"]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.integers(0, 5), st.booleans(), st.booleans()), min_size=1, max_size=15),
       st.integers(1, 3))
def test_newest_n_and_richest(spark, rows, n):
    from loadwright.operators.ordered import newest_n, richest_record

    data = [(f"id{i:02d}", g, t, "a" if a else None, "b" if b else None) for i, (g, t, a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "id string, g string, t int, a string, b string")
    order = [F.col("t").desc(), F.col("id").desc()]
    got = {r["id"]: r["rank"] for r in newest_n(df, ["g"], order, n).collect()}
    want = {}
    for g in {r[1] for r in data}:
        members = sorted((r for r in data if r[1] == g), key=lambda r: (r[2], r[0]), reverse=True)
        for rank, r in enumerate(members[:n], start=1):
            want[r[0]] = rank
    assert got == want
    picked = {r["g"]: (r["id"], r["filled"]) for r in richest_record(df, ["g"], order, "id", n, ["a", "b"]).collect()}
    expect = {}
    for g in {r[1] for r in data}:
        members = sorted((r for r in data if r[1] == g), key=lambda r: (r[2], r[0]), reverse=True)[:n]
        best = max(enumerate(members), key=lambda p: ((p[1][3] is not None) + (p[1][4] is not None), -p[0]))[1]
        expect[g] = (best[0], (best[3] is not None) + (best[4] is not None))
    assert picked == expect


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3"]), st.integers(0, 9)), min_size=1, max_size=25))
def test_lower_median(spark, rows):
    from loadwright.operators.ordered import lower_median

    data = [(s, float(v), f"o{i:02d}") for i, (s, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "step string, d double, oid string")
    got = {r["step"]: r["d"] for r in lower_median(df, "step", "d", "oid").collect()}
    want = {}
    for s in {r[0] for r in data}:
        vals = sorted(v for t, v, _ in data if t == s)
        want[s] = vals[(len(vals) - 1) // 2]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 4), st.sampled_from(["x", "y", None]),
                          st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=15))
def test_stitched_record_and_latest_run(spark, rows):
    from loadwright.operators.runlog import latest_flow_run, stitched_record

    data = [(g, t, f"n{i:02d}", c, r) for i, (g, t, c, r) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, t int, oid string, code string, reads int")
    got = {r["g"]: (r["code"], r["reads"]) for r in stitched_record(df, ["g"], ["t", "oid"], ["code", "reads"]).collect()}
    want = {}
    for g in {r[0] for r in data}:
        members = sorted((r for r in data if r[0] == g), key=lambda r: (r[1], r[2]), reverse=True)
        want[g] = (next((r[3] for r in members if r[3] is not None), None), next((r[4] for r in members if r[4] is not None), None))
    assert got == want
    runs = spark.createDataFrame([(g or "f", f"run{t}", t) for g, t, _, _, _ in data], "flow_oid string, flow_run_oid string, start_time int")
    latest = {r["flow_oid"]: r["flow_run_oid"] for r in latest_flow_run(runs).collect()}
    expect = {}
    for g in {(r[0] or "f") for r in data}:
        expect[g] = max(((t, f"run{t}") for gg, t, _, _, _ in data if (gg or "f") == g))[1]
    assert latest == expect


@SETTINGS
@given(st.lists(st.integers(0, 5), min_size=0, max_size=30), st.integers(0, 10), st.one_of(st.none(), st.integers(1, 8)))
def test_paginate(spark, values, offset, limit):
    from loadwright.operators.ordered import paginate

    data = [(f"u{i:02d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "uid string, v int")
    got = [(r["row_no"], r["uid"]) for r in paginate(df, "uid", limit, offset, [F.col("v").desc()]).orderBy("row_no").collect()]
    ordered = sorted(data, key=lambda r: (-r[1], r[0]))[offset:]
    if limit is not None:
        ordered = ordered[:limit]
    assert got == [(i + 1, r[0]) for i, r in enumerate(ordered)]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(-2, 32), st.sampled_from([0, 1, 59 * 60, 60 * 60 - 1, 23 * 3600, 23 * 3600 + 1, 86399])),
                min_size=1, max_size=12))
def test_catch_up_matches_replay(spark, rows):
    import datetime as dt
    import tempfile

    from loadwright.plans.order_table import incremental_catch_up

    base = dt.datetime(2026, 6, 1)
    data = [(f"o{i:02d}", base + dt.timedelta(days=d, seconds=s)) for i, (d, s) in enumerate(rows)]
    folder = tempfile.mkdtemp(prefix="catchup-")
    spark.createDataFrame(data, "order_uid string, modified_on timestamp_ntz").write.parquet(f"{folder}/order_target.parquet")
    got = {r["order_uid"]: (r["reads"], r["first_run"]) for r in incremental_catch_up(spark, folder).collect()}
    want = {}
    mark = dt.datetime(2026, 6, 1)
    for k in range(30):
        run = dt.datetime(2026, 6, 2) + dt.timedelta(days=k)
        for uid, m in data:
            if mark <= m < run:
                reads, first = want.get(uid, (0, run.date()))
                want[uid] = (reads + 1, first)
        mark = run - dt.timedelta(minutes=60)
    assert got == want


attr_value = st.one_of(st.none(), st.text(alphabet="ABC-0", max_size=4), st.integers(-3, 3), st.sampled_from([1.0, 2.5]), st.booleans())
