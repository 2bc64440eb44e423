"""The payload reader against a plain-Python model of its rules, on generated request bodies (all made up)."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadwright.sources.payloads import ORDER_SCALARS, payload_records

FIELDS = list(ORDER_SCALARS)

scalar = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("AZaz09 .,-äÖ'\"")), max_size=6),
    st.integers(-10_000, 10_000),
    st.integers(0, 999_999).map(lambda c: c / 100),
    st.booleans(),
)
record = st.dictionaries(st.sampled_from(FIELDS + ["Remark", "Lines"]), scalar, max_size=5)
records = st.lists(record, max_size=4)
body = st.one_of(
    records.map(json.dumps),
    record.map(json.dumps),
    records.map(lambda r: json.dumps({"orders": r, "sender": "x"})),
    record.map(lambda r: json.dumps({"orders": r})),
    records.map(lambda r: json.dumps({"data": r})),
    st.just('{"orders": null}'),
    st.just("[1, 2"),
    st.just("null"),
    st.none(),
)
content_type = st.sampled_from(["application/json", " Application/JSON; charset=utf-8", "text/plain", None])


def text_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return v


def model(requests):
    out = {}
    for oid, ct, b in requests:
        if b is None or ct is None or not ct.strip().lower().startswith("application/json"):
            continue
        try:
            v = json.loads(b)
        except ValueError:
            continue
        payload = v["orders"] if isinstance(v, dict) and "orders" in v else v
        elements = payload if isinstance(payload, list) else [payload] if isinstance(payload, dict) else []
        for pos, rec in enumerate(elements):
            if isinstance(rec, dict):
                out[(oid, pos)] = tuple(text_of(rec.get(f)) for f in FIELDS) + ("Number" in rec,)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(content_type, body), min_size=1, max_size=8))
def test_reader_matches_model(spark, generated):
    requests = [(f"r{i}", ct, b) for i, (ct, b) in enumerate(generated)]
    requests = requests + requests[:1]  # an exact copy of the first request
    df = spark.createDataFrame(requests, "oid string, http_content_type string, http_body string")
    got = payload_records(df, select=["request_oid", "position", *[F.col(f"t.{f}").alias(f) for f in FIELDS],
                                      F.col("f.Number").isNotNull().alias("has_number")])
    rows = {(r["request_oid"], r["position"]): tuple(r[f] for f in FIELDS) + (r["has_number"],) for r in got.collect()}
    assert got.count() == len(rows)
    want = model(requests)
    assert rows.keys() == want.keys()
    for k in want:
        for f, a, b in zip(FIELDS + ["has_number"], rows[k], want[k]):
            if isinstance(b, str) and isinstance(a, str) and f != "has_number":
                try:
                    assert float(a) == float(b)
                    continue
                except ValueError:
                    pass
            assert a == b, (k, f, a, b)


def test_numbers_keep_their_digits(spark):
    written = ["12.50", "1e3", "-0", "0.00010", "123456789.5", "7", "12.5", "1.0E+2", "12345678901234567890.12", "0.1"]
    records = [f'{{"Number": {n}, "Status": "a \\" 1.50, 2e5", "Total" :{n}}}' for n in written]
    bodies = [*records, f'{{"orders": [{",".join(records)}]}}', f'[{" , ".join(records)}]', '{"Number": "10.50", "Date": "01.02.2020"}']
    df = spark.createDataFrame([(str(i), b, "application/json") for i, b in enumerate(bodies)], "oid string, http_body string, http_content_type string")
    rows = payload_records(df).collect()
    got = {(int(r["request_oid"]), r["position"]): (r["Number"], r["Total"], r["Status"]) for r in rows}
    want = {(i, 0): n for i, n in enumerate(written)} | {(len(written) + k, i): n for k in (0, 1) for i, n in enumerate(written)}
    assert got == {k: (n, n, 'a " 1.50, 2e5') for k, n in want.items()} | {(len(written) + 2, 0): ("10.50", None, None)}
    long = '{"Number": 1.50, "Remark": "' + "x\\\\" * 40_000 + '"}'
    assert payload_records(df.limit(1).withColumn("http_body", F.lit(long))).first()["Number"] == "1.50"
