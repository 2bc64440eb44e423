"""Comparison of a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.10g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytes):
        return v.hex()
    return str(v)


def spark_rows(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(norm(row[i]) for i in idx) for row in rel.fetchall()]


def compare(df, con, sql, ordered: bool = False, limit_report: int = 8):
    """Asserts equal results; returns (spark_count, duck_count)."""
    columns = df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    if ordered:
        assert _close_rows(got, want), _diff(Counter(got), Counter(want), limit_report)
    else:
        cg, cw = Counter(got), Counter(want)
        if cg != cw:
            assert _close_rows(sorted(got, key=_coarse), sorted(want, key=_coarse)), _diff(cg, cw, limit_report)
    return len(got), len(want)


def _coarse(row):
    return tuple((0, "") if v is None else (1, f"{v:.3f}") if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _close_rows(got, want) -> bool:
    return len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))


def _diff(cg: Counter, cw: Counter, n: int) -> str:
    extra = list((cg - cw).elements())[:n]
    missing = list((cw - cg).elements())[:n]
    return f"rows only in Spark ({sum((cg - cw).values())}): {extra}\nrows only in SQL ({sum((cw - cg).values())}): {missing}"


def json_equal(a: str | None, b: str | None) -> bool:
    if a is None or b is None:
        return a is b
    return json.loads(a) == json.loads(b)
