"""Allow and block rules for urls, matched by a sorted sweep over reversed hosts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.tables import without

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``pattern`` is a host and a path prefix, like ``example.org/es/``; it holds for the host and its subdomains."""

    pattern: str
    verdict: str  # allow or block


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_key(host: Column) -> Column:
    """``a.example.org`` as ``org.example.a.``: subdomains of a host are the keys that its own key begins."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(rows: Iterable[tuple[str, str | None]], rules: Sequence[tuple[str, str, str, str]]) -> Iterator[int]:
    """For urls sorted by host key: the index of the longest rule that fits each, or -1.

    ``rules`` are (host key, path, pattern, verdict), sorted. Each opens an interval of host keys, from its own key
    up to the last key it begins. Intervals nest or are apart, so those around the present key form a stack.
    """
    stack: list[int] = []
    upcoming = 0
    for key, path in rows:
        while upcoming < len(rules) and rules[upcoming][0] <= key:
            while stack and not rules[upcoming][0].startswith(rules[stack[-1]][0]):
                stack.pop()
            stack.append(upcoming)
            upcoming += 1
        while stack and not key.startswith(rules[stack[-1]][0]):
            stack.pop()
        fits = [i for i in stack if path.startswith(rules[i][1])]
        yield max(fits, key=lambda i: (len(rules[i][2]), i), default=-1)


def judge_urls(pages: DataFrame, url: str, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (pattern of the longest fitting rule, else null) and ``verdict``.

    Urls are range-partitioned by reversed host and path and swept once against the sorted rules, which
    travel with the code: they are written by people, a list of moderate length. A host that holds a large share of all urls is split, as the
    sort goes on with the path and the whole row. A url without a fitting rule, a null url and one without
    ``://`` get ``default``. Repeated rows are all kept; input columns named like the result's are replaced.
    """
    own = sorted((".".join(reversed(h.split("."))) + ".", f"/{p}", r.pattern, r.verdict) for r in rules for h, _, p in [r.pattern.partition("/")])
    added = ["host", "path", "rule", "verdict"]
    source = pages.withColumns({"__host": host_of(F.col(url)), "__path": path_of(F.col(url))})
    df = without(source, *added).withColumnsRenamed({"__host": "host", "__path": "path"}).withColumn("__key", _host_key(F.col("host")))
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in pages.columns if dict(pages.dtypes)[c] in ("bigint", "int", "string")] or [F.lit(0)])
    ordered = df.repartitionByRange("__key", "path", spread).sortWithinPartitions("__key")
    kept = [f for f in df.schema.fields if f.name != "__key"]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept) + "rule string, verdict string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_sweep(zip(batch["__key"].to_pylist(), batch["path"].to_pylist(), strict=True), own))
            columns = [batch[f.name] for f in kept]
            columns += [pa.array([own[i][2] if i >= 0 else None for i in found], pa.string()), pa.array([own[i][3] if i >= 0 else default for i in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*[f.name for f in kept], "rule", "verdict"])

    return ordered.mapInArrow(run, schema)
