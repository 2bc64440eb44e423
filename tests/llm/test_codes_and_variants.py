"""Token id files, spelling variants and vector codes, against brute force on small made-up rows."""

from __future__ import annotations

import collections
import io
import itertools
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadwright.llm import bit_planes, spelling_variants, vector_codes


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("count", [0, 1, 13, bit_planes.BLOCK_IDS, 3 * bit_planes.BLOCK_IDS + 5])
def test_planes_round_trip(bits, count):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, 2**32 if count < 100 else 50_000, count).astype("<u4")
    lengths, out = [count // 3, 0, count - count // 3], io.BytesIO()
    writer = bit_planes.PlaneWriter(out, bits)
    for part in np.split(ids, np.cumsum(lengths)[:-1]):
        writer.add(part)
    writer.close(pa.table({"id": ["a", None, "c"], "length": lengths}))
    reader = bit_planes.PlaneReader(pa.BufferReader(out.getvalue()))
    assert reader.documents.to_pydict() == {"id": ["a", None, "c"], "length": lengths}
    for start, stop in [(0, count), (count // 2, count), (count // 3, count // 2), (count, count)]:
        assert (reader.ids(start, stop) == ids[start:stop]).all()
    with pytest.raises(ValueError, match="complete"):
        bit_planes.PlaneReader(pa.BufferReader(out.getvalue()[:-3]))


def test_stored_ids(spark, tmp_path, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    monkeypatch.setattr(bit_planes, "FILE_BYTES", 40_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    texts = [None, "", "Word " * 30_000, *(f"text {i} É 42" * (i % 7) for i in range(80))]
    rows = [(i * 7 % 83, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (5, "same id", "x"), (5, "same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(7)
    bit_planes.write_ids(docs, str(tmp_path / "ids"), path, end=2)
    got = sorted(bit_planes.read_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in got]
    assert [r["start"] for r in got] == list(itertools.accumulate(map(len, ids), initial=0))[:-1]
    order = [r["doc_id"] for r in got]
    assert order[0] is None and order[1:] == sorted(order[1:])
    want = collections.Counter((i, tuple([*whole.encode(t or "", add_special_tokens=False).ids, 2])) for i, t, _ in rows)
    assert collections.Counter(zip(order, map(tuple, ids), strict=True)) == want
    bit_planes.write_ids(docs.where("false"), str(tmp_path / "none"), path, end=2)
    assert bit_planes.read_ids(spark, str(tmp_path / "none")).count() == 0


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("key_words", [4, 1 << 14])
def test_spelling_variants(spark, monkeypatch, key_words):
    monkeypatch.setattr(spelling_variants, "KEY_WORDS", key_words)
    monkeypatch.setattr(spelling_variants, "GROUP_WORDS", 200)
    rng = random.Random(2)
    counts = {"".join(rng.choices("abé", k=rng.choice([7, 8, 9]))): rng.choice([2, 3, 30, 400, 9000]) for _ in range(300)}
    counts |= {"a" * k: 10**k for k in range(7, 12)} | {"z" * 3000: 2, "z" * 3001: 50, "a" * 80 + "b": 7}
    near = {w: [x for x in counts if one_letter_apart(w, x)] for w in counts}
    forms = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    forms = {w: x for w, x in forms.items() if counts[x] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    got = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    want = {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_words_of_texts(spark):
    texts = [None, "", "Über-RAISED raised, raiseds naïveté1naïveté", "raised İstanbul", "x" * 50_000]
    docs = spark.createDataFrame([(i, t, "run") for i, t in enumerate(texts)], "doc_id long, text string, run string")
    runs = spelling_variants.letter_runs(docs, 6)
    got = collections.Counter(r["run"] for r in runs.collect())
    assert got == {"raised": 3, "raiseds": 1, "naïveté": 2, "stanbul": 1, "x" * 50_000: 1}
    assert {tuple(r) for r in spelling_variants.count_words(runs, "run", 6).collect()} == {("raised", 3), ("naïveté", 2)}
    assert spelling_variants.group_variants(spelling_variants.count_words(runs.where("false"), "run", 6)).count() == 0


@pytest.mark.parametrize("spread", [0.3, 3000.0])
def test_vector_codes(spark, spread):
    rng = np.random.default_rng(4)
    values = np.float32(rng.normal(0, spread, (20, 8))[rng.integers(0, 20, 400)] + rng.normal(0, spread / 9, (400, 8)))
    values[50:60] = values[50]
    odd = [None, [None, *[0.0] * 7], [math.nan, *[0.0] * 7], [math.inf, *[0.0] * 7]]
    rows = [(i, v.tolist(), int(i) % 3 or None, "x") for i, v in enumerate(values)] + [(-i, v, 1, "x") for i, v in enumerate(odd, 1)]
    table = spark.createDataFrame(rows, "id long, v array<float>, l int, codes string").repartition(3)
    got, books = vector_codes.encode_vectors(table, "id", "v", "l", parts=2, entries=16, rounds=3)
    whole = np.floor(values.astype(np.float64) * 1024).astype(np.int64).reshape(-1, 2, 4)
    entries = whole[:16].copy()
    for again in range(4):
        squares = ((whole[:, None] - entries[None]) ** 2).sum(axis=3)
        codes, error = squares.argmin(axis=1), squares.min(axis=1).sum(axis=1)
        for part, code in itertools.product(range(2), range(16 if again < 3 else 0)):
            own = whole[codes[:, part] == code, part]
            entries[code, part] = own.sum(axis=0) // len(own) if len(own) else entries[code, part]
    assert (books == entries.swapaxes(0, 1)).all()
    want = {(i, int(i) % 3 or None, codes[i].astype("<u2").tobytes(), int(error[i])) for i in range(400)}
    assert {(r["id"], r["l"], bytes(r["codes"]), r["error"]) for r in got.collect()} == want


def test_odd_vector_tables(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [5.0, 5.0], None)], "id long, v array<double>, l int")
    got, books = vector_codes.encode_vectors(few, "id", "v", "l", parts=2)
    assert books.shape == (2, 3, 1) and [r["error"] for r in got.collect()] == [0, 0, 0]
    none, books = vector_codes.encode_vectors(few.where("false"), "id", "v", "l")
    assert none.count() == 0 and books.size == 0 and none.columns == ["id", "l", "codes", "error"]
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.encode_vectors(few, "id", "v", "l", parts=3)
    ragged = few.withColumn("v", F.when(F.col("l").isNull(), F.array(F.lit(1.0))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="components"):
        vector_codes.encode_vectors(ragged, "id", "v", "l", parts=2)[0].count()
