"""Operators with exactly defined results, against brute force on small made-up rows that hold odd cases."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from loadwright.llm import benchmark_overlap, quality_ledger, repeated_passages, sequence_packing, sharding, simhash_trees, token_ids, url_rules
from loadwright.llm.components import components
from loadwright.llm.url_rules import Rule

SCHEMA = "doc_id long, text string, n_words string, version int"  # the last two clash with names of results


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, copies, odd white space, empty, null and long texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "ß,", "Ab", "ab"]
    passage = [rng.choice(words) for _ in range(60)]
    out: list[str | None] = [None, "", " \n\t ", "one", "One  two", " ".join(passage), " ".join(passage)]
    for i in range(40):
        own = [rng.choice(words) for _ in range(rng.randrange(1, 90))]
        if i % 3 == 0:
            own[len(own) // 2 : len(own) // 2] = passage[rng.randrange(20) :]
        out.append(rng.choice([" ", "\n", "  "]).join(own))
    return [*out, " ".join(passage + ["x"]), " ".join(rng.choice(words) for _ in range(30_000)), "a b " * 50]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "kept", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[5], rows[5], (None, "no id here", None, None)], SCHEMA).repartition(5)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_repeated_passages(documents):
    rows = documents.collect()
    texts = [words_of(r["text"]) for r in rows]
    seen = collections.Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    want = []
    for row, w in zip(rows, texts, strict=True):
        gone = set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        want.append((row["doc_id"], b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)))
    got = repeated_passages.remove_repeated_passages(documents, joint=" ").select("doc_id", "text", "n_words", "n_removed").collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(want)


def test_tables_without_repeated_passages(spark):
    long = [" ".join(f"{name}{i}" for i in range(50)) for name in "abc"]
    for texts in (long, [None, None], ["few words", "", None], [*long, None]):
        table = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, block int")
        got = repeated_passages.remove_repeated_passages(table, joint=" ").collect()
        assert sorted((r["doc_id"], r["text"], r["block"], r["n_removed"]) for r in got) == [(i, t or "", 7, 0) for i, t in enumerate(texts)]
    copies = spark.createDataFrame([(0, long[0]), (1, f"x {long[0]}"), (2, long[1])], "doc_id long, text string")
    once = repeated_passages.remove_repeated_passages(copies, joint=" ").drop("n_words", "n_removed")
    again = repeated_passages.remove_repeated_passages(once, joint=" ")
    assert {r["doc_id"]: r["text"] for r in again.collect()} == {0: "", 1: "x", 2: long[1]}


def test_near_duplicates(documents):
    got = simhash_trees.near_duplicates(documents).collect()
    texts = collections.defaultdict(set)
    for r in documents.collect():
        w = [x.lower() for x in words_of(r["text"])]
        runs = [b" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        texts[r["doc_id"]].add(f"{sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes)):016x}")
    assert len(got) == documents.count() and all(r["fingerprint"] in texts[r["doc_id"]] for r in got)
    for r in got:  # the least id reachable over links
        reached, new = set(), {r["fingerprint"]}
        while new:
            reached |= new
            new = {x["fingerprint"] for x in got if any((int(x["fingerprint"], 16) ^ int(y, 16)).bit_count() <= 3 for y in new)} - reached
        assert r["component_id"] == min((x["doc_id"] for x in got if x["fingerprint"] in reached and x["doc_id"] is not None), default=None)
    one = simhash_trees.one_of_each_group(documents)
    assert one.count() == len({r["group"] for r in got}) and one.columns == documents.columns


@pytest.mark.parametrize("value_size", [3, 1 << 20])
def test_links_are_those_of_brute_force(spark, monkeypatch, value_size):
    rng = np.random.default_rng(1)
    monkeypatch.setattr(simhash_trees, "SHARD_SIZE", 1000)
    monkeypatch.setattr(simhash_trees, "VALUE_SIZE", value_size)  # values that more fingerprints share are divided again
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    near = base[:200] ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64))
    prints = np.unique(np.concatenate([base, near, near[:100] ^ np.uint64(7), np.arange(700, dtype=np.uint64) * np.uint64(0x10101000000)]))
    root = {int(p): int(p) for p in prints.view(np.int64)}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints[np.bitwise_count(prints ^ a) <= 3]:
            x, y = find(int(a.view(np.int64))), find(int(b.view(np.int64)))
            root[max(x, y)] = min(x, y)
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    got = {r["node"]: r["root"] for r in simhash_trees.link_fingerprints(df).collect()}
    assert got == {x: find(x) for x in root if find(x) != x}


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7), (None, 3), (41, 40)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 42)} | {101: 100, 103: 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_benchmark_overlap(spark, documents, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "WINDOWS_PER_PASS", 20)
    shared = made_up_texts()[5]
    items = [(1, shared), (2, "one"), (3, None), (4, "?!"), (10, shared), (None, "w1 W2"), (5, "É ß ab")]
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower().decode())
    windows = collections.defaultdict(set)
    for item, text in items:
        w = cut(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])] |= {str(item)} if item is not None else set()
    want = collections.Counter()
    for r in documents.collect():
        w, hit, found = cut(r["text"]), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i : i + size])]
        want[(r["doc_id"], len(w), len(hit), tuple(sorted(found)))] += 1
    got = benchmark_overlap.mark_benchmark_overlap(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert collections.Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in got) == want


def test_packing_round_trip(documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    odd = documents.unionByName(documents.limit(1).withColumns({"doc_id": F.lit(999).cast("long"), "text": F.lit("Don't <|endoftext|> <|EndOfText|> it's 42nd ÀÉ é ﬁ\u00a0x\u2003y İ Σς")}))
    packed = sequence_packing.pack_pieces(sequence_packing.cut_documents(odd, path, length=64), 64)
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in sequence_packing.sequence_ids(packed).collect()}
    assert max(map(len, sequences.values())) <= 64
    got = collections.defaultdict(list)
    for r in packed.collect():
        got[r["doc_id"]].append((r["start"], sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]))
    for r in odd.where("doc_id <> 5").collect():
        ids = whole.encode(r["text"] or "", add_special_tokens=False).ids + [0]
        assert [x for _, part in sorted(got[r["doc_id"]]) for x in part] == ids
    assert sum(len(s) for s in sequences.values()) == packed.agg(F.sum("length")).first()[0]


def test_ids_of_separate_accents():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, own, rng = tokenizers.Tokenizer.from_file(path), token_ids.WordEncoder(path), random.Random(5)
    letters = [*"ABHJTWYhjtwy eÅé.", *map(chr, range(0x300, 0x370))]
    texts = [a + b for a in "HJTWYhjtwyK" for b in letters] + ["".join(rng.choices(letters, k=30)) for _ in range(300)]
    for text in texts:
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, ascii(text)


def test_large_token_cache_is_dropped_after_a_task(monkeypatch):
    pytest.importorskip("tokenizers")
    own = token_ids.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = own.encode(b"one two three")
    own.end_task()
    assert len(own.words) == 3
    monkeypatch.setattr(token_ids, "KEPT_WORDS", 2)
    own.end_task()
    assert not own.words and not own.pieces and own.encode(b"one two three") == ids


def test_token_cache_keeps_each_word_once_and_its_limit(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, own, rng = tokenizers.Tokenizer.from_file(path), token_ids.WordEncoder(path), random.Random(7)
    own.encode("river, river. Über".encode())
    assert not own.pieces.keys() & {"river", "über"}
    monkeypatch.setattr(token_ids, "CACHED_WORDS", 20)
    for _ in range(300):
        text = "".join(rng.choices([*"abstABST  .,!-'\"<|>_7½ª×ßÀéñ", "'s", "n't", " <|endoftext|>"], k=60))
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, ascii(text)
        assert len(own.words) <= 20 and len(own.pieces) <= 20


def test_packing_keeps_other_columns(spark):
    rows = spark.createDataFrame([("a", 5), ("b", 3), (None, 4)], "group string, length long")
    assert sorted(r["group"] or "" for r in sequence_packing.pack_pieces(rows, 8).collect()) == ["", "a", "b"]


def test_search_empties_bins():
    lengths = np.array([6, 4, 4, 3, 3])  # longest first leaves 6+4, 4+3+3 or worse; from one document a bin, two bins stay
    bins = sequence_packing.empty_bins(lengths, np.arange(5), 10)
    assert len(np.unique(bins)) == 2 and np.bincount(bins, weights=lengths).max() <= 10
    swaps = sequence_packing.empty_bins(np.array([5, 5, 6, 4]), np.array([0, 1, 0, 1])[[0, 1, 1, 2]], 11)
    assert np.bincount(swaps, weights=[5, 5, 6, 4]).max() <= 11


@pytest.mark.parametrize(("seed", "fewest"), [(0, 113), (1, 112), (2, 111)])
def test_search_tries_every_bin(seed, fewest):
    lengths = np.random.default_rng(seed).integers(200, 500, 300)
    bins = sequence_packing.empty_bins(lengths, sequence_packing.best_fit(lengths, 1000), 1000)
    assert len(np.unique(bins)) <= fewest and np.bincount(bins, weights=lengths).max() <= 1000


def test_shards(spark):
    keys = spark.createDataFrame([(i if i % 50 else None, i % 3, "x") for i in range(3000)], "k long, v int, slot string")
    rows = sharding.assign_shards(keys, "k", 8, grown=9, order=["v"]).collect()
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) > 250
    assert len(rows) == 3000 and {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {8}
    heavy = spark.range(8000).select(sharding.rendezvous_shard(F.col("id"), [1, 3]).alias("s")).groupBy("s").count().collect()
    assert abs({r["s"]: r["count"] for r in heavy}[1] - 6000) < 200


def test_url_rules(spark):
    rules = [Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"), Rule("com/fr/", "allow"), Rule("a.example.org/", "block")]
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/x?q", "https://example.org", "https://xexample.org/es/1", "ftp://org/a#b", "x://com/fr/://y", "http://b.example.org/en/12", "http://b.example.org/en/2"] * 3

    def judge(url: str | None) -> tuple:
        found = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [r for r in rules if (host == (h := r.pattern.partition("/")[0]) or host.endswith(f".{h}")) and path.startswith("/" + r.pattern.partition("/")[2])]
        best = max(fits, key=lambda r: len(r.pattern), default=Rule(None, "allow"))
        return url, host, path, *best

    got = url_rules.judge_urls(spark.createDataFrame([(u, "x") for u in urls], "url string, Rule string"), "url", rules)
    assert collections.Counter(map(tuple, got.select("url", "host", "path", "rule", "verdict").collect())) == collections.Counter(map(judge, urls))


def test_quality_ledger(documents):
    ledger = quality_ledger.write_ledger(quality_ledger.measure_texts(documents, "text", ["doc_id", "version"]))
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    rows = ledger.withColumn("kept", quality_ledger.passes(quality_ledger.POLICIES["v2"])).collect()
    assert len(rows) == documents.count()
    for r in rows:
        w, text = words_of(texts[r["doc_id"]]), texts[r["doc_id"]] or ""
        seen = collections.Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        again = {j for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\v\f")]
        want = (len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert tuple(r[m] for m in quality_ledger.MEASURES[:5]) == want
    alone = {r["rule"]: (r["failed"], r["only_this"]) for r in quality_ledger.ablation(ledger, quality_ledger.POLICIES["v2"]).collect()}
    bits = {name: 1 << i for i, name in enumerate(quality_ledger.RULES)}
    assert alone == {n: (sum(bool(r["failures"] & b) for r in rows), sum(r["failures"] == b for r in rows)) for n, b in bits.items()}


def test_empty_tables(spark, documents):
    none = documents.where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert simhash_trees.one_of_each_group(none).count() == 0
    assert benchmark_overlap.mark_benchmark_overlap(none, benchmark).count() == 0
    assert benchmark_overlap.without_overlap(documents, benchmark).count() == documents.count()
    assert sharding.assign_shards(none, "doc_id", 3).count() == 0
    assert url_rules.judge_urls(none, "text", [Rule("org/", "allow")]).count() == 0
    assert sequence_packing.pack_pieces(spark.createDataFrame([], "a int, length long"), 8).count() == 0
