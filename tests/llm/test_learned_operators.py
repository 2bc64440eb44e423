"""Learned operators: accuracy on rows held out from learning, and odd rows."""

from __future__ import annotations

import collections
import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadwright.llm import class_maxent, passage_quality, queries, toxicity_chain
from loadwright.llm import textwords as tw

ODD = [(900, None, 1), (901, "", 1), (901, "", 1), (None, "word " * 20_000, 1)]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def labelled(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")


def test_language_model_beats_unigrams_on_unseen_texts(spark, folder):
    rows = queries.language_model_scores(spark, folder).where("held_out").collect()
    tokens = sum(r["n_tokens"] for r in rows)
    assert sum(r["score"] for r in rows) / tokens > sum(r["base_score"] for r in rows) / tokens + 0.3


def test_arrays_are_added_in_levels(spark, monkeypatch):
    monkeypatch.setattr(class_maxent, "FAN_IN", 3)
    rows = spark.range(0, 40, numPartitions=20).selectExpr("id % 2 as block", "cast(id as float) as x")
    arrays = rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"block": b["block"], "sums": [np.float32([x, 1]).tobytes() for x in b["x"].to_pylist()]}) for b in batches), "block bigint, sums binary")
    assert {b: s.tolist() for b, s in class_maxent._added(arrays)} == {0: [380, 20], 1: [400, 20]}


def test_language_model_counts(spark):
    texts = [(1, "A b a", 1), (2, "c", 1), (3, "a z", 0), *ODD]
    docs = spark.createDataFrame(texts, "doc_id long, text string, n_tokens int")
    got = class_maxent.score_texts(docs, F.col("n_tokens") == 1).collect()
    learn = [(t or "").lower().split() + [0] for _, t, use in texts if use]
    counts = collections.Counter(w for t in learn for w in t)
    total = sum(counts.values())
    for r in got:
        words = next((t or "").lower().split() + [0] for i, t, _ in texts if i == r["doc_id"])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(base) and -math.inf < r["score"] < 0
    assert len(got) == len(texts)
    assert class_maxent.score_texts(docs.where("doc_id < 0"), F.lit(True)).count() == 0


def test_model_is_a_distribution(spark):
    """Over all known words and the unknown ones of each class, the next word's probabilities add up to one at most."""
    words = [f"w{i}x" for i in range(12)]
    docs = spark.createDataFrame([(i, " ".join(words[: i + 1])) for i in range(12)], "doc_id long, text string")
    asked = docs.unionByName(spark.createDataFrame([(100 + i, w) for i, w in enumerate([*words, "new"])] + [(200, "")], "doc_id long, text string"))
    got = {r["doc_id"]: r["score"] for r in class_maxent.score_texts(asked, F.col("doc_id") < 100).collect()}
    assert sum(10 ** v for k, v in got.items() if k >= 100) <= 1 + 1e-6


def test_context_tells_words_of_one_class_apart(spark):
    """Words that begin alike share a class, so only the choice within the class can know which of them follows which word."""
    usual, crossed = ("red stone", "blue storm"), ("red storm", "blue stone")
    learn = [(i, f"{i} {usual[i % 2]}") for i in range(400)]
    docs = spark.createDataFrame([*learn, *((1000 + i, f"0 {t}") for i, t in enumerate(usual + crossed))], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in class_maxent.score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert got[1000] + got[1001] > got[1002] + got[1003] + 0.2


def test_classes_form_from_all_texts(spark, monkeypatch):
    """Words of a single text among thousands get a class by their own text, also if they fill it."""
    seen, count = [], class_maxent.count_tokens
    monkeypatch.setattr(class_maxent, "count_tokens", lambda texts, classes: seen.append(classes) or count(texts, classes))
    rare = [f"{c}{c}{c}" for c in "abcdefghijkl"]
    texts = [f"one two {i}" for i in range(6000)] + [f"{w} " * (65_536 if w == "aaa" else 1000) for w in rare]
    class_maxent.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.lit(True))
    words = tw.Words(tw.text_array(pa.array([" ".join(rare)])))
    assert len(set(seen[0][class_maxent._beginnings(words)])) == len(rare)


def test_toxicity_on_unseen_documents(spark, labelled):
    learn = labelled.where("crc32(cast(doc_id as string)) % 3 <> 0")
    chain = toxicity_chain.fit_chain(learn, ["toxic"])
    unseen = labelled.where("crc32(cast(doc_id as string)) % 3 = 0 and lang = 'en'")
    got = toxicity_chain.score_chain(unseen, chain).select("toxic", "p_toxic").collect()
    assert sum((r["p_toxic"] >= 0.5) == (r["toxic"] == 1) for r in got) >= 0.95 * len(got)
    odd = toxicity_chain.score_chain(spark.createDataFrame(ODD, "doc_id long, text string, P_toxic int"), chain)
    assert odd.count() == len(ODD) and odd.where("p_toxic >= 0.5").count() == 0
    assert toxicity_chain.score_chain(labelled, toxicity_chain.fit_chain(labelled.where("false"), ["quality", "toxic"])).where("p_toxic = 0.5").count() == labelled.count()


def test_later_categories_use_earlier_ones(labelled):
    chain = toxicity_chain.fit_chain(labelled.withColumn("again", F.col("toxic")), ["toxic", "again"])
    assert chain.links[1].earlier[0] > 0.5


def test_quality_on_unseen_documents(spark, folder, labelled):
    got = queries.document_quality_scores(spark, folder).where("held_out").join(labelled.select("doc_id", "quality"), "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in got) >= 0.95 * len(got)
    model = passage_quality.fit_attention(labelled.where("false"), "quality")
    odd = passage_quality.score_quality(spark.createDataFrame(ODD, "doc_id long, text string, Score int"), model)
    assert [r["score"] for r in odd.collect()] == [0.5] * len(ODD)


def test_pipeline(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    placed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert placed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_takes_odd_rows(spark, folder):
    odd = spark.createDataFrame([(i, t, None, None, None) for i, t, _ in ODD], "doc_id long, text string, lang string, source string, n_chars long")
    for docs in (odd, odd.where("false")):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, folder).checkpoint()
        assert docs.where("length > 2048").count() == 0
