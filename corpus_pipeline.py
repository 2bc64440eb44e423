"""From raw documents to packed training sequences, in stages that each work on what the one before has kept.

Every stage takes (spark, docs, folder) and returns a table; ``run`` writes it as Parquet below the folder of
``spark.checkpoint.dir`` and reads it again for the next one, so a failure never costs more than one stage. All stages
keep the columns of ``documents``, apart from the last, which returns the documents' pieces and their places. They accept what the
operators accept: nulls in any column, repeated rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import benchmark_overlap, queries, repeated_passages, simhash_trees
from loadwright.llm.tables import read
from loadwright.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the chain of classifiers doesn't find toxic."""
    scored = queries.with_toxicity(docs, read(spark, folder, "labels"))
    return scored.where(F.col("p_toxic") < queries.TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints lie within 3 bits."""
    return simhash_trees.one_of_each_group(docs, shingle=3, bits=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 35 words that occur more than once; one that loses all its words goes."""
    cleaned = repeated_passages.remove_repeated_passages(docs, window=35)
    kept = cleaned.where("n_words = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")))
    return kept.select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a 10-word passage of a benchmark item."""
    return benchmark_overlap.without_overlap(docs, read(spark, folder, "benchmark"), length=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2048 ids."""
    return queries.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
