"""Passages of a benchmark inside training documents, found with a prefix-filtered set join in DataFrame operations.

Each benchmark item is cut into windows of consecutive words. A document can only hold a window if it holds every
word of it, so one word is enough to look for: the one that is rarest in the documents. Frequent words never take
part in the join, and the few places it yields are checked word by word.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.tables import saved
from loadwright.llm.url_rules import LOWER, UPPER

#: Windows that are broadcast at once, about 10 MB; a larger benchmark is searched for in several passes.
WINDOWS_PER_PASS = 25_000
END = "\0"  # stands after a text's last word; no word holds it
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII but 0-9 and a-z


def split_words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; an empty string may stand before the first and after the last."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NO_WORD, -1)


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str, length: int) -> DataFrame:
    """Distinct windows: ``window`` (its words) and ``items``, the ids as strings of the items that hold it.

    An item of fewer words than ``length`` is one window, one without words none. Null ids count as no item.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.array_remove(split_words(F.col(text)), "").alias("words")).where(F.size("words") > 0)
    begins = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))))
    windows = items.select("item", "words", begins.alias("begin")).select("item", F.slice("words", F.col("begin"), length).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def _with_rarest_word(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``word``, the window's word that all documents together hold least often, and its place ``at`` (from 0)."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = documents.select(F.explode_outer("words").alias("word")).join(F.broadcast(vocabulary), "word").groupBy("word").count()
    placed = windows.select("window", "items", F.posexplode("window").alias("at", "word")).join(counts, "word", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "at", "word")).alias("rarest")
    return placed.groupBy("window").agg(F.first("items").alias("items"), rarest).select("window", "items", "rarest.word", "rarest.at")


def mark_benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, length: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside an occurring window), ``n_items``, ``items``.

    ``items`` lists the ids, as sorted strings, of benchmark items with an occurring window. A document without a
    hit, such as an empty or null text, gets zeros and an empty list. Every row gives a row, also if it repeats or
    its id is null; rows equal in id and text get equal results.
    """
    windows = saved(benchmark_windows(benchmark, item_id, item_text, length))
    passes = max(1, math.ceil(windows.count() / WINDOWS_PER_PASS))
    words = F.concat(split_words(F.col(text)), F.array(F.lit(END)))
    texts = documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), words.alias("words"))

    found = []
    for i in range(passes):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == i)
        sought = _with_rarest_word(part, texts)
        if i == 0:  # each text's end gives one row, which counts its words
            sought = sought.unionByName(windows.sparkSession.range(1).select(F.lit(END).alias("word")), allowMissingColumns=True)
        places = texts.select("id", "version", "words", F.posexplode_outer("words").alias("place", "word")).join(F.broadcast(saved(sought)), "word")
        begin, size, ends = F.col("place") - F.col("at"), F.size("window"), F.col("word") == END
        same = (begin >= 0) & (begin + size < F.size("words"))
        same &= F.when(same, F.slice("words", F.greatest(begin, F.lit(0)) + 1, size) == F.col("window")).otherwise(False)
        n_words = F.when(ends, F.size(F.array_remove("words", "")) - 1)
        found.append(places.where(ends | same).select("id", "version", begin.alias("begin"), (begin + size).alias("end"), "items", n_words.alias("n_words")))
    rows = functools.reduce(DataFrame.unionByName, found)

    # words covered: each occurrence adds what reaches beyond all that begin before it
    document = Window.partitionBy("id", "version").orderBy("begin", "end")
    reached = F.coalesce(F.max("end").over(document.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    new = F.greatest(F.col("end") - F.greatest("begin", reached), F.lit(0))
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
    results = rows.withColumn("new", F.when(F.col("begin").isNotNull(), new)).groupBy("id", "version").agg(
        F.max("n_words").cast("long").alias("n_words"), F.coalesce(F.sum("new"), F.lit(0)).cast("long").alias("n_hit"), items.alias("items"), F.count("n_words").alias("copies"),
    )
    return results.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("id").alias(doc_id), F.col("version").alias("text_hash"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
    )


def without_overlap(documents: DataFrame, benchmark: DataFrame, length: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, all columns, that hold no window of the benchmark."""
    hit = mark_benchmark_overlap(documents, benchmark, length, doc_id, text).where("n_hit > 0").select(F.col(doc_id).alias("__id"), F.col("text_hash").alias("__hash"))
    return documents.join(hit, documents[doc_id].eqNullSafe(hit["__id"]) & (F.xxhash64(documents[text]) == hit["__hash"]), "left_anti")
