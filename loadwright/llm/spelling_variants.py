"""Spelling variants in a large vocabulary: words that differ by one letter, and the usual form of each.

Near words are found with bit-sliced position indexes. For every position and letter, a bitset over the indexed words
tells which have that letter there. Going through a word letter by letter, four bitsets are kept up to date with a few
bit operations, 64 words at a time: the words that agree so far, and those that agree but for one replaced, one
additional or one missing letter, for which positions are shifted by one.

An index over the whole vocabulary would make the work grow with its square. But if two words differ by one letter, it
stands either behind the first half or in it, so they share their beginning or their end. Words are only compared
with those that share one of the two.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.tables import saved
from loadwright.llm.url_rules import LOWER, UPPER

LETTERS = r"A-Za-zÀ-ÿ"
GROUP_WORDS = 1 << 15  # words that a task holds at once, about
KEY_WORDS = 1 << 14  # words with one beginning or end that are compared at once; more are split
STATE_BYTES = 1 << 21


def letter_runs(documents: DataFrame, shortest: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``run`` for every run of Latin letters of ``shortest`` or more, A-Z lower-cased, repeats included.

    Runs are maximal: none is part of a longer one. A null text has none.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return documents.select(F.col(doc_id).alias("doc_id"), F.explode(found).alias("run")).withColumn("run", F.translate("run", UPPER, LOWER))


def count_words(words: DataFrame, word: str | Column, shortest: int, least: int = 2) -> DataFrame:
    """``word`` and ``n``, for words of ``shortest`` letters or more that occur ``least`` times or more."""
    named = words.select((F.col(word) if isinstance(word, str) else word).alias("word")).where(F.length("word") >= shortest)
    return named.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _near(asked: np.ndarray, words: np.ndarray, sizes: np.ndarray, same_beginning: int, half: int) -> np.ndarray:
    """For asked words of one length, bitsets of the words that differ from them by one letter.

    ``asked`` and ``words`` hold letters, one row a word; ``sizes`` are the words' lengths. Of the words that agree in
    the first ``half`` letters, and of those that don't, only one kind is wanted.
    """
    length, slots = asked.shape[1], math.ceil(len(words) / 64)

    def bits(mask: np.ndarray) -> np.ndarray:
        packed = np.zeros((*mask.shape[:-1], 8 * slots), np.uint8)
        packed[..., : math.ceil(len(words) / 8)] = np.packbits(mask, axis=-1, bitorder="little")
        return packed.view(np.uint64)

    def index(position: int) -> tuple[np.ndarray, np.ndarray]:
        letters = np.unique(words[:, position]) if position < words.shape[1] else np.empty(0, words.dtype)
        at = words[:, position] if len(letters) else np.empty(0, words.dtype)
        return letters, np.concatenate([bits(at == letters[:, None]), np.zeros((1, slots), np.uint64)]) if len(letters) else np.zeros((1, slots), np.uint64)

    def having(at: tuple[np.ndarray, np.ndarray], letter: np.ndarray) -> np.ndarray:
        letters, sets = at
        if not len(letters):
            return sets[np.zeros(len(letter), np.int64)]
        place = np.minimum(np.searchsorted(letters, letter), len(letters) - 1)
        return sets[np.where(letters[place] == letter, place, len(letters))]

    exact = np.full((len(asked), slots), ~np.uint64(0))
    replaced, longer, shorter = (np.zeros_like(exact) for _ in range(3))
    before, here, agree = None, index(0), exact
    for position in range(length):
        after, letter = index(position + 1), asked[:, position]
        same = having(here, letter)
        longer = (longer | exact) & having(after, letter)
        shorter = (shorter & having(before, letter) | exact) if before else exact
        replaced = replaced & same | exact & ~same
        exact = exact & same
        before, here = here, after
        if position + 1 == half:
            agree = exact
    found = replaced & bits(sizes == length) | (longer | exact) & bits(sizes == length + 1) | shorter & bits(sizes == length - 1)
    return found & agree if same_beginning else found & ~agree


def _search(group: pa.Table) -> pa.Table:
    """For every asked word of a group: how many near words it has here, and the one that occurs most."""
    out: list[list[np.ndarray]] = [[np.empty(0, "<U1")], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, "<U1")], [np.empty(0, np.int64)]]
    group = group.sort_by([("size", "ascending"), ("beginning", "ascending"), ("cell", "ascending"), ("n", "descending"), ("word", "ascending")])
    keys = np.stack([group[c].to_numpy().astype(np.int64) for c in ("size", "beginning", "cell")])
    firsts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    for start, stop in zip(firsts, np.append(firsts[1:], group.num_rows), strict=True):
        size, beginning = int(keys[0, start]), int(keys[1, start])
        part = group.slice(start, stop - start)
        indexed, asked = part["indexed"].to_numpy(), part["asked"].to_numpy()
        if not asked.any() or not indexed.any():
            continue
        names, n = np.array(part["word"].to_pylist(), f"<U{size + 1}"), part["n"].to_numpy()
        letters = names.view("<u4").reshape(len(names), size + 1)
        words, known, known_n = letters[indexed], names[indexed], n[indexed]
        rows, sizes = np.flatnonzero(asked), np.strings.str_len(known)
        step = max(1, STATE_BYTES // (len(words) // 8 + 8))
        for i in range(0, len(rows), step):
            own = rows[i : i + step]
            found = _near(letters[own, :size], words, sizes, beginning, (size - 1) // 2)
            count = np.bitwise_count(found).sum(axis=1, dtype=np.int64)
            some = count > 0  # the first bit stands for the most frequent word, since words are in that order
            own, found, count = own[some], found[some], count[some]
            slot = (found != 0).argmax(axis=1)
            value = found[np.arange(len(found)), slot]
            best = 64 * slot + np.bitwise_count((value & -value) - np.uint64(1))
            for column, values in zip(out, (names[own], n[own], count, known[best], known_n[best]), strict=True):
                column.append(values)
    return pa.table({k: pa.array(np.concatenate(v).tolist() if k in ("word", "form") else np.concatenate(v)) for k, v in zip(("word", "n", "n_near", "form", "form_n"), out, strict=True)},
                    schema=pa.schema([("word", pa.string()), ("n", pa.int64()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())]))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form`` and ``form_n`` for words with near words: their number, the most frequent one and its ``n``.

    Words are near if they differ by exactly one inserted, deleted or replaced letter. ``vocabulary`` has distinct
    words and their ``n``. Of equally frequent near words, the first in code-point order counts. Words with one
    beginning or end that are too many for a task are compared in slices, each with each.
    """
    groups = max(1, math.ceil(6 * vocabulary.count() / GROUP_WORDS))
    length = F.length("word")
    # a word is asked among those of its own length, and indexed for those of its length and one more or less
    sizes = F.explode(F.sequence(F.greatest(length - 1, F.lit(1)), length + 1)).alias("size")
    placed = vocabulary.select("word", "n", sizes).withColumn("asked", F.col("size") == length)
    half = F.floor((F.col("size") - 1) / 2).cast("int")
    ends = F.array(F.struct(F.lit(1).alias("beginning"), F.substring("word", F.lit(1), half).alias("key")),
                   F.struct(F.lit(0).alias("beginning"), F.expr("right(word, size - 1 - floor((size - 1) / 2))").alias("key")))
    keyed = placed.withColumn("half", F.explode(ends)).select("word", "n", "size", "asked", "half.*")
    key = ["size", "beginning", "key"]
    large = keyed.groupBy(*key).agg(F.ceil(F.count("*") / KEY_WORDS).cast("int").alias("slices")).where("slices > 1")
    sliced = keyed.join(large, key, "left").withColumns({"slices": F.coalesce("slices", F.lit(1)), "own": F.lit(0)})
    sliced = sliced.withColumn("own", F.pmod(F.xxhash64("word"), F.col("slices")).cast("int"))

    def cell(row: Column, column: Column, indexed: Column, asked: Column) -> Column:
        return F.struct((row * F.col("slices") + column).alias("cell"), indexed.alias("indexed"), asked.alias("asked"))

    each, own = F.sequence(F.lit(0), F.col("slices") - 1), F.col("own")
    as_index = F.transform(each, lambda j: cell(own, j, F.lit(True), F.col("asked") & (j == own)))
    as_asked = F.transform(F.filter(each, lambda j: F.col("asked") & (j != own)), lambda j: cell(j, own, F.lit(False), F.lit(True)))
    cells = sliced.withColumn("c", F.explode(F.concat(as_index, as_asked)))
    dealt = cells.select("word", "n", "size", "beginning", "c.*", F.pmod(F.xxhash64(*key, "c.cell"), F.lit(groups)).alias("group"))
    found = dealt.groupBy("group").applyInArrow(_search, "word string, n bigint, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    counted = found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best)
    return counted.select("word", "n", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def group_variants(vocabulary: DataFrame, factor: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word of a vocabulary.

    A word's form is its most frequent near word, if that occurs at least ``factor`` times as often; else it and
    ``form_n`` are null. The root is where the forms end: the form's form and so on, or the word itself. Each form is
    ``factor`` times as frequent as the one before, so chains are short; every round of joins doubles the steps taken.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more")
    words = saved(vocabulary.select("word", "n"))
    usual = F.col("form_n") >= factor * F.col("n")
    near = saved(near_words(words).select("word", "n_near", F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")))
    links = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = saved(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = steps.select("word", "root")
        if steps.where("moved").isEmpty():
            break
    named = words.join(near, "word", "left").join(links, "word", "left")
    return named.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
