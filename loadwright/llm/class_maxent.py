"""Log-probabilities of texts under a maximum-entropy model over word classes.

The probability of a word is that of its class after the words before it, times that of the word within its class.
Both factors look at the last word, the last three classes together, and the words two and three places back on their
own (skips), as hashed features of a softmax. The first softmax chooses the class. The second chooses one of the buckets into
which a class's words are hashed, by the same features taken together with the class. Both start from the shares that the classes
and buckets have in all training texts. Within a bucket, which holds few frequent words, a word has its share of the counts.
Words that no training text holds count as one more word of their class.

A word's class follows from how it begins: beginnings that occur in the same documents share a class. So it is known for
any word, also for one never seen, and the number of classes and features, not the vocabulary, bounds the model.
Counts, which grow with the corpus, stay distributed. Only words so frequent that there can't be many of them are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm import textwords as tw
from loadwright.llm.tables import map_batches, saved

CLASSES = 16  # class 0 is the end of a text
CLASS_BITS = np.uint64(15)
CELLS = 256  # pairs of a class and one of its 16 buckets
CELL_BITS = np.uint64(255)
BEGINNINGS = 4096
FEATURES = 8192  # for each of the templates
TEMPLATES = 4
CHOICES = 2  # a class, then a bucket
FREQUENT_SHARE = 2**20  # a word is broadcast if it makes up more than one part in so many; there can't be more such words
ROUNDS = 2
FAN_IN = 256
TOKENS_PER_STEP = 1 << 14
END = np.uint64(0)


class Tokens(NamedTuple):
    """Tokens of a few texts, each text's words and then its end: their keys, and each text's first token.

    A key is a hash of the word with its class in the lowest four bits; the next four are its bucket.
    """

    keys: np.ndarray
    first: np.ndarray


def _beginnings(words: tw.Words) -> np.ndarray:
    return (words.hashes(3) % np.uint64(BEGINNINGS)).astype(np.int64)


def _tokens(texts: pa.Array, classes: np.ndarray) -> Iterator[Tokens]:
    for start, stop in tw.row_ranges(texts):
        words = tw.Words(texts[start:stop], lower=True)
        keys = words.hashes() & ~CLASS_BITS | classes[_beginnings(words)].astype(np.uint64)
        yield Tokens(np.insert(keys, words.first[1:], END), words.first + np.arange(len(words.first)))


def _features(tokens: Tokens) -> np.ndarray:
    """The feature of every template before each token, for both choices; words before a text's begin count as its end."""
    back = []
    place = np.arange(len(tokens.keys)) - np.repeat(tokens.first[:-1], np.diff(tokens.first))
    for n in (1, 2, 3):
        shifted = np.concatenate([np.zeros(min(n, len(place)), np.uint64), tokens.keys[:-n]])
        back.append(np.where(place >= n, shifted, END))
    classes = [(b & CLASS_BITS) for b in back]
    history = classes[0] | classes[1] << np.uint64(4) | classes[2] << np.uint64(8)
    mixed = [tw.mix(b) for b in (*back, history)]
    given = (tokens.keys & CLASS_BITS) * np.uint64(0x9E3779B97F4A7C15)
    rows = [m % np.uint64(FEATURES) for m in mixed] + [((m >> np.uint64(20)) + given) % np.uint64(FEATURES) for m in mixed]
    return np.stack(rows).astype(np.int64)


def _targets(tokens: Tokens) -> np.ndarray:
    """The class and the bucket of each token."""
    return np.stack([tokens.keys & CLASS_BITS, (tokens.keys & CELL_BITS) >> np.uint64(4)]).astype(np.int64)


def log_shares(sizes: np.ndarray) -> np.ndarray:
    """Logarithms of each class's share of all tokens (row 0), and of the buckets' shares of each class (row 1 + class)."""
    cells = sizes.reshape(-1, CLASSES).T + 0.5
    rows = np.vstack([cells.sum(1), cells])
    return np.log(rows / rows.sum(1, keepdims=True)).astype(np.float32)


def _softmax(weights: np.ndarray, features: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Probabilities of one choice's options for each token: ``scores``, changed by the weights of each template."""
    for own, row in zip(weights, features, strict=True):
        scores += own.take(row, 0)
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def log_chances(weights: np.ndarray, shares: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Log10 probabilities of each token's class after the words before it (row 0), and of its bucket within the class (row 1)."""
    features, targets = _features(tokens), _targets(tokens)
    out = np.zeros(targets.shape)
    for at in range(0, targets.shape[1], TOKENS_PER_STEP):
        step = slice(at, at + TOKENS_PER_STEP)
        for choice, target in enumerate(targets[:, step]):
            block = slice(choice * TEMPLATES, (choice + 1) * TEMPLATES)
            chance = _softmax(weights[block], features[block, step], shares.take(choice * (1 + targets[0, step]), 0))[np.arange(len(target)), target]
            if choice:
                chance[targets[0, step] == 0] = 1  # the end is all of its class
            out[choice, step] = np.log10(np.maximum(chance, 1e-30))
    return out


def _added(arrays: DataFrame) -> list[tuple[int, np.ndarray]]:
    """The sum of all float32 arrays ``sums`` of each ``block``, added up in levels: no group gets more than ``FAN_IN`` arrays."""

    def add(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s.as_py(), np.float32).astype(np.float64) for s in table["sums"])
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "task": pa.array([key[1].as_py()], pa.int64()), "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    level = arrays.withColumn("task", F.spark_partition_id().cast("long"))
    while True:
        grouped = level.withColumn("task", F.floor(F.col("task") / FAN_IN)).groupBy("block", "task")
        level = saved(grouped.applyInArrow(add, "block bigint, task bigint, sums binary"))
        if not level.agg(F.max("task")).first()[0]:
            return [(r["block"], np.frombuffer(r["sums"], np.float32)) for r in level.collect()]


def _form_classes(texts: DataFrame) -> np.ndarray:
    """Class of each word beginning: clusters of beginnings by the documents they occur in.

    Each document has a random direction, drawn from its text's hash; a beginning is the mean of its documents' directions.
    Tasks add up theirs, so each sends one array of a fixed size.
    """
    blocks = 16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, weight = np.zeros((BEGINNINGS, 64)), np.zeros(BEGINNINGS)
        for batch in batches:
            column = tw.text_array(batch["text"])
            directions = np.unpackbits(batch["hash"].to_numpy().view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32) * 2 - 1
            for start, stop in tw.row_ranges(column):
                words = tw.Words(column[start:stop], lower=True)
                groups = _beginnings(words)
                weight += np.bincount(groups, minlength=BEGINNINGS)
                for at in range(0, stop - start, 256):
                    first = words.first[at : at + 257]
                    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
                    counts = np.bincount(rows * BEGINNINGS + groups[first[0] : first[-1]], minlength=(len(first) - 1) * BEGINNINGS)
                    shares = np.sqrt(counts.astype(np.float32)).reshape(-1, BEGINNINGS)
                    places += shares.T @ (directions[start + at : start + at + len(first) - 1] / np.sqrt(np.maximum(1, np.diff(first)))[:, None].astype(np.float32))
        if weight.any():
            data = [part.astype(np.float32).tobytes() for part in np.split(np.column_stack([places, weight]), blocks)]
            yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int64()), pa.array(data, pa.binary())], ["block", "sums"])

    found = sorted(_added(texts.select("text", F.xxhash64("text").alias("hash")).mapInArrow(run, "block bigint, sums binary")), key=lambda x: x[0])
    if not found:
        return np.ones(BEGINNINGS, np.int64)
    sums = np.concatenate([x for _, x in found]).reshape(BEGINNINGS, -1).astype(np.float64)
    places, weight = sums[:, :-1], sums[:, -1]
    places /= np.linalg.norm(places, axis=1, keepdims=True) + 1e-9
    centres = places[np.argsort(-weight, kind="stable")[: CLASSES - 1]]
    for _ in range(20):
        nearest = (places @ centres.T).argmax(1)
        sums = np.stack([np.bincount(nearest, weights=np.sqrt(weight) * p, minlength=CLASSES - 1) for p in places.T], axis=1)
        centres = np.where(np.abs(sums).sum(1, keepdims=True) > 0, sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1e-9), centres)
    return nearest + 1


def count_tokens(texts: DataFrame, classes: np.ndarray) -> DataFrame:
    """``key`` and ``n`` of every distinct token of all texts; tasks add up theirs before anything is sent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def total() -> tuple[np.ndarray, np.ndarray]:
            keys, places = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            return keys, np.bincount(places, weights=np.concatenate([n for _, n in held])).astype(np.int64)

        def batch_of(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

        for batch in batches:
            for tokens in _tokens(tw.text_array(batch["text"]), classes):
                held.append(np.unique(tokens.keys, return_counts=True))
                size += len(held[-1][0])
                if size > 4_000_000:
                    held = [total()]
                    size = len(held[0][0])
                    if size > 2_000_000:
                        yield batch_of(*held[0])
                        held, size = [], 0
        if held:
            yield batch_of(*total())

    return texts.mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def follow_gradient(weights: np.ndarray, shares: np.ndarray, texts: Iterator[Tokens]) -> tuple[np.ndarray, np.ndarray]:
    """The weights after one pass over the texts, and how often each feature was met."""
    own, squares, met = weights.copy(), np.ones(weights.shape, np.float32), np.zeros(weights.shape[:2], np.float32)
    slope = np.empty(weights.shape[1:], np.float32)
    for tokens in texts:
        features, targets = _features(tokens), _targets(tokens)
        for at in range(0, targets.shape[1], TOKENS_PER_STEP):
            step = slice(at, at + TOKENS_PER_STEP)
            for choice, target in enumerate(targets[:, step]):
                block = slice(choice * TEMPLATES, (choice + 1) * TEMPLATES)
                error = _softmax(own[block], features[block, step], shares.take(choice * (1 + targets[0, step]), 0))
                error[np.arange(len(target)), target] -= 1
                if choice:
                    error[targets[0, step] == 0] = 0  # an end leaves no bucket to choose
                errors = np.ascontiguousarray(error.T, np.float64)
                for i in range(block.start, block.stop):
                    row = features[i, step]
                    for option, e in enumerate(errors):
                        slope[:, option] = np.bincount(row, weights=e, minlength=FEATURES)
                    squares[i] += slope**2
                    own[i] -= 0.3 * slope / np.sqrt(squares[i])
                    met[i] += np.bincount(row, minlength=FEATURES)
    return own, met


def train_choices(texts: DataFrame, classes: np.ndarray, shares: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of every feature for every class and bucket, after one pass over all texts in ``rounds`` parts.

    In a round, each task follows the gradient over its texts from the common weights on. The tasks' weights are then
    averaged feature by feature, by how often each task met the feature.
    """
    weights = np.zeros((CHOICES * TEMPLATES, FEATURES, CLASSES), np.float32)
    blocks = CHOICES * TEMPLATES * 8

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, met = follow_gradient(shared.value, shares, (t for b in batches for t in _tokens(tw.text_array(b["text"]), classes)))
        if met.any():
            parts = zip(np.split(own.reshape(-1, CLASSES), blocks), np.split(met.ravel(), blocks), strict=True)
            data = [np.column_stack([w * m[:, None], m]).astype(np.float32).tobytes() for w, m in parts]
            yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int64()), pa.array(data, pa.binary())], ["block", "sums"])

    for i in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(weights)
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == i)
        weights = weights.copy()
        rows = weights.reshape(-1, CLASSES)
        for block, sums in _added(part.mapInArrow(train, "block bigint, sums binary")):
            found = sums.reshape(-1, CLASSES + 1)
            size, seen = len(found), found[:, -1] > 0
            rows[block * size : (block + 1) * size][seen] = found[seen, :-1] / found[seen, -1:]
    return weights


def score_texts(documents: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and log10 probabilities of every whole text, learned from the rows where ``learn`` holds.

    Tokens are the words, A-Z lower-cased, and each text's end. ``n_tokens``; ``n_known``, tokens that occur in training texts;
    ``train_tokens``, tokens of all training texts; ``base_score`` under add-one unigram counts with one unknown word;
    ``score`` under the model. A null text is an empty one: an end. Every row gives a row, also if it repeats or its id is null.
    """
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    training = source.where("learn").select("text")
    classes = _form_classes(training)
    counts = saved(count_tokens(training, classes))
    kind = F.col("key").bitwiseAND(F.lit(int(CELL_BITS)))
    sizes = np.zeros((3, CELLS))
    for c, *values in counts.groupBy(kind.alias("cell")).agg(F.sum("n"), F.count("*"), F.sum((F.col("n") == 1).cast("long"))).collect():
        sizes[:, c] = values
    shares = log_shares(sizes[0])
    weights = train_choices(training, classes, shares)
    total, distinct = int(sizes[0].sum()), int(sizes[1].sum())
    of_class = sizes.reshape(3, -1, CLASSES).sum(1)
    unknown = np.minimum((of_class[2] + 0.5) / (of_class[0] + 1), 0.99)  # share of a class's tokens that were new when they came, about
    unknown = np.tile(unknown, CELLS // CLASSES)
    within = np.log10((1 - unknown) / np.maximum(sizes[0], 1))
    new, base = np.log10(unknown), float(np.log10(total + distinct + 1))
    rows = counts.where(F.col("n") > total / FREQUENT_SHARE).orderBy("key").toPandas()
    order = np.argsort(rows["key"].to_numpy().view(np.uint64))
    shared = documents.sparkSession.sparkContext.broadcast((rows["key"].to_numpy().view(np.uint64)[order], rows["n"].to_numpy()[order], weights))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        frequent, numbers, weights, row = *shared.value, 0
        for tokens in _tokens(tw.text_array(batch["text"]), classes):
            own = (tokens.keys & CELL_BITS).astype(np.int64)
            place = np.minimum(np.searchsorted(frequent, tokens.keys), max(0, len(frequent) - 1))
            met = frequent[place] == tokens.keys if len(frequent) else np.zeros(len(own), bool)
            n = np.where(met, numbers[place], 1) if len(frequent) else np.ones(len(own))
            of_class, of_bucket = log_chances(weights, shares, tokens)
            model = of_class + np.where(met, of_bucket + within[own] + np.log10(n), 0)
            rest = np.concatenate(([0], np.cumsum(~met)))[tokens.first]
            sums = [tw.per_text(tokens.first, v) for v in (met.astype(np.int64), np.where(met, np.log10(n + 1.0) - base, 0), model)]
            size = len(tokens.first) - 1
            items = pa.StructArray.from_arrays([pa.array(tokens.keys[~met].view(np.int64)), pa.array(of_bucket[~met].astype(np.float32))], ["key", "bucket"])
            left = pa.ListArray.from_arrays(pa.array(rest.astype(np.int32)), items)
            yield pa.RecordBatch.from_arrays([batch["id"][row : row + size], pa.array(np.diff(tokens.first)), *[pa.array(s) for s in sums], left], ["id", "n_tokens", "met", "base", "model", "rest"])
            row += size

    schema = f"id {documents.schema[doc_id].dataType.simpleString()}, n_tokens bigint, met bigint, base double, model double, rest array<struct<key: bigint, bucket: float>>"
    texts = saved(map_batches(source.select("id", "text"), run, schema)).withColumn("row", F.monotonically_increasing_id())

    # words too rare to be broadcast meet their counts in a join; none of them can be a hot key
    rare = texts.select("row", F.inline("rest")).join(counts, "key", "left")
    known = F.col("n").isNotNull()
    of_cell = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), kind.cast("int") + 1)
    found = rare.groupBy("row").agg(
        F.count("n").alias("more"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1) - base).alias("more_base"),
        F.sum(F.when(known, F.col("bucket") + of_cell(within) + F.log10("n")).otherwise(of_cell(new))).alias("more_model"),
    )
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return texts.join(found, "row", "left").select(
        F.col("id").alias(doc_id), "n_tokens", plus("met", "more").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"), plus("model", "more_model").alias("score"),
    )
