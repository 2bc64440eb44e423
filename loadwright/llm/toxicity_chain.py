"""Toxic documents, found by a chain of linear classifiers.

Categories are predicted one after the other. Each model sees which telling words a text holds, and what the models
before it said. In training these earlier answers come from models that haven't seen the row, so a later model
learns how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm import textwords as tw
from loadwright.llm.tables import map_batches, without

EXAMPLES = 6_000  # labelled documents to learn from, at most
FOLDS = 3
NOT_LETTER = np.zeros(256, bool)
NOT_LETTER[:128] = True
NOT_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
BEGINNINGS = (None, 5, 4)  # whole words, and their first bytes, which forms of a word share


class Link(NamedTuple):
    """One category's model: ``weights`` of the chain's features, then of the earlier categories; ``bias``."""

    category: str
    weights: np.ndarray
    earlier: np.ndarray
    bias: float


class Chain(NamedTuple):
    features: np.ndarray  # sorted hashes
    links: tuple[Link, ...]


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For a few texts at a time: text and hash of every word and word beginning, and the number of texts."""
    for start, stop in tw.row_ranges(texts):
        words = tw.Words(texts[start:stop], lower=True, space=NOT_LETTER)
        hashes = [words.hashes(n) ^ np.uint64(n or 0) for n in BEGINNINGS]
        yield np.tile(words.document(), len(BEGINNINGS)), np.concatenate(hashes), stop - start


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(rows: np.ndarray, columns: np.ndarray, width: int, extra: np.ndarray, labels: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression with a small penalty on 0/1 features (``rows``, ``columns``) and dense ``extra`` ones, by Adam."""
    values = np.zeros(width + extra.shape[1] + 1)
    values[-1] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    first = second = np.zeros_like(values)
    for step in range(1, steps + 1):
        logits = np.bincount(rows, weights=values[columns], minlength=len(labels)) + extra @ values[width:-1] + values[-1]
        error = (_sigmoid(logits) - labels) / len(labels)
        slope = np.concatenate([np.bincount(columns, weights=error[rows], minlength=width), error @ extra, [error.sum()]]) + 1e-4 * values * (np.arange(len(values)) < len(values) - 1)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return values[:width], values[width:-1], float(values[-1])


def _telling(total: np.ndarray, with_label: np.ndarray, share: float) -> np.ndarray:
    """Which features occur in labelled rows far more often than chance would have it (4 standard deviations)."""
    return (with_label >= 3) & (with_label - total * share > 4 * np.sqrt(total * share * (1 - share) + 1e-9))


def fit_chain(examples: DataFrame, categories: Sequence[str], text: str = "text") -> Chain:
    """Learn the 0/1 columns ``categories`` in this order from labelled documents.

    At most ``EXAMPLES`` rows should come in, since their features are gathered on the driver; ``sample_labelled``
    draws them. Rows with a null category are left out. With no rows, every text gets probability one half.
    """

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row = 0
        for owner, hashes, n in _features(tw.text_array(batch["text"])):
            pairs = np.unique(np.stack([owner.astype(np.uint64), hashes]), axis=1) if len(owner) else np.empty((2, 0), np.uint64)
            limits = np.searchsorted(pairs[0], np.arange(n + 1, dtype=np.uint64))
            data = [pairs[1][a:b].tobytes() for a, b in zip(limits[:-1], limits[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(data, pa.binary()), *[batch[f"c{i}"][row : row + n] for i in range(len(categories))]], ["hashes", *[f"c{i}" for i in range(len(categories))]])
            row += n

    source = examples.dropna(subset=list(categories)).select(F.col(text).alias("text"), *[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(categories)])
    got = map_batches(source, run, "hashes binary, " + ", ".join(f"c{i} double" for i in range(len(categories)))).toPandas()
    got = got.sort_values("hashes", kind="stable")  # the same model whatever the order of tasks
    labels = got[[f"c{i}" for i in range(len(categories))]].to_numpy(float)
    if not len(got):
        return Chain(np.empty(0, np.uint64), tuple(Link(c, np.empty(0), np.zeros(i), 0.0) for i, c in enumerate(categories)))
    sets = [np.frombuffer(h, np.uint64) for h in got["hashes"]]
    rows = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    known, places, total = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    told = np.zeros(len(known), bool)
    for y in labels.T:
        told |= _telling(total, np.bincount(places, weights=y[rows], minlength=len(known)), y.mean())
    features, used = known[told], told[places]
    rows, columns = rows[used], (np.cumsum(told) - 1)[places[used]]
    del known, places, total, sets, got

    links, earlier = [], np.zeros((len(labels), 0))
    fold = np.arange(len(labels)) % FOLDS
    for category, y in zip(categories, labels.T, strict=True):
        links.append(Link(category, *_fit(rows, columns, len(features), earlier, y)))
        unseen = np.zeros(len(labels))
        for k in range(FOLDS):
            learn = fold != k
            weights, passed, bias = _fit(np.cumsum(learn)[rows[learn[rows]]] - 1, columns[learn[rows]], len(features), earlier[learn], y[learn])
            unseen[~learn] = _sigmoid(np.bincount(rows, weights=weights[columns], minlength=len(labels)) + earlier @ passed + bias)[~learn]
        earlier = np.column_stack([earlier, unseen])
    return Chain(features, tuple(links))


def score_chain(documents: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """The documents with ``p_<category>`` (double) for every category of the chain, from their whole texts.

    A null or empty text is judged by the models' biases alone. Every row gives a row, and nothing is shuffled. Input columns named like
    the added ones are replaced.
    """
    added = [f"p_{link.category}" for link in chain.links]
    source = without(documents, *added)
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields) + ", ".join(f"`{c}` double" for c in added)
    model = documents.sparkSession.sparkContext.broadcast(chain)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        features, links = model.value
        parts = []
        for owner, hashes, n in _features(tw.text_array(batch[text])):
            told = tw.is_in(hashes, features)
            pairs = np.unique(owner[told] * max(1, len(features)) + np.searchsorted(features, hashes[told]))
            rows, columns = np.divmod(pairs, max(1, len(features)))
            answers = np.zeros((n, 0))
            for link in links:
                logits = np.bincount(rows, weights=link.weights[columns], minlength=n) + answers @ link.earlier + link.bias
                answers = np.column_stack([answers, _sigmoid(logits)])
            parts.append(answers)
        scores = np.concatenate(parts)
        yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(s) for s in scores.T]], [*batch.schema.names, *added])

    return map_batches(source, run, schema)


def sample_labelled(documents: DataFrame, labels: DataFrame, key: str = "doc_id", limit: int = EXAMPLES) -> DataFrame:
    """Documents with their labels, for at most ``limit`` labelled keys, drawn by the key's hash.

    The drawn labels are few and so are broadcast; documents aren't shuffled. A key with several labels takes the largest.
    """
    names = [c for c in labels.columns if c != key]
    drawn = labels.dropna(subset=[key]).groupBy(key).agg(*[F.max(c).alias(c) for c in names]).orderBy(F.xxhash64(key), key).limit(limit)
    return without(documents, *names).join(F.broadcast(drawn), key)
