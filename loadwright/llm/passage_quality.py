"""Document quality from labels of whole documents, by attention over their passages.

A label says that a document is good or bad, not which passage makes it so. Every passage is encoded, a learned
gate weighs the passages against each other, and the weighted mean is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm import textwords as tw
from loadwright.llm.tables import map_batches, without

EXAMPLES = 6_000  # labelled documents to learn from, at most
PASSAGE_WORDS = 64
HIDDEN = 12


def _classes() -> np.ndarray:
    """Kind of every byte: capital, small letter, digit, white space, line end, one for each common mark, other marks, not ASCII."""
    kinds = np.full(256, 12, np.uint8)
    kinds[128:] = 13
    for kind, members in enumerate((range(65, 91), range(97, 123), range(48, 58), b" \t\r\v\f", b"\n", b".", b",", b"!", b"|", b"#$%&*", b"<>[]{}", b"\"'()-:;?")):
        kinds[list(members)] = kind
    return kinds


CLASSES = _classes()
N_FEATURES = 14 + 4


def _passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For a few texts at a time: features of each passage, and each text's number of passages, one at least."""
    for start, stop in tw.row_ranges(texts):
        words = tw.Words(texts[start:stop])
        counts = words.counts()
        number = np.maximum(-(-counts // PASSAGE_WORDS), 1)
        place = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        first = np.repeat(words.first[:-1], number) + place * PASSAGE_WORDS
        last = np.minimum(first + PASSAGE_WORDS, np.repeat(words.first[1:], number))
        size = last - first
        out = np.zeros((len(first), N_FEATURES), np.float32)
        full = np.flatnonzero(size)
        begin, end = words.starts[first[full]], words.ends[last[full] - 1]
        kinds = CLASSES[words.data]
        for kind in range(14):
            sums = np.concatenate(([0], np.cumsum(kinds == kind, dtype=np.int64)))
            out[full, kind] = (sums[end] - sums[begin]) / (end - begin)
        hashes = words.hashes()
        passage = np.repeat(np.arange(len(first)), size)
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
        mixed = np.sort(tw.mix(hashes) >> np.uint64(30) | passage.astype(np.uint64) << np.uint64(34))
        fresh = mixed[np.diff(mixed, prepend=mixed[:1] - np.uint64(1)) != 0] >> np.uint64(34)
        distinct = np.bincount(fresh.astype(np.int64), minlength=len(first))
        out[full, 14] = (np.bincount(passage, weights=same, minlength=len(first)) / np.maximum(size, 1))[full]
        out[full, 15] = (distinct / np.maximum(size, 1))[full]
        out[full, 16] = (end - begin) / size[full] / 10
        out[:, 17] = np.log1p(size) / 4
        yield out, number


class Attention(NamedTuple):
    """Scaling of the features, and the network's arrays by name."""

    mean: np.ndarray
    scale: np.ndarray
    net: dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(model: Attention, passages: np.ndarray, number: np.ndarray) -> dict[str, np.ndarray]:
    """All layers for texts whose passages follow each other."""
    w, x = model.net, (passages - model.mean) / model.scale
    first = np.cumsum(number) - number
    code = np.tanh(x @ w["code"] + w["code_bias"])
    view, gate = np.tanh(code @ w["view"]), _sigmoid(code @ w["gate"])
    weight = (view * gate) @ w["weight"]
    weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, first), number))
    weight /= np.repeat(np.add.reduceat(weight, first), number)
    text = np.add.reduceat(code * weight[:, None], first, axis=0)
    return {"x": x, "code": code, "view": view, "gate": gate, "weight": weight, "text": text, "score": _sigmoid(text @ w["out"] + w["out_bias"])}


def _slopes(model: Attention, layer: dict[str, np.ndarray], number: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Slope of the mean log loss in every array of the network."""
    w, error = model.net, (layer["score"] - labels) / len(labels)
    spread = np.repeat(error[:, None] * w["out"], number, axis=0)
    pull = ((layer["code"] - np.repeat(layer["text"], number, axis=0)) * spread).sum(1) * layer["weight"]
    view = pull[:, None] * w["weight"] * layer["gate"] * (1 - layer["view"] ** 2)
    gate = pull[:, None] * w["weight"] * layer["view"] * layer["gate"] * (1 - layer["gate"])
    code = (spread * layer["weight"][:, None] + view @ w["view"].T + gate @ w["gate"].T) * (1 - layer["code"] ** 2)
    return {
        "code": layer["x"].T @ code, "code_bias": code.sum(0), "view": layer["code"].T @ view, "gate": layer["code"].T @ gate,
        "weight": (layer["view"] * layer["gate"]).T @ pull, "out": layer["text"].T @ error, "out_bias": error.sum(keepdims=True),
    }


def fit_attention(examples: DataFrame, label: str, text: str = "text", steps: int = 200, seed: int = 7) -> Attention:
    """Learn a 0/1 label of documents from their whole texts.

    At most ``EXAMPLES`` rows should come in, since their passages' features are gathered on the driver. Rows with a
    null label are left out. Without rows, every text scores one half.
    """

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row = 0
        for passages, number in _passages(tw.text_array(batch["text"])):
            data = [p.tobytes() for p in np.split(passages, np.cumsum(number)[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(data, pa.binary()), batch["label"][row : row + len(number)]], ["passages", "label"])
            row += len(number)

    source = examples.dropna(subset=[label]).select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"))
    got = map_batches(source, run, "passages binary, label double").toPandas().sort_values("passages", kind="stable")
    draw = np.random.default_rng(seed).normal
    net = {"code": draw(0, 0.3, (N_FEATURES, HIDDEN)), "code_bias": np.zeros(HIDDEN), "view": draw(0, 0.3, (HIDDEN, HIDDEN)), "gate": draw(0, 0.3, (HIDDEN, HIDDEN)), "weight": draw(0, 0.3, HIDDEN), "out": np.zeros(HIDDEN), "out_bias": np.zeros(1)}
    if not len(got):
        return Attention(np.zeros(N_FEATURES), np.ones(N_FEATURES), net)
    sets = [np.frombuffer(p, np.float32).reshape(-1, N_FEATURES) for p in got["passages"]]
    passages, number, labels = np.concatenate(sets).astype(float), np.array([len(s) for s in sets]), got["label"].to_numpy()
    model = Attention(passages.mean(0), passages.std(0) + 1e-3, net)
    moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in net.items()}
    for step in range(1, steps + 1):
        slopes = _slopes(model, _forward(model, passages, number), number, labels)
        for name, slope in slopes.items():
            first, second = (0.9 * moments[name][0] + 0.1 * slope, 0.99 * moments[name][1] + 0.01 * slope**2)
            moments[name] = first, second
            net[name] = net[name] - 0.03 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return model


def score_quality(documents: DataFrame, model: Attention, text: str = "text") -> DataFrame:
    """The documents with ``score`` (0 to 1, higher: label 1 is likelier), from their whole texts.

    A null or empty text is one empty passage. Every row gives a row, and nothing is shuffled. An input column
    named ``score`` is replaced.
    """
    source = without(documents, "score")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields) + "score double"
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scores = [_forward(shared.value, *part)["score"] for part in _passages(tw.text_array(batch[text]))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "score"])

    return map_batches(source, run, schema)
