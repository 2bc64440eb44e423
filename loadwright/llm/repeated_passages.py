"""Removal of passages that repeat anywhere in a document table.

A passage of ``window`` words repeats if the same words start anywhere else, in another document or the same one.
Comparing every window of the table would move a hash for every word. Instead, only anchors are compared first:
shorter windows that start at cover positions, those whose place modulo ``PERIOD`` is in ``COVER``. The differences of
two cover positions give every number modulo the period, so wherever two equal passages start, some offset below
the period is a cover position in both: each long match shares an aligned anchor. Around the anchors that repeat, the
match is then extended: the full windows that hold such an anchor are compared in turn, exactly.

Documents are grouped in blocks of a few megabytes. A block sends each of its hashes once (twice if it repeats inside)
to the range of hashes it falls in, and gets back those that repeat. So a passage found in a third of all documents
weighs one or two hashes per block, and no task ever lists its occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm import textwords as tw
from loadwright.llm.tables import unused_name, without

PERIOD, COVER = 13, (0, 1, 3, 9)
BLOCK_BYTES = 8 << 20
RANGE_HASHES = 1 << 20
HASHES = "bucket bigint, block bigint, hashes binary"


def _parts(texts: pa.Array) -> Iterator[tw.Words]:
    for start, stop in tw.row_ranges(texts):
        yield tw.Words(texts[start:stop])


def _anchors(words: tw.Words, codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of a batch's anchors."""
    length = window - PERIOD + 1
    starts = tw.window_starts(words.first, length)
    place = starts - np.repeat(words.first[:-1], np.maximum(words.counts() - length + 1, 0))
    starts = starts[np.isin(np.arange(PERIOD), COVER)[place % PERIOD]]
    return starts, tw.window_hashes(codes, starts, length)


def _candidates(words: tw.Words, codes: np.ndarray, window: int, known: np.ndarray) -> np.ndarray:
    """Starts of the full windows that hold a repeated anchor within their first PERIOD words."""
    anchors, hashes = _anchors(words, codes, window)
    anchors = anchors[tw.is_in(hashes, known)]
    near = np.zeros(len(codes) + PERIOD, np.int32)
    near[: len(codes)] += np.bincount(anchors, minlength=len(codes))[: len(codes)].astype(np.int32)
    sums = np.concatenate(([0], np.cumsum(near)))
    starts = tw.window_starts(words.first, window)
    return starts[sums[starts + PERIOD] > sums[starts]]


def _requests(block: int, hashes: list[np.ndarray], buckets: int) -> pa.Table:
    """A block's hashes, each once or, if it repeats here, twice, by range of hashes."""
    ordered = np.sort(np.concatenate([np.empty(0, np.uint64), *hashes]))
    third = np.zeros(len(ordered), bool)
    third[2:] = ordered[2:] == ordered[:-2]
    ordered = ordered[~third]
    bucket = (ordered >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    own, first = np.unique(bucket, return_index=True)
    ends = np.append(first[1:], len(ordered))[: len(first)]  # none for a block without hashes
    data = [ordered[a:b].tobytes() for a, b in zip(first, ends, strict=True)]
    return pa.table({"bucket": pa.array(own.astype(np.int64)), "block": pa.array([block] * len(own), pa.int64()), "hashes": pa.array(data, pa.binary())})


def _known(answers: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(answers["hashes"].to_pylist()), np.uint64))


def _answer(requests: pa.Table) -> pa.Table:
    """For one range of hashes: to each block, those of its hashes that came twice or more."""
    sent = [np.frombuffer(h, np.uint64) for h in requests["hashes"].to_pylist()]
    found = tw.repeated(np.concatenate(sent))
    back = [np.unique(h[tw.is_in(h, found)]).tobytes() for h in sent]
    table = pa.table({"bucket": requests["bucket"], "block": requests["block"], "hashes": pa.array(back, pa.binary())})
    return table.filter(pc.greater(pc.binary_length(table["hashes"]), 0))


def remove_repeated_passages(documents: DataFrame, text: str = "text", window: int = 35, joint: str | None = None) -> DataFrame:
    """The documents with every word removed that a repeating passage of ``window`` words covers.

    Adds ``n_words`` and ``n_removed`` (long), and replaces the text by the kept words: between two of them stands
    ``joint``, or if it is None the white space character that followed the first. Passages are judged on the input, so all copies of
    one go, and a document may end up empty. A null text has no words and becomes an empty one. Every row gives a
    row, repeated rows count as copies of each other, and documents shorter than a window are kept whole. Input
    columns named like the added ones are replaced.
    """
    if window < 2 * PERIOD:
        raise ValueError(f"window must be at least {2 * PERIOD} words")
    mark = joint.encode() if joint is not None else None
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    buckets = max(1, math.ceil(total / 6 * len(COVER) / PERIOD / RANGE_HASHES))  # a word takes about six bytes
    names = without(documents, "n_words", "n_removed").columns
    block = unused_name(documents, "block")
    identity = [F.col(f"`{f.name}`") for f in documents.schema.fields if f.dataType.typeName() in ("string", "long", "integer")]
    source = documents.select(*[F.col(f"`{c}`") for c in names], F.pmod(F.xxhash64(*identity), F.lit(blocks)).alias(block))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields if f.name != block) + "n_words bigint, n_removed bigint"

    def send_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _requests(key[0].as_py(), [_anchors(w, w.hashes(), window)[1] for w in _parts(tw.text_array(table[text]))], buckets)

    def send_windows(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        known, hashes = _known(answers), []
        for words in _parts(tw.text_array(table[text])) if len(known) else ():
            codes = words.hashes()
            hashes.append(tw.window_hashes(codes, _candidates(words, codes, window, known), window))
        return _requests(key[0].as_py(), hashes, buckets)

    def clean(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        known = _known(answers)
        texts, n_words, n_removed = [], [], []
        for words in _parts(tw.text_array(table[text])):
            codes, starts = words.hashes(), tw.window_starts(words.first, window)
            removed = tw.covered(starts[tw.is_in(tw.window_hashes(codes, starts, window), known)], window, len(codes))
            texts.append(tw.join_words(words, ~removed, mark))
            n_words.append(words.counts())
            n_removed.append(tw.per_text(words.first, removed))
        columns = {c: table[c] for c in names}
        columns[text] = pa.chunked_array(texts, pa.large_string()).cast(pa.string())
        columns |= {"n_words": pa.array(np.concatenate([[], *n_words]), pa.int64()), "n_removed": pa.array(np.concatenate([[], *n_removed]), pa.int64())}
        return pa.table(columns)

    grouped = source.groupBy(block)
    anchors = grouped.applyInArrow(send_anchors, HASHES).groupBy("bucket").applyInArrow(_answer, HASHES)
    windows = grouped.cogroup(anchors.groupBy("block")).applyInArrow(send_windows, HASHES).groupBy("bucket").applyInArrow(_answer, HASHES)
    return grouped.cogroup(windows.groupBy("block")).applyInArrow(clean, schema)
