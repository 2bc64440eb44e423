"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm import textwords as tw
from loadwright.llm.tables import map_batches, saved, unused_name, without
from loadwright.llm.token_ids import encoder

GROUP_PIECES = 50_000
BATCH_BYTES = 16 << 20


def cut_documents(documents: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = 2048, end: int = 0) -> DataFrame:
    """``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids`` of every piece.

    A document is the ids of its whole text by the tokenizer file, then the id ``end``; a null text is an empty one.
    Only documents of more than ``length`` ids are cut, into full pieces and a rest. ``ids`` holds little-endian
    unsigned 32-bit numbers. Every row is cut on its own, so repeated rows and null ids give pieces like any other.
    """
    kind = documents.schema[doc_id].dataType.simpleString()
    last, step = np.array([end], "<u4").tobytes(), 4 * length

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encode, rows, held = encoder(tokenizer).encode, ([], [], [], [], []), 0

        def flush() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(r, k) for r, k in zip(rows, kinds, strict=True)]
            return pa.RecordBatch.from_arrays([batch["id"].take(columns[0]), *columns[1:]], [doc_id, "piece", "start", "length", "ids"])

        for i, value in enumerate(tw.text_array(batch["text"])):
            ids = encode(value.as_py()) + last
            for piece, at in enumerate(range(0, len(ids), step)):
                part = ids[at : at + step]
                for row, item in zip(rows, (i, piece, at // 4, len(part) // 4, part), strict=True):
                    row.append(item)
            held += len(ids)
            if held > BATCH_BYTES:
                yield flush()
                rows, held = ([], [], [], [], []), 0
        if held:
            yield flush()

    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return map_batches(source, run, f"`{doc_id}` {kind}, piece int, start bigint, length bigint, ids binary", lambda: encoder(tokenizer).end_task())


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each length: longest first, each into the fullest bin with room for it."""
    bins, count = np.zeros(len(lengths), np.int64), 0
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free room
    present = 0  # bit r is set if a bin has r free
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = present >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                present ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[i] = chosen
        rooms[room - size].append(chosen)
        present |= 1 << (room - size)
    return bins


def _best_step(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, source: int, capacity: int) -> tuple[int, list[int], int, int | None] | None:
    """The step that takes most out of a bin: what it gains, the items that leave, their new bin, and the item that comes back."""
    of_item = fill[bins]
    others = np.flatnonzero((of_item < capacity) & (of_item >= fill[source]) & (bins != source))
    if not len(others):
        return None
    sizes, room = lengths[others], capacity - of_item[others]
    reach = np.zeros(capacity + 1, np.int64)  # the most that can come for an item of each length; for nothing at 0
    np.maximum.at(reach, sizes, sizes + room)
    reach[0] = room.max()

    own = np.flatnonzero(bins == source)
    own = own[np.argsort(lengths[own], kind="stable")]
    own = own[np.append([True, True], lengths[own][2:] != lengths[own][:-2])[: len(own)]]  # two of each length give every pair
    left, right = np.triu_indices(len(own), 1)
    leaving = np.concatenate([lengths[own], lengths[own[left]] + lengths[own[right]]])
    back = np.searchsorted(np.maximum.accumulate(reach), leaving)  # the shortest item that makes enough room
    best = int(np.argmax(leaving - back))
    gain, length = int(leaving[best] - back[best]), int(back[best])
    if gain <= 0:
        return None
    items = [int(own[best])] if best < len(own) else [int(own[left[best - len(own)]]), int(own[right[best - len(own)]])]
    fits = np.flatnonzero((room >= gain) & ((sizes == length) | (length == 0)))
    other = int(others[fits[np.argmin(room[fits])]])
    return gain, items, int(bins[other]), other if length else None


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search that empties bins: from the emptiest bin, documents move out or are exchanged for shorter ones.

    A step moves one or two documents into another bin's room, or exchanges them for a shorter one there. It makes
    the fuller bin fuller, so the sum of squared fills always rises and the search ends: when no bin with room has
    a step left, or when there can't be fewer bins.
    """
    bins = bins.copy()
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    fewest = max(math.ceil(lengths.sum() / capacity), np.count_nonzero(2 * lengths > capacity))
    gained = True
    while gained and np.count_nonzero(fill) > fewest:
        gained = False
        loose = np.flatnonzero(fill[bins] < capacity)  # full bins stay as they are
        sizes, places = lengths[loose], bins[loose]
        untried = (fill > 0) & (fill < capacity)
        while np.count_nonzero(fill) > fewest and untried.any():
            source = int(np.argmin(np.where(untried, fill, capacity)))
            while fill[source] and (step := _best_step(sizes, places, fill, source, capacity)):
                gain, items, target, back = step
                places[items] = target
                if back is not None:
                    places[back] = source
                fill[source] -= gain
                fill[target] += gain
                untried[target] &= fill[target] < capacity
                gained = True
            untried[source] = False
        bins[loose] = places
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``: few sequences, each gapless from 0.

    Rows are dealt evenly into groups of about 50,000 and each group is packed by itself, which costs at most
    about one sequence a group over packing all at once. Full rows take a sequence each. Input columns of these names are replaced;
    repeated rows are packed like any other; an empty table stays empty.
    """
    rows = saved(without(pieces, "sequence_id", "offset"))
    groups = max(1, math.ceil(rows.count() / GROUP_PIECES))
    names, group = rows.columns, unused_name(rows, "group")
    dealt = rows.withColumn(group, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offsets = before - np.repeat(before[first], np.diff(np.append(first, len(order))))
        out = table.select(names).take(pa.array(order))
        return out.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins[order])).append_column("offset", pa.array(offsets.astype(np.int64)))

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields) + "sequence_id bigint, offset bigint"
    return dealt.groupBy(group).applyInArrow(pack, schema)


def sequence_ids(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and its ``ids``, from packed pieces that still have theirs; a sequence holds ``capacity`` ids at most."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts["ids"], "")).alias("ids"))
