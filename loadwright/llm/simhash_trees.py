"""Near-duplicate documents by SimHash, found with vantage-point trees.

Of two fingerprints at most 3 bits apart, one of the four quarters is equal. So each fingerprint is sent to four places, one for each
quarter's value, however many there are; a value that very many share is divided again by the other 48 bits.

Within a value, trees find the pairs. A tree splits fingerprints by their Hamming distance to a vantage point. Two
fingerprints within r bits of each other have distances to it that differ by at most r, so a search passes by a side farther away
than that, and a fingerprint close to a boundary is also compared with the side behind it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm import textwords as tw
from loadwright.llm.components import components
from loadwright.llm.tables import map_batches, saved

SEED = 42
SHARD_SIZE = 100_000  # fingerprints that a task searches at once, about
VALUE_SIZE = 1 << 20  # fingerprints with one value of a quarter that are searched together, at most
LEAF_SIZE = 128


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    out = []
    for start, stop in tw.row_ranges(texts):
        raw = tw.Words(texts[start:stop], lower=True)
        words = tw.Words(tw.join_words(raw, np.ones(len(raw.starts), bool)))
        counts = words.counts()
        width = np.minimum(counts, shingle)
        number = np.where(counts > 0, counts - width + 1, 0)
        firsts = np.arange(number.sum()) + np.repeat(words.first[:-1] - np.cumsum(number) + number, number)
        lasts = firsts + np.repeat(width, number) - 1
        data, digest = words.data.tobytes(), xxhash.xxh64_intdigest
        hashes = np.array([digest(data[a:b], SEED) for a, b in zip(words.starts[firsts].tolist(), words.ends[lasts].tolist(), strict=True)], np.uint64)
        prints = np.zeros(len(counts), np.uint64)
        if len(hashes):
            filled = np.flatnonzero(number)
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones = np.add.reduceat(bits, (np.cumsum(number) - number)[filled], axis=0, dtype=np.int64)
            prints[filled] = np.packbits(2 * ones > number[filled, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
        out.append(prints)
    return np.concatenate(out)


def _distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def _split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and radius with points on either side: of a few points, the one that sets them farthest apart."""
    best = None
    for vantage in points[:: max(1, len(points) // 8)][:8]:
        distance = _distance(points, vantage)
        radius = int(np.median(distance))
        radius = radius if (distance > radius).any() else radius - 1
        if radius >= 0 and (distance > radius).any():
            spread = float(distance.std())
            best = max(best or (-1.0, vantage, 0), (spread, vantage, radius), key=lambda x: x[0])
    return best and best[1:]


def _links(members: np.ndarray, visitors: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Pairs (fingerprint, a smaller or equal one linked to it) that join all that is linked; members are visitors too."""
    found = _split(members) if len(members) > LEAF_SIZE else None
    if found is not None:
        own, other = (_distance(x, found[0]) for x in (members, visitors))
        yield from _links(members[own <= found[1]], visitors[other - bits <= found[1]], bits)
        yield from _links(members[own > found[1]], visitors[other + bits > found[1]], bits)
        return
    close = np.bitwise_count(members[:, None] ^ visitors[None, :]) <= bits
    if np.count_nonzero(close) == len(members):
        return  # each only finds itself
    rows, columns = np.nonzero(close)
    roots, before = visitors.copy(), None
    order = np.argsort(columns, kind="stable")
    by_row, by_column = np.flatnonzero(np.diff(rows, prepend=-1)), np.flatnonzero(np.diff(columns[order], prepend=-1))
    touched = columns[order][by_column]
    while before is None or (roots != before).any():
        before = roots.copy()
        least = np.minimum.reduceat(roots[columns], by_row)  # every member is close to itself, so each has a row
        roots[touched] = np.minimum(roots[touched], np.minimum.reduceat(least[rows][order], by_column))
    moved = roots != visitors
    yield np.stack([visitors[moved], roots[moved]])


def _pieces(points: np.ndarray, size: int, pieces: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each piece of ``size`` bits: the piece's number with its value, and the bits that are left without it."""
    ones = np.uint64((1 << size) - 1)
    for i in range(pieces):
        low, high = np.uint64(i * size), np.uint64((i + 1) * size)
        above = points >> high if high < 64 else np.zeros_like(points)
        yield (points >> low & ones) | np.uint64(i << size), above << low | points & np.uint64((1 << int(low)) - 1)


def link_fingerprints(prints: DataFrame, bits: int = 3) -> DataFrame:
    """(``node``, ``root``) for distinct 64-bit ``fingerprint`` longs linked, directly or in steps, at ``bits`` bits or fewer."""
    shards = max(1, math.ceil(4 * prints.count() / SHARD_SIZE))
    quarter = F.explode(F.array(*[F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)) + (i << 16) for i in range(4)]))
    crowded = prints.select(quarter.alias("value")).groupBy("value").count().where(F.col("count") > VALUE_SIZE)
    large = np.sort(np.array([r[0] for r in crowded.collect()], np.uint64))  # there are 262,144 values at most

    def send(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        points = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
        for value, rest in _pieces(points, 16, 4):
            again = tw.is_in(value, large)
            sent = [(value[~again], points[~again])]
            sent += [(value[again] | (piece + np.uint64(1)) << np.uint64(18), points[again]) for piece, _ in _pieces(rest[again], 12, 4)]
            for values, own in sent:
                shard = (tw.mix(values) % np.uint64(shards)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(values.view(np.int64)), pa.array(own.view(np.int64))], ["shard", "value", "fingerprint"])

    def search(table: pa.Table) -> pa.Table:
        values, points = table["value"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(values, kind="stable")
        firsts = np.append(np.flatnonzero(np.diff(values[order], prepend=-1)), len(order))
        found = [np.empty((2, 0), np.uint64)]
        for i in np.flatnonzero(np.diff(firsts) > 1).tolist():
            own = points[order[firsts[i] : firsts[i + 1]]]
            found += _links(own, own, bits)
        pairs = np.concatenate(found, axis=1).view(np.int64)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    dealt = map_batches(prints, send, "shard bigint, value bigint, fingerprint bigint")
    return components(dealt.groupBy("shard").applyInArrow(search, "a bigint, b bigint"))


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, the least id reachable over links, ``text_hash`` and ``group``.

    A fingerprint sums up the hashes of all runs of ``shingle`` words, A-Z lower-cased; fewer words make one run, and none, a null text included,
    the fingerprint zero. Documents link if their fingerprints differ in ``bits`` bits or fewer (3 at most).
    Copies share a fingerprint, so however many there are, they are compared once. Every row gives a row. A null id
    is kept but never names a component, unless all ids in it are null; ``group`` tells components apart in any case.
    """
    if not 0 <= bits <= 3:
        raise ValueError("bits must be 0 to 3")
    kind = documents.schema[doc_id].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        prints = _fingerprints(tw.text_array(batch["text"]), shingle)
        yield pa.RecordBatch.from_arrays([batch["id"], batch["text_hash"], pa.array(prints.view(np.int64))], ["id", "text_hash", "fingerprint"])

    source = documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    marked = saved(map_batches(source, run, f"id {kind}, text_hash bigint, fingerprint bigint"))
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    linked = link_fingerprints(distinct.select("fingerprint"), bits)
    rooted = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id", "root")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(named, "fingerprint").select(F.col("id").alias(doc_id), digits.alias("fingerprint"), "component_id", "text_hash", F.col("root").alias("group"))


def one_of_each_group(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3) -> DataFrame:
    """The documents, all columns, with only that of the least id left from each group of near duplicates.

    Null ids come last; of equal ids one text stays, and of rows equal in both, one row.
    """
    found = near_duplicates(documents, doc_id, text, shingle, bits).withColumnRenamed(doc_id, "__id")
    texts = found.groupBy("group", "__id", "text_hash").agg(F.count("*").alias("copies"))
    least = F.min(F.struct(F.col("__id").isNull().alias("none"), "__id", "text_hash", "copies")).alias("least")
    kept = saved(texts.groupBy("group").agg(least).select("least.__id", F.col("least.text_hash").alias("__hash"), "least.copies"))
    same = documents[doc_id].eqNullSafe(kept["__id"]) & (F.xxhash64(documents[text]) == kept["__hash"])
    single = documents.join(kept.where("copies = 1"), same, "left_semi")
    repeats = kept.where("copies > 1")
    return single if repeats.isEmpty() else single.union(documents.join(repeats, same, "left_semi").dropDuplicates([doc_id, text]))
