"""Short codes for vectors: each of a few equal parts of a vector is replaced by the number of its nearest codebook entry.

Codebooks are learned by ball k-means. The parts that an entry has form a ball around it, whose radius is the distance of its
farthest part. Another entry can only be nearer to a part if it is at most twice as far from the ball's centre as that part
(triangle inequality). So only entries within twice the radius are neighbours of the ball; parts in its stable core, closer to
the centre than half the way to the nearest neighbour, stay without any comparison; the others lie in rings, and each
ring is only compared with the neighbours that reach it. A ball stays as it is if neither it nor a neighbour has moved.

All arithmetic is on integers, so results don't depend on how rows are dealt. Each round reads the vectors with the codes of
the round before and writes them with their new ones; only the codebooks' sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.tables import map_batches
from loadwright.session import new_work_dir


class Codebooks(NamedTuple):
    entries: np.ndarray  # integers by part, entry and place within the part
    moved: np.ndarray  # by part and entry: whether it changed in the last round


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``, exact."""
    peak = int(max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)))
    if a.shape[1] * (2 * peak) ** 2 < 2**53:  # then floating point is exact, too, and much faster
        a, b = a.astype(np.float64), b.astype(np.float64)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def nearest(parts: np.ndarray, home: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lowest of several, and its squared distance.

    ``home`` is the part's entry before; where nothing moved since, it must have been the nearest. Any other home is
    fine, but a near one saves comparisons.
    """
    between = _squares(entries, entries)
    distance = ((parts - entries[home]) ** 2).sum(axis=1)
    codes = home.copy()
    order = np.lexsort((distance, home))
    firsts = np.flatnonzero(np.diff(home[order], prepend=-1))
    for members in np.split(order, firsts[1:]) if len(order) else ():
        centre = home[members[0]]
        by_distance = np.argsort(between[centre], kind="stable")
        reach = np.searchsorted(between[centre][by_distance], 4 * distance[members], "right")  # entries that may be as near, itself included
        if reach[-1] == 1 or not moved[by_distance[: reach[-1]]].any() and not moved[centre]:
            continue
        start = int(np.searchsorted(reach, 2))  # the stable core ends here
        while start < len(members):
            stop = int(np.searchsorted(reach, 2 * reach[start], "right"))  # a ring, with at most twice the neighbours it needs
            near = np.sort(by_distance[: reach[stop - 1]])
            ring = members[start:stop]
            found = _squares(parts[ring], entries[near])
            best = found.argmin(axis=1)
            codes[ring], distance[ring] = near[best], found[np.arange(len(ring)), best]
            start = stop
    return codes, distance


def _matrix(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """The vectors as integers, one row each."""
    if not pc.all(pc.equal(pc.list_value_length(column), width)).as_py():
        raise ValueError(f"all vectors must have {width} components")
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if width * (2 * np.abs(values).max(initial=0)) ** 2 >= 2**62:
        raise ValueError("components are too large for exact squared distances")
    return values.astype(np.int64).reshape(-1, width)


def _assign(rows: DataFrame, books: Codebooks, kinds: str, scale: int) -> DataFrame:
    """Give each vector its codes, from floats without codes or from integers with earlier ones."""
    parts, _, width = books.entries.shape

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if "codes" in batch.schema.names:
            vectors = np.frombuffer(b"".join(batch["vector"].to_pylist()), "<i4").astype(np.int64).reshape(len(batch), parts * width)
            home = np.frombuffer(b"".join(batch["codes"].to_pylist()), "<u2").astype(np.int64).reshape(-1, parts)
        else:
            vectors, home = _matrix(batch["vector"], parts * width, scale), np.zeros((len(batch), parts), np.int64)
        found = [nearest(vectors[:, p * width : (p + 1) * width], home[:, p], books.entries[p], books.moved[p]) for p in range(parts)]
        codes = np.stack([f[0] for f in found], axis=1).astype("<u2")
        columns = {"id": batch["id"], "label": batch["label"], "vector": [v.tobytes() for v in vectors.astype("<i4")], "codes": [c.tobytes() for c in codes], "error": sum(f[1] for f in found)}
        yield pa.RecordBatch.from_pydict(columns)

    path = new_work_dir(rows.sparkSession, "vector-codes")
    map_batches(rows, run, f"{kinds}, vector binary, codes binary, error bigint").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _move(coded: DataFrame, entries: np.ndarray) -> Codebooks:
    """Put each entry at the mean of its parts, rounded down; an unused one stays."""
    parts, size, width = entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * size, width + 1), np.int64)
        for batch in batches:
            vectors = np.frombuffer(b"".join(batch["vector"].to_pylist()), "<i4").reshape(-1, width)
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), "<u2").astype(np.int64).reshape(-1, parts)
            place = (codes + np.arange(parts) * size).ravel()
            order = np.argsort(place, kind="stable")
            firsts = np.flatnonzero(np.diff(place[order], prepend=-1))
            if len(firsts):
                sums[place[order][firsts], :width] += np.add.reduceat(vectors[order].astype(np.int64), firsts, axis=0)
            sums[:, width] += np.bincount(place, minlength=parts * size)
        used = np.flatnonzero(sums[:, width])
        yield pa.RecordBatch.from_pydict({"place": pa.array(used), "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64()))})

    partial = coded.select("vector", "codes").mapInArrow(add, "place bigint, sums array<bigint>")
    totals = partial.groupBy("place").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)])
    new = entries.reshape(-1, width).copy()
    for row in totals.collect():  # one row an entry at most
        new[row[0]] = np.array(row[1:-1], np.int64) // row[-1]
    new = new.reshape(entries.shape)
    return Codebooks(new, (new != entries).any(axis=2))


def encode_vectors(
    vectors: DataFrame, vec_id: str, vector: str, label: str, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``codes`` (unsigned 16-bit numbers) and ``error`` of every vector, and the codebooks.

    Components are multiplied by ``scale`` and rounded down. Vectors that are null or hold a null, NaN or infinite
    component are left out; the others must have one length, a multiple of ``parts``. Codebooks start as the parts of the first
    vectors by id (of equal ids, by components), so a small table has fewer entries; an empty one gives an empty table and codebooks without entries. ``error`` is the sum of the
    parts' squared distances to their entries. Repeated rows are coded like any other.
    """
    if not 0 < entries <= 1 << 16:
        raise ValueError("entries must be 1 to 65536")
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}"
    first = [r[0] for r in rows.orderBy("id", "vector").limit(entries).select("vector").collect()]
    if not first:
        return rows.sparkSession.createDataFrame([], f"{kinds}, codes binary, error bigint").withColumnsRenamed({"id": vec_id, "label": label}), np.zeros((parts, 0, 0), np.int64)
    width = len(first[0])
    if not width or width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    start = _matrix(pa.array(first, pa.list_(pa.float64())), width, scale).reshape(len(first), parts, -1).swapaxes(0, 1)
    books = Codebooks(start, np.ones(start.shape[:2], bool))
    coded = _assign(rows, books, kinds, scale)
    for _ in range(rounds):
        books = _move(coded, books.entries)
        coded = _assign(coded, books, kinds, scale)
    return coded.select(F.col("id").alias(vec_id), F.col("label").alias(label), "codes", "error"), books.entries
