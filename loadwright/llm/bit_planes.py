"""Token ids of documents in files of compressed bit planes.

Ids are cut into blocks of ``BLOCK_IDS``. A block is transposed: first the lowest bit (or byte) of every id, then the
next one, and so on. Each of these planes holds like with like, so it compresses well, and the planes above the
largest id hold only zeros and take no room. Every plane is compressed by itself.

A file holds, in this order: ``MAGIC``; the planes of each block; the footer, an Arrow stream of the documents (``id``,
``length``) after one of the planes' places (``end`` of each); the two streams' lengths as little-endian unsigned 64-bit
numbers; ``MAGIC`` again. The first stream's metadata say how many bits a plane takes of an id. So a reader gets any span of ids by
reading only the blocks it touches.

A store is a folder of such files, and a Parquet table ``catalog`` that lists them. Tasks write one file each. A task that
is repeated writes a new file, and only files of finished tasks get into the catalog, so lost executors leave no trace
in what is read. The folder is a path or URI that all executors reach through ``pyarrow.fs``.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import textwords as tw
from loadwright.llm.tables import map_batches
from loadwright.llm.token_ids import encoder

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16
PLANE_BITS = 8
FILE_BYTES = 64 << 20  # text that a file takes, about
BATCH_IDS = 4 << 20


def to_planes(ids: np.ndarray, bits: int) -> np.ndarray:
    """One row of bytes per plane of ``bits`` bits (1 or 8), the lowest first; single bits are padded to whole bytes."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 8:
        return np.ascontiguousarray(columns.T)
    return np.packbits(np.unpackbits(columns, axis=1, bitorder="little").T, axis=1, bitorder="little")


def from_planes(planes: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The ``count`` ids of a block."""
    if bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little", count=count).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(planes.T).view("<u4")[:, 0]


class PlaneWriter:
    """Writes one file; memory holds one block and the documents' lengths."""

    def __init__(self, out: BinaryIO, bits: int = PLANE_BITS, level: int = 3) -> None:
        if bits not in (1, 8):
            raise ValueError("a plane takes 1 or 8 bits of an id")
        self.out, self.bits, self.compress = out, bits, zstandard.ZstdCompressor(level=level).compress
        self.waiting, self.count = [np.empty(0, "<u4")], 0
        self.ends: list[int] = []
        self.at = out.write(MAGIC)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.count += len(ids)
        if self.count >= BLOCK_IDS:
            held = np.concatenate(self.waiting)
            full = len(held) - len(held) % BLOCK_IDS
            for start in range(0, full, BLOCK_IDS):
                self._block(held[start : start + BLOCK_IDS])
            self.waiting, self.count = [held[full:]], len(held) - full

    def _block(self, ids: np.ndarray) -> None:
        for plane in to_planes(ids, self.bits):
            self.at += self.out.write(self.compress(plane.tobytes())) if plane.any() else 0
            self.ends.append(self.at)

    def close(self, documents: pa.Table) -> None:
        """End the file; ``documents`` has the ``id`` and ``length`` of each document, in the order of their ids."""
        if self.count:
            self._block(np.concatenate(self.waiting))
        places = pa.table({"end": pa.array(self.ends, pa.int64())}).replace_schema_metadata({"bits": str(self.bits)})
        lengths = []
        for table in (places, documents):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(table)
            lengths.append(self.out.write(sink.getvalue().to_pybytes()))
        self.out.write(np.array(lengths, "<u8").tobytes() + MAGIC)


class PlaneReader:
    """Reads a file: its ``documents``, and the ids of any span."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source, size = source, source.size()
        tail = source.read_at(24, size - 24) if size >= 32 else b""
        if tail[16:] != MAGIC:
            raise ValueError("not a complete file of id planes")
        places, documents = np.frombuffer(tail[:16], "<u8").tolist()
        first = pa.ipc.open_stream(source.read_at(places, size - 24 - documents - places)).read_all()
        self.documents = pa.ipc.open_stream(source.read_at(documents, size - 24 - documents)).read_all()
        self.bits, self.ends = int(first.schema.metadata[b"bits"]), np.append(first["end"].to_numpy(), len(MAGIC))
        self.total = int(self.documents["length"].to_numpy().sum())

    def _block(self, block: int) -> np.ndarray:
        planes, count = 32 // self.bits, min(BLOCK_IDS, self.total - block * BLOCK_IDS)
        ends = self.ends[np.arange(block * planes - 1, (block + 1) * planes)]  # the last entry stands before the first
        data = self.source.read_at(int(ends[-1] - ends[0]), int(ends[0]))
        width, open_ = math.ceil(count * self.bits / 8), zstandard.ZstdDecompressor().decompress
        rows = [open_(data[a:b], max_output_size=width) if a < b else bytes(width) for a, b in itertools.pairwise((ends - ends[0]).tolist())]
        return from_planes(np.frombuffer(b"".join(rows), np.uint8).reshape(planes, width), self.bits, count)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, counted over the whole file."""
        first = start // BLOCK_IDS
        blocks = [self._block(b) for b in range(first, math.ceil(stop / BLOCK_IDS))] if stop > start else []
        return np.concatenate([np.empty(0, "<u4"), *blocks])[start - first * BLOCK_IDS :][: stop - start]


def _open(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path of a folder; Hadoop writes local ones as ``file:/path``, too."""
    return pa.fs.FileSystem.from_uri(folder.removeprefix("file:") if folder.startswith("file:") else folder)


def write_ids(
    documents: DataFrame, folder: str, tokenizer: str, end: int, doc_id: str = "doc_id", text: str = "text", bits: int = PLANE_BITS,
) -> None:
    """Encode whole texts and write them as a new store, in ascending order of ``doc_id``.

    A document is the ids of its text by the tokenizer file, then the id ``end``; a null text is an empty one. Null
    ids come first, rows with one id in the order of their texts' hashes; repeated rows are written like any other. An
    empty table gives a store without files.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    rows = documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(max(1, math.ceil(size / FILE_BYTES)), "id", "version").sortWithinPartitions("id", "version")
    last = np.array([end], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        part, encode = TaskContext.get().partitionId(), encoder(tokenizer).encode
        name = f"{part:08d}-{uuid.uuid4().hex}.planes"
        files, path = _open(folder)
        ids, lengths = [], []
        with files.open_output_stream(f"{path}/{name}") as out:
            writer = PlaneWriter(out, bits)
            for batch in itertools.chain([first], batches):
                ids.append(batch["id"])
                for value in tw.text_array(batch["text"]):
                    own = np.frombuffer(encode(value.as_py()) + last, "<u4")
                    lengths.append(len(own))
                    writer.add(own)
            table = pa.table({"id": pa.chunked_array(ids), "length": pa.array(lengths, pa.int64())})
            writer.close(table)
        encoder(tokenizer).end_task()
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "documents": [len(lengths)], "ids": [sum(lengths)]})

    files, path = _open(folder)
    files.create_dir(path)
    ordered.mapInArrow(write, "part bigint, file string, documents bigint, ids bigint").write.parquet(f"{folder}/catalog")


def read_ids(spark: SparkSession, folder: str, kind: str = "bigint") -> DataFrame:
    """``doc_id``, ``start`` (the ids of all documents before it) and ``ids`` of every document of a store.

    ``ids`` holds little-endian unsigned 32-bit numbers; ``kind`` is the type of the documents' ids. Files are read in
    parallel and in spans of about ``BATCH_IDS`` ids.
    """
    listed = spark.read.parquet(f"{folder}/catalog").orderBy("part").select("file", "ids").collect()  # one row per file
    before = itertools.accumulate((r["ids"] for r in listed), initial=0)
    files = spark.createDataFrame([(i, r["file"], b) for i, (r, b) in enumerate(zip(listed, before, strict=False))], "part int, file string, before bigint")

    def read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        for row in batch.to_pylist():
            with files.open_input_file(f"{path}/{row['file']}") as source:
                reader = PlaneReader(source)
                ends = np.cumsum(reader.documents["length"].to_numpy())
                starts, done = ends - reader.documents["length"].to_numpy(), 0
                while done < len(ends):
                    stop = max(done + 1, int(np.searchsorted(ends, starts[done] + BATCH_IDS, "right")))
                    data = reader.ids(int(starts[done]), int(ends[stop - 1])).tobytes()
                    places = np.append(starts[done:stop], ends[stop - 1]) - starts[done]
                    ids = pa.Array.from_buffers(pa.large_binary(), stop - done, [None, pa.py_buffer(4 * places), pa.py_buffer(data)])
                    named = reader.documents["id"].slice(done, stop - done).combine_chunks()
                    yield pa.RecordBatch.from_arrays([named, pa.array(starts[done:stop] + row["before"]), ids.cast(pa.binary())], ["doc_id", "start", "ids"])
                    done = stop

    return map_batches(files.repartitionByRange(max(1, len(listed)), "part"), read, f"doc_id {kind}, start bigint, ids binary")
