"""Words of many texts at once, as numpy arrays over the texts' bytes.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return. A batch of
texts is handled as one byte buffer, so finding and hashing its words takes a few array operations instead of a
Python loop. Work goes through the texts in chunks of a megabyte; only a single text longer than a chunk
makes a larger one, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all 64 output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


class _Rolling:
    """Hashes of any span of a sequence of 64-bit codes, from prefix sums of code * base**position."""

    base, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def spans(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(codes):
            n = max(len(codes) + 1, 1 << 16)
            self.up, self.down = _powers(self.base, n), _powers(self.inverse, n)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.up[: len(codes)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])


_rolling = _Rolling()
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def text_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one large_binary array; a null text becomes an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def row_ranges(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes of text each, or of one row."""
    total = np.concatenate(([0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))))
    start, n = 0, len(texts)
    while start < n:
        stop = max(start + 1, int(np.searchsorted(total, total[start] + limit, "right")) - 1)
        yield start, stop
        start = stop


class Words:
    """The words of a few texts: byte positions of each word, and each text's first word.

    ``data`` are the texts' bytes, ``bounds`` the texts' limits in them, ``starts`` and ``ends`` the words' limits,
    ``first`` (one longer than the texts) the words' limits by text. ``space`` marks the bytes that part words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, space: np.ndarray = SPACE) -> None:
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(offsets) else np.empty(0, np.uint8)
        if lower:
            self.data = LOWER[self.data]
        self.bounds = offsets - offsets[0]
        inside = ~space[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]  # a word never spans two texts
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.bounds)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``longest`` bytes, the same in every batch."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return _rolling.spans(_BYTE_CODES[self.data], self.starts, ends)


def window_hashes(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` codes from each start on."""
    return _rolling.spans(codes, starts, starts + length)


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Where each window of ``length`` words that lies within one text starts, as word positions."""
    room = np.maximum(np.diff(first) - length + 1, 0)
    return np.arange(room.sum()) + np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(room)[:-1])), room)


def covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``length`` words from one of the starts on."""
    steps = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + length, minlength=n_words + 1)
    return np.cumsum(steps[:n_words]) > 0


def per_text(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of a value per word, by text."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[first[1:]] - sums[first[:-1]]


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def repeated(values: np.ndarray) -> np.ndarray:
    """The values that occur twice or more, sorted, each once."""
    ordered = np.sort(values)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def join_words(words: Words, keep: np.ndarray, joint: bytes | None = b" ") -> pa.Array:
    """Each text's kept words with one byte between them: ``joint``, or what followed the first if it is None."""
    kept = np.flatnonzero(keep)
    size = len(words.data)
    steps = np.bincount(words.starts[kept], minlength=size + 1) - np.bincount(words.ends[kept], minlength=size + 1)
    stays, data = np.cumsum(steps[:size]) > 0, words.data.copy()
    document = words.document()[kept]
    joints = words.ends[kept[:-1][document[1:] == document[:-1]]]
    stays[joints] = True
    if joint is not None:
        data[joints] = joint[0]
    lengths = np.concatenate(([0], np.cumsum(stays)))[words.bounds]
    return pa.Array.from_buffers(pa.large_string(), len(words.bounds) - 1, [None, pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(data[stays])])
