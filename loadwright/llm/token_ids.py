"""Token ids of whole texts by a public tokenizer file, word by word with a cache.

The tokenizer drops white space and never joins what stands on two sides of it, so a text's ids are those of its
words in turn. Most words of a table are frequent ones, which this way are encoded once per Python worker.
"""

from __future__ import annotations

import functools
import string
from array import array
from collections.abc import Callable

import regex
from tokenizers import Tokenizer, pre_tokenizers

CACHED_WORDS = 600_000
KEPT_WORDS = 100_000  # a larger cache is dropped when its task ends, as the worker may go on to other work
#: How the tokenizer cuts a word, as its file states it.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Latin words need no normalising but lower case; the rest, and words that may hold a special token, take the whole way.
PLAIN = regex.compile(r"[!-~¡-ÿ]+")
#: Marks after a word's last letter are one piece; an apostrophe may start another.
MARKS = string.punctuation.replace("'", "").encode()


class Cache(dict):
    """Ids by word or piece. What is missing is encoded and kept, so a text's words are looked up once each."""

    def __init__(self, encode: Callable[..., bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, key: bytes | str) -> bytes:
        ids = self.encode(key)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[key] = ids
        return ids


class WordEncoder:
    """Encodes texts given as bytes; ids are kept as little-endian unsigned 32-bit numbers, by word and by piece of a word."""

    def __init__(self, path: str) -> None:
        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        #: How the model writes the bytes of Latin letters other than a-z.
        self.written = {b: w for c in map(chr, range(0xA1, 0x100)) for b, w in zip(c.encode(), to_bytes.pre_tokenize_str(c)[0][0], strict=True)}
        self.words, self.pieces = Cache(self._word), Cache(self._piece)

    def _piece(self, piece: str) -> bytes:
        written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.written)
        return array("I", [token.id for token in self.model.tokenize(written)]).tobytes()

    def _word(self, word: bytes) -> bytes:
        start = word.rstrip(MARKS)
        letters = start.decode("utf-8", "replace")
        if letters.isalpha() and (letters.isascii() or PLAIN.fullmatch(letters)):
            return self._piece(letters.lower()) if len(start) == len(word) else self.words[start] + self.words[word[len(start) :]]
        text = word.decode("utf-8", "replace")
        if PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join([self.pieces[p] for p in PIECES.findall(text.lower())])
        return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids of a text.

        Lower case saves encoding a word twice, unless capitals matter: a special token's name in capitals is plain
        text, and some accents that stand apart (their first byte is CC or CD) only join small letters.
        """
        as_written = b"<|" in text or b"\xcc" in text or b"\xcd" in text
        known = self.words
        return b"".join([known[w] for w in (text if as_written else text.lower()).split()])

    def end_task(self) -> None:
        """Give back the memory of a large cache, most of which rare words take."""
        for cache in (self.words, self.pieces):
            if len(cache) > KEPT_WORDS:
                cache.clear()


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return WordEncoder(path)
