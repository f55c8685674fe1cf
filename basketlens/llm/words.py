"""Token ids of texts, looked up word by word.

The tokenizer drops white space and no token spans it, so a text's ids are
those of its white-space separated chunks in turn.  Arrow splits a batch into
chunks and finds the distinct ones; only those are encoded, and a bounded
cache in each worker remembers them.
"""

from __future__ import annotations

import functools
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_WORDS = 300_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    letters = {b: chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    others = [b for b in range(256) if b not in letters]
    return letters | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Ids of white-space free chunks, each as the bytes of unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.cache: dict[str, bytes] = {}

    def encode(self, chunk: str) -> bytes:
        """Ids of a chunk.

        A run of Latin-1 letters with ASCII punctuation behind it is two
        pre-tokens, which go straight to the vocabulary's merges.  Everything
        else, such as digits and special strings, takes the whole tokenizer.
        """
        word = chunk.rstrip(string.punctuation)
        if word and not (word.isalpha() and max(word) <= "ÿ"):
            return self._cached(chunk, self._any)
        ids = self._cached(word.lower(), self._letters) if word else b""
        return ids + self._cached(chunk[len(word):], self._any) if len(word) < len(chunk) else ids

    def _cached(self, part: str, encode) -> bytes:
        ids = self.cache.get(part)
        if ids is None:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            ids = self.cache[part] = array("I", encode(part)).tobytes()
        return ids

    def _letters(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.model.tokenize(word)]

    def _any(self, chunk: str) -> list[int]:
        return self.tokenizer.encode(chunk, add_special_tokens=False).ids


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; its cache lasts as long as the worker."""
    return WordEncoder(tokenizer_file)


def distinct_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct chunks of a batch, each text's chunks as indices into them, and the texts' offsets there."""
    parts = pc.ascii_split_whitespace(texts)
    coded = parts.flatten().dictionary_encode()
    offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    return coded.dictionary, coded.indices.to_numpy(), offsets
