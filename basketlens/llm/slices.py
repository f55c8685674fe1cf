"""Hashes of array slices in constant time each, and texts that travel compressed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.shared import texts_of

BASE = 0x9E3779B97F4A7C15
POWERS = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def powers(n: int, sign: int) -> np.ndarray:
    """The first ``n`` powers of the base or its inverse, modulo 2^64; kept for the next texts."""
    held = POWERS[sign]
    if len(held) < n:
        base = np.full(2 * n, pow(BASE, sign, 2**64), np.uint64)
        base[0] = 1
        held = POWERS[sign] = np.cumprod(base, dtype=np.uint64)
    return held[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit integer."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Slices:
    """Hashes of any slices of an array of hashes; equal slices have equal ones, wherever they lie."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * powers(n, 1), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = powers(len(self.sums), -1)
        return mixed((self.sums[end] - self.sums[start]) * back[start] + (end - start).astype(np.uint64))


def compressed(docs: DataFrame) -> DataFrame:
    """doc_id, row_key (a hash of id and text, so that repeated ids don't mix) and the text under zstd."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"),
                 pa.array([pack(t.as_py().encode()) for t in texts_of(batch)], pa.binary())],
                ["doc_id", "row_key", "packed"])

    return keyed(docs).mapInArrow(run, "doc_id long, row_key long, packed binary")


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")


def unpack(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The texts of ``compressed`` as UTF-8."""
    read = zstandard.ZstdDecompressor().decompress
    return (read(p.as_py()) for p in batch.column("packed"))


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in one of the ranges."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:n]) > 0
