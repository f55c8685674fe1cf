"""Removing long word sequences that an earlier document already has, by recompression.

Rounds of recompression name runs of equal symbols and pairs of neighbours.  A
name is a hash of what it stands for, so all tasks give equal substrings the
same interior names without exchanging any.  In each doc some of the resulting
symbols, those with the smallest hash among neighbours, serve as landmarks.
Spark brings equal landmarks together: a repeated window holds one that occurs
in two documents.  If the surroundings are equal too, all windows there are
settled at once.  What is left around shared landmarks is verified window by
window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.shared import Scratch, documents, texts_of
from basketlens.llm.slices import Slices, compressed, covered, keyed, mixed, unpack

WINDOW_WORDS = 50
ROUNDS = 3
RUN_WORDS, SYMBOL_WORDS = 4, 8
NEIGHBOURS = 4
CONTEXT_WORDS = 4


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def recompress(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after all rounds: names, starts and lengths in words.

    Each round first joins runs of equal symbols, then pairs of which the left
    one hashes to 0 and the right one to 1.  Runs are cut into pieces of
    ``RUN_WORDS`` words and no symbol exceeds ``SYMBOL_WORDS``, so what lies
    around a window only changes symbols near its ends.
    """
    starts, lengths = np.arange(len(names)), np.ones(len(names), np.int64)
    for level in range(ROUNDS):
        at = np.arange(len(names))
        new = np.concatenate([[True], names[1:] != names[:-1]])
        in_run = at - np.maximum.accumulate(np.where(new, at, 0))
        head = np.flatnonzero(in_run % np.maximum(RUN_WORDS // lengths, 1) == 0)
        count = np.diff(np.append(head, len(names)))
        names = np.where(count > 1, mixed(names[head] + count.astype(np.uint64)), names[head])
        starts, lengths = starts[head], lengths[head] * count
        side = mixed(names + np.uint64(level)) & np.uint64(1)
        pair = np.append((side[:-1] < side[1:]) & (lengths[:-1] + lengths[1:] <= SYMBOL_WORDS), False)
        head = np.flatnonzero(~np.concatenate([[False], pair[:-1]]))
        joined, right = pair[head], np.minimum(head + 1, len(names) - 1)
        names = np.where(joined, mixed(names[head] * np.uint64(3) + names[right]), names[head])
        starts, lengths = starts[head], lengths[head] + np.where(joined, lengths[right], 0)
    return names, starts, lengths


def landmarks(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols with the smallest hash among some ``NEIGHBOURS`` in a row: names, starts, lengths.

    Each comes with ``CONTEXT_WORDS`` words on either side, as short symbols
    alone are often equal by chance.
    """
    names, starts, lengths = recompress(words)
    order = mixed(names + np.uint64(ROUNDS))
    k = min(NEIGHBOURS, len(names))
    least = np.lib.stride_tricks.sliding_window_view(order, k).argmin(1)
    at = np.unique(least + np.arange(len(least)))
    starts, lengths = starts[at] - CONTEXT_WORDS, lengths[at] + 2 * CONTEXT_WORDS
    whole = (starts >= 0) & (starts + lengths <= len(words))
    starts, lengths = starts[whole], lengths[whole]
    return Slices(words)(starts, starts + lengths), starts, lengths


def surroundings(starts: np.ndarray, n: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each landmark the first and last start of the windows that meet it before any other landmark."""
    return np.concatenate([[0], starts[:-1] + 1])[:len(starts)], np.minimum(starts, n - window)


def landmark_rows(docs: DataFrame, window: int) -> DataFrame:
    """name, around (hash of all words that its windows cover), doc_id, row_key and start of each landmark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["name", "around", "doc_id", "row_key", "start"]
        for batch in batches:
            parts: list[tuple] = []
            for doc_id, key, text in zip(batch.column("doc_id").to_pylist(), batch.column("row_key").to_pylist(),
                                         texts_of(batch)):
                words = word_hashes(text.as_py().encode())
                if doc_id is None or len(words) < window:
                    continue
                name, start, _ = landmarks(words)
                first, last = surroundings(start, len(words), window)
                around = Slices(words)(np.minimum(first, last), last + window)
                parts.append((name.view(np.int64), around.view(np.int64), np.full(len(name), doc_id),
                              np.full(len(name), key), start))
            columns = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return keyed(docs).mapInArrow(run, "name long, around long, doc_id long, row_key long, start long")


def window_rows(marked: DataFrame, window: int) -> DataFrame:
    """Windows that still need a look, and ranges of windows that are known to be repeated.

    ``marked`` has each document's shared landmarks and whether their
    surroundings occur earlier.  A known range has no hash.  Others have two
    independent ones, so that no two windows are taken for equal by chance.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["hash", "other_hash", "doc_id", "row_key", "first", "last", "known"]
        for batch in batches:
            parts: list[tuple] = []
            for doc_id, key, text, marks in zip(batch.column("doc_id").to_pylist(), batch.column("row_key").to_pylist(),
                                                unpack(batch), batch.column("marks")):
                words = word_hashes(text)
                _, start, length = landmarks(words)
                first, last = surroundings(start, len(words), window)
                at = np.searchsorted(start, marks.values.field("start").to_numpy())
                known = at[marks.values.field("earlier").to_numpy(zero_copy_only=False)]
                n = len(words) - window + 1
                low = np.clip(start[at] + length[at] - window, 0, n)
                near = covered(n, low, np.clip(start[at] + 1, low, n))
                known = known[first[known] <= last[known]]
                left = np.flatnonzero(near & ~covered(n, first[known], last[known] + 1))
                size = len(left) + len(known)
                hashes = np.zeros((2, size), np.uint64)
                if len(left):
                    hashes[:, :len(left)] = [Slices(w)(left, left + window) for w in (words, mixed(words))]
                parts.append((*hashes.view(np.int64), np.full(size, doc_id), np.full(size, key),
                              np.concatenate([left, first[known]]), np.concatenate([left, last[known]]),
                              np.arange(size) >= len(left)))
            columns = list(map(np.concatenate, zip(*parts))) if parts else [np.zeros(0, np.int64)] * 7
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6].astype(bool))], names)

    return marked.mapInArrow(run, "hash long, other_hash long, doc_id long, row_key long, first long, last long, known boolean")


def shared_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that different documents share, with the first of these."""
    ids = rows.groupBy(*keys).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    return ids.where("first_doc < last_doc").drop("last_doc")


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, with_text: bool = False) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and, with ``with_text``, the kept words as text.

    Words are what ASCII white space separates.  A word goes when it lies in
    ``window`` consecutive words that also occur in a document with a smaller
    doc_id; all windows are judged on the input.  A null text counts as an
    empty one.  A document without an id keeps all words and takes none from
    others; rows that repeat an id don't take words from each other.  An empty
    table gives no rows; other columns are ignored.  Windows of less than
    ``WINDOW_WORDS`` words are refused, as they may hold no landmark.
    """
    if window < WINDOW_WORDS:
        raise ValueError(f"windows need at least {WINDOW_WORDS} words")
    scratch = Scratch(docs.sparkSession, "repeated-words")
    row = ["doc_id", "row_key"]

    # Groups are summed up before they move and joined back to their members, so
    # that a landmark or window in very many documents spreads over tasks.
    every = scratch.keep(landmark_rows(docs, window), "landmarks")
    shared = scratch.keep(every.join(scratch.keep(shared_keys(every, "name"), "names"), "name", "left_semi"), "shared")
    scratch.drop("landmarks")
    around = scratch.keep(shared_keys(shared, "name", "around"), "surroundings")
    alike = shared.join(around, ["name", "around"], "left")
    earlier = F.coalesce(F.col("first_doc") < F.col("doc_id"), F.lit(False)).alias("earlier")
    marks = alike.select(*row, "start", earlier).groupBy(*row).agg(
        F.collect_list(F.struct("start", "earlier")).alias("marks"))
    packed = compressed(docs)
    looked = scratch.keep(window_rows(packed.join(marks, row), window), "windows")
    unknown = looked.where("not known")
    hashes = ["hash", "other_hash"]
    repeated = unknown.join(scratch.keep(shared_keys(unknown, *hashes), "repeated"), hashes).where("first_doc < doc_id")
    found = looked.where("known").select(*row, "first", "last").union(repeated.select(*row, "first", "last"))
    ranges = scratch.keep(found.groupBy(*row).agg(F.collect_list(F.struct("first", "last")).alias("ranges")), "ranges")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(unpack(batch), batch.column("ranges")):
                words = text.split()
                n = len(words)
                if found.is_valid:
                    first, last = (found.values.field(c).to_numpy() for c in ("first", "last"))
                    gone = covered(n, first, last + window)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                kept = b" ".join(words)
                rows.append((n, n - len(words), hashlib.sha256(kept).hexdigest(), kept.decode() if with_text else None))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            arrays = [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
            yield pa.RecordBatch.from_arrays(arrays[:4 + with_text], names[:4 + with_text])

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return packed.join(ranges, row, "left").select("doc_id", "packed", "ranges").mapInArrow(run, schema)


def document_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that remain when 50-word passages of earlier documents are removed."""
    return remove_repeated_words(documents(spark, data_dir))
