"""Removing long byte strings that occur more than once, by a depth-limited radix sort of suffixes.

Suffixes are told apart digit by digit, and only as deep as the threshold.  The
first pass sorts a sample of them: in each window the one whose next eight
bytes hash smallest, so equal windows always pick the same one.  Its digit is
what all windows that picked it have in common.  Most groups end here with one
member.  The second digit is the text of all those windows: members with equal
ones are repeated as a whole.  Only where members of a group differ there, the
last pass takes each window's whole text as its digit, and its equal groups are
exactly the repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.shared import Scratch, documents, texts_of
from basketlens.llm.slices import Slices, compressed, covered, keyed, mixed, unpack

WINDOW_BYTES = 400
SAMPLED = 128  # a power of two: of so many suffixes in a row one is sampled
GRAM = 8


def gram_hashes(text: bytes) -> np.ndarray:
    """A hash of the eight bytes from each place on."""
    found = np.frombuffer(text, np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        found = found[:-step] | found[step:] << np.uint64(8 * step)
    return mixed(found)


def sampled_suffixes(grams: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes that windows pick, and for each the first and last of the windows in a row that pick it."""
    low = np.uint64((1 << 24) - 1)
    at = np.arange(len(grams), dtype=np.uint64)
    least = (grams & ~low) | (at & low)  # of equal hashes the first one counts
    step = 1
    while step < SAMPLED:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = least[:windows]
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], windows) - 1
    return first + ((least[first] - first.astype(np.uint64)) & low).astype(np.int64), first, last


def suffix_rows(docs: DataFrame, window: int) -> DataFrame:
    """digit and next_digit of each sampled suffix, with its row_key and windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[tuple] = []
            for key, text in zip(batch.column("row_key").to_pylist(), texts_of(batch)):
                text = text.as_py().encode()
                if len(text) < window:
                    continue
                grams = gram_hashes(text)
                at, first, last = sampled_suffixes(grams, len(text) - window + 1)
                digest = Slices(grams)
                digit = digest(at, at + window - SAMPLED + 1 - GRAM)
                next_digit = mixed(digest(first, last + window - GRAM + 1) + (at - first).astype(np.uint64))
                parts.append((digit.view(np.int64), next_digit.view(np.int64), np.full(len(at), key), first,
                              last - first + 1))
            columns = list(map(np.concatenate, zip(*parts))) if parts else [np.zeros(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]),
                                              *(pa.array(c.astype(np.int32)) for c in columns[3:])],
                                             ["digit", "next_digit", "row_key", "first", "windows"])

    return keyed(docs).select("row_key", "text").mapInArrow(
        run, "digit long, next_digit long, row_key long, first int, windows int")


def whole_digits(marked: DataFrame, window: int) -> DataFrame:
    """For each suffix that needs the last pass the hashes of all its windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[tuple] = []
            for key, text, marks in zip(batch.column("row_key").to_pylist(), unpack(batch), batch.column("marks")):
                digit, first, windows = (marks.values.field(c).to_numpy() for c in ("digit", "first", "windows"))
                at = np.repeat(first - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                hashes = Slices(gram_hashes(text))(at, at + window - GRAM + 1)
                parts.append((digit, np.full(len(digit), key), first, windows, hashes.view(np.int64)))
            digit, key, first, windows, hashes = (map(np.concatenate, zip(*parts)) if parts
                                                  else [np.zeros(0, np.int64)] * 5)
            ends = np.concatenate([[0], np.cumsum(windows)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(digit, pa.int64()), pa.array(key, pa.int64()), pa.array(first, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes, pa.int64()))],
                ["digit", "row_key", "first", "hashes"])

    return marked.mapInArrow(run, "digit long, row_key long, first int, hashes array<long>")


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, with_bytes: bool = False) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, with ``with_bytes``, the kept bytes.

    Texts are taken as UTF-8.  A byte goes when it lies in a string of
    ``window`` bytes that starts anywhere else as well, be it in the same
    document; all strings are judged on the input and none crosses documents.
    ``n_spans`` counts the removed stretches.  A null text counts as an empty
    one.  Ids play no part: null ones stay null, and repeated rows remove each
    other's bytes.  An empty table gives no rows; other columns are ignored.
    """
    if window < SAMPLED + 2 * GRAM:
        raise ValueError(f"windows need at least {SAMPLED + 2 * GRAM} bytes")
    scratch = Scratch(docs.sparkSession, "repeated-bytes")
    # Groups are summed up before they move and joined back to their members, so
    # that a group with very many of them spreads over tasks.
    suffixes = scratch.keep(suffix_rows(docs, window), "suffixes")
    several = scratch.keep(suffixes.groupBy("digit").agg(
        F.count("*").alias("members"), (F.min("next_digit") < F.max("next_digit")).alias("differ"))
        .where("members > 1").select("digit", "differ"), "several")
    members = scratch.keep(suffixes.join(several, "digit"), "members")
    scratch.drop("suffixes")
    place = F.struct("row_key", "first", "windows")
    equal = scratch.keep(members.groupBy("digit", "next_digit").agg(
        F.count("*").alias("copies"), F.first("differ").alias("differ"), F.min(place).alias("one")), "equal")
    known = (members.join(equal.where("copies > 1").select("digit", "next_digit"), ["digit", "next_digit"], "left_semi")
             .select("row_key", "first", "windows"))
    # Of equal members one stands for all in the last pass.
    marks = (equal.where("differ").select("digit", "one.*").groupBy("row_key")
             .agg(F.collect_list(F.struct("digit", "first", "windows")).alias("marks")))
    packed = compressed(docs)
    last_pass = scratch.keep(whole_digits(packed.join(marks, "row_key"), window), "last-pass")
    each = last_pass.select("digit", "row_key", "first", F.posexplode("hashes").alias("place", "hash"))
    repeated = scratch.keep(each.groupBy("digit", "hash").agg(F.count("*").alias("times")).where("times > 1")
                            .select("digit", "hash"), "repeated")
    found = (each.join(repeated, ["digit", "hash"], "left_semi")
             .select("row_key", (F.col("first") + F.col("place")).alias("first"), F.lit(1).alias("windows")))
    ranges = scratch.keep(known.union(found).groupBy("row_key").agg(F.collect_list(F.struct("first", "windows")).alias("ranges")),
                          "ranges")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(unpack(batch), batch.column("ranges")):
                kept, spans = text, 0
                if found.is_valid:
                    first, windows = (found.values.field(c).to_numpy() for c in ("first", "windows"))
                    gone = covered(len(text), first, first + windows + window - 1)
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(),
                             kept if with_bytes else None))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            arrays = [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays(arrays[:5 + with_bytes], names[:5 + with_bytes])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_bytes
    return packed.join(ranges, "row_key", "left").select("doc_id", "packed", "ranges").mapInArrow(run, schema)


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that remain when all repeated 400-byte strings are removed."""
    return remove_repeated_bytes(documents(spark, data_dir))
