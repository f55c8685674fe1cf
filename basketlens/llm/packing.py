"""Packing documents into training sequences of bounded length, in their order.

Each task cuts the stream of its documents' tokens.  Cuts may fall behind
documents and sentences (inside a longer run of tokens, at even steps), and a
dynamic programme picks those that cost least: a sequence costs its padding,
and a cut through a document costs a penalty.  The cheapest predecessor within
one sequence length comes from a monotone queue, so the work is linear.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from basketlens.llm.shared import documents, texts_of
from basketlens.llm.words import distinct_chunks, encoder

SEQUENCE_TOKENS = 4096
END_ID = 2
SENTENCE_CUT = 8
FORCED_CUT = 64
SENTENCE_ENDS = r"[.!?][^\w\s]*$"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Part(NamedTuple):
    """Tokens of one document that lie next to each other in the stream."""

    doc_id: int | None
    start: int
    doc_tokens: int
    length: int


def choose_cuts(ends: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """The positions at which to close sequences of at most ``size`` tokens.

    ``ends`` are the allowed cuts in rising order, at most ``size`` apart.
    What lies behind the last cut returned is shorter than ``size`` and stays
    open.
    """
    positions, costs, before = [0], [0.0], [-1]
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for k, (end, penalty) in enumerate(zip(ends.tolist(), penalties.tolist()), 1):
        while end - positions[queue[0][1]] > size:
            queue.popleft()
        least, i = queue[0]
        cost = penalty + size - end + least
        positions.append(end)
        costs.append(cost)
        before.append(i)
        key = cost + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, k))
    last, total = len(positions) - 1, positions[-1]
    k = min((i for i in range(last, -1, -1) if total - positions[i] < size), key=costs.__getitem__) \
        if total - positions[0] >= size else 0
    cuts = []
    while k > 0:
        cuts.append(positions[k])
        k = before[k]
    return cuts[::-1]


def final_lengths(left: int, size: int) -> list[int]:
    """How to cut the last ``left`` tokens of a task: into powers of two, or as one padded sequence if that is cheaper."""
    powers = [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]
    return [left] if left and size - left <= FORCED_CUT * (len(powers) - 1) else powers


def cut_positions(lengths: np.ndarray, document_end: np.ndarray, sentence_end: np.ndarray,
                  size: int) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cuts and their penalties, from the words' token counts and what ends with them."""
    ends = np.cumsum(lengths)
    at = np.flatnonzero(document_end | sentence_end)
    cuts, penalties = ends[at], np.where(document_end[at], 0, SENTENCE_CUT)
    before = np.concatenate([[0], cuts[:-1]])
    step = size // 8
    wide = np.flatnonzero(cuts - before > 2 * step)
    forced = [np.arange(a + step, b, step) for a, b in zip(before[wide], cuts[wide])]
    extra = np.concatenate(forced) if forced else np.zeros(0, np.int64)
    cuts = np.concatenate([cuts, extra])
    penalties = np.concatenate([penalties, np.full(len(extra), FORCED_CUT)])
    order = np.argsort(cuts, kind="stable")
    cuts, penalties = cuts[order], penalties[order]
    new = np.concatenate([[True], cuts[1:] > cuts[:-1]])[: len(cuts)]
    return cuts[new], penalties[new]


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it comes from and where it lies in which sequence.

    A document's tokens are its text's ids and ``end_id``; ``start``, ``length``
    and ``doc_tokens`` count them, ``offset`` counts from the sequence's first
    token, and ``ids_crc32`` is the checksum of the piece's ids as little-endian
    unsigned 32-bit integers.  ``with_ids`` adds the ids themselves.  Every
    token lies in exactly one piece.  A null text counts as an empty one, whose
    only token is ``end_id``.  Null ids stay null, repeated rows are packed
    each, and an empty table gives no rows.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sequence = encoder(tokenizer_file), TaskContext.get().partitionId() << 40
        end = np.array([end_id], np.uint32)
        open_parts: list[Part] = []
        open_ids = np.zeros(0, np.uint32)
        for batch in batches:
            chunks, indices, offsets = distinct_chunks(texts_of(batch))
            coded = [own.encode(w) for w in chunks.to_pylist()]
            lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
            table = np.concatenate([np.frombuffer(b"".join(coded), np.uint32), end])
            starts = np.concatenate([[0], np.cumsum(lengths)])
            lengths = np.append(lengths, 1)
            sentence = np.append(pc.match_substring_regex(chunks, SENTENCE_ENDS).to_numpy(zero_copy_only=False), True)
            word = np.insert(indices.astype(np.int64), offsets[1:], len(coded))
            of_word = lengths[word]
            ids = table[np.repeat(starts[word] - np.cumsum(of_word) + of_word, of_word) + np.arange(of_word.sum())]
            ends, penalties = cut_positions(of_word, word == len(coded), sentence[word], size)
            doc_ends = np.cumsum(of_word)[word == len(coded)]
            doc_tokens = np.diff(doc_ends, prepend=0).tolist()

            parts = open_parts + [Part(d, 0, n, n) for d, n in zip(batch.column("doc_id").to_pylist(), doc_tokens)]
            ids = np.concatenate([open_ids, ids])
            if len(open_ids):
                ends = np.concatenate([[len(open_ids)], ends + len(open_ids)])
                penalties = np.concatenate([[0], penalties])
            cuts = choose_cuts(ends, penalties, size)
            rows, open_parts = cut_parts(parts, cuts, ids, sequence, with_ids)
            open_ids = ids[cuts[-1] if cuts else 0:].copy()
            sequence += len(cuts)
            yield from rows
        cuts = np.cumsum(final_lengths(len(open_ids), size)).tolist()
        yield from cut_parts(open_parts, cuts, open_ids, sequence, with_ids)[0]

    return docs.select("doc_id", "text").mapInArrow(run, PIECES + ", ids array<int>" * with_ids)


def cut_parts(parts: list[Part], cuts: list[int], ids: np.ndarray, sequence: int,
              with_ids: bool) -> tuple[list[pa.RecordBatch], list[Part]]:
    """Pieces of the parts up to the last cut, and the parts left behind it."""
    rows: list[tuple] = []
    begin, at, k = 0, 0, 0
    left: list[Part] = []
    for part in parts:
        start, length = part.start, part.length
        while length:
            if k == len(cuts):
                left.append(Part(part.doc_id, start, part.doc_tokens, length))
                break
            n = min(length, cuts[k] - at)
            rows.append((part.doc_id, start, n, at, part.doc_tokens, sequence + k, at - begin))
            start, length, at = start + n, length - n, at + n
            if at == cuts[k]:
                begin, k = at, k + 1
    if not rows:
        return [], left
    doc_id, start, length, where, doc_tokens, sequences, offset = zip(*rows)
    sums = [zlib.crc32(ids[a:a + n].astype("<u4").tobytes()) for a, n in zip(where, length)]
    columns = [pa.array(c, pa.int64()) for c in (doc_id, start, length, sums, doc_tokens, sequences, offset)]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if with_ids:
        last = where[-1] + length[-1]
        columns.append(pa.ListArray.from_arrays(pa.array([*where, last], pa.int32()), pa.array(ids[:last], pa.int32())))
        names.append("ids")
    return [pa.RecordBatch.from_arrays(columns, names)], left


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, data_dir), f"{folder}/word_bpe_49k.json")
