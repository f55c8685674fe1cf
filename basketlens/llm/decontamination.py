"""Finding benchmark passages in documents, also when slightly edited.

A passage of m characters with at most k edits keeps at least m + 1 - q(k + 1)
of its q-grams (the q-gram lemma), and they lie within k diagonals of each
other.  So shared q-grams are counted in overlapping bands of diagonals, and
only regions that reach this number are aligned, again within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.shared import documents, filter_texts, texts_of
from basketlens.plans.inputs import read_table

Q = 8
PASSAGE, STEP = 128, 64
# Shorter passages at a finer step, for documents that quote only a part of an item.
QUOTE, QUOTE_STEP = 48, 8
EDITS = 0.08
MOST_CHARS = 2_000_000
TABLE_BITS = 20
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Passage(NamedTuple):
    """A stretch of a benchmark item, and how many edits it may have."""

    item_id: int
    start: int
    text: str
    edits: int


def squeeze(text: str) -> str:
    """The text in lower case with single spaces for white space."""
    return " ".join(text.lower().split())


def grams(text: str) -> np.ndarray:
    """All q-grams as integers: each character takes one byte, so rare characters may coincide."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = ((codes ^ (codes >> 8) * 37) & 255).astype(np.uint64)
    for step in (1, 2, 4):
        found = found[:-step] | found[step:] << np.uint64(8 * step)
    return found


def passages(item_id: int, text: str) -> list[Passage]:
    """Overlapping passages that cover a benchmark item; items too short for a single gram with no edits have none.

    Every stretch of ``QUOTE + QUOTE_STEP - 1`` characters holds a whole short
    passage, so a quote of that length is found wherever in the item it starts.
    The long passages may have more edits close together.
    """
    text = squeeze(text)
    found = {}
    for size, step in ((PASSAGE, STEP), (QUOTE, QUOTE_STEP)):
        last = max(0, len(text) - size)
        for start in sorted({*range(0, last, step), last}):
            part = text[start:start + size]
            edits = min(int(len(part) * EDITS), (len(part) - 2 * Q) // Q)
            if edits >= 0:
                found[start, len(part)] = Passage(item_id, start, part, edits)
    return list(found.values())


class Index:
    """The q-grams of all passages by slots of a hash table.

    Grams that share a slot count as equal, which can only add regions to verify.
    """

    def __init__(self, found: list[Passage]):
        self.passages = found
        keys = [grams(p.text) for p in found]
        sizes = [len(k) for k in keys]
        slots = self.slot(np.concatenate([*keys, np.zeros(0, np.uint64)]))
        order = np.argsort(slots, kind="stable")
        self.owner = np.repeat(np.arange(len(found)), sizes)[order]
        self.place = np.concatenate([*map(np.arange, sizes), np.zeros(0, np.int64)])[order].astype(np.int64)
        self.size = np.bincount(slots, minlength=1 << TABLE_BITS)
        self.start = np.cumsum(self.size) - self.size
        self.present = self.size > 0
        self.edits = np.array([p.edits for p in found], np.int64)
        self.needed = np.array([len(p.text) + 1 - Q * (p.edits + 1) for p in found], np.int64)

    @staticmethod
    def slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * SPREAD) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def regions(self, text: str) -> list[tuple[int, int]]:
        """Passages and diagonals (place in the text less place in the passage) with enough shared q-grams."""
        slots = self.slot(grams(text))
        at = np.flatnonzero(self.present[slots])
        slots = slots[at]
        n = self.size[slots]
        hit = np.repeat(self.start[slots] - np.cumsum(n) + n, n) + np.arange(n.sum())
        owner = self.owner[hit]
        # Most passages have too few grams in the whole text.
        enough = (np.bincount(owner, minlength=len(self.needed)) >= self.needed)[owner]
        owner, diagonal = owner[enough], (np.repeat(at, n) - self.place[hit])[enough] + PASSAGE
        width = self.edits[owner] + 1
        found = set()
        for shift in (0, 1):
            # Bands are two widths wide and start at every width, so any k + 1 diagonals share one.
            band = (diagonal // width + shift) // 2
            keys, first, counts = np.unique(owner * (len(text) + 2 * PASSAGE) + band, return_index=True, return_counts=True)
            for i in first[counts >= self.needed[owner[first]]]:
                found.add((int(owner[i]), int((2 * band[i] - shift) * width[i]) - PASSAGE))
        return sorted(found)


def align(passage: Passage, text: str, diagonal: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the passage's best match whose diagonals start at ``diagonal``, or None beyond its budget.

    Two band widths are aligned in full; a match may start and end anywhere there.
    """
    begin = max(0, diagonal - passage.edits)
    part = text[begin:max(0, diagonal + 3 * (passage.edits + 1) + len(passage.text))]
    width = len(part) + 1
    if (at := part.find(passage.text)) >= 0:
        return begin + at, begin + at + len(passage.text), 0
    codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
    steps = np.arange(width)
    costs, starts = np.zeros(width, np.int64), steps.copy()
    for i, c in enumerate(passage.text, 1):
        # The band moves along the text with the passage.
        change = np.concatenate([[i], costs[:-1] + (codes != ord(c))])
        skip = costs + 1
        new = np.minimum(change, skip)
        origin = np.where(change <= skip, np.concatenate([[0], starts[:-1]]), starts)
        run = np.minimum.accumulate(new - steps)
        source = np.maximum.accumulate(np.where(new - steps == run, steps, 0))
        costs, starts = run + steps, origin[source]
    end = int(costs.argmin())
    return (begin + int(starts[end]), begin + end, int(costs[end])) if costs[end] <= passage.edits else None


def benchmark_indexes(benchmark: DataFrame, most_chars: int = MOST_CHARS) -> Iterator[Broadcast[Index]]:
    """The indexes of a benchmark (item_id, text), each small enough to go to every worker.

    Items are dealt by id into parts of about ``most_chars`` characters, so all
    texts of an item are in one part.  Items without id or text are left out.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    parts = (items.selectExpr("sum(length(text))").first()[0] or 0) // most_chars + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Index([p for row in rows for p in passages(*row)]))


def matches(text: str, index: Index) -> Iterator[tuple[Passage, int, int, int]]:
    """Verified matches in a squeezed text: passage, start, end, edits."""
    for owner, diagonal in index.regions(text):
        if found := align(index.passages[owner], text, diagonal):
            yield index.passages[owner], *found


def find_passages(docs: DataFrame, benchmark: DataFrame, most_chars: int = MOST_CHARS) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, n_passages, start, end, edits.

    ``start`` and ``end`` span the item's passages in the text after
    ``squeeze``; ``edits`` is that of the best one.  Documents without any have
    no row, and neither have null or empty texts.  Null ids stay null, repeated
    rows are searched each, and an empty table on either side gives no rows.
    Other columns are ignored.  The documents are searched once for each part
    of about ``most_chars`` characters of the benchmark.
    """
    return reduce(DataFrame.unionAll, [find_indexed(docs, index) for index in benchmark_indexes(benchmark, most_chars)])


def find_indexed(docs: DataFrame, index: Broadcast[Index]) -> DataFrame:
    """The rows of ``find_passages`` for the items of one index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "item_id", "n_passages", "start", "end", "edits"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                by_item: dict[int, list] = {}
                for passage, start, end, edits in matches(squeeze(text.as_py()), index.value):
                    by_item.setdefault(passage.item_id, []).append((passage.start, start, end, edits))
                rows += [(doc_id, item, len({f[0] for f in found}), min(f[1] for f in found), max(f[2] for f in found),
                          min(f[3] for f in found)) for item, found in by_item.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(6)], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, item_id long, n_passages long, start long, end long, edits long")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, most_chars: int = MOST_CHARS) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    return reduce(drop_indexed, benchmark_indexes(benchmark, most_chars), docs)


def drop_indexed(docs: DataFrame, index: Broadcast[Index]) -> DataFrame:
    """The documents without any passage of one index."""
    clean = lambda text: next(matches(squeeze(text), index.value), None) is None
    return filter_texts(docs, lambda: lambda texts: [clean(t.as_py()) for t in texts])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and which items."""
    return find_passages(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
