"""Short codes for embeddings: each part of a vector becomes the index of its nearest codebook entry.

Vectors are whole numbers here, so distances, means and codes are exact and
come out the same on every run, however the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans.inputs import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Components are held to this size, so that squared distances and their sums fit 64 bits.
LARGEST = 2**27


class EntrySearch:
    """Exact nearest entries of one codebook of at most 64 entries.

    In each dimension the entries' coordinates are sorted, and beside each rank
    stands the set of entries before it, as a bit mask.  The entries whose
    coordinate lies in a range are then two lookups, and those in a box the AND
    of the dimensions' masks.
    """

    def __init__(self, entries: np.ndarray):
        order = entries.argsort(axis=0, kind="stable")
        self.entries = entries
        self.order = order
        self.coordinates = np.take_along_axis(entries, order, axis=0)
        self.before = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        self.before[1:] = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        self.widest = int(np.ptp(entries, axis=0).argmax())

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each point, the mask of the entries that differ from it by at most its radius in every dimension."""
        found = np.full(len(points), ~np.uint64(0))
        for d in range(points.shape[1]):
            low = np.searchsorted(self.coordinates[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self.coordinates[:, d], points[:, d] + radius, "right")
            found &= self.before[high, d] & ~self.before[low, d]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each point's nearest entry; of equally near ones the first."""
        # The distance to any entry bounds the search: take the one next in the widest dimension.
        rank = np.searchsorted(self.coordinates[:, self.widest], points[:, self.widest])
        guess = self.order[np.minimum(rank, len(self.entries) - 1), self.widest]
        radius = np.sqrt(((points - self.entries[guess]) ** 2).sum(1)).astype(np.int64) + 1
        candidates = self.within(points, radius)
        index = np.zeros(len(points), np.int64)
        best = np.full(len(points), np.iinfo(np.int64).max)
        for e in range(len(self.entries)):
            rows = np.flatnonzero(candidates >> np.uint64(e) & np.uint64(1))
            distance = ((points[rows] - self.entries[e]) ** 2).sum(1)
            nearer = distance < best[rows]
            index[rows[nearer]], best[rows[nearer]] = e, distance[nearer]
        return index, best


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a batch of equally long vectors as floor(SCALE * x)."""
    x = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(vectors), width)
    return np.clip(np.floor(x * SCALE), -LARGEST, LARGEST).astype(np.int64)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and label of the rows whose vector has finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select("vec_id", "embedding", "label").where(finite & (F.size("embedding") > 0))


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray | None:
    """The parts of the vectors with the smallest ids, as (part, entry, position in the part)."""
    first = vectors.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"]
    if not len(first):
        return None
    width = len(first[0])
    if width % parts or any(len(v) != width for v in first):
        raise ValueError(f"vectors need one length, a multiple of {parts}")
    x = whole_numbers(first.combine_chunks(), width)
    return x.reshape(len(x), parts, width // parts).transpose(1, 0, 2)


def refine(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round of k-means: each entry becomes the mean, rounded down, of the parts nearest to it.

    Every task sums its own rows by part and entry, and Spark adds up the
    tasks' sums, so one row for each entry reaches the driver.
    """
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [EntrySearch(book) for book in codebooks]
        sums = np.zeros((parts, entries, width), np.int64)
        counts = np.zeros((parts, entries), np.int64)
        for batch in batches:
            x = whole_numbers(batch.column("embedding"), parts * width)
            for p, search in enumerate(searches):
                part = x[:, p * width:(p + 1) * width]
                index, _ = search.nearest(part)
                np.add.at(sums[p], index, part)
                counts[p] += np.bincount(index, minlength=entries)
        used = np.argwhere(counts)
        columns = [*used.T, counts[counts > 0], *sums[counts > 0].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["part", "entry", "n", *[f"s{d}" for d in range(width)]]
    sums = (vectors.select("embedding").mapInArrow(run, ", ".join(f"{n} long" for n in names))
            .groupBy("part", "entry").agg(*[F.sum(n).alias(n) for n in names[2:]]))
    refined = codebooks.copy()
    for part, entry, n, *total in sums.collect():
        refined[part, entry] = [t // n for t in total]
    return refined


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks of ``usable_vectors``, as (part, entry, position); None without vectors."""
    codebooks = first_codebooks(vectors, parts, entries)
    for _ in range(rounds if codebooks is not None else 0):
        codebooks = refine(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray | None) -> DataFrame:
    """One row per usable vector: vec_id, label, code (two hex digits a part), error (squared distance to the entries).

    Vectors that are null, empty or hold a null or non-finite component have no
    row.  Equal vectors get equal codes, repeated rows are coded each, labels
    may be null, other columns are ignored, and an empty table gives no rows.
    Vectors of different lengths raise an error.
    """
    schema = "vec_id long, label int, code string, error long"
    if codebooks is None:
        return vectors.sparkSession.createDataFrame([], schema)
    parts, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [EntrySearch(book) for book in codebooks]
        for batch in batches:
            x = whole_numbers(batch.column("embedding"), parts * width)
            found = [s.nearest(x[:, p * width:(p + 1) * width]) for p, s in enumerate(searches)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(sum(distance for _, distance in found), pa.int64())], ["vec_id", "label", "code", "error"])

    return usable_vectors(vectors).mapInArrow(run, schema)


def codebooks_digest(codebooks: np.ndarray | None) -> str:
    """SHA-256 of all entries' components in order, as decimal text."""
    numbers = [] if codebooks is None else codebooks.ravel().tolist()
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and coding error of every row of ``embeddings``, with the error summed over its label."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    codebooks = train_codebooks(vectors)
    coded = encode_vectors(vectors, codebooks)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")))
