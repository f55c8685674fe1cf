"""Near-duplicate vectors through an inverted multi-index.

Each half of a vector has its own codebook, and a pair of codewords names a
cell of the product grid.  Every vector is stored in its nearest cell.  As a
query it visits cells from near to far (the multi-sequence order, by how much
farther a cell is than the nearest one) up to an excess that reaches the wanted
recall for vectors just similar enough.  What it meets there is verified.

The codebooks grow with the table, so that cells hold fewer vectors in a large one.
That makes up for most of the cells that a query visits in addition there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.shared import Scratch
from basketlens.plans.inputs import read_table

SIMILARITY = 0.95
RECALL = 0.99
# Codewords of each half.  The upper bound keeps the table of all cells, which is
# broadcast, to a million rows; beyond 50 million vectors cells fill up again.
LEAST_CODEWORDS, MOST_CODEWORDS = 16, 1_024
VECTORS_A_CELL = 512
# The codebooks are learned from so many vectors, or so many for each codeword if that is more.
TRAINING_VECTORS, TRAINING_VECTORS_A_CODEWORD = 4_096, 32
BLOCK = 2_048


class Grid(NamedTuple):
    """Codebooks of both halves, and the excess distance up to which cells are visited."""

    first: np.ndarray
    second: np.ndarray
    excess: float

    def halves(self, x: np.ndarray) -> list[np.ndarray]:
        """How much farther than the nearest codeword each one is from each row's half, by squared distance."""
        at = self.first.shape[1]
        parts = []
        for half, book in ((x[:, :at], self.first), (x[:, at:], self.second)):
            d = (book**2).sum(1) - 2 * half @ book.T
            parts.append(d - d.min(1, keepdims=True))
        return parts

    def home(self, x: np.ndarray) -> np.ndarray:
        """The nearest cell of each row."""
        first, second = (part.argmin(1) for part in self.halves(x))
        return first * len(self.second) + second

    def beyond(self, x: np.ndarray, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How much farther than its nearest cell the given cell is from each of the given rows."""
        first, second = self.halves(x)
        return np.round(first[rows, cells // len(self.second)] + second[rows, cells % len(self.second)], 9)

    def visits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the cells that each visits, from near to far.

        Only codewords within the excess can be part of such a cell, so few
        pairs are looked at, however large the grid is.
        """
        first, second = self.halves(x)
        (row, i), (other, j) = (np.nonzero(part <= self.excess + 1e-9) for part in (first, second))
        counts = np.bincount(other, minlength=len(x))
        pairs = counts[row]
        place = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        j = j[np.repeat((np.cumsum(counts) - counts)[row], pairs) + place]
        row, i = np.repeat(row, pairs), np.repeat(i, pairs)
        beyond = np.round(first[row, i] + second[row, j], 9)
        order = np.lexsort((beyond, row))
        order = order[beyond[order] <= self.excess]
        return row[order], (i * len(self.second) + j)[order]


def codewords_for(vectors: int, a_cell: int = VECTORS_A_CELL) -> int:
    """Codewords of each half, so that a cell holds at most about ``a_cell`` of so many vectors.

    The root would keep their number the same; the power is larger for the
    cells that are visited in addition.
    """
    return min(max(LEAST_CODEWORDS, round((vectors / a_cell) ** 0.6)), MOST_CODEWORDS)


def codebook(x: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centres of ``x`` by Lloyd's algorithm."""
    centres = x[rng.permutation(len(x))[:size]]
    for _ in range(rounds):
        nearest = np.concatenate([((centres**2).sum(1) - 2 * x[at:at + BLOCK] @ centres.T).argmin(1)
                                  for at in range(0, len(x), BLOCK)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def fit_grid(x: np.ndarray, similarity: float, recall: float, codewords: int = LEAST_CODEWORDS) -> Grid:
    """Codebooks from unit vectors ``x``, and the excess that finds a share ``recall`` of barely similar ones.

    Those are made by turning vectors by the largest allowed angle in a random
    direction.  They are not the ones the codebooks were learned from, which lie
    nearer to their codewords than others do.
    """
    rng = np.random.default_rng(11)
    half = x.shape[1] // 2
    grid = Grid(codebook(x[::2, :half], codewords, rng), codebook(x[::2, half:], codewords, rng), 0.0)
    x = x[1::2] if len(x) > 1 else x
    away = rng.standard_normal(x.shape)
    away -= (away * x).sum(1, keepdims=True) * x
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    turned = similarity * x + np.sqrt(1 - similarity**2) * away
    beyond = [grid.beyond(turned[at:at + BLOCK], np.arange(len(x[at:at + BLOCK])), grid.home(x[at:at + BLOCK]))
              for at in range(0, len(x), BLOCK)]
    return grid._replace(excess=float(np.quantile(np.concatenate(beyond), recall)))


def usable(embedding: str = "embedding") -> Column:
    """True for vectors without null or non-finite components that aren't all zero."""
    v = F.col(embedding)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    x = np.array(column.to_pylist(), np.float64)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spanning_links(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Few links that connect the same nodes as the links (a, b) do."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    other = label != np.arange(len(nodes))
    return np.stack([nodes[other], nodes[label[other]]], 1)


def linked_vectors(vectors: DataFrame, size: int, scratch: Scratch, name: str, similarity: float,
                   recall: float) -> DataFrame:
    """Partial results (vec_id, links, other) of comparing ``size`` distinct vectors of equal width.

    Summing ``links`` gives the weight of all vectors linked to one.  ``other``
    names a linked vector; these suffice to connect each component.  A pair may
    be met from either side; it is counted where one side meets it, and once.
    """
    codewords = codewords_for(size)
    sampled = max(TRAINING_VECTORS, TRAINING_VECTORS_A_CODEWORD * codewords)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sampled).select("embedding").toArrow()
    grid = fit_grid(unit(sample.column("embedding")), similarity, recall, codewords)

    def place(batches):
        for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
            x = unit(batch.column("embedding"))
            row, cells = grid.visits(x)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(x)))])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(grid.home(x), pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cells, pa.int32()))],
                [*batch.schema.names, "home", "cells"])

    placed = vectors.mapInArrow(place, "vec_id long, embedding array<float>, copies long, home int, cells array<int>")
    placed = scratch.keep(placed, name)
    blocks = (placed.groupBy("home").agg((F.floor(F.count("*") / BLOCK) + 1).cast("int").alias("blocks")))
    visits = placed.select("vec_id", "embedding", "copies", "home", F.explode("cells").alias("cell"))
    many = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(
        (F.floor(F.count("*") / BLOCK) + 1).cast("int").alias("query_blocks"))
    sizes = F.broadcast(blocks.withColumnRenamed("home", "cell").join(many, "cell"))  # a row for each of the grid's cells, a million at most
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    queries = (visits.join(sizes, "cell")
               .select("vec_id", "embedding", "copies", "home", "cell", part("query_blocks").alias("q"), spread("blocks").alias("s")))
    stored = (placed.withColumn("cell", F.col("home")).join(sizes, "cell")
              .select("vec_id", "embedding", "copies", "home", "cell", part("blocks").alias("s"), spread("query_blocks").alias("q")))

    def compare(key, left: pa.Table, right: pa.Table) -> pa.Table:
        empty = pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
        if not left.num_rows or not right.num_rows:
            return empty
        x, y = unit(left.column("embedding")), unit(right.column("embedding"))
        ids = [t.column("vec_id").to_numpy() for t in (left, right)]
        copies = [t.column("copies").to_numpy() for t in (left, right)]
        a, b = np.nonzero(x @ y.T >= similarity)
        other = ids[0][a] != ids[1][b]
        a, b = a[other], b[other]
        # The stored vector visits this query's cell as well: that meeting counts for it.
        back = grid.beyond(y, b, left.column("home").to_numpy()[a]) <= grid.excess
        links = spanning_links(ids[0][a], ids[1][b]) if len(a) else np.zeros((0, 2), np.int64)
        counts = [np.bincount(a, copies[1][b], left.num_rows), np.bincount(b, copies[0][a] * ~back, right.num_rows)]
        return pa.table({
            "vec_id": np.concatenate([ids[0], ids[1], links[:, 0]]),
            "links": np.concatenate([*counts, np.zeros(len(links))]).astype(np.int64),
            "other": np.concatenate([ids[0], ids[1], links[:, 1]])}).filter(
                pa.array(np.concatenate([counts[0] > 0, counts[1] > 0, np.ones(len(links), bool)])))

    key = ["cell", "q", "s"]
    stored = stored.toDF(*stored.columns)  # new columns, told apart from those of the queries
    return queries.groupBy(*key).cogroup(stored.groupBy(*key)).applyInArrow(compare, "vec_id long, links long, other long")


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are linked by a cosine of at least ``similarity``; ``component_id``
    is the smallest id that links lead to, ``kept`` marks its vector.  Equal
    vectors are compared once and count as often as they occur.  Vectors that
    are null, zero or hold null or non-finite components link with nothing, and
    so do those without an id; only vectors of equal width are compared.
    Repeated rows stay and link with each other; an empty table gives no rows;
    other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    good = rows.where(F.col("vec_id").isNotNull() & usable())
    classes = scratch.keep(good.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
                           "classes")
    widths = dict(map(tuple, classes.groupBy(F.size("embedding")).count().collect()))
    distinct = classes.select(F.col("first_id").alias("vec_id"), "embedding", "copies")
    parts = [linked_vectors(distinct.where(F.size("embedding") == w), n, scratch, f"placed-{w}", similarity, recall)
             for w, n in sorted(widths.items())]
    found = parts[0] if parts else distinct.selectExpr("vec_id", "copies as links", "vec_id as other")
    for part in parts[1:]:
        found = found.union(part)
    found = scratch.keep(found, "found")
    nodes = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")), scratch)
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    linked = (classes.join(links, "first_id", "left").join(nodes, F.col("first_id") == F.col("node"), "left")
              .select(F.col("embedding").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first_id").alias("component_id")))
    matched = rows.join(linked, F.when(F.col("vec_id").isNotNull() & usable(), F.col("embedding")) == F.col("same"), "left")
    return (matched.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                           F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every embedding."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
