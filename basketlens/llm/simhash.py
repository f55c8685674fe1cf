"""Near-duplicates by SimHash fingerprints, found by meeting in the middle.

Two fingerprints that differ in up to three bits have a variant in common that
lies half-way between them.  Three is odd, so one of the two has to go one step
further; as they then differ in the parity of their bits, it can always be the
odd one.  Even fingerprints emit themselves and all variants with one bit
flipped; odd ones also those with two flipped bits of the same half, which is
enough, since two of any three bits lie in the same half.

Variants are shuffled by their leading bits.  A fingerprint goes to each cell
that one of its variants falls into, and the variants themselves only exist
inside the cell's task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from basketlens.llm.components import connected_components
from basketlens.llm.shared import Scratch, documents, texts_of

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
CELL_FINGERPRINTS = 20_000
CHUNK = 1 << 16


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer; 0 without words.

    ASCII letters count as lower case and ASCII white space separates words.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    ends = np.cumsum([len(w) + 1 for w in found])
    line, starts = b" ".join(found), np.concatenate([[0], ends[:-1]])
    n = max(1, len(found) - words + 1)
    spans = zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), np.uint64, n)
    for k in range(0, n, CHUNK):
        bits = np.unpackbits(hashes[k:k + CHUNK].view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (long) of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def ball(odd: bool, bits: int = MOST_BITS) -> np.ndarray:
    """The flips that lead from a fingerprint to its variants."""
    if not 0 <= bits <= 3:
        raise ValueError("at most 3 differing bits are supported")
    one = [1 << i for i in range(64)] if bits >= 2 or bits == 1 and not odd else []
    halves = [range(32), range(32, 64)] if bits == 3 and odd else []
    two = [1 << i | 1 << j for half in halves for i, j in combinations(half, 2)]
    return np.array([0, *one, *two], np.uint64)


def linked_in_cell(cell: int, prefix: int, values: np.ndarray, bits: int) -> np.ndarray:
    """Links between the fingerprints that have a variant in common whose leading ``prefix`` bits are ``cell``.

    Whoever shares a variant with a fingerprint at most one flip away from it
    is within three bits of that one, so a star around it links them all.  The
    distance is verified nevertheless.
    """
    shift = np.uint64(64 - prefix)
    variants, owners, near = [], [], []
    parity = np.bitwise_count(values) % 2
    for odd in (0, 1):
        own, flips = values[parity == odd], ball(bool(odd), bits)
        away = (own >> shift) ^ np.uint64(cell)
        heads = flips >> shift
        for head in np.unique(heads):
            part, here = own[away == head], flips[heads == head]
            variants.append((part[:, None] ^ here).ravel())
            owners.append(np.repeat(part, len(here)))
            near.append(np.tile(np.bitwise_count(here) < 2, len(part)))
    variants, owners, near = map(np.concatenate, (variants, owners, near))
    order = np.argsort(variants, kind="stable")
    variants = variants[order]
    first = np.flatnonzero(np.concatenate([[True], variants[1:] != variants[:-1]])[:len(variants)])
    sizes = np.diff(np.append(first, len(variants)))
    shared = np.repeat(sizes > 1, sizes)
    order, sizes = order[shared], sizes[sizes > 1]
    if not len(order):
        return np.zeros((0, 2), np.int64)
    last = np.uint64(2**64 - 1)
    owner, first = owners[order], np.concatenate([[0], np.cumsum(sizes)[:-1]])
    centre = np.repeat(np.minimum.reduceat(np.where(near[order], owner, last), first), sizes)
    linked = (centre != owner) & (np.bitwise_count(centre ^ owner) <= bits)
    return np.unique(np.stack([centre[linked], owner[linked]], 1).view(np.int64), axis=0)


def near_fingerprints(values: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints that differ in at most ``bits`` bits.

    ``values`` has the distinct fingerprints.  The cells get finer until the
    fullest one holds at most ``CELL_FINGERPRINTS`` of them, which bounds a
    task's memory.
    """
    for prefix in (4, 8, 12, 16, 24, 32):
        lead = F.shiftrightunsigned("fingerprint", 64 - prefix)
        fullest = values.groupBy(lead.alias("cell")).count().agg(F.max("count")).first()[0] or 0
        if fullest <= CELL_FINGERPRINTS:
            break
    heads = np.unique(np.concatenate([ball(False, bits), ball(True, bits)]) >> np.uint64(64 - prefix)).tolist()

    def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        own = np.unique(table.column("fingerprint").to_numpy()).view(np.uint64)
        found = linked_in_cell(key[0].as_py(), prefix, own, bits)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    cells = F.explode(F.array(*(lead.bitwiseXOR(F.lit(h).cast("long")) for h in heads)))
    return values.select("fingerprint", cells.alias("cell")).groupBy("cell").applyInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (long), component_id, component (a fingerprint that stands for it).

    Documents are linked when their fingerprints differ in at most ``bits``
    bits; ``component_id`` is the smallest doc_id that links lead to.  Null
    texts count as empty ones, and all texts without words share fingerprint 0.
    A null doc_id takes part but never names a component, so a component that
    has no other ids has a null one.  Repeated rows stay, an empty table gives
    no rows, and other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    found = scratch.keep(fingerprints(docs, words), "fingerprints")
    classes = scratch.keep(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    nodes = connected_components(near_fingerprints(classes.select("fingerprint"), bits), scratch)
    labelled = (classes.join(nodes, F.col("fingerprint") == F.col("node"), "left")
                .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (found.join(labelled.join(ids, "component"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id", "component"))


def keep_one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all its columns.

    Of repeated rows one stays, and so does one of a group that has no ids.
    Rows that share an id but not their group are told apart by their texts.
    """
    mark = "fingerprint" + "_" * max(map(len, docs.columns))  # longer than any column, so it clashes with none

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), words) for t in texts_of(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, mark])

    first = (simhash_groups(docs, words, bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("component", F.col("doc_id").alias("first_id")).agg(F.min("fingerprint").alias("first_fingerprint")))
    marked = docs.mapInArrow(run, StructType([*docs.schema, StructField(mark, LongType())]))
    kept = marked.join(first, (F.col(mark) == F.col("first_fingerprint"))
                       & marked["doc_id"].eqNullSafe(first["first_id"]), "left_semi")
    return kept.dropDuplicates(["doc_id", mark]).select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    return simhash_groups(documents(spark, data_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
