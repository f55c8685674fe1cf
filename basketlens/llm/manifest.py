"""A Merkle manifest of a table: one digest vouches for all rows, and each row has a proof that it belongs.

Rows become leaves of one tree per group, the groups' digests leaves of one more
tree.  Every two neighbours are hashed into their parent, level by level.

The trees are worked off in time-forward order.  Nodes are labelled by level and
position, and a queue sorted by label hands each digest to the parent that waits
for it.  A shuffle is that queue between stretches of 1,024 neighbouring nodes, a
heap is it within one, so no task ever holds more than one stretch.  A
second sweep runs backwards, from the root to the leaves, and hands down the part
of the proof that all leaves below a node share.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.shared import Scratch
from basketlens.plans.inputs import read_table

# Levels that one task climbs at a time; its stretch has 2**LEVELS nodes.
LEVELS = 10
PROOFS = "tree string, position long, subroot string, proof array<string>"
LEAVES = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 over a row's values, each with its length before it, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def climb(leaves: Sequence[str], height: int) -> list[list[str]]:
    """The first ``height`` levels above ``leaves``, below them the leaves (the last of a level may have no neighbour).

    The queue holds (level, position, digest); its smallest label is always the
    next node whose children are complete.
    """
    levels: list[list[str]] = [[] for _ in range(height + 1)]
    queue = [(0, i, leaf) for i, leaf in enumerate(leaves)]
    while queue:
        level, position, value = heapq.heappop(queue)
        levels[level].append(value)
        last = not queue or queue[0][0] != level
        if level < height and (position % 2 or last):
            heapq.heappush(queue, (level + 1, position // 2, digest(*levels[level][position // 2 * 2:])))
    return levels


def hand_down(levels: list[list[str]]) -> list[list[str]]:
    """Proof of each leaf against the top: its sibling on every level, from the leaf up.

    A sibling on the left is written ``L`` and its digest, one on the right
    ``R`` and its digest, and none as an empty text.
    """
    proofs: list[list[str]] = [[]]
    for level in reversed(levels[:-1]):
        sides = ("" if i ^ 1 >= len(level) else "RL"[i % 2] + level[i ^ 1] for i in range(len(level)))
        proofs = [[side, *proofs[i // 2]] for i, side in enumerate(sides)]
    return proofs


def fold(value: str, proof: Sequence[str]) -> str:
    """The root that follows from a leaf's digest and its proof."""
    for sibling in proof:
        value = digest(sibling[1:], value) if sibling[:1] == "L" else digest(value, sibling[1:])
    return value


def number_rows(df: DataFrame, order: Sequence[str], scratch: Scratch, name: str) -> DataFrame:
    """Add ``position`` (from 0, by ``order``) within each ``tree`` and ``nodes``, the tree's rows.

    Rows are sorted into ranges and written with their place; then only each
    range's count of a tree is summed up, so a tree with most rows is as evenly
    spread as the others.
    """
    placed = (df.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("_place", F.monotonically_increasing_id()))
    placed = scratch.keep(placed, name).withColumn("_range", F.shiftright("_place", 33))
    ranges = placed.groupBy("tree", "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    in_group = Window.partitionBy("tree")  # as many rows as ranges, not as rows
    before = F.coalesce(F.sum("_n").over(in_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("tree", "_range", (before - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(in_group).alias("nodes"))
    return (placed.join(ranges, ["tree", "_range"]).withColumn("position", F.col("_place") + F.col("_shift"))
            .drop("_place", "_range", "_shift"))


def stretch(levels: int) -> Column:
    return F.shiftright("position", levels).alias("stretch")


def climb_stretch(nodes: pa.Table, levels: int) -> list[list[str]]:
    """The levels above the nodes of a stretch (in order): ``levels``, or fewer where their tree ends."""
    height = min(levels, (nodes["nodes"][0].as_py() - 1).bit_length())
    return climb(nodes["digest"].to_pylist(), height)


def tops(nodes: DataFrame, levels: int) -> DataFrame:
    """Every stretch of ``nodes`` (tree, position, nodes, digest) as one node, its top."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        left = -(-table["nodes"][0].as_py() // 2**levels)
        top = climb_stretch(table.sort_by("position"), levels)[-1]
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "nodes": [left], "digest": top})

    return (nodes.select("tree", "position", "nodes", "digest").groupBy("tree", stretch(levels))
            .applyInArrow(run, "tree string, position long, nodes long, digest string"))


def grow(leaves: DataFrame, levels: int, scratch: Scratch, name: str) -> list[DataFrame]:
    """``leaves``, their stretches' tops, the tops of these, and so on until each tree has one node."""
    floors = [leaves, scratch.keep(tops(leaves, levels), f"{name}-1")]
    while (floors[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        floors.append(scratch.keep(tops(floors[-1], levels), f"{name}-{len(floors)}"))
    return floors


def inner_proofs(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Proof of every node of a stretch, and the ``subroot`` that its top brings along."""
    proofs, shared = hand_down(climb_stretch(nodes, levels)), above["proof"][0].as_py()
    return pa.table({"tree": nodes["tree"], "position": nodes["position"],
                     "subroot": pa.array(above["subroot"].to_pylist() * len(nodes), pa.string()),
                     "proof": pa.array([p + shared for p in proofs], pa.list_(pa.string()))})


def leaf_proofs(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Digest of each leaf's proof, and the root that its ``claimed`` digest leads to."""
    proofs, shared = hand_down(climb_stretch(nodes, levels)), above["proof"][0].as_py()
    ends: dict[str, str] = {}  # the way above the stretch, folded once for each digest that sets out on it
    folded = [fold(claimed, proof) for claimed, proof in zip(nodes["claimed"].to_pylist(), proofs)]
    for value in folded:
        if value not in ends:
            ends[value] = fold(value, shared)
    return pa.table({"doc_id": nodes["doc_id"], "leaf": nodes["digest"],
                     "subroot": pa.array(above["subroot"].to_pylist() * len(nodes), pa.string()),
                     "proof_sha256": [digest(*[side[1:] for side in p + shared]) for p in proofs],
                     "folded_root": [ends[value] for value in folded]})


def descend(floor: DataFrame, proofs: DataFrame, levels: int, function: Callable = inner_proofs,
            schema: str = PROOFS) -> DataFrame:
    """Hand the ``proofs`` of the floor above down to the nodes of ``floor``, a stretch at a time."""
    return (floor.groupBy("tree", stretch(levels)).cogroup(proofs.groupBy("tree", "position"))
            .applyInArrow(lambda nodes, above: function(nodes.sort_by("position"), above, levels), schema))


def verified_rows(rows: DataFrame, scratch: Scratch, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``rows`` (doc_id, lang, leaf, claimed): their trees, roots and proofs.

    ``leaf`` is a row's digest and ``claimed`` the one to be verified.  Rows of
    one ``lang``, null one too, make a tree, ordered by doc_id (null first) and
    then by digest, so repeated rows and ids are leaves of their own.
    ``verified`` says whether ``claimed`` and the row's proof lead to the root.
    Other columns are ignored, and an empty table gives no rows.
    """
    # Names under which null comes first and the others keep their order.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree")
    leaves = number_rows(rows.select(tree, "doc_id", F.col("leaf").alias("digest"), "claimed"),
                         ["doc_id", "digest", "claimed"], scratch, "leaves")
    floors = grow(leaves, levels, scratch, "tops")
    subroots = floors[-1].select(F.lit("all").alias("tree"), F.col("tree").alias("of"), "digest")
    subroots = number_rows(subroots, ["of"], scratch, "subroots")
    upper = grow(subroots, levels, scratch, "upper-tops")
    root = next((row[0] for row in upper[-1].select("digest").take(1)), None)

    proofs = upper[-1].select("tree", "position", F.lit("").alias("subroot"), F.array().cast("array<string>").alias("proof"))
    for floor in reversed(upper[:-1]):
        proofs = descend(floor, proofs, levels)
    proofs = subroots.join(proofs.select("position", "proof"), "position").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "proof")
    proofs = scratch.keep(proofs, "subroot-proofs")
    for floor in reversed(floors[1:-1]):
        proofs = descend(floor, proofs, levels)
    out = descend(leaves, proofs, levels, leaf_proofs, LEAVES)
    return out.select("doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
                      (F.col("folded_root") == F.lit(root)).alias("verified"))


def document_manifest(spark: SparkSession, data_dir: str, levels: int = LEVELS) -> DataFrame:
    """Manifest of ``documents``, and a drill: every seventh row, by a checksum of its id, is verified with a changed length."""
    docs = read_table(spark, data_dir, "documents").select(*FIELDS)
    changed = {"n_chars": F.col("n_chars").cast("decimal(20,0)") + 1}
    drill = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaf = row_digest(*[F.col(c) for c in FIELDS])
    claimed = F.when(drill, row_digest(*[changed.get(c, F.col(c)) for c in FIELDS])).otherwise(leaf)
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), claimed.alias("claimed"))
    return verified_rows(rows, Scratch(spark, "manifest"), levels)
