"""The Merkle manifest against trees built level by level, on rows made up for the test."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from basketlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and for each leaf its place among its siblings and these, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            pair = nodes[i // 2 * 2:i // 2 * 2 + 2]
            proofs[leaf].append((i % 2, [n for k, n in enumerate(pair) if k != i % 2]))
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], proofs


def plain_manifest(rows):
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0], row_digest(*r[:5])))
        trees[lang] = own, *plain_tree([row_digest(*r[:5]) for r in own])
    root, upper = plain_tree([trees[lang][1] for lang in langs])
    for lang, above in zip(langs, upper):
        own, subroot, proofs = trees[lang]
        for r, proof in zip(own, proofs):
            leaf = row_digest(*r[:5])
            drill = zlib.crc32(str(r[0]).encode()) % 7 == 0 and r[3] is not None
            folded = row_digest(*r[:3], r[3] + 1, r[4]) if drill else leaf
            for place, siblings in proof + above:
                folded = digest(*siblings[:place], folded, *siblings[place:])
            yield (r[0], leaf, subroot, root, digest(*[s for _, two in proof + above for s in two]), folded, folded == root)


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_manifest_equals_plain_trees(spark, tmp_path, levels):
    langs = ["en"] * 60 + ["de"] * 17 + [None] * 5 + ["", "ö", "z", "en "]
    rows = [(i * 5 % 87, f"s{i % 3}", lang, i if i % 4 else None, "long é " * 3000 if i == 7 else f"text {i}", "clash")
            for i, lang in enumerate(langs)]
    rows += [rows[0], (90, None, None, None, None, None), (91, "", "en", 2**63 - 1, "", None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in manifest.document_manifest(spark, str(tmp_path), levels).collect())
    assert got == sorted(plain_manifest(rows))
    assert {verified for *_, verified in got} == {True, False}


@pytest.mark.parametrize("rows", [[], [(1, "s", "en", 3, "abc", None)], [(None, None, None, None, None, None)] * 2])
def test_hardly_any_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.document_manifest(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and all(r.folded_root == r.root or r.doc_id is not None for r in got)
    if len(rows) == 1:
        assert got[0].leaf == got[0].subroot == got[0].root and got[0].proof_sha256 == digest()
