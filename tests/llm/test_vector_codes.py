"""Vector codes against a plain k-means in whole numbers, on vectors made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np

from basketlens.llm.vector_codes import EntrySearch, embedding_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and the codebooks' text by comparing every part with every entry."""
    x = np.floor(np.array([v for _, v, _, _ in sorted(rows, key=lambda r: r[0])], np.float32).astype(float) * 4096)
    x = x.astype(np.int64).reshape(len(rows), parts, -1).transpose(1, 0, 2)
    books = x[:, :entries].copy()
    distances = lambda: ((x[:, :, None] - books[:, None]) ** 2).sum(3)
    for _ in range(rounds):
        nearest = distances().argmin(2)
        for p in range(parts):
            for e in set(nearest[p]):
                own = x[p][nearest[p] == e]
                books[p, e] = own.sum(0) // len(own)
    return distances().argmin(2).T, distances().min(2).sum(0), ",".join(map(str, books.ravel()))


def test_codes_equal_plain_ones(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = (rng.integers(-3, 4, (300, 16)) / 4).tolist()  # coarse values, so that distances tie
    good = [(i * 3, v, [None, 1, 2][i % 3], "x") for i, v in enumerate(vectors)]
    odd = [(1, None, 1, "x"), (2, [None] * 16, 1, "x"), (4, [float("nan")] * 16, None, "x"), (5, [float("-inf")] * 16, 2, "x"),
           (7, [], 2, "x")]
    rows = good + odd
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(embedding_codes(spark, str(tmp_path)).collect())
    codes, errors, books = plain_codes(good)
    by_label = {label: int(sum(e for e, r in zip(errors, good) if r[2] == label)) for label in (None, 1, 2)}
    digest = hashlib.sha256(books.encode()).hexdigest()
    assert [tuple(r) for r in got] == [
        (r[0], bytes(c.tolist()).hex(), int(e), by_label[r[2]], digest) for r, c, e in zip(good, codes, errors)]


def test_fewer_vectors_than_entries_and_none(spark, tmp_path):
    row = (1, [0.5] * 8, None, None)
    for name, rows in (("few", [row, row]), ("none", []), ("unusable", [(1, None, None, None)])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    assert [(r.code, r.error) for r in embedding_codes(spark, f"{tmp_path}/few").collect()] == [("00" * 8, 0)] * 2
    assert embedding_codes(spark, f"{tmp_path}/none").count() == embedding_codes(spark, f"{tmp_path}/unusable").count() == 0


def test_search_is_exact_for_any_number_of_entries():
    rng = np.random.default_rng(6)
    for entries, size in ((1, 5), (2, 3), (16, 10**6), (64, 2**27)):
        book, points = rng.integers(-size, size, (entries, 8)), rng.integers(-size, size, (500, 8))
        index, distance = EntrySearch(book).nearest(points)
        all_distances = ((points[:, None] - book) ** 2).sum(2)
        assert (index == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()
