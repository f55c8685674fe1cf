"""Near-duplicate vectors against a comparison of all pairs, and the components they form."""

from __future__ import annotations

import numpy as np

from basketlens.llm.components import connected_components
from basketlens.llm.shared import Scratch
from basketlens.llm.vectors import codewords_for, fit_grid, near_vectors


def test_links_and_components(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    vectors = np.concatenate([centres, centres[:10].repeat(12, 0) + 0.15 * rng.standard_normal((120, 16)), centres[:3]])
    x = vectors.astype(np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0]), (905, []),
           (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(got) == len(rows)
    found = {r.vec_id: r for r in got}
    n = np.array([found[i].n_links for i in range(len(x))])
    assert (n <= linked.sum(1)).all() and n.sum() >= 0.9 * linked.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in odd if i is not None)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got if r.vec_id is not None)


def test_components_of_a_long_path(spark):
    order = np.random.default_rng(1).permutation(60).tolist()
    links = [*zip(order[:40], order[1:40]), *zip(order[40:], order[41:]), (5, 5), (None, 1)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test")).collect()}
    assert got == {i: min(part) for part in (order[:40], order[40:]) for i in part}


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_work_grows_with_the_table():
    """Four times the vectors cost far less than sixteen times the comparisons, and barely similar ones still meet."""
    met = []
    for n in (5_000, 20_000):
        rng = np.random.default_rng(5)
        x = rng.standard_normal((n, 64))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        grid = fit_grid(x[:4_096], 0.95, 0.99, codewords_for(n, a_cell=20))
        away = rng.standard_normal(x.shape)
        away -= (away * x).sum(1, keepdims=True) * x
        near = 0.951 * x + (1 - 0.951**2) ** 0.5 * away / np.linalg.norm(away, axis=1, keepdims=True)
        home = grid.home(x)
        row, cells = grid.visits(near)
        assert len(np.unique(row[cells == home[row]])) >= 0.98 * n
        assert (grid.beyond(near, row, cells) <= grid.excess).all()
        first = np.unique(row, return_index=True)[1]
        assert (cells[first] == grid.home(near)).all()
        row, cells = grid.visits(x)
        met.append(np.bincount(home, minlength=len(grid.first) * len(grid.second))[cells].sum())
    assert met[1] <= 7 * met[0]
