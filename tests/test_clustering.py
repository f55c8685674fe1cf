"""Scaling and k-means segmentation."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from basketlens.operators import clustering as C
from basketlens.operators.kmeans_cells import cluster_cells, within_cluster_cost

COUNTS = [1, 1, 2, 2, 10, 10, 11, 11]


@pytest.fixture
def purchases(spark):
    return spark.createDataFrame([(i, c) for i, c in enumerate(COUNTS)], "user_id long, purchases long")


def test_zscores(purchases):
    z = [r["purchases_z"] for r in C.standardize(purchases, ["purchases"]).collect()]
    assert np.mean(z) == pytest.approx(0) and np.var(z) == pytest.approx(1)


def test_elbow_fixture(purchases):
    scaled = C.standardize(purchases, ["purchases"], "_z").withColumnRenamed("purchases_z", "z")
    curve = dict(tuple(r) for r in C.elbow_curve(scaled, max_k=6).collect())
    assert curve[1] == pytest.approx(8) and curve[2] == pytest.approx(0.097561, abs=1e-6)
    assert curve[3] == pytest.approx(0.048780, abs=1e-6)
    assert curve[4] == pytest.approx(0) and curve[6] == pytest.approx(0)


def brute_force(x, w, k):
    best = np.inf
    m = len(x)
    for cuts in itertools.combinations(range(1, m), min(k, m) - 1):
        labels = np.zeros(m, dtype=int)
        for c in cuts:
            labels[c:] += 1
        best = min(best, within_cluster_cost(x[:, None], w, labels))
    return best


@pytest.mark.parametrize("seed", range(6))
def test_exact_solver_against_brute_force(seed):
    rng = np.random.default_rng(seed)
    x = np.unique(rng.normal(size=9).round(2))
    w = rng.integers(1, 20, size=len(x)).astype(float)
    shuffled = rng.permutation(len(x))
    for k, (_, cost) in enumerate(cluster_cells(x[shuffled, None], w[shuffled], 5), start=1):
        assert cost == pytest.approx(brute_force(x, w, k), abs=1e-9)


def test_segments_and_profile(purchases):
    scaled = C.standardize(purchases, ["purchases"], "_z").withColumnRenamed("purchases_z", "z")
    assigned = C.assign_clusters(scaled, ["z"], k=2)
    profile = sorted(C.segment_profile(assigned).collect(), key=lambda r: r["rank"])
    assert [r["mean"] for r in profile] == [1.5, 10.5]
    assert [r["users"] for r in profile] == [4, 4] and [r["name"] for r in profile] == ["gold", "inactive"]


def test_five_tier_totals_get_their_own_clusters(spark):
    counts = spark.createDataFrame([("A", "A", 5), ("B", "B", 1), ("C", "L", 9), ("D", "L", 3), ("E", "E", 7)],
                                   "tier string, status string, total long")
    got = {r["tier"]: (r["rank"], r["name"]) for r in C.tier_count_clustering(counts).collect()}
    assert got == {"B": (1, "gold"), "D": (2, "inactive"), "A": (3, "new customer"),
                   "E": (4, "silver"), "C": (5, "platinum")}


def test_several_features(spark):
    rows = [(i, a, b) for i, (a, b) in enumerate([(1, 1.0), (1, 1.2), (2, 0.9), (20, 30.0), (21, 29.0), (22, 31.0)])]
    df = spark.createDataFrame(rows, "user_id long, a long, b double")
    out = C.assign_clusters(C.standardize(df, ["a", "b"]), ["a_z", "b_z"], k=2)
    labels = {r["user_id"]: r["cluster"] for r in out.collect()}
    assert len({labels[0], labels[1], labels[2]}) == 1 and len({labels[3], labels[4], labels[5]}) == 1
    assert labels[0] != labels[3]


def test_cells_split_until_close_values_are_told_apart(spark):
    # One far value makes the first grid far too coarse for the others.
    values = [0.0, 1e-6, 2e-6, 3e-6, 1e6]
    df = spark.createDataFrame([(v,) for v in values for _ in range(50)], "z double")
    curve = {r["k"]: r["wcss"] for r in C.elbow_curve(df, ["z"]).collect()}
    assert len(curve) == 10 and curve[5] == 0 and curve[10] == 0
    assert curve[2] == pytest.approx(50 * 5e-12, rel=1e-3)


def test_continuous_feature_is_within_five_percent_of_the_optimum(spark):
    values = np.sort(np.random.default_rng(1).lognormal(sigma=2.0, size=3000))
    df = spark.createDataFrame([(float(v),) for v in values], "z double")
    best = cluster_cells(values[:, None], np.ones(len(values)), 10)
    for r in C.elbow_curve(df, ["z"]).collect():
        assert best[r["k"] - 1][1] * (1 - 1e-9) <= r["wcss"] <= best[r["k"] - 1][1] * 1.05


def test_elbow_on_count_and_spend(spark):
    two = spark.createDataFrame([(1, 10.0), (1, 10.0), (3, 30.0), (3, 30.0)], "a long, b double")
    curve = [r["wcss"] for r in C.elbow_curve(C.standardize(two, ["a", "b"]), ["a_z", "b_z"]).collect()]
    assert curve == [pytest.approx(8)] + [0.0] * 9
    assert C.elbow_curve(C.standardize(two.limit(0), ["a", "b"]), ["a_z", "b_z"]).collect() == []


def test_clusters_on_two_features_against_many_random_starts(spark):
    rng = np.random.default_rng(5)
    x = np.stack([rng.geometric(0.2, 1500).astype(float), rng.lognormal(1.0, 1.2, 1500)], axis=1)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    df = spark.createDataFrame([tuple(map(float, row)) for row in x], "a double, b double")
    curve = [r["wcss"] for r in C.elbow_curve(df, ["a", "b"]).collect()]
    assert curve == sorted(curve, reverse=True) and curve[0] == pytest.approx(3000)
    for k in (2, 5, 10):
        best = np.inf
        for _ in range(60):
            centres = x[rng.choice(len(x), k, replace=False)]
            for _ in range(40):
                labels = ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
                centres = np.array([x[labels == c].mean(axis=0) if (labels == c).any() else centres[c] for c in range(k)])
            best = min(best, within_cluster_cost(x, np.ones(len(x)), labels))
        assert curve[k - 1] <= best * 1.05
