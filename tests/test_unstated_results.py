"""Queries whose result SQL cannot state exactly, checked against brute force."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest

from basketlens.operators import clustering, reports
from basketlens.operators.kmeans_cells import within_cluster_cost
from basketlens.plans.inputs import event_log


@pytest.fixture(scope="module")
def events(spark, sf001):
    return event_log(spark, sf001)


def brute_force_cost(x, w, k):
    """Least within-cluster cost over every split of the sorted values into k runs."""
    m = len(x)
    best = np.inf
    for cuts in itertools.combinations(range(1, m), min(k, m) - 1):
        labels = np.zeros(m, dtype=int)
        for c in cuts:
            labels[c:] += 1
        best = min(best, within_cluster_cost(x[:, None], w, labels))
    return best


def test_kmeans_segments(events):
    scaled = {r["user_id"]: (r["purchases"], r["z"]) for r in clustering.standardize_purchase_counts(events).collect()}
    segs = clustering.kmeans_segments(events).collect()
    assert {r["user_id"] for r in segs} == set(scaled)
    by_purchases = defaultdict(set)
    members = defaultdict(list)
    for r in segs:
        by_purchases[r["purchases"]].add(r["cluster"])
        members[r["cluster"]].append(scaled[r["user_id"]][1])
    assert all(len(c) == 1 for c in by_purchases.values())
    assert len(members) == min(5, len(by_purchases))
    means = {c: np.mean(v) for c, v in members.items()}
    for c, zs in members.items():
        for z in zs:
            assert all((z - means[c]) ** 2 <= (z - m) ** 2 + 1e-12 for m in means.values())
    cost = sum(((np.array(v) - means[c]) ** 2).sum() for c, v in members.items())
    values = sorted({z for _, z in scaled.values()})
    weights = np.array([sum(1 for _, z in scaled.values() if z == v) for v in values], dtype=float)
    # Brute force over splits of the (few) distinct values is exact.
    if len(values) <= 30:
        assert cost <= brute_force_cost(np.array(values), weights, 5) * 1.05 + 1e-9


def test_segment_profile_follows_the_assignment(events):
    assigned = clustering.kmeans_segments(events)
    profile = {r["cluster"]: r for r in clustering.segment_profile(assigned).collect()}
    rows = assigned.collect()
    for c, r in profile.items():
        mine = [x["purchases"] for x in rows if x["cluster"] == c]
        assert r["users"] == len(mine) and r["mean"] == pytest.approx(np.mean(mine))
        assert r["rank"] == 1 + sum(1 for o in profile.values() if o["mean"] < r["mean"])
        assert r["name"] == clustering.SEGMENT_NAMES[r["rank"] - 1]


def test_rfm_segments_cover_every_buyer(events):
    buyers = {r["user_id"] for r in reports.purchases_per_user(events).collect()}
    segs = clustering.rfm_kmeans_segments(events).collect()
    assert {r["user_id"] for r in segs} == buyers
    assert 1 < len({r["cluster"] for r in segs}) <= 5
