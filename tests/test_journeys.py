"""Paths, reach and recommendations on made-up shoppers, and against brute force on the shop's events."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from basketlens.operators import brands, paths, prices, recommend, segments, visits
from basketlens.plans import warehouse
from basketlens.plans.inputs import event_log, item_catalog
from tests.conftest import at


def bought(*moments):
    """Purchases as (shopper, hour, product)."""
    return [(at(3600 * hour), "purchase", product, None, shopper, None) for shopper, hour, product in moments]


def test_paths_of_three_shoppers(events_df, items_df):
    items = items_df([(1, None, "a.x", None), (1, None, "b", None), (2, None, "b", None), (3, None, "c.y.z", None),
                      (4, None, None, "brand"), (None, None, "d", None)])
    rows = bought((7, 1, 1), (7, 2, 2), (7, 3, 1), (8, 1, 1), (8, 1, 2), (8, 5, 1), (9, 1, 3), (9, 2, 4), (None, 1, 1))
    got = {r.path: (r.shoppers, r.share) for r in paths.category_paths(events_df(rows + rows[:2]), items).collect()}
    assert got == {"a > b": (1, pytest.approx(1 / 3)), "b > a": (2, pytest.approx(2 / 3)), "a > b > a": (1, pytest.approx(1 / 3))}
    assert paths.category_paths(events_df([]), items).count() == 0


def test_common_paths_equal_brute_force(spark, sf001):
    events, items = event_log(spark, sf001), item_catalog(spark, sf001)
    rows = (events.where("event_type = 'purchase' and user_id is not null")
            .join(paths.product_categories(items), "product_id").select("user_id", "event_time", "category").collect())
    histories = defaultdict(lambda: defaultdict(set))
    for r in rows:
        histories[r.user_id][r.event_time].add(r.category)
    histories = [[at_once for _, at_once in sorted(h.items())] for h in histories.values()]

    def follows(history, path):
        done = 0
        for at_once in history:
            done += done < len(path) and path[done] in at_once
        return done == len(path)

    found = {tuple(r.path.split(" > ")): r.shoppers for r in paths.category_paths(events, items).collect()}
    assert found and all(n == sum(follows(h, path) for h in histories) for path, n in found.items())
    # Every way to lengthen a common path (or one category) is common itself or too rare.
    categories = sorted({c for h in histories for at_once in h for c in at_once})
    for path in [*found, *[(c,) for c in categories]]:
        for c in categories:
            if c != path[-1] and (*path, c) not in found:
                assert sum(follows(h, (*path, c)) for h in histories) < 0.01 * len(histories)


def test_brand_reach(spark, sf001):
    events, items = event_log(spark, sf001), item_catalog(spark, sf001)
    rows = (events.where("event_type = 'purchase' and user_id is not null").join(brands.product_brands(items), "product_id")
            .selectExpr("brand", "cast(event_time as date) as date", "user_id").collect())
    days = defaultdict(list)
    for r in rows:
        days[r.brand, r.date].append(r.user_id)
    last, want = max(r.date for r in rows), defaultdict(list)
    for (brand, day), buyers in days.items():
        for n in range(30):
            if day + timedelta(days=n) <= last:
                want[brand, day + timedelta(days=n)] += buyers
    got = {(r.brand, r.date): (r.purchases, r.buyers_estimate) for r in warehouse.brand_reach_job(spark, sf001).collect()}
    assert {k: n for k, (n, _) in got.items()} == {k: len(buyers) for k, buyers in want.items()}
    assert all(abs(estimate - len(set(want[k]))) <= 0.05 * len(set(want[k])) for k, (_, estimate) in got.items())

    stored = warehouse.warehouse_for(spark, sf001).table(warehouse.BRAND_BUYERS_TABLE)
    names = sorted({r.brand for r in rows})[:5]
    asked = [r for r in rows if r.brand in names and datetime(2022, 11, 5).date() <= r.date <= datetime(2022, 12, 31).date()]
    purchases, buyers = brands.buyers_between(stored, "2022-11-05", "2022-12-31", names).first()
    assert purchases == len(asked) and abs(buyers - len({r.user_id for r in asked})) <= 0.05 * len(asked)
    assert tuple(brands.buyers_between(stored, "2022-11-05", "2022-12-31", ["no such brand"]).first()) == (0, 0)


def test_recommendations_keep_to_a_shopper_s_group(events_df):
    rng, rows = random.Random(2), []
    for shopper in range(200):
        for _ in range(rng.randint(5, 20)):
            kind = rng.choice(["view", "view", "cart", "purchase"])
            rows.append((at(rng.random() * 100 * 86400), kind, shopper % 2 * 1000 + rng.randrange(60), None, shopper, None))
    rows += [(at(0), "view", None, None, 500, None), (at(130 * 86400), "view", 5, None, None, None)]
    got = recommend.recommend_products(events_df(rows)).collect()
    owned = {(user, product) for _, kind, product, _, user, _ in rows if kind == "purchase"}
    assert sorted((r.user_id, r["rank"]) for r in got) == [(u, k) for u in [*range(200), 500] for k in range(1, 11)]
    assert len({(r.user_id, r.product_id) for r in got}) == len(got)
    assert not any((r.user_id, r.product_id) in owned or r.bought for r in got)
    assert sum(r.product_id // 1000 == r.user_id % 2 for r in got if r.user_id < 200) > 0.9 * 2000


def test_best_products_are_found_without_scoring_all(monkeypatch):
    # Made-up tastes of 60 shoppers and 20,000 products.
    rng = np.random.default_rng(5)
    vectors, count = np.abs(rng.normal(size=(20_000, 4))) * (rng.random((20_000, 4)) < 0.7), 20_000
    tastes = recommend.Tastes(np.arange(count), vectors, np.maximum(vectors @ np.ones(4), 1e-9), rng.zipf(1.5, count) % 500 * 1.0)
    shoppers = rng.normal(size=(60, 4)) + 0.5
    shoppers[7] = 0
    owned = [rng.choice(count, i, replace=False) for i in range(60)]
    asked, scores = [], recommend.Ranking.scores
    monkeypatch.setattr(recommend.Ranking, "scores", lambda self, s, places: asked.append(places.size) or scores(self, s, places))
    for power in recommend.POWERS:
        want = power * np.log(np.maximum(shoppers @ vectors.T / tastes.usual, recommend.LEAST_FIT)) + np.log(tastes.purchases + 0.5)
        for row, places in zip(want, owned):
            row[places] = -np.inf
        got = recommend.Ranking(tastes, power).best(shoppers, owned)
        assert [g.tolist() for g in got] == np.argsort(-want, axis=1, kind="stable")[:, :10].tolist()
    assert sum(asked) < 0.1 * 2 * 60 * count


def test_recommendations_of_a_small_shop(events_df):
    rows = bought((1, 0, 10), (1, 0, 11), (2, 0, 11), (2, 40 * 24, 10), (3, 40 * 24, 10))
    got = recommend.recommend_products(events_df(rows)).collect()
    assert [tuple(r) for r in got] == [(2, 1, 10, True)]
    assert recommend.recommend_products(events_df([])).count() == 0


def test_prices_over_time(events_df):
    seen = [(0, "view", "5.00"), (1, "view", "5.00"), (2, "cart", "4.00"), (2, "view", "4.50"), (30, "view", "5.00"), (31, "view", "0")]
    rows = [(at(3600 * hour), kind, 1, price, 7, None) for hour, kind, price in seen]
    rows += [(at(3600 * 31), "purchase", 1, "4.00", user, None) for user in (7, 7, 8, None)]
    rows = [(t, kind, product, Decimal(price), user, s) for t, kind, product, price, user, s in rows]
    history = sorted(map(tuple, prices.price_history(events_df(rows + rows[:3])).collect()), key=lambda r: r[2])
    hours = [0, 2, 30, 31]
    assert [(float(p), start, end) for _, p, start, end in history] == [
        (price, at(3600 * a), b and at(3600 * b)) for price, a, b in zip((5, 4, 5, 4), hours, [*hours[1:], None])]
    changes = prices.price_since_last_view(events_df(rows + rows[:3])).collect()
    assert sorted((r.user_id or 0, r.viewed_at, r.price_change) for r in changes if r.user_id == 7) == [
        (7, at(3600 * 31), 4)] * 2
    assert [r.viewed_at for r in changes if r.user_id != 7] == [None, None]


def test_sessions_of_one_visit(events_df):
    minutes = [(0, None), (20, "S"), (50, None), (81, None), (81, None)]
    rows = [(at(60 * m), "view", 1, None, 7, s) for m, s in minutes] + [(at(0), "view", 1, None, None, None)]
    got = sorted((r.event_time, r.user_id is None, r.session_id) for r in visits.rebuild_sessions(events_df(rows)).collect())
    new = "7 2022-10-01 01:21:00.000000"
    assert [s for _, _, s in got] == ["S", None, "S", "S", new, new]


def test_lapse_curve_counts_those_still_active(events_df):
    day = 86400
    spans = [(1, 0, 0), (2, 0, 2), (3, 8, 95), (4, 5, 95)]
    rows = [(at(t * day), "view", 1, None, user, None) for user, *times in spans for t in times]
    rows.append((at(100 * day), "view", 1, None, None, None))
    got = sorted(tuple(r) for r in segments.lapse_curve(events_df(rows)).collect())
    assert got == [(0, 4, 1, 0.75), (2, 3, 1, 0.5), (5, 1, 0, 0.5)]
