"""Lifecycle tiers, tier counts and the shopper profile."""

from __future__ import annotations

from datetime import datetime

from basketlens.operators import segments as S
from tests.conftest import days_ago

T = datetime(2023, 2, 28, 12)
# (user, first, last) in days before the latest event.
SPANS = [(1, 29, 0), (2, 30, 0), (3, 100, 30), (4, 100, 60), (5, 100, 90)]
WANT = {1: "New customer", 2: "Platino", 3: "Oro", 4: "Plata", 5: "Inactive customer"}


def fixture_events(events_df):
    rows = []
    for user, first, last in SPANS:
        rows += [(days_ago(T, first), "view", 1, None, user, None), (days_ago(T, last), "view", 1, None, user, None)]
    return events_df(rows)


def test_tier_fixture(events_df):
    tiers = {r["user_id"]: r["status"] for r in S.lifecycle_tiers(fixture_events(events_df)).collect()}
    assert tiers == WANT


def test_counts_and_totals(events_df):
    counts = S.tier_counts(S.lifecycle_tiers(fixture_events(events_df)))
    assert sorted(tuple(r) for r in counts.collect()) == sorted(
        [("New customer", "New customer", 1), ("Platino", "Loyal customer", 1), ("Oro", "Loyal customer", 1),
         ("Plata", "Loyal customer", 1), ("Inactive customer", "Inactive customer", 1)])
    totals = {r["status"]: r["total"] for r in S.status_totals(counts).collect()}
    assert totals == {"New customer": 1, "Loyal customer": 3, "Inactive customer": 1}


def test_profile(events_df):
    from tests.conftest import at

    from decimal import Decimal

    rows = [(at(0), "purchase", 1, Decimal("10.00"), 1, None), (at(10), "purchase", 1, None, 1, None),
            (at(20), "view", 1, Decimal("3.00"), 1, None), (at(30), "view", 1, Decimal("3.00"), 2, None),
            (at(40), "view", 1, Decimal("3.00"), None, None)]
    got = {r["user_id"]: r for r in S.customer_profile(events_df(rows)).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["events"], got[1]["purchases"], float(got[1]["total_spending"]), got[1]["avg_price"]) == (3, 2, 10.0, 10.0)
    assert (got[2]["purchases"], got[2]["total_spending"], got[2]["avg_price"]) == (0, None, None)
    assert got[2]["status"] == "New customer"


def test_tier_edges_at_microsecond_precision(events_df):
    from datetime import timedelta

    just_inside = T - timedelta(days=30) + timedelta(microseconds=1)
    edge = T - timedelta(days=30)
    rows = [(T, "view", 1, None, 9, None),
            (just_inside, "view", 1, None, 1, None), (T, "view", 1, None, 1, None),
            (edge, "view", 1, None, 2, None), (T, "view", 1, None, 2, None),
            (T - timedelta(days=100), "view", 1, None, 3, None), (T - timedelta(days=90), "view", 1, None, 3, None),
            (T - timedelta(days=100), "view", 1, None, 4, None),
            (T - timedelta(days=90) + timedelta(microseconds=1), "view", 1, None, 4, None)]
    tiers = {r["user_id"]: r["status"] for r in S.lifecycle_tiers(events_df(rows)).collect()}
    assert tiers[1] == "New customer" and tiers[2] == "Platino"
    assert tiers[3] == "Inactive customer" and tiers[4] == "Plata"
