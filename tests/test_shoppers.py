"""Carts, cohorts, baskets and the return forecast on small rows, and the reports over the built fact table."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from basketlens.operators import baskets, reports, shoppers
from basketlens.plans import warehouse
from basketlens.plans.inputs import event_log
from tests.conftest import at


def test_carts_left_open(events_df):
    moves = [(0, "cart", 1, 7), (300, "remove_from_cart", 1, 7), (600, "cart", 1, 7),  # put back in
             (0, "cart", 2, 7), (5, "purchase", 2, 7), (0, "cart", 3, 7), (0, "remove_from_cart", 3, 7),
             (9, "cart", 4, None), (9, "cart", None, 7), (9, "view", 5, 7), (9, "purchase", 1, 8), (10, "CART", 6, 7)]
    rows = [(at(s), kind, product, Decimal(1), user, "s") for s, kind, product, user in moves]
    found = shoppers.abandoned_carts(events_df(rows + rows[:3])).collect()
    assert [tuple(r) for r in found] == [(7, 1, at(600))]


def test_cohorts(events_df):
    buys = [(1, datetime(2022, 10, 31)), (1, datetime(2022, 11, 1)), (1, datetime(2022, 11, 2)), (2, datetime(2022, 10, 3)),
            (3, datetime(2022, 12, 5)), (3, datetime(2023, 2, 1)), (None, datetime(2022, 10, 1))]
    rows = [(t, "purchase", 1, None, user, None) for user, t in buys]
    october, december = date(2022, 10, 1), date(2022, 12, 1)
    assert sorted(tuple(r) for r in shoppers.cohort_retention(events_df(rows)).collect()) == [
        (october, 0, 2, 1.0), (october, 1, 1, 0.5), (december, 0, 1, 1.0), (december, 2, 1, 1.0)]


def test_products_in_one_basket(events_df):
    held = {"a": [1, 2, 2], "b": [3, 1, 2], "c": [1], "d": [4], None: [1, 4]}
    rows = [(at(0), "purchase", p, None, 1, s) for s, products in held.items() for p in [*products, None]]
    found = sorted(tuple(r) for r in baskets.products_bought_together(events_df(rows)).collect())
    assert found == [(1, 2, 2, pytest.approx(4 / 3)), (1, 3, 1, pytest.approx(4 / 3)), (2, 3, 1, 2.0)]


def test_forecast_ranks_and_is_calibrated(spark, sf001):
    rows = shoppers.return_forecast(event_log(spark, sf001)).collect()
    share = sum(r.returned for r in rows) / len(rows)
    error = sum((r.score - r.returned) ** 2 for r in rows) / len(rows)
    assert len(rows) > 1000 and error < share * (1 - share)

    def auc(score) -> float:
        back, gone = ([score(r) for r in rows if r.returned == x] for x in (True, False))
        return sum((a > b) + (a == b) / 2 for a in back for b in gone) / len(back) / len(gone)

    assert auc(lambda r: r.score) > auc(lambda r: r.last_time) - 0.01


def test_forecast_knows_nothing_of_the_days_it_forecasts(spark, sf001):
    events = event_log(spark, sf001)
    latest = events.agg({"event_time": "max"}).first()[0]
    seen = events.where(events.event_time <= latest - timedelta(days=30))
    last = spark.createDataFrame([(latest, "view", 1, None, None, None)], events.schema)
    scores = [{r.user_id: r.score for r in shoppers.return_forecast(e).collect()} for e in (events, seen.union(last))]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_forecast_of_short_and_empty_tables(events_df):
    rows = [(at(0), "view", 1, None, 1, None), (at(40 * 86400), "view", 1, None, 2, None)]
    assert [tuple(r) for r in shoppers.return_forecast(events_df(rows)).collect()] == [(1, at(0), False, 0.5)]
    assert shoppers.return_forecast(events_df([])).count() == 0


def test_reports_come_from_the_fact_table(spark, sf001):
    first = sorted(warehouse.refresh_reports_job(spark, sf001).collect())
    again = warehouse.refresh_reports_job(spark, sf001)
    wh = warehouse.warehouse_for(spark, sf001)
    fact = wh.table(warehouse.FACT_TABLE)
    assert sum(r.purchases for r in first) == reports.period_purchases(fact).count() > 0
    assert [r[:2] for r in first] == [r[:2] for r in sorted(again.collect())]
    assert sorted(again.collect()) == sorted(reports.sales_trend_report(fact).collect())
    assert sorted(wh.table("monthly_sales").collect()) == sorted(reports.monthly_sales(fact).collect())
    for name in ("event_type_share", "describe_prices", "frequency_monetary", "elbow_curve", "tier_counts"):
        assert wh.table(name).count() > 0
