"""The demand forecast on made-up sales, and against simpler forecasts on the shop's events."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketlens.operators.demand import demand_forecast
from basketlens.plans.inputs import event_log

END = datetime(2023, 3, 1)


def sale(days_before: float, product: int | None, kind: str | None = "purchase"):
    return END - timedelta(days=days_before), kind, product, Decimal("1.00"), None, None


def test_beats_the_sales_of_the_period_before(spark, data_root):
    events = event_log(spark, f"{data_root}/sf0.1")
    rows = {r.product_id: r for r in demand_forecast(events).collect()}
    end = events.agg(F.max("event_time")).first()[0].date()
    age = F.date_diff(F.lit(end), "event_time")
    sales = events.where("event_type = 'purchase' and product_id is not null").groupBy("product_id").agg(
        F.count(F.when(age > 0, 1)), F.count(F.when(age.between(1, 28), 1)), F.count(F.when(age.between(29, 56), 1))).collect()
    sold = {product: (last, before) for product, ever, last, before in sales if ever}
    assert {p: r.sold for p, r in rows.items()} == {p: last for p, (last, _) in sold.items()}
    assert all(r.forecast >= 0 and r.next_forecast >= 0 for r in rows.values())
    error = sum(abs(r.forecast - r.sold) for r in rows.values())
    assert error < 0.9 * sum(abs(before - last) for last, before in sold.values())


def test_knows_nothing_of_the_days_it_forecasts(spark, sf001):
    events = event_log(spark, sf001)
    latest = events.agg(F.max("event_time")).first()[0]
    cut = datetime.combine(latest.date(), datetime.min.time()) - timedelta(days=28)
    # Made up for the test: all later sales are of one product, and ten times as many.
    later = events.where(F.col("event_time") >= F.lit(cut)).withColumn("product_id", F.lit(4223168)).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(10)))).drop("copy")
    changed = {r.product_id: r.forecast for r in demand_forecast(events.where(F.col("event_time") < F.lit(cut)).union(later)).collect()}
    forecast = {r.product_id: r.forecast for r in demand_forecast(events).collect()}
    assert len(changed) > 300
    assert all(value == pytest.approx(forecast[product], rel=1e-9) for product, value in changed.items())


def test_steady_sales_go_on(events_df):
    rows = [sale(day + 0.5, product) for day in range(140) for product in (1, 1, 1, 2)]
    rows += [sale(-0.5, 3), sale(5, None), sale(5, 4, "view"), sale(5, 5, "Purchase"), sale(5, 6, None)]
    got = {r.product_id: r for r in demand_forecast(events_df(rows)).collect()}
    assert set(got) == {1, 2}
    for product, units in ((1, 84), (2, 28)):
        assert got[product].sold == units
        assert got[product].forecast == pytest.approx(units, abs=1)
        assert got[product].next_forecast == pytest.approx(units, abs=1)


def test_new_and_empty_shops(events_df):
    got = {r.product_id: tuple(r)[1:] for r in demand_forecast(events_df([sale(0, 9), sale(3, 1), sale(3, 1), sale(2, 2)])).collect()}
    assert {p: r[:2] for p, r in got.items()} == {1: (2, 0.0), 2: (1, 0.0)}
    assert sum(r[2] for r in got.values()) == pytest.approx(3)
    old = demand_forecast(events_df([sale(-0.5, 1, "view"), sale(100, 1)])).collect()  # nothing sold lately
    assert [tuple(r) for r in old] == [(1, 0, 0.0, 0.0)]
    assert demand_forecast(events_df([sale(0, 1)])).count() == 0
    assert demand_forecast(events_df([])).count() == 0
