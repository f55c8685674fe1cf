"""Event mix and sales-trend reports."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from basketlens.operators import reports as R

# (time, user, price) of purchases around the reporting period.
TREND = [
    (datetime(2022, 9, 30, 23, 59, 59), 1, "99.00"),
    (datetime(2022, 10, 1, 0, 0, 0), 1, "10.00"),
    (datetime(2022, 10, 1, 9, 0, 0), 1, "20.00"),
    (datetime(2022, 10, 1, 10, 0, 0), 2, "30.00"),
    (datetime(2023, 2, 28, 23, 59, 59), None, "5.00"),
    (datetime(2023, 2, 28, 23, 59, 59, 500000), 3, "99.00"),
]


def trend_events(events_df):
    return events_df([(t, "purchase", 1, Decimal(p), u, None) for t, u, p in TREND]
                     + [(datetime(2022, 10, 2), "Purchase", 1, Decimal("1.00"), 1, None)])


def test_trend_fixture(events_df):
    ev = trend_events(events_df)
    daily = {r["date"]: tuple(r)[1:] for r in R.sales_trend_report(ev).collect()}
    assert daily == {date(2022, 10, 1): (3, Decimal("60.00"), 2, 30.0), date(2023, 2, 28): (1, Decimal("5.00"), 0, None)}
    monthly = sorted((r["month"], r["month_str"], r["price"]) for r in R.monthly_sales(ev).collect())
    assert monthly == [(date(2022, 10, 1), "Oct", Decimal("60.00")), (date(2023, 2, 1), "Feb", Decimal("5.00"))]
    ext = R.purchase_extent(ev).first()
    assert (ext["first_date"], ext["last_date"]) == (date(2022, 10, 1), date(2023, 2, 28))
    assert (ext["min_price"], ext["max_price"]) == (Decimal("5.00"), Decimal("99.00"))


def test_event_mix(events_df):
    ev = trend_events(events_df)
    share = {r["event_type"]: (r["event_count"], r["pct"]) for r in R.event_type_share(ev).collect()}
    assert share["purchase"][0] == 6 and abs(sum(p for _, p in share.values()) - 100) < 1e-9
    ranks = {r["event_type"]: r["rank"] for r in R.rank_event_types(ev).collect()}
    assert ranks == {"purchase": 1, "Purchase": 2}


def test_basket_band(events_df):
    rows = [(datetime(2022, 10, 1), "purchase", 1, Decimal(p), u, None)
            for u, p in [(1, "28.00"), (2, "43.00"), (3, "43.01"), (None, "30.00"), (4, "20.00"), (4, "36.00")]]
    band = sorted(r["user_id"] for r in R.users_in_price_band(events_df(rows)).collect())
    assert band == [1, 2, 4]


def test_session_funnel(events_df):
    day, later = datetime(2022, 10, 1, 23, 59), datetime(2022, 10, 2)
    rows = [(day, "view", "a"), (day, "view", "b"), (later, "purchase", "b"), (day, "purchase", "c"),
            (later, "Purchase", "d"), (later, None, "d"), (later, "cart", "e"), (later, "cart", "e"), (day, "view", None)]
    funnel = R.session_funnel(events_df([(t, kind, 1, Decimal("1.00"), 1, s) for t, kind, s in rows]))
    got = {r["user_session"]: tuple(r)[1:] for r in funnel.collect()}
    first, second = date(2022, 10, 1), date(2022, 10, 2)
    assert got == {
        "a": (first, True, False, False, 0.5), "b": (first, True, False, True, 0.5),
        "c": (first, False, False, True, 0.5),
        "d": (second, False, False, False, None), "e": (second, False, True, False, None),
    }
