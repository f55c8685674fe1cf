"""Summary statistics, box plots and histograms."""

from __future__ import annotations

from decimal import Decimal

import pytest


@pytest.fixture
def values(spark):
    def make(xs, name="price", type_="double"):
        cast = (lambda x: None if x is None else Decimal(str(x))) if type_.startswith("decimal") else \
            (lambda x: None if x is None else float(x))
        return spark.createDataFrame([(cast(x),) for x in xs], f"{name} {type_}")
    return make


def test_frequency_monetary_limits(events_df):
    from basketlens.operators.reports import frequency_monetary
    from tests.conftest import at

    rows = []
    for user, count, total in [(1, 40, "224.99"), (2, 40, "225.00"), (3, 41, "10.00")]:
        rows += [(at(i), "purchase", 1, None, user, None) for i in range(count - 1)]
        rows.append((at(count), "purchase", 1, Decimal(total), user, None))
    rows.append((at(0), "purchase", 1, None, 4, None))
    kept = [r["user_id"] for r in frequency_monetary(events_df(rows)).collect()]
    assert kept == [1]
