"""Enrichment from the product file."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from basketlens.operators.enrich import enrich_events, informative_items, item_dimension
from basketlens.plans.inputs import event_log, item_catalog
from basketlens.schemas import FACT_SCHEMA
from tests.conftest import at


def test_fixture(spark, items_df):
    def event(pid, attrs):
        return (at(0), "view", pid, None, 1, None, *attrs)

    events = spark.createDataFrame([
        event(1, (9, "old", "old")), event(2, (None, None, "old")), event(3, (None, None, None)),
        event(4, (None, None, None)), event(5, (5, "kept", "kept")), event(None, (None, None, None)),
    ], FACT_SCHEMA)
    items = items_df([
        (1, 100, "a.b", "acme"),
        (2, None, None, None), (2, 200, None, None),
        (3, 300, None, "x"), (3, None, "c.d", None),
        (4, None, None, None),
        (None, 600, "e.f", "y"),
    ])
    got = {r["product_id"]: (r["category_id"], r["category_code"], r["brand"])
           for r in enrich_events(events, items).collect()}
    assert got == {1: (100, "a.b", "acme"), 2: (200, None, "old"), 3: (300, None, "x"),
                   4: (None, None, None), 5: (5, "kept", "kept"), None: (None, None, None)}


def test_dimension_takes_whole_rows(items_df):
    items = items_df([(7, 1, None, "b"), (7, None, "x.y", None), (7, 1, None, "b"), (8, None, "", None),
                      (9, None, None, None)])
    dim = {r["product_id"]: tuple(r)[1:] for r in item_dimension(items).collect()}
    assert dim == {7: (1, None, "b"), 8: (None, "", None)}
    assert informative_items(items).count() == 4


def test_row_count_and_revenue_preserved(spark, sf001):
    events, items = event_log(spark, sf001), item_catalog(spark, sf001)
    enriched = enrich_events(events, items)
    def totals(df):
        return df.agg(F.count(F.lit(1)), F.sum("price")).first()
    assert totals(enriched) == totals(events)
    again = enrich_events(enriched, items)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, enriched.collect()))


def test_any_join_gives_the_same_rows(spark, sf001):
    events, items = event_log(spark, sf001), item_catalog(spark, sf001)
    want = Counter(map(tuple, enrich_events(events, items).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert Counter(map(tuple, enrich_events(events, items).collect())) == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
