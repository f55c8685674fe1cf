"""Laws the jobs keep on the real tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from basketlens.operators import dedupe, enrich
from basketlens.plans import warehouse as W
from basketlens.plans.inputs import event_log, item_catalog


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_dedupe_and_enrich_is_a_fixed_point(spark, sf001):
    fact = W.dedupe_and_enrich_job(spark, sf001)
    items = item_catalog(spark, sf001)
    again = enrich.enrich_events(dedupe.dedupe_events(fact), items)
    assert bag(again) == bag(fact)
    deduped = dedupe.dedupe_events(event_log(spark, sf001))
    totals = [df.agg(F.count(F.lit(1)), F.sum("price")).first() for df in (fact, deduped)]
    assert totals[0] == totals[1]


def test_scaled_counts_have_unit_variance(spark, sf001):
    from basketlens.operators.clustering import standardize_purchase_counts

    row = standardize_purchase_counts(event_log(spark, sf001)).agg(F.avg("z"), F.var_pop("z")).first()
    assert abs(row[0]) < 1e-9 and abs(row[1] - 1) < 1e-9
