"""Distinct buyers of brands over any days, from small daily summaries.

A summary is a HyperLogLog sketch of one brand's buyers on one day.  Sketches of
several days and brands unite into one, so a buyer who comes back counts once,
and no purchase has to be read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.filters import filter_event_type

REACH_DAYS = 30
# 2**12 registers: a standard error of 1.6 %, in at most 4 KB a summary.
SKETCH_BITS = 12


def product_brands(items: DataFrame) -> DataFrame:
    """product_id and brand of every product with a brand; of several names the first in text order."""
    return items.where("product_id is not null and brand is not null").groupBy("product_id").agg(F.min("brand").alias("brand"))


def daily_brand_buyers(events: DataFrame, items: DataFrame) -> DataFrame:
    """One row per brand and day with purchases: date, brand, purchases and buyers (a sketch)."""
    bought = filter_event_type(events).where("user_id is not null").select("event_time", "product_id", "user_id")
    return (bought.join(product_brands(items), "product_id").groupBy(F.to_date("event_time").alias("date"), "brand")
            .agg(F.count("*").alias("purchases"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("buyers")))


def buyers_between(summaries: DataFrame, first: str, last: str, brands: Sequence[str] | None = None) -> DataFrame:
    """One row: purchases and estimated buyers of ``brands`` (all by default) from ``first`` to ``last``, both dates included."""
    chosen = summaries.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    if brands is not None:
        chosen = chosen.where(F.col("brand").isin(*brands))
    return chosen.agg(F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"),
                      F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).alias("buyers_estimate"))


def brand_reach(summaries: DataFrame, days: int = REACH_DAYS) -> DataFrame:
    """Purchases and estimated buyers of each brand in the ``days`` days up to each date that has any."""
    last = summaries.agg(F.max("date").alias("_last"))
    ends = F.explode(F.sequence("date", F.least(F.date_add("date", days - 1), "_last")))
    return (summaries.crossJoin(F.broadcast(last)).select("brand", "purchases", "buyers", ends.alias("date"))
            .groupBy("brand", "date").agg(F.sum("purchases").alias("purchases"),
                                          F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate")))
