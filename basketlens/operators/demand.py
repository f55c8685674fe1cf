"""How many units of each product will sell in the coming weeks, for restocking.

A forecast has two parts: what the whole shop will sell, from its last two
periods, and each product's share of that.  A share comes from all earlier
sales, where recent ones count more.  Part of a product's first sale is taken for
chance and spread over all products, which hardly touches those sold often.  How
fast sales age, how large that part is and whether growth goes on is what would
have foretold the last known period best.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from basketlens.operators.filters import filter_event_type

FORECAST_DAYS = 28
# Days after which a sale counts half, the part of a first sale taken for chance, and how much of the last growth goes on.
HALF_LIVES = (14, 28, 56, 112)
CHANCES = (0.2, 0.4, 0.6, 0.8)
GROWTH = (0.0, 0.5, 1.0)


class Settings(NamedTuple):
    half_life: int = 56
    chance: float = 0.6
    growth: float = 0.0


def product_sales(events: DataFrame, end: Column, days: int) -> DataFrame:
    """One row per product sold before ``end``: ``sold_0`` to ``sold_3``, its sales in the last periods, latest first,
    ``aged_<p>_<half-life>``, all sales before the last ``p`` periods, weighted by age, and ``mean_<p>_<half-life>``,
    the average weight of one."""
    sales = (filter_event_type(events).where(F.col("product_id").isNotNull() & (F.col("event_time") < end))
             .select("product_id", F.date_diff(end, "event_time").alias("age")))
    age = F.col("age") - 1
    sold = [F.count(F.when(F.floor(age / days) == p, 1)).alias(f"sold_{p}") for p in range(4)]
    aged = [F.coalesce(F.sum(F.when(age >= p * days, F.pow(F.lit(0.5), (age - p * days) / h))), F.lit(0.0)).alias(f"aged_{p}_{h}")
            for p in range(3) for h in HALF_LIVES]
    known = [F.count(F.when(age >= p * days, 1)).alias(f"known_{p}") for p in range(3)]
    counted = sales.groupBy("product_id").agg(*sold, *aged, *known, F.max("age").alias("age"))
    return counted.select("*", *[(F.col(f"aged_{p}_{h}") / F.greatest(f"known_{p}", F.lit(1))).alias(f"mean_{p}_{h}")
                                 for p in range(3) for h in HALF_LIVES])


def share(totals: Row, period: int, half_life: int, chance: float) -> Column:
    """A product's share of the shop's sales, as known before the last ``period`` periods."""
    aged, mean = f"aged_{period}_{half_life}", f"mean_{period}_{half_life}"
    spread = chance * totals[mean] / totals[f"products_{period}"]
    return (F.col(aged) - chance * F.col(mean) + spread) / totals[aged]


def shop_sales(totals: Row, period: int, growth: float, days: int) -> float:
    """Expected sales of the whole shop in the period that follows, as known before the last ``period`` periods."""
    last, before = totals[f"sold_{period}"], totals[f"sold_{period + 1}"]
    whole = totals["age"] >= (period + 2) * days
    return last * (last / before) ** growth if whole and last and before else float(last)


def best_settings(sales: DataFrame, totals: Row, days: int) -> list[Settings]:
    """What would have foretold the last period best, and the one before it."""
    tested = [p for p in (1, 2) if totals[f"products_{p}"] and totals[f"sold_{p - 1}"]]
    losses = {}
    for p in tested:
        # Products that nobody had bought by the end of the tested period are unknown then.
        known = F.col(f"known_{p - 1}") > 0
        for h in HALF_LIVES:
            for chance in CHANCES:
                part = share(totals, p, h, chance)
                loss = totals[f"sold_{p - 1}"] * part - F.col(f"sold_{p - 1}") * F.log(part)
                losses[p, h, chance] = F.sum(F.when(known, loss))
    found = dict(zip(losses, sales.agg(*losses.values()).first())) if losses else {}
    settings = []
    for p in (1, 2):
        if p not in tested:
            settings.append(Settings())
            continue
        _, half_life, chance = min((key for key in found if key[0] == p), key=found.get)
        growth = min(GROWTH, key=lambda g: abs(math.log(max(shop_sales(totals, p, g, days), 0.5) / totals[f"sold_{p - 1}"])))
        settings.append(Settings(half_life, chance, growth))
    return settings


def demand_forecast(events: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Units of each product expected to sell in the next ``days`` days: product_id, sold, forecast, next_forecast.

    The day of the latest event is incomplete and left out.  ``next_forecast`` is
    for the ``days`` from that day on.  ``forecast`` is for the ``days`` before
    it, of which it knows nothing, beside what was ``sold`` in them.  Each
    purchase is one unit; products without any have no row.
    """
    latest = events.agg(F.max("event_time")).first()[0]
    end = F.lit(latest).cast("date").cast("timestamp_ntz")
    sales = product_sales(events, end, days)
    numbers = [c for c in sales.columns if c.startswith(("sold_", "aged_", "mean_"))]
    products = [F.count(F.when(F.col(f"known_{p}") > 0, 1)).alias(f"products_{p}") for p in range(3)]
    totals = sales.agg(*[F.sum(c).alias(c) for c in numbers], *products, F.max("age").alias("age")).first()

    def expected(period: int, chosen: Settings) -> Column:
        if not totals[f"products_{period}"]:
            return F.lit(0.0)
        return shop_sales(totals, period, chosen.growth, days) * share(totals, period, chosen.half_life, chosen.chance)

    now, before = best_settings(sales, totals, days)
    return sales.select("product_id", F.col("sold_0").alias("sold"), expected(1, before).alias("forecast"),
                        expected(0, now).alias("next_forecast"))
