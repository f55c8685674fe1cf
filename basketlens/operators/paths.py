"""Paths along which shoppers move from one product category to another.

A path is followed if its categories were bought in its order, whatever was
bought between.  Paths grow by one category at a time.  For each shopper only the
earliest time at which a path can end is kept, which decides all ways to go on,
and paths that too few shoppers follow are dropped before they grow.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.filters import filter_event_type
from basketlens.operators.prices import with_neighbours
from basketlens.session import checkpoint_root

LEAST_SHARE = 0.01
SEPARATOR = " > "


def product_categories(items: DataFrame) -> DataFrame:
    """product_id and main category (up to the first dot); of several the first in text order."""
    main = F.substring_index("category_code", ".", 1)
    return (items.where("product_id is not null and category_code is not null")
            .groupBy("product_id").agg(F.min(main).alias("category")))


def next_purchases(bought: DataFrame, categories: list[str]) -> DataFrame:
    """For each shopper and time of purchase: for every category the time it is bought next, as an array in their order."""
    moments = bought.groupBy("user_id", "event_time").agg(F.collect_set("category").alias("_at"))
    later = {f"_{i}": F.when(F.array_contains("_at", c), F.col("event_time")) for i, c in enumerate(categories)}
    found = with_neighbours(moments, ["user_id"], ["event_time"], after=later)
    return found.select("user_id", "event_time", F.array(*later).alias("next"))


def category_paths(events: DataFrame, items: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Paths of two or more categories, neighbours different, that ``least_share`` of all buyers follow: path, shoppers, share."""
    spark = events.sparkSession
    checkpoint_root(spark)
    bought = (filter_event_type(events).where("user_id is not null").select("user_id", "event_time", "product_id")
              .join(product_categories(items), "product_id").select("user_id", "event_time", "category").distinct()
              .checkpoint())
    firsts = bought.groupBy("user_id", "category").agg(F.min("event_time").alias("event_time"))
    buyers = bought.select("user_id").distinct().count()
    least = math.ceil(Decimal(str(least_share)) * buyers)

    # A path that enough shoppers follow has only categories that as many bought.
    popular = firsts.groupBy("category").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("category")
    categories = sorted(r["category"] for r in popular.collect())
    found = spark.createDataFrame([], "path string, shoppers long")
    if len(categories) > 1:
        names = F.array(*[F.lit(c) for c in categories])
        after = next_purchases(bought.join(popular, "category", "left_semi"), categories).checkpoint()
        at = firsts.join(popular, "category", "left_semi").select(
            "user_id", "event_time", F.col("category").alias("path"), F.col("category").alias("last"))
        while True:
            steps = at.join(after, ["user_id", "event_time"]).select("user_id", "path", "last", F.posexplode("next").alias("k", "time"))
            grown = (steps.withColumn("category", F.get(names, F.col("k"))).where("time is not null and category <> last")
                     .select("user_id", F.col("time").alias("event_time"),
                             F.concat("path", F.lit(SEPARATOR), "category").alias("path"), F.col("category").alias("last")))
            counts = grown.groupBy("path").agg(F.count("*").alias("shoppers")).where(F.col("shoppers") >= least)
            counts = counts.checkpoint()
            if counts.isEmpty():
                break
            found = found.unionByName(counts)
            at = grown.join(counts, "path", "left_semi").checkpoint()
    return found.withColumn("share", F.col("shoppers") / F.lit(float(buyers)))
