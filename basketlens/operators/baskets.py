"""Products that shoppers buy in the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.filters import filter_event_type


def products_bought_together(events: DataFrame) -> DataFrame:
    """Pairs of products that share a session's basket: ``product_a < product_b``, ``sessions`` and ``lift``.

    ``lift`` is how much oftener they meet than if products fell into baskets
    independently.  A basket holds each product once, so its size is bounded by
    the catalogue, and its pairs are generated row by row and summed before
    they are shuffled.
    """
    bought = filter_event_type(events).where("user_session is not null and product_id is not null")
    baskets = bought.groupBy("user_session").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    total = baskets.agg(F.count(F.when(F.size("products") > 0, 1)).alias("_n"))
    holding = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("baskets"))
    pairs = (baskets.select("products", F.posexplode("products").alias("_at", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("_at") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("sessions")))
    for side in ("a", "b"):
        pairs = pairs.join(holding.toDF(f"product_{side}", f"_{side}"), f"product_{side}")
    lift = F.col("sessions").cast("double") * F.col("_n") / (F.col("_a").cast("double") * F.col("_b"))
    return pairs.crossJoin(F.broadcast(total)).select("product_a", "product_b", "sessions", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_session, product_id FROM event_log
           WHERE event_type = 'purchase' AND user_session IS NOT NULL AND product_id IS NOT NULL),
h AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT p.*, sessions * (SELECT count(DISTINCT user_session) FROM b)::DOUBLE / (x.n * y.n) AS lift
FROM (SELECT l.product_id AS product_a, r.product_id AS product_b, count(*) AS sessions
      FROM b l JOIN b r ON l.user_session = r.user_session AND l.product_id < r.product_id GROUP BY 1, 2) p
JOIN h x ON x.product_id = product_a JOIN h y ON y.product_id = product_b
"""
