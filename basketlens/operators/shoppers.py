"""What single shoppers leave, repeat and are likely to do next: carts, cohorts, returns.

Every report first reduces the events to one row per shopper (and product or
month), which combines before the shuffle, so repeated rows and very active
shoppers cost little.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import days_before, event_month
from basketlens.operators.filters import PURCHASE, filter_event_type

CART = "cart"
REMOVAL = "remove_from_cart"
RETURN_DAYS = 30


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products that shoppers put in the cart and since then neither took out nor bought.

    A removal or purchase at the very time of the last cart event settles it.
    """
    def latest(*types: str) -> Column:
        return F.max(F.when(F.col("event_type").isin(*types), F.col("event_time")))

    moves = events.where(F.col("event_type").isin(CART, REMOVAL, PURCHASE)
                         & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    last = moves.groupBy("user_id", "product_id").agg(
        latest(CART).alias("carted_at"), latest(REMOVAL, PURCHASE).alias("_settled_at"))
    open_carts = F.col("_settled_at").isNull() | (F.col("_settled_at") < F.col("carted_at"))
    return last.where(F.col("carted_at").isNotNull() & open_carts).drop("_settled_at")


def cohort_retention(events: DataFrame) -> DataFrame:
    """Share of the shoppers with a first purchase in one month who buy in that month and in later ones."""
    months = (filter_event_type(events).where("user_id is not null")
              .select("user_id", event_month("event_time").alias("month")).distinct())
    # A shopper has one row per month, so this window stays small.
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    since = ((F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")).alias("months_since")
    buyers = (months.withColumn("cohort", cohort).groupBy("cohort", since).agg(F.count("*").alias("buyers")))
    size = F.max("buyers").over(Window.partitionBy("cohort"))  # all of a cohort buy in its first month
    return buyers.withColumn("retention", F.col("buyers") / size)


def shopper_history(events: DataFrame, until: Column, returned_until: Column | None = None) -> DataFrame:
    """Shoppers seen up to ``until``: last_time, what they did by then, and whether they have events after it."""
    seen = F.col("event_time") <= until
    bought = seen & F.col("event_type").eqNullSafe(PURCHASE)
    later = ~seen if returned_until is None else ~seen & (F.col("event_time") <= returned_until)
    return (events.where("user_id is not null").groupBy("user_id")
            .agg(F.max(F.when(seen, F.col("event_time"))).alias("last_time"),
                 F.log1p(F.count(F.when(seen, 1))).alias("events"),
                 F.log1p(F.count(F.when(bought, 1))).alias("purchases"),
                 F.max(later).alias("returned"))
            .where("last_time is not null")
            .withColumn("away", F.log1p(F.timestamp_diff("SECOND", F.col("last_time"), until) / 86400)))


def return_forecast(events: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Probability that a shopper comes back in the last ``days`` days of the data, and whether they did.

    A logistic regression learns from the ``days`` days before: who of those
    seen until then came back.  It knows how long shoppers have been away and
    how much they did, and nothing of the time it forecasts.  Where the data
    have no such earlier days, every score is 0.5.
    """
    latest = events.agg(F.max("event_time")).first()[0]
    now = days_before(F.lit(latest).cast("timestamp_ntz"), days)
    before = days_before(now, days)
    features = VectorAssembler(inputCols=["away", "events", "purchases"], outputCol="features")
    history = shopper_history(events, now)
    past = shopper_history(events, before, now).withColumn("label", F.col("returned").cast("double"))
    if past.isEmpty():
        scored = history.withColumn("score", F.lit(0.5))
    else:
        model = LogisticRegression(maxIter=50).fit(features.transform(past).select("features", "label"))
        scored = model.transform(features.transform(history)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("user_id", "last_time", "returned", "score")


ABANDONED_CARTS_SQL = """
WITH carted AS (
  SELECT user_id, product_id, max(event_time) AS carted_at FROM event_log
  WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
SELECT * FROM carted c WHERE NOT EXISTS (
  SELECT 1 FROM event_log s WHERE s.event_type IN ('remove_from_cart', 'purchase') AND s.user_id = c.user_id
  AND s.product_id = c.product_id AND s.event_time >= c.carted_at)
"""

COHORT_RETENTION_SQL = """
WITH p AS (SELECT user_id, event_time FROM event_log WHERE event_type = 'purchase' AND user_id IS NOT NULL),
c AS (SELECT user_id, date_trunc('month', min(event_time)) AS cohort FROM p GROUP BY 1),
b AS (SELECT cohort, date_diff('month', cohort, date_trunc('month', event_time)) AS months_since,
             count(DISTINCT user_id) AS buyers FROM p JOIN c USING (user_id) GROUP BY 1, 2)
SELECT CAST(cohort AS DATE) AS cohort, CAST(months_since AS INTEGER) AS months_since, buyers,
       buyers / (SELECT count(*) FROM c WHERE c.cohort = b.cohort) AS retention
FROM b
"""
