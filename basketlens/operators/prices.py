"""How product prices changed: their history, and since a shopper's last look.

Both need the event just before or after another one of the same product or
shopper.  ``with_neighbours`` finds it without sorting all events of a key in
one task: rows are compared within short stretches of time, and only each
stretch's first and last values are passed on to the next ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.dedupe import time_bucket
from basketlens.operators.filters import PURCHASE
from basketlens.schemas import MONEY

VIEW = "view"
STRETCH_SECONDS = 6 * 3600


def with_neighbours(rows: DataFrame, keys: Sequence[str], order: Sequence[str], before: dict[str, Column] | None = None,
                    after: dict[str, Column] | None = None, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Add the nearest non-null values of other rows with the same non-null ``keys``.

    ``before`` names the columns to add and what to take from the closest
    earlier row in ``order``, ``after`` from the closest later one.  The first
    column of ``order`` is a timestamp.
    """
    wanted = [(n, c, False) for n, c in (before or {}).items()] + [(n, c, True) for n, c in (after or {}).items()]
    place = F.struct(*order)
    rows = rows.withColumns({"_stretch": time_bucket(F.col(order[0]), stretch_seconds)}
                            | {f"_of_{name}": value for name, value, _ in wanted})

    def nearest(name: str, value: str, window, columns: Sequence[str], later: bool) -> Column:
        # The frame always looks back: for later rows the order is turned round.
        turned = [F.col(c).desc() if later else F.col(c) for c in columns]
        frame = window.orderBy(*turned).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(value, ignorenulls=True).over(frame).alias(name)

    ends = rows.groupBy(*keys, "_stretch").agg(*[
        (F.min_by if later else F.max_by)(f"_of_{name}", F.when(F.col(f"_of_{name}").isNotNull(), place)).alias(f"_of_{name}")
        for name, _, later in wanted])
    across = Window.partitionBy(*keys)  # as many rows as stretches
    ends = ends.select(*keys, "_stretch", *[nearest(f"_far_{name}", f"_of_{name}", across, ["_stretch"], later)
                                            for name, _, later in wanted])
    inside = Window.partitionBy(*keys, "_stretch")
    near = rows.select("*", *[nearest(f"_near_{name}", f"_of_{name}", inside, order, later) for name, _, later in wanted])
    own = [c for c in rows.columns if c != "_stretch" and not c.startswith("_of_")]
    return near.join(ends, [*keys, "_stretch"]).select(
        *own, *[F.coalesce(f"_near_{name}", f"_far_{name}").alias(name) for name, _, _ in wanted])


def price_history(events: DataFrame) -> DataFrame:
    """Periods in which a product's price stayed the same: product_id, price, valid_from, valid_to (null for the last).

    Prices come from events of any type; prices of zero or less play no part,
    and of several prices at one time the lowest counts.
    """
    seen = (events.where("product_id is not null and price > 0").groupBy("product_id", "event_time")
            .agg(F.min("price").alias("price")))
    changes = with_neighbours(seen, ["product_id"], ["event_time"], before={"_old": F.col("price")})
    starts = changes.where(~F.col("price").eqNullSafe(F.col("_old"))).drop("_old")
    periods = with_neighbours(starts, ["product_id"], ["event_time"], after={"valid_to": F.col("event_time")})
    return periods.select("product_id", "price", F.col("event_time").alias("valid_from"), "valid_to")


def price_since_last_view(events: DataFrame) -> DataFrame:
    """For each purchase, the product's price when the shopper last viewed it, and the change since.

    Views up to the time of the purchase count, in any session, if they have a
    price; of several at one time the lowest price.  All purchases appear,
    repeated ones too.
    """
    columns = ["event_time", "user_id", "product_id", "price"]
    bought = events.where(F.col("event_type") == PURCHASE).select(*columns)
    views = events.where((F.col("event_type") == VIEW) & F.col("price").isNotNull()).select(*columns)
    matchable = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    # At one time, views come before purchases and the lowest price last.
    rows = (views.where(matchable).distinct().withColumn("_bought", F.lit(False))
            .unionByName(bought.where(matchable).withColumn("_bought", F.lit(True)))
            .withColumn("_falling", -F.col("price")))
    view = F.when(~F.col("_bought"), F.struct(F.col("event_time").alias("at"), "price"))
    found = (with_neighbours(rows, ["user_id", "product_id"], ["event_time", "_bought", "_falling"], before={"_view": view})
             .where("_bought").select(*columns, "_view.at", F.col("_view.price").alias("_old")))
    unmatched = bought.where(~matchable).withColumns(
        {"at": F.lit(None).cast("timestamp_ntz"), "_old": F.lit(None).cast(MONEY)})
    return found.unionByName(unmatched).select(
        *columns, F.col("at").alias("viewed_at"), F.col("_old").alias("viewed_price"),
        (F.col("price") - F.col("_old")).alias("price_change"))


PRICE_HISTORY_SQL = """
WITH s AS (SELECT product_id, event_time, min(price) AS price FROM event_log
           WHERE product_id IS NOT NULL AND price > 0 GROUP BY ALL),
c AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_time) AS old FROM s)
SELECT product_id, price, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time) AS valid_to
FROM c WHERE old IS NULL OR old <> price
"""

PRICE_SINCE_LAST_VIEW_SQL = """
WITH v AS (SELECT user_id, product_id, event_time, min(price) AS price FROM event_log
           WHERE event_type = 'view' AND price IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
SELECT p.event_time, p.user_id, p.product_id, p.price, v.event_time, v.price, p.price - v.price
FROM (SELECT * FROM event_log WHERE event_type = 'purchase') p
ASOF LEFT JOIN v ON p.user_id = v.user_id AND p.product_id = v.product_id AND p.event_time >= v.event_time
"""
