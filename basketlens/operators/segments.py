"""Customer lifecycle tiers and the per-shopper profile.

Activity is any event, not only purchases.  The reference time ``T`` is the
latest event in the data, computed once as a one-row aggregate and broadcast
to the per-shopper rows (an uncorrelated scalar subquery).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import days_before, event_month
from basketlens.operators.filters import PURCHASE

NEW_CUSTOMER = "New customer"
INACTIVE_CUSTOMER = "Inactive customer"
LOYAL_CUSTOMER = "Loyal customer"
# The loyal tiers, from most to least recent last activity.
LOYAL_TIERS = ("Platino", "Oro", "Plata")

NEW_DAYS = 30
LAPSE_DAYS = 90
TIER_DAYS = (30, 60, 90)


def user_activity_span(events: DataFrame) -> DataFrame:
    """First and last event time per shopper over all event types (null user a group)."""
    return events.groupBy("user_id").agg(
        F.min("event_time").alias("first_purchase_time"),
        F.max("event_time").alias("last_purchase_time"),
    )


def reference_time(events: DataFrame) -> DataFrame:
    """One row: ``T``, the latest event time in the data."""
    return events.agg(F.max("event_time").alias("T"))


def attach_reference_time(spans: DataFrame, anchor: DataFrame) -> DataFrame:
    """Give every row the one-row anchor's ``T`` (a broadcast of one row)."""
    return spans.crossJoin(F.broadcast(anchor))


def lifecycle_status(first: Column, last: Column, t: Column, new_days: int = NEW_DAYS,
                     tier_days: Sequence[int] = TIER_DAYS) -> Column:
    """The first matching tier rule; see the module description."""
    d1, d2, d3 = tier_days
    return (
        F.when(first > days_before(t, new_days), NEW_CUSTOMER)
        .when(last <= days_before(t, d3), INACTIVE_CUSTOMER)
        .when(last > days_before(t, d1), LOYAL_TIERS[0])
        .when(last > days_before(t, d2), LOYAL_TIERS[1])
        .when(last > days_before(t, d3), LOYAL_TIERS[2])
    )


def classify_lifecycle(spans: DataFrame, new_days: int = NEW_DAYS,
                       tier_days: Sequence[int] = TIER_DAYS) -> DataFrame:
    """Add ``status`` to activity spans that carry the reference time ``T``."""
    status = lifecycle_status(F.col("first_purchase_time"), F.col("last_purchase_time"), F.col("T"),
                              new_days, tier_days)
    return spans.withColumn("status", status)


def lifecycle_tiers(events: DataFrame, new_days: int = NEW_DAYS,
                    tier_days: Sequence[int] = TIER_DAYS) -> DataFrame:
    """Every shopper's tier, measured back from the latest event in the data."""
    spans = user_activity_span(events)
    # The latest time of all is that of some shopper.  Reading both columns lets
    # Spark use the spans' shuffle for it, instead of a second scan.
    latest = spans.agg(F.max(F.greatest("first_purchase_time", "last_purchase_time")).alias("T"))
    spans = attach_reference_time(spans, latest)
    return classify_lifecycle(spans, new_days, tier_days).drop("T")


def tier_migration(events: DataFrame) -> DataFrame:
    """Shoppers by their tier at each month start and at the one before: month_start, from_status, to_status, shoppers.

    A tier at a month start knows only the events before it; ``from_status`` is
    null for those who came in the month between.
    """
    last_month = F.trunc("_latest", "month")
    months = (events.where("user_id is not null").groupBy("user_id", event_month("event_time").alias("month"))
              .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
              .crossJoin(F.broadcast(events.agg(F.max("event_time").alias("_latest")))))
    shopper = Window.partitionBy("user_id")  # a row for each month
    # What a shopper did last in one month holds at all month starts up to the next active month.
    until = F.coalesce(F.lead("month").over(shopper.orderBy("month")), last_month)
    held = (months.withColumns({"first": F.min("first").over(shopper), "until": until, "since": F.add_months("month", 1)})
            .where("since <= until")
            .select("user_id", "first", "last", F.explode(F.expr("sequence(since, until, interval 1 month)")).alias("month_start")))
    start = F.col("month_start").cast("timestamp_ntz")
    tiers = held.withColumn("to_status", lifecycle_status(F.col("first"), F.col("last"), start))
    before = F.lag("to_status").over(shopper.orderBy("month_start"))
    return (tiers.withColumn("from_status", before).groupBy("month_start", "from_status", "to_status")
            .agg(F.count("*").alias("shoppers")))


def lapse_curve(events: DataFrame, quiet_days: int = LAPSE_DAYS) -> DataFrame:
    """Share of shoppers still active by the whole days since their first event: days, at_risk, lapsed, active_share.

    A shopper has lapsed whose last event lies ``quiet_days`` or more before the
    latest event of all.  The others were active for at least the days up to that
    time, and are counted as at risk until then (Kaplan and Meier's estimate).
    """
    spans = user_activity_span(events)
    # The latest event may be one without a shopper, which has a row here too.
    spans = attach_reference_time(spans, spans.agg(F.max("last_purchase_time").alias("T"))).where("user_id is not null")
    limit, first, last = days_before("T", quiet_days), F.col("first_purchase_time"), F.col("last_purchase_time")
    known = spans.where(first <= limit).select(
        F.timestamp_diff("DAY", first, F.least(last, limit)).cast("int").alias("days"), (last <= limit).alias("_lapsed"))
    by_day = known.groupBy("days").agg(F.count("*").alias("_n"), F.count(F.when(F.col("_lapsed"), 1)).alias("lapsed"))
    later, earlier = Window.orderBy(F.desc("days")), Window.orderBy("days")  # a row for each number of days
    left = by_day.withColumn("at_risk", F.sum("_n").over(later))
    share = F.product(1 - F.col("lapsed") / F.col("at_risk")).over(earlier)
    return left.select("days", "at_risk", "lapsed", share.alias("active_share"))


def collapse_loyal_tiers(tier: Column) -> Column:
    """``Loyal customer`` for the three loyal tiers; other labels pass through."""
    return F.when(tier.isin(*LOYAL_TIERS), F.lit(LOYAL_CUSTOMER)).otherwise(tier)


def tier_counts(tiers: DataFrame) -> DataFrame:
    """Shoppers per tier: ``tier, status, total``; the loyal tiers stay separate rows."""
    counts = tiers.groupBy(F.col("status").alias("tier")).agg(F.count(F.lit(1)).alias("total"))
    return counts.select("tier", collapse_loyal_tiers(F.col("tier")).alias("status"), "total")


def status_totals(counts: DataFrame) -> DataFrame:
    """``tier_counts`` summed by status: new, inactive and loyal."""
    return counts.groupBy("status").agg(F.sum("total").cast("long").alias("total"))


def customer_profile(events: DataFrame) -> DataFrame:
    """One row per identified shopper: activity, purchases, spend, mean price and tier."""
    purchase = F.col("event_type") == F.lit(PURCHASE)
    paid = F.when(purchase, F.col("price"))
    per_user = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(purchase, True)).alias("purchases"),
            F.sum(paid).alias("total_spending"),
            F.count(paid).alias("_priced"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    with_t = attach_reference_time(per_user, reference_time(events))
    return with_t.select(
        "user_id", "events", "purchases", "total_spending",
        (F.col("total_spending").cast("double") / F.when(F.col("_priced") > 0, F.col("_priced"))).alias("avg_price"),
        "first_time", "last_time",
        lifecycle_status(F.col("first_time"), F.col("last_time"), F.col("T")).alias("status"),
    )


_T = "(SELECT max(event_time) FROM event_log)"
_STATUS = f"""CASE
  WHEN first_purchase_time > {_T} - INTERVAL 30 DAY THEN 'New customer'
  WHEN last_purchase_time <= {_T} - INTERVAL 90 DAY THEN 'Inactive customer'
  WHEN last_purchase_time > {_T} - INTERVAL 30 DAY THEN 'Platino'
  WHEN last_purchase_time > {_T} - INTERVAL 60 DAY THEN 'Oro'
  WHEN last_purchase_time > {_T} - INTERVAL 90 DAY THEN 'Plata' END"""

USER_ACTIVITY_SPAN_SQL = """
SELECT user_id, min(event_time) AS first_purchase_time, max(event_time) AS last_purchase_time
FROM event_log GROUP BY user_id
"""

LIFECYCLE_TIERS_SQL = f"""
SELECT user_id, first_purchase_time, last_purchase_time, {_STATUS} AS status
FROM ({USER_ACTIVITY_SPAN_SQL})
"""

TIER_COUNTS_SQL = f"""
SELECT status AS tier,
       CASE WHEN status IN ('Platino', 'Oro', 'Plata') THEN 'Loyal customer' ELSE status END AS status,
       count(*) AS total
FROM ({LIFECYCLE_TIERS_SQL}) GROUP BY 1, 2
"""

STATUS_TOTALS_SQL = f"""
SELECT status, CAST(sum(total) AS BIGINT) AS total FROM ({TIER_COUNTS_SQL}) GROUP BY status
"""

CUSTOMER_PROFILE_SQL = f"""
SELECT user_id, events, purchases, total_spending,
       CASE WHEN priced > 0 THEN CAST(total_spending AS DOUBLE) / priced END AS avg_price,
       first_purchase_time AS first_time, last_purchase_time AS last_time, {_STATUS} AS status
FROM (SELECT user_id, count(*) AS events,
             count(CASE WHEN event_type = 'purchase' THEN 1 END) AS purchases,
             CAST(sum(CASE WHEN event_type = 'purchase' THEN price END) AS DECIMAL(29,2)) AS total_spending,
             count(CASE WHEN event_type = 'purchase' THEN price END) AS priced,
             min(event_time) AS first_purchase_time, max(event_time) AS last_purchase_time
      FROM event_log WHERE user_id IS NOT NULL GROUP BY user_id)
"""

LAPSE_CURVE_SQL = f"""
WITH s AS (SELECT user_id, min(event_time) AS a, max(event_time) AS b, {_T} - INTERVAL 90 DAY AS c
           FROM event_log WHERE user_id IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(epoch_us(least(b, c) - a) // 86400000000 AS INTEGER) AS days, b <= c AS gone FROM s WHERE a <= c),
n AS (SELECT days, sum(count(*)) OVER (ORDER BY days DESC) AS at_risk, count(*) FILTER (gone) AS lapsed FROM d GROUP BY days)
SELECT n.days, CAST(n.at_risk AS BIGINT), n.lapsed,
       (SELECT product(1 - m.lapsed / m.at_risk) FROM n m WHERE m.days <= n.days) FROM n
"""

TIER_MIGRATION_SQL = f"""
WITH m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(event_time)), max(event_time), INTERVAL 1 MONTH)) AS TIMESTAMP) AS month_start
           FROM event_log),
s AS (SELECT month_start, user_id, min(event_time) AS first_purchase_time, max(event_time) AS last_purchase_time
      FROM m JOIN event_log ON event_time < month_start WHERE user_id IS NOT NULL GROUP BY ALL),
t AS (SELECT month_start, user_id, {_STATUS.replace(_T, "month_start")} AS status FROM s)
SELECT CAST(t.month_start AS DATE), b.status, t.status, count(*)
FROM t LEFT JOIN t b ON t.user_id = b.user_id AND b.month_start = t.month_start - INTERVAL 1 MONTH GROUP BY ALL
"""
