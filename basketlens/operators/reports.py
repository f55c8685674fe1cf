"""Event mix, sales trends and per-shopper purchase aggregates.

Each report is a grouped aggregate with map-side partial aggregation; only the
aggregated rows are shuffled.  Windows without a partition appear only over
already-aggregated rows (one per event type).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import event_date, event_month, month_label, scaled_ratio
from basketlens.operators.filters import (
    REPORT_END,
    REPORT_START,
    filter_event_type,
    filter_value_band,
    period_purchases,
    project_purchases,
)

SALES_UNIT = 1_000_000

# The report limits of the frequency/spend table: spend strictly below, count at most.
SPEND_BELOW = 225
MAX_PURCHASES = 40

# Band of per-shopper mean prices for the basket report, closed at both ends.
BAND_LO = 28
BAND_HI = 43


def event_type_counts(events: DataFrame) -> DataFrame:
    """Events per type, null a group of its own: ``event_type, event_count``."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def event_type_share(events: DataFrame) -> DataFrame:
    """``event_type_counts`` plus ``pct``, each type's percentage of all events."""
    counts = event_type_counts(events)
    total = F.sum("event_count").over(Window.partitionBy())
    return counts.withColumn("pct", F.col("event_count") * 100.0 / total)


def rank_event_types(events: DataFrame) -> DataFrame:
    """``event_type_counts`` plus ``rank``: 1 + the number of types with a larger count."""
    counts = event_type_counts(events)
    return counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("event_count"))).cast("int"))


def order_event_types(counts: DataFrame) -> DataFrame:
    """Event-type counts from most to least frequent, ties by type name."""
    return counts.orderBy(F.desc("event_count"), F.asc_nulls_last("event_type"))


def sort_by_time(events: DataFrame) -> DataFrame:
    """Rows in chronological order (a range-partitioned global sort)."""
    return events.orderBy("event_time")


def purchases_in_period(enriched: DataFrame) -> DataFrame:
    """Purchases of the reporting period with time, price, category, brand and user, in time order."""
    return sort_by_time(project_purchases(period_purchases(enriched)))


def daily_purchase_count(events: DataFrame) -> DataFrame:
    """Purchase rows per calendar day of the period: ``date, count``."""
    return (
        period_purchases(events)
        .groupBy(event_date("event_time").alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def monthly_sales(events: DataFrame, unit: int = SALES_UNIT) -> DataFrame:
    """Revenue per calendar month of the period: ``month, month_str, price, sales_in_millions``."""
    monthly = (
        period_purchases(events)
        .groupBy(event_month("event_time").alias("month"))
        .agg(F.coalesce(F.sum("price"), F.lit(0).cast("decimal(29,2)")).alias("price"))
    )
    return monthly.select(
        "month",
        month_label("month").alias("month_str"),
        "price",
        (F.col("price").cast("double") / F.lit(unit)).alias("sales_in_millions"),
    )


def daily_spend_and_customers(events: DataFrame) -> DataFrame:
    """Revenue and exact distinct buyers per day of the period."""
    return (
        period_purchases(events)
        .groupBy(event_date("event_time").alias("date"))
        .agg(
            F.coalesce(F.sum("price"), F.lit(0).cast("decimal(29,2)")).alias("total_spend"),
            F.count_distinct("user_id").alias("total_customers"),
        )
    )


def daily_avg_spend(events: DataFrame) -> DataFrame:
    """``daily_spend_and_customers`` plus spend per buyer; null on a day without buyers."""
    daily = daily_spend_and_customers(events)
    return daily.withColumn("avg_spend_per_customer", scaled_ratio("total_spend", "total_customers"))


def sales_trend_report(events: DataFrame) -> DataFrame:
    """One row per day of the period: purchases, revenue, distinct buyers, spend per buyer."""
    daily = (
        period_purchases(events)
        .groupBy(event_date("event_time").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum("price"), F.lit(0).cast("decimal(29,2)")).alias("total_spend"),
            F.count_distinct("user_id").alias("total_customers"),
        )
    )
    return daily.withColumn("avg_spend_per_customer", scaled_ratio("total_spend", "total_customers"))


def category_sales(enriched: DataFrame) -> DataFrame:
    """Per category code and brand (null a value of its own) in the reporting period:
    purchase rows, revenue and distinct identified buyers."""
    return (
        period_purchases(enriched)
        .groupBy("category_code", "brand")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum("price"), F.lit(0).cast("decimal(29,2)")).alias("revenue"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )


def column_extent(df: DataFrame, col: str) -> DataFrame:
    """``min`` and ``max`` of one column."""
    return df.agg(F.min(col).alias("min"), F.max(col).alias("max"))


def purchase_extent(events: DataFrame) -> DataFrame:
    """Axis limits in one pass: first and last purchase date of the period, and the
    lowest and highest purchase price at any time."""
    purchases = filter_event_type(events)
    flag = F.col("event_time").between(
        F.lit(REPORT_START).cast("timestamp_ntz"), F.lit(REPORT_END).cast("timestamp_ntz")
    )
    day = F.when(flag, event_date("event_time"))
    return purchases.agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def avg_price_per_user(events: DataFrame) -> DataFrame:
    """Mean purchased item price per identified shopper (the "basket price")."""
    purchases = project_purchases(filter_event_type(events), narrow=True)
    return (
        purchases.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg((F.sum("price").cast("double") / F.count("price")).alias("price"))
    )


def users_in_price_band(events: DataFrame, lo: float = BAND_LO, hi: float = BAND_HI) -> DataFrame:
    """Shoppers whose mean purchased item price lies in ``[lo, hi]``."""
    return filter_value_band(avg_price_per_user(events), "price", lo, hi)


def purchases_per_user(events: DataFrame) -> DataFrame:
    """Purchase rows per shopper (null user a group): ``user_id, purchases``."""
    return filter_event_type(events).groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"))


def frequency_monetary(events: DataFrame, spend_below: float = SPEND_BELOW,
                       max_count: int = MAX_PURCHASES) -> DataFrame:
    """Per shopper, purchase count and spend, kept when spend < ``spend_below`` and
    count <= ``max_count``; a null spend fails."""
    per_user = filter_event_type(events).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchase_count"), F.sum("price").alias("total_spending")
    )
    return per_user.where((F.col("total_spending") < F.lit(spend_below)) & (F.col("purchase_count") <= max_count))


def session_funnel(events: DataFrame) -> DataFrame:
    """Per session its first date and whether it viewed, carted and bought.

    ``conversion`` is the share of the date's viewing sessions that also
    bought, null on a date without any.  Rows without a session are left out.
    """
    def did(event_type: str) -> Column:
        return F.coalesce(F.bool_or(F.col("event_type") == event_type), F.lit(False))

    sessions = events.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.to_date(F.min("event_time")).alias("date"),
        did("view").alias("viewed"), did("cart").alias("carted"), did("purchase").alias("bought"),
    )
    # A date holds very many sessions: aggregate them, and join the few daily
    # rows back, rather than sorting whole dates for a window.
    daily = sessions.groupBy(F.col("date").alias("_date")).agg(
        F.avg(F.when(F.col("viewed"), F.col("bought").cast("double"))).alias("conversion"))
    return sessions.join(daily, F.col("date").eqNullSafe(F.col("_date")), "left").drop("_date")


PERIOD_PURCHASES_SQL = """
  SELECT * FROM event_log
  WHERE event_type = 'purchase'
    AND event_time BETWEEN TIMESTAMP '2022-10-01 00:00:00' AND TIMESTAMP '2023-02-28 23:59:59'
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*) AS event_count FROM event_log GROUP BY event_type
"""

EVENT_TYPE_SHARE_SQL = """
SELECT event_type, count(*) AS event_count,
       CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM event_log) AS pct
FROM event_log GROUP BY event_type
"""

RANK_EVENT_TYPES_SQL = """
SELECT event_type, event_count, CAST(rank() OVER (ORDER BY event_count DESC) AS INTEGER) AS rank
FROM (SELECT event_type, count(*) AS event_count FROM event_log GROUP BY event_type)
"""

DAILY_PURCHASE_COUNT_SQL = f"""
SELECT CAST(event_time AS DATE) AS date, count(*) AS count
FROM ({PERIOD_PURCHASES_SQL}) GROUP BY 1
"""

MONTHLY_SALES_SQL = f"""
SELECT month, strftime(month, '%b') AS month_str, price,
       CAST(price AS DOUBLE) / 1000000 AS sales_in_millions
FROM (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month,
             CAST(coalesce(sum(price), 0) AS DECIMAL(29,2)) AS price
      FROM ({PERIOD_PURCHASES_SQL}) GROUP BY 1)
"""

DAILY_SPEND_AND_CUSTOMERS_SQL = f"""
SELECT CAST(event_time AS DATE) AS date,
       CAST(coalesce(sum(price), 0) AS DECIMAL(29,2)) AS total_spend,
       count(DISTINCT user_id) AS total_customers
FROM ({PERIOD_PURCHASES_SQL}) GROUP BY 1
"""

DAILY_AVG_SPEND_SQL = f"""
SELECT *, CASE WHEN total_customers = 0 THEN NULL
               ELSE CAST(total_spend AS DOUBLE) / total_customers END AS avg_spend_per_customer
FROM ({DAILY_SPEND_AND_CUSTOMERS_SQL})
"""

SALES_TREND_REPORT_SQL = f"""
SELECT date, purchases, total_spend, total_customers,
       CASE WHEN total_customers = 0 THEN NULL
            ELSE CAST(total_spend AS DOUBLE) / total_customers END AS avg_spend_per_customer
FROM (SELECT CAST(event_time AS DATE) AS date, count(*) AS purchases,
             CAST(coalesce(sum(price), 0) AS DECIMAL(29,2)) AS total_spend,
             count(DISTINCT user_id) AS total_customers
      FROM ({PERIOD_PURCHASES_SQL}) GROUP BY 1)
"""

PURCHASE_EXTENT_SQL = f"""
SELECT (SELECT min(CAST(event_time AS DATE)) FROM ({PERIOD_PURCHASES_SQL})) AS first_date,
       (SELECT max(CAST(event_time AS DATE)) FROM ({PERIOD_PURCHASES_SQL})) AS last_date,
       (SELECT min(price) FROM event_log WHERE event_type = 'purchase') AS min_price,
       (SELECT max(price) FROM event_log WHERE event_type = 'purchase') AS max_price
"""

AVG_PRICE_PER_USER_SQL = """
SELECT user_id, CAST(sum(price) AS DOUBLE) / count(price) AS price
FROM event_log WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id
"""

USERS_IN_PRICE_BAND_SQL = f"""
SELECT * FROM ({AVG_PRICE_PER_USER_SQL}) WHERE price BETWEEN 28 AND 43
"""

PURCHASES_PER_USER_SQL = """
SELECT user_id, count(*) AS purchases FROM event_log WHERE event_type = 'purchase' GROUP BY user_id
"""

FREQUENCY_MONETARY_SQL = """
SELECT user_id, count(*) AS purchase_count, CAST(sum(price) AS DECIMAL(29,2)) AS total_spending
FROM event_log WHERE event_type = 'purchase' GROUP BY user_id
HAVING sum(price) < 225 AND count(*) <= 40
"""

SESSION_FUNNEL_SQL = """
WITH s AS (
  SELECT user_session, CAST(min(event_time) AS DATE) AS date,
         coalesce(bool_or(event_type = 'view'), false) AS viewed,
         coalesce(bool_or(event_type = 'cart'), false) AS carted,
         coalesce(bool_or(event_type = 'purchase'), false) AS bought
  FROM event_log WHERE user_session IS NOT NULL GROUP BY user_session
)
SELECT *, avg(CASE WHEN viewed THEN CAST(bought AS DOUBLE) END) OVER (PARTITION BY date) AS conversion FROM s
"""
