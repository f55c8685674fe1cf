"""Reports kept current while events stream in.

Events arrive in arrival order, and some arrive days after their event time.
Every report here accepts a late row however late it is, so no watermark can
drop state: the state is keyed by what the report needs (event type, shopper,
day and shopper) and is bounded by those keys, not by the number of events.
Limits that depend on the whole history (the spend and count limits, the
lifecycle reference time) are applied when the kept table is read.  Keyed
results are kept as versions (see ``sinks``): a micro-batch writes only the
keys it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.filters import filter_event_type, period_purchases
from basketlens.operators.reports import MAX_PURCHASES, SPEND_BELOW
from basketlens.operators.segments import classify_lifecycle, tier_counts
from basketlens.plans.warehouse import warehouse_for
from basketlens.sources.tables import Warehouse
from basketlens.streaming.sinks import (
    checkpoint_for,
    replace_sink,
    run_to_completion,
    start,
    table_stream,
    versioned_sink,
    versioned_table,
)


def event_mix(events: DataFrame, wh: Warehouse, checkpoint: str, table: str = "stream_event_mix") -> DataFrame:
    """Event-type counts (complete mode: one row per type)."""
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    run_to_completion(start(counts, "complete", replace_sink(wh, table), checkpoint, wh=wh))
    return wh.table(table)


def buyer_days(events: DataFrame, wh: Warehouse, checkpoint: str,
               table: str = "stream_buyer_day_v3") -> DataFrame:
    """Spend per (day, shopper) of the reporting period's purchases (update mode)."""
    per_buyer_day = (
        period_purchases(events)
        .groupBy(F.to_date("event_time").alias("date"), "user_id")
        .agg(F.sum("price").alias("spend"))
    )
    keys = ["date", "user_id"]
    run_to_completion(start(per_buyer_day, "update", versioned_sink(wh, table, keys), checkpoint, wh=wh))
    return versioned_table(wh, table, keys)


def daily_sales(events: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Daily revenue and exact distinct buyers, late purchases included."""
    days = buyer_days(events, wh, checkpoint)
    return days.groupBy("date").agg(
        F.coalesce(F.sum("spend"), F.lit(0).cast("decimal(29,2)")).cast("decimal(29,2)").alias("total_spend"),
        F.count("user_id").alias("total_customers"),
    )


def activity_spans(events: DataFrame, wh: Warehouse, checkpoint: str,
                   table: str = "stream_activity_span_v3") -> DataFrame:
    """First and last event time per shopper (update mode)."""
    spans = events.groupBy("user_id").agg(
        F.min("event_time").alias("first_purchase_time"), F.max("event_time").alias("last_purchase_time")
    )
    run_to_completion(start(spans, "update", versioned_sink(wh, table, ["user_id"]), checkpoint, wh=wh))
    return versioned_table(wh, table, ["user_id"])


def frequency_monetary(events: DataFrame, wh: Warehouse, checkpoint: str,
                       table: str = "stream_purchase_total_v3", spend_below: float = SPEND_BELOW,
                       max_count: int = MAX_PURCHASES) -> DataFrame:
    """Per-shopper purchase count and spend; the limits apply to the current totals."""
    totals = filter_event_type(events).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchase_count"), F.sum("price").alias("total_spending")
    )
    run_to_completion(start(totals, "update", versioned_sink(wh, table, ["user_id"]), checkpoint, wh=wh))
    kept = versioned_table(wh, table, ["user_id"])
    return kept.where((F.col("total_spending") < F.lit(spend_below)) & (F.col("purchase_count") <= max_count))


def lifecycle_tier_counts(events: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Tier counts judged against the latest event time seen so far."""
    spans = activity_spans(events, wh, checkpoint, table="stream_tier_span_v3")
    anchor = spans.agg(F.max("last_purchase_time").alias("T"))
    tiers = classify_lifecycle(spans.crossJoin(F.broadcast(anchor)))
    return tier_counts(tiers)


def streaming_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``event_log`` and keep the event-type counts current."""
    return event_mix(table_stream(spark, data_dir, "event_log"), warehouse_for(spark, data_dir),
                     checkpoint_for(spark, data_dir, "event_mix"))


def streaming_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``event_log`` and keep daily revenue and distinct buyers current."""
    return daily_sales(table_stream(spark, data_dir, "event_log"), warehouse_for(spark, data_dir),
                       checkpoint_for(spark, data_dir, "daily_sales"))


def streaming_user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``event_log`` and keep each shopper's first and last activity current."""
    return activity_spans(table_stream(spark, data_dir, "event_log"), warehouse_for(spark, data_dir),
                          checkpoint_for(spark, data_dir, "activity_spans"))


def streaming_frequency_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``event_log`` and keep the limited per-shopper purchase totals current."""
    return frequency_monetary(table_stream(spark, data_dir, "event_log"), warehouse_for(spark, data_dir),
                              checkpoint_for(spark, data_dir, "purchase_totals"))


def streaming_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``event_log`` and keep the lifecycle tier counts current."""
    return lifecycle_tier_counts(table_stream(spark, data_dir, "event_log"), warehouse_for(spark, data_dir),
                                 checkpoint_for(spark, data_dir, "tier_spans"))
