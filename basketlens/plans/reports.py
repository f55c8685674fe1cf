"""Report jobs over the event table: each reads the tables of ``data_dir`` and
returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import (
    baskets, clustering, dedupe, demand, distributions, enrich, paths, prices, recommend, reports, segments, shoppers,
    visits)
from basketlens.plans.inputs import event_log, item_catalog


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type: the numbers behind the event-mix chart."""
    return reports.event_type_counts(event_log(spark, data_dir))


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event type's percentage of all events (the pie chart's numbers)."""
    return reports.event_type_share(event_log(spark, data_dir))


def rank_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types ranked from most to least frequent."""
    return reports.rank_event_types(event_log(spark, data_dir))


def purchases_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's purchases with category and brand, in time order."""
    events = event_log(spark, data_dir)
    period = reports.period_purchases(events)
    enriched = enrich.enrich_events(period, item_catalog(spark, data_dir))
    return reports.project_purchases(enriched).orderBy("event_time")


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, revenue and buyers per category code and brand in the reporting period."""
    period = reports.period_purchases(event_log(spark, data_dir))
    return reports.category_sales(enrich.enrich_events(period, item_catalog(spark, data_dir)))


def daily_purchase_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_purchase_count(event_log(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sales(event_log(spark, data_dir))


def daily_spend_and_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_spend_and_customers(event_log(spark, data_dir))


def daily_avg_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_avg_spend(event_log(spark, data_dir))


def sales_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_trend_report(event_log(spark, data_dir))


def purchase_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.purchase_extent(event_log(spark, data_dir))


def avg_price_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_price_per_user(event_log(spark, data_dir))


def users_in_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.users_in_price_band(event_log(spark, data_dir))


def purchases_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.purchases_per_user(event_log(spark, data_dir))


def frequency_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.frequency_monetary(event_log(spark, data_dir))


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.describe_prices(event_log(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.price_box_stats(event_log(spark, data_dir))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.box_outliers(event_log(spark, data_dir))


def notched_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.price_notched_box_stats(event_log(spark, data_dir))


def basket_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.basket_box_stats(event_log(spark, data_dir))


def frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.frequency_histogram(event_log(spark, data_dir))


def monetary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.monetary_histogram(event_log(spark, data_dir))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.approx_price_quartiles(event_log(spark, data_dir))


def approx_avg_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.approx_avg_price_quartiles(event_log(spark, data_dir))


def approx_daily_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.approx_daily_buyers(event_log(spark, data_dir))


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.user_activity_span(event_log(spark, data_dir))


def lifecycle_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.lifecycle_tiers(event_log(spark, data_dir))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.tier_counts(segments.lifecycle_tiers(event_log(spark, data_dir)))


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.status_totals(tier_counts(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.customer_profile(event_log(spark, data_dir))


def standardize_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.standardize_purchase_counts(event_log(spark, data_dir))


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.elbow_curve(clustering.standardize_purchase_counts(event_log(spark, data_dir)))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.kmeans_segments(event_log(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.segment_profile(clustering.kmeans_segments(event_log(spark, data_dir)))


def tier_count_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.tier_count_clustering(tier_counts(spark, data_dir))


def rfm_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.rfm_kmeans_segments(event_log(spark, data_dir))


def rfm_elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering cost by number of segments, on purchase count and spend together."""
    return clustering.rfm_elbow_curve(event_log(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each session did, and the daily share of viewing sessions that bought."""
    return reports.session_funnel(event_log(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.dedupe_events(event_log(spark, data_dir))


def dedupe_events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.dedupe_events_per_user(event_log(spark, data_dir))


def dropped_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.dropped_duplicate_events(event_log(spark, data_dir))


def number_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.number_events(event_log(spark, data_dir))


def previous_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.previous_event_time(event_log(spark, data_dir))


def informative_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.informative_items(item_catalog(spark, data_dir))


def item_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.item_dimension(item_catalog(spark, data_dir))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrich_events(event_log(spark, data_dir), item_catalog(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in each shopper's cart, neither taken out nor bought since."""
    return shoppers.abandoned_carts(event_log(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new buyers who buy again in later months."""
    return shoppers.cohort_retention(event_log(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in one session, how often, and how much more than by chance."""
    return baskets.products_bought_together(event_log(spark, data_dir))


def return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which shoppers are likely to come back within 30 days, beside whether they did."""
    return shoppers.return_forecast(event_log(spark, data_dir))


def rebuild_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its visit, and a session id also where it had lost its own."""
    return visits.rebuild_sessions(event_log(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each product's price stayed the same."""
    return prices.price_history(event_log(spark, data_dir))


def price_since_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the price had changed at each purchase since the shopper last viewed the product."""
    return prices.price_since_last_view(event_log(spark, data_dir))


def lapse_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shoppers still active by the days since their first event."""
    return segments.lapse_curve(event_log(spark, data_dir))


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers who moved from one lifecycle tier to another, month by month."""
    return segments.tier_migration(event_log(spark, data_dir))


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common paths from one purchased category to the next."""
    return paths.category_paths(event_log(spark, data_dir), item_catalog(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each shopper, chosen 30 days before the latest event, and whether they were bought."""
    return recommend.recommend_products(event_log(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product expected to sell in the next 28 days, and a test on the last 28."""
    return demand.demand_forecast(event_log(spark, data_dir))
