"""Projections and predicates of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The event type the sales reports read; compared exactly, case-sensitive.
PURCHASE = "purchase"

# The reporting period of the sales-trend reports, inclusive at both ends.
REPORT_START = "2022-10-01 00:00:00"
REPORT_END = "2023-02-28 23:59:59"


def filter_event_type(events: DataFrame, event_type: str = PURCHASE) -> DataFrame:
    """Rows whose ``event_type`` equals ``event_type`` exactly; null types drop out."""
    return events.where(F.col("event_type") == F.lit(event_type))


def filter_time_range(events: DataFrame, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Rows with ``start <= event_time <= end`` (zone-less literals, microsecond precision)."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return events.where(F.col("event_time").between(lo, hi))


def period_purchases(events: DataFrame, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Purchase rows of the reporting period."""
    return filter_time_range(filter_event_type(events), start, end)


def project_purchases(events: DataFrame, narrow: bool = False) -> DataFrame:
    """Time, price, category code, brand and user of each row; ``narrow`` keeps user and price."""
    if narrow:
        return events.select("user_id", "price")
    return events.select("event_time", "price", "category_code", "brand", "user_id")


def filter_value_band(df: DataFrame, col: str, lo: float = 28, hi: float = 43) -> DataFrame:
    """Rows whose ``col`` lies in the closed band ``[lo, hi]``; nulls are out."""
    return df.where(F.col(col).between(F.lit(lo), F.lit(hi)))
