"""Removal of repeated and burst events, and the window columns behind it.

The rule: within a partition of events sharing ``keys`` (by default event type
and product; null is a value of its own), in time order, an event is kept if
it is the first or lies more than ``gap`` after the event just before it,
whether or not that one was kept.  Among events with equal keys and time at
most one survives: the first in the order of the remaining columns
(ascending, nulls first).

The plan first collapses exact copies with a hash aggregate over all columns,
which combines map-side, so a batch re-sent many times shrinks before any
shuffle.  The distinct rows are then windowed per (keys, time bucket), not per
key, so a product with a third of all events is spread over as many tasks as
it has buckets.  A row within ``gap`` of the end of its bucket is copied into
the following bucket(s) as context, which is all the first rows of a bucket
need to see.  Windows that need the whole history of a partition (numbering,
previous time) instead read a per-bucket summary, whose window runs over
buckets, not rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import seconds_interval
from basketlens.operators.rows import expand_counts

DEFAULT_KEYS = ("event_type", "product_id")
PER_USER_KEYS = ("event_type", "product_id", "user_id")
DEFAULT_GAP_SECONDS = 1.0
TIME = "event_time"

# Width of the time buckets, in gaps (at least two minutes).  Rows in the last
# gap of a bucket are copied once into the next bucket, so about one row in
# BUCKET_GAPS is copied; one window group holds one key's rows of one bucket.
BUCKET_GAPS = 120
NO_TIME_BUCKET = -2**62


def bucket_seconds_for(gap_seconds: float, bucket_seconds: int | None = None) -> int:
    """Width of the time buckets for a gap of ``gap_seconds``."""
    return bucket_seconds or max(BUCKET_GAPS, int(math.ceil(BUCKET_GAPS * gap_seconds)))


def _epoch_seconds(ts: Column) -> Column:
    # Whole seconds since 1970 of a zone-less timestamp, from its calendar
    # fields, so that no session time zone (and no daylight-saving jump) applies.
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Non-decreasing bucket number of a timestamp."""
    return F.floor(_epoch_seconds(ts) / F.lit(width_seconds)).cast("long")


def _rest(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in keys and c != TIME]


def distinct_rows(events: DataFrame) -> DataFrame:
    """Each distinct row once, with ``_c``, its number of copies."""
    return events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_c"))


def flag_rows(rows: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, gap_seconds: float = DEFAULT_GAP_SECONDS,
              bucket_seconds: int | None = None) -> DataFrame:
    """Add ``_keep`` to distinct rows: whether the gap rule keeps one copy of the row."""
    keys = list(keys)
    width = bucket_seconds_for(gap_seconds, bucket_seconds)
    gap = seconds_interval(gap_seconds)
    t = F.col(TIME)
    own = time_bucket(t, width)
    reach = time_bucket(t + gap, width)
    rest = [c for c in _rest(rows, keys) if not c.startswith("_")]
    spread = rows.withColumn("_own", own).withColumn("_bucket", F.explode(F.sequence(own, reach)))
    w = Window.partitionBy(*keys, "_bucket").orderBy(TIME, *rest)
    flagged = spread.withColumn("_prev", F.lag(TIME).over(w)).where(F.col("_bucket") == F.col("_own"))
    keep = F.col("_prev").isNull() | ((t - F.col("_prev")) > gap)
    return flagged.withColumn("_keep", keep).drop("_own", "_bucket", "_prev")


def dedupe_events(events: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                  gap_seconds: float = DEFAULT_GAP_SECONDS,
                  bucket_seconds: int | None = None) -> DataFrame:
    """Events kept by the gap rule, all columns unchanged and in input order."""
    flagged = flag_rows(events.distinct(), keys, gap_seconds, bucket_seconds)
    return flagged.where("_keep").select(*events.columns)


def dedupe_events_per_user(events: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS,
                           bucket_seconds: int | None = None) -> DataFrame:
    """The gap rule with ``user_id`` in the key, so different shoppers never collapse."""
    return dedupe_events(events, PER_USER_KEYS, gap_seconds, bucket_seconds)


def dropped_duplicate_events(events: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                             gap_seconds: float = DEFAULT_GAP_SECONDS,
                             bucket_seconds: int | None = None) -> DataFrame:
    """The rows ``dedupe_events`` removes, as a bag: every copy but the kept one."""
    flagged = flag_rows(distinct_rows(events), keys, gap_seconds, bucket_seconds)
    dropped = flagged.withColumn("_n", F.col("_c") - F.col("_keep").cast("long"))
    return expand_counts(dropped, "_n").select(*events.columns)


def _bucket_context(rows: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Distinct rows with ``_key`` (the partition keys as one struct), ``_bucket``,
    the last time of the previous non-empty bucket (``_last_before``) and the
    number of rows in earlier buckets (``_rows_before``).

    Structs compare null fields as equal, so ``_key`` joins like the keys with
    null as a value of its own, and the join's partitioning on
    (``_key``, ``_bucket``) is the one the row window needs next.

    Both sides of the join read the same columns of ``rows`` under the same
    filters, so Spark shuffles the distinct rows once: the bucket is never null
    (events without a time come first), and the summary always reads ``_c``.
    """
    bucket = F.coalesce(time_bucket(F.col(TIME), width), F.lit(NO_TIME_BUCKET))
    rows = rows.where("_c > 0").withColumn("_key", F.struct(*keys)).withColumn("_bucket", bucket)
    per_bucket = rows.groupBy("_key", "_bucket").agg(F.max(TIME).alias("_last"), F.sum("_c").alias("_bucket_n"))
    # A window over the buckets of one partition: its size is the number of
    # buckets, bounded by the time span, never by the number of events.
    wb = Window.partitionBy("_key").orderBy("_bucket")
    per_bucket = per_bucket.select(
        "_key", "_bucket",
        F.lag("_last").over(wb).alias("_last_before"),
        F.coalesce(F.sum("_bucket_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_rows_before"),
    )
    return rows.join(per_bucket, ["_key", "_bucket"], "inner")


def previous_event_time(events: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                        bucket_seconds: int | None = None) -> DataFrame:
    """Add ``prev_time``: the time of the event just before, in the same partition.

    Of rows tied in time, one gets the previous distinct time (null at the start
    of the partition) and the others the tied time itself.
    """
    keys = list(keys)
    cols = events.columns
    width = bucket_seconds_for(DEFAULT_GAP_SECONDS, bucket_seconds)
    rows = _bucket_context(distinct_rows(events), keys, width)
    w = Window.partitionBy("_key", "_bucket").orderBy(TIME, *_rest(events, keys))
    rows = rows.withColumn("_first_prev", F.coalesce(F.lag(TIME).over(w), F.col("_last_before")))
    # The first copy of a distinct row follows the row before it; its other
    # copies follow the first copy, at the same time.
    parts = F.array(
        F.struct(F.col("_first_prev").alias("prev_time"), F.lit(1).cast("long").alias("_k")),
        F.struct(F.col(TIME).alias("prev_time"), (F.col("_c") - 1).alias("_k")),
    )
    spread = rows.select(*cols, F.explode(parts).alias("_p")).select(*cols, "_p.prev_time", F.col("_p._k").alias("_k"))
    return expand_counts(spread, "_k").select(*cols, "prev_time")


def number_events(events: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                  bucket_seconds: int | None = None) -> DataFrame:
    """Add ``row_num``: 1, 2, ... in time order within each partition.

    Rows tied in time take consecutive numbers; which tied row takes which is open.
    """
    keys = list(keys)
    cols = events.columns
    width = bucket_seconds_for(DEFAULT_GAP_SECONDS, bucket_seconds)
    rows = _bucket_context(distinct_rows(events), keys, width)
    w = Window.partitionBy("_key", "_bucket").orderBy(TIME, *_rest(events, keys))
    before = F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranged = rows.withColumn("_start", F.col("_rows_before") + before)
    out = expand_counts(ranged, "_c", index_col="_copy")
    return out.select(*cols, (F.col("_start") + F.col("_copy") + 1).alias("row_num"))


def dedupe_sql(keys: Sequence[str] = DEFAULT_KEYS, source: str = "event_log") -> str:
    """Reference SQL of the gap rule over the relation ``source`` (DuckDB dialect)."""
    rest = [c for c in ("price", "user_id", "user_session") if c not in keys]
    part = ", ".join(keys)
    tie = ", ".join(f"{c} ASC NULLS FIRST" for c in rest)
    return f"""
WITH reps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {part}, event_time ORDER BY {tie}) AS rn FROM {source})
  WHERE rn = 1),
flagged AS (
  SELECT *, lag(event_time) OVER (PARTITION BY {part} ORDER BY event_time) AS prev FROM reps)
SELECT event_time, event_type, product_id, price, user_id, user_session FROM flagged
WHERE prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1000000
"""


DEDUPE_EVENTS_SQL = dedupe_sql(DEFAULT_KEYS)
DEDUPE_EVENTS_PER_USER_SQL = dedupe_sql(PER_USER_KEYS)

DROPPED_DUPLICATE_EVENTS_SQL = f"""
SELECT event_time, event_type, product_id, price, user_id, user_session FROM event_log
EXCEPT ALL
({DEDUPE_EVENTS_SQL})
"""

_TIE_ORDER = "event_time, price ASC NULLS FIRST, user_id ASC NULLS FIRST, user_session ASC NULLS FIRST"

NUMBER_EVENTS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY event_type, product_id ORDER BY {_TIE_ORDER}) AS row_num
FROM event_log
"""

PREVIOUS_EVENT_TIME_SQL = f"""
SELECT *, lag(event_time) OVER (PARTITION BY event_type, product_id ORDER BY {_TIE_ORDER}) AS prev_time
FROM event_log
"""
