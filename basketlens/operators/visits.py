"""Visits: runs of one shopper's events without a long pause, and what they tell.

Events of a shopper in one block of time no longer than the allowed pause always
belong to the same visit.  So the events are first reduced to one row for each
shopper and block, which combines before the shuffle, and only these rows are
strung together.  A shopper with a large share of all events has no more blocks
than the time span allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import seconds_interval
from basketlens.operators.dedupe import time_bucket
from basketlens.operators.filters import PURCHASE
from basketlens.operators.shoppers import CART, REMOVAL

REMINDER_PAUSE = 3600
SESSION_PAUSE = 1800


def visits(blocks: DataFrame, pause_seconds: int) -> DataFrame:
    """Add ``visit_start`` and ``visit_end`` to rows of user_id, block, first_time and last_time."""
    shopper = Window.partitionBy("user_id").orderBy("block")
    new = F.col("first_time") - F.lag("last_time").over(shopper) > seconds_interval(pause_seconds)
    starts = F.when(F.coalesce(new, F.lit(True)), F.col("first_time"))
    visit = Window.partitionBy("user_id", "visit_start")
    return (blocks.withColumn("_new", starts)
            .withColumn("visit_start", F.last("_new", ignorenulls=True).over(shopper)).drop("_new")
            .withColumn("visit_end", F.max("last_time").over(visit)))


def cart_moves(events: DataFrame) -> DataFrame:
    """For each shopper, hour and product: first and last event, last time put in the cart, last time taken out or bought.

    Each value is a minimum or maximum, so rows of this form can be merged in
    any order and more than once (``merge_cart_moves``).
    """
    def latest(*types: str) -> Column:
        return F.max(F.when(F.col("event_type").isin(*types), F.col("event_time")))

    return (events.where("user_id is not null")
            .groupBy("user_id", time_bucket(F.col("event_time"), REMINDER_PAUSE).alias("block"), "product_id")
            .agg(F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
                 latest(CART).alias("carted_at"), latest(REMOVAL, PURCHASE).alias("settled_at")))


def merge_cart_moves(moves: DataFrame) -> DataFrame:
    """One row for each shopper, hour and product again, after moves from several sources were united."""
    return moves.groupBy("user_id", "block", "product_id").agg(
        F.min("first_time").alias("first_time"),
        *[F.max(c).alias(c) for c in ("last_time", "carted_at", "settled_at")])


def left_in_cart(moves: DataFrame) -> DataFrame:
    """Products that a visit put in the cart and neither took out nor bought afterwards.

    A removal or purchase at the very time of the last cart event settles it.
    ``remind_at`` is one pause after the visit's last event; ``visit_start``
    and ``visit_end`` name the visit.
    """
    blocks = moves.groupBy("user_id", "block").agg(F.min("first_time").alias("first_time"),
                                                   F.max("last_time").alias("last_time"))
    spans = visits(blocks, REMINDER_PAUSE).select("user_id", "block", "visit_start", "visit_end")
    carts = (moves.where("product_id is not null and (carted_at is not null or settled_at is not null)")
             .join(spans, ["user_id", "block"]).groupBy("user_id", "product_id", "visit_start", "visit_end")
             .agg(F.max("carted_at").alias("carted_at"), F.max("settled_at").alias("settled_at")))
    return (carts.where("carted_at is not null and (settled_at is null or settled_at < carted_at)")
            .withColumn("remind_at", F.col("visit_end") + seconds_interval(REMINDER_PAUSE)).drop("settled_at"))


def cart_reminders(events: DataFrame) -> DataFrame:
    """Reminders that are due by the latest event of all: ``left_in_cart`` of the visits that ended an hour before it."""
    now = events.agg(F.max("event_time").alias("_now"))
    return (left_in_cart(cart_moves(events)).crossJoin(F.broadcast(now)).where("remind_at < _now")
            .select("user_id", "product_id", "carted_at", "remind_at"))


def _seconds_text(ts: Column) -> Column:
    """A timestamp as text, always with six decimals."""
    text = ts.cast("string")
    return F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")


def rebuild_sessions(events: DataFrame, pause_seconds: int = SESSION_PAUSE) -> DataFrame:
    """Add ``visit_start`` and ``session_id`` to every event; an event without a session gets its visit's.

    The session of the latest event up to this one counts, else that of the
    earliest later one; of several at one time the first in text order.  A
    visit without any gets a new id, made of shopper and start.  Events without
    a shopper keep their session.
    """
    columns, time = events.columns, F.col("event_time")
    events = events.withColumn("_block", time_bucket(time, pause_seconds))
    # Dealt out by block, the rows of one moment are together too: both aggregates take one shuffle.
    moments = (events.where("user_id is not null").select("user_id", F.col("_block").alias("block"), "event_time", "user_session")
               .repartition("user_id", "block")
               .groupBy("user_id", "block", "event_time").agg(F.min("user_session").alias("_own")))
    named = F.when(F.col("_own").isNotNull(), time)
    blocks = moments.groupBy("user_id", "block").agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
        F.min_by("_own", named).alias("_first"), F.max_by("_own", named).alias("_last"))
    # Session ids are most of a row, and most blocks have a single one: it is kept once.
    blocks = blocks.withColumn("_last", F.nullif("_last", "_first"))
    visit = Window.partitionBy("user_id", "visit_start")
    up_to_now = (Window.unboundedPreceding, -1)

    def nearest(name: str | Column, order: Column, window, frame: tuple[int, int]) -> Column:
        return F.last(name, ignorenulls=True).over(window.orderBy(order).rowsBetween(*frame))

    blocks = visits(blocks, pause_seconds).select(
        "user_id", F.col("block").alias("_block"), "visit_start",
        nearest(F.coalesce("_last", "_first"), F.col("block"), visit, up_to_now).alias("_before"),
        nearest("_first", F.col("block").desc(), visit, up_to_now).alias("_after"))
    blocks = blocks.withColumn("_after", F.when(F.col("_before").isNull(), F.col("_after")))
    inside = Window.partitionBy("user_id", "_block")
    new_id = F.concat(F.col("user_id").cast("string"), F.lit(" "), _seconds_text(F.col("visit_start")))
    found = F.coalesce("_earlier", "_before", "_later", "_after", new_id)
    return (events.join(blocks, ["user_id", "_block"], "left")
            .withColumn("_own", F.min("user_session").over(Window.partitionBy("user_id", "_block", "event_time")))
            .withColumn("_earlier", nearest("_own", time, inside, (Window.unboundedPreceding, 0)))
            .withColumn("_later", nearest("_own", time.desc(), inside, up_to_now))
            .select(*columns, "visit_start", F.coalesce("user_session", F.when(F.col("user_id").isNotNull(), found)).alias("session_id")))


def _visits_sql(pause: str) -> str:
    return f"""
WITH t AS (SELECT DISTINCT user_id, event_time FROM event_log WHERE user_id IS NOT NULL),
p AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) > INTERVAL {pause} AS pause FROM t),
n AS (SELECT *, count(*) FILTER (pause IS NULL OR pause)
        OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS visit FROM p),
v AS (SELECT e.*, visit FROM event_log e JOIN n ON e.user_id = n.user_id AND e.event_time = n.event_time)"""


CART_REMINDERS_SQL = _visits_sql("1 HOUR") + """,
ends AS (SELECT user_id, visit, max(event_time) + INTERVAL 1 HOUR AS remind_at FROM v GROUP BY ALL),
c AS (SELECT user_id, visit, product_id, max(event_time) FILTER (event_type = 'cart') AS carted_at,
             max(event_time) FILTER (event_type IN ('remove_from_cart', 'purchase')) AS settled_at
      FROM v WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT user_id, product_id, carted_at, remind_at FROM c JOIN ends USING (user_id, visit)
WHERE carted_at IS NOT NULL AND (settled_at IS NULL OR settled_at < carted_at)
  AND remind_at < (SELECT max(event_time) FROM event_log)
"""

REBUILD_SESSIONS_SQL = _visits_sql("30 MINUTE") + """,
m AS (SELECT user_id, visit, event_time, min(user_session) AS own FROM v GROUP BY ALL),
f AS (SELECT *, min(event_time) OVER (PARTITION BY user_id, visit) AS visit_start,
             last_value(own IGNORE NULLS) OVER (PARTITION BY user_id, visit ORDER BY event_time) AS earlier,
             first_value(own IGNORE NULLS) OVER (PARTITION BY user_id, visit ORDER BY event_time
                                                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later FROM m)
SELECT e.*, visit_start, CASE WHEN e.user_id IS NULL THEN user_session ELSE
         coalesce(user_session, earlier, later, e.user_id || ' ' || strftime(visit_start, '%Y-%m-%d %H:%M:%S.%f')) END
FROM event_log e LEFT JOIN f ON e.user_id = f.user_id AND e.event_time = f.event_time
"""
