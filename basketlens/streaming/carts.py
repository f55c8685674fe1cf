"""Reminders of what shoppers left in the cart, kept current while events stream in.

The stream keeps the cart moves of each shopper and hour in a table partitioned
by date.  Moves are merged by minima and maxima, so rows that arrive late, again or
in another order lead to the same table.  A micro-batch can change visits on the
dates of its rows, and visits become due as the latest event time moves on.  Only
visits that touch these dates are strung together again, reading as many dates
around them as the visits reach; their reminders replace the ones written before.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import seconds_interval
from basketlens.operators.visits import REMINDER_PAUSE, cart_moves, left_in_cart, merge_cart_moves, visits
from basketlens.sources.tables import Warehouse
from basketlens.streaming.sinks import checkpoint_for, run_to_completion, start, table_stream

REMINDERS_TABLE = "stream_cart_reminders"
DAY = "event_date"
COLUMNS = ["user_id", "product_id", "carted_at", "remind_at"]
PAUSE = timedelta(seconds=REMINDER_PAUSE)


def days_between(first: date, last: date) -> set[date]:
    return {first + timedelta(days=n) for n in range((last - first).days + 1)}


def on_days(df: DataFrame, days: set[date]) -> DataFrame:
    return df.where(F.col(DAY).isin(sorted(days)))


def add_moves(wh: Warehouse, table: str, batch: DataFrame) -> set[date]:
    """Merge the batch's cart moves into ``table``; the dates they are on."""
    moves = cart_moves(batch)
    days = {r[0] for r in moves.select(F.to_date("first_time")).distinct().collect()}
    if days and wh.exists(table):
        moves = merge_cart_moves(on_days(wh.table(table), days).drop(DAY).unionByName(moves))
        # Written elsewhere first, as the partitions it reads are replaced.
        moves = wh.replace(moves, f"{table}_staging")
    if days:
        wh.overwrite_partitions(moves.withColumn(DAY, F.to_date("first_time")), table, [DAY])
    return days


def visits_touching(moves: DataFrame, days: set[date]) -> tuple[DataFrame, set[date]]:
    """user_id, visit_start and visit_end of all visits with events on ``days``, and the dates read to find them whole."""
    pause = seconds_interval(REMINDER_PAUSE)
    context = {d + timedelta(days=n) for d in days for n in (-1, 0, 1)}
    while True:
        blocks = on_days(moves, context).groupBy("user_id", "block").agg(
            F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
            F.max(F.col(DAY).isin(sorted(days))).alias("touching"))
        touching = (visits(blocks, REMINDER_PAUSE).groupBy("user_id", "visit_start", "visit_end")
                    .agg(F.max("touching").alias("touching")).where("touching").drop("touching"))
        reach = F.explode(F.array(F.to_date(F.col("visit_start") - pause), F.to_date(F.col("visit_end") + pause)))
        beyond = {r[0] for r in touching.select(reach).distinct().collect()} - context
        if not beyond:
            return touching, context
        context |= beyond


def remind_stream(events: DataFrame, wh: Warehouse, checkpoint: str, table: str = REMINDERS_TABLE) -> DataFrame:
    """Keep ``table`` equal to the reminders due by the latest event seen so far."""
    moves_table, clock = f"{table}_moves", f"{table}_clock"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            seen = batch.agg(F.max("event_time").alias("now")).first()["now"]
            if seen is None:
                return
            before = wh.table(clock).first()["now"] if wh.exists(clock) else seen
            now = max(before, seen)
            days = add_moves(wh, moves_table, batch)
        finally:
            batch.unpersist()
        if not wh.exists(moves_table):
            return
        days |= days_between((before - PAUSE).date(), now.date())
        moves = wh.table(moves_table)
        touching, context = visits_touching(moves, days)
        due = (left_in_cart(on_days(moves, context)).join(touching, ["user_id", "visit_start", "visit_end"], "left_semi")
               .where(F.col("remind_at") < F.lit(now)).select(*COLUMNS, F.to_date("visit_end").alias(DAY)))
        if wh.exists(table):
            old = on_days(wh.table(table), context).where("user_id is not null").alias("o")
            ended = F.col("remind_at") - seconds_interval(REMINDER_PAUSE)
            kept = old.join(touching.alias("t"), (F.col("o.user_id") == F.col("t.user_id"))
                            & ended.between(F.col("visit_start"), F.col("visit_end")), "left_anti")
            # Written elsewhere first, as the partitions it reads are replaced.
            due = wh.replace(due.unionByName(kept), f"{table}_staging")
        # A row without a shopper for each date, so that dates left without reminders are replaced too.
        empty = wh.spark.createDataFrame([(d,) for d in sorted(context)], f"{DAY} date")
        wh.overwrite_partitions(due.unionByName(empty, allowMissingColumns=True), table, [DAY])
        # Last, so that a batch that is repeated after a stop starts from the same time.
        wh.replace(wh.spark.createDataFrame([(now,)], "now timestamp_ntz"), clock)

    run_to_completion(start(events, "append", write, checkpoint, wh=wh))
    if not wh.exists(table):
        return wh.spark.createDataFrame([], "user_id bigint, product_id int, carted_at timestamp_ntz, remind_at timestamp_ntz")
    return wh.table(table).where("user_id is not null").select(*COLUMNS)


def streaming_cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``event_log`` and remind shoppers of what they left in the cart an hour ago."""
    from basketlens.plans.warehouse import warehouse_for

    return remind_stream(table_stream(spark, data_dir, "event_log"), warehouse_for(spark, data_dir),
                         checkpoint_for(spark, data_dir, "cart_reminders"))
