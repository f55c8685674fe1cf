"""The one-second dedupe over an event stream, late rows included.

A late row is judged by its event time, so it can be dropped itself or make an
already written row redundant.  The stream keeps one table of every distinct
row seen so far with its verdict (``_keep``), partitioned by event date.  A
micro-batch can change verdicts only on the dates of its rows and up to one gap
later, so it re-flags just those dates, reading the dates before them as
context, stages the result in a table (cutting its lineage from the partitions
it replaces) and overwrites just those partitions.  Its work is proportional
to the dates it touches, not to everything seen.  Re-flagging is a set union followed
by the batch rule, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import seconds_interval
from basketlens.operators.dedupe import DEFAULT_GAP_SECONDS, DEFAULT_KEYS, TIME, flag_rows
from basketlens.schemas import EVENT_COLUMNS
from basketlens.sources.tables import Warehouse
from basketlens.streaming.sinks import checkpoint_for, run_to_completion, start, table_stream

FLAGGED_TABLE = "stream_dedupe_flagged"
DAY = "event_date"


def clean_rows(wh: Warehouse, table: str = FLAGGED_TABLE, columns=EVENT_COLUMNS) -> DataFrame:
    """The current deduplicated rows of a stream dedupe table."""
    return wh.table(table).where("_keep").select(*columns)


def dedupe_stream(events: DataFrame, wh: Warehouse, checkpoint: str, gap_seconds: float = DEFAULT_GAP_SECONDS,
                  table: str = FLAGGED_TABLE) -> DataFrame:
    """Keep ``table`` flagged as the batch dedupe of every event seen so far."""
    keys = list(DEFAULT_KEYS)
    columns = list(events.columns)
    gap = seconds_interval(gap_seconds)
    days_back = max(1, math.ceil(gap_seconds / 86400))
    spark = events.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*columns).distinct().persist()
        try:
            reach = F.sequence(F.to_date(TIME), F.to_date(F.col(TIME) + gap))
            # The touched dates: bounded by the days the data spans.
            touched = sorted(r[DAY] for r in new.select(F.explode(reach).alias(DAY)).distinct().collect())
            if not touched:
                return
            # Each touched date with the day(s) before it, as context.
            context_days = sorted({d - timedelta(days=i) for d in touched for i in range(days_back + 1)})
            context = F.col(DAY).isin(context_days)
            rows = new
            existing = wh.exists(table)
            if existing:
                rows = wh.table(table).where(context).select(*columns).unionByName(new).distinct()
            flagged = (
                flag_rows(rows, keys, gap_seconds)
                .withColumn(DAY, F.to_date(TIME))
                .where(F.col(DAY).isin(touched))
                .select(*columns, "_keep", DAY)
            )
            if existing:
                # Materialise before overwriting the partitions it was read
                # from; the staging table's two slots are reused batch after batch.
                flagged = wh.replace(flagged, f"{table}_staging")
            wh.overwrite_partitions(flagged, table, [DAY])
        finally:
            new.unpersist()

    run_to_completion(start(events, "append", write, checkpoint, wh=wh))
    if not wh.exists(table):
        return spark.createDataFrame([], events.schema)
    return clean_rows(wh, table, columns)


def streaming_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``event_log`` and keep its deduplicated table current."""
    from basketlens.plans.warehouse import warehouse_for

    stream = table_stream(spark, data_dir, "event_log").select(*EVENT_COLUMNS)
    return dedupe_stream(stream, warehouse_for(spark, data_dir), checkpoint_for(spark, data_dir, "dedupe"))
