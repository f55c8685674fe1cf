"""Ingesting raw event files as they land.

Each landed file holds the raw lines of one event file, whole.  Every
micro-batch types its files, rejects the invalid ones whole and reports them,
and appends the rows of valid monthly files to the merged event table.  Rows
are written under their micro-batch id and a replayed batch overwrites its own
partition, so a restarted stream adds no file twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from basketlens.sources import event_files
from basketlens.sources.tables import Warehouse
from basketlens.streaming.sinks import run_to_completion, start

log = logging.getLogger(__name__)

MERGED_TABLE = "streamed_merged_events"
REPORT_TABLE = "streamed_file_report"
BATCH = "batch_id"


def ingest_event_files(lines: DataFrame, wh: Warehouse, checkpoint: str,
                       pattern: str = event_files.MONTHLY_TABLE_PATTERN,
                       merged_table: str = MERGED_TABLE, report_table: str = REPORT_TABLE) -> DataFrame:
    """Run the ingest stream over ``lines`` (a stream of raw lines) until it is idle."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            report = event_files.file_report(batch, pattern).withColumn(BATCH, F.lit(batch_id))
            wh.overwrite_partitions(report, report_table, [BATCH])
            for row in wh.table(report_table).where((F.col(BATCH) == batch_id) & ~F.col("loaded")).collect():
                log.warning("rejected event file %s: %d invalid lines", row["source_file"], row["bad_lines"])
            accepted = wh.table(report_table).where(F.col(BATCH) == batch_id)
            rows = event_files.union_monthly_events(batch, pattern, accepted).withColumn(BATCH, F.lit(batch_id))
            wh.overwrite_partitions(rows, merged_table, [BATCH])
        finally:
            batch.unpersist()

    run_to_completion(start(lines, "append", write, checkpoint, wh=wh))
    if not wh.exists(merged_table):
        return lines.sparkSession.createDataFrame([], EVENT_SCHEMA)
    return wh.table(merged_table).select(*EVENT_COLUMNS)
