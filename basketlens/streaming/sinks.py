"""Streaming sources and table sinks.

Results of a stream are kept in warehouse tables through ``foreachBatch``.
Complete-mode results (a few rows) replace their table.  Update-mode results
are appended as versions: each micro-batch writes the new values of the keys
it changed under its batch id, readers take the latest version of each key,
and every ``COMPACT_EVERY`` batches the table is rewritten to one version per
key.  A micro-batch therefore costs work in proportion to its own rows, not to
all state.  Every write is idempotent (a replayed batch overwrites its own
partition), so with the query's checkpoint a restarted stream neither loses
nor double-counts rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.schemas import EVENT_SCHEMA
from basketlens.session import checkpoint_root, dataset_tag, warehouse_root
from basketlens.sources.tables import Warehouse

# Version of the state layout of the streams; part of every checkpoint path so
# that a changed layout starts from fresh state instead of misreading old state.
STATE_VERSION = "v3"


def table_stream(spark: SparkSession, data_dir: str, name: str, schema=EVENT_SCHEMA,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` read as a stream of arriving files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name one file or a folder of part files.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file landing in ``folder``, read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def checkpoint_for(spark: SparkSession, data_dir: str, query: str) -> str:
    """Checkpoint folder of stream ``query`` over ``data_dir`` in the shared checkpoint folder.

    The folder is named after the input and the warehouse folder together:
    the checkpoint records progress into that warehouse's tables, so another
    warehouse starts its own.
    """
    tag = dataset_tag(f"{data_dir.rstrip('/')}|{warehouse_root(spark)}")
    return f"{checkpoint_root(spark)}/basketlens_{tag}/{STATE_VERSION}/{query}"


def warehouse_checkpoint(wh: Warehouse, checkpoint: str, query: str) -> str:
    """The checkpoint folder under ``checkpoint`` that belongs to this warehouse.

    A generation id kept inside the warehouse names the folder, so a warehouse
    that was removed and rebuilt starts from fresh stream state instead of
    resuming progress whose result tables are gone.
    """
    marker = f"{wh.root}/_streams/{query}"
    try:
        row = wh.spark.read.text(marker).first()
        generation = row["value"] if row else None
    except Exception:  # no marker yet: this warehouse has not run the stream
        generation = None
    if not generation:
        generation = uuid.uuid4().hex[:12]
        wh.spark.createDataFrame([(generation,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
    return f"{checkpoint.rstrip('/')}/{generation}"


def replace_sink(wh: Warehouse, name: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer that makes each complete-mode result the table's rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        wh.replace(batch, name)
    return write


VERSION = "_version"
# Micro-batches between compactions of a versioned table.
COMPACT_EVERY = 20


def latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of every key (null a value of its own), without the version column."""
    values = [c for c in versions.columns if c not in keys and c != VERSION]
    newest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), VERSION).alias("_newest"))
    return newest.select(*keys, *[F.col("_newest")[c].alias(c) for c in values])


def versioned_sink(wh: Warehouse, name: str, keys: Sequence[str],
                   compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer appending update-mode rows as versions of their keys.

    Batch ``b`` writes version ``2b + 1``; the compaction after it writes
    version ``2b``, which sorts before it, so a replay of batch ``b`` rewrites
    only its own rows and never the compacted ones.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        own = F.lit(2 * batch_id + 1).cast("long")
        wh.overwrite_partitions(batch.withColumn(VERSION, own), name, [VERSION])
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compacted = latest_versions(wh.table(name), keys).withColumn(VERSION, F.lit(2 * batch_id).cast("long"))
            wh.replace(compacted, name, partition_by=[VERSION], rebalance=True)
    return write


def versioned_table(wh: Warehouse, name: str, keys: Sequence[str]) -> DataFrame:
    """Current rows of a table written by ``versioned_sink``."""
    return latest_versions(wh.table(name), keys)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait until the stream has processed everything that had arrived when it started."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def start(stream: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = True, wh: Warehouse | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` stream.

    ``available_now`` processes what has landed (in as many micro-batches as
    the source's rate limits make) and then stops, for scheduled runs;
    otherwise the stream keeps running until stopped.
    """
    if wh is not None:
        checkpoint = warehouse_checkpoint(wh, checkpoint, checkpoint.rstrip("/").rsplit("/", 1)[-1])
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
