"""Reading the shop's input tables from a data folder, or events from a catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.schemas import EVENT_COLUMNS, ITEM_SCHEMA, RAW_EVENT_LINE_SCHEMA

EVENT_LOG = "event_log"
EVENT_LINES = "event_lines"
ITEM_CATALOG = "item_catalog"
# Put before the name of a catalog table to read events from it instead of a folder.
TABLE_PREFIX = "table:"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged six-column event table, or those columns of the catalog table that ``table:NAME`` names."""
    if data_dir.startswith(TABLE_PREFIX):
        return spark.table(data_dir.removeprefix(TABLE_PREFIX)).select(*EVENT_COLUMNS)
    return read_table(spark, data_dir, EVENT_LOG).select(*EVENT_COLUMNS)


def inputs_state(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """A text that changes when files of the ``tables`` in ``data_dir`` are added, removed or written again."""
    states = []
    for name in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        held = files.getContentSummary(path)
        states.append(f"{path} {files.getFileStatus(path).getModificationTime()} {held.getFileCount()} {held.getLength()}")
    return "\n".join(states)


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields of the landed event files, one row per data line."""
    return read_table(spark, data_dir, EVENT_LINES).select(*RAW_EVENT_LINE_SCHEMA.names)


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product file as loaded."""
    return read_table(spark, data_dir, ITEM_CATALOG).select(*ITEM_SCHEMA.names)
