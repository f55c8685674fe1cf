"""Reading landed CSV files into raw lines and typed tables.

The files are comma-separated with a header that is skipped, not matched:
fields bind by position.  An unquoted empty field is null, a quoted ``""`` is
an empty string and a quote inside a quoted field is written twice.  Every
field is read as text and typed afterwards by the rules of ``event_files``,
so that a bad value is found and reported instead of silently nulled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.parsing import parse_integer
from basketlens.schemas import ITEM_SCHEMA, RAW_EVENT_FIELDS, RAW_ITEM_FIELDS
from basketlens.sources import event_files

# Stands for null in the reader; it cannot occur in a text file, so only
# unquoted empty fields (``emptyValue``) become null and quoted "" stays "".
_NO_NULL_TOKEN = "\u0001"
# Holds the text of a line with the wrong number of fields.
_CORRUPT = "_corrupt_record"


def _reader(spark: SparkSession, schema: T.StructType, multi_line: bool):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TOKEN)
        .option("emptyValue", "")
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
    )


def read_event_csv(spark: SparkSession, path: str, multi_line: bool = False,
                   glob: str = "*.csv") -> DataFrame:
    """Raw event lines of the CSV files at ``path`` (a file or a folder, not recursive).

    Columns: ``source_file`` (the file name), ``line_no`` (null: the CSV reader
    does not report line positions) and the six fields as text.  ``multiLine``
    allows quoted line breaks but stops large files from being split.
    """
    schema = T.StructType(RAW_EVENT_FIELDS.fields + [T.StructField(_CORRUPT, T.StringType())])
    return _raw_lines(_reader(spark, schema, multi_line).option("pathGlobFilter", glob).csv(path))


def read_event_csv_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                          glob: str = "*.csv") -> DataFrame:
    """Raw event lines of CSV files as they land in ``folder``, as a stream.

    The same dialect and columns as ``read_event_csv``; each file is read whole
    within one micro-batch, so a file's lines are judged together.
    """
    schema = T.StructType(RAW_EVENT_FIELDS.fields + [T.StructField(_CORRUPT, T.StringType())])
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TOKEN)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("pathGlobFilter", glob)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _raw_lines(reader.csv(folder))


def _raw_lines(raw: DataFrame) -> DataFrame:
    with_file = raw.select("*", F.col("_metadata.file_name").alias("source_file"))
    # A line with the wrong number of fields gets an event time that cannot
    # convert, so the typing rules reject its file like any other bad line.
    malformed = F.col(_CORRUPT).isNotNull()
    fields = [F.when(malformed, F.lit("malformed line")).otherwise(F.col(c)).alias(c) if c == "event_time"
              else F.col(c) for c in RAW_EVENT_FIELDS.names]
    return with_file.select("source_file", F.lit(None).cast("long").alias("line_no"), *fields)


def load_events_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Typed events of the CSV event files at ``path``; an invalid file loads nothing.

    Columns: ``table_name`` and the six typed event columns.
    """
    return event_files.load_event_files(read_event_csv(spark, path, multi_line))


def load_csv_directory(spark: SparkSession, folder: str, multi_line: bool = False) -> DataFrame:
    """Every ``*.csv`` file directly in ``folder``, typed, tagged with its table name."""
    return load_events_csv(spark, folder, multi_line)


def load_items_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The product file, typed; any unconvertible id rejects the whole file.

    ``category_id`` is parsed as a 64-bit integer directly from its text and
    never passes through a double.
    """
    schema = T.StructType(RAW_ITEM_FIELDS.fields + [T.StructField(_CORRUPT, T.StringType())])
    raw = _reader(spark, schema, multi_line).csv(path)
    typed = raw.select(
        parse_integer(F.col("product_id"), "int").alias("product_id"),
        parse_integer(F.col("category_id"), "bigint").alias("category_id"),
        F.col("category_code"),
        F.col("brand"),
        F.col("product_id").alias("_pid_text"),
        F.col("category_id").alias("_cid_text"),
        F.col(_CORRUPT),
    )
    bad = (F.col(_CORRUPT).isNotNull()
           | (F.col("_pid_text").isNotNull() & F.col("product_id").isNull())
           | (F.col("_cid_text").isNotNull() & F.col("category_id").isNull()))
    # One-row count of invalid rows, broadcast back: any invalid id fails the load.
    verdict = typed.agg(F.count(F.when(bad, True)).alias("_bad"))
    checked = typed.crossJoin(F.broadcast(verdict))
    failing = F.when(F.col("_bad") > 0, F.raise_error(F.lit(f"invalid product file: {path}")))
    return checked.select(
        *[F.coalesce(failing.cast(f.dataType), F.col(f.name)).alias(f.name) for f in ITEM_SCHEMA.fields]
    )
