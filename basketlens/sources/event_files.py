"""Typed, all-or-nothing loading of raw event files.

Raw event files land as CSV text.  Each data line becomes one row of raw
fields with its ``source_file`` and ``line_no``; this module types those
fields, finds the lines that do not convert, and loads a file only when every
one of its lines is valid.  A file is the unit of acceptance: one bad field
rejects the whole file, so a partly broken month never reaches the warehouse.

All per-file work is a grouped aggregate keyed by file name (one small row per
file), joined back to the lines; no file's lines are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.parsing import parse_event_time, parse_integer, parse_money, parse_uuid
from basketlens.schemas import EVENT_COLUMNS, RAW_EVENT_LINE_SCHEMA

# Names of monthly event tables that the merge reads, as a SQL LIKE pattern.
# "_" matches any one character and "%" any run of characters.
MONTHLY_TABLE_PATTERN = "data_202%"

# Suffix of the files that are loaded; other files in the landing folder are
# ignored.  The test is case-sensitive.
CSV_SUFFIX = ".csv"

RAW_LINE_COLUMNS = RAW_EVENT_LINE_SCHEMA.names


def csv_lines(lines: DataFrame) -> DataFrame:
    """The raw lines of files whose name ends in ``.csv``."""
    return lines.where(F.col("source_file").endswith(CSV_SUFFIX))


def table_name_of(source_file: Column) -> Column:
    """Table name of a file: its name without ``.csv``, lower-cased."""
    return F.lower(F.regexp_replace(source_file, r"\.csv$", ""))


def typed_fields(lines: DataFrame) -> DataFrame:
    """Add ``t_<field>`` typed values and an ``invalid`` flag to raw lines.

    A field is invalid when it holds text that does not convert; a null
    ``event_time`` is invalid too, since the event time is required.
    """
    typed = {
        "t_event_time": parse_event_time(F.col("event_time")),
        "t_event_type": F.col("event_type"),
        "t_product_id": parse_integer(F.col("product_id"), "int"),
        "t_price": parse_money(F.col("price")),
        "t_user_id": parse_integer(F.col("user_id"), "bigint"),
        "t_user_session": parse_uuid(F.col("user_session")),
    }
    out = lines.withColumns(typed)
    bad = F.col("t_event_time").isNull()
    for field in ("product_id", "price", "user_id", "user_session"):
        bad = bad | (F.col(field).isNotNull() & F.col(f"t_{field}").isNull())
    return out.withColumn("invalid", bad)


def enforce_event_schema(lines: DataFrame) -> DataFrame:
    """Typed rows of raw lines, each with ``invalid``: the six event columns typed
    by the conversion rules, plus ``source_file``, ``line_no`` and the flag."""
    typed = typed_fields(lines)
    return typed.select("source_file", "line_no", *[F.col(f"t_{c}").alias(c) for c in EVENT_COLUMNS], "invalid")


def file_report(lines: DataFrame, pattern: str = MONTHLY_TABLE_PATTERN) -> DataFrame:
    """One row per ``.csv`` file: lines, invalid lines, and whether it loads and merges.

    Columns: source_file, table_name, lines, bad_lines, loaded, merged.
    """
    per_file = (
        typed_fields(csv_lines(lines))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("invalid"), True)).alias("bad_lines"),
        )
    )
    table = table_name_of(F.col("source_file"))
    loaded = F.col("bad_lines") == 0
    return per_file.select(
        "source_file",
        table.alias("table_name"),
        "lines",
        "bad_lines",
        loaded.alias("loaded"),
        (loaded & table.like(pattern)).alias("merged"),
    )


def _accepted_files(report: DataFrame) -> DataFrame:
    # One row per accepted file.  The file list is what Spark's own file
    # listing already holds on the driver, so broadcasting it is bounded by
    # the landing folder's metadata, not by the data.
    return F.broadcast(report.where("loaded").select("source_file", "table_name"))


def load_event_files(lines: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """Typed rows of every valid ``.csv`` file, tagged with its table name.

    A file with any invalid field contributes no rows.  Columns: table_name,
    then the six typed event columns.  Repeats are kept.  ``report`` is the
    ``file_report`` of ``lines`` when it is already at hand.
    """
    typed = typed_fields(csv_lines(lines)).drop("table_name")
    accepted = _accepted_files(file_report(lines) if report is None else report)
    return typed.join(accepted, "source_file", "inner").select(
        "table_name", *[F.col(f"t_{c}").alias(c) for c in EVENT_COLUMNS]
    )


def bad_event_lines(lines: DataFrame) -> DataFrame:
    """Raw lines of ``.csv`` files with at least one invalid field, unchanged."""
    return typed_fields(csv_lines(lines)).where("invalid").select(*RAW_LINE_COLUMNS)


def discover_event_tables(report: DataFrame, pattern: str = MONTHLY_TABLE_PATTERN) -> DataFrame:
    """Names of the loaded per-file tables that match the monthly pattern."""
    return (
        report.where(F.col("loaded") & F.col("table_name").like(pattern))
        .select("table_name")
        .distinct()
    )


def union_monthly_events(lines: DataFrame, pattern: str = MONTHLY_TABLE_PATTERN,
                         report: DataFrame | None = None) -> DataFrame:
    """The typed rows of every loaded table matching ``pattern``, repeats kept."""
    loaded = load_event_files(lines, report)
    return loaded.where(F.col("table_name").like(pattern)).select(*EVENT_COLUMNS)


# Reference SQL (DuckDB dialect) of the typing rules over ``event_lines``.
TYPED_EVENT_LINES_SQL = r"""
WITH raw AS (SELECT * FROM event_lines WHERE source_file LIKE '%.csv'),
t AS (
  SELECT *,
    TRY_CAST(trim(regexp_replace(regexp_replace(event_time, '(:[0-9.]+)\s*[+-]\d{2}(:?\d{2})?$', '\1'), '\s*(UTC|GMT|Z)$', '')) AS TIMESTAMP) AS t_event_time,
    CASE WHEN regexp_full_match(product_id, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(product_id) AS INTEGER) END AS t_product_id,
    CASE WHEN regexp_full_match(regexp_replace(price, '[$,]', '', 'g'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
         THEN TRY_CAST(trim(regexp_replace(price, '[$,]', '', 'g')) AS DECIMAL(19,2)) END AS t_price,
    CASE WHEN regexp_full_match(user_id, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS t_user_id,
    CASE WHEN regexp_full_match(user_session, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
         THEN lower(user_session) END AS t_user_session
  FROM raw)
SELECT *, (t_event_time IS NULL
           OR (product_id IS NOT NULL AND t_product_id IS NULL)
           OR (price IS NOT NULL AND t_price IS NULL)
           OR (user_id IS NOT NULL AND t_user_id IS NULL)
           OR (user_session IS NOT NULL AND t_user_session IS NULL)) AS invalid
FROM t
"""

EVENT_FILE_VALIDATION_SQL = f"""
SELECT source_file, lower(regexp_replace(source_file, '\\.csv$', '')) AS table_name,
       count(*) AS lines, count(*) FILTER (WHERE invalid) AS bad_lines,
       count(*) FILTER (WHERE invalid) = 0 AS loaded,
       (count(*) FILTER (WHERE invalid) = 0) AND lower(regexp_replace(source_file, '\\.csv$', '')) LIKE 'data_202%' AS merged
FROM ({TYPED_EVENT_LINES_SQL}) GROUP BY source_file
"""

LOAD_EVENT_FILES_SQL = f"""
SELECT lower(regexp_replace(source_file, '\\.csv$', '')) AS table_name,
       t_event_time AS event_time, event_type, t_product_id AS product_id, t_price AS price,
       t_user_id AS user_id, t_user_session AS user_session
FROM ({TYPED_EVENT_LINES_SQL})
WHERE source_file IN (SELECT source_file FROM ({EVENT_FILE_VALIDATION_SQL}) WHERE loaded)
"""

QUARANTINE_BAD_EVENT_LINES_SQL = f"""
SELECT source_file, line_no, event_time, event_type, product_id, price, user_id, user_session
FROM ({TYPED_EVENT_LINES_SQL}) WHERE invalid
"""

DISCOVER_EVENT_TABLES_SQL = f"""
SELECT DISTINCT table_name FROM ({EVENT_FILE_VALIDATION_SQL}) WHERE merged
"""

UNION_MONTHLY_EVENTS_SQL = f"""
SELECT event_time, event_type, product_id, price, user_id, user_session
FROM ({LOAD_EVENT_FILES_SQL}) WHERE table_name LIKE 'data_202%'
"""
