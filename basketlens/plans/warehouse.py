"""Warehouse build jobs: typed loads, merge, cleaning and enrichment, as tables.

Tables live in one ``Warehouse`` (a catalog database and its folder).  Every
job writes from its inputs with overwrite semantics, so a rerun after a stop
replaces tables instead of adding rows twice, and a table that is rewritten
from its own rows keeps the old rows until the new ones are in place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import event_month, seconds_interval
from basketlens.operators import brands, clustering, distributions, reports, segments
from basketlens.operators.dedupe import DEFAULT_GAP_SECONDS, dedupe_events
from basketlens.operators.enrich import enrich_events
from basketlens.plans.inputs import EVENT_LOG, ITEM_CATALOG, event_lines, event_log, inputs_state, item_catalog
from basketlens.schemas import EVENT_COLUMNS, EVENT_SCHEMA, FACT_COLUMNS, ITEM_SCHEMA
from basketlens.session import dataset_tag, warehouse_root
from basketlens.sources import event_files
from basketlens.sources.tables import Warehouse, check_name, union_tables

log = logging.getLogger(__name__)

FACT_TABLE = "event_fact"
MERGED_TABLE = "merged_events"
FILES_TABLE = "event_files"
REPORT_TABLE = "event_file_report"
QUARANTINE_TABLE = "quarantined_event_lines"
CLEAN_FACT_TABLE = "clean_event_fact"
BRAND_BUYERS_TABLE = "daily_brand_buyers"
MONTH_COLUMN = "event_month"

# First event time of the second batch in the incremental load.
APPEND_CUTOFF = "2023-02-01 00:00:00"


def warehouse_for(spark: SparkSession, data_dir: str, root: str | None = None) -> Warehouse:
    """The warehouse built from the tables of ``data_dir``.

    By default it lives in the session's warehouse folder, in a database named
    after the input folder, so that separate inputs never share tables.
    """
    tag = dataset_tag(data_dir)
    base = root or warehouse_root(spark)
    return Warehouse(spark, f"{base}/basketlens_{tag}", f"basketlens_{tag}")


def write_fact_table(wh: Warehouse, fact: DataFrame, name: str = FACT_TABLE) -> DataFrame:
    """Replace table ``name`` with ``fact``, partitioned by event month; return its nine columns."""
    partitioned = fact.select(*FACT_COLUMNS).withColumn(MONTH_COLUMN, event_month("event_time"))
    return wh.replace(partitioned, name, partition_by=[MONTH_COLUMN], rebalance=True).select(*FACT_COLUMNS)


def load_event_file_tables(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Load every valid ``.csv`` file into its own typed table; return the file report.

    All files are written in one pass into the ``event_files`` dataset,
    partitioned by table name; each partition is then registered as the table
    of its file.  Rejected files get no table, and their rows are written nowhere.
    """
    before = wh.table(REPORT_TABLE).where("loaded").select("table_name").collect() if wh.exists(REPORT_TABLE) else []
    report = wh.replace(event_files.file_report(lines), REPORT_TABLE)
    summary = report.select("source_file", "table_name", "bad_lines", "loaded").collect()
    for row in summary:
        if not row["loaded"]:
            log.warning("rejected event file %s: %d invalid lines", row["source_file"], row["bad_lines"])
    loaded = [r["table_name"] for r in summary if r["loaded"]]
    wh.replace(event_files.load_event_files(lines, report), FILES_TABLE, partition_by=["table_name"])
    base = wh.written[FILES_TABLE][-1]
    # Tables of files loaded earlier but rejected or gone now point into the
    # old dataset: drop them.
    for name in {r["table_name"] for r in before} - set(loaded):
        try:
            wh.spark.sql(f"DROP TABLE IF EXISTS {wh.qualified(name)}")
        except ValueError:
            continue
    for name in loaded:
        try:
            table = check_name(name)
        except ValueError:
            log.warning("event file table %r is loaded but has no valid SQL name; not registered", name)
            continue
        wh.register(table, f"{base}/table_name={name}", EVENT_SCHEMA)
    return report


def discover_event_tables(wh: Warehouse, pattern: str = event_files.MONTHLY_TABLE_PATTERN) -> list[str]:
    """Names of the loaded per-file tables that match the monthly pattern.

    Read from the file report, so a loaded file whose name the catalog cannot
    hold is found too.
    """
    report = wh.table(REPORT_TABLE)
    found = report.where(F.col("loaded") & F.col("table_name").like(pattern)).select("table_name").distinct()
    return sorted(r["table_name"] for r in found.collect())


def merge_event_tables(wh: Warehouse, pattern: str = event_files.MONTHLY_TABLE_PATTERN) -> DataFrame:
    """``UNION ALL`` of the loaded monthly tables, written as the merged table.

    The per-file tables are partitions of one dataset, so the union is a
    single scan that reads only the partitions whose name matches ``pattern``.
    """
    loaded = wh.table(FILES_TABLE).where(F.col("table_name").like(pattern))
    return wh.replace(loaded.select(*EVENT_COLUMNS), MERGED_TABLE)


def merge_catalog_tables(wh: Warehouse, pattern: str = event_files.MONTHLY_TABLE_PATTERN) -> DataFrame:
    """``UNION ALL`` of every base table in the catalog whose name matches ``pattern``,
    including ones left by earlier loads (the table-by-table way of merging)."""
    empty = wh.spark.createDataFrame([], EVENT_SCHEMA)
    names = [n for n in wh.discover(pattern) if n not in (FILES_TABLE, REPORT_TABLE, MERGED_TABLE, FACT_TABLE)]
    return union_tables([wh.table(n).select(*EVENT_COLUMNS) for n in names], empty)


def build_warehouse(spark: SparkSession, lines: DataFrame, items: DataFrame, wh: Warehouse,
                    gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Load, merge, deduplicate and enrich: the nine-column fact table, by month."""
    load_event_file_tables(wh, lines)
    merged = merge_event_tables(wh)
    fact = enrich_events(dedupe_events(merged, gap_seconds=gap_seconds), items)
    return write_fact_table(wh, fact)


def build_warehouse_from_files(spark: SparkSession, events_dir: str, items_path: str, wh: Warehouse,
                               gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """The fact table from landed CSV files: every ``*.csv`` in ``events_dir`` and the product file."""
    from basketlens.sources.csv_files import load_items_csv, read_event_csv

    lines = read_event_csv(spark, events_dir)
    return build_warehouse(spark, lines, load_items_csv(spark, items_path), wh, gap_seconds)


def dedupe_and_enrich(events: DataFrame, items: DataFrame, wh: Warehouse, name: str = FACT_TABLE,
                      gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Fact table from a merged event table: dedupe, enrich, write by month."""
    return write_fact_table(wh, enrich_events(dedupe_events(events, gap_seconds=gap_seconds), items), name)


def dedupe_table_in_place(wh: Warehouse, name: str, gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Rewrite table ``name`` without its repeats, keeping every column it has."""
    return wh.rewrite(name, lambda rows: dedupe_events(rows, gap_seconds=gap_seconds))


def enrich_table_in_place(wh: Warehouse, name: str, items: DataFrame) -> DataFrame:
    """Add missing item columns to table ``name`` and fill them from ``items``."""
    wh.add_missing_columns(name, ITEM_SCHEMA)
    return wh.rewrite(name, lambda rows: enrich_events(rows, items))


def append_deduplicated(wh: Warehouse, name: str, batch: DataFrame, history: DataFrame,
                        cutoff: str, gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Append the rows of ``batch`` (all at or after ``cutoff``) that the gap rule keeps.

    ``history`` holds the raw rows before ``cutoff``; only its last ``gap`` is
    read, as context for the first new rows of each partition.  Rows already in
    the table never change, since a row's fate depends only on earlier times.
    """
    start = F.lit(cutoff).cast("timestamp_ntz")
    context = history.where(F.col("event_time") >= start - seconds_interval(gap_seconds))
    judged = dedupe_events(context.unionByName(batch), gap_seconds=gap_seconds)
    return wh.append(judged.where(F.col("event_time") >= start), name)


def store_events(wh: Warehouse, events: DataFrame, name: str) -> DataFrame:
    """Store ``events`` as table ``name`` (replacing it)."""
    return wh.replace(events, name)


# Jobs over a data folder, each with its own table.

def build_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the raw event lines and the product file."""
    wh = warehouse_for(spark, data_dir)
    return build_warehouse(spark, event_lines(spark, data_dir), item_catalog(spark, data_dir), wh)


def dedupe_and_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table from the merged event table ``event_log``."""
    wh = warehouse_for(spark, data_dir)
    state = inputs_state(spark, data_dir, EVENT_LOG, ITEM_CATALOG)
    fact = dedupe_and_enrich(event_log(spark, data_dir), item_catalog(spark, data_dir), wh, CLEAN_FACT_TABLE)
    wh.set_label(CLEAN_FACT_TABLE, state)
    return fact


def stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table of ``dedupe_and_enrich_job``, built only if there is none or its inputs have changed since."""
    wh = warehouse_for(spark, data_dir)
    state = inputs_state(spark, data_dir, EVENT_LOG, ITEM_CATALOG)
    if wh.exists(CLEAN_FACT_TABLE) and wh.label(CLEAN_FACT_TABLE) == state:
        return wh.table(CLEAN_FACT_TABLE).select(*FACT_COLUMNS)
    return dedupe_and_enrich_job(spark, data_dir)


def dedupe_fact_in_place_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``event_log`` as a table, then deduplicate that table in place."""
    wh = warehouse_for(spark, data_dir)
    store_events(wh, event_log(spark, data_dir), "stored_events_cleaned")
    return dedupe_table_in_place(wh, "stored_events_cleaned")


def enrich_fact_in_place_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``event_log`` as a table, then add and fill its item columns in place."""
    wh = warehouse_for(spark, data_dir)
    store_events(wh, event_log(spark, data_dir), "stored_events_enriched")
    return enrich_table_in_place(wh, "stored_events_enriched", item_catalog(spark, data_dir))


def append_event_month_job(spark: SparkSession, data_dir: str, cutoff: str = APPEND_CUTOFF) -> DataFrame:
    """Write the deduplicated events before ``cutoff``, then append the rest incrementally."""
    wh = warehouse_for(spark, data_dir)
    events = event_log(spark, data_dir)
    start = F.lit(cutoff).cast("timestamp_ntz")
    first, rest = events.where(F.col("event_time") < start), events.where(F.col("event_time") >= start)
    wh.replace(dedupe_events(first), "incremental_events")
    return append_deduplicated(wh, "incremental_events", rest, first, cutoff)


def load_event_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each raw file into its own table; return all loaded rows with their table name."""
    wh = warehouse_for(spark, data_dir)
    load_event_file_tables(wh, event_lines(spark, data_dir))
    return wh.table(FILES_TABLE).select("table_name", *EVENT_COLUMNS)


def discover_event_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly tables that a load of the raw files makes, and the merge reads."""
    report = event_files.file_report(event_lines(spark, data_dir))
    pattern = event_files.MONTHLY_TABLE_PATTERN
    return report.where(F.col("loaded") & F.col("table_name").like(pattern)).select("table_name").distinct()


def union_monthly_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files and write the union of the monthly tables."""
    wh = warehouse_for(spark, data_dir)
    load_event_file_tables(wh, event_lines(spark, data_dir))
    return merge_event_tables(wh)


def event_file_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: lines, invalid lines, loaded and merged."""
    return event_files.file_report(event_lines(spark, data_dir))


def quarantine_bad_event_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines that cannot be typed to the quarantine table."""
    wh = warehouse_for(spark, data_dir)
    return wh.replace(event_files.bad_event_lines(event_lines(spark, data_dir)), QUARANTINE_TABLE)


# An analyst's query with chained common table expressions: the five brands
# that earn most in each month.
TOP_BRANDS_BY_MONTH = """
WITH sales AS (
  SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, brand, count(*) AS purchases, sum(price) AS revenue
  FROM {event_fact} WHERE event_type = 'purchase' AND brand IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, brand) AS place FROM sales
)
SELECT month, CAST(place AS BIGINT) AS place, brand, purchases, revenue FROM ranked WHERE place <= 5
"""


def warehouse_sql_query_job(spark: SparkSession, data_dir: str, sql: str = TOP_BRANDS_BY_MONTH) -> DataFrame:
    """Run an analyst's SQL over the cleaned and enriched events, which it calls ``{event_fact}``."""
    return spark.sql(sql, event_fact=stored_fact(spark, data_dir))


def brand_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each brand's buyers by day as small summaries, and return its reach over 30 days from them.

    ``brands.buyers_between`` answers any other range of days from the stored table.
    """
    daily = brands.daily_brand_buyers(event_log(spark, data_dir), item_catalog(spark, data_dir))
    return brands.brand_reach(warehouse_for(spark, data_dir).replace(daily, BRAND_BUYERS_TABLE))


def refresh_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the raw files, write every report on it, and return the daily sales."""
    wh = warehouse_for(spark, data_dir)
    fact = build_warehouse(spark, event_lines(spark, data_dir), item_catalog(spark, data_dir), wh)
    for report in (reports.event_type_share, reports.monthly_sales, distributions.describe_prices,
                   reports.frequency_monetary):
        wh.replace(report(fact), report.__name__)
    wh.replace(clustering.elbow_curve(clustering.standardize_purchase_counts(fact)), "elbow_curve")
    wh.replace(segments.tier_counts(segments.lifecycle_tiers(fact)), "tier_counts")
    return wh.replace(reports.sales_trend_report(fact), "daily_sales")


def _composed_sql() -> dict[str, str]:
    from basketlens.operators.dedupe import DEDUPE_EVENTS_SQL, dedupe_sql
    from basketlens.operators.enrich import enrich_sql
    from basketlens.sources.event_files import UNION_MONTHLY_EVENTS_SQL

    dedupe_and_enrich = enrich_sql(f"({DEDUPE_EVENTS_SQL})")
    build = enrich_sql(f"({dedupe_sql(source=f'({UNION_MONTHLY_EVENTS_SQL})')})")
    return {"dedupe_and_enrich": dedupe_and_enrich, "build_warehouse": build}


# Reference SQL of the composed jobs (DuckDB dialect).
DEDUPE_AND_ENRICH_SQL = _composed_sql()["dedupe_and_enrich"]
BUILD_WAREHOUSE_SQL = _composed_sql()["build_warehouse"]
WAREHOUSE_SQL_QUERY_SQL = TOP_BRANDS_BY_MONTH.replace("{event_fact}", f"({DEDUPE_AND_ENRICH_SQL})")
