"""Warehouse tables: replace, rewrite, append, added columns, re-attach, jobs."""

from __future__ import annotations

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from basketlens.plans import warehouse as W
from basketlens.schemas import ITEM_SCHEMA
from basketlens.session import warehouse_root
from basketlens.sources.tables import Warehouse, check_name


@pytest.fixture
def wh(spark, scratch, request):
    name = check_name(f"t_{request.node.name}"[:60])
    return Warehouse(spark, f"{scratch}/wh_{name}", name)


def test_replace_and_rewrite_keep_every_row_once(spark, wh):
    df = spark.range(10).withColumn("v", F.col("id") % 3)
    wh.replace(df, "numbers")
    wh.replace(df, "numbers")
    assert wh.table("numbers").count() == 10
    wh.rewrite("numbers", lambda t: t.where("v = 0"))
    assert sorted(r["id"] for r in wh.table("numbers").collect()) == [0, 3, 6, 9]
    wh.append(spark.range(100, 102).withColumn("v", F.lit(0).cast("long")), "numbers")
    assert wh.table("numbers").count() == 6


def test_added_columns_and_reattach(spark, wh):
    wh.replace(spark.range(3), "ids")
    table = wh.add_missing_columns("ids", ITEM_SCHEMA)
    assert table.columns == ["id", "product_id", "category_id", "category_code", "brand"]
    assert wh.add_missing_columns("ids", ITEM_SCHEMA).columns == table.columns
    spark.sql(f"DROP TABLE {wh.qualified('ids')}")
    assert wh.exists("ids") and wh.table("ids").count() == 3


def test_jobs_at_the_same_time_read_whole_tables(spark, sf001):
    with ThreadPoolExecutor(4) as pool:
        jobs = [W.load_event_files_job, W.discover_event_tables_job, W.union_monthly_events_job, W.load_event_files_job]
        counts = [f.result() for f in [pool.submit(lambda job, s: job(s, sf001).count(), job, session)
                                       for job, session in zip(jobs, [spark, spark, spark, spark.newSession()])]]
    alone = [job(spark, sf001).count() for job in jobs]
    assert counts == alone and alone[0] > 0


def test_replacing_a_table_repoints_it(spark, wh):
    for n in (3, 4):
        wh.replace(spark.range(n).withColumn("part", F.col("id") % 2), "parts", ["part"])
    assert wh.table("parts").count() == 4 and wh.partition_columns("parts") == ["part"]
    wh.overwrite_partitions(spark.range(10, 12).withColumn("part", F.lit(1).cast("long")), "parts", ["part"])
    assert sorted(r["id"] for r in wh.table("parts").collect()) == [0, 2, 10, 11]
    wh.replace(spark.range(2).toDF("other"), "parts")
    assert wh.table("parts").columns == ["other"] and wh.partition_columns("parts") == []


def test_versions_of_any_run_are_stale_once_replaced(spark, wh):
    builds = [Warehouse(spark, wh.root, wh.database) for _ in range(3)]
    for n, build in enumerate(builds):
        build.replace(spark.range(n), "numbers")
    stale = wh.stale_versions(0)
    assert [spark.read.parquet(path).count() for path in stale] == [0, 1]
    assert wh.stale_versions(1) == [] and wh.table("numbers").count() == 2


def test_sql_reads_the_stored_fact_table(spark, sf001, tmp_path):
    # A copy of the inputs, so that they can change.
    for name in ("event_log", "item_catalog"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    count = lambda: W.warehouse_sql_query_job(spark, str(tmp_path), "SELECT count(*) FROM {event_fact}").first()[0]
    wh = W.warehouse_for(spark, str(tmp_path))
    before, built = count(), wh.location(W.CLEAN_FACT_TABLE)
    assert count() == before and wh.location(W.CLEAN_FACT_TABLE) == built
    late = spark.read.parquet(f"{sf001}/event_log.parquet").limit(1).withColumn("event_type", F.lit("wish"))
    late.write.mode("append").parquet(f"{tmp_path}/event_log.parquet")
    assert count() == before + 1 and wh.location(W.CLEAN_FACT_TABLE) != built


def test_discover_uses_like(spark, wh):
    for name in ["data_2022_oct", "datax2023", "backfill_q4"]:
        wh.replace(spark.range(1), name)
    assert wh.discover("data_202%") == ["data_2022_oct", "datax2023"]


def test_build_twice_gives_the_same_rows(spark, sf001):
    first = Counter(map(tuple, W.build_warehouse_job(spark, sf001).collect()))
    second = Counter(map(tuple, W.build_warehouse_job(spark, sf001).collect()))
    assert first == second and sum(first.values()) > 0
    wh = W.warehouse_for(spark, sf001)
    assert wh.partition_columns(W.FACT_TABLE) == [W.MONTH_COLUMN]
    merged = wh.table(W.MERGED_TABLE)
    from basketlens.operators.dedupe import dedupe_events

    deduped = dedupe_events(merged)
    fact = wh.table(W.FACT_TABLE)
    assert fact.agg(F.count(F.lit(1)), F.sum("price")).first() == deduped.agg(F.count(F.lit(1)), F.sum("price")).first()


def test_in_place_jobs_are_idempotent(spark, sf001):
    once = Counter(map(tuple, W.dedupe_fact_in_place_job(spark, sf001).collect()))
    wh = W.warehouse_for(spark, sf001)
    again = Counter(map(tuple, W.dedupe_table_in_place(wh, "stored_events_cleaned").collect()))
    assert once == again
    enriched = Counter(map(tuple, W.enrich_fact_in_place_job(spark, sf001).collect()))
    from basketlens.plans.inputs import item_catalog

    twice = W.enrich_table_in_place(wh, "stored_events_enriched", item_catalog(spark, sf001))
    assert Counter(map(tuple, twice.collect())) == enriched


def test_incremental_append_matches_full_dedupe(spark, sf001):
    from basketlens.operators.dedupe import dedupe_events
    from basketlens.plans.inputs import event_log

    appended = Counter(map(tuple, W.append_event_month_job(spark, sf001).collect()))
    full = Counter(map(tuple, dedupe_events(event_log(spark, sf001)).collect()))
    assert appended == full


def test_odd_file_names_still_load_and_merge(spark, wh):
    from basketlens.schemas import RAW_EVENT_LINE_SCHEMA

    # Made-up lines of two landed files, one with a hyphen in its name.
    row = ("2022-10-01 00:00:00", "view", "5", "2.00", "7", "0c7c1a6f-23cb-4a44-bdf2-b086c2f73b8f")
    lines = spark.createDataFrame([("data_2022-oct.csv", 2, *row), ("Data_2022_Nov.csv", 2, *row)],
                                  RAW_EVENT_LINE_SCHEMA)
    W.load_event_file_tables(wh, lines)
    assert W.discover_event_tables(wh) == ["data_2022-oct", "data_2022_nov"]
    assert W.merge_event_tables(wh).count() == 2
    # The catalog holds only the name it accepts.
    assert W.merge_catalog_tables(wh).count() == 1


def test_the_default_warehouse_folder_serves_a_cluster_too(caplog):
    # A made-up session on a remote master, with the folder that Spark takes when none is named.
    root = f"file:{os.getcwd()}/spark-warehouse"
    session = SimpleNamespace(conf={"spark.sql.warehouse.dir": root}, sparkContext=SimpleNamespace(master="spark://host:7077"))
    assert warehouse_root(session) == root
    assert "have to share" in caplog.text


def test_a_cluster_without_a_named_warehouse_keeps_tables_in_its_shared_folder():
    # Made-up sessions, with the folder that Spark takes when none is named and with a named one.
    def root(master, folder):
        conf = {"spark.sql.warehouse.dir": folder, "spark.checkpoint.dir": "hdfs://store/shared/"}
        return warehouse_root(SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master)))

    default = f"file:{os.getcwd()}/spark-warehouse"
    for master in ("spark://host:7077", "yarn", "local-cluster[3,2,1024]"):
        assert root(master, default) == "hdfs://store/shared/warehouse"
        assert root(master, "hdfs://store/tables") == "hdfs://store/tables"
    for master in ("local", "local[4]"):
        assert root(master, default) == default
