"""Streams over events that land in several files, late rows and restarts included."""

from __future__ import annotations

import shutil
import tempfile
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketlens.operators import dedupe, reports, segments, visits
from basketlens.plans.inputs import event_log
from basketlens.schemas import EVENT_SCHEMA
from basketlens.sources.tables import Warehouse
from basketlens.streaming import carts
from basketlens.streaming import dedupe as sdedupe
from basketlens.streaming import reports as sreports

PARTS = 4


@pytest.fixture(scope="module")
def landed(spark, sf001):
    """event_log split in arrival order into files that land one by one.

    Rows are dealt round-robin by position, so every file holds rows of the
    whole time span: later files carry rows that are late relative to earlier ones.
    """
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = event_log(spark, sf001).withColumn("_part", F.monotonically_increasing_id() % PARTS)
    for part in range(PARTS):
        events.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/landing/p{part}")
    return folder, event_log(spark, sf001)


def run_with_restart(spark, folder, fn, name):
    """Run the stream over the first half of the files, stop, then restart it once the rest land."""
    wh = Warehouse(spark, f"{folder}/wh_{name}", f"s_{name}")
    checkpoint = f"{folder}/ck_{name}"
    arrivals = Path(folder) / f"arrivals_{name}"
    arrivals.mkdir()

    def arrive(parts):
        for part in parts:
            for f in (Path(folder) / "landing" / f"p{part}").glob("*.parquet"):
                shutil.copy(f, arrivals / f"p{part}-{f.name}")

    def reader():
        return spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(arrivals))

    arrive(range(PARTS // 2))
    fn(reader(), wh, checkpoint)
    arrive(range(PARTS // 2, PARTS))
    return fn(reader(), wh, checkpoint)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_stream_event_mix(spark, landed):
    folder, events = landed
    got = run_with_restart(spark, folder, sreports.event_mix, "mix")
    assert rows(got) == rows(reports.event_type_counts(events))


def test_stream_cart_reminders(spark, landed):
    folder, events = landed
    got = run_with_restart(spark, folder, carts.remind_stream, "carts")
    assert rows(got) == rows(visits.cart_reminders(events))


def test_reminders_follow_the_clock_and_late_rows(spark, tmp_path):
    """A reminder appears once its hour is over, and late events change or withdraw it, days later too."""
    wh = Warehouse(spark, f"{tmp_path}/wh", "s_cart_clock")
    batches = iter(range(99))

    def arrive(*moves):
        # Made-up moves of shopper 7, and of nobody, who only moves the clock.
        rows = [(datetime(2022, 10, day, hour, minute), kind, product, None, user, None)
                for day, hour, minute, kind, product, user in moves]
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/b{next(batches)}")
        stream = spark.readStream.schema(EVENT_SCHEMA).parquet(f"{tmp_path}/in/*")
        return sorted((r.product_id, r.carted_at.strftime("%d %H:%M"), r.remind_at.strftime("%d %H:%M"))
                      for r in carts.remind_stream(stream, wh, f"{tmp_path}/checkpoint").collect())

    assert arrive((1, 23, 0, "cart", 1, 7), (1, 23, 20, "cart", 2, 7)) == []
    assert arrive((2, 0, 20, "view", 9, None)) == []
    assert arrive((2, 0, 21, "view", 9, None)) == [(1, "01 23:00", "02 00:20"), (2, "01 23:20", "02 00:20")]
    assert arrive((9, 0, 0, "view", 9, None), (2, 0, 15, "purchase", 1, 7)) == [(2, "01 23:20", "02 01:15")]
    assert arrive((2, 1, 10, "remove_from_cart", 2, 7)) == []
    assert arrive((1, 22, 30, "cart", 3, 7)) == [(3, "01 22:30", "02 02:10")]


def test_stream_daily_sales(spark, landed):
    folder, events = landed
    got = run_with_restart(spark, folder, sreports.daily_sales, "daily")
    assert rows(got) == rows(reports.daily_spend_and_customers(events))


def test_stream_frequency_monetary_and_tiers(spark, landed):
    folder, events = landed
    got = run_with_restart(spark, folder, sreports.frequency_monetary, "fm")
    assert rows(got) == rows(reports.frequency_monetary(events))
    tiers = run_with_restart(spark, folder, sreports.lifecycle_tier_counts, "tiers")
    assert rows(tiers) == rows(segments.tier_counts(segments.lifecycle_tiers(events)))


def test_stream_dedupe_corrects_for_late_rows(spark, landed):
    folder, events = landed
    got = run_with_restart(spark, folder, sdedupe.dedupe_stream, "dedupe")
    assert rows(got) == rows(dedupe.dedupe_events(events))


def test_versioned_sink_compacts_and_replays(spark, scratch):
    from basketlens.streaming.sinks import versioned_sink, versioned_table

    wh = Warehouse(spark, f"{scratch}/wh_versions", "s_versions")
    write = versioned_sink(wh, "totals", ["user_id"], compact_every=2)
    batches = [
        [(1, 5), (None, 1)],
        [(1, 7)],
        [(2, 3), (None, 4)],
        [(2, 3), (None, 4)],  # a replay of the batch before, under the same id below
        [(1, 9)],
    ]
    ids = [0, 1, 2, 2, 3]
    for rows, batch_id in zip(batches, ids):
        write(spark.createDataFrame(rows, "user_id long, total long"), batch_id)
    got = {r["user_id"]: r["total"] for r in versioned_table(wh, "totals", ["user_id"]).collect()}
    assert got == {1: 9, 2: 3, None: 4}
    # The replay of batch 2 is compacted again (three keys), then batch 3 adds one version.
    assert wh.table("totals").count() == 4


def test_fresh_warehouse_with_old_checkpoint_reprocesses(spark, landed):
    folder, events = landed
    checkpoint = f"{folder}/ck_shared/event_mix"

    def stream():
        return spark.readStream.schema(EVENT_SCHEMA).parquet(f"{folder}/landing/p0")

    part = spark.read.parquet(f"{folder}/landing/p0")
    first = Warehouse(spark, f"{folder}/wh_first", "s_first")
    assert rows(sreports.event_mix(stream(), first, checkpoint)) == rows(reports.event_type_counts(part))
    assert rows(sreports.event_mix(stream(), first, checkpoint)) == rows(reports.event_type_counts(part))
    rebuilt = Warehouse(spark, f"{folder}/wh_rebuilt", "s_rebuilt")
    assert rows(sreports.event_mix(stream(), rebuilt, checkpoint)) == rows(reports.event_type_counts(part))


def test_tables_of_several_part_files_stream_whole(spark, sf001, scratch):
    from basketlens.operators.reports import event_type_counts
    from basketlens.plans.inputs import event_log
    from basketlens.streaming.reports import streaming_event_mix

    rows = event_log(spark, sf001)
    rows.repartition(5).write.parquet(f"{scratch}/parts/event_log.parquet")
    got = streaming_event_mix(spark, f"{scratch}/parts")
    assert set(map(tuple, got.collect())) == set(map(tuple, event_type_counts(rows).collect()))
