"""The one-second dedupe and the window columns behind it."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketlens.operators import dedupe
from basketlens.plans.inputs import event_log
from tests.conftest import at

# Fixture rows: (seconds after the base time, type, product, user, expected fate).
FIXTURE = [
    (0, "view", 1, 10, "keep"),
    (0, "view", 1, 10, "drop"),         # exact copy
    (1, "view", 1, 11, "drop"),         # exactly one second, another shopper
    (2, "view", 1, 10, "drop"),         # chained to the dropped row before it
    (4, "view", 1, 10, "keep"),
    (5.000001, "view", 1, 10, "keep"),  # just over one second
    (0, "cart", 1, 10, "keep"),         # another type
    (0, "view", 2, 10, "keep"),         # another product
    (0, "view", None, 10, "keep"),
    (1, "view", None, 12, "drop"),      # null products share a partition
]


def fixture_events(events_df):
    return events_df([(at(s), t, p, None, u, None) for s, t, p, u, _ in FIXTURE])


def bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_fixture_keeps_and_drops(events_df):
    ev = fixture_events(events_df)
    kept = bag(dedupe.dedupe_events(ev), ["event_time", "event_type", "product_id", "user_id"])
    want = Counter((at(s), t, p, u) for s, t, p, u, fate in FIXTURE if fate == "keep")
    assert kept == want
    dropped = bag(dedupe.dropped_duplicate_events(ev), ["event_time", "event_type", "product_id", "user_id"])
    assert dropped == Counter((at(s), t, p, u) for s, t, p, u, fate in FIXTURE if fate == "drop")


def test_per_user_keeps_other_shoppers(events_df):
    ev = fixture_events(events_df)
    kept = bag(dedupe.dedupe_events_per_user(ev), ["event_time", "event_type", "product_id", "user_id"])
    assert kept[(at(1), "view", 1, 11)] == 1
    assert kept[(at(0), "view", 1, 10)] == 1
    assert kept[(at(1), "view", None, 12)] == 1


@pytest.fixture(scope="module")
def real_events(spark, sf001):
    return event_log(spark, sf001)


def test_idempotent_and_partition_independent(spark, real_events):
    once = dedupe.dedupe_events(real_events)
    assert bag(dedupe.dedupe_events(once)) == bag(once)
    shuffled = real_events.repartition(7, "user_id")
    narrow_buckets = dedupe.dedupe_events(shuffled, bucket_seconds=5)
    assert bag(narrow_buckets) == bag(once)


def test_kept_plus_dropped_is_everything(real_events):
    kept = bag(dedupe.dedupe_events(real_events))
    dropped = bag(dedupe.dropped_duplicate_events(real_events))
    assert kept + dropped == bag(real_events)


def test_per_user_keeps_at_least_as_much(real_events):
    cols = ["event_type", "product_id", "user_id", "event_time"]
    per_key = bag(dedupe.dedupe_events(real_events), cols)
    per_user = bag(dedupe.dedupe_events_per_user(real_events), cols)
    assert not per_key - per_user


def test_long_gap_crosses_buckets(events_df):
    # With a one-hour gap, events 50 minutes apart chain across many buckets.
    ev = events_df([(at(m * 3000), "view", 1, None, 1, None) for m in range(6)]
                   + [(at(30000), "view", 1, None, 1, None)])
    kept = dedupe.dedupe_events(ev, gap_seconds=3600, bucket_seconds=600)
    assert sorted(r["event_time"] for r in kept.collect()) == [at(0), at(30000)]


def test_number_and_previous_time(events_df):
    ev = fixture_events(events_df)
    numbered = dedupe.number_events(ev).where((F.col("event_type") == "view") & (F.col("product_id") == 1))
    rows = sorted(numbered.collect(), key=lambda r: r["row_num"])
    assert [r["row_num"] for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r["event_time"] for r in rows] == [at(0), at(0), at(1), at(2), at(4), at(5.000001)]
    prev = dedupe.previous_event_time(ev).where((F.col("event_type") == "view") & (F.col("product_id") == 1))
    got = Counter((r["event_time"], r["prev_time"]) for r in prev.collect())
    assert got == Counter({(at(0), None): 1, (at(0), at(0)): 1, (at(1), at(0)): 1, (at(2), at(1)): 1,
                           (at(4), at(2)): 1, (at(5.000001), at(4)): 1})


def test_heavy_copies_expand_in_chunks(events_df, spark):
    from basketlens.operators.rows import expand_counts

    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 0)], "k string, n long")
    out = expand_counts(df, "n", index_col="i", chunk_rows=3)
    assert sorted((r["k"], r["i"]) for r in out.collect()) == [("a", i) for i in range(7)] + [("b", 0)]


def test_hot_product_and_heavy_copies(events_df, spark):
    # One product holds most rows and one row is repeated far more often than
    # one expansion chunk; results must stay whole and exact.
    from datetime import timedelta

    from basketlens.operators import rows as row_ops
    from tests.conftest import BASE

    hot = [(BASE + timedelta(seconds=2 * i), "view", 7, None, i % 50, None) for i in range(3000)]
    copies = [(BASE, "cart", 7, None, 1, None)] * 2600
    other = [(BASE + timedelta(seconds=i), "view", 8, None, 1, None) for i in range(5)]
    ev = events_df(hot + copies + other)
    saved = row_ops.EXPAND_CHUNK_ROWS
    try:
        row_ops.EXPAND_CHUNK_ROWS = 1000
        kept = dedupe.dedupe_events(ev)
        dropped = dedupe.dropped_duplicate_events(ev)
        numbered = dedupe.number_events(ev)
        assert kept.count() == 3000 + 1 + 1
        assert bag(kept) + bag(dropped) == bag(ev)
        cart = sorted(r["row_num"] for r in numbered.where("event_type = 'cart'").collect())
        assert cart == list(range(1, 2601))
        prev = Counter(r["prev_time"] for r in dedupe.previous_event_time(ev).where("event_type = 'cart'").collect())
        assert prev == Counter({None: 1, BASE: 2599})
    finally:
        row_ops.EXPAND_CHUNK_ROWS = saved


def test_hot_product_spreads_over_window_tasks(events_df, spark):
    from datetime import timedelta

    from tests.conftest import BASE

    # One product, one event every 7 seconds for ten hours.
    ev = events_df([(BASE + timedelta(seconds=7 * i), "view", 7, None, i, None) for i in range(5000)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        flagged = dedupe.flag_rows(ev.distinct()).withColumn("_task", F.spark_partition_id())
        tasks = flagged.select("_task").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 1


def test_window_columns_do_not_depend_on_buckets(real_events):
    for op in (dedupe.number_events, dedupe.previous_event_time):
        assert bag(op(real_events)) == bag(op(real_events, bucket_seconds=30))
