"""Scalar column helpers on small rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from basketlens.functions import columns as C


def test_money_is_exact(spark):
    df = spark.createDataFrame([("12.34",), ("-0.10",), (None,)], "price string")
    assert [r[0] for r in df.select(C.money_to_numeric("price")).collect()] == [Decimal("12.34"), Decimal("-0.10"), None]


def test_text_times_become_timestamps_once(spark):
    df = spark.createDataFrame([("2022-10-15 01:02:03",), (None,)], "t string")
    typed = C.ensure_timestamp(df, "t")
    assert typed.schema["t"].dataType.simpleString() == "timestamp_ntz"
    assert [r.t for r in typed.collect()] == [datetime(2022, 10, 15, 1, 2, 3), None]
    assert C.ensure_timestamp(typed, "t") is typed


def test_time_gap_keeps_microseconds(spark):
    row = (datetime(2022, 10, 1), datetime(2022, 10, 2, 0, 0, 0, 5))
    df = spark.createDataFrame([row, (None, row[1])], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(C.time_gap("b", "a")).collect()] == [timedelta(days=1, microseconds=5), None]


def test_new_value_wins_where_present(spark):
    df = spark.createDataFrame([("new", "old"), (None, "old"), (None, None)], "n string, o string")
    assert [r[0] for r in df.select(C.prefer_non_null("n", "o")).collect()] == ["new", "old", None]
