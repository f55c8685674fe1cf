"""Typing of raw event lines and whole-file rejection."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from basketlens.schemas import RAW_EVENT_LINE_SCHEMA
from basketlens.sources import event_files

# Session ids and field values below are made up for the tests, including the
# deliberately unreadable ones ("abc", "n/a", "12a", "xyz").
GOOD_UUID = "0c7c1a6f-23cb-4a44-bdf2-b086c2f73b8f"


def lines(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENT_LINE_SCHEMA)


def test_conversion_rules(spark):
    raw = lines(spark, [
        ("data_2022_oct.csv", 2, "2022-10-01 00:00:00 UTC", "view", "1", "1.005", "10", GOOD_UUID.upper()),
        ("data_2022_oct.csv", 3, "2022-10-01 05:00:00+02:00", "cart", "2", "-1.005", "11", None),
        ("data_2022_oct.csv", 4, "2022-10-01 05:00:00-05:00", "", "3", "$1,234.50", None, GOOD_UUID),
        ("data_2022_oct.csv", 5, "2022-10-01 06:00:00", "Purchase ", None, None, "12", GOOD_UUID),
    ])
    got = sorted(event_files.load_event_files(raw).collect(), key=lambda r: r["product_id"] or 0)
    assert [r["event_time"] for r in got] == [
        datetime(2022, 10, 1, 6), datetime(2022, 10, 1, 0), datetime(2022, 10, 1, 5), datetime(2022, 10, 1, 5)]
    by_pid = {r["product_id"]: r for r in got}
    assert by_pid[1]["price"] == Decimal("1.01")
    assert by_pid[2]["price"] == Decimal("-1.01")
    assert by_pid[3]["price"] == Decimal("1234.50")
    assert by_pid[1]["user_session"] == GOOD_UUID
    assert by_pid[3]["event_type"] == ""
    assert by_pid[None]["event_type"] == "Purchase "
    assert {r["table_name"] for r in got} == {"data_2022_oct"}


def test_one_bad_field_rejects_the_whole_file(spark):
    for bad in [(None, "1", "1.00", "1", GOOD_UUID), ("2022-10-01 00:00:00", "abc", "1.00", "1", GOOD_UUID),
                ("2022-10-01 00:00:00", "1", "n/a", "1", GOOD_UUID), ("2022-10-01 00:00:00", "1", "1.00", "12a", GOOD_UUID),
                ("2022-10-01 00:00:00", "1", "1.00", "1", "xyz")]:
        t, pid, price, uid, sess = bad
        raw = lines(spark, [
            ("data_2023_mar.csv", 2, "2023-03-01 00:00:00", "view", "5", "2.00", "7", GOOD_UUID),
            ("data_2023_mar.csv", 3, t, "view", pid, price, uid, sess),
            ("data_2022_oct.csv", 2, "2022-10-01 00:00:00", "view", "5", "2.00", "7", GOOD_UUID),
        ])
        loaded = event_files.load_event_files(raw)
        assert {r["table_name"] for r in loaded.collect()} == {"data_2022_oct"}, bad
        report = {r["source_file"]: r for r in event_files.file_report(raw).collect()}
        assert report["data_2023_mar.csv"]["bad_lines"] == 1 and not report["data_2023_mar.csv"]["loaded"]
        assert [r["line_no"] for r in event_files.bad_event_lines(raw).collect()] == [3]


def test_file_names_and_monthly_pattern(spark):
    row = ("2022-10-01 00:00:00", "view", "5", "2.00", "7", GOOD_UUID)
    names = ["data_2022_oct.csv", "data_2022_nov.csv", "extra.csv", "notes.txt", "DATA_2022_Dec_fix.csv",
             "data_2022_nov.csv.bak", "datax2023.csv"]
    raw = lines(spark, [(n, 2, *row) for n in names] + [("data_2022_oct.csv", 3, *row)])
    report = {r["source_file"]: r for r in event_files.file_report(raw).collect()}
    assert set(report) == {"data_2022_oct.csv", "data_2022_nov.csv", "extra.csv", "DATA_2022_Dec_fix.csv",
                           "datax2023.csv"}
    assert report["DATA_2022_Dec_fix.csv"]["table_name"] == "data_2022_dec_fix"
    merged = {n for n, r in report.items() if r["merged"]}
    # "_" in the pattern matches any one character, so datax2023 merges too.
    assert merged == {"data_2022_oct.csv", "data_2022_nov.csv", "DATA_2022_Dec_fix.csv", "datax2023.csv"}
    union = event_files.union_monthly_events(raw)
    assert union.count() == 5  # repeats kept: two oct lines, nov, dec fix, datax2023
    found = {r["table_name"] for r in event_files.discover_event_tables(event_files.file_report(raw)).collect()}
    assert found == {"data_2022_oct", "data_2022_nov", "data_2022_dec_fix", "datax2023"}


def test_loaded_lines_sum_to_loaded_rows(spark, sf001):
    from basketlens.plans.inputs import event_lines

    raw = event_lines(spark, sf001)
    report = event_files.file_report(raw)
    loaded_lines = report.where("loaded").agg(F.sum("lines")).first()[0]
    assert event_files.load_event_files(raw).count() == loaded_lines


def test_dates_without_a_time_keep_their_day(spark):
    from pyspark.sql import functions as F

    from basketlens.functions.parsing import parse_event_time

    texts = ["2022-10-15", "2022-10-15 UTC", "2022-10-15 08:00:00-05:00", "2022-10-15 08:00:00 +0100", "2022-10-15 08:00:00 UTC"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t")).cast("string")).collect()]
    assert got == ["2022-10-15 00:00:00"] * 2 + ["2022-10-15 08:00:00"] * 3
