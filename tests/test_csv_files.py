"""Reading landed CSV files: dialect, types, whole-file rejection."""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from basketlens.sources import csv_files

# File contents below are made up for the tests, including the unreadable
# product id "abc" and the malformed lines.
HEADER = "event_time,event_type,product_id,price,user_id,user_session\n"
UUID = "0C7C1A6F-23CB-4A44-BDF2-B086C2F73B8F"


@pytest.fixture
def landing():
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "data_2022_oct.csv").write_text(
        HEADER
        + f'2022-10-01 00:00:00 UTC,view,1,1.005,10,{UUID}\n'
        + '2022-10-01 05:00:00+02:00,"",2,"$1,234.50",,\n'
        + '2022-10-01 06:00:00,"q""r",,-1.005,11,\n'
    )
    (folder / "data_2022_nov.csv").write_text(HEADER + f"2022-11-01 00:00:00,cart,3,2.00,12,{UUID}\n")
    (folder / "data_2023_mar.csv").write_text(HEADER + f"2023-03-01 00:00:00,view,abc,2.00,12,{UUID}\n")
    (folder / "notes.txt").write_text("not an event file\n")
    return folder


def test_dialect_and_types(spark, landing):
    rows = {r["product_id"]: r for r in csv_files.load_csv_directory(spark, str(landing)).collect()}
    assert set(rows) == {1, 2, None, 3}
    assert rows[1]["event_time"] == datetime(2022, 10, 1) and rows[1]["price"] == Decimal("1.01")
    assert rows[1]["user_session"] == UUID.lower()
    assert rows[2]["event_type"] == "" and rows[2]["price"] == Decimal("1234.50") and rows[2]["user_id"] is None
    assert rows[None]["event_type"] == 'q"r' and rows[None]["price"] == Decimal("-1.01")
    assert {r["table_name"] for r in rows.values()} == {"data_2022_oct", "data_2022_nov"}


def test_raw_lines_keep_file_names(spark, landing):
    files = {r["source_file"] for r in csv_files.read_event_csv(spark, str(landing)).collect()}
    assert files == {"data_2022_oct.csv", "data_2022_nov.csv", "data_2023_mar.csv"}


def test_items(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "item.csv").write_text(
        "product_id,category_id,category_code,brand\n"
        "1,2053013552326770905,beauty.skin.care,\"Acme \"\n"
        "2,,,\n"
    )
    rows = sorted(csv_files.load_items_csv(spark, str(folder / "item.csv")).collect())
    assert rows[0]["category_id"] == 2053013552326770905 and rows[0]["brand"] == "Acme "
    assert tuple(rows[1]) == (2, None, None, None)
    (folder / "bad.csv").write_text("product_id,category_id,category_code,brand\nx1,1,a,b\n")
    with pytest.raises(PySparkException):
        csv_files.load_items_csv(spark, str(folder / "bad.csv")).collect()


def test_build_from_files(spark, landing):
    from basketlens.plans.warehouse import build_warehouse_from_files
    from basketlens.sources.tables import Warehouse

    items = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "item.csv"
    items.write_text("product_id,category_id,category_code,brand\n1,5,a.b,acme\n1,,,\n")
    # A line with too few fields rejects its own file only.
    (landing / "data_2022_dec.csv").write_text(HEADER + "2022-12-01 00:00:00,view,4\n")
    wh = Warehouse(spark, str(items.parent / "warehouse"), "from_files")
    fact = {r["product_id"]: r for r in build_warehouse_from_files(spark, str(landing), str(items), wh).collect()}
    assert set(fact) == {1, 2, None, 3}
    assert (fact[1]["category_id"], fact[1]["brand"]) == (5, "acme") and fact[3]["brand"] is None


def test_csv_files_stream_in(spark, landing, scratch):
    import shutil

    from basketlens.sources.tables import Warehouse
    from basketlens.streaming.ingest import ingest_event_files

    arrivals = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    wh = Warehouse(spark, f"{arrivals}_wh", "csv_stream")
    checkpoint = f"{arrivals}_checkpoint"
    files = sorted(p for p in landing.glob("*.csv"))

    def run():
        stream = csv_files.read_event_csv_stream(spark, str(arrivals), max_files_per_trigger=1)
        return ingest_event_files(stream, wh, checkpoint)

    shutil.copy(files[0], arrivals / files[0].name)
    run()
    for f in files[1:]:
        shutil.copy(f, arrivals / f.name)
    got = sorted((r["product_id"] or 0) for r in run().collect())
    assert got == [0, 1, 2, 3]  # oct (three lines) and nov; the march file is rejected whole
