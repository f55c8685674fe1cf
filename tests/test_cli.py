"""The command line lists and runs jobs."""

from __future__ import annotations

from basketlens.__main__ import main
from basketlens.plans.jobs import all_jobs


def test_list(capsys):
    assert main(["list"]) == 0
    names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "build_warehouse" in names and "sales_trend_report" in names and "streaming_dedupe" in names
    assert set(names) == set(all_jobs())


def test_unknown_job():
    assert main(["run", "no_such_job", "/nowhere"]) == 2


def test_run_writes_output(spark, data_root, scratch):
    out = f"{scratch}/cli_out"
    assert main(["run", "event_type_counts", f"{data_root}/sf0.001", "--show", "0", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_warehouse_from_csv_files(spark, tmp_path, capsys):
    """Build from a folder of CSV files, query and report on the result, and ingest what lands later."""
    # Made-up events of two shoppers; the second row repeats the first.
    row = "2022-10-0{} 00:00:0{} UTC,purchase,5,2.50,{},0c7c1a6f-23cb-4a44-bdf2-b086c2f73b8f\n"
    header = "event_time,event_type,product_id,price,user_id,user_session\n"
    (tmp_path / "events").mkdir()
    (tmp_path / "events/data_2022_oct.csv").write_text(header + row.format(1, 0, 7) * 2 + row.format(2, 3, 8))
    (tmp_path / "item.csv").write_text("product_id,category_id,category_code,brand\n5,1487580005092295511,,kinetics\n")
    stored = ["--warehouse", f"{tmp_path}/wh", "--database", "cli_shop"]

    def run(*args: str) -> list:
        out = f"{tmp_path}/out{len(list(tmp_path.iterdir()))}"
        assert main([*args, *stored, "--show", "0", "--output", out]) == 0
        return spark.read.parquet(out).collect()

    assert {(r.user_id, r.brand) for r in run("build", f"{tmp_path}/events", f"{tmp_path}/item.csv")} == {
        (7, "kinetics"), (8, "kinetics")}
    assert run("sql", "SELECT brand, count(*) AS n FROM event_fact GROUP BY brand") == [("kinetics", 2)]
    assert run("report", "event_type_counts", "event_fact") == [("purchase", 2)]
    assert len(run("ingest", f"{tmp_path}/events")) == 3
    (tmp_path / "events/data_2022_nov.csv").write_text(header + row.format(9, 0, 9))
    assert len(run("ingest", f"{tmp_path}/events")) == 4
    capsys.readouterr()
    assert main(["stale", *stored, "--hours", "0"]) == 0 and "event_fact" not in capsys.readouterr().out
