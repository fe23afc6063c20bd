"""End-to-end CLI tests: load a folder of CSV files, then run reports and SQL queries."""

import pytest

from tests.awkward import to_csv_text
from tillwise import cli
from tillwise.jobs import discover_jobs


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a command on the test session and parses the printed table."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main(list(map(str, args)))
        lines = (
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        )
        return [[cell.strip() for cell in line.split("|")[1:-1]] for line in lines]

    return run_command


def test_load_then_report_then_sql(run, tmp_path):
    orders = [
        {"order_id": str(n), "order_status": "delivered" if n else "lost"}
        for n in range(4)
    ]
    (tmp_path / "orders.csv").write_text(to_csv_text("orders", orders))
    warehouse_args = ["--warehouse", tmp_path / "warehouse", "--name", "shop"]

    run("load", tmp_path, *warehouse_args)

    assert run("order_status_share", *warehouse_args)[1] == [
        "delivered",
        "3",
        "75.0",
        "true",
    ]
    assert run("sql", "SELECT count(*) AS Total FROM orders", *warehouse_args) == [
        ["total"],
        ["4"],
    ]

    run("load", tmp_path, *warehouse_args)
    assert "raw.orders" in dict(run("superseded", *warehouse_args))


def test_job_accepts_parameters_as_options_and_writes_output(
    run, spark, small_folder, tmp_path
):
    output = tmp_path / "result"
    run("top_sellers", "--source", small_folder, "--top", 3, "--output", output)
    assert spark.read.parquet(str(output)).count() == 3


def test_job_without_input_reports_missing_source(run):
    with pytest.raises(SystemExit, match="--source"):
        run("record_counts")


def test_load_fails_when_folder_has_no_csv_files(run, tmp_path):
    with pytest.raises(SystemExit, match="no .*csv file"):
        run("load", tmp_path)


def test_help_lists_all_jobs():
    assert set(discover_jobs()) <= set(cli.build_parser().format_help().split())
