"""End-to-end CLI tests, from the initial load to exported reports."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from starloom.catalog import QUERIES, REPORTS
from starloom.cli import main
from starloom.schema import ARTICLES, CUSTOMERS, TRANSACTIONS
from starloom.sources.store import TableStore
from tests import builders
from tests.builders import make_transaction, collect_sorted, write_parquet


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, expected_status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == expected_status
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def exports(tmp_path) -> Path:
    exports_dir = tmp_path / "exports"
    transactions = [
        make_transaction("2018-01-01"),
        make_transaction("2019-01-01", price=2.0),
        make_transaction("2019-01-02", "bo"),
    ]
    write_parquet(exports_dir / "transactions.parquet", TRANSACTIONS, transactions)
    write_parquet(exports_dir / "customers.parquet", CUSTOMERS, builders.CUSTOMERS)
    write_parquet(exports_dir / "articles.parquet", ARTICLES, builders.ARTICLES)
    return exports_dir


def test_warehouse_workflow_end_to_end(spark, run, exports, tmp_path):
    input_dir, star_dir, reports_dir, save_dir = (
        tmp_path / name for name in ("in", "star", "reports", "saved")
    )
    write_parquet(
        input_dir / "late.parquet",
        TRANSACTIONS,
        [make_transaction("2019-01-01", price=4.0)],
    )

    assert (
        json.loads(run("load", exports, star_dir, "--fraction", 1))["loaded_facts"] == 2
    )
    run("stream", input_dir, star_dir, "--into", "facts")
    assert run("compact", star_dir, "--keep-versions", 1).count("fact_sales") == 2
    assert "7.000000" in run("sql", star_dir, "SELECT sum(price) FROM sales")

    run("report", star_dir, "headline_kpis", "--cohort", "Gen Z", "--save", save_dir)
    assert collect_sorted(spark.read.parquet(str(save_dir))) == [(6, 1, 3.0, 2)]
    run("export", star_dir, reports_dir)
    assert (
        TableStore(spark, str(reports_dir)).read("monthly_growth_by_cohort").count()
        == 2
    )


def test_catch_up_on_adopted_star_is_idempotent(run, exports, empty_dir, tmp_path):
    run("create", tmp_path / "star", "--adopt", empty_dir)
    assert json.loads(run("catch-up", exports, tmp_path / "star"))["loaded_facts"] == 3
    assert run("catch-up", exports, tmp_path / "star") == ""


@pytest.mark.parametrize(
    "command", [["load"], ["load-landing"], ["backfill", 2019]], ids=str
)
def test_missing_input_file_exits_with_error(run, tmp_path, caplog, command):
    run(command[0], tmp_path, tmp_path / "star", *command[1:], expected_status=1)
    assert "No input file for 'transactions'" in caplog.text


def test_load_with_missing_column_fails_without_writing_output(
    run, exports, tmp_path, caplog
):
    builders.write_lines(
        exports / "transactions.csv", "t_dat,customer_id,article_id,Price"
    )
    run("load", exports, tmp_path / "star", expected_status=1)
    assert "lacks the columns price" in caplog.text and not (tmp_path / "star").exists()


def test_maintenance_commands_run(run, exports, tmp_path):
    assert "missing_file" in run(
        "apply-deliveries", exports, tmp_path / "star", expected_status=1
    )
    assert "inserted" in run(
        "refresh", exports, tmp_path / "star", "--overwrite", "postal_code"
    )
    assert json.loads(run("repair", tmp_path / "star")) == {"quarantined_facts": 0}


def test_lists_and_runs_named_queries(run, sample_dir):
    assert [line.split(":")[0] for line in run("list").splitlines()] == list(QUERIES)
    assert "total_revenue" in run("query", sample_dir, "headline_kpis")


def test_every_report_is_registered_as_a_query():
    assert REPORTS.keys() <= QUERIES.keys()


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
