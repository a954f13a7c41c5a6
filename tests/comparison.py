"""Compare a query's result with its reference SQL, run by DuckDB on the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

import starloom
from starloom.sources.tables import table_path
from tests.builders import ALL_TABLES

# Reference SQL files are stored alongside the queries, each named after the query it specifies.
SQL = {
    file.stem: file.read_text(encoding="utf-8")
    for file in sorted(Path(starloom.__file__).parent.glob("*/sql/*.sql"))
}


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> list[dict]:
    """Run SQL against the tables in a data folder and any `extra_tables`, registered by name."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{table_path(data_dir, table)}'"
            )
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        relation = connection.sql(sql)
        columns = relation.columns
        return [dict(zip(columns, row, strict=True)) for row in relation.fetchall()]


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the rows match in every column the SQL returns, with a tolerance for doubles."""
    expected = run_sql(sql, data_dir)
    actual = result.to_pylist()
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    double_columns = [name for name in expected[0] if result[name].type == pa.float64()]
    exact_columns = [name for name in expected[0] if name not in double_columns]

    def sort_key(row: dict) -> list:
        return [
            (row[name] is not None, row[name])
            for name in exact_columns + double_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        mismatches = [
            name for name in exact_columns if actual_row[name] != expected_row[name]
        ]
        mismatches += [
            name
            for name in double_columns
            if not _are_close(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ: {actual_row} instead of {expected_row}"


def _are_close(actual: float | None, expected: float | None) -> bool:
    if actual is None or expected is None:
        return actual is expected
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
