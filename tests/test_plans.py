"""Tests for the physical plan properties required to scale to large inputs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from starloom.catalog import REPORTS
from starloom.reports import dashboard, standard
from starloom.schema import DIM_CUSTOMER
from starloom.sources.tables import read_star

# These reports materialize intermediate tables, so their final plans omit most of the work.
MINED_REPORTS = {"articles_bought_together", "article_families", "frequent_type_sets"}


def get_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_tree(df) -> str:
    return get_plan(df).partition("\n\n")[0]


def get_table_scans(df, table_name: str) -> list[str]:
    return [
        node
        for node in get_plan(df).split("\n\n")
        if re.search(f"Location: .*{table_name}", node)
    ]


@pytest.fixture(scope="module")
def star(shuffling_spark, sample_dir):
    return read_star(shuffling_spark, sample_dir)


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - MINED_REPORTS))
def test_reports_avoid_python_udfs_and_cartesian_joins(star, name):
    slow_operator_pattern = "Python|Pandas|CartesianProduct|NestedLoop"
    assert not re.search(slow_operator_pattern, get_plan_tree(REPORTS[name](star)))


@pytest.mark.parametrize(
    "report", [standard.ytd_revenue, dashboard.kpi_cube, dashboard.build_panels]
)
def test_fact_table_is_scanned_once_with_id_column_pruned(star, report):
    (scan,) = get_table_scans(report(star), "fact_sales")
    assert "ventas_id" not in scan


def test_large_customer_and_article_tables_are_not_broadcast(star):
    assert "Broadcast" not in get_plan(standard.top_product_types(star))


def test_rank_limit_is_applied_before_shuffle(star):
    assert re.search(
        r"dense_rank.*, 3, Partial", get_plan(standard.top_product_types(star))
    )


@pytest.mark.parametrize("name", ["revenue_by_tone", "cohort_tone_affinity"])
def test_tone_reports_avoid_single_partition_shuffle(star, name):
    main_plan = get_plan(REPORTS[name](star)).partition("Subqueries")[0]
    assert "SinglePartition" not in main_plan
