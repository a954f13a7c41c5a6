"""Report tests beyond the SQL comparisons: row order, options, and hand-calculated values."""

from __future__ import annotations

from datetime import date

import pytest

from starloom.catalog import QUERIES
from starloom.reports import dashboard, standard
from tests.builders import collect_sorted, make_star
from tests.comparison import SQL, run_sql


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("monthly_growth_by_cohort", ["cohort", "month"]),
        ("attribute_value", ["revenue"]),
        ("top_product_types_by_cohort", ["cohort", "revenue_rank"]),
        (
            "ytd_revenue_by_cohort_channel",
            ["year", "month", "cohort", "sales_channel_id"],
        ),
    ],
)
def test_standard_reports_match_sql_row_order(spark, sample_dir, name, columns):
    actual = QUERIES[name](spark, sample_dir).collect()
    expected = run_sql(SQL[name], sample_dir)
    for column in columns:
        assert [row[column] for row in actual] == [row[column] for row in expected]


def test_monthly_growth_skips_missing_months_unless_gaps_are_filled(spark):
    star = make_star(spark, [("2018-12-31", 1, 1, 4), ("2019-02-01", 1, 1, 5)])
    unfilled_df = standard.monthly_growth(star)
    filled_df = standard.monthly_growth(star, fill_gaps=True)
    assert [row.growth_pct for row in unfilled_df.collect()] == [25, None]
    assert [row.growth_pct for row in filled_df.collect()] == [None, -100, None]


def test_top_product_types_uses_dense_rank_and_keeps_ties(spark):
    articles = [(key, str(key), f"type {key}") for key in range(5)]
    sales = [("2019-01-01", 1, key, price) for key, price in enumerate([5, 5, 4, 3, 2])]
    ranked_df = standard.top_product_types(make_star(spark, sales, articles=articles))
    assert [row.revenue_rank for row in ranked_df.collect()] == [1, 1, 2, 3]


def test_attribute_value_requires_sales_count_above_threshold(spark):
    articles = [(1, "1", "dress", "Full body"), (2, "2", "coat", "Full body")]
    sales = [("2019-01-01", 1, 1, 2)] * 51 + [("2019-01-01", 1, 2, 9)] * 50
    result_df = standard.attribute_value(make_star(spark, sales, articles=articles))
    assert collect_sorted(result_df) == [("FULL BODY", "Dress", 2.0, 102, 51)]


def test_catalog_preview_returns_first_100_rows(spark, sample_dir):
    full_df, preview_df = (
        QUERIES["catalog_cleanup"](spark, sample_dir, flag) for flag in (False, True)
    )
    assert collect_sorted(preview_df) == collect_sorted(full_df)[:100]


@pytest.mark.parametrize(
    ("slicers", "revenue"),
    [
        ({}, 7),
        ({"date_from": date(2019, 1, 2)}, 6),
        ({"date_to": date(2019, 1, 2), "cohorts": ["Gen Z"]}, 1),
        ({"date_from": date(2020, 1, 1)}, None),
        ({"cohorts": []}, None),
    ],
)
def test_each_slicer_is_optional_and_inclusive(spark, slicers, revenue):
    sales = [("2019-01-01", 1, 1, 1), ("2019-01-02", 2, 1, 2), ("2019-01-03", 1, 1, 4)]
    kpis_df = dashboard.headline_kpis(make_star(spark, sales).sliced(**slicers))
    assert kpis_df.first().total_revenue == revenue


def test_sliced_growth_includes_every_selected_month_and_cohort(spark):
    star = make_star(spark, [("2019-02-10", 1, 1, 5)])
    growth_df = standard.sliced_growth(
        star, date(2019, 1, 15), date(2019, 3, 1), ["Gen Z", "Boomer"]
    )
    assert [
        row[2:]
        for row in collect_sorted(growth_df, "cohort", "month", "revenue", "growth_pct")
    ] == [
        *[(0, None)] * 4,
        (5, None),
        (0, -100),
    ]
