"""Tests comparing sketch estimates with exact results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.sketches import customers, queries
from tests.builders import collect_sorted, make_star
from tests.comparison import assert_matches_sql, run_sql

COHORT_SALES = """(
    SELECT *, generation_cohort AS cohort
    FROM fact_sales JOIN dim_date USING (date_sk) JOIN dim_customer USING (customer_sk)
    WHERE cohort IS NOT NULL
)"""


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_customers_within_five_percent(result, exact_sql: str, data_dir: str) -> None:
    assert_matches_sql(
        result, f"SELECT * EXCLUDE (customers) FROM ({exact_sql})", data_dir
    )
    violations_sql = f"""
        FROM result, ({exact_sql}) exact
        WHERE abs(active_customers_est - customers) > greatest(3, 0.05 * customers) AND
    """ + " AND ".join(
        f"result.{name} IS NOT DISTINCT FROM exact.{name}"
        for name in result.column_names[:-1]
    )
    assert run_sql(violations_sql, data_dir, result=result) == []


def test_monthly_active_customers(spark, data_dir):
    exact_sql = f"""
        SELECT date_trunc('month', full_date)::DATE AS month, cohort, sales_channel_id,
               count(*) AS n_sales, sum(price) AS revenue, count(DISTINCT customer_sk) AS customers
        FROM {COHORT_SALES} JOIN dim_channel USING (channel_sk) GROUP BY ALL
    """
    result = queries.approx_active_customers(spark, data_dir).toArrow()
    assert_customers_within_five_percent(result, exact_sql, data_dir)


def test_daily_sketches_merge_into_longer_periods(spark, data_dir):
    exact_sql = f"""
        SELECT grain, date_trunc(grain, full_date)::DATE AS period_start, cohort,
               count(*) AS n_sales, count(DISTINCT customer_sk) AS customers
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM {COHORT_SALES})
        GROUP BY grain, period_start, ROLLUP (cohort)
    """
    result = queries.mergeable_customer_counts(spark, data_dir).toArrow()
    assert_customers_within_five_percent(result, exact_sql, data_dir)


def test_refresh_rebuilds_sketches_only_for_reloaded_dates(spark, store):
    customer_rows = [(1, "ann", 20, "Gen Z"), (2, "bo", 50, "Gen X")]
    initial_sales = [("2019-01-01", 1, 1, 1), ("2019-01-02", 1, 1, 1)]
    reloaded_sales = [
        ("2019-01-02", 1, 1, 1),
        ("2019-01-02", 2, 1, 1),
        ("2019-01-03", 2, 1, 1),
    ]
    customers.refresh_sketches(make_star(spark, initial_sales, customer_rows), store)
    reload_date = date(2019, 1, 2)
    sketches_df = customers.refresh_sketches(
        make_star(spark, reloaded_sales, customer_rows), store, [reload_date]
    )

    assert collect_sorted(customers.estimate_for_selection(sketches_df)) == [(3, 2)]
    assert collect_sorted(
        customers.estimate_for_selection(sketches_df, reload_date, None, ["Gen Z"])
    ) == [(1, 1)]
    assert collect_sorted(
        customers.estimate_for_selection(sketches_df, cohorts=[])
    ) == [(0, 0)]


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices_sql = """(
        SELECT upper(trim(product_group_name, ' ')) AS product_group, sales_channel_id, price
        FROM fact_sales JOIN dim_article USING (article_sk) JOIN dim_channel USING (channel_sk)
        WHERE product_group IS NOT NULL
    )"""
    min_max_sql = f"""
        SELECT product_group, sales_channel_id, count(*) AS n_sales, min(price) AS min_price,
               max(price) AS max_price
        FROM {prices_sql} GROUP BY ALL
    """
    violations_sql = f"""
        SELECT product_group, sales_channel_id, share
        FROM (
            SELECT *, unnest([p25, p50, p75, p95]) AS found, unnest([.25, .5, .75, .95]) AS share
            FROM result
        ) JOIN {prices_sql} USING (product_group, sales_channel_id)
        GROUP BY ALL
        HAVING NOT bool_or(price = found)
            OR avg((price < found)::INT) > share + 0.01 OR avg((price <= found)::INT) < share - 0.01
    """
    result = queries.approx_price_quantiles(spark, data_dir).toArrow()
    assert_matches_sql(result, min_max_sql, data_dir)
    assert run_sql(violations_sql, data_dir, result=result) == []


def test_detects_all_heavy_hitters_and_excludes_infrequent_keys(spark, data_dir):
    violations_sql = """
        WITH exact AS (
            SELECT key_column, key_value, count(*) AS n, sum(n) OVER (PARTITION BY key_column) total
            FROM (
                SELECT customer_id, lpad(article_id, greatest(length(article_id), 10)::INT, '0')
                    AS article_id
                FROM raw_transactions
            ) UNPIVOT (key_value FOR key_column IN (customer_id, article_id))
            GROUP BY key_column, key_value
        )
        FROM exact FULL JOIN result USING (key_column, key_value)
        WHERE CASE WHEN lines_est IS NULL THEN n >= 0.005 * total
                   ELSE n IS NULL OR n < 0.0025 * total OR total <> total_lines
                        OR abs(lines_est - n) > 0.001 * total END
    """
    result = queries.approx_heavy_keys(spark, data_dir).toArrow()
    assert result.num_rows > 0
    assert run_sql(violations_sql, data_dir, result=result) == []


def test_estimate_is_independent_of_duplicates_row_order_and_join_strategy(
    spark, shuffling_spark
):
    customer_rows = [(key, str(key), 20, "Gen Z") for key in range(20_000)]
    estimates = set()
    for session in (spark, shuffling_spark):
        star = make_star(
            session, [("2019-01-01", key, 1, 1) for key in range(20_000)], customer_rows
        )
        duplicated_df = (
            star.facts.union(star.facts).repartition(3).sortWithinPartitions(F.rand(0))
        )
        for facts_df in (star.facts.coalesce(1), duplicated_df):
            monthly_df = customers.estimate_monthly_customers(star.with_facts(facts_df))
            estimates.add(monthly_df.first().active_customers_est)
    assert len(estimates) == 1
