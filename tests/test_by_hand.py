"""Tests for customer and product reports on small star schemas with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.customers import membership, retention, value
from starloom.models import demand
from starloom.products import attributes, baskets, rankings
from starloom.reports import dashboard
from starloom.schema import CUSTOMER_UPDATES, DIM_CHANNEL, DIM_DATE, TRANSACTIONS
from starloom.star import Star
from tests.builders import (
    make_date_row,
    make_df,
    make_transaction,
    collect_sorted,
    make_star,
)

JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))
CUSTOMERS = [(1, "ann", 20, "Gen Z"), (2, "bo", 20, "Gen Z"), (3, "cy", 70, "Boomer")]
ARTICLES = [
    (1, "1", "Dress", "Full body", "Black", None, "Ladies"),
    (2, "2", " dress", "Full body", "Red wine", None, "Ladies"),
    (3, "3", "Coat", "Upper body", "black", None, "Ladies"),
]
# Ann buys twice in January and again in March, Bo in January and February, Cy only in March.
SALES = [
    ("2019-01-01", 1, 1, 1),
    ("2019-01-01", 1, 3, 3),
    ("2019-01-31", 1, 1, 1),
    ("2019-03-02", 1, 2, 2),
    ("2019-01-31", 2, 1, 1),
    ("2019-02-01", 2, 3, 2),
    ("2019-03-02", 3, 2, 3),
]


@pytest.fixture(scope="module")
def star(spark) -> Star:
    return make_star(spark, SALES, CUSTOMERS, ARTICLES)


def with_table(star: Star, target_table, rows) -> Star:
    replacement_df = make_df(star.spark, target_table, rows)
    return Star(
        lambda table: replacement_df if table == target_table else star.table(table)
    )


class TestCustomers:
    def test_retention_requires_consecutive_months_and_is_null_for_last_month(
        self, star
    ):
        assert collect_sorted(retention.monthly_retention(star)) == [
            (JANUARY, "Gen Z", 2, 1, 0.5),
            (FEBRUARY, "Gen Z", 1, 0, 0),
            (MARCH, "Boomer", 1, None, None),
            (MARCH, "Gen Z", 1, None, None),
        ]

    def test_retention_is_measured_from_first_purchase_month(self, star):
        assert collect_sorted(retention.first_purchase_retention(star)) == [
            ("Boomer", MARCH, 0, 1, 1, 1, 3),
            ("Gen Z", JANUARY, 0, 2, 2, 1, 6),
            ("Gen Z", JANUARY, 1, 2, 1, 0.5, 2),
            ("Gen Z", JANUARY, 2, 2, 1, 0.5, 2),
        ]

    def test_lifecycle_flows_report_no_churn_after_latest_month(self, star):
        assert collect_sorted(retention.lifecycle_flows(star)) == [
            (JANUARY, "Gen Z", 2, 0, 0, 0),
            (FEBRUARY, "Gen Z", 0, 1, 0, 1),
            (MARCH, "Boomer", 1, 0, 0, 0),
            (MARCH, "Gen Z", 0, 0, 1, 1),
        ]

    def test_rolling_window_drops_sales_after_30_days(self, star):
        rows = collect_sorted(
            retention.rolling_activity(star).filter("cohort = 'Gen Z'")
        )
        metrics_by_day = {f"{day:%m-%d}": tuple(metrics) for day, _, *metrics in rows}
        assert len(metrics_by_day) == 61
        boundary_metrics = [
            metrics_by_day[day] for day in ("01-30", "01-31", "03-01", "03-02")
        ]
        assert boundary_metrics == [(1, 4), (2, 2), (2, 4), (2, 4)]

    def test_repurchase_intervals_use_distinct_purchase_dates(self, star):
        intervals = collect_sorted(retention.repurchase_intervals(star))
        assert intervals == [("Gen Z", 2, 3, pytest.approx(61 / 3), 30, 30)]

    def test_rfm_scores_are_equal_for_tied_values(self, star):
        assert collect_sorted(value.rfm_scores(star)) == [
            (1, "Gen Z", 0, 3, 7, 2, 4, 4),
            (2, "Gen Z", 29, 2, 3, 1, 2, 1),
            (3, "Boomer", 0, 1, 3, 2, 1, 1),
        ]

    def test_basket_value_groups_sales_by_customer_and_date(self, star):
        assert collect_sorted(value.basket_value(star)) == [
            ("Boomer", 2, 1, 1, 3, 3),
            ("Gen Z", 2, 5, 1.2, 2, 2),
        ]

    def test_single_store_sale_makes_online_customer_multichannel(self, star):
        is_in_store = F.col("ventas_id").isin(2, 7)
        multichannel_star = star.with_facts(
            star.facts.withColumn("channel_sk", is_in_store.cast("long") + 1)
        )
        assert collect_sorted(
            value.channel_mix(
                with_table(multichannel_star, DIM_CHANNEL, [(1, 2), (2, 1)])
            )
        ) == [
            (2019, "Boomer", "store_only", 1, 1, 3, 0),
            (2019, "Gen Z", "both", 1, 0.5, 3, 4),
            (2019, "Gen Z", "online_only", 1, 0.5, 0, 3),
        ]

    def test_status_change_at_midnight_takes_effect_next_day(self, spark):
        transactions_df = make_df(
            spark,
            TRANSACTIONS,
            [make_transaction(f"2019-01-0{day}") for day in (1, 2, 3, 3)],
        )
        updates = [
            (1, "ann", None, "ACTIVE", None, None, datetime(2019, 1, 1, 23, 59, 59)),
            (3, "ann", None, "LEFT", None, None, datetime(2019, 1, 2)),
            (2, "ann", None, "OVERTAKEN", None, None, datetime(2019, 1, 2)),
        ]
        updates_df = make_df(spark, CUSTOMER_UPDATES, updates)
        report_df = membership.revenue_by_status_at_sale(transactions_df, updates_df)
        assert collect_sorted(
            report_df, "has_record", "club_member_status", "n_lines", "n_customers"
        ) == [
            (False, None, 1, 1),
            (True, "ACTIVE", 1, 1),
            (True, "LEFT", 2, 1),
        ]

    def test_kpi_cube_counts_distinct_customers_per_cell(self, star):
        cube_df = dashboard.kpi_cube(star).filter(
            "NOT by_channel AND NOT (by_month AND by_cohort)"
        )
        assert collect_sorted(
            cube_df, "month", "cohort", "n_sales", "revenue", "active_customers"
        ) == [
            (None, None, 7, 13, 3),
            (None, "Boomer", 1, 3, 1),
            (None, "Gen Z", 6, 10, 2),
            (JANUARY, None, 4, 6, 2),
            (FEBRUARY, None, 1, 2, 1),
            (MARCH, None, 2, 5, 2),
        ]


class TestProducts:
    def test_top_attributes_include_both_revenue_and_volume_ranks(self, star):
        top_types_df = attributes.top_attributes(star, top=1).filter(
            "attribute = 'product_type_name'"
        )
        assert collect_sorted(
            top_types_df, "cohort", "label", "revenue", "revenue_rank", "volume_rank"
        ) == [
            ("Boomer", "DRESS", 3, 1, 1),
            ("Gen Z", "COAT", 5, 1, 2),
            ("Gen Z", "DRESS", 5, 1, 1),
        ]

    def test_seasonal_index_uses_revenue_per_day(self, star):
        sale_dates = [date.fromisoformat(day) for day in {sale[0] for sale in SALES}]
        date_rows = [
            make_date_row(day, "spring" if day >= MARCH else "winter")
            for day in sale_dates
        ]
        index_df = attributes.seasonal_index(with_table(star, DIM_DATE, date_rows))
        assert collect_sorted(index_df.filter("cohort = 'Gen Z'").drop("cohort")) == [
            ("FULL BODY", "spring", 2, 1, pytest.approx(1.6)),
            ("FULL BODY", "winter", 3, 3, pytest.approx(0.8)),
            ("UPPER BODY", "winter", 5, 3, pytest.approx(4 / 3)),
        ]

    def test_growth_is_minus_100_in_month_without_sales_and_null_in_next(self, star):
        growth_rows = collect_sorted(
            attributes.calendar_growth(star), "product_type", "month", "mom_pct"
        )
        assert [row[2] for row in growth_rows] == [
            None,
            Decimal("-33.33"),
            -100,
            None,
            -100,
            None,
        ]

    def test_lift_is_ratio_of_cohort_share_to_overall_share(self, star):
        assert collect_sorted(attributes.tone_affinity(star)) == [
            ("Boomer", "RED", 1, 1, 3.5),
            ("Gen Z", "BLACK", 5, pytest.approx(5 / 6), pytest.approx(7 / 6)),
            ("Gen Z", "RED", 1, pytest.approx(1 / 6), pytest.approx(7 / 12)),
        ]

    def test_revenue_rollup_groups_by_normalized_labels(self, star):
        assert collect_sorted(attributes.revenue_rollup(star).filter("depth <> 2")) == [
            (0, None, None, None, 3, 7, 13, None),
            (1, "LADIES", None, None, 3, 7, 13, 1),
            (3, "LADIES", "FULL BODY", "DRESS", 2, 5, 8, 1),
            (3, "LADIES", "UPPER BODY", "COAT", 1, 2, 5, 1),
        ]

    def test_prev_rank_uses_previous_calendar_month(self, spark):
        sales = [
            ("2019-01-01", 1, key, price) for key, price in ((1, 5), (2, 5), (3, 1))
        ]
        later_sales = [("2019-02-01", 1, 3, 1), ("2019-04-01", 1, 3, 1)]
        best_sellers_df = rankings.monthly_best_sellers(
            make_star(spark, sales + later_sales, articles=ARTICLES), 1
        )
        assert [
            row[1:]
            for row in collect_sorted(
                best_sellers_df, "month", "article_id_nk", "prev_rank"
            )
        ] == [
            ("1", None),
            ("2", None),
            ("3", 2),
            ("3", None),
        ]

    @pytest.mark.parametrize(("support", "sets"), [("0.2", 3), ("0.21", 2)])
    def test_minimum_support_threshold_is_inclusive(self, star, support, sets):
        itemsets_df = baskets.frequent_type_sets(
            star.sliced(cohorts=["Gen Z"]), Decimal(support)
        )
        expected = [
            ("DRESS", 1, 4, 0.8),
            ("COAT", 1, 2, 0.4),
            ("COAT | DRESS", 2, 1, 0.2),
        ]
        assert collect_sorted(itemsets_df) == sorted(expected[:sets])

    def test_elasticity_is_minus_two_when_volume_quadruples_at_half_price(self, spark):
        sales = [("2019-01-01", 1, 1, 2), *[("2019-02-01", 1, 1, 1)] * 4]
        excluded_sales = [("2019-02-01", 1, 1, -9), ("2019-02-01", 1, 2, 7)]
        elasticity_df = demand.price_elasticity(
            make_star(spark, sales + excluded_sales, articles=ARTICLES)
        )
        assert collect_sorted(elasticity_df) == [("FULL BODY", 1, 2, pytest.approx(-2))]
