"""Tests for model quality against holdout data and simple baselines, and for edge-case inputs."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.models import (
    ages,
    demand,
    queries,
    recommendations,
    repeat_purchase,
    taste,
)
from starloom.schema import RAW_CUSTOMERS
from starloom.sources.tables import read_star, read_table
from tests.builders import make_df, collect_sorted, make_star
from tests.comparison import assert_matches_sql, run_sql

DATED_SALES = (
    "fact_sales JOIN dim_date USING (date_sk) JOIN dim_customer USING (customer_sk)"
)
RANGE_SALES = """
    SELECT customer_sk, generation_cohort AS cohort, upper(trim(index_name, ' ')) AS range
    FROM fact_sales JOIN dim_customer USING (customer_sk) JOIN dim_article USING (article_sk)
    WHERE index_name IS NOT NULL
"""
PURCHASES = f"""
    SELECT customer_sk, article_sk, upper(trim(index_name, ' ')) AS range,
           full_date < '2018-12-01' AS is_history, max(full_date) AS last_day
    FROM {DATED_SALES} JOIN dim_article USING (article_sk)
    GROUP BY ALL
"""


def slice_before(star, cutoff_date: date):
    return star.sliced(date_to=cutoff_date - timedelta(days=1))


@pytest.mark.parametrize("range_name", ["Ladies", None])
def test_models_handle_near_identical_customers(spark, range_name):
    customers = [(key, str(key)) for key in range(12)]
    star = make_star(
        spark,
        [("2018-01-01", key, 1, 1) for key, _ in customers] + [("2018-10-01", 0, 1, 1)],
        customers,
        articles=[(1, "1", None, None, None, None, range_name)],
    )
    raw_customers_df = make_df(
        spark,
        RAW_CUSTOMERS,
        [(customer_id, 30.0 + key % 2) for key, customer_id in customers],
    )

    predictions = collect_sorted(
        ages.predict_ages(star, raw_customers_df), "predicted_age"
    )
    assert len(predictions) == 12 and all(30 <= age <= 31 for (age,) in predictions)
    segments = collect_sorted(taste.cluster_by_preference(star), "segment", "distance")
    assert segments == ([(0, 0.0)] * 12 if range_name else [])
    probabilities_df = repeat_purchase.predict_repeat_purchases(
        star, queries.HOLDOUT_START
    )
    assert all(
        0 < probability < 1
        for (probability,) in collect_sorted(probabilities_df, "probability")
    )
    assert recommendations.recommend_articles(star, queries.HOLDOUT_START).isEmpty()


class TestSegments:
    def segmented(self, spark, data_dir):
        """Validate sale counts and centroid distances, then return customer profiles and segments."""
        result = queries.customer_segments(spark, data_dir).toArrow()
        counts_sql = f"SELECT customer_sk, cohort, count(*) n_sales FROM ({RANGE_SALES}) GROUP BY ALL"
        assert_matches_sql(result, counts_sql, data_dir)

        sales = pd.DataFrame(run_sql(RANGE_SALES, data_dir))
        profiles = pd.crosstab(sales.customer_sk, sales.range, normalize="index")
        customers = result.to_pandas().set_index("customer_sk").loc[profiles.index]
        centroids = profiles.groupby(customers.segment).mean()
        distances = np.linalg.norm(
            profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert customers.distance.to_numpy() == pytest.approx(
            distances.min(axis=1), abs=0.01
        )
        return profiles, customers

    def test_six_segments_explain_at_least_half_of_variance(self, spark, sample_dir):
        profiles, customers = self.segmented(spark, sample_dir)
        assert set(customers.segment) == set(range(6))
        total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
        assert (customers.distance**2).sum() <= total_sum_of_squares / 2

    def test_edge_case_customers_are_assigned_to_nearest_centroid(
        self, spark, awkward_dir
    ):
        self.segmented(spark, awkward_dir)

    def test_assigns_one_segment_per_profile_when_fewer_profiles_than_segments(
        self, spark
    ):
        customers = [(key, str(key)) for key in range(3)]
        articles = [
            (key, name, None, None, None, None, name) for key, name in enumerate("ab")
        ]
        sales = [("2019-01-01", *keys, 1) for keys in [(0, 0), (1, 1), (2, 0), (2, 1)]]
        segments_df = taste.cluster_by_preference(
            make_star(spark, sales, customers, articles)
        )
        assert collect_sorted(segments_df, "segment", "distance") == [
            (0, 0),
            (1, 0),
            (2, 0),
        ]


def test_segment_and_age_models_handle_high_cardinality_ranges(spark):
    customers = [(key, str(key)) for key in range(200)]
    articles = [
        (key, str(key), None, None, None, None, f"Range {key}") for key in range(20_000)
    ]
    sales = [("2019-01-01", key, key % 2, 1) for key in range(200) for _ in range(5)]
    sales += [("2019-01-01", key, 100 * key + 2, 1) for key in range(200)]
    star = make_star(spark, sales, customers, articles)

    segments = dict(
        collect_sorted(
            taste.cluster_by_preference(star, n_segments=2), "customer_sk", "segment"
        )
    )
    assert segments[0] != segments[1]
    assert all(segments[key] == segments[key % 2] for key in segments)
    raw_customers_df = make_df(
        spark,
        RAW_CUSTOMERS,
        [(customer_id, 20.0 + 40 * (key % 2)) for key, customer_id in customers],
    )
    predictions = collect_sorted(
        ages.predict_ages(star, raw_customers_df, n_folds=2),
        "known_age",
        "predicted_age",
    )
    assert (
        np.mean([abs(actual - predicted) for actual, predicted in predictions])
        <= 0.8 * 20
    )


class TestAges:
    def test_predictions_outperform_median_baseline(self, spark, sample_dir):
        result = queries.age_imputation_model(spark, sample_dir).toPandas()
        labelled = result.dropna(subset="known_age")
        baseline_mae = (labelled.known_age - labelled.known_age.median()).abs().mean()
        assert (
            labelled.known_age - labelled.predicted_age
        ).abs().mean() <= 0.8 * baseline_mae
        assert result.predicted_age.between(
            labelled.known_age.min(), labelled.known_age.max()
        ).all()

    def test_customer_age_does_not_leak_into_own_prediction(self, spark, awkward_dir):
        star = read_star(spark, awkward_dir)
        raw_customers_df = read_table(spark, awkward_dir, RAW_CUSTOMERS)
        surrogate_key, natural_key = star.customers.first()[:2]

        def predict_with_age(age: float):
            age_col = F.when(F.col("customer_id") == natural_key, age).otherwise(
                F.col("age")
            )
            predictions_df = ages.predict_ages(
                star, raw_customers_df.withColumn("age", age_col)
            )
            return predictions_df.where(F.col("customer_sk") == surrogate_key).first()

        young_row = predict_with_age(18.0)
        old_row = predict_with_age(80.0)
        assert (young_row.known_age, old_row.known_age) == (18, 80)
        assert young_row.predicted_age == pytest.approx(old_row.predicted_age)

    def test_known_age_requires_consistent_source_records(self, spark, awkward_dir):
        known_ages_sql = """
            SELECT customer_sk, (
                SELECT if(count(DISTINCT raw.age) = 1, min(raw.age), NULL) FROM raw_customers raw
                WHERE customer_id = customer_id_nk AND isfinite(raw.age)
            ) AS known_age
            FROM dim_customer
            SEMI JOIN (FROM fact_sales JOIN dim_article USING (article_sk)) USING (customer_sk)
        """
        result = queries.age_imputation_model(spark, awkward_dir).toArrow()
        assert_matches_sql(result, known_ages_sql, awkward_dir)
        assert np.isfinite(result["predicted_age"]).all()


class TestRepeatPurchases:
    def test_predictions_meet_minimum_roc_auc(self, spark, sample_dir):
        result = queries.repeat_purchase_prediction(spark, sample_dir).toPandas()
        positive_ranks = result.probability.rank()[result.bought_again]
        roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
            len(result) - len(positive_ranks)
        )
        assert roc_auc >= 0.78

    def test_holdout_sales_affect_labels_but_not_predictions(self, spark, awkward_dir):
        history_sql = f"""
            SELECT customer_sk, max(full_date) FILTER (full_date < '2018-12-01') AS last_purchase,
                   count(DISTINCT full_date) FILTER (full_date < '2018-12-01') AS n_days,
                   bool_or(full_date BETWEEN '2018-12-01' AND '2019-02-28') AS bought_again
            FROM {DATED_SALES} GROUP BY customer_sk HAVING n_days > 0
        """
        star = read_star(spark, awkward_dir)
        as_of = queries.HOLDOUT_START
        with_holdout, without_holdout = (
            repeat_purchase.predict_repeat_purchases(input_star, as_of)
            .toArrow()
            .sort_by("customer_sk")
            for input_star in (star, slice_before(star, as_of))
        )
        assert_matches_sql(with_holdout, history_sql, awkward_dir)
        assert np.allclose(
            with_holdout["probability"], without_holdout["probability"], atol=1e-6
        )


class TestRecommendations:
    def test_hit_rate_exceeds_popularity_baseline(self, spark, sample_dir):
        result = queries.article_recommendations(spark, sample_dir).toArrow()
        hits_sql = f"""
            WITH history AS (FROM ({PURCHASES}) WHERE is_history),
            later AS (FROM ({PURCHASES}) WHERE NOT is_history),
            popular AS (
                FROM (SELECT DISTINCT customer_sk FROM history)
                JOIN (SELECT article_sk, count(*) AS buyers FROM history GROUP BY ALL) ON true
                ANTI JOIN history USING (customer_sk, article_sk)
                QUALIFY rank() OVER (PARTITION BY customer_sk ORDER BY -buyers, article_sk) <= 10
            )
            SELECT (SELECT count(DISTINCT customer_sk) FROM result NATURAL JOIN later) AS model,
                   (SELECT count(DISTINCT customer_sk) FROM popular NATURAL JOIN later) AS plain
        """
        (hits,) = run_sql(hits_sql, sample_dir, result=result)
        assert hits["model"] > hits["plain"]

    def test_recommendations_match_brute_force_scoring(
        self, shuffling_spark, awkward_dir, monkeypatch
    ):
        monkeypatch.setattr(recommendations, "PLACES_PER_PAGE", 14)
        as_of = queries.HOLDOUT_START
        history = (
            pd.DataFrame(run_sql(PURCHASES, awkward_dir))
            .query("is_history")
            .fillna("?")
        )
        half_lives = np.array([(as_of - day).days / 60 for day in history.last_day])
        history["weight"] = np.floor(0.5**half_lives * 1_000_000) + 1
        articles = history.groupby(["article_sk", "range"], as_index=False).weight.sum()
        share_in_range = articles.weight / articles.groupby("range").weight.transform(
            "sum"
        )

        recs_by_customer = defaultdict(list)
        result_df = recommendations.recommend_articles(
            read_star(shuffling_spark, awkward_dir), as_of
        )
        for customer, *recommendation in collect_sorted(result_df):
            recs_by_customer[customer].append(recommendation)

        for customer, purchases in history.groupby("customer_sk"):
            range_counts = articles.range.map(purchases.range.value_counts()).fillna(0)
            mixture = (
                range_counts * share_in_range + articles.weight / articles.weight.sum()
            )
            scores = (mixture / (len(purchases) + 1)).set_axis(articles.article_sk)
            candidates = scores.drop(purchases.article_sk)
            top_scores = list(enumerate(candidates.nlargest(10), 1))
            assert len(recs_by_customer[customer]) == len(top_scores)
            for (rank, article, score), expected in zip(
                recs_by_customer[customer], top_scores, strict=True
            ):
                assert (rank, score) == pytest.approx(expected)
                assert candidates[article] == pytest.approx(score)


class TestForecast:
    def test_forecast_outperforms_mean_baselines(self, spark, large_sample_dir):
        errors_sql = """
            WITH means AS (
                SELECT sales_channel_id, sum(price) FILTER (month = 12) / 31 AS december,
                       sum(price) / 365 AS whole_year
                FROM fact_sales JOIN dim_date USING (date_sk) JOIN dim_channel USING (channel_sk)
                WHERE year = 2018 GROUP BY ALL
            )
            SELECT sum(abs(actual_revenue - forecast_revenue)) AS model,
                   sum(abs(actual_revenue - december)) AS december,
                   sum(abs(actual_revenue - whole_year)) AS whole_year
            FROM result JOIN means USING (sales_channel_id)
        """
        result = queries.revenue_forecast(spark, large_sample_dir).toArrow()
        (errors,) = run_sql(errors_sql, large_sample_dir, result=result)
        assert errors["model"] < min(errors["december"], 0.9 * errors["whole_year"])

    def test_forecast_covers_every_day_without_data_leakage(self, spark, awkward_dir):
        star = read_star(spark, awkward_dir)
        date_range = (queries.FORECAST_START, queries.FORECAST_END)
        with_holdout, without_holdout = (
            [
                row[-1]
                for row in collect_sorted(
                    demand.forecast_revenue(input_star, *date_range)
                )
            ]
            for input_star in (star, slice_before(star, queries.FORECAST_START))
        )
        assert len(with_holdout) == star.channels.count() * 59
        assert all(0 <= forecast < math.inf for forecast in with_holdout)
        assert with_holdout == pytest.approx(without_holdout)

    def test_forecast_captures_weekly_seasonality(self, spark):
        monday = date(2018, 12, 31)
        history_dates = [monday - timedelta(days=offset) for offset in range(1, 141)]
        star = make_star(
            spark, [(day.isoformat(), 1, 1, day.isoweekday()) for day in history_dates]
        )
        forecast_rows = collect_sorted(
            demand.forecast_revenue(star, monday, monday + timedelta(days=6))
        )
        forecasts = [row[-1] for row in forecast_rows]
        assert all(earlier < later for earlier, later in pairwise(forecasts))
        assert sum(forecasts) == pytest.approx(28, rel=0.05)
