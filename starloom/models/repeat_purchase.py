"""Repeat purchase propensity model."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.customers.retention import daily_customer_revenue
from starloom.scratch import materialize
from starloom.star import Star

_LOOKBACK_DAYS = (90, 180, 365)
_RIDGE_PENALTY = 0.001


def predict_repeat_purchases(
    star: Star, as_of: date, horizon_months: int = 3
) -> DataFrame:
    """Predict the `probability` that each customer buys again within the horizon.

    Covers customers with sales before `as_of`. A logistic regression is trained on a snapshot from
    one horizon earlier, whose labels are known by `as_of`. Later sales are used only for the
    evaluation label `bought_again`.
    """
    cutoff = F.lit(as_of)
    snapshots = materialize(
        _build_customer_features(
            star, [F.add_months(cutoff, -horizon_months), cutoff], horizon_months
        ),
        "histories",
    )
    train_df = snapshots.filter(F.col("as_of") < cutoff)
    scoring_df = snapshots.filter(F.col("as_of") == cutoff)
    return _with_probability(scoring_df, train_df).select(
        "customer_sk", "last_purchase", "n_days", "bought_again", "probability"
    )


def _build_customer_features(
    star: Star, snapshot_dates: list[Column], horizon_months: int
) -> DataFrame:
    """Build point-in-time features and the `bought_again` label per customer and snapshot date."""
    day, as_of = F.col("full_date"), F.col("as_of")
    past_day = F.when(day < as_of, day)
    days_ago = F.datediff(as_of, day)
    in_horizon = (day >= as_of) & (day < F.add_months(as_of, horizon_months))

    n_days = F.count(past_day)
    recency = F.datediff(as_of, F.max(past_day))
    tenure = F.datediff(as_of, F.min(past_day))
    missed_visits = recency * n_days / (tenure + 30)
    lookback_counts = [
        F.count_if(days_ago.between(1, lookback)) for lookback in _LOOKBACK_DAYS
    ]
    features = F.array(
        *map(F.log1p, [n_days, recency, tenure, missed_visits, *lookback_counts])
    )
    return (
        daily_customer_revenue(star)
        .withColumn("as_of", F.explode(F.array(*snapshot_dates)))
        .groupBy("customer_sk", "as_of")
        .agg(
            F.max(past_day).alias("last_purchase"),
            n_days.alias("n_days"),
            F.bool_or(in_horizon).alias("bought_again"),
            features.alias("features"),
        )
        .filter(F.col("n_days") > 0)
        .join(star.customers, "customer_sk", "left_semi")
        .withColumn("features", array_to_vector(F.col("features")))
    )


def _with_probability(scoring_df: DataFrame, train_df: DataFrame) -> DataFrame:
    n_samples, n_positive = train_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if n_positive in (0, n_samples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return scoring_df.withColumn(
            "probability", F.lit((n_positive + 1) / (n_samples + 2))
        )
    regression = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4)
    model = regression.fit(
        train_df.withColumn("label", F.col("bought_again").cast("double"))
    )
    predictions = model.transform(scoring_df)
    return predictions.withColumn(
        "probability", vector_to_array(F.col("probability"))[1]
    )
