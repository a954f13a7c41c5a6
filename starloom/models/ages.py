"""Customer age imputation from purchase history, as an improvement on median imputation."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.models.taste import count_purchases_by_range, sparse_vector
from starloom.operators.frames import union_all
from starloom.scratch import materialize
from starloom.session import run_concurrently
from starloom.star import Star
from starloom.warehouse.masters import get_reported_ages

# Clamp ages to these quantiles so that outliers, such as 0 or 140, do not distort the fit.
_VALID_AGE_QUANTILES = [0.01, 0.99]
_RIDGE_PENALTY = 0.1


def predict_ages(star: Star, customers: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return each buyer's `known_age` from the customer export and their `predicted_age`.

    Fits a ridge regression on each buyer's share of purchases per product range. Buyers are hashed
    into folds and predicted out of fold, which prevents label leakage and makes the error on known
    ages an out-of-sample estimate. The ages stored in the star schema are not used.
    """
    ages = get_reported_ages(customers.filter(F.abs("age") < math.inf))
    # Adding 1 to the denominator shrinks the estimates for customers with few purchases.
    shares = F.transform("counts", lambda count: count / (F.col("n_sales") + 1))
    counts, n_ranges = count_purchases_by_range(star)
    indices = F.concat("ranges", F.transform("ranges", lambda index: index + n_ranges))
    features = sparse_vector(
        2 * n_ranges, indices, F.concat(shares, F.transform(shares, F.sqrt))
    )
    buyers = materialize(
        star.customers.join(ages, "customer_id_nk", "left")
        .join(counts, "customer_sk")
        .select(
            "customer_sk",
            F.col("reported_age").alias("known_age"),
            F.pmod(F.xxhash64("customer_id_nk"), F.lit(n_folds)).alias("fold"),
            features.alias("features"),
        ),
        "buyers",
    )
    fold_jobs = [partial(_predict_fold, buyers, fold) for fold in range(n_folds)]
    return union_all(run_concurrently(star.spark, *fold_jobs))


def _predict_fold(buyers: DataFrame, fold: int) -> DataFrame:
    holdout_df = buyers.filter(F.col("fold") == fold)
    train_df = buyers.filter((F.col("fold") != fold) & F.col("known_age").isNotNull())
    bounds = train_df.approxQuantile(
        "known_age", _VALID_AGE_QUANTILES, relativeError=0.001
    )
    if bounds:
        regression = LinearRegression(regParam=_RIDGE_PENALTY)
        model = regression.fit(
            train_df.withColumn("label", _clamp("known_age", *bounds))
        )
        predictions = model.transform(holdout_df).withColumn(
            "age", _clamp("prediction", *bounds)
        )
    else:
        predictions = holdout_df.withColumn("age", F.lit(None).cast("double"))
    return predictions.select(
        "customer_sk", "known_age", F.col("age").alias("predicted_age")
    )


def _clamp(column: str, lower: float, upper: float) -> Column:
    return F.least(F.greatest(column, F.lit(lower)), F.lit(upper))
