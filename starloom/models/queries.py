"""Entry points that run the models on the tables in a data directory.

The default dates hold out the last months of the stored star schema, so predictions can be
evaluated against actuals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.models import ages, demand, recommendations, repeat_purchase, taste
from starloom.schema import RAW_CUSTOMERS
from starloom.sources.tables import read_star, read_table

HOLDOUT_START = date(2018, 12, 1)
FORECAST_START = date(2019, 1, 1)
FORECAST_END = date(2019, 2, 28)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six segments by the product ranges they buy.

    Segment IDs are arbitrary. A small `distance` means the customer is typical of the segment.
    """
    return taste.cluster_by_preference(read_star(spark, data_dir))


def age_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's age from their purchases and return it with the reported age.

    Predictions are out of fold, so comparing the two columns gives the out-of-sample error.
    """
    return ages.predict_ages(
        read_star(spark, data_dir), read_table(spark, data_dir, RAW_CUSTOMERS)
    )


def repeat_purchase_prediction(
    spark: SparkSession, data_dir: str, as_of: date = HOLDOUT_START
) -> DataFrame:
    """Predict each customer's probability of buying again within three months of `as_of`.

    Useful for targeting campaigns at customers who are unlikely to return otherwise. The model
    uses only sales before `as_of`; `bought_again` is the observed outcome.
    """
    return repeat_purchase.predict_repeat_purchases(read_star(spark, data_dir), as_of)


def article_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = HOLDOUT_START
) -> DataFrame:
    """Recommend ten articles per customer, excluding those they bought before `as_of`."""
    return recommendations.recommend_articles(read_star(spark, data_dir), as_of)


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FORECAST_START,
    last_day: date = FORECAST_END,
) -> DataFrame:
    """Forecast daily revenue per channel from its weekday and month seasonality.

    The forecast uses only sales before `first_day`; `actual_revenue` is the observed value.
    """
    return demand.forecast_revenue(read_star(spark, data_dir), first_day, last_day)


def price_sensitivity_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each product group.

    An elasticity of -2 means that a 1% lower price corresponds to 2% more units sold per month.
    It is null for groups with no price variation. Refunds and free items are excluded.
    """
    return demand.price_elasticity(read_star(spark, data_dir))
