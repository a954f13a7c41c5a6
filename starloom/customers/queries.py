"""Entry points that run the customer reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.customers import membership, retention, value
from starloom.schema import CUSTOMER_UPDATES, RAW_TRANSACTIONS
from starloom.sources.tables import read_star, read_table


def monthly_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month customer retention by age cohort.

    A customer is active in any month with a purchase, regardless of price. The rate is null for
    the last month of the data.
    """
    return retention.monthly_retention(read_star(spark, data_dir))


def first_purchase_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by month of first purchase.

    Returns one row per cohort, first purchase month and number of months elapsed. Reactivated
    customers are counted again, so the rate can increase.
    """
    return retention.first_purchase_retention(read_star(spark, data_dir))


def customer_lifecycle_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers by month and age cohort.

    The four flows explain changes in the active customer count. A customer lapses in the first
    month without a purchase and is reactivated by a later purchase.
    """
    return retention.lifecycle_flows(read_star(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day active customers and revenue by day and age cohort.

    Counts are exact and unaffected by calendar month boundaries. Days without sales are included
    as long as their window contains a sale.
    """
    return retention.rolling_activity(read_star(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between each customer's consecutive purchase dates by age cohort.

    Purchases on the same day count as one visit. Intervals are pooled across customers, so
    frequent shoppers carry more weight. Useful for deciding when to send a reminder.
    """
    return retention.repurchase_intervals(read_star(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles over all buyers (5 is best), intended for campaign targeting. Ties get
    the same score. Recency is measured from the last date in the data.
    """
    return value.rfm_scores(read_star(spark, data_dir))


def basket_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute basket size and value by age cohort and channel.

    The fact table has no receipt number, so a basket is all purchases with the same customer, day
    and channel. The median is exact and, unlike the mean, robust to shared point-of-sale accounts.
    """
    return value.basket_value(read_star(spark, data_dir))


def channel_mix_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count store-only, online-only and multichannel customers by year and age cohort.

    Customers are classified separately for each year. Channels other than store and online are
    ignored.
    """
    return value.channel_mix(read_star(spark, data_dir))


def revenue_by_membership_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by the customer's club status at the time of sale.

    The dimension only stores the current status, so history comes from the change log. Changes
    take effect the next day; `has_record` is false until a customer's first change takes effect.
    """
    return membership.revenue_by_status_at_sale(
        read_table(spark, data_dir, RAW_TRANSACTIONS),
        read_table(spark, data_dir, CUSTOMER_UPDATES),
    )
