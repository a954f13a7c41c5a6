"""Customer value reports: RFM scores, basket value and channel mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.customers.retention import daily_customer_revenue
from starloom.functions.columns import first_matching_label
from starloom.functions.money import (
    coalesce_to_zero,
    safe_divide,
    sales_measures,
    sum_revenue,
)
from starloom.operators.ranking import PositionFunction, exact_median, order_statistics
from starloom.schema import ONLINE_CHANNEL, REVENUE, STORE_CHANNEL
from starloom.scratch import materialize
from starloom.star import Star


def rfm_scores(star: Star, levels: int = 5) -> DataFrame:
    """Score each buyer from 1 to `levels` on recency, frequency and monetary value (RFM).

    The score is 1 + floor(levels * w / n), where w of the n buyers rank strictly lower. This equals
    one plus the number of quantile boundaries below the buyer's value, so only the boundaries are
    computed, which avoids a global sort of the buyers.
    """
    buyers = materialize(
        daily_customer_revenue(star)
        .groupBy("customer_sk")
        .agg(
            F.unix_date(F.max("full_date")).alias("last_day"),
            F.count("*").alias("frequency"),
            sum_revenue("revenue").alias("spend"),
        )
        .join(star.cohorts(keep_unknown=True), "customer_sk"),
        "buyers",
    )
    measures = {"r_score": "last_day", "f_score": "frequency", "m_score": "spend"}
    boundaries = _compute_quantile_boundaries(buyers, list(measures.values()), levels)

    def compute_score(measure: str) -> Column:
        exceeded_flags = (
            (F.col(measure) > boundary).cast("int")
            for boundary in boundaries.get(measure, ())
        )
        return sum(exceeded_flags, F.lit(1))

    recency = buyers.select(F.max("last_day")).scalar() - F.col("last_day")
    return buyers.select(
        "customer_sk",
        "cohort",
        recency.alias("recency_days"),
        "frequency",
        "spend",
        *(compute_score(measure).alias(name) for name, measure in measures.items()),
    )


def basket_value(star: Star) -> DataFrame:
    """Compute basket size and value by age cohort and channel.

    A basket is all purchases with the same customer, day and channel.
    """
    segment_keys = ["cohort", "sales_channel_id"]
    histogram = materialize(
        star.facts.filter(F.col("date_sk").isNotNull())
        .groupBy("customer_sk", "date_sk", "channel_sk")
        .agg(*sales_measures())
        .join(star.cohorts(), "customer_sk")
        .join(star.channel_ids(), "channel_sk")
        .groupBy(*segment_keys, F.col("revenue").alias("value"))
        .agg(F.count("*").alias("baskets"), F.sum("n_sales").alias("units")),
        "baskets",
    )
    n_baskets = F.sum("baskets")
    medians = exact_median(histogram, "value", by=segment_keys, weight=F.col("baskets"))
    return (
        histogram.groupBy(*segment_keys)
        .agg(
            n_baskets.alias("n_baskets"),
            safe_divide(F.sum("units"), n_baskets).alias("avg_units"),
            safe_divide(F.sum(F.col("value") * F.col("baskets")), n_baskets).alias(
                "avg_value"
            ),
        )
        .join(medians.withColumnRenamed("median", "median_value"), segment_keys)
    )


def channel_mix(star: Star) -> DataFrame:
    """Aggregate buyers and revenue by year, age cohort and channel usage."""

    def sum_channel_revenue(channel_id: int) -> Column:
        return sum_revenue(
            F.when(F.col("sales_channel_id") == channel_id, F.col("price"))
        )

    channel_use = first_matching_label(
        {
            "store_only": F.col("online").isNull(),
            "online_only": F.col("store").isNull(),
        },
        otherwise="both",
    )
    total_customers = F.sum(F.count("*")).over(Window.partitionBy("year", "cohort"))
    return (
        star.facts.join(star.channel_ids(), "channel_sk")
        .filter(F.col("sales_channel_id").isin(STORE_CHANNEL, ONLINE_CHANNEL))
        .join(star.calendar("year"), "date_sk")
        .groupBy("customer_sk", "year")
        .agg(
            sum_channel_revenue(STORE_CHANNEL).alias("store"),
            sum_channel_revenue(ONLINE_CHANNEL).alias("online"),
        )
        .join(star.cohorts(), "customer_sk")
        .groupBy("year", "cohort", channel_use.alias("channel_use"))
        .agg(
            F.count("*").alias("n_customers"),
            safe_divide(F.count("*"), total_customers).alias("customer_share"),
            coalesce_to_zero(F.sum("store")).alias("store_revenue"),
            coalesce_to_zero(F.sum("online")).alias("online_revenue"),
        )
    )


def _compute_quantile_boundaries(
    df: DataFrame, measures: list[str], levels: int
) -> dict[str, tuple]:
    """Return the upper bound of every quantile bucket except the last, for each measure."""

    def make_position_fn(level: int) -> PositionFunction:
        return lambda n: F.ceil(n * level / levels)

    values = df.select(*(F.col(name).cast(REVENUE) for name in measures))
    quantiles = order_statistics(
        values.unpivot([], measures, "measure", "value"),
        "value",
        {f"class_{level}": make_position_fn(level) for level in range(1, levels)},
        by=["measure"],
    )
    return {measure: tuple(boundaries) for measure, *boundaries in quantiles.collect()}
