"""Customer retention reports.

Each report first aggregates the facts to one row per customer and day or month. This bounds each
window partition by the number of periods, even for a skewed key such as a shared point-of-sale
account with a third of all sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label
from starloom.functions.dates import calendar_months_between
from starloom.functions.money import safe_divide, sum_revenue
from starloom.operators.ranking import exact_median
from starloom.operators.series import latest_period
from starloom.reports.standard import aggregate_customer_months
from starloom.scratch import materialize
from starloom.star import Star

_LIFECYCLE_STATES = ("new", "retained", "reactivated", "lapsed")


def daily_customer_revenue(star: Star) -> DataFrame:
    """Return the total `revenue` for each `customer_sk` and `full_date` with sales."""
    return (
        star.dated_facts("full_date")
        .groupBy("customer_sk", "full_date")
        .agg(sum_revenue("price").alias("revenue"))
    )


def monthly_retention(star: Star) -> DataFrame:
    """Compute the share of each age cohort's monthly buyers who buy again the next month.

    The rate is null for the last month, since there is no data for the month after it.
    """
    next_active_month = F.lead("month").over(
        Window.partitionBy("customer_sk").orderBy("month")
    )
    retained = F.when(
        F.col("month") < latest_period("month"), F.col("retained_customers")
    )
    return (
        aggregate_customer_months(star)
        .withColumn("returns", next_active_month == F.add_months("month", 1))
        .groupBy("month", "cohort")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if("returns").alias("retained_customers"),
        )
        .withColumn("retained_customers", retained)
        .withColumn(
            "retention_rate", safe_divide("retained_customers", "active_customers")
        )
    )


def first_purchase_retention(star: Star) -> DataFrame:
    """Build the retention triangle by age cohort, first purchase month and months elapsed."""
    starting_customers = F.max("active_customers").over(
        Window.partitionBy("cohort", "first_month")
    )
    months_since = calendar_months_between("month", "first_month").alias("months_since")
    return (
        aggregate_customer_months(star)
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_sk"))
        )
        .groupBy("cohort", "first_month", months_since)
        .agg(
            F.count("*").alias("active_customers"),
            sum_revenue("revenue").alias("revenue"),
        )
        .select(
            "cohort",
            "first_month",
            "months_since",
            starting_customers.alias("starting_customers"),
            "active_customers",
            safe_divide("active_customers", starting_customers).alias("retention_rate"),
            "revenue",
        )
    )


def lifecycle_flows(star: Star) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers by month and age cohort."""
    customer_window = Window.partitionBy("customer_sk").orderBy("month")
    prev_active_month = F.lag("month").over(customer_window)
    next_active_month = F.lead("month").over(customer_window)
    next_month = F.add_months("month", 1)
    active_state = first_matching_label(
        {
            "new": prev_active_month.isNull(),
            "retained": prev_active_month == F.add_months("month", -1),
        },
        otherwise="reactivated",
    )
    lapsed_state = F.when(~next_active_month.eqNullSafe(next_month), "lapsed")
    events = F.array(
        F.struct("month", active_state.alias("flow")),
        F.struct(next_month.alias("month"), lapsed_state.alias("flow")),
    )
    flows = (
        aggregate_customer_months(star)
        .select("cohort", events.alias("events"))
        .select("cohort", F.inline("events"))
        .filter(F.col("flow").isNotNull())
        .groupBy("month", "cohort")
        .agg(
            *(
                F.count_if(F.col("flow") == flow).alias(f"{flow}_customers")
                for flow in _LIFECYCLE_STATES
            )
        )
    )
    # Exclude the month after the data ends, when every active customer would appear to lapse.
    is_observed = F.col("month") < latest_period("month")
    return flows.withColumn("observed", is_observed).filter("observed").drop("observed")


def rolling_activity(star: Star, window_days: int = 30) -> DataFrame:
    """Compute exact active customer counts and revenue over a rolling window, by day and cohort.

    Each purchase date starts an active span that ends after `window_days` or at the customer's
    next purchase date, whichever comes first. A customer's spans never overlap, so they can be
    aggregated before being exploded into days. This avoids replicating each sale into every
    window that contains it.
    """
    next_purchase_date = F.lead("full_date").over(
        Window.partitionBy("customer_sk").orderBy("full_date")
    )
    spans = (
        daily_customer_revenue(star)
        .join(star.cohorts(), "customer_sk")
        .withColumn(
            "span",
            F.least(F.datediff(next_purchase_date, "full_date"), F.lit(window_days)),
        )
        .groupBy("cohort", "full_date", "span")
        .agg(F.count("*").alias("customers"), sum_revenue("revenue").alias("revenue"))
    )
    active_customers = F.when(F.col("offset") < F.col("span"), F.col("customers"))
    rolling_totals = (
        spans.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("full_date", "offset").alias("as_of_date"), "cohort")
        .agg(
            F.sum(active_customers).alias("active_customers"),
            sum_revenue("revenue").alias("revenue"),
        )
    )
    is_observed = F.col("as_of_date") <= F.date_sub(
        latest_period("as_of_date"), window_days - 1
    )
    return (
        rolling_totals.withColumn("observed", is_observed)
        .filter("observed")
        .drop("observed")
    )


def repurchase_intervals(star: Star) -> DataFrame:
    """Summarize the days between each customer's consecutive purchase dates by age cohort."""
    customer_window = Window.partitionBy("customer_sk").orderBy("full_date")
    gap_days = F.datediff(F.lead("full_date").over(customer_window), "full_date")
    histogram = materialize(
        daily_customer_revenue(star)
        .join(star.cohorts(), "customer_sk")
        .withColumns(
            {"days": gap_days, "is_first": F.row_number().over(customer_window) == 1}
        )
        .filter(F.col("days").isNotNull())
        .groupBy("cohort", "days")
        .agg(F.count("*").alias("gaps"), F.count_if("is_first").alias("first_gaps")),
        "gaps",
    )
    medians = exact_median(histogram, "days", by=["cohort"], weight=F.col("gaps"))
    return (
        histogram.groupBy("cohort")
        .agg(
            F.sum("first_gaps").alias("repeat_customers"),
            F.sum("gaps").alias("n_gaps"),
            safe_divide(F.sum(F.col("days") * F.col("gaps")), F.sum("gaps")).alias(
                "mean_days"
            ),
            F.max("days").alias("max_days"),
        )
        .join(medians.withColumnRenamed("median", "median_days"), "cohort")
        .select(
            "cohort",
            "repeat_customers",
            "n_gaps",
            "mean_days",
            "median_days",
            "max_days",
        )
    )
