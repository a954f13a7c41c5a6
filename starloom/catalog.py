"""Registry of the named queries and reports available from the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.customers import queries as customer_queries
from starloom.customers import retention, value
from starloom.models import queries as model_queries
from starloom.plans import queries as plan_queries
from starloom.plans.exports import STANDARD_REPORTS
from starloom.products import attributes, baskets, colours, rankings
from starloom.products import queries as product_queries
from starloom.quality import constraints
from starloom.quality import queries as quality_queries
from starloom.reports import dashboard
from starloom.reports import queries as report_queries
from starloom.sketches import queries as sketch_queries
from starloom.sources import queries as source_queries
from starloom.star import Star
from starloom.streaming import queries as stream_queries
from starloom.warehouse import queries as warehouse_queries

# All public functions of the `queries` modules. Each takes a SparkSession and a data directory.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        plan_queries,
        source_queries,
        warehouse_queries,
        quality_queries,
        report_queries,
        customer_queries,
        product_queries,
        stream_queries,
        sketch_queries,
        model_queries,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and name[0] != "_"
}

# Reports that only require a `Star`, so they can run on any warehouse and with any filters.
REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    **STANDARD_REPORTS,
    "headline_kpis": dashboard.headline_kpis,
    "revenue_by_tone": dashboard.revenue_by_tone,
    "ytd_revenue_by_channel": dashboard.ytd_revenue_by_channel,
    "sliced_dashboard": dashboard.build_panels,
    "kpi_cube": dashboard.kpi_cube,
    "foreign_key_check": constraints.check_foreign_keys,
    "monthly_retention_by_cohort": retention.monthly_retention,
    "first_purchase_retention": retention.first_purchase_retention,
    "customer_lifecycle_flows": retention.lifecycle_flows,
    "rolling_active_customers": retention.rolling_activity,
    "repurchase_intervals": retention.repurchase_intervals,
    "customer_rfm_scores": value.rfm_scores,
    "basket_value_by_segment": value.basket_value,
    "channel_mix_by_cohort": value.channel_mix,
    "top_attributes_by_segment": attributes.top_attributes,
    "seasonal_revenue_index": attributes.seasonal_index,
    "calendar_growth_by_type": attributes.calendar_growth,
    "cohort_tone_affinity": attributes.tone_affinity,
    "catalog_revenue_rollup": attributes.revenue_rollup,
    "top_articles_by_month": rankings.monthly_best_sellers,
    "article_abc_classes": rankings.assign_abc_classes,
    "articles_bought_together": baskets.bought_together,
    "article_families": baskets.outfit_families,
    "frequent_type_sets": baskets.frequent_type_sets,
    "revenue_by_colour_family": colours.revenue_by_family,
}
