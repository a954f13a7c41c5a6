"""Product reports that run on the star schema in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.products import attributes, baskets, colours, rankings
from starloom.sources.tables import read_star


def top_attributes_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top garment attributes by revenue and volume for each generation and channel.

    Each of the catalogue's five text columns is ranked independently. A label is included if it is
    in the top three by revenue or by sales count.
    """
    return attributes.top_attributes(read_star(spark, data_dir))


def seasonal_revenue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal revenue index for each generation and product group.

    The index is a season's revenue per calendar day divided by that of all seasons, so seasons of
    different lengths are comparable. The baseline is 1.
    """
    return attributes.seasonal_index(read_star(spark, data_dir))


def calendar_growth_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth for each product type.

    Every type has a row for every month in the data, zero-filled where nothing sold, so comparisons
    never skip a month. Growth from zero is null.
    """
    return attributes.calendar_growth(read_star(spark, data_dir))


def cohort_tone_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each generation's affinity for each colour tone.

    `lift` is a tone's share of the cohort's sales divided by its share of all sales. A value above
    1 means the cohort favours that tone.
    """
    return attributes.tone_affinity(read_star(spark, data_dir))


def catalog_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by range, product group and product type.

    `depth` runs from 0 for the grand total to 3 for a type, and distinguishes subtotals from null
    labels.
    """
    return attributes.revenue_rollup(read_star(spark, data_dir))


def top_articles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling articles per month and channel, with their previous rank.

    Articles are ranked by revenue, including ties. `prev_rank` is the rank in the previous calendar
    month, even outside the top ten, or null if the article had no sales that month.
    """
    return rankings.monthly_best_sellers(read_star(spark, data_dir))


def article_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify articles as A, B or C by cumulative revenue share.

    In descending revenue order, class A covers the first 80% of revenue and B the next 15%. The
    rest are class C, including articles with no revenue.
    """
    return rankings.assign_abc_classes(read_star(spark, data_dir))


def articles_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article pairs that are ordered together online, with their lift.

    An order is one customer's online purchases on one day. A pair must occur in at least two
    orders. `lift` is the ratio of observed co-occurrence to that expected by chance.
    """
    return baskets.bought_together(read_star(spark, data_dir))


def article_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into outfit families: connected components of strong co-purchase links.

    Returns one row per article ordered online. An article with no strong link forms its own
    family.
    """
    return baskets.outfit_families(read_star(spark, data_dir))


def frequent_type_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of product types.

    An itemset of any size is included if its support is at least 0.5% of baskets across channels.
    """
    return baskets.frequent_type_sets(read_star(spark, data_dir))


def unify_colour_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each article's base colour family and shade from its free-text colour name.

    `match` indicates an exact match, a corrected typo or no match.
    """
    return colours.assign_colour_families(read_star(spark, data_dir).articles)


def revenue_by_colour_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue for the colour treemap by base family and shade instead of main tone."""
    return colours.revenue_by_family(read_star(spark, data_dir))
