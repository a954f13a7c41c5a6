"""Taste profiles: how a customer's purchases divide among the catalogue's ranges.

Range names are free text, so there may be any number of them. Profiles are therefore sparse.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.columns import nested_literal
from starloom.functions.text import normalize_label
from starloom.operators.joins import join_lookup_tables
from starloom.operators.ranking import with_row_numbers
from starloom.scratch import materialize
from starloom.star import Star

_MAX_ITERATIONS = 100


def count_purchases_by_range(star: Star) -> tuple[DataFrame, int]:
    """Each `customer_sk` with known articles, and the number of ranges in the catalogue.

    `ranges` holds the rising numbers, from 0, of those that the customer bought, `counts` their
    sales in each, and `n_sales` the sum. Articles without a range are not counted.
    """
    ranges = star.articles.select(
        "article_sk", normalize_label("index_name").alias("range")
    )
    names = ranges.select("range", F.lit(0).alias("tie")).dropna().distinct()
    number = (F.col("place") - 1).cast("int").alias("number")
    numbers = materialize(
        with_row_numbers(names, "tie", "range").select("range", number), "ranges"
    )
    articles = materialize(
        join_lookup_tables(ranges, {"range": numbers}, "left").drop("range"), "articles"
    )
    has_range = F.col("number").isNotNull()
    entry = F.when(has_range, F.struct("number", "count"))
    counts = (
        join_lookup_tables(star.facts, {"article_sk": articles})
        .groupBy("customer_sk", "number")
        .count()
        .groupBy("customer_sk")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.sum(F.when(has_range, F.col("count")).otherwise(0)).alias("n_sales"),
        )
        .select("customer_sk", "entries.number", "entries.count", "n_sales")
    )
    return counts.toDF("customer_sk", "ranges", "counts", "n_sales"), numbers.count()


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """MLlib's sparse vector, built from its stored form since no function makes one."""
    stored = {
        "type": F.lit(0),
        "size": F.lit(max(size, 1)),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(part.alias(name) for name, part in stored.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def cluster_by_preference(star: Star, n_segments: int = 6, seed: int = 0) -> DataFrame:
    """Cluster the customers' range shares with k-means.

    Each customer gets a `segment` and the `distance` from their profile to that segment's mean.
    """
    counts, n_ranges = count_purchases_by_range(star)
    profiles = materialize(
        counts.filter(F.col("n_sales") > 0)
        .join(star.cohorts(keep_unknown=True), "customer_sk")
        .withColumn(
            "shares", F.transform("counts", lambda count: count / F.col("n_sales"))
        )
        .withColumn(
            "features", sparse_vector(n_ranges, F.col("ranges"), F.col("shares"))
        ),
        "profiles",
    )
    if profiles.isEmpty():
        segmented, centres = profiles.withColumn("segment", F.lit(0)), []
    else:
        # The other solver fails if there are fewer distinct profiles than segments.
        k_means = KMeans(k=n_segments, seed=seed, maxIter=_MAX_ITERATIONS, solver="row")
        model = k_means.setPredictionCol("segment").fit(profiles)
        segmented, centres = model.transform(profiles), model.clusterCenters()
    distance = _distance_to_centroid([centre.tolist() for centre in centres]).alias(
        "distance"
    )
    return segmented.select("customer_sk", "cohort", "n_sales", "segment", distance)


def _distance_to_centroid(centres: list[list[float]]) -> Column:
    """From a profile to its centre: the centre's length, corrected where the profile is not 0."""
    centre = F.get(nested_literal(centres, "array<array<double>>"), "segment")
    squares = [sum(value * value for value in values) for values in centres]
    corrections = F.zip_with(
        "ranges", "shares", lambda at, own: own * (own - 2 * centre[at])
    )
    start = F.get(nested_literal(squares, "array<double>"), "segment")
    return F.sqrt(
        F.greatest(F.aggregate(corrections, start, lambda a, b: a + b), F.lit(0.0))
    )
