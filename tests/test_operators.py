"""Tests for the generic DataFrame operators against brute-force Python implementations."""

from __future__ import annotations

import hashlib
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.operators import ranking
from starloom.operators.components import connected_components
from starloom.operators.cooccurrence import find_frequent_pairs
from starloom.operators.frames import create_local_dataframe, union_and_sum
from starloom.operators.joins import join_lookup_tables, prefilter_by_batch_keys
from starloom.operators.keys import generate_surrogate_key
from starloom.operators.merge import DuplicateKeyError, insert_missing, upsert
from starloom.schema import DIM_ARTICLE
from tests.builders import make_df, collect_sorted


class TestLookup:
    def skewed(self, spark, hot_key: int | None):
        join_key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(
            F.col("id") % 5000
        )
        return spark.range(60_000, numPartitions=32).select("id", join_key.alias("key"))

    def table(self, spark):
        return spark.range(4000).select(
            F.col("id").alias("key"), F.hash("id").alias("value")
        )

    @pytest.mark.parametrize(
        ("how", "row_id"), [("inner", None), ("left", None), ("left", "id")]
    )
    def test_shuffle_lookup_matches_standard_join(self, shuffling_spark, how, row_id):
        skewed_df = self.skewed(shuffling_spark, 7).union(
            self.skewed(shuffling_spark, None)
        )
        lookup_df = self.table(shuffling_spark)
        actual_df = join_lookup_tables(skewed_df, {"key": lookup_df}, how, row_id)
        expected_df = skewed_df.join(lookup_df, "key", how)
        assert Counter(actual_df.select(expected_df.columns).collect()) == Counter(
            expected_df.collect()
        )

    @pytest.mark.parametrize("hot_key", [7, None])
    def test_hot_key_is_distributed_across_partitions(self, spark, hot_key):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.enabled", "false")
        joined_df = join_lookup_tables(
            self.skewed(session, hot_key), {"key": self.table(session)}, "left"
        )
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert partition_counts_df.agg(F.max("count")).first()[0] < 60_000 / 4

    def test_skewed_join_supports_struct_keys_with_different_integer_types(
        self, shuffling_spark
    ):
        skewed_df = self.skewed(shuffling_spark, 7)
        lookup_df = self.table(shuffling_spark)
        joined_df = join_lookup_tables(
            skewed_df.withColumn(
                "key", F.struct(F.col("key").cast("int").alias("key"))
            ),
            {"key": lookup_df.withColumn("key", F.struct("key"))},
        )
        assert joined_df.count() == skewed_df.join(lookup_df, "key").count()

    def test_prefilter_applies_only_for_small_batches(self, spark):
        large_df = spark.range(5_000_000)
        small_df = spark.range(-1, 2)
        assert collect_sorted(
            prefilter_by_batch_keys(large_df, small_df.union(small_df), "id")
        ) == [(0,), (1,)]
        assert prefilter_by_batch_keys(large_df, large_df, "id") is large_df

    def test_unsupported_join_type_raises(self, spark):
        with pytest.raises(ValueError, match="'full'"):
            join_lookup_tables(self.table(spark), {}, "full")


class TestMerge:
    @pytest.fixture
    def stored(self, spark):
        return make_df(spark, DIM_ARTICLE, [(5, "a", "Dress"), (2**40, "b", "Coat")])

    def batch(self, spark, *rows):
        return make_df(spark, DIM_ARTICLE, [(None, *row) for row in rows]).drop(
            "article_sk"
        )

    def outcome(self, merged_df):
        return collect_sorted(
            merged_df, "article_id_nk", "product_type_name", "action", "article_sk"
        )

    def test_upsert_overwrites_with_null_and_preserves_surrogate_keys(
        self, spark, stored
    ):
        batch_df = self.batch(spark, ("a", None), ("c", "Hat"), (None, "Sock"))
        *existing_rows, inserted_row = self.outcome(
            upsert(stored, batch_df, DIM_ARTICLE)
        )
        assert existing_rows == [
            ("a", None, "updated", 5),
            ("b", "Coat", "kept", 2**40),
        ]
        assert inserted_row[:3] == ("c", "Hat", "inserted") and inserted_row[3] > 2**40

    def test_merges_are_idempotent(self, spark, stored):
        batch_df = self.batch(spark, ("a", "Gown"), ("c", "Hat"))
        for merge in (upsert, insert_missing):
            merged_df = make_df(
                spark, DIM_ARTICLE, merge(stored, batch_df, DIM_ARTICLE).collect()
            )
            assert collect_sorted(
                merge(merged_df, batch_df, DIM_ARTICLE).drop("action")
            ) == collect_sorted(merged_df)

    def test_upsert_rejects_duplicate_keys(self, spark, stored):
        with pytest.raises(DuplicateKeyError, match="'c' 2 times"):
            upsert(stored, self.batch(spark, ("c", "Hat"), ("c", "Cap")), DIM_ARTICLE)

    def test_insert_missing_preserves_existing_rows_and_deduplicates_new_rows(
        self, spark, stored
    ):
        batch_df = self.batch(spark, ("a", "Gown"), ("c", "Hat"), ("c", "Cap"))
        *existing_rows, inserted_row = self.outcome(
            insert_missing(stored, batch_df, DIM_ARTICLE, reserved=2**50)
        )
        assert existing_rows == [
            ("a", "Dress", "kept", 5),
            ("b", "Coat", "kept", 2**40),
        ]
        assert inserted_row[:3] == ("c", "Cap", "inserted") and inserted_row[3] > 2**50

    def test_surrogate_keys_are_unique_and_independent_of_partitioning(self, spark):
        single_partition_keys, multi_partition_keys = (
            dict(
                spark.range(20_000, numPartitions=n)
                .select("id", generate_surrogate_key("id", 9))
                .collect()
            )
            for n in (1, 7)
        )
        assert single_partition_keys == multi_partition_keys
        assert (
            len(set(single_partition_keys.values())) == 20_000
            and min(single_partition_keys.values()) > 9
        )


class TestRanking:
    @pytest.fixture
    def groups(self) -> dict[str | None, list[float]]:
        rng = Random(3)
        return {
            "wide": [
                rng.uniform(-1, 1) * 10 ** rng.randint(-9, 25) for _ in range(300)
            ],
            "narrow": [1 + rng.randrange(50) / 1e6 for _ in range(201)],
            "single": [4.0],
            None: [0.0, 0.0, -2.5, 7.0],
        }

    @pytest.fixture
    def rows(self, spark, groups):
        records = [
            (name, *entry) for name in groups for entry in enumerate(groups[name])
        ]
        return create_local_dataframe(
            spark, records, "name string, id int, value double"
        )

    def test_exact_median(self, rows, groups):
        with_nulls_df = rows.union(rows.withColumn("value", F.lit(None)))
        medians = dict(ranking.exact_median(with_nulls_df, "value", ["name"]).collect())
        assert medians == {
            name: statistics.median(values) for name, values in groups.items()
        }

    def test_dense_ranks(self, rows, groups):
        assert set(ranking.dense_ranks(rows, "value", ["name"]).collect()) == {
            (name, value, rank)
            for name, values in groups.items()
            for rank, value in enumerate(sorted(set(values), reverse=True), 1)
        }

    def test_row_numbers(self, rows, groups):
        numbered_rows = ranking.with_row_numbers(
            rows, "value", "id", ["name"]
        ).collect()
        assert {row[:-1] for row in numbered_rows} == set(rows.collect())
        assert Counter(
            (row.name, row.place, row.value) for row in numbered_rows
        ) == Counter(
            (name, row_number, value)
            for name, values in groups.items()
            for row_number, value in enumerate(sorted(values, reverse=True), 1)
        )

    def test_running_totals(self, rows, groups):
        totals_df = ranking.running_totals(rows, "value", F.count("*"), ["name"])
        assert set(
            collect_sorted(totals_df, "name", "value", "weight_before", "weight_total")
        ) == {
            (name, value, sum(other < value for other in values), len(values))
            for name, values in groups.items()
            for value in values
        }


@pytest.mark.parametrize("block_size", [3, 256])
def test_frequent_pair_counts_are_exact_for_small_and_large_groups(
    shuffling_spark, block_size
):
    rng = Random(4)
    groups = [
        rng.sample(range(60), size) for size in (60, 40, 40, 9, *[1, 2, 3, 4] * 15)
    ]
    groups.append([100, 101])
    group_items = [
        (group, item) for group, items in enumerate(groups) for item in items
    ]
    item_counts = Counter(item for _, item in group_items)
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )

    df = create_local_dataframe(
        shuffling_spark, group_items, "group bigint, item bigint"
    )
    assert collect_sorted(find_frequent_pairs(df, block_size)) == sorted(
        (a, b, pair_count, item_counts[a], item_counts[b], len(groups))
        for (a, b), pair_count in pair_counts.items()
        if pair_count >= 2
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain_nodes = Random(5).sample(range(300), 300)
    hub_edges = [(1000, spoke) for spoke in range(1001, 1200)]
    edges = [
        *pairwise(chain_nodes),
        *hub_edges,
        *hub_edges,
        (-1, -2),
        (-2, -1),
        (5000, 5000),
    ]
    components = defaultdict(set)
    for node, component_id in connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    ).collect():
        components[component_id].add(node)
    assert sorted(components.values(), key=min) == [
        {-2, -1},
        set(chain_nodes),
        set(range(1000, 1200)),
    ]
    assert all(component_id in nodes for component_id, nodes in components.items())


def test_union_and_sum_matches_null_keys_and_fills_zeros(spark):
    left_df = create_local_dataframe(
        spark, [(None, 1), ("a", 2)], "key string, x bigint"
    )
    right_df = create_local_dataframe(
        spark, [(None, 3), ("b", 4)], "key string, y bigint"
    )
    assert collect_sorted(union_and_sum(["key"], left_df, right_df)) == [
        (None, 1, 3),
        ("a", 2, 0),
        ("b", 0, 4),
    ]
