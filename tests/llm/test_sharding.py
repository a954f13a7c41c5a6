"""Tests for k-d tree sharding: balance, bounding boxes and slot numbering within shards."""

from __future__ import annotations

import math
import random
import zlib
from datetime import date

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.sharding import assign_shards, with_slots, write_shards
from starloom.llm.text import byte_count
from starloom.operators.frames import create_local_dataframe
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_clashing_columns


def make_points(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_local_dataframe(
        spark, rows_with_ids, "doc_id long, x double, y double, size long"
    )


def test_square_grid_is_split_into_quadrants(spark):
    grid = make_points(spark, [(x, y, 10) for x in range(8) for y in range(8)])
    sharded = assign_shards(grid, ["x", "y"], "size", target_bytes=160)
    bounds = sharded.groupBy("shard").agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    )
    assert collect_sorted(bounds) == [
        (0, 0, 3, 0, 3),
        (1, 0, 3, 4, 7),
        (2, 4, 7, 0, 3),
        (3, 4, 7, 4, 7),
    ]


def test_median_is_weighted_by_bytes(spark):
    points = make_points(
        spark, [(x, 0, size) for x, size in enumerate([30, 10, 10, 10, 15, 15])]
    )
    sharded = assign_shards(points, ["x", "y"], "size", shards=3)
    assert [shard for _, shard in collect_sorted(sharded, "x", "shard")] == [
        0,
        1,
        1,
        1,
        2,
        2,
    ]


def test_hot_key_is_split_across_shards(shuffling_spark):
    rng = random.Random(0)
    rows = [
        (rng.paretovariate(0.5), rng.random(), rng.randint(1, 99)) for _ in range(2000)
    ]
    skewed = make_points(shuffling_spark, rows + [(1.5, 0.5, 50)] * 2000)
    sharded = with_slots(
        assign_shards(skewed, ["x", "y"], "size", shards=7, group="x")
    ).toPandas()
    sizes = sharded.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and (sizes / sizes.mean() - 1).abs().max() < 0.02
    for _, slots in sharded.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_dates_keep_order_and_null_or_non_finite_numbers_sort_first(spark):
    numbers = [math.nan, None, math.inf, -1.7e308, 1.0, 2.0, 1e300, 1.7e308]
    rows = [(day, number, date(2020, 1, day)) for day, number in enumerate(numbers, 1)]
    docs = create_local_dataframe(spark, rows, "doc_id long, number double, day date")
    for dimension in ("number", "day"):
        sharded = assign_shards(docs, [dimension], F.lit(1), shards=2)
        assert [shard for _, shard in collect_sorted(sharded, "doc_id", "shard")] == [
            0
        ] * 4 + [1] * 4


def test_shard_rows_are_written_in_slot_order(spark, tmp_path):
    sharded = assign_shards(
        make_points(spark, [(x, 0, 1) for x in range(40)]), ["x"], "size", 20
    )
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) == 2
    assert written_ids == [
        row[2] for row in collect_sorted(with_slots(sharded), "shard", "slot", "doc_id")
    ]


def test_edge_case_rows_get_unique_shard_slots(spark):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    sharded = assign_shards(
        docs, ["lang", "source", "n_chars"], byte_count("text"), shards=16
    )
    assignments = collect_sorted(with_slots(sharded), "shard", "slot", "node")
    assert len(set(assignments)) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= shard < 16 and node_value == "theirs"
        for shard, _, node_value in assignments
    )


def test_empty_input_returns_no_rows(spark):
    assert with_slots(
        assign_shards(make_points(spark, []), ["x"], "size", shards=4)
    ).isEmpty()


def test_query_produces_forty_balanced_shards(spark, sample_dir):
    result = queries.balanced_shards(spark, sample_dir).toPandas().sort_values("doc_id")
    docs = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    texts = [text.encode() for text in docs["text"].to_pylist()]
    assert list(result["size"]) == [len(text) + 16 for text in texts]
    assert list(result.text_crc32) == list(map(zlib.crc32, texts))
    sizes = result.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(40))
    assert (sizes - sizes.mean()).abs().max() <= result["size"].max()
