"""Tests for the collision-counting LSH nearest neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from starloom.llm import queries
from starloom.llm.neighbours import LSHConfig, ProjectionIndex, nearest_neighbours
from starloom.operators.frames import create_local_dataframe
from tests.builders import collect_sorted
from tests.llm.corpus import with_clashing_columns


def make_embeddings(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")


def compute_recall(result, vectors: np.ndarray, query_ids: range) -> float:
    """Validate ranks and scores, then return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = collect_sorted(result), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    for query_id, _, neighbour_id, score in rows:
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        assert score == pytest.approx(cosines[neighbour_id], abs=1e-12)
        hits += neighbour_id in np.argsort(-cosines)[:5]
    return hits / len(rows)


def test_query_recall_is_at_least_90_percent(spark, large_sample_dir):
    table = pq.read_table(f"{large_sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    result = queries.embedding_neighbours(spark, large_sample_dir)
    assert compute_recall(result, vectors, range(0, len(vectors), 50)) >= 0.9


def test_recall_on_clustered_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 24)).repeat(60, axis=0) + 0.3 * rng.normal(
        size=(1200, 24)
    )
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    config = LSHConfig(shard_vectors=300, block_queries=16)
    result = nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), hashing=config
    )
    assert compute_recall(result, vectors, range(0, 1200, 20)) >= 0.9


def test_index_prunes_most_vectors_before_verification():
    vectors = np.random.default_rng(0).normal(size=(10_000, 64))
    index = ProjectionIndex(np.arange(len(vectors)), vectors, LSHConfig())
    for query_id in range(20):
        index.nearest(query_id, vectors[query_id], k=5)
    assert index.verified < 0.1 * 20 * len(vectors)


def test_ties_among_duplicates_are_broken_by_smallest_id(spark):
    embeddings = make_embeddings(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(200)]
    )
    result = nearest_neighbours(
        embeddings, embeddings.filter("vec_id = 1"), 3, LSHConfig(shard_vectors=50)
    )
    assert collect_sorted(result, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0]),
        (3, [0, 1]),
        (3, [0, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 0],
        [1, 0, 0],
    ]
    embeddings = with_clashing_columns(
        make_embeddings(
            spark, [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 4)]
        )
    )
    actual = collect_sorted(
        nearest_neighbours(embeddings, embeddings.filter("vec_id NOT IN (1, 2, 3)"))
    )
    assert [row[:3] for row in actual] == [(0, 1, 1), (0, 2, 3), (0, 3, 3), (0, 4, 2)]
    assert [row[3] for row in actual] == pytest.approx([math.sqrt(0.5), 0, 0, -1])


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(0, [1])])
    for vectors, query_vectors in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(vectors, query_vectors).collect() == []
