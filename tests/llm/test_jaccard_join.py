"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import group_links, queries, token_groups
from starloom.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from starloom.llm.shingles import SimilarityConfig, build_shingle_sets
from starloom.llm.token_groups import NO_CLUSTER, Group, Member, GroupPart
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    run_reference_sql,
    with_clashing_columns,
)

REFERENCE_COLUMNS = ("doc_id", "n_shingles", "component_id", "class_id")


def get_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def generate_mutated_texts(seed: int, count: int) -> list[str]:
    """Generate texts by applying small edits to earlier ones. Many share a common passage."""
    rng = random.Random(seed)
    passage = generate_text(seed, 40).split()
    texts = [
        passage * rng.randint(0, 1) + generate_text(100 + i, size).split()
        for i, size in enumerate([1, 2, 4, 9, 30, 60, 60, 120])
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 2)] = rng.sample(passage, rng.randint(0, 1))
        texts.append(words)
    return [" ".join(words) for words in texts]


def generate_near_duplicates(count: int, seed: int, max_edits: int) -> list[str]:
    """Generate copies of one text, each with up to ``max_edits`` words replaced, added or removed."""
    rng, texts = random.Random(seed), []
    for i in range(count):
        words = generate_text(seed, 100).split()
        for _ in range(rng.randint(1, max_edits)):
            pos, (num_removed, num_added) = rng.randrange(90), rng.choice(
                [(1, 1), (0, 1), (1, 0)]
            )
            words[pos : pos + num_removed] = [f"edit{i}"] * num_added
        texts.append(" ".join(words))
    return texts


def count_similar_texts(docs) -> list[tuple[int, int]]:
    """For each ID, count other texts with Jaccard similarity >= 0.9 on three-word shingles."""
    sets = {
        doc_id: get_shingles(text, 3)
        for doc_id, text in collect_sorted(docs, "doc_id", "text")
    }
    counts = dict.fromkeys(sets, 0)
    for a, b in combinations(sorted(sets, key=lambda doc_id: len(sets[doc_id])), 2):
        if sets[a] and 10 * len(sets[a]) >= 9 * len(sets[b]):
            is_similar = 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b])
            counts[a], counts[b] = counts[a] + is_similar, counts[b] + is_similar
    return sorted(counts.items())


def group(first_node: int, *token_sets: range) -> Group:
    return Group.of(
        [
            Member(first_node + i, 1, 0, np.array(tokens))
            for i, tokens in enumerate(token_sets)
        ]
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_hashing_preserves_shingle_overlap(width):
    texts = [
        None,
        "",
        " ",
        "a",
        "A\vb",
        " a b ",
        "b a",
        "a b a b a b a",
        "É é",
        "é é",
        "a\xa0b",
    ]
    texts += generate_mutated_texts(0, 20)
    hashed = build_shingle_sets(pa.array(texts), width)
    for a, b in combinations([*range(len(texts))] * 2, 2):
        expected = get_shingles(texts[a], width) & get_shingles(texts[b], width)
        assert len(np.intersect1d(hashed[a], hashed[b])) == len(expected)


@pytest.mark.parametrize(
    ("words", "threshold", "group_size"),
    [(5, "0.8", 256), (3, "0.9", 3), (1, "0.5", 1), (2, "0.05", 20)],
)
def test_pairs_match_brute_force(shuffling_spark, words, threshold, group_size):
    texts = generate_mutated_texts(words, 400)
    first_ids = {}
    for doc_id, text in enumerate(texts):
        first_ids.setdefault(get_shingles(text, words), doc_id)
    expected = [
        (first_ids[a], first_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(first_ids, 2)
        if Fraction(len(a & b), len(a | b)) >= Fraction(threshold)
    ]
    docs = make_documents(shuffling_spark, enumerate(texts))
    config = SimilarityConfig(words, float(threshold))
    assert expected and collect_sorted(
        jaccard_pairs(docs, config, group_size)
    ) == sorted(expected)


def test_components_and_link_counts_match_reference_with_small_groups(shuffling_spark):
    docs = make_documents(
        shuffling_spark, enumerate([None, "", *generate_mutated_texts(7, 400)])
    )
    result = jaccard_components(docs, SimilarityConfig(3, 0.9), group_size=4)
    assert collect_sorted(result, *REFERENCE_COLUMNS) == run_reference_sql(
        "near_duplicate_components.sql", docs
    )
    assert collect_sorted(result, "doc_id", "n_links") == count_similar_texts(docs)


def test_components_are_exact_for_dense_clusters_with_outliers(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(group_links, "CROWDED_SPREAD", 3)
    texts = [
        *generate_near_duplicates(200, 1, 4),
        *generate_near_duplicates(100, 2, 2),
        *generate_mutated_texts(7, 150),
    ]
    docs = make_documents(shuffling_spark, enumerate(texts))
    result = jaccard_components(
        docs, SimilarityConfig(3, 0.9), group_size=6, count_links=False
    )
    assert collect_sorted(result, *REFERENCE_COLUMNS) == run_reference_sql(
        "near_duplicate_components.sql", docs
    )


def test_dense_cluster_is_connected_without_comparing_all_group_pairs(
    spark, monkeypatch
):
    pairs_per_group = []
    original_between = group_links.GroupComparator.between

    def spy_between(comparator, pairs, groups):
        pairs_per_group.append(pairs.count() / groups.count())
        return original_between(comparator, pairs, groups)

    monkeypatch.setattr(group_links.GroupComparator, "between", spy_between)
    docs = make_documents(spark, enumerate(generate_near_duplicates(3000, 1, 1)))
    result = jaccard_components(docs, group_size=8, count_links=False)
    assert collect_sorted(result.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(pairs_per_group) <= group_links.HUBS_PER_GROUP


def test_link_counts_match_brute_force_on_sample_data(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    assert collect_sorted(
        jaccard_components(docs, SimilarityConfig(3, 0.9)), "doc_id", "n_links"
    ) == (count_similar_texts(docs))


def test_query_matches_reference_sql(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    actual = collect_sorted(queries.near_duplicate_components(spark, sample_dir))
    assert actual == run_reference_sql("near_duplicate_components.sql", docs)


def test_group_is_pruned_when_token_union_overlap_is_below_threshold():
    query = group(0, range(10))
    config = SimilarityConfig(threshold=0.8)
    assert token_groups.find_links_between(query, group(1, range(7)), config) is None
    links = token_groups.find_links_between(
        query, group(1, range(4), range(4, 9)), config
    )
    assert list(links.jaccard) == []
    assert list(
        token_groups.find_links_between(query, group(1, range(8)), config).jaccard
    ) == [0.8]


def test_member_skips_cross_group_comparison_when_all_candidates_are_too_large():
    def extract_part(min_size: int) -> GroupPart | None:
        token_stats = np.arange(9), np.full(9, 2), np.full(9, min_size)
        return token_groups.extract_cross_group_part(
            group(0, range(10)), *token_stats, SimilarityConfig(threshold=0.8)
        )

    assert list(extract_part(10).group.nodes) == [0] and extract_part(11) is None


def test_outliers_of_one_cluster_are_merged_into_one_group():
    groups = [
        group(0, range(3), range(4), range(2, 6)),
        group(3, range(5, 8), range(2)),
    ]
    parts = [
        GroupPart(grp._replace(sizes=grp.sizes + 1), 10 + grp.tokens) for grp in groups
    ]
    labels = np.array([0, 0, NO_CLUSTER]), np.array([9, 0])
    split_parts = list(token_groups.split_by_component(zip(parts, labels, strict=True)))
    members = [(list(part.group.nodes), cluster_id) for part, cluster_id in split_parts]
    assert members == [([0, 1], 0), ([4], 0), ([2, 3], NO_CLUSTER)]
    outliers, spreads = split_parts[-1][0]
    assert list(outliers.sizes) == [5, 4] and list(
        outliers.tokens[outliers.held_by(1)]
    ) == [5, 6, 7]
    assert list(spreads) == list(10 + outliers.tokens)


def test_edge_case_rows_each_produce_one_row(spark):
    result = jaccard_components(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    )
    assert collect_sorted(
        result, "doc_id", "n_shingles", "component_id", "n_links"
    ) == [
        (None, 0, None, 0),
        (None, 56, None, 0),
        (None, 56, None, 0),
        (-7, 1, -7, 0),
        (1, 56, 1, 0),
        (1, 56, 1, 2),
        (1, 56, 1, 2),
        (2, 56, 1, 2),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
        (5, 0, 5, 0),
        (6, 1, 6, 0),
        (2**62, 39_996, 2**62, 0),
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    duplicates = [
        (None, generate_text(1, 60).upper()),
        (9, generate_text(5, 40_000) + " more"),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(make_documents(spark, [*EDGE_CASE_ROWS, *duplicates]))
    )
    expected = [
        EDGE_CASE_ROWS[0],
        EDGE_CASE_ROWS[2],
        *EDGE_CASE_ROWS[4:11],
        duplicates[1],
        EDGE_CASE_ROWS[12],
    ]
    assert collect_sorted(deduplicated) == collect_sorted(
        with_clashing_columns(make_documents(spark, expected))
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents(spark)).collect() == []
