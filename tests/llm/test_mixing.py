"""Tests for curriculum mixing against hand-computed targets and schedules."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.mixing import mix_documents, assign_schedules_round_robin
from starloom.llm.text import word_count
from starloom.operators.frames import create_local_dataframe
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    with_clashing_columns,
    split_words,
)
from tests.test_plans import get_plan


def make_docs_by_source(spark, **counts: int):
    """Create the given number of ten-token documents for each source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(doc_id, source, 10) for doc_id, source in enumerate(sources)]
    return create_local_dataframe(spark, rows, "doc_id long, source string, size long")


def make_schedules(spark, **weights: list):
    return create_local_dataframe(
        spark, weights.items(), "source string, weights array<double>"
    )


def test_shortfall_from_small_sources_is_redistributed_iteratively(spark):
    docs = make_docs_by_source(spark, tiny=2, small=10, large=88)
    mixed = mix_documents(
        docs, make_schedules(spark, tiny=[5, 5], small=[2, 2], large=[1, 1]), "size"
    )
    source_totals = (
        mixed.where("draws > 0")
        .groupBy("source", "target")
        .agg(F.sum("size"), F.max("draws"))
    )
    assert collect_sorted(source_totals) == [
        ("large", 640, 640, 1),
        ("small", 300, 300, 3),
        ("tiny", 60, 60, 3),
    ]


def test_oversized_budget_is_capped_at_available_tokens(spark):
    mixed = mix_documents(
        make_docs_by_source(spark, a=2),
        make_schedules(spark, a=[1, 1]),
        "size",
        share=9,
        max_epochs=2,
    )
    assert collect_sorted(mixed, "target", "epoch") == [
        (40, 0),
        (40, 0),
        (40, 1),
        (40, 1),
    ]


def test_output_order_follows_schedule_integrals(shuffling_spark):
    docs = make_docs_by_source(shuffling_spark, fading=400, rising=400)
    schedules = make_schedules(shuffling_spark, fading=[1, 0], rising=[0, 1])
    mixed = mix_documents(docs, schedules, "size").toPandas()
    assert mixed.position.is_monotonic_increasing
    assert (mixed.position - mixed["size"].cumsum()).abs().max() <= 20
    for progress in (0.25, 0.5, 0.9):
        prefix_sources = mixed.source[: round(800 * progress)]
        assert (prefix_sources == "rising").sum() == pytest.approx(
            400 * progress**2, abs=1
        )


def test_source_is_not_sampled_while_weight_is_zero(spark):
    schedules = make_schedules(spark, steady=[1, 1, 1, 1], paused=[4, 0, 0, 4])
    mixed = mix_documents(
        make_docs_by_source(spark, steady=50, paused=50),
        schedules,
        "size",
        knots=[0, 25, 75, 100],
    )
    moments = [
        moment
        for (moment,) in collect_sorted(mixed.where("source = 'paused'"), "moment")
    ]
    assert len(moments) == 50 and moments[24] < 25 and moments[25] > 75


def test_order_depends_on_seed_and_not_on_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")

    def get_doc_order(session, seed: int) -> list[int]:
        docs = make_docs_by_source(session, a=30, b=60).repartition("doc_id")
        mixed = mix_documents(
            docs, make_schedules(session, a=[3, 1], b=[1, 2]), "size", seed=seed
        )
        return [row.doc_id for row in mixed.collect()]

    assert (
        get_doc_order(other_session, 0)
        == get_doc_order(spark, 0)
        != get_doc_order(spark, 1)
    )


def test_sources_with_zero_or_missing_weights_are_returned_but_not_sampled(spark):
    schedules = make_schedules(spark, a=[1, 1], muted=[0, 0])
    unsampled = mix_documents(
        make_docs_by_source(spark, a=1, muted=1, new=1), schedules, "size"
    ).where("source <> 'a'")
    assert collect_sorted(unsampled, "source", "draws", "position") == [
        ("muted", 0, None),
        ("new", 0, None),
    ]


@pytest.mark.parametrize("weights", [[1], [1, -1], [1, None], [1, math.nan], None])
def test_rejects_invalid_schedule(spark, weights):
    with pytest.raises(ValueError, match="'a'"):
        mix_documents(
            make_docs_by_source(spark, a=1), make_schedules(spark, a=weights), "size"
        )


def test_schedules_are_assigned_in_code_point_order_with_nulls_last(spark):
    schedules = assign_schedules_round_robin(
        make_documents(spark, EDGE_CASE_ROWS), [[5], [2], [1]]
    )
    assert dict(schedules.collect()) == {
        "books": [5],
        "web": [2],
        "Éditions": [1],
        None: [5],
    }


def test_edge_case_rows_are_preserved(spark):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    mixed = mix_documents(
        docs, assign_schedules_round_robin(docs, [[1, 2]]), word_count("text")
    ).collect()
    first_occurrences = [row for row in mixed if not row.epoch]
    assert sorted(row.size for row in first_occurrences) == sorted(
        len(split_words(row[1])) for row in EDGE_CASE_ROWS
    )
    assert all(
        (row.draws == 0) == (row.position is None) and row.draws <= 3 for row in mixed
    )
    assert all(row.draws == 0 for row in mixed if row.size == 0)
    assert {(row.offset, row["odd.name"]) for row in mixed} == {("theirs", "theirs")}


def test_documents_are_shuffled_once_for_sum_and_once_for_sort(shuffling_spark):
    mixed = mix_documents(
        make_docs_by_source(shuffling_spark, a=2),
        make_schedules(shuffling_spark, a=[1, 1]),
        "size",
    )
    shuffles = re.findall(r"\) Exchange\nInput .*doc_id", get_plan(mixed))
    assert len(shuffles) == 2


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(
        make_docs_by_source(spark),
        assign_schedules_round_robin(make_docs_by_source(spark), [[1, 1]]),
        "size",
    ).isEmpty()


def test_query_meets_each_target_within_half_a_document(spark, sample_dir):
    result = queries.curriculum_mix(spark, sample_dir).toPandas()
    assert result.doc_id.is_unique and (result.taken <= 3 * result["size"]).all()
    sources = result.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert sources.target.sum() == pytest.approx(result["size"].sum())
    assert list(sources.target[:3] / sources.target.iloc[2]) == pytest.approx([5, 2, 1])
