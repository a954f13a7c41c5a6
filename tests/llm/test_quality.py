"""Tests for text statistics against reference SQL and learned rules against held-out labels."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from starloom.llm import queries
from starloom.llm.decision_list import DecisionList, learn_decision_list
from starloom.llm.quality import STATISTICS, apply_quality_rules, learn_quality_rules
from starloom.operators.frames import create_local_dataframe
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    run_reference_sql,
    with_clashing_columns,
)
from tests.test_plans import get_plan

BASE_COLUMNS = ("doc_id", *STATISTICS, "base_failed")


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def test_statistics_match_hand_computed_values(spark):
    ngram = "a b c d e f g h"
    texts = [
        f"{ngram} x {ngram} i",
        "ha " * 9,
        "ha " * 8,
        "#é🧦\n \n#é🧦\n \n#é🧦\r\n<a|b>",
    ]
    result = apply_quality_rules(
        make_documents(spark, enumerate(texts)), DecisionList()
    )
    assert collect_sorted(result, *BASE_COLUMNS) == [
        (0, 18, 18, 0, 0, 16, True),
        (1, 9, 18, 0, 0, 9, True),
        (2, 8, 16, 0, 0, 0, True),
        (3, 4, 14, 6, 1, 0, True),
    ]


def test_base_rules_at_threshold_boundaries(spark):
    repetitive_texts = [
        f"{generate_text(0, 9)} {generate_text(1, filler_words)} {generate_text(0, 9)}"
        for filler_words in (41, 42)
    ]
    docs = make_documents(
        spark,
        enumerate([generate_text(0, 19), generate_text(0, 20), *repetitive_texts]),
    )
    kept_flags = [
        row.kept for row in apply_quality_rules(docs, DecisionList()).collect()
    ]
    assert kept_flags == [False, True, False, True]


def test_repetitive_text_statistics_match_reference_sql(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b\n", "a\t", "é# ", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    docs = make_documents(spark, enumerate([None, *texts]))
    result = apply_quality_rules(docs, DecisionList())
    assert collect_sorted(result, *BASE_COLUMNS) == run_reference_sql(
        "text_statistics.sql", docs
    )


def test_query_matches_reference_sql(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    result = queries.quality_verdicts(spark, sample_dir)
    assert collect_sorted(result, *BASE_COLUMNS) == run_reference_sql(
        "text_statistics.sql", docs
    )
    assert not any(
        operator in get_plan(result) for operator in ("Exchange", "Python", "Arrow")
    )


def test_learned_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    rules = learn_quality_rules(docs, labels_df.where("doc_id % 2 = 0"))
    holdout = (
        apply_quality_rules(docs, rules)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    passed_base = holdout[~holdout.base_failed]
    assert passed_base.kept[passed_base.quality == 1].mean() >= 0.99
    assert passed_base.kept[passed_base.quality == 0].mean() <= 0.1


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 3)), columns=["x", "y", "z"])
    true_labels = (
        ((features.x > 0.6) & (features.y < 0.3)) | (features.z > 0.9)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.02)
    model = learn_decision_list(
        {name: features[name].to_numpy()[:4000] for name in "xyz"}, noisy_labels[:4000]
    )

    predictions = spark.createDataFrame(features[4000:]).select(
        model.first_match().isNotNull()
    )
    assert np.mean(np.ravel(predictions.collect()) == true_labels[4000:]) > 0.98
    assert len(model.rules) <= 4 and any(" AND " in rule for rule in model.rules)


def test_learned_rules_catch_word_repetition_missed_by_base_rules(spark):
    # The low-quality texts are synthetic.
    low_quality = [
        " ".join(f"{word} " * 4 for word in generate_text(seed, 50).split())
        for seed in range(20)
    ]
    docs = make_documents(
        spark,
        enumerate([*low_quality, *(generate_text(seed, 200) for seed in range(20))]),
    )
    rules = learn_quality_rules(
        docs, labels(spark, [(doc_id, int(doc_id >= 20)) for doc_id in range(10, 30)])
    )
    assert [row.kept for row in apply_quality_rules(docs, rules).collect()] == [
        False
    ] * 20 + [True] * 20


def test_reports_first_matching_rule(spark):
    # The low-quality texts are synthetic.
    texts = [
        generate_text(0, 30),
        generate_text(1, 30).upper(),
        generate_text(2, 30).upper().replace(" ", "$ "),
    ]
    rules = DecisionList(("symbols_per_word > 0.5", "capital_share > 0.5"))
    actual = apply_quality_rules(
        make_documents(spark, enumerate(texts)), rules
    ).collect()
    assert [(row.rule, row.kept) for row in actual] == [
        (None, True),
        (rules.rules[1], False),
        (rules.rules[0], False),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, 1)], [(1, 0), (1, 1), (2, None), (None, 0), (404, 0)]]
)
def test_only_base_rules_apply_without_both_label_classes(spark, rows):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    rules = learn_quality_rules(docs, labels(spark, rows))
    actual = apply_quality_rules(docs, rules).collect()
    assert rules == DecisionList() and {row.words for row in actual} == {"theirs"}
    assert [row.kept for row in actual] == [True] * 6 + [False] * 5 + [True, False]


def test_empty_input_returns_no_rows(spark):
    rules = learn_quality_rules(make_documents(spark), labels(spark, [(1, 0)]))
    assert apply_quality_rules(make_documents(spark), rules).collect() == []
