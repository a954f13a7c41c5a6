"""End-to-end and per-stage edge case tests for the corpus pipeline. Low-quality texts are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starloom.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    reference_token_ids,
    generate_text,
    with_clashing_columns,
)


def write_data_folder(spark, data_dir, docs, labels=()) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = create_local_dataframe(spark, labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(30)}
    low_quality = {
        doc_id: generate_text(doc_id, 150).replace(" ", " | ")
        for doc_id in range(30, 45)
    }
    duplicate_or_short = {
        50: clean[3].upper().lower(),
        51: f"{clean[4]} and more",
        52: "Too short.",
    }
    rows = [
        (doc_id, text, "en", "abc"[doc_id % 3])
        for doc_id, text in (clean | low_quality | duplicate_or_short).items()
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(10, 40)]
    data_dir = write_data_folder(spark, tmp_path, make_documents(spark, rows), labels)
    packed = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).toPandas()

    filtered, deduplicated, mixed = (
        pq.read_table(tmp_path / "out" / name).to_pandas()
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert sorted(filtered.doc_id) == [*clean, 50, 51] and sorted(
        deduplicated.doc_id
    ) == [*clean]
    assert Counter(mixed.source) == {"a": 19, "b": 7, "c": 4}
    assert dict(packed.groupby("doc_id").length.sum()) == {
        doc_id: draws * len(reference_token_ids(clean[doc_id]))
        for doc_id, draws in Counter(mixed.doc_id).items()
    }
    for _, bucket in packed.sort_values(["batch", "slot"]).groupby("bucket"):
        assert list(bucket.doc_id) == list(
            mixed.doc_id[mixed.doc_id.isin(bucket.doc_id)]
        )


@pytest.mark.parametrize(
    ("stage", "texts"),
    [("quality_rules", 7), ("jaccard_join", 11), ("mix_sources", 19), ("packing", 13)],
)
def test_stage_handles_edge_case_rows(spark, tmp_path, stage, texts):
    """Mixing samples the small sources' six texts three times; the long text fills its source's target."""
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, docs, write_data_folder(spark, tmp_path, docs)
    )
    if stage == "packing":
        result = result.where("first_token = 0")
    else:
        assert result.dtypes == make_documents(spark).dtypes
    assert len(result.collect()) == texts


def test_empty_input_returns_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, make_documents(spark))
    ).isEmpty()
