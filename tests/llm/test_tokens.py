"""Tests for token counts and token files against the tokenizers library."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import queries, workers
from starloom.llm.pretokens import GenerationalCache, read_tokenizer, get_worker_encoder
from starloom.llm.token_counts import (
    TokenLengthTable,
    count_tokens,
    build_token_length_table,
)
from starloom.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    reference_token_ids,
    generate_text,
    with_clashing_columns,
)
from tests.test_plans import get_plan

# Fragments that exercise the boundaries between pre-tokenization rules.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000\u200b'!.1²٣aé子🧦\u0301stmdS",
    *("  ", "re", "ve", "ll", "'s", "<|endoftext|>", "<|end", "oftext|>"),
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)
DENSE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return get_worker_encoder(read_tokenizer())


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | TEXTS | DENSE_TEXTS, max_size=5))
def test_pretoken_encoding_matches_full_text_encoding(encoder, texts):
    distinct, codes, offsets = encoder.split(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        pretokens = distinct.take(codes[start:end]).to_pylist()
        assert [
            token for pretoken in pretokens for token in encoder.encode(pretoken)
        ] == reference_token_ids(text)


def test_length_table_matches_only_stored_pretokens():
    pretokens = [b"a", b"a\0", b"x" * 15, *(b"%d" % i for i in range(5000))]
    table = TokenLengthTable(pa.array(pretokens), np.arange(len(pretokens)) % 15 + 1)
    assert list(table.look_up(pa.array(pretokens))) == [
        i % 15 + 1 for i in range(len(pretokens))
    ]
    assert not table.look_up(
        pa.array([b"a\0\0", b"x" * 14, b"x" * 16, b"x" * 271, b"5000"])
    ).any()


def test_length_table_stores_most_frequent_pretokens(encoder):
    table = build_token_length_table(
        encoder, pa.array([" the the the cat cat sat"]), size=2
    )
    assert list(table.look_up(pa.array([b" the", b" cat", b" sat"]))) == [1, 1, 0]


def test_cache_evicts_only_keys_unused_for_a_generation():
    misses = []
    cache = GenerationalCache(lambda key: misses.append(key) or len(key), generation=2)
    for keys in ("ab", "ac", "ad", "ab"):
        assert cache.look_up(pa.array([key.encode() for key in keys])) == [1, 1]
    assert b"".join(misses) == b"abcdb"


def test_batches_are_sliced_at_text_boundaries(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 4)
    texts = ["a", None, "bc", "d" * 9, "", "efgh"]
    batches = [
        texts[batch_slice] for batch_slice in workers.iter_batch_slices(pa.array(texts))
    ]
    assert batches == [["a", None, "bc"], ["d" * 9, ""], ["efgh"]]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


class TestCounts:
    def test_edge_case_counts_match_reference_without_shuffle(self, spark):
        result = count_tokens(
            with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
        )
        assert "Exchange" not in get_plan(result)
        assert [row.n_tokens for row in result.collect()] == [
            len(reference_token_ids(row[1])) for row in EDGE_CASE_ROWS
        ]

    def test_invalid_utf8_bytes_count_as_replacement_characters(self, spark):
        # The corrupt text is synthetic.
        corrupt_df = spark.range(1).select(
            F.unhex(F.lit("61FF62")).cast("string").alias("text")
        )
        assert collect_sorted(count_tokens(corrupt_df), "n_tokens") == [
            (len(reference_token_ids("a\ufffdb")),)
        ]

    def test_empty_input_returns_no_rows(self, spark):
        assert count_tokens(make_documents(spark)).collect() == []


class TestFiles:
    @pytest.mark.parametrize(
        ("encoding", "stored_as"),
        [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
    )
    def test_files_are_sorted_indexed_and_encoded_as_configured(
        self, spark, tmp_path, encoding, stored_as
    ):
        rows = [(doc_id, generate_text(doc_id % 3, 100), "en") for doc_id in range(300)]
        path = str(tmp_path / "tokens")
        layout = TokenFileLayout(encoding, 32 * 1024, page_documents=8)
        write_token_files(
            make_documents(spark, rows[::-1]), path, 7, metadata=["lang"], layout=layout
        )

        files = [
            pq.ParquetFile(file) for file in sorted(tmp_path.glob("tokens/*.parquet"))
        ]
        stored = pa.concat_tables(file.read() for file in files)
        assert stored["token_ids"].to_pylist() == [
            [*reference_token_ids(row[1]), 7] for row in rows
        ]
        row_groups = [
            file.metadata.row_group(i)
            for file in files
            for i in range(file.num_row_groups)
        ]
        doc_id_meta = row_groups[0].column(0)
        token_ids_meta = row_groups[0].column(row_groups[0].num_columns - 1)
        assert len(row_groups) > len(files) and stored_as in token_ids_meta.encodings
        assert doc_id_meta.has_column_index and token_ids_meta.has_offset_index

        filtered = (
            read_token_files(spark, path).filter("doc_id = 1").select("lang", "start")
        )
        assert "EqualTo(doc_id,1)" in get_plan(
            filtered
        ) and "token_ids" not in get_plan(filtered)
        assert collect_sorted(filtered) == [
            ("en", len(reference_token_ids(rows[0][1])) + 1)
        ]

    def test_edge_case_rows_round_trip_across_multiple_files(self, spark, tmp_path):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
        path = str(tmp_path / "tokens")
        write_token_files(
            with_clashing_columns(make_documents(session, EDGE_CASE_ROWS)),
            path,
            end_id=0,
        )

        stored = read_token_files(session, path).orderBy("start").collect()
        assert [row.doc_id for row in stored] == [
            *[None] * 3,
            -7,
            1,
            1,
            1,
            2,
            3,
            4,
            5,
            6,
            2**62,
        ]
        assert [row.start for row in stored] == [
            0,
            *accumulate(r.n_tokens for r in stored),
        ][:-1]
        assert Counter((row.doc_id, *row.token_ids) for row in stored) == Counter(
            (row[0], *reference_token_ids(row[1]), 0) for row in EDGE_CASE_ROWS
        )

    def test_empty_input_writes_readable_empty_dataset(self, spark, tmp_path):
        write_token_files(make_documents(spark), str(tmp_path / "tokens"), end_id=0)
        assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []

    def test_rejects_reserved_metadata_column_name(self, spark, tmp_path):
        with pytest.raises(ValueError, match="start"):
            write_token_files(
                make_documents(spark), str(tmp_path / "tokens"), 0, metadata=["Start"]
            )


def test_count_and_export_queries_match_reference_tokenizer(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    expected_counts = []
    expected_checksums = []
    offset = 0
    for doc in docs:
        ids = reference_token_ids(doc["text"])
        expected_counts.append(
            (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 1024)
        )
        expected_checksums.append(
            (
                doc["doc_id"],
                offset,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 0], "<u4")),
            )
        )
        offset += len(ids) + 1
    assert collect_sorted(queries.token_counts(spark, sample_dir)) == expected_counts
    assert (
        collect_sorted(queries.token_file_export(spark, sample_dir))
        == expected_checksums
    )
