"""Build training batches from raw documents: filter, deduplicate, mix and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage writes its output as Parquet, which the next stage reads.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.mixing import mix_documents, assign_schedules_round_robin
from starloom.llm.packing import pack_sequences, stored_order
from starloom.llm.quality import apply_quality_rules, learn_quality_rules
from starloom.llm.queries import CURRICULUM, CURRICULUM_KNOTS, read_corpus_table
from starloom.llm.shingles import SimilarityConfig
from starloom.llm.text import word_count
from starloom.llm.token_counts import count_tokens
from starloom.scratch import create_scratch_folder, scratch_scope
from starloom.session import build_session
from starloom.sources.files import escape_glob

# Columns passed between stages. All other input columns are dropped, regardless of name.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the rules learned from the `labels` table.

    Null and empty texts are dropped. Long texts are evaluated without truncation, and duplicate
    rows get the same result.
    """
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, rules).filter("kept").select(*DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Duplicate
    rows are reduced to one, and null ids sort last. Texts without words are always kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by the curriculum, up to 3 times each, and return them in training order.

    Texts without words are never sampled. A null source is treated as its own source, and
    duplicate rows are treated as separate documents.
    """
    mixed = mix_documents(
        docs,
        assign_schedules_round_robin(docs, CURRICULUM),
        word_count("text"),
        CURRICULUM_KNOTS,
    )
    return mixed.filter(F.col("draws") > 0).select(*DOCUMENT_COLUMNS)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences and batches, following the stored order of `docs`.

    Long texts span multiple sequences. Null and empty texts get an output row but no batch.
    """
    # A row's position in the files is only available directly after the scan.
    with_position = docs.select(
        "doc_id", "text", "source", stored_order().alias("place")
    )
    return pack_sequences(count_tokens(with_position).drop("text"), order="place").drop(
        "place"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("mix_sources", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage writes to a new folder under `output`. The default is the shared scratch folder,
    which is kept until the application ends. Empty input produces empty tables.
    """
    output = output or create_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(escape_glob(f"{output}/{name}"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' tables")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
