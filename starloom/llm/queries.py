"""Run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.jaccard_join import jaccard_components
from starloom.llm.mixing import mix_documents, assign_schedules_round_robin
from starloom.llm.neighbours import nearest_neighbours
from starloom.llm.packing import pack_sequences
from starloom.llm.quality import STATISTICS, apply_quality_rules, learn_quality_rules
from starloom.llm.sharding import assign_shards, with_slots
from starloom.llm.shingles import SimilarityConfig
from starloom.llm.text import byte_count, coalesce_to_empty, word_count
from starloom.llm.token_counts import count_tokens
from starloom.llm.token_files import ids_checksum, read_token_files, write_token_files
from starloom.scratch import materialize, create_scratch_folder
from starloom.sources.files import escape_glob

# Weights at the start, middle and end of training. The schedules average 5, 2 and 1: high-weight
# sources ramp down while low-weight sources ramp up.
CURRICULUM_KNOTS = (0.0, 0.5, 1.0)
CURRICULUM = ((5.5, 5.25, 4.0), (2.0, 2.0, 2.0), (0.5, 0.75, 2.0))

# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples per document, in order of first use."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    stream_df = mix_documents(
        sizes_df,
        assign_schedules_round_robin(sizes_df, CURRICULUM),
        "size",
        CURRICULUM_KNOTS,
    )
    sampled_words = (F.col("size") * F.col("draws")).alias("taken")
    return stream_df.filter(F.coalesce("epoch", F.lit(0)) == 0).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "position"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Find the top 5 cosine neighbours of embeddings whose id is a multiple of `query_every`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k=5
    )


def token_counts(
    spark: SparkSession, data_dir: str, context_length: int = 1024
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `context_length`."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        byte_count("text").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > context_length).alias("over_limit"),
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into sequences and pack them into padded batches under a token budget."""
    token_counts_df = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    return pack_sequences(token_counts_df.select("doc_id", "n_tokens"))


def token_file_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all documents to token files, then read back each one's offset and checksum."""
    output_dir = output_dir or f"{create_scratch_folder(spark, 'tokens')}/tokens"
    docs = read_corpus_table(spark, data_dir, "documents")
    metadata_cols = [name for name in ("lang", "source") if name in docs.columns]
    write_token_files(docs, output_dir, end_id=0, metadata=metadata_cols)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", ids_checksum("token_ids").alias("ids_crc32")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Assign documents to shards of equal byte size, partitioned by language, source and size.

    Null text is treated as empty, so its checksum is 0.
    """
    metadata_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (byte_count("text") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(coalesce_to_empty("text").cast("binary")).alias("text_crc32"),
    )
    dimensions = ["lang", "source", F.log("size")]
    sharded_df = assign_shards(
        materialize(metadata_df, "described"),
        dimensions,
        "size",
        shards=num_shards,
        group="text_crc32",
    )
    return with_slots(sharded_df).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from `labels` and return each document's statistics and filter result."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, rules).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "rule"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, at Jaccard 0.9 over three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    components_df = jaccard_components(
        docs, SimilarityConfig(words=3, threshold=0.9), count_links=False
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "class_id")
