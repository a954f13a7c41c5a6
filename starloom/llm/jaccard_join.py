"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Documents with identical shingle sets are collapsed into one equivalence class. Those with too
   many shingles that occur in no other document cannot reach the threshold and are pruned early.
2. The remaining classes are sorted to co-locate similar ones, then split into groups of bounded
   size. Each group stores the union of its members' tokens. Exploding the unions gives the matrix.
3. A set's overlap with a group's union is an upper bound on its overlap with any member. Probing
   the matrix with each set's rarest tokens bounds that overlap for all groups at once.
4. Only candidate groups are fetched. Their members are compared with the sets that pass the
   overlap bound on the full union.

No step misses a link (a pair that meets the threshold) unless two shingles in a pair of documents
have a 64-bit hash collision. Texts are read twice and are not shuffled, unless the classes in
step 2 are too many to broadcast. Connecting a cluster of n near-duplicates takes about n / 64 small
matrix multiplications. Counting or listing its links takes (n / 256)^2 / 2.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from starloom.llm import token_groups
from starloom.llm.frames import (
    integer_divide,
    restore_input_columns,
    add_working_columns,
)
from starloom.llm.group_links import (
    GroupComparator,
    find_all_links,
    find_spanning_links,
)
from starloom.llm.offsets import with_range_buckets, with_offsets
from starloom.llm.shingles import SimilarityConfig, build_shingle_sets
from starloom.llm.token_groups import MAX_GROUP_MEMBERS, Group, Links, Member
from starloom.llm.workers import (
    Row,
    to_list_array,
    map_rows,
    iter_batch_slices,
    ship_package_to_executors,
)
from starloom.operators.components import connected_components
from starloom.operators.frames import get_shuffle_partitions
from starloom.operators.joins import broadcast_if_tiny, join_lookup_tables
from starloom.scratch import materialize

# The prefilter (step 1) counts shingles in only part of the hash space: the fraction of shingles
# that a link may leave unmatched (1 - threshold), plus this margin.
PREFILTER_MARGIN = 0.1
# Number of smallest hashes (bottom-k sketch) used to sort the sets.
SKETCH_SIZE = 8
BROADCAST_KEY_BYTES = 16 * 1024**2


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    group_size: int = MAX_GROUP_MEMBERS,
    count_links: bool = True,
) -> DataFrame:
    """Assign each row of `docs` (doc_id, text) to a connected component of near-duplicates.

    The result has one row per input row, with its `doc_id` and:

    - `n_shingles`: the size of its shingle set;
    - `class_id`: the smallest `doc_id` with an identical set;
    - `component_id`: the smallest `doc_id` in its connected component, including its own;
    - `n_links`: the number of other rows it is directly linked to. If `count_links` is false, this
      column is omitted, which avoids pairwise comparison within large near-duplicate clusters.

    Texts are compared in full, regardless of length. A text shorter than one shingle is treated as
    a single shingle. Null texts and texts without words have no links. Duplicate rows link to each
    other. A null id identifies a class or component only if it has no non-null id. Extra columns
    are ignored. Empty input gives an empty result. `group_size` affects only performance.
    """
    return _find_components(docs, similarity, group_size, count_links).select(
        "key.doc_id",
        "n_shingles",
        F.col("class_key.doc_id").alias("class_id"),
        F.col("component_key.doc_id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def jaccard_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    group_size: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Return one (`class_id`, `other_id`, `jaccard`) row per linked pair of distinct shingle sets.

    Edge cases are handled as in `jaccard_components`. Prefer that function for data with many
    near-duplicates, since this result grows quadratically with their number.
    """
    classes = _find_candidate_classes(_build_shingle_profiles(docs, similarity))

    def to_pair_arrays(links: Links) -> dict[str, np.ndarray]:
        a = links.query.nodes[links.in_query]
        b = links.target.nodes[links.in_target]
        return {"a": a, "b": b, "jaccard": links.jaccard}

    groups = _build_groups(docs, classes, similarity, group_size)
    pair_schema = "a array<long>, b array<long>, jaccard array<double>"
    pairs = find_all_links(
        groups, GroupComparator(similarity, to_pair_arrays, pair_schema)
    )
    key_lookups = {
        side: classes.select("node", "key").toDF(side, f"key_{side}") for side in "ab"
    }
    return join_lookup_tables(pairs, key_lookups).select(
        F.least("key_a", "key_b")["doc_id"].alias("class_id"),
        F.greatest("key_a", "key_b")["doc_id"].alias("other_id"),
        "jaccard",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each connected component.

    All columns are preserved. Exactly one row per component is kept, even with null or duplicate
    ids. Texts without words have no links, so they are all kept.
    """
    duplicate_keys = (
        _find_components(docs, similarity, MAX_GROUP_MEMBERS, count_links=False)
        .filter("is_linked")
        .groupBy("key", (F.col("key") == F.col("component_key")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    duplicate_keys = broadcast_if_tiny(
        materialize(duplicate_keys, "contested"), BROADCAST_KEY_BYTES
    )
    keyed_docs = add_working_columns(docs, key=_document_key())
    deduplicated = keyed_docs.join(duplicate_keys, "key", "left_anti")
    if not (canonical_keys := duplicate_keys.filter("stays")).isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(canonical_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return restore_input_columns(deduplicated)


def _document_key() -> Column:
    """Build a composite key that identifies a document without a unique id. Null ids sort last."""
    is_null_id = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(is_null_id, "doc_id", F.xxhash64("text").alias("text_hash"))


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, group_size: int, count_links: bool
) -> DataFrame:
    profiles = _build_shingle_profiles(docs, similarity)
    classes = _find_candidate_classes(profiles)
    groups = _build_groups(docs, classes, similarity, group_size)
    nodes = classes.select("node", "digest", "copies", F.col("key").alias("class_key"))
    if count_links:
        links = find_all_links(groups, GroupComparator(similarity))
        nodes = _with_link_counts(nodes, links)
    else:
        links = find_spanning_links(groups, similarity)

    components = connected_components(links.select("node", "root").toDF("a", "b"))
    linked_classes = materialize(
        nodes.join(components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "node"))
        .drop("node", "copies"),
        "connected",
    )
    component_keys = linked_classes.groupBy("component").agg(
        F.min("class_key").alias("component_key")
    )
    labeled_classes = materialize(
        join_lookup_tables(linked_classes, {"component": component_keys}), "components"
    )
    result = join_lookup_tables(
        profiles.select("key", "digest", "n_shingles"),
        {"digest": labeled_classes},
        "left",
    )
    if count_links:
        result = result.fillna({"n_links": 0})
    key_cols = {
        name: F.coalesce(name, "key") for name in ("class_key", "component_key")
    }
    return result.withColumns({**key_cols, "is_linked": F.col("component").isNotNull()})


def _with_link_counts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `n_links`, counting the rows in linked classes and the other rows in the same class."""
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    return nodes.join(counts, "node", "left").withColumn("n_links", n_links)


def _build_shingle_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle set `digest`, size, mismatch limit (`spare`) and lowest hashes."""
    ship_package_to_executors(docs.sparkSession)
    hash_cutoff = min(
        int((1 - similarity.threshold + PREFILTER_MARGIN - 0.5) * 2**64), 2**63 - 1
    )

    def profile_sets(shingle_sets: list[np.ndarray]) -> list:
        sizes = np.array([len(tokens) for tokens in shingle_sets], np.int64)
        prefilter_tokens = [
            tokens[: tokens.searchsorted(hash_cutoff)] for tokens in shingle_sets
        ]
        sketches = [tokens[:SKETCH_SIZE] for tokens in shingle_sets]
        digests = list(map(xxh3_128_digest, shingle_sets))
        return [
            digests,
            sizes,
            similarity.spare(sizes),
            to_list_array(prefilter_tokens),
            to_list_array(sketches),
        ]

    profile_schema = "digest binary, n_shingles long, spare long, screened array<long>, smallest array<long>"
    profiles = _map_shingle_sets(
        docs.select(_document_key().alias("key"), "text"),
        similarity,
        profile_sets,
        profile_schema,
    )
    return materialize(
        profiles.withColumn("row", F.monotonically_increasing_id()), "profiles"
    )


def _find_candidate_classes(profiles: DataFrame) -> DataFrame:
    """Return the distinct sets that may have a link, with row count (`copies`) and lowest `key`."""
    singleton_counts = (
        profiles.select("row", F.explode("screened").alias("token"))
        .groupBy("token")
        .agg(F.min("row").alias("row"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("row")
        .agg(F.count("*").alias("unshared"))
    )
    classes = (
        profiles.filter(F.col("n_shingles") > 0)
        .join(singleton_counts, "row", "left")
        .filter(F.coalesce("unshared", F.lit(0)) <= F.col("spare"))
        .groupBy("digest", "smallest")
        .agg(F.count("*").alias("copies"), F.min("key").alias("key"))
    )
    return _assign_node_ids_by_minhash(materialize(classes, "classes"))


def _assign_node_ids_by_minhash(classes: DataFrame) -> DataFrame:
    """Assign each class an `anchor` hash and a `node` id so that similar classes sort together.

    The probability that two sets share their minimum hash equals their Jaccard similarity. In a
    cluster of near-duplicates, however, every edit that produces a low hash would create a separate
    group. To avoid this, hashes much rarer than the rest of the set's sketch are ignored.
    """
    hashes = classes.select("digest", F.explode("smallest").alias("token"))
    token_counts = materialize(hashes.groupBy("token").count(), "landmarks")
    sketch_counts = F.sort_array(F.collect_list(F.struct("token", "count")))
    frequent_tokens = F.filter(
        "counted", lambda entry: 2 * entry["count"] >= F.col("median")
    )
    with_sort_keys = (
        join_lookup_tables(hashes, {"token": token_counts})
        .groupBy("digest")
        .agg(sketch_counts.alias("counted"), F.median("count").alias("median"))
        .select("digest", frequent_tokens["token"].alias("landmarks"))
        .join(classes.drop("smallest"), "digest")
    )
    sort_cols = ("landmarks", "digest")
    numbered = with_offsets(
        with_range_buckets(with_sort_keys, *sort_cols), F.lit(0), F.lit(1), *sort_cols
    )
    nodes = numbered.withColumns(
        {"anchor": F.col("landmarks")[0], "node": F.col("offset")}
    )
    return materialize(nodes.drop("landmarks", "offset"), "classes")


def _build_groups(
    docs: DataFrame, classes: DataFrame, similarity: SimilarityConfig, max_size: int
) -> DataFrame:
    """Group the classes, partitioning by ranges of `max_size` nodes to avoid skew from clusters."""
    candidates = broadcast_if_tiny(classes.drop("digest"), BROADCAST_KEY_BYTES)
    texts = (
        docs.select(_document_key().alias("key"), "text")
        .join(candidates, "key")
        .drop("key")
    )
    shingled = _map_shingle_sets(
        texts, similarity, lambda sets: [to_list_array(sets)], "tokens array<long>"
    )

    def group_partition(rows: Iterator[Row]) -> Iterator[Row]:
        members = (Member(**row) for row in rows)
        return (
            group.to_row() for group in token_groups.build_groups(members, max_size)
        )

    partitioned = shingled.repartition(
        get_shuffle_partitions(shingled), integer_divide(F.col("node"), max_size)
    )
    groups = map_rows(
        partitioned.sortWithinPartitions("node"), group_partition, Group.SCHEMA
    )
    return materialize(groups, "groups")


def _map_shingle_sets(
    texts: DataFrame,
    similarity: SimilarityConfig,
    map_func: Callable[[list], list],
    output_ddl: str,
) -> DataFrame:
    """Replace `text` with the columns that `map_func` computes from each batch of shingle sets."""
    schema = StructType([*texts.drop("text").schema, *StructType.fromDDL(output_ddl)])

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            output_cols = map_func(build_shingle_sets(chunk["text"], similarity.words))
            yield pa.record_batch(
                [*chunk.drop_columns("text").columns, *output_cols], schema.names
            )

    return texts.mapInArrow(shingle_batches, schema)
