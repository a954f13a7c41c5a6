"""Approximate cosine nearest neighbours using collision-counting LSH (Huang et al., 2015).

Unit vectors are projected onto random lines, and each projection is stored as a sorted array. A
vector collides with a query when it falls within a window centred on the query's projection.
Widening the windows incrementally replaces hash tables with increasingly coarse buckets (virtual
rehashing). Exact cosine similarity is computed only for vectors with enough collisions.

Vectors are partitioned into shards and queries into blocks, both by id hash, so that duplicate
vectors do not cause skew. Each task indexes one shard and searches it for one block of queries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.workers import ship_package_to_executors
from starloom.operators.frames import repartition_by_keys
from starloom.scratch import materialize


@dataclass(frozen=True)
class LSHConfig:
    """Settings for the locality-sensitive hashing (LSH) search.

    Each window extends one search radius to either side of the query. The radius starts at
    `first_radius` and is multiplied by `growth` until it covers the requested neighbours. The false
    negative probability is at most `miss_chance` at the final radius, and far lower for closer
    vectors.
    """

    lines: int = 128
    miss_chance: float = 0.1
    first_radius: float = 0.25
    growth: float = 1.25
    shard_vectors: int = 16_384
    block_queries: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.lines, self.first_radius, self.shard_vectors, self.block_queries)
        if min(sizes) <= 0 or self.growth <= 1 or not 0 < self.miss_chance < 1:
            raise ValueError(
                f"Sizes must be positive and the radius must grow: {self}."
            )

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a vector to be scored exactly."""
        normal = NormalDist()
        collision_prob = 2 * normal.cdf(1) - 1
        stddev = math.sqrt(self.lines * collision_prob * (1 - collision_prob))
        return max(
            int(
                self.lines * collision_prob + normal.inv_cdf(self.miss_chance) * stddev
            ),
            1,
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, hashing: LSHConfig = LSHConfig()
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Every vector is indexed.
    The score is the exact cosine similarity in double precision, and ties go to the smaller id. A
    query never matches its own id, and returns all candidates if there are fewer than `k`.

    Rows with a null id are skipped, as are vectors that are null, empty or zero or that contain a
    null or non-finite component. Only vectors of the same dimension are compared. Duplicate rows
    are separate candidates and separate queries. If either input is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    ship_package_to_executors(vectors.sparkSession)
    valid_queries_df = materialize(
        _filter_valid_vectors(queries).withColumn(
            "number", F.monotonically_increasing_id()
        ),
        "queries",
    )
    num_shards = max(math.ceil(vectors.count() / hashing.shard_vectors), 1)
    # Vectors are replicated per block, so use only enough blocks to fit memory and fill idle cores.
    cores_per_shard = vectors.sparkSession.sparkContext.defaultParallelism // num_shards
    num_blocks = max(
        math.ceil(valid_queries_df.count() / hashing.block_queries), cores_per_shard, 1
    )

    def group_by_shard_and_block(df: DataFrame, shard: Column, block: Column):
        keyed_df = df.withColumn("shard", shard).withColumn("block", block)
        group_keys = ("shard", "block", "dimensions")
        return repartition_by_keys(keyed_df, *group_keys).groupBy(*group_keys)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, hashing)

    candidates_df = (
        group_by_shard_and_block(
            _filter_valid_vectors(vectors),
            _hash_partition_id(num_shards),
            _explode_partition_ids(num_blocks),
        )
        .cogroup(
            group_by_shard_and_block(
                valid_queries_df,
                _explode_partition_ids(num_shards),
                _hash_partition_id(num_blocks),
            )
        )
        .applyInArrow(search, "number long, query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class ProjectionIndex:
    """LSH index for one shard. `verified` counts the exact similarities computed by searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashing: LSHConfig):
        self._ids = ids
        self._hashing = hashing
        self._threshold = hashing.threshold
        self._vectors, self._norms = _rescale_with_norms(vectors)
        self._lines = _generate_random_projections(vectors.shape[1], hashing)
        self.verified = 0

        projections = self._lines @ (self._vectors / self._norms[:, None]).T
        order = np.argsort(projections, axis=1)
        # Concatenate the sorted arrays in disjoint value ranges so one binary search covers all.
        self._widest = 2 * np.linalg.norm(self._lines, axis=1).max() + 2
        self._shifts = 2 * self._widest * np.arange(hashing.lines)
        self._places = (
            np.take_along_axis(projections, order, axis=1) + self._shifts[:, None]
        ).ravel()
        self._members = order.ravel().astype(np.min_scalar_type(len(ids)))

    def nearest(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of up to `k` vectors, nearest first."""
        query, norm = _rescale_with_norms(query)
        centres = self._lines @ (query / norm) + self._shifts
        prev_low = prev_high = np.searchsorted(self._places, centres).tolist()
        collisions = np.zeros(len(self._ids), np.int64)
        is_pending = self._ids != query_id
        ids, scores = np.empty(0, np.int64), np.empty(0)

        radius = min(self._hashing.first_radius, self._widest)
        while True:
            low, high = np.searchsorted(
                self._places, [centres - radius, centres + radius]
            ).tolist()
            new_hits = [
                self._members[a:b]
                for a, b in zip(low + prev_high, prev_low + high, strict=True)
            ]
            collisions += np.bincount(
                np.concatenate(new_hits), minlength=len(collisions)
            )
            prev_low, prev_high = low, high

            candidates = np.flatnonzero(is_pending & (collisions >= self._threshold))
            is_pending[candidates] = False
            self.verified += len(candidates)
            # Summing row by row, unlike a matrix product, gives equal vectors equal scores.
            similarities = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * norm
            )
            ids = np.append(ids, self._ids[candidates])
            scores = np.append(scores, similarities)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]

            required_radius = (
                math.sqrt(max(2 - 2 * scores[-1], 0)) if len(ids) == k else self._widest
            )
            if radius >= required_radius:
                return ids, scores
            # Take half steps when a vector nears the collision threshold, to avoid overshooting.
            growth = self._hashing.growth
            is_near_threshold = (
                collisions.max(where=is_pending, initial=0) * growth >= self._threshold
            )
            radius = min(
                radius * (math.sqrt(growth) if is_near_threshold else growth),
                required_radius,
            )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, hashing: LSHConfig
) -> pa.Table:
    query_indices, ids, scores = [], [], []
    if len(shard) and len(block):
        index = ProjectionIndex(
            shard["vec_id"].to_numpy(), _to_embedding_matrix(shard), hashing
        )
        for query_index, query in enumerate(
            zip(block["vec_id"].to_pylist(), _to_embedding_matrix(block), strict=True)
        ):
            neighbour_ids, similarities = index.nearest(*query, k)
            query_indices += [query_index] * len(neighbour_ids)
            ids += neighbour_ids.tolist()
            scores += similarities.tolist()
    query_keys = block.select(["number", "vec_id"]).take(
        pa.array(query_indices, pa.int64())
    )
    columns = [
        *query_keys.columns,
        pa.array(ids, pa.int64()),
        pa.array(scores, pa.float64()),
    ]
    return pa.table(columns, ["number", "query_id", "vec_id", "score"])


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their L2 norms, scaled by powers of two to avoid overflow when squared."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled, np.sqrt((scaled * scaled).sum(axis=-1))


def _generate_random_projections(dimensions: int, hashing: LSHConfig) -> np.ndarray:
    """Sample Gaussian projections, orthogonalized in blocks to reduce collision count variance."""
    rng = np.random.default_rng([hashing.seed, dimensions])
    samples = rng.standard_normal((hashing.lines, dimensions))
    blocks = np.split(samples, range(dimensions, hashing.lines, dimensions))
    directions = np.vstack([np.linalg.qr(block.T).Q.T for block in blocks])
    return directions * np.linalg.norm(samples, axis=1, keepdims=True)
