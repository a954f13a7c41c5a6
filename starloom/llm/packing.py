"""Pack sequences into batches under a token budget, using length buckets that minimize padding."""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import as_column, nested_literal
from starloom.llm.frames import (
    integer_divide,
    restore_input_columns,
    add_working_columns,
)
from starloom.llm.offsets import with_range_buckets, with_offsets
from starloom.scratch import materialize


def pack_sequences(
    docs: DataFrame,
    length: str | Column = "n_tokens",
    order: str | Column = "doc_id",
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Split documents into sequences and return one row per sequence with its batch assignment.

    Documents longer than `max_length` are split rather than truncated. The length histogram, at
    most `max_length` rows, determines up to `buckets` optimal widths. Each bucket fills batches in
    the given `order` with as many padded sequences as fit in `batch_tokens`. Batches are numbered
    consecutively from 0 and interleaved evenly across buckets, so training in batch order closely
    follows `order`. Pass ids rather than text, because every column of `docs` is shuffled.

    Adds or replaces these columns: `first_token` within the document, `length`, `bucket`,
    `padded_length`, `batch` and `slot` within the batch.

    A document with a null or non-positive length gets one row of length 0 with a null bucket and
    batch. Duplicate rows are separate documents. Nulls in `order` sort first; ties go to the
    shorter document, then to the row read first. Empty input returns no rows.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "One bucket is needed, and a batch must hold a sequence of max_length."
        )
    token_count = F.greatest(as_column(length).cast("long"), F.lit(0))
    lengths_df = add_working_columns(
        docs, order=order, tokens=token_count, arrival=F.monotonically_increasing_id()
    )
    sort_keys = ("order", "tokens", "arrival")
    last_token = F.greatest(F.col("tokens") - 1, F.lit(0))
    sequences_df = (
        with_range_buckets(materialize(lengths_df, "lengths"), *sort_keys)
        .withColumn(
            "first_token",
            F.explode(F.sequence(F.lit(0), last_token, F.lit(max_length))),
        )
        .withColumn(
            "length", F.least(F.col("tokens") - F.col("first_token"), F.lit(max_length))
        )
    )

    histogram = dict(
        sequences_df.filter(F.col("length") > 0).groupBy("length").count().collect()
    )
    widths = find_optimal_bucket_widths(histogram, buckets)
    bucket_index = sum(
        ((F.col("length") > width).cast("int") for width in widths), F.lit(0)
    )
    bucketed_df = sequences_df.withColumn(
        "bucket", F.when(F.col("length") > 0, bucket_index)
    )

    width = F.get(nested_literal(widths, "array<long>"), "bucket")
    batch_size = integer_divide(F.lit(batch_tokens), width)
    batch_counts = _count_batches_per_bucket(histogram, widths, batch_tokens)
    batched_df = with_offsets(
        bucketed_df, "bucket", F.lit(1), *sort_keys, "first_token"
    ).withColumns(
        {
            "padded_length": width,
            "batch": _interleaved_batch_rank(
                integer_divide(F.col("offset"), batch_size),
                F.col("bucket"),
                batch_counts,
            ),
            "slot": (F.col("offset") % batch_size).cast("int"),
        }
    )
    return restore_input_columns(
        batched_df, "first_token", "length", "bucket", "padded_length", "batch", "slot"
    )


def stored_order() -> Column:
    """Return a sort key for a sorted table's on-disk order: by file, then by position within it."""
    file_name = F.input_file_name()
    return F.struct(
        F.length(file_name).alias("digits"),
        file_name.alias("file"),
        F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("number"),
    )


def find_optimal_bucket_widths(
    histogram: Mapping[int, int], max_buckets: int
) -> list[int]:
    """Return up to `max_buckets` ascending widths that minimize padding for a length histogram.

    Uses dynamic programming: the optimal cost of the shortest j lengths in k buckets is the minimum
    over i of the cost of the shortest i in k - 1 buckets plus the rest padded to the j-th length.
    """
    lengths = [0, *sorted(histogram)]
    cum_counts = [0, *accumulate(histogram[length] for length in lengths[1:])]
    costs = [length * count for length, count in zip(lengths, cum_counts, strict=True)]
    backpointers = [[0] * len(lengths)]
    for _ in range(min(max_buckets, len(histogram)) - 1):
        costs, best_splits = _compute_next_bucket_costs(costs, lengths, cum_counts)
        backpointers.append(best_splits)

    widths, end = [], len(histogram)
    while end:
        widths.append(lengths[end])
        end = backpointers.pop()[end]
    return widths[::-1]


def _compute_next_bucket_costs(
    costs: list[int], lengths: list[int], cum_counts: list[int]
) -> tuple[list[int], list[int]]:
    """Compute the optimal costs and split points with one more bucket, in linear time.

    Uses the convex hull trick: only splits on the lower hull of the (cumulative count, cost) points
    can be optimal, and the optimal split moves right as the last bucket widens.
    """

    def split_cost(split: int, end: int) -> int:
        return costs[split] + lengths[end] * (cum_counts[end] - cum_counts[split])

    def is_convex(a: int, b: int, c: int) -> bool:
        delta_ab = costs[b] - costs[a]
        delta_bc = costs[c] - costs[b]
        return delta_ab * (cum_counts[c] - cum_counts[b]) < delta_bc * (
            cum_counts[b] - cum_counts[a]
        )

    hull, best_splits = deque([0]), [0]
    for end in range(1, len(lengths)):
        while len(hull) > 1 and split_cost(hull[1], end) < split_cost(hull[0], end):
            hull.popleft()
        best_splits.append(hull[0])
        while len(hull) > 1 and not is_convex(hull[-2], hull[-1], end):
            hull.pop()
        hull.append(end)
    return [
        split_cost(split, end) for end, split in enumerate(best_splits)
    ], best_splits


def _count_batches_per_bucket(
    histogram: Mapping[int, int], widths: list[int], batch_tokens: int
) -> list[int]:
    sequence_counts = [0] * len(widths)
    for length, count in histogram.items():
        sequence_counts[bisect_left(widths, length)] += count
    batch_sizes = [batch_tokens // width for width in widths]
    return [
        -(-count // batch_size)
        for count, batch_size in zip(sequence_counts, batch_sizes, strict=True)
    ]


def _interleaved_batch_rank(
    batch_index: Column, bucket: Column, batch_counts: Sequence[int]
) -> Column:
    """Return a batch's global rank, ordering batch i of a bucket's n batches by (i + 1/2) / n."""
    num_batches = F.get(nested_literal(batch_counts, "array<long>"), bucket)
    preceding_counts = [
        integer_divide(
            (2 * batch_index + 1) * count
            + num_batches
            - (bucket <= other_bucket).cast("long"),
            2 * num_batches,
        )
        for other_bucket, count in enumerate(batch_counts)
    ]
    return F.when(bucket.isNotNull(), sum(preceding_counts, F.lit(0).cast("long")))
