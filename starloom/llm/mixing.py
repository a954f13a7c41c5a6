"""Mix sources into one training stream whose proportions change over time.

Each source has a piecewise linear weight schedule, defined at points in the run called knots. The
schedule's integral determines the source's share of the token budget. Scaled to that share, it
gives the source's cumulative token demand at any time. A source's documents are concatenated,
epoch after epoch, and each is scheduled for the time at which the demand reaches its midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import as_column, nested_literal
from starloom.llm.frames import (
    evaluate_once,
    restore_input_columns,
    add_working_columns,
)
from starloom.llm.offsets import (
    with_hash_buckets,
    with_range_buckets,
    compute_bucket_offsets,
    with_offsets,
)
from starloom.operators.joins import broadcast_if_tiny
from starloom.scratch import materialize


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    size: str | Column,
    knots: Sequence[float] = (0.0, 1.0),
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a training stream from `docs` (doc_id, source): one row per draw, sorted by position.

    `schedules` contains a `source` and its `weights`, one for each of the strictly increasing
    `knots`. The token budget is `share` times the sum of `size`. Each source is capped at
    `max_epochs` times its size, and the excess is redistributed to the others by weight. Documents
    are never split, so each source meets its target to within half a document.

    Adds or replaces these columns: `size`, `source_size`, the source's `target`, the document's
    number of `draws`, and this draw's `epoch`, `moment` (its time on the scale of the knots) and
    `position` (the cumulative token demand of all sources at that time).

    Unsampled documents appear once, at the end, with 0 draws and a null position. This includes
    those with a null or non-positive size and those whose source has no schedule. Null is a valid
    source and id, and duplicate rows are separate documents. The order depends only on ids, sizes
    and `seed`. Empty input returns no rows. Invalid or duplicate schedules raise ValueError.
    """
    if len(knots) < 2 or any(start >= end for start, end in pairwise(knots)):
        raise ValueError("A schedule needs two or more rising knots.")
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "The share must not be negative, and one epoch must be allowed."
        )
    sized_df = add_working_columns(
        docs,
        source="source",
        turn=F.xxhash64("doc_id", F.lit(seed)),
        size=evaluate_once(F.greatest(as_column(size).cast("long"), F.lit(0))),
    )
    bucketed_df = with_hash_buckets(
        sized_df.withColumn("turn", F.xxhash64("turn", "size")), "turn"
    )
    bucket_offsets_df = materialize(
        compute_bucket_offsets(bucketed_df, "source", "size"), "source-lanes"
    )
    sources_df = _with_token_targets(
        _summarize_sources(bucket_offsets_df, schedules, knots), share, max_epochs
    )
    bucket_targets_df = bucket_offsets_df.join(
        broadcast_if_tiny(sources_df),
        F.col("stretch.group").eqNullSafe(F.col("source")),
    )
    doc_offsets_df = with_offsets(
        bucketed_df, "source", "size", "turn", starts=bucket_targets_df.drop("source")
    )

    midpoint = F.col("offset") + F.col("size") / 2
    num_draws = F.ceil((F.col("target") - midpoint) / F.col("source_size"))
    epochs = F.when(F.col("draws") > 0, F.sequence(F.lit(0), F.col("draws") - 1))
    demand = F.col("epoch") * F.col("source_size") + midpoint
    area = F.try_divide(demand * F.col("weight"), "target")
    stream_df = (
        doc_offsets_df.withColumn(
            "draws", F.when(F.col("size") > 0, num_draws).otherwise(0).cast("int")
        )
        .withColumn("epoch", F.explode_outer(epochs))
        .withColumn(
            "moment", _invert_schedule_integral(area, _weight_columns(knots), knots)
        )
        .withColumn("position", _stream_position(F.col("moment"), sources_df, knots))
        .orderBy(F.asc_nulls_last("moment"), "turn", "source", "epoch")
    )
    return restore_input_columns(
        stream_df,
        "size",
        "source_size",
        "target",
        "draws",
        "epoch",
        "moment",
        "position",
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources of `docs`, in code point order, nulls last."""
    order = F.asc_nulls_last("source")
    sources_df = with_range_buckets(docs.select("source").distinct(), order)
    weights = nested_literal(schedules, "array<array<double>>")[
        F.col("offset") % len(schedules)
    ]
    return with_offsets(sources_df, F.lit(0), F.lit(1), order).select(
        "source", weights.alias("weights")
    )


def _summarize_sources(
    bucket_offsets_df: DataFrame, schedules: DataFrame, knots: Sequence[float]
) -> DataFrame:
    """Validate schedules and return each source's size, `weights` and their integral, `weight`."""
    source_schedules_df = schedules.groupBy(F.col("source").alias("scheduled")).agg(
        F.first(F.col("weights").cast("array<double>")).alias("weights"),
        F.count("*").alias("rows"),
    )
    sizes_df = bucket_offsets_df.groupBy(F.col("stretch.group").alias("source")).agg(
        F.sum("total").alias("source_size")
    )
    sources_df = materialize(
        sizes_df.join(
            source_schedules_df, F.col("source").eqNullSafe(F.col("scheduled")), "left"
        ),
        "sources",
    )
    weights_in_range = F.forall(
        "weights", lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    is_valid = (
        (F.col("rows") == 1) & (F.size("weights") == len(knots)) & weights_in_range
    )
    if invalid_row := sources_df.filter(
        F.col("rows").isNotNull() & ~is_valid.eqNullSafe(True)
    ).first():
        raise ValueError(
            f"Source {invalid_row.source!r} needs one schedule of {len(knots)} weights of 0 or more."
        )
    weight = F.coalesce(
        _integrate_schedule(F.lit(knots[-1]), _weight_columns(knots), knots), F.lit(0.0)
    )
    return sources_df.select("source", "source_size", "weights", weight.alias("weight"))


def _with_token_targets(
    sources_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add each source's token `target` by water-filling.

    Tokens per unit of weight increase until the budget is allocated or every source is capped.
    """
    max_tokens = F.col("source_size") * max_epochs
    weight = F.col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (max_tokens <= weight * tokens_per_weight)
        total_tokens, capped_tokens, uncapped_weight = sources_df.agg(
            _deterministic_sum(F.col("source_size")),
            _deterministic_sum(F.when(is_capped, max_tokens)),
            _deterministic_sum(F.when(~is_capped, weight)),
        ).first()
        next_tokens_per_weight = (
            (share * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources_df.withColumn(
                "target", F.least(max_tokens.cast("double"), weight * tokens_per_weight)
            )
        tokens_per_weight = next_tokens_per_weight


def _stream_position(
    time: Column, sources_df: DataFrame, knots: Sequence[float]
) -> Column:
    """Return the cumulative token demand of all sources at `time`."""
    scale = F.try_divide("target", "weight")
    rates = sources_df.agg(
        *(_deterministic_sum(weight * scale) for weight in _weight_columns(knots))
    ).first()
    demand = _integrate_schedule(time, [F.lit(rate) for rate in rates], knots)
    return F.when(time.isNotNull(), demand.cast("long"))


def _weight_columns(knots: Sequence[float]) -> list[Column]:
    return [F.get("weights", index) for index in range(len(knots))]


def _integrate_schedule(
    time: Column, weights: Sequence[Column], knots: Sequence[float]
) -> Column:
    """Integrate a piecewise linear schedule from its first knot to `time`."""
    area = F.lit(0.0)
    for (start, end), (left, right) in zip(
        pairwise(knots), pairwise(weights), strict=True
    ):
        elapsed = F.least(F.greatest(time - start, F.lit(0.0)), F.lit(end - start))
        area += elapsed * (left + (right - left) * elapsed / (2 * (end - start)))
    return area


def _invert_schedule_integral(
    area: Column, weights: Sequence[Column], knots: Sequence[float]
) -> Column:
    """Invert `_integrate_schedule`, using a quadratic formula that also handles flat segments."""
    candidate_times, remaining_area = [], area
    for (start, end), (left, right) in zip(
        pairwise(knots), pairwise(weights), strict=True
    ):
        segment_area = (left + right) * (end - start) / 2
        discriminant = left * left + 2 * remaining_area * (right - left) / (end - start)
        elapsed = F.try_divide(
            2 * remaining_area, left + F.sqrt(F.greatest(discriminant, F.lit(0.0)))
        )
        candidate_times.append(F.when(remaining_area <= segment_area, start + elapsed))
        remaining_area -= segment_area
    return F.coalesce(*candidate_times, F.when(area.isNotNull(), float(knots[-1])))


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike with doubles, the result does not depend on row order."""
    return F.coalesce(F.sum(value.cast("decimal(38,18)")).cast("double"), F.lit(0.0))
