"""Decision lists of threshold rules, learned by sequential covering (Cohen, 1995)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import first_matching_label

Features = dict[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray:
        return (features[self.feature] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules, stored as readable, editable SQL predicates."""

    rules: tuple[str, ...] = ()

    def first_match(self) -> Column:
        """Return the SQL text of the first matching rule, or null if none matches."""
        return first_matching_label({rule: F.expr(rule) for rule in self.rules}).cast(
            "string"
        )


def learn_decision_list(
    features: Features,
    is_bad: np.ndarray,
    min_precision: float = 0.9,
    min_covered: int = 3,
) -> DecisionList:
    """Learn rules that cover the examples flagged by `is_bad`. Shuffle the examples first.

    Each rule is grown on two thirds of the examples not yet covered and pruned on the remaining
    third. Training stops at the first rule that covers fewer than `min_covered` bad examples or
    whose precision is below `min_precision`. That rule is discarded.
    """
    rules, uncovered = [], np.ones(len(is_bad), bool)
    while (uncovered & is_bad).any():
        held_out = np.zeros(len(is_bad), bool)
        for class_mask in (is_bad, ~is_bad):
            held_out[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        rule = _prune_rule(
            _grow_rule(features, is_bad, uncovered & ~held_out),
            features,
            is_bad,
            held_out,
        )
        covered = _coverage_mask(rule, features, uncovered)
        if (
            not rule
            or is_bad[covered].sum() < min_covered
            or is_bad[covered].mean() < min_precision
        ):
            break
        rules.append(" AND ".join(map(str, rule)))
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _coverage_mask(
    rule: list[Condition], features: Features, mask: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.holds(features) for condition in rule)]
    )


def _grow_rule(
    features: Features, is_bad: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Greedily add conditions until no good example is covered or no information gain remains."""
    rule = []
    while (mask & ~is_bad).any():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _find_best_thresholds(name, values[mask], is_bad[mask])
        ]
        if not candidates:
            break
        *_, condition = max(candidates)
        rule.append(condition)
        mask = mask & condition.holds(features)
    return rule


def _find_best_thresholds(
    feature_name: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return a feature's best upper and lower bounds as (information gain, margin, condition)."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    n_below = np.bincount(value_indices).cumsum()[:-1]
    n_bad_below = np.bincount(value_indices, weights=is_bad).cumsum()[:-1]
    split_counts = {
        False: (n_below, n_bad_below),
        True: (len(is_bad) - n_below, is_bad.sum() - n_bad_below),
    }
    candidates = []
    for above, (n_covered, n_bad) in split_counts.items():
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        if gains.max(initial=0) > 0:
            low, high = unique_values[gains.argmax() :][:2].tolist()
            condition = Condition(feature_name, above, _rounded_midpoint(low, high))
            candidates.append((gains.max(), (high - low) / values.std(), condition))
    return candidates


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4), low
    )


def _prune_rule(
    rule: list[Condition], features: Features, is_bad: np.ndarray, held_out: np.ndarray
) -> list[Condition]:
    """Return the shortest prefix of `rule` with the highest accuracy on the held-out examples."""

    def score_prefix(prefix: list[Condition]) -> int:
        covered = _coverage_mask(prefix, features, held_out)
        return (covered & is_bad).sum() - (covered & ~is_bad).sum()

    return max(
        (rule[: end + 1] for end in range(len(rule))), key=score_prefix, default=[]
    )
