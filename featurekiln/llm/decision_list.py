"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994).

Each rule is a conjunction of threshold conditions that classifies rows as bad. It is grown on two thirds of the rows
not covered by earlier rules and pruned on the remaining third. The list compiles to one Spark CASE expression.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

FeatureArrays = Mapping[str, np.ndarray]

PRUNING_FOLDS = 3


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: FeatureArrays | Mapping[str, Column]
    ) -> np.ndarray | Column:
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


class Rule(NamedTuple):
    """A conjunction of conditions, with counts of the training rows for which it is the first matching rule."""

    conditions: tuple[Condition, ...]
    n_covered: int
    n_bad: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def _evaluate_conditions(
    conditions: Sequence[Condition], features: FeatureArrays | Mapping[str, Column]
) -> np.ndarray | Column:
    return reduce(
        lambda acc, mask: acc & mask,
        [condition.holds(features) for condition in conditions],
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Return the value with the fewest significant digits near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 8 and value < high
        ),
        float(low),
    )


def _find_best_condition(
    features: FeatureArrays, is_bad: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain on the masked rows, breaking ties by the widest relative gap."""
    n_rows, n_bad = mask.sum(), is_bad[mask].sum()
    best, best_score = None, (0.0, math.inf)
    for name, values in features.items():
        uniques, inverse = np.unique(values[mask], return_inverse=True)
        if len(uniques) < 2:
            continue
        n_below = np.bincount(inverse).cumsum()[:-1]
        n_bad_below = np.bincount(inverse, is_bad[mask]).cumsum()[:-1]
        for above, n_covered, true_pos in (
            (False, n_below, n_bad_below),
            (True, n_rows - n_below, n_bad - n_bad_below),
        ):
            gains = true_pos * np.log(
                np.maximum(true_pos, 1) * n_rows / (n_covered * n_bad)
            )
            split = gains.argmax()
            low, high = uniques[split : split + 2]
            score = (gains[split], (high - low) / (uniques[-1] - uniques[0]))
            if score > best_score:
                best = Condition(name, above, _rounded_midpoint(low, high))
                best_score = score
    return best


def _grow_rule(
    features: FeatureArrays, is_bad: np.ndarray, mask: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions = []
    while len(conditions) < max_conditions and 0 < is_bad[mask].sum() < mask.sum():
        condition = _find_best_condition(features, is_bad, mask)
        if condition is None:
            break
        conditions.append(condition)
        mask = mask & condition.holds(features)
    return conditions


def _log_likelihood(labels: np.ndarray) -> float:
    return sum(
        count * math.log(count / len(labels))
        for count in (labels.sum(), (~labels).sum())
        if count
    )


def _description_length_gain(
    conditions: Sequence[Condition],
    features: FeatureArrays,
    is_bad: np.ndarray,
    mask: np.ndarray,
) -> float:
    """Return the reduction in the labels' description length, minus the cost of encoding the rule."""
    covered = _evaluate_conditions(conditions, features)
    gain = (
        _log_likelihood(is_bad[mask & covered])
        + _log_likelihood(is_bad[mask & ~covered])
        - _log_likelihood(is_bad[mask])
    )
    return gain - len(conditions) * math.log(2 * len(features) * math.sqrt(mask.sum()))


def _prune_rule(
    conditions: list[Condition],
    features: FeatureArrays,
    is_bad: np.ndarray,
    mask: np.ndarray,
    held_out: np.ndarray,
) -> list[Condition]:
    """Return the prefix of ``conditions`` with the fewest held-out errors, breaking ties by description length gain."""

    def score_prefix(prefix: list[Condition]) -> tuple[int, float]:
        covered_labels = is_bad[
            mask & held_out & _evaluate_conditions(prefix, features)
        ]
        return covered_labels.sum() - (~covered_labels).sum(), _description_length_gain(
            prefix, features, is_bad, mask
        )

    return max(
        (conditions[:length] for length in range(1, len(conditions) + 1)),
        key=score_prefix,
    )


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. A row that matches no rule is classified as good."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def learn(
        cls,
        features: FeatureArrays,
        is_bad: np.ndarray,
        max_conditions: int = 3,
        min_precision: float = 0.7,
        min_coverage: float = 0.003,
    ) -> DecisionList:
        """Add rules until no candidate meets ``min_precision`` and ``min_coverage`` and reduces description length.

        ``min_coverage`` is a fraction of all rows, which should be in random order. Each of the three folds serves as
        the pruning set in turn, so rare kinds of bad rows are still found. Single-class input produces no rules.
        """
        folds = np.arange(len(is_bad)) % PRUNING_FOLDS
        rules, uncovered = [], np.ones(len(is_bad), bool)
        while True:
            candidates = []
            for fold in range(PRUNING_FOLDS):
                if unpruned := _grow_rule(
                    features, is_bad, uncovered & (folds != fold), max_conditions
                ):
                    conditions = _prune_rule(
                        unpruned, features, is_bad, uncovered, folds == fold
                    )
                    labels = is_bad[
                        uncovered & _evaluate_conditions(conditions, features)
                    ]
                    gain = _description_length_gain(
                        conditions, features, is_bad, uncovered
                    )
                    if (
                        gain > 0
                        and len(labels) >= min_coverage * len(is_bad)
                        and labels.mean() >= min_precision
                    ):
                        candidates.append(
                            (
                                gain,
                                Rule(tuple(conditions), len(labels), int(labels.sum())),
                            )
                        )
            if not candidates:
                return cls(tuple(rules))
            rules.append(max(candidates)[1])
            uncovered &= ~_evaluate_conditions(rules[-1].conditions, features)

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return a column with the text of each row's first matching rule, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _evaluate_conditions(rule.conditions, features), str(rule)
            )
        return case_expr
