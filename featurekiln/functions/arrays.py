"""Array column expressions: vector arithmetic, activations, ranking and padding. Indices are 0-based."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from numbers import Real

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_repeat,
    concat,
    exp,
    greatest,
    lit,
    log,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from featurekiln.functions.values import as_column, clip, constant, fill_null, is_finite

Vector = Column | str | Sequence[float]


def as_vector(values: Vector) -> Column:
    """Convert a column, column name or literal sequence of numbers to an array column."""
    if isinstance(values, (Column, str)):
        return as_column(values)
    return constant([float(value) for value in values], "array<double>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row for ``func``. Spark would re-evaluate it per element in a higher-order function."""
    return transform(array(value), func)[0]


def is_finite_vector(values: Column | str, length: int) -> Column:
    """Check whether an array contains exactly ``length`` elements, all finite."""
    # With no match, ``array_contains`` returns null if any element is null. Unlike ``forall``, this supports codegen.
    has_no_null = ~array_contains(values, lit(float("inf")).cast("float"))
    has_finite_bounds = is_finite(array_min(values)) & is_finite(array_max(values))
    return fill_null((size(values) == length) & has_no_null & has_finite_bounds, False)


def elementwise(
    left: Vector, op: Callable[[Column, Column], Column], right: Vector | float
) -> Column:
    """Apply ``op`` to two vectors element-wise. A scalar ``right`` is applied to every element."""
    if isinstance(right, Real):
        return transform(as_vector(left), lambda x: op(x, lit(right)))
    return zip_with(as_vector(left), as_vector(right), lambda x, y: op(x, y))


def total(values: Vector) -> Column:
    return aggregate(as_vector(values), lit(0.0), lambda acc, x: acc + x.cast("double"))


def dot(left: Vector, right: Vector) -> Column:
    return total(elementwise(left, lambda x, y: x.cast("double") * y, right))


def norm(values: Vector, p: float = 2) -> Column:
    return F.pow(
        total(transform(as_vector(values), lambda x: F.pow(F.abs(x), p))), 1 / p
    )


def l2_normalize(values: Vector) -> Column:
    """Scale a vector to unit L2 norm. Return null for a zero vector."""
    values = as_vector(values)
    return evaluate_once(
        norm(values),
        lambda l2_norm: when(l2_norm > 0, transform(values, lambda x: x / l2_norm)),
    )


def normalize(values: Vector, mean: Vector | float, std: Vector | float) -> Column:
    return elementwise(elementwise(values, operator.sub, mean), operator.truediv, std)


def denormalize(values: Vector, mean: Vector | float, std: Vector | float) -> Column:
    return elementwise(elementwise(values, operator.mul, std), operator.add, mean)


def argmax(values: Column | str) -> Column:
    """Return the index of the largest element, breaking ties by lowest index."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def top_k_indices(values: Column | str, k: int) -> Column:
    """Return the indices of the ``k`` largest elements, largest first, breaking ties by lowest index."""
    ranked = sort_array(
        transform(values, lambda x, index: struct(-x, index.alias("index")))
    )
    return F.slice(ranked, 1, k)["index"]


def sigmoid(score: Column | str) -> Column:
    return 1 / (1 + exp(-as_column(score)))


def scaled_sigmoid(score: Column | str, low: float, high: float) -> Column:
    """Apply a sigmoid and rescale the result to the range from ``low`` to ``high``."""
    return low + sigmoid(score) * (high - low)


def relu(score: Column | str) -> Column:
    return clip(score, low=0.0)


def log_softmax(logits: Column | str) -> Column:
    """Convert logits to log-probabilities, subtracting the maximum first to avoid overflow."""
    shifted = evaluate_once(
        array_max(logits), lambda max_logit: transform(logits, lambda x: x - max_logit)
    )

    def subtract_logsumexp(values: Column) -> Column:
        logsumexp = log(total(transform(values, exp)))
        return evaluate_once(
            logsumexp, lambda offset: transform(values, lambda x: x - offset)
        )

    return evaluate_once(shifted, subtract_logsumexp)


def softmax(logits: Column | str) -> Column:
    return transform(log_softmax(logits), exp)


def n_hot(indices: Column | str, length: int) -> Column:
    """Multi-hot encode ``indices`` as a vector of the given length, ignoring out-of-range indices."""
    zeros = array_repeat(lit(0), length)
    return transform(
        zeros,
        lambda _, index: fill_null(array_contains(indices, index), False).cast("int"),
    )


def pad_or_truncate(
    values: Column | str, length: Column | int, filler: int = 0, in_front: bool = True
) -> Column:
    """Pad or truncate an array to exactly ``length`` elements. Truncation keeps the trailing elements."""
    excess = size(values) - length
    truncated = F.slice(values, greatest(excess, lit(0)) + 1, length)
    padding = array_repeat(lit(filler), greatest(-excess, lit(0)))
    return concat(padding, truncated) if in_front else concat(truncated, padding)


def add_boundary_tokens(
    values: Column | str, first=None, last=None, backwards: bool = False
) -> Column:
    """Add optional start and end tokens to a sequence, reversing it first if ``backwards`` is set."""
    sequence = reverse(values) if backwards else as_column(values)
    prefix, suffix = (
        [] if token is None else [array(lit(token))] for token in (first, last)
    )
    return concat(*prefix, sequence, *suffix)
