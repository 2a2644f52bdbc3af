"""Loss functions and evaluation metrics as column expressions. Map-side aggregation lets them scale to any grouping.

Predictions are passed before targets. Division by zero returns null unless documented otherwise.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    exp,
    log,
    log1p,
    size,
    sqrt,
    try_divide,
    var_pop,
    when,
    zip_with,
)

from featurekiln.functions.arrays import dot, total
from featurekiln.functions.values import as_column, clip, fill_null

ColumnOrName = Column | str

# Probabilities are clipped to this minimum to avoid log(0).
MIN_PROBABILITY = 1e-15


def _error(prediction: ColumnOrName, target: ColumnOrName) -> Column:
    return as_column(prediction).cast("double") - as_column(target)


def weighted_mean(value: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    if weight is None:
        return avg(value)
    value = as_column(value)
    weight = as_column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def variance(value: ColumnOrName) -> Column:
    """Compute population variance. A constant column gives exactly 0, regardless of how partial aggregates merge."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))


def mse(
    prediction: ColumnOrName, target: ColumnOrName, weight: ColumnOrName | None = None
) -> Column:
    error = _error(prediction, target)
    return weighted_mean(error * error, weight)


def rmse(
    prediction: ColumnOrName, target: ColumnOrName, weight: ColumnOrName | None = None
) -> Column:
    return sqrt(mse(prediction, target, weight))


def r2(prediction: ColumnOrName, target: ColumnOrName) -> Column:
    """Compute the coefficient of determination (R-squared)."""
    return 1 - try_divide(mse(prediction, target), variance(target))


def rmsle(
    prediction: ColumnOrName, target: ColumnOrName, weight: ColumnOrName | None = None
) -> Column:
    """Compute the root mean squared logarithmic error, using ln(1 + value)."""
    return rmse(log1p(prediction), log1p(target), weight)


def rmspe(prediction: ColumnOrName, target: ColumnOrName) -> Column:
    """Compute the root mean squared percentage error, as a fraction, over positive targets."""
    relative_error = when(
        as_column(target) > 0, try_divide(_error(prediction, target), target)
    )
    return sqrt(avg(relative_error * relative_error))


def error_norm(prediction: ColumnOrName, target: ColumnOrName, p: float) -> Column:
    return F.pow(F.sum(F.pow(F.abs(_error(prediction, target)), p)), 1 / p)


def accuracy(prediction: ColumnOrName, target: ColumnOrName) -> Column:
    return avg((as_column(prediction) == as_column(target)).cast("int"))


def negative_log_likelihood(probability: ColumnOrName) -> Column:
    """Compute per-row negative log-likelihood from the probability assigned to the observed outcome."""
    return -log(clip(probability, low=MIN_PROBABILITY))


def binary_surprise(probability: ColumnOrName, target: ColumnOrName) -> Column:
    """Compute per-row binary cross-entropy from the positive-class probability and a 0/1 target."""
    probability = as_column(probability)
    return negative_log_likelihood(
        when(as_column(target) == 1, probability).otherwise(1 - probability)
    )


def cross_entropy(
    probabilities: ColumnOrName,
    targets: ColumnOrName,
    class_weights: ColumnOrName | None = None,
) -> Column:
    """Compute per-row cross-entropy between probability and target vectors, with optional class weights."""
    losses = zip_with(
        probabilities,
        targets,
        lambda probability, target: target * negative_log_likelihood(probability),
    )
    return total(losses) if class_weights is None else dot(losses, class_weights)


def log_loss(
    true_class_probability: ColumnOrName, weight: ColumnOrName | None = None
) -> Column:
    """Compute the mean log loss. Weights scale the losses, but the sum is still divided by the row count."""
    loss = negative_log_likelihood(true_class_probability)
    return avg(loss if weight is None else loss * as_column(weight))


def perplexity(mean_loss: ColumnOrName) -> Column:
    return exp(mean_loss)


class SetOverlap(NamedTuple):
    """True positive, predicted positive and actual positive counts, used to compute set-based metrics."""

    hits: Column
    predicted: Column
    actual: Column

    @classmethod
    def of_row(
        cls,
        probabilities: ColumnOrName,
        targets: ColumnOrName,
        threshold: Column | float = 0.5,
    ) -> SetOverlap:
        """Compute per-row counts against 0/1 targets. Probabilities strictly above ``threshold`` are positive."""
        true_positives = zip_with(
            probabilities,
            targets,
            lambda p, target: when(p > threshold, target).otherwise(0),
        )
        return cls(
            total(true_positives),
            size(F.filter(probabilities, lambda p: p > threshold)),
            total(targets),
        )

    def summed(self) -> SetOverlap:
        """Sum the counts across rows for micro-averaged metrics."""
        return SetOverlap(F.sum(self.hits), F.sum(self.predicted), F.sum(self.actual))

    def mistakes(self) -> Column:
        return self.predicted + self.actual - 2 * self.hits

    def precision(self, epsilon: float = 0.0) -> Column:
        return try_divide(self.hits, self.predicted + epsilon)

    def recall(self, epsilon: float = 0.0) -> Column:
        return try_divide(self.hits, self.actual + epsilon)

    def f_beta(self, beta: float = 1.0, epsilon: float = 0.0) -> Column:
        """Compute the F-beta score from precision and recall, adding ``epsilon`` to every denominator."""
        if beta <= 0:
            raise ValueError("beta must be positive.")
        precision = self.precision(epsilon)
        recall = self.recall(epsilon)
        return try_divide(
            (1 + beta**2) * precision * recall, beta**2 * precision + recall + epsilon
        )

    def f_beta_or_zero(self, beta: float = 1.0) -> Column:
        """Compute the F-beta score directly from the counts, returning 0 where it is undefined."""
        return fill_null(
            try_divide(
                (1 + beta**2) * self.hits, beta**2 * self.actual + self.predicted
            ),
            0.0,
        )

    def jaccard(self) -> Column:
        return try_divide(self.hits, self.predicted + self.actual - self.hits)

    def dice(self, smoothing: float = 0.0) -> Column:
        return try_divide(
            2 * self.hits + smoothing, self.predicted + self.actual + smoothing
        )
