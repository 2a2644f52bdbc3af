"""Scalar expressions with explicit handling of null, NaN and infinity."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    from_json,
    greatest,
    least,
    lit,
    log,
    log1p,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def constant(value: Any, data_type: DataType | str) -> Column:
    """Build an arbitrarily nested array or struct literal, passed to Spark as JSON to avoid a call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinity, and null for null."""
    # Spark orders NaN above infinity, and both comparisons support Parquet predicate pushdown.
    return (as_column(value) > float("-inf")) & (as_column(value) < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value).cast("double"))


def fill_null(value: Column | str, default: Any) -> Column:
    return coalesce(as_column(value), lit(default))


def differs(value: Column | str, other: Any) -> Column:
    """Test for null-safe inequality: null differs from any non-null value."""
    return ~as_column(value).eqNullSafe(other)


def is_true_text(text: Column | str) -> Column:
    """Return true for the string 'True' and false for anything else, including null."""
    return as_column(text).eqNullSafe("True")


def clip(value: Column | str, low: Any = None, high: Any = None) -> Column:
    """Clip a value to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = as_column(value)
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def integer_divide(count: Column | str, divisor: int) -> Column:
    """Divide a non-negative count using integer division, which is exact over the full 64-bit range."""
    return call_function(
        "div", as_column(count).cast("bigint"), lit(divisor).cast("bigint")
    )


def safe_log(value: Column | str) -> Column:
    """Return the natural logarithm of a finite, positive value, or null otherwise."""
    return log(finite_or_null(value))


def safe_log1p(value: Column | str) -> Column:
    """Return ln(1 + value) with negative values clipped to 0, or null if the value is not finite."""
    return log1p(clip(finite_or_null(value), low=0.0))


def sanitize_weight(weight: Column | str) -> Column:
    """Return the weight if it is finite and positive, or 1 otherwise."""
    return when(finite_or_null(weight) > 0, as_column(weight).cast("double")).otherwise(
        1.0
    )


def parse_number(text: Column | str) -> Column:
    """Parse a plain decimal string as a double, allowing surrounding spaces. Return null for any other input."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def shuffle_key(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a pseudo-random 64-bit integer that is deterministic across reruns and task retries."""
    return xxhash64(lit(seed), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform pseudo-random value in [0, 1) determined by the seed and keys."""
    return shiftrightunsigned(shuffle_key(seed, *keys), 11) / float(2**53)
