"""Numeric checks and helpers. Spark orders NaN above all other values, so a lower bound alone does not exclude it."""

from __future__ import annotations

import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, try_divide, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning Columns unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND; true if there are no conditions."""
    return reduce(operator.and_, conditions, lit(True))


def is_finite(value: Column | str) -> Column:
    """Return true if finite, false for NaN or infinity, and null for null. Supports Parquet predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column | str) -> Column:
    """Return ``value`` if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def is_probability(value: Column | str) -> Column:
    """Check whether ``value`` is between 0 and 1, inclusive."""
    return as_column(value).between(0.0, 1.0)


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float | None = None
) -> Column:
    """Return ``numerator / denominator``, or ``default`` if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(default).cast("double"))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning zero instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))
