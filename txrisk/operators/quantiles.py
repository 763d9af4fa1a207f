"""Exact quantiles that, unlike Spark's ``percentile``, avoid collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from txrisk.operators.running import RunningSum, with_running_aggregates
from txrisk.session import materialize


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with its ``count`` and the counts ``below`` and ``above`` it.

    Nulls get their own row and count, but do not contribute to ``below`` or ``above``.
    """
    counts = materialize(df.groupBy(*keys, value_col).count())
    non_null_count = when(col(value_col).isNotNull(), col("count"))
    return with_running_aggregates(
        counts,
        keys,
        [value_col],
        below=RunningSum(non_null_count),
        above=RunningSum(non_null_count, backward=True),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`compute_distribution` output to the nearest-rank percentile for ``percent``."""
    cumulative_count = col("below") + col("count")
    return F.min(
        when(
            cumulative_count * 100 >= (cumulative_count + col("above")) * percent,
            col(value_col),
        )
    )


def count_where(condition: Column) -> Column:
    """Aggregate :func:`compute_distribution` output to the number of original rows that match ``condition``."""
    return F.sum(when(condition, col("count")).otherwise(0))
