"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column behind a predicate pushdown barrier so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the expressions it references, but not below a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once regardless of how often ``func`` references it."""
    return transform(array(expr), lambda x: func(x))[0]
