"""Deterministic stratified splits with exact class proportions.

Examples are ranked within their label by a seeded hash of their id, so neither row order nor file layout matters.
Only the examples at split boundaries are collected. The rest are assigned by comparison, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count_if,
    dense_rank,
    explode,
    inline,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from txrisk.functions.numeric import safe_divide
from txrisk.operators.labels import has_valid_label

# The fraction of examples held out for testing, and the random seed used throughout training.
TEST_FRACTION = 0.2
SEED = 42
BUCKET_BITS = 16


def with_split(
    examples: DataFrame,
    id_column: str = "example_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for ``test_fraction`` of each label, rounded to the nearest row, otherwise ``train``."""
    split_index = _split_index(
        examples, id_column, [Fraction(str(test_fraction))], seed
    )
    return examples.withColumn(
        "split", when(split_index == 0, "test").otherwise("train")
    )


def with_folds(
    examples: DataFrame, num_folds: int, id_column: str = "example_id", seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each label, fold sizes differ by at most one."""
    boundaries = [Fraction(index, num_folds) for index in range(1, num_folds)]
    return examples.withColumn(
        "fold", _split_index(examples, id_column, boundaries, seed)
    )


def compute_split_balance(examples: DataFrame) -> DataFrame:
    """Return the row count, fraud count and fraud percentage of the train and test splits."""

    def aggregate_split(name: str) -> Column:
        in_split = col("split") == name
        row_count = count_if(in_split)
        fraud_count = count_if(in_split & (col("label") == 1))
        return struct(
            lit(name).alias("split"),
            row_count.alias("row_count"),
            fraud_count.alias("fraud_rows"),
            safe_divide(fraud_count * 100, row_count).alias("fraud_pct"),
        )

    return examples.agg(
        array(aggregate_split("train"), aggregate_split("test")).alias("entries")
    ).select(inline("entries"))


def _split_index(
    examples: DataFrame, id_column: str, boundaries: Sequence[Fraction], seed: int
) -> Column:
    """Count the ``boundaries`` (fractions of a label's rows) that each example's rank exceeds. Ids must be unique."""
    id_hash = xxhash64(lit(seed), id_column)
    sort_key = struct(id_hash.alias("draw"), col(id_column).alias("id"))
    hashed = examples.filter(has_valid_label()).select(
        "label",
        shiftright(id_hash, 64 - BUCKET_BITS).alias("bucket"),
        sort_key.alias("ticket"),
    )

    label_window = Window.partitionBy("label")
    label_count = F.sum("count").over(label_window)
    offset = F.sum("count").over(label_window.orderBy("bucket")) - col("count")
    ranks = [
        call_function(
            "div",
            label_count * (2 * frac.numerator) + frac.denominator,
            lit(2 * frac.denominator),
        )
        + 1
        for frac in boundaries
    ]
    buckets = (
        hashed.groupBy("label", "bucket")
        .count()
        .withColumn("wanted", array(*(r - offset for r in ranks)))
    )
    # At most one row per label and boundary.
    boundary_buckets = buckets.withColumn("wanted", explode("wanted")).filter(
        col("wanted").between(1, col("count"))
    )

    rank = dense_rank().over(Window.partitionBy("label", "bucket").orderBy("ticket"))
    candidates = hashed.join(
        broadcast(boundary_buckets), ["label", "bucket"]
    ).withColumn("rank", rank)
    boundary_rows = (
        candidates.filter("rank = wanted")
        .select("label", "wanted", "ticket.*")
        .distinct()
        .collect()
    )

    id_type = examples.schema[id_column].dataType
    boundary_checks = (
        (col("label") == row.label)
        & (
            sort_key
            >= struct(
                lit(row.draw).cast("long").alias("draw"),
                lit(row.id).cast(id_type).alias("id"),
            )
        )
        for row in boundary_rows
    )
    return sum((check.cast("int") for check in boundary_checks), lit(0))
