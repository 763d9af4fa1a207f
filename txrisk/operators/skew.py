"""Mitigate data skew so that no single key overloads a task.

A single purchasing card, placeholder id or duplicated record can account for a large share of a table. These helpers
detect such hot keys in a small sample and spread their rows over many tasks. Sampling only affects partitioning:
every row is processed, and results do not depend on which keys are detected.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from txrisk.functions.reuse import with_pushdown_barrier
from txrisk.session import cached

SLICE_ROWS_CONF_KEY = "spark.txrisk.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
SAMPLES_PER_SLICE = 16
HOT_KEY_THRESHOLD_SLICES = 2
ROWS_PER_TASK = 250_000

# These bound the data collected to the driver and shipped with tasks. A key outside the top MAX_HOT_KEYS is not split,
# and holds less than 1 / MAX_HOT_KEYS of the rows. Slices grow when more than MAX_CUTS of them would be needed.
MAX_HOT_KEYS = 20_000
MAX_CUTS = 2**17
MAX_SALTS = 4_096

SLICE_COLUMN = "_slice"
UNSLICED = -1


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target rows per slice. A key that fills more than ``HOT_KEY_THRESHOLD_SLICES`` slices is hot."""
    return int(spark.conf.get(SLICE_ROWS_CONF_KEY, str(DEFAULT_SLICE_ROWS)))


def sample_by_slice(rows: DataFrame) -> DataFrame:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice."""
    return rows.sample(_sample_fraction(rows.sparkSession), seed=0)


def compute_task_count(spark: SparkSession, size: int, rows_per_task: int) -> int:
    """Return the number of tasks needed for ``size`` rows, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(size / rows_per_task / cores))


def repartition_by_size(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition by ``keys``, targeting at most ``ROWS_PER_TASK`` rows per partition for ``size`` rows in total.

    Spark would size partitions by compressed input, which is a poor estimate of the memory a chain of sorts needs.
    """
    if size <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    return rows.repartition(
        compute_task_count(rows.sparkSession, size, ROWS_PER_TASK), *keys
    )


@dataclass(frozen=True, eq=False)
class SlicedFrame:
    """A DataFrame whose ``SLICE_COLUMN`` divides each hot key into contiguous ranges of ``order``.

    Within a key, the slice id is non-decreasing in sort order. Rows of all other keys have ``UNSLICED``. There are
    at most ``MAX_CUTS + MAX_HOT_KEYS`` (hot key, slice) pairs. If there are no hot keys, the column is absent and
    ``is_heavy`` is ``None``. ``size`` is the row count estimated from the sample.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_heavy: Column | None
    size: int

    @property
    def group(self) -> tuple[str, ...]:
        """The partition columns: the keys, plus the slice column if any key is hot."""
        return self.keys if self.is_heavy is None else (*self.keys, SLICE_COLUMN)


def slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SlicedFrame:
    """Split hot keys into slices of roughly equal size along the numeric columns in ``order``.

    Boundaries are based on row counts rather than time intervals, so even rows with the same timestamp can be split,
    provided that ``order`` distinguishes them. If ``keys`` is empty, the whole table is treated as one key.

    ``rows`` is read more than once, so materialize it first if it is expensive or non-deterministic.
    """
    sort_key = struct(_key_hash(keys).alias("_key"), *order)
    with cached(
        sample_by_slice(rows.select(sort_key.alias("place")).select("place.*"))
    ) as sample:
        hot_key_counts = _count_hot_keys(sample)
        size = round(sample.count() / _sample_fraction(rows.sparkSession))
        cuts = (
            _compute_slice_boundaries(sample, hot_key_counts, order)
            if hot_key_counts
            else []
        )
    if not cuts:
        return SlicedFrame(rows, tuple(keys), tuple(order), None, size)
    is_hot = _is_in_hashes(_key_hash_sql(keys), hot_key_counts)
    return SlicedFrame(
        _with_slice(rows, when(is_hot, sort_key), cuts),
        tuple(keys),
        tuple(order),
        is_hot,
        size,
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one or a few rows per key, salting the hot keys of ``rows``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The columns of ``rows`` come first.
    """
    lookup_columns = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in lookup.columns if name not in keys]
    )
    columns = [*rows.columns, *lookup_columns]
    hot_key_counts = _count_hot_keys(
        sample_by_slice(rows.select(_key_hash(keys).alias("_key")))
    )
    if not hot_key_counts:
        return rows.join(lookup, list(keys), how).select(*columns)
    salt_factor = min(max(hot_key_counts.values()) // SAMPLES_PER_SLICE, MAX_SALTS)
    num_salts = when(
        _is_in_hashes(_key_hash_sql(keys), hot_key_counts), salt_factor
    ).otherwise(1)
    # Exact duplicates have the same hash, so include the input partition id in the salt.
    salted = rows.withColumn(
        "_salt", pmod(F.hash(*rows.columns, spark_partition_id()), num_salts)
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).select(*columns)


def sort_balanced(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort globally, breaking ties by input partition id so that tied rows do not all go to one task."""
    return (
        rows.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, SAMPLES_PER_SLICE / get_rows_per_slice(spark))


def _key_hash(keys: Sequence[str]) -> Column:
    return expr(_key_hash_sql(keys))


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"


def _is_in_hashes(key_hash: str, hashes: Iterable[int]) -> Column:
    """Build an ``IN`` predicate in SQL, because ``isin`` would make one JVM call per value."""
    return expr(f"{key_hash} IN ({', '.join(f'{value}L' for value in hashes)})")


def _count_hot_keys(sample: DataFrame) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its sampled row count."""
    counts = (
        sample.groupBy("_key")
        .count()
        .filter(col("count") > HOT_KEY_THRESHOLD_SLICES * SAMPLES_PER_SLICE)
    )
    return dict(counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect())


def _compute_slice_boundaries(
    sample: DataFrame, hot_key_counts: dict[int, int], order: Sequence[str]
) -> list[dict]:
    """Return slice boundaries at evenly spaced ranks within each hot key, in ascending order."""
    fraction = min(
        1.0, 0.9 * MAX_CUTS * SAMPLES_PER_SLICE / sum(hot_key_counts.values())
    )
    row_number = F.row_number().over(Window.partitionBy("_key").orderBy(*order))
    ranked = (
        sample.filter(_is_in_hashes("_key", hot_key_counts))
        .sample(fraction, seed=0)
        .withColumn("_number", row_number)
    )
    cuts = ranked.filter(col("_number") % SAMPLES_PER_SLICE == 0).drop("_number")
    return [
        cut.asDict() for cut in cuts.orderBy("_key", *order).limit(MAX_CUTS).collect()
    ]


def _with_slice(rows: DataFrame, place: Column, cuts: list[dict]) -> DataFrame:
    """Add the slice id: the count of ``cuts`` at or before ``place``, by binary search with one projection per step."""
    search_df = rows.withColumns({"_place": place, "_rank": lit(0)})
    pivots_schema = ArrayType(search_df.schema["_place"].dataType)
    rank = col("_rank")
    for level in reversed(range(len(cuts).bit_length())):
        pivots = from_json(
            lit(json.dumps(cuts[2**level - 1 :: 2 ** (level + 1)])), pivots_schema
        )
        rank_bit = when(get(pivots, rank) <= col("_place"), 1).otherwise(0)
        search_df = search_df.withColumn("_rank", rank * 2 + rank_bit)
    slice_id = when(col("_place").isNotNull(), rank).otherwise(UNSLICED)
    return with_pushdown_barrier(search_df, SLICE_COLUMN, slice_id).drop(
        "_place", "_rank"
    )
