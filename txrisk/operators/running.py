"""Running sums and maxima that stay parallel under key skew.

A window partitioned by key processes each key in one task. Here the window covers one slice of a key, and its result
is combined with the subtotals of the preceding slices. Unsliced keys cost exactly one ordinary window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    isnull,
    lit,
)

from txrisk.functions.numeric import all_of
from txrisk.operators.skew import (
    SLICE_COLUMN,
    SlicedFrame,
    repartition_by_size,
    slice_hot_keys,
)
from txrisk.session import materialize


@dataclass(frozen=True, eq=False)
class RunningAggregate(ABC):
    """An aggregate of ``value`` over the preceding rows, excluding the current row.

    ``backward`` aggregates the following rows instead. ``within`` names columns that number contiguous segments of
    the sort order; the aggregate resets for each segment.
    """

    value: Column
    within: tuple[str, ...] = ()
    backward: bool = False

    @abstractmethod
    def aggregate(self, value: Column) -> Column:
        """Aggregate input values or partial results."""

    @abstractmethod
    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial results, either of which may be null."""

    def over(
        self,
        value: Column,
        keys: Sequence[str],
        order: Sequence[str],
        by_range: bool = False,
    ) -> Column:
        """Aggregate ``value`` over the preceding rows in ``order``. ``by_range`` uses a range frame to exclude ties."""
        direction = desc if self.backward else asc
        window = Window.partitionBy(*keys, *self.within).orderBy(*map(direction, order))
        frame = window.rangeBetween if by_range else window.rowsBetween
        return self.aggregate(value).over(frame(Window.unboundedPreceding, -1))


class RunningSum(RunningAggregate):
    """A running sum, which is zero for an empty window frame."""

    def aggregate(self, value: Column) -> Column:
        return F.sum(value)

    def combine(self, left: Column, right: Column) -> Column:
        return coalesce(left, lit(0)) + coalesce(right, lit(0))


class RunningMax(RunningAggregate):
    """A running maximum, null for an empty frame. Acts as ``lag`` on a struct that starts with the sort columns."""

    def aggregate(self, value: Column) -> Column:
        return F.max(value)

    def combine(self, left: Column, right: Column) -> Column:
        return greatest(left, right)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate. ``keys`` must be non-null and ``order`` unique within each key."""
    prepared, columns = build_running_columns(
        slice_hot_keys(rows, keys, order), aggregates
    )
    return prepared.withColumns(columns).select(*rows.columns, *aggregates)


def build_running_columns(
    sliced: SlicedFrame, aggregates: Mapping[str, RunningAggregate]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the rows, shuffled once, and window expressions that compute the aggregates over them."""
    rows, partition_keys = sliced.rows, sliced.group
    initial_values = dict.fromkeys(aggregates, lit(None))
    if sliced.is_heavy is not None:
        rows = _with_cross_slice_aggregates(sliced, aggregates)
        initial_values = {name: col(f"_carried_{name}") for name in aggregates}
    columns = {
        name: agg.combine(
            agg.over(agg.value, partition_keys, sliced.order), initial_values[name]
        )
        for name, agg in aggregates.items()
    }
    return (
        repartition_by_size(rows, partition_keys, sliced.size)
        if partition_keys
        else rows
    ), columns


def _with_cross_slice_aggregates(
    sliced: SlicedFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Join each hot key's rows to the aggregates of its preceding slices (following slices if ``backward``)."""
    segment_columns = dict.fromkeys(
        name for agg in aggregates.values() for name in agg.within
    )
    by_segment = sliced.rows.filter(sliced.is_heavy).groupBy(
        *sliced.group, *segment_columns
    )
    subtotals = materialize(
        by_segment.agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )

    rows = sliced.rows
    for within in dict.fromkeys(agg.within for agg in aggregates.values()):
        segment_aggs = {
            name: agg for name, agg in aggregates.items() if agg.within == within
        }
        join_keys = [*sliced.group, *within]
        partials = subtotals.groupBy(*join_keys).agg(
            *(
                agg.aggregate(col(name)).alias(name)
                for name, agg in segment_aggs.items()
            )
        )
        cross_slice_columns = {
            f"_carried_{name}": agg.over(
                col(name), sliced.keys, [SLICE_COLUMN], by_range=True
            )
            for name, agg in segment_aggs.items()
        }
        # Only a slice's first and last segments can span other slices, so at most two rows per slice remain.
        initial_values = (
            partials.withColumns(cross_slice_columns)
            .drop(*segment_aggs)
            .filter(~all_of(map(isnull, cross_slice_columns)))
        )
        rows = rows.join(broadcast(initial_values), join_keys, "left")
    return rows
