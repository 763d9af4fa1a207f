"""Per-card features and state computed in arrival order, matching the streaming job.

Each incoming row permanently evicts rows more than ten minutes older (by event time) from its card's state, and is
then added to that state. A late row therefore sees rows with later event times, but not rows already evicted. Travel
is measured from the previous arrival. For a card whose rows arrive in event-time order, the results match
:mod:`txrisk.operators.features`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from txrisk.functions.clock import SECOND
from txrisk.operators.features import (
    SPEND_COMPONENTS,
    SPEND_WINDOW_S,
    travel_columns,
    spend_columns,
    spend_components,
    location_event,
)
from txrisk.operators.recall import (
    sum_covering_ranges,
    find_first_above,
    find_group_ends,
    recall,
)
from txrisk.operators.running import (
    RunningMax,
    RunningSum,
    build_running_columns,
    with_running_aggregates,
)
from txrisk.operators.skew import (
    SLICE_COLUMN,
    SlicedFrame,
    slice_hot_keys,
    get_rows_per_slice,
)
from txrisk.schemas import (
    BOOLEAN,
    CARD_FEATURES,
    CARD_HISTORY,
    DOUBLE,
    LONG,
    build_schema,
)
from txrisk.session import materialize

STATE_RETENTION_US = SPEND_WINDOW_S * SECOND
SLICES_PER_STEP = 8
MAX_TIMESTAMP_US = 2**63 - 1

SLICE_SUMS_SCHEMA = build_schema(
    **{f"_sum{component}": DOUBLE for component in SPEND_COMPONENTS},
    _outlasts_slice=BOOLEAN,
)
CARRIED_STATE_SCHEMA = build_schema(
    **{f"_memory{component}": DOUBLE for component in SPEND_COMPONENTS}
)


def with_arrival_features(
    transactions: DataFrame, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Add ``prev_seq`` and card features to valid transactions. The numeric ``order`` columns define arrival order."""
    components_df = transactions.withColumns(
        {"_at": unix_micros("event_ts"), **spend_components()}
    )
    sliced = slice_hot_keys(components_df, ["card_id"], order)
    previous_arrival = RunningMax(
        struct(struct(*order).alias("order"), location_event().alias("visit"))
    )
    df, running_cols = build_running_columns(sliced, {"previous": previous_arrival})

    slice_window = (
        Window.partitionBy(*sliced.group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    df = df.withColumns(
        {
            "_previous": running_cols["previous"]["visit"],
            "_starts_slice": row_number().over(slice_window) == 1,
            "_newest": F.max("_at").over(slice_window),
        }
    )
    travel_cols = travel_columns(col("_previous"))
    df = df.withColumns(
        {name: travel_cols[name] for name in ("prev_seq", "impossible_travel")}
    ).drop("_previous")

    if sliced.is_heavy is None:
        sums_df = _sum_within_slices(df, sliced)
    else:
        hot_cards_df = materialize(
            _sum_within_slices(df.where(sliced.is_heavy), sliced)
        )
        sums_df = _sum_within_slices(df.where(~sliced.is_heavy), sliced).union(
            _sum_across_slices(hot_cards_df)
        )
    spend_cols = spend_columns(
        {component: col(f"_sum{component}") for component in SPEND_COMPONENTS}
    )
    return sums_df.withColumns(spend_cols).select(
        *transactions.columns, "prev_seq", *CARD_FEATURES.names
    )


def get_retained_transactions(
    transactions: DataFrame, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Filter valid transactions to those retained in card state. ``is_last`` marks each card's last arrival."""
    event_time_us = unix_micros("event_ts")
    running_df = with_running_aggregates(
        transactions,
        ["card_id"],
        order,
        _newest_after=RunningMax(event_time_us, backward=True),
    )
    marked_df = running_df.withColumn("is_last", col("_newest_after").isNull())
    return marked_df.where(
        col("is_last") | (col("_newest_after") <= event_time_us + STATE_RETENTION_US)
    ).drop("_newest_after")


def build_card_states(transactions: DataFrame) -> DataFrame:
    """Build one state row per card: its retained timestamps and amounts in arrival order, and its last location."""
    entry = struct("seq", unix_micros("event_ts").alias("at"), "amount")
    cards_df = (
        get_retained_transactions(transactions)
        .groupBy("card_id")
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            F.max(when(col("is_last"), location_event())).alias("last"),
        )
    )
    return cards_df.select(
        "card_id",
        col("entries.at").alias("times"),
        col("entries.amount").alias("amounts"),
        col("last.latitude").alias("last_lat"),
        col("last.longitude").alias("last_lon"),
        col("last.at").alias("last_time"),
    )


def explode_card_states(states: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_card_states` into ``CARD_HISTORY`` rows for a stream's initial state."""
    entries_df = states.select(
        "card_id",
        "last_lat",
        "last_lon",
        size("times").alias("size"),
        "times",
        "amounts",
    )
    entries_df = entries_df.select(
        "*", posexplode(arrays_zip("times", "amounts")).alias("position", "entry")
    )
    return entries_df.select(
        "card_id",
        timestamp_micros("entry.times").alias("event_ts"),
        col("entry.amounts").alias("amount"),
        col("last_lat").alias("location_latitude"),
        col("last_lon").alias("location_longitude"),
        (col("position") == col("size") - 1).alias("is_last"),
    )


def build_state_from_archive(archive: DataFrame) -> DataFrame:
    """Rebuild ``CARD_HISTORY`` state from valid archived rows in processing order."""
    # The archive has no unique key. The source partition id breaks ties so that many duplicates can still be sliced.
    history_df = archive.select(
        *CARD_HISTORY.names[:-1],
        unix_micros("processed_timestamp").alias("_written"),
        unix_micros("event_ts").alias("_at"),
        spark_partition_id().alias("_origin"),
    )
    order = ["_written", "_at", "location_latitude", "location_longitude", "_origin"]
    return get_retained_transactions(materialize(history_df), order).select(
        *CARD_HISTORY.names
    )


def _sum_within_slices(df: DataFrame, sliced: SlicedFrame) -> DataFrame:
    """For each row, sum the retained state from its own slice. Flag rows still retained at the end of the slice."""
    sum_partition = partial(
        _sum_partition_slices,
        rows_per_step=SLICES_PER_STEP * get_rows_per_slice(df.sparkSession),
    )
    return df.sortWithinPartitions(*sliced.group, *sliced.order).mapInArrow(
        sum_partition, build_schema(df.schema, SLICE_SUMS_SCHEMA)
    )


def _sum_partition_slices(
    batches: Iterator[pa.RecordBatch], rows_per_step: int
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_slice(batches, rows_per_step):
        is_slice_start, timestamps, *components = (
            table[name].to_numpy()
            for name in ("_starts_slice", "_at", *SPEND_COMPONENTS)
        )
        sums, is_retained = recall(
            is_slice_start, timestamps, STATE_RETENTION_US, components
        )
        for name, values in zip(
            SLICE_SUMS_SCHEMA.names, (*sums, is_retained), strict=True
        ):
            table = table.append_column(name, [values])
        yield from table.to_batches()


def _rebatch_by_slice(
    batches: Iterator[pa.RecordBatch], rows_per_step: int
) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables, flushing at a slice boundary once ``rows_per_step`` rows are buffered."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        slice_starts = np.flatnonzero(
            batch["_starts_slice"].to_numpy(zero_copy_only=False)
        )
        if len(slice_starts) and sum(map(len, buffer)) >= rows_per_step:
            yield pa.Table.from_batches([*buffer, batch.slice(0, slice_starts[0])])
            buffer = [batch.slice(slice_starts[0])]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sum_across_slices(df: DataFrame) -> DataFrame:
    """Add the unexpired state from a card's earlier slices to each row's sums.

    Carried state is retained until the running maximum event time in the row's slice exceeds its expiry. Ordering
    rows by that maximum and state entries by expiry therefore puts exactly the unexpired entries after each row.
    """
    # The number of slices is bounded, so they can be indexed on the driver and broadcast.
    slices = (
        df.groupBy("card_id", SLICE_COLUMN).agg(F.max("_at").alias("newest")).toArrow()
    )
    slices = slices.sort_by(
        [("card_id", "ascending"), (SLICE_COLUMN, "ascending")]
    ).to_pandas()
    slices["_number"] = slices.index
    slices["_card_end"] = find_group_ends(~slices["card_id"].duplicated().to_numpy())
    slice_index_df = df.sparkSession.createDataFrame(
        pa.Table.from_pandas(slices.drop(columns="newest"))
    )
    indexed_df = df.join(broadcast(slice_index_df), ["card_id", SLICE_COLUMN])

    carried_state_df = _compute_carried_state(
        indexed_df.where("_outlasts_slice"), slices["newest"].to_numpy()
    )
    timeline_df = indexed_df.withColumn("_is_memory", lit(0)).unionByName(
        materialize(carried_state_df).withColumn("_is_memory", lit(1)),
        allowMissingColumns=True,
    )
    carried_sums = {
        f"_ahead{component}": RunningSum(col(f"_memory{component}"), backward=True)
        for component in SPEND_COMPONENTS
    }
    running_df = with_running_aggregates(
        timeline_df, ["_number"], ["_newest", "_is_memory"], **carried_sums
    ).where("_is_memory = 0")
    total_sums = {
        f"_sum{component}": col(f"_sum{component}") + col(f"_ahead{component}")
        for component in SPEND_COMPONENTS
    }
    return running_df.withColumns(total_sums).select(*df.columns)


def _compute_carried_state(
    retained_df: DataFrame, max_ts_by_slice: np.ndarray
) -> DataFrame:
    """Sum the state carried into each slice: one total for rows retained throughout, and one per expiry within it."""

    @pandas_udf("long")
    def find_expiry_slice(
        slice_index: pd.Series, card_end: pd.Series, expiry: pd.Series
    ) -> pd.Series:
        return pd.Series(
            find_first_above(
                max_ts_by_slice,
                slice_index.to_numpy() + 1,
                card_end.to_numpy(),
                expiry.to_numpy(),
            )
        )

    def sum_ranges_per_slice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        num_slices = len(max_ts_by_slice)
        totals = pd.DataFrame(
            0.0, pd.RangeIndex(num_slices, name="_number"), CARRIED_STATE_SCHEMA.names
        )
        for ranges in batches:
            for name in CARRIED_STATE_SCHEMA.names:
                totals[name] += sum_covering_ranges(
                    *(ranges[column].to_numpy() for column in ("first", "last", name)),
                    num_slices,
                )
        yield totals[totals["_memory_rows"] > 0].reset_index()

    sums = [F.sum(name).alias(name) for name in CARRIED_STATE_SCHEMA.names]
    expiry = col("_at") + STATE_RETENTION_US
    ranges_df = retained_df.select(
        (col("_number") + 1).alias("first"),
        find_expiry_slice("_number", "_card_end", expiry).alias("last"),
        expiry.alias("_newest"),
        "_card_end",
        *(
            col(component).alias(f"_memory{component}")
            for component in SPEND_COMPONENTS
        ),
    )
    expiring_df = (
        ranges_df.where("last < _card_end")
        .groupBy(col("last").alias("_number"), "_newest")
        .agg(*sums)
    )
    range_sums_df = ranges_df.where("first < last").groupBy("first", "last").agg(*sums)
    unexpired_df = range_sums_df.mapInPandas(
        sum_ranges_per_slice, build_schema(CARRIED_STATE_SCHEMA, _number=LONG)
    )
    return expiring_df.unionByName(
        unexpired_df.groupBy("_number")
        .agg(*sums)
        .withColumn("_newest", lit(MAX_TIMESTAMP_US))
    )
