"""Per-card features in event-time order: trailing spend and travel since the previous transaction.

A card's rows are ordered by ``event_ts``, then ``seq``. All features use built-in Spark functions with a single
shuffle, and run in time linear in the row count regardless of how many rows share a window.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, unix_micros, when

from txrisk.functions import geo
from txrisk.functions.clock import SECOND, period_index
from txrisk.functions.money import nano_units, round_to_cents, whole_units
from txrisk.functions.numeric import all_of, is_finite
from txrisk.operators.running import (
    RunningAggregate,
    RunningMax,
    RunningSum,
    build_running_columns,
    with_running_aggregates,
)
from txrisk.operators.skew import slice_hot_keys
from txrisk.schemas import CARD_FEATURES, MODEL_INPUT

SPEND_WINDOW_S = 600
SPEND_WINDOWS = {"10m": SPEND_WINDOW_S}
FEATURE_INPUT_COLUMNS = (
    "seq",
    "card_id",
    "event_ts",
    "amount",
    "location_latitude",
    "location_longitude",
)
SPEND_COMPONENTS = ("_rows", "_wholes", "_nanos")
TRAVEL_COLUMNS = (
    "prev_seq",
    "distance_km",
    "elapsed_s",
    "speed_kmh",
    "impossible_travel",
)


def is_usable() -> Column:
    """Return whether a transaction has all required feature inputs. It need not satisfy the message contract."""
    has_finite_values = all_of(
        map(is_finite, ("amount", "location_latitude", "location_longitude"))
    )
    return col("card_id").isNotNull() & col("event_ts").isNotNull() & has_finite_values


def filter_usable(transactions: DataFrame) -> DataFrame:
    """Keep transactions with all required feature inputs. The functions below assume this filter has been applied."""
    return transactions.filter(is_usable())


def has_model_input() -> Column:
    """Return whether all four model features are finite numbers."""
    return all_of(map(is_finite, MODEL_INPUT.names))


def model_input_columns() -> list[Column]:
    """Return the model features as doubles, in the order used by both training and scoring."""
    return [col(name).cast("double") for name in MODEL_INPUT.names]


def with_card_features(transactions: DataFrame) -> DataFrame:
    """Add ``tx_count_10m``, ``tx_sum_10m`` and ``impossible_travel``."""
    with_spend = _sum_trailing_windows(
        transactions, SPEND_WINDOWS, _previous=RunningMax(location_event())
    )
    flagged = with_spend.withColumn(
        "impossible_travel", travel_columns(col("_previous"))["impossible_travel"]
    )
    return flagged.select(*transactions.columns, *CARD_FEATURES.names)


def with_trailing_spend(
    transactions: DataFrame, windows: Mapping[str, int] = SPEND_WINDOWS
) -> DataFrame:
    """Add ``tx_count_NAME`` and ``tx_sum_NAME`` for each named window length in seconds.

    A window includes the current row and the card's preceding rows that are at most one window length older.
    """
    feature_names = [
        f"tx_{metric}_{name}" for name in windows for metric in ("count", "sum")
    ]
    return _sum_trailing_windows(transactions, windows).select(
        *transactions.columns, *feature_names
    )


def with_travel_features(transactions: DataFrame) -> DataFrame:
    """Add the distance, elapsed time and speed since the card's previous transaction, and an impossible-travel flag."""
    with_micros = transactions.withColumn("_at", unix_micros("event_ts"))
    with_previous = with_running_aggregates(
        with_micros, ["card_id"], ["_at", "seq"], _previous=RunningMax(location_event())
    )
    return with_previous.withColumns(travel_columns(col("_previous"))).select(
        *transactions.columns, *TRAVEL_COLUMNS
    )


def spend_components() -> dict[str, Column]:
    """Split a transaction's contribution to a window into ``SPEND_COMPONENTS``, which sum without rounding error."""
    return dict(
        zip(
            SPEND_COMPONENTS,
            (lit(1.0), whole_units("amount"), nano_units("amount")),
            strict=True,
        )
    )


def spend_columns(
    sums: Mapping[str, Column], window_name: str = "10m"
) -> dict[str, Column]:
    """Build a window's count and spend columns from the sums of its :func:`spend_components`."""
    return {
        f"tx_count_{window_name}": sums["_rows"].cast("long"),
        f"tx_sum_{window_name}": round_to_cents(sums["_wholes"], sums["_nanos"]),
    }


def location_event() -> Column:
    """Return a transaction's time and location as a struct that sorts in event-time order."""
    coordinates = col("location_latitude").alias("latitude"), col(
        "location_longitude"
    ).alias("longitude")
    return when(
        col("event_ts").isNotNull(),
        struct(unix_micros("event_ts").alias("at"), "seq", *coordinates),
    )


def travel_columns(previous: Column) -> dict[str, Column]:
    """Build the ``TRAVEL_COLUMNS`` between a previous :func:`location_event` and the current row."""
    coordinates = col("location_latitude"), col("location_longitude")
    distance = geo.haversine_km(
        previous["latitude"], previous["longitude"], *coordinates
    )
    elapsed = F.abs(unix_micros("event_ts") - previous["at"]) / SECOND
    speed = geo.speed_kmh(distance, elapsed)
    is_impossible = geo.impossible_travel(distance, elapsed)
    return dict(
        zip(
            TRAVEL_COLUMNS,
            (previous["seq"], distance, elapsed, speed, is_impossible),
            strict=True,
        )
    )


def _sum_trailing_windows(
    transactions: DataFrame,
    windows: Mapping[str, int],
    **extra_aggregates: RunningAggregate,
) -> DataFrame:
    """Compute trailing window sums from two running totals, avoiding re-aggregation of overlapping frames.

    Time is split into blocks of one window length, so each window is a prefix of the row's own block plus a suffix
    of the previous block. To get the suffix, every row is copied and shifted forward by one window length: the copies
    that follow a row in its block are the previous block's rows that fall within its window. No subtraction is used,
    so an extreme amount cannot cause precision loss in windows that do not contain it.
    """
    lengths = {name: seconds * SECOND for name, seconds in windows.items()}
    if not lengths or min(lengths.values()) <= 0:
        raise ValueError("give at least one window, and only positive lengths")
    delay = col("_delay")
    all_delays = lit(sorted({0, *lengths.values()}))

    def with_shifted_copies(df: DataFrame, delays: Column) -> DataFrame:
        shifted_time = col("_event_at") + delay
        columns_to_null = (
            name
            for name in transactions.columns
            if name not in ("card_id", "seq", "amount")
        )
        return df.withColumn("_delay", explode(delays)).withColumns(
            {
                "_at": shifted_time,
                **{
                    f"_block_{name}": period_index(shifted_time, length)
                    for name, length in lengths.items()
                },
                **{name: when(delay == 0, col(name)) for name in columns_to_null},
            }
        )

    components = spend_components()
    prefix_sums, suffix_sums = {}, {}
    for name, length in lengths.items():
        block_keys = (f"_block_{name}",)
        for component, value in components.items():
            prefix_sums[f"_earlier{component}_{name}"] = RunningSum(
                when(delay == 0, value), block_keys
            )
            suffix_sums[f"_echo{component}_{name}"] = RunningSum(
                when(delay == length, value), block_keys, backward=True
            )

    timeline = with_shifted_copies(
        transactions.withColumn("_event_at", unix_micros("event_ts")), all_delays
    )
    sliced = slice_hot_keys(timeline, ["card_id"], ["_at", "_delay", "seq"])
    # Only hot-key copies can land in a different partition from their source row. Create the rest after the shuffle.
    is_hot_key = lit(False) if sliced.is_heavy is None else sliced.is_heavy
    shuffle_input = replace(sliced, rows=sliced.rows.filter(is_hot_key | (delay == 0)))
    df, columns = build_running_columns(
        shuffle_input, suffix_sums | prefix_sums | extra_aggregates
    )
    df = with_shifted_copies(df, when(is_hot_key, array(delay)).otherwise(all_delays))

    for length in sorted(set(lengths.values())):
        suffix_sum_names = [
            f"_echo{component}_{name}"
            for name in lengths
            if lengths[name] == length
            for component in components
        ]
        df = df.withColumns({name: columns[name] for name in suffix_sum_names}).filter(
            delay != length
        )
    df = df.withColumns(
        {name: columns[name] for name in prefix_sums | extra_aggregates}
    )
    for name in windows:
        sums = {
            component: value
            + col(f"_earlier{component}_{name}")
            + col(f"_echo{component}_{name}")
            for component, value in components.items()
        }
        df = df.withColumns(spend_columns(sums, name))
    return df
