"""Jobs that maintain the day-partitioned feature table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from txrisk.functions.clock import SECOND, timestamp_literal, add_micros
from txrisk.operators.features import (
    FEATURE_INPUT_COLUMNS,
    SPEND_WINDOW_S,
    filter_usable,
    with_card_features,
)
from txrisk.session import materialize, short_lived_scratch
from txrisk.sources.tables import Table
from txrisk.sources.writes import replace


def compute_features_for_days(
    transactions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute event-order features for a date range, matching the results of a full-table computation.

    The features only need a ten-minute lookback window and each card's last prior location, regardless of its age.
    Older rows are therefore reduced to one per card before the shuffle.
    """
    event_ts = col("event_ts")
    start = timestamp_literal(first_day)
    lookback_start = add_micros(start, -SPEND_WINDOW_S * SECOND)
    df = filter_usable(transactions)
    recent_df = df.filter(
        (event_ts >= lookback_start)
        & (event_ts < timestamp_literal(last_day + timedelta(days=1)))
    )
    latest_row = max_by(struct(*FEATURE_INPUT_COLUMNS), struct("event_ts", "seq"))
    last_seen_df = (
        df.filter(event_ts < lookback_start)
        .groupBy("card_id")
        .agg(latest_row.alias("row"))
        .select("row.*")
    )
    history_df = recent_df.unionByName(
        materialize(last_seen_df), allowMissingColumns=True
    )
    return with_card_features(history_df).filter(event_ts >= start)


@short_lived_scratch()
def backfill(
    transactions: DataFrame, features: Table, first_day: date, last_day: date
) -> None:
    """Recompute and overwrite only the partitions from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError("the last day lies before the first")
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    replace(
        features, compute_features_for_days(transactions, first_day, last_day), days
    )
