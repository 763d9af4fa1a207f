"""Queries that compute card features in batch or profile their input data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from txrisk.jobs.features import backfill
from txrisk.operators import arrival, deliveries, features
from txrisk.plans.scratch import create_scratch_table
from txrisk.schemas import CARD_FEATURES
from txrisk.sources.datasets import load_transactions
from txrisk.sources.layouts import CARD_STATES, FEATURES

CANDIDATE_WINDOWS = {"1m": 60, "1h": 3600, "24h": 86_400}
BACKFILL_DAY = date(2025, 3, 11)


def rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's trailing 10-minute count and spend for each transaction, in event-time order."""
    return features.with_trailing_spend(
        _load_usable_transactions(spark, data_dir)
    ).select("seq", "card_id", "event_ts", "tx_count_10m", "tx_sum_10m")


def multi_window_spend(
    spark: SparkSession, data_dir: str, windows: Mapping[str, int] = CANDIDATE_WINDOWS
) -> DataFrame:
    """Compute candidate count and spend features over trailing ``windows``, with durations in seconds."""
    transactions = _load_usable_transactions(spark, data_dir)
    columns_to_drop = (name for name in transactions.columns if name != "seq")
    return features.with_trailing_spend(transactions, windows).drop(*columns_to_drop)


def travel_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, elapsed time and speed since each card's previous transaction, and flag impossible travel."""
    return features.with_travel_features(
        _load_usable_transactions(spark, data_dir)
    ).select("seq", "card_id", *features.TRAVEL_COLUMNS)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's feature vector for each transaction."""
    features_df = features.with_card_features(
        _load_usable_transactions(spark, data_dir)
    )
    return features_df.select(
        "seq",
        "transaction_id",
        array(*features.model_input_columns()).alias("features"),
    )


def replay_arrival_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the streaming job's features in batch for each transaction, including late arrivals."""
    input_df = _load_usable_transactions(spark, data_dir).select(
        *features.FEATURE_INPUT_COLUMNS
    )
    return arrival.with_arrival_features(input_df).select(
        "seq", "card_id", *CARD_FEATURES.names
    )


def order_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions whose online and offline features differ, and whether the decision changes."""
    return deliveries.find_online_offline_skew(
        _load_usable_transactions(spark, data_dir)
    )


def backfill_features(
    spark: SparkSession, data_dir: str, day: date = BACKFILL_DAY
) -> DataFrame:
    """Run ``backfill`` for one day of the feature table and return that day's rows."""
    table = create_scratch_table(spark, FEATURES)
    backfill(load_transactions(spark, data_dir), table, day, day)
    return table.read(table.files([day])).select(
        "seq", "event_date", "card_id", *CARD_FEATURES.names
    )


def card_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each card's final state to a table that can bootstrap a stream."""
    return create_scratch_table(
        spark,
        CARD_STATES,
        arrival.build_card_states(_load_usable_transactions(spark, data_dir)),
    ).read()


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how far out of order transactions arrive, to help set the allowed lateness."""
    return deliveries.profile_lateness(load_transactions(spark, data_dir))


def heavy_hitter_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards that account for at least 1% of transactions."""
    return deliveries.find_hot_cards(load_transactions(spark, data_dir))


def _load_usable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.filter_usable(load_transactions(spark, data_dir))
