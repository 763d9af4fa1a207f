"""Sessionize each card's alerts into cases so that an attack is reviewed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    unix_micros,
    when,
)

from txrisk.functions.clock import SECOND, micros_between, period_index
from txrisk.functions.numeric import is_probability
from txrisk.operators.skew import salted_join

CASE_GAP_S = 600


def group_alerts_into_cases(archive: DataFrame, gap_s: int = CASE_GAP_S) -> DataFrame:
    """Return one row per case. An alert more than ``gap_s`` seconds after the card's previous one opens a new case.

    A card's alerts in the same ``gap_s``-wide time bucket always share a case. Sessionization therefore runs on
    buckets, of which even a hot card has only a few per hour, and the alerts are joined back afterwards.
    """
    gap_us = gap_s * SECOND
    alerts_df = archive.filter("is_fraud").select(
        "card_id",
        period_index(unix_micros("event_ts"), gap_us).alias("block"),
        "event_ts",
        "transaction_id",
        "merchant_id",
        "fraud_probability",
    )
    buckets_df = alerts_df.groupBy("card_id", "block").agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last")
    )
    card_window = Window.partitionBy("card_id").orderBy("block")
    is_same_case = coalesce(
        micros_between(lag("last").over(card_window), "first") <= gap_us, lit(False)
    )
    case_starts_df = buckets_df.withColumn("opening", when(~is_same_case, col("first")))
    case_lookup_df = case_starts_df.select(
        "card_id", "block", F.max("opening").over(card_window).alias("opened_at")
    )
    return (
        salted_join(alerts_df, case_lookup_df, ["card_id", "block"])
        .groupBy("card_id", "opened_at")
        .agg(
            F.max("event_ts").alias("closed_at"),
            count("*").alias("alerts"),
            count_distinct("transaction_id").alias("transaction_count"),
            count_distinct("merchant_id").alias("merchant_count"),
            F.max(
                when(is_probability("fraud_probability"), col("fraud_probability"))
            ).alias("top_probability"),
        )
    )
