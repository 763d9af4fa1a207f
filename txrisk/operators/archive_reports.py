"""Analytics and audit reports over the transaction archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from txrisk.functions.clock import minute_start, utc_date
from txrisk.functions.numeric import all_of, is_finite, is_probability, total
from txrisk.operators.features import has_model_input
from txrisk.operators.rules import FALLBACK_VERSION, rule_probability
from txrisk.operators.scoring import FRAUD_THRESHOLD
from txrisk.operators.skew import sort_balanced
from txrisk.schemas import CARD_FEATURES, MODEL_INPUT, SCORE

# 2^14 HyperLogLog registers keep the distinct count error within about 1 percent, using at most 16 kB.
SKETCH_BITS = 14


def compute_throughput(archive: DataFrame) -> DataFrame:
    """Return the total row count and the earliest and latest processing timestamps."""
    return archive.agg(
        count("*").alias("total_transactions"),
        F.min("processed_timestamp").alias("stream_start"),
        F.max("processed_timestamp").alias("stream_end"),
    )


def preview_features(archive: DataFrame, limit: int = 100) -> DataFrame:
    """Return the stored features of the first ``limit`` rows, ordered by card and then by descending event time."""
    sorted_df = archive.orderBy(
        "card_id", desc("event_ts"), "transaction_id", *MODEL_INPUT.names
    )
    return sorted_df.limit(limit).select("card_id", "event_ts", *MODEL_INPUT.names)


def get_flagged_transactions(archive: DataFrame) -> DataFrame:
    """Return flagged transactions with their features and scores, sorted by descending fraud probability."""
    flagged_df = archive.filter("is_fraud").select(
        "transaction_id", "card_id", *MODEL_INPUT.names, *SCORE.names
    )
    return sort_balanced(
        flagged_df, desc_nulls_last("fraud_probability"), "transaction_id"
    )


def compute_monthly_volume(archive: DataFrame) -> DataFrame:
    """Aggregate row counts, distinct cards, total spend and flagged spend by month and merchant category."""
    month = trunc(utc_date("event_ts"), "month").alias("month_start")
    return (
        archive.filter(is_finite("amount"))
        .groupBy(month, "merchant_category")
        .agg(
            count("*").alias("row_count"),
            count_distinct("card_id").alias("card_count"),
            F.sum("amount").alias("amount_sum"),
            count_if("is_fraud").alias("flagged_rows"),
            total(when(col("is_fraud"), col("amount"))).alias("flagged_amount"),
            (count_if("is_fraud") / count("*")).alias("flagged_share"),
        )
    )


def check_daily_integrity(
    archive: DataFrame, threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Count duplicates, missing values and scores inconsistent with the threshold or fallback rules, per day."""
    probability = col("fraud_probability")
    is_valid = is_probability(probability)
    is_fallback = (col("model_version") == FALLBACK_VERSION) & has_model_input()

    def count_rows_with_nulls(columns: list[str]) -> Column:
        return count_if(~all_of(col(name).isNotNull() for name in columns))

    return archive.groupBy(utc_date("event_ts").alias("event_date")).agg(
        count("*").alias("total_rows"),
        (count("*") - count_distinct("transaction_id")).alias("extra_copies"),
        count_rows_with_nulls(SCORE.names).alias("missing_score"),
        count_rows_with_nulls(CARD_FEATURES.names).alias("missing_features"),
        count_if(~is_valid).alias("bad_probability"),
        count_if(is_valid & (col("is_fraud") != (probability >= threshold))).alias(
            "wrong_decision"
        ),
        count_if(is_valid & is_fallback & (probability != rule_probability())).alias(
            "wrong_fallback"
        ),
    )


def compute_write_rate(archive: DataFrame) -> DataFrame:
    """Compute the write rate for each minute, with counts of fallback-scored and unscored rows."""
    row_count = count("*")
    fallback_count = count_if(col("model_version") == FALLBACK_VERSION)
    return archive.groupBy(minute_start("processed_timestamp")).agg(
        row_count.alias("row_count"),
        (row_count / 60).alias("rows_per_s"),
        fallback_count.alias("fallback_rows"),
        (fallback_count / row_count).alias("fallback_share"),
        count_if(isnull("fraud_probability")).alias("unscored_rows"),
    )


def estimate_active_cards(archive: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct cards by merging daily HyperLogLog sketches."""
    # Hash the card ids because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("card_id"), SKETCH_BITS)
    daily_df = archive.groupBy(utc_date("event_ts").alias("event_date")).agg(
        count("*").alias("row_count"), sketch.alias("sketch")
    )

    def estimate_rolling_cards(start_offset: int) -> Column:
        window = Window.orderBy(unix_date("event_date")).rangeBetween(start_offset, 0)
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return daily_df.select(
        "event_date",
        "row_count",
        hll_sketch_estimate("sketch").alias("cards_day"),
        estimate_rolling_cards(-6).alias("cards_7d"),
        estimate_rolling_cards(Window.unboundedPreceding).alias("cards_total"),
    )
