"""Deduplication and diagnostics for queue deliveries: duplicates, out-of-order events and key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from txrisk.functions.clock import HOUR, MINUTE
from txrisk.functions.numeric import safe_divide, total
from txrisk.operators.arrival import with_arrival_features
from txrisk.operators.features import FEATURE_INPUT_COLUMNS, with_card_features
from txrisk.operators.running import RunningMax, with_running_aggregates
from txrisk.operators.scoring import with_scores

CONTENT_COLUMNS = ("event_ts", "card_id", "amount", "merchant_id")

# Upper bounds of the lateness buckets. Impossible travel cannot trigger after 26 hours, so older state is irrelevant.
LATENESS_LIMITS = {
    "in_order": 0,
    "up_to_1m": MINUTE,
    "up_to_10m": 10 * MINUTE,
    "up_to_1h": HOUR,
    "up_to_26h": 26 * HOUR,
}
OVERFLOW_BUCKET = "longer"


def deduplicate_keep_first(transactions: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``seq`` for each transaction id. Rows with a null id are all kept."""
    first_row = min_by(struct(*transactions.columns), "seq")
    return (
        transactions.groupBy(*_dedup_keys()).agg(first_row.alias("row")).select("row.*")
    )


def deduplicate_keep_last(transactions: DataFrame) -> DataFrame:
    """Keep the row with the highest ``seq`` for each transaction id, so that corrections replace earlier rows."""
    last_row = max_by(struct(*transactions.columns), "seq")
    return (
        transactions.groupBy(*_dedup_keys()).agg(last_row.alias("row")).select("row.*")
    )


def count_deliveries(transactions: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_keep_first`, but add per-id counts of ``deliveries`` and content ``variants``."""
    variants_df = transactions.groupBy(*_dedup_keys(), *CONTENT_COLUMNS).agg(
        min_by(struct(*transactions.columns), "seq").alias("row"),
        count("*").alias("deliveries"),
    )
    counts_df = variants_df.groupBy("transaction_id", "_anonymous").agg(
        min_by("row", "row.seq").alias("row"),
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("variants"),
    )
    return counts_df.select("row.*", "deliveries", "variants")


def profile_lateness(transactions: DataFrame) -> DataFrame:
    """Count rows and cards per lateness bucket, measuring lateness from the card's maximum event time so far."""
    events_df = transactions.select(
        "card_id", "seq", unix_micros("event_ts").alias("at")
    ).dropna()
    running_df = with_running_aggregates(
        events_df, ["card_id"], ["seq"], newest=RunningMax(col("at"))
    )
    lateness = coalesce(col("newest") - col("at"), lit(0))
    bucket = coalesce(
        *(when(lateness <= limit, name) for name, limit in LATENESS_LIMITS.items()),
        lit(OVERFLOW_BUCKET),
    )
    bucket_names = [*LATENESS_LIMITS, OVERFLOW_BUCKET]
    card_counts_df = (
        running_df.withColumn("bucket", bucket)
        .groupBy("card_id")
        .agg(
            count("*").alias("all"),
            *(count_if(col("bucket") == name).alias(name) for name in bucket_names),
        )
    )
    bucket_stats = (
        struct(
            lit(name).alias("bucket"),
            total(name).alias("row_count"),
            count_if(col(name) > 0).alias("card_count"),
            safe_divide(F.sum(name), F.sum("all"), 0.0).alias("row_share"),
        )
        for name in bucket_names
    )
    return card_counts_df.agg(array(*bucket_stats).alias("entries")).select(
        inline("entries")
    )


def find_online_offline_skew(transactions: DataFrame) -> DataFrame:
    """Compare online and offline features of valid transactions and return mismatches with both fraud decisions."""
    input_df = transactions.select(*FEATURE_INPUT_COLUMNS)
    metrics = {
        "count": "tx_count_10m",
        "sum": "tx_sum_10m",
        "travel": "impossible_travel",
        "flag": "is_fraud",
    }

    def score_with_prefix(prefix: str, features_df: DataFrame) -> DataFrame:
        prefixed_cols = (
            col(column).alias(f"{prefix}_{metric}")
            for metric, column in metrics.items()
        )
        return with_scores(features_df).select("seq", "card_id", *prefixed_cols)

    online_df = score_with_prefix("live", with_arrival_features(input_df))
    offline_df = score_with_prefix("batch", with_card_features(input_df))
    return (
        online_df.join(offline_df.drop("card_id"), "seq")
        .filter(
            "live_count != batch_count OR live_sum != batch_sum OR live_travel != batch_travel"
        )
        .select(
            "seq",
            "card_id",
            *(
                f"{prefix}_{metric}"
                for metric in metrics
                for prefix in ("live", "batch")
            ),
        )
    )


def find_hot_cards(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the cards that account for at least ``min_share`` of the rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. A second scan counts
    those candidates exactly, which avoids shuffling the full set of card ids.
    """
    cards_df = transactions.select("card_id").dropna()
    candidates = cards_df.freqItems(["card_id"], min_share / 2).first()[0]
    counts_df = cards_df.groupBy(
        when(col("card_id").isin(candidates), col("card_id")).alias("card_id")
    ).count()
    summary_df = counts_df.agg(
        collect_list(struct("card_id", col("count").alias("estimated_rows"))).alias(
            "candidates"
        ),
        F.sum("count").alias("total_rows"),
    )
    is_hot = col("card_id").isNotNull() & (
        col("estimated_rows") / col("total_rows") >= min_share
    )
    return summary_df.select(inline("candidates"), "total_rows").filter(is_hot)


def _dedup_keys() -> list[Column]:
    """Return keys that group by transaction id and put each row with a null id in its own group."""
    return [
        col("transaction_id"),
        when(col("transaction_id").isNull(), col("seq")).alias("_anonymous"),
    ]
