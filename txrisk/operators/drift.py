"""Profile feature distributions and measure drift between training and serving data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    isnull,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from txrisk.functions.clock import utc_date
from txrisk.functions.numeric import finite_or_null
from txrisk.operators.features import model_input_columns
from txrisk.operators.labels import has_valid_label
from txrisk.operators.quantiles import compute_distribution, percentile
from txrisk.schemas import MODEL_INPUT

# Inner edges of the drift bins, including the fallback rule thresholds. A value on an edge falls in the upper bin.
AMOUNT_BIN_EDGES = (10, 25, 50, 100, 300, 1000)
BIN_EDGES = {
    "amount": AMOUNT_BIN_EDGES,
    "tx_count_10m": (2, 3, 6),
    "tx_sum_10m": AMOUNT_BIN_EDGES,
    "impossible_travel": (1,),
}
SMOOTHING = 0.5


def profile_by_label(examples: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact median of each feature's finite values, per label."""
    feature_cols = zip(MODEL_INPUT.names, model_input_columns(), strict=True)
    wide_df = examples.filter(has_valid_label()).select(
        "label", *(finite_or_null(value).alias(name) for name, value in feature_cols)
    )
    long_df = wide_df.unpivot("label", MODEL_INPUT.names, "feature", "value")
    group_keys = ["label", "feature"]
    stats_df = long_df.groupBy(*group_keys).agg(
        F.count("value").alias("value_count"),
        count_if(isnull("value")).alias("missing_count"),
        avg("value").alias("mean_value"),
        stddev_pop("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    medians_df = (
        compute_distribution(long_df, group_keys, "value")
        .groupBy(*group_keys)
        .agg(percentile("value", 50).alias("median_value"))
    )
    return stats_df.join(medians_df, group_keys).select(
        *stats_df.columns[:-1], "median_value", "max_value"
    )


def compute_daily_drift(
    archive: DataFrame,
    baseline: DataFrame,
    edges: Mapping[str, Sequence[float]] = BIN_EDGES,
) -> DataFrame:
    """Compute the population stability index (PSI) against ``baseline`` for each feature and event date."""
    histograms = [
        _bin_counts(feature, inner_edges).alias(feature)
        for feature, inner_edges in edges.items()
    ]
    baseline_histograms = baseline.agg(*histograms).first()
    daily_df = archive.groupBy(utc_date("event_ts").alias("event_date")).agg(
        *histograms
    )

    def build_psi_struct(feature: str) -> Column:
        counts = [
            col(feature)[index] for index in range(len(baseline_histograms[feature]))
        ]
        baseline_counts = baseline_histograms[feature]
        daily_total = sum(counts)
        baseline_total = sum(baseline_counts)
        smoothing_total = SMOOTHING * len(counts)
        shares = (
            (count + SMOOTHING) / (daily_total + smoothing_total) for count in counts
        )
        baseline_shares = (
            (count + SMOOTHING) / (baseline_total + smoothing_total)
            for count in baseline_counts
        )
        psi = sum(
            (actual - expected) * log(actual / expected)
            for actual, expected in zip(shares, baseline_shares, strict=True)
        )
        both_nonempty = (daily_total > 0) & lit(baseline_total > 0)
        return struct(
            lit(feature).alias("feature"),
            daily_total.alias("value_count"),
            when(both_nonempty, psi).alias("psi"),
        )

    return daily_df.select("event_date", inline(array(*map(build_psi_struct, edges))))


def _bin_counts(feature: str, inner_edges: Sequence[float]) -> Column:
    value = finite_or_null(feature)
    return array(
        *(
            count_if((value >= low) & (value < high))
            for low, high in pairwise([-inf, *inner_edges, inf])
        )
    )
