"""Service-level metrics for a hosted model endpoint, computed from deduplicated client call logs."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, percentile_approx

from txrisk.functions.clock import HOUR, period_start, utc_date
from txrisk.functions.numeric import is_finite

# SLO targets: successful calls per thousand, and p99 latency.
AVAILABILITY_PER_MILLE = 999
P99_TARGET_MS = 50
QUANTILE_ACCURACY = 10_000


def compute_hourly_availability(calls: DataFrame) -> DataFrame:
    """Compute hourly availability per model version, with counts of successful, throttled and no-response calls."""
    status = col("http_status")
    attempts_df = calls.select(
        "call_id",
        period_start("called_ts", HOUR).alias("hour_start"),
        "model_version",
        status,
    )
    call_count = count("*")
    success_count = count_if(status == HTTPStatus.OK.value)
    return (
        attempts_df.distinct()
        .groupBy("hour_start", "model_version")
        .agg(
            call_count.alias("calls"),
            success_count.alias("ok_calls"),
            count_if(status == HTTPStatus.TOO_MANY_REQUESTS.value).alias("throttled"),
            count_if(status.isNull()).alias("no_reply"),
            (success_count / call_count).alias("availability"),
            (success_count * 1000 >= call_count * AVAILABILITY_PER_MILLE).alias(
                "meets_target"
            ),
        )
    )


def estimate_daily_call_latency(calls: DataFrame) -> DataFrame:
    """Compute approximate p50 and p99 latency per model version and day."""
    valid_df = calls.filter(is_finite("latency_ms"))
    attempts_df = valid_df.select(
        "call_id",
        utc_date("called_ts").alias("call_date"),
        "model_version",
        "latency_ms",
    )
    quantiles = percentile_approx("latency_ms", [0.5, 0.99], QUANTILE_ACCURACY)
    return (
        attempts_df.distinct()
        .groupBy("call_date", "model_version")
        .agg(
            count("*").alias("calls"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p99_ms"),
            (quantiles[1] < P99_TARGET_MS).alias("meets_target"),
        )
    )
