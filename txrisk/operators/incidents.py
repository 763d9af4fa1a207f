"""Alerts on sustained threshold breaches.

Inputs are first aggregated to one value per key and minute, so the work per key is bounded by the time range
regardless of the number of samples or transactions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, unix_micros

from txrisk.functions.clock import (
    MINUTE,
    SECOND,
    micros_between,
    minute_start,
    add_micros,
    utc_date,
)
from txrisk.functions.numeric import is_finite

LAG_METRIC = "system_lag"
BACKLOG_METRIC = "undelivered_messages"


@dataclass(frozen=True)
class AlertPolicy:
    """Fire once a value has stayed strictly above ``limit`` for ``duration_s`` from the start of its first minute."""

    limit: float
    duration_s: int


# The limits are in seconds of lag, unacknowledged messages, and flagged transactions per minute, respectively.
LAG_POLICY = AlertPolicy(limit=60, duration_s=60)
BACKLOG_POLICY = AlertPolicy(limit=10_000, duration_s=120)
FRAUD_VOLUME_LIMIT = 2


def compute_lag_by_minute(samples: DataFrame) -> DataFrame:
    """Compute the maximum lag per job and minute as ``value``."""
    readings = filter_metric_readings(samples, LAG_METRIC).withColumnRenamed(
        "resource_name", "job_name"
    )
    return readings.groupBy("job_name", minute_start("sample_ts")).agg(
        F.max("reading").alias("value")
    )


def compute_backlog_by_minute(samples: DataFrame) -> DataFrame:
    """Compute the backlog per subscription and minute as ``value``, summing the mean of each time series."""
    readings = filter_metric_readings(samples, BACKLOG_METRIC).select(
        "sample_id",
        col("resource_name").alias("subscription"),
        "environment",
        "series",
        minute_start("sample_ts"),
        "reading",
    )
    by_series = readings.distinct().groupBy(
        "subscription", "environment", "series", "minute_start"
    )
    means = by_series.agg(avg("reading").alias("mean"))
    return means.groupBy("subscription", "minute_start").agg(
        F.sum("mean").alias("value")
    )


def find_sustained_breaches(
    minute_metrics: DataFrame, key: str, policy: AlertPolicy
) -> DataFrame:
    """Return one row per incident. A healthy or missing minute ends a breach, and one that is too short never fires."""
    duration = policy.duration_s * SECOND
    breaches = _merge_consecutive_minutes(
        minute_metrics.filter(col("value") > policy.limit), [key]
    )
    incidents = breaches.filter(
        micros_between("started_at", "ended_at") >= duration + MINUTE
    )
    return incidents.select(
        key,
        "started_at",
        add_micros("started_at", duration).alias("fired_at"),
        "ended_at",
        "peak",
    )


def find_fraud_surges(archive: DataFrame, limit: int = FRAUD_VOLUME_LIMIT) -> DataFrame:
    """Find runs of consecutive processing-time minutes that each have more than ``limit`` flagged transactions."""
    minute_counts = (
        archive.filter("is_fraud")
        .groupBy(minute_start("processed_timestamp"))
        .agg(count("*").alias("value"))
    )
    return _merge_consecutive_minutes(
        minute_counts.filter(col("value") > limit), []
    ).withColumnRenamed("total", "flagged_rows")


def filter_metric_readings(samples: DataFrame, metric: str) -> DataFrame:
    """Keep the samples of ``metric`` that have a finite reading."""
    return samples.filter((col("metric_type") == metric) & is_finite("reading"))


def _merge_consecutive_minutes(
    minute_metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge consecutive minutes into intervals, first within each day and then across day boundaries."""
    intervals = minute_metrics.select(
        *keys,
        utc_date("minute_start").alias("day"),
        col("minute_start").alias("started_at"),
        add_micros("minute_start", MINUTE).alias("ended_at"),
        col("value").alias("peak"),
        col("value").alias("total"),
    )
    return _merge_adjacent_intervals(
        _merge_adjacent_intervals(intervals, [*keys, "day"]), keys
    )


def _merge_adjacent_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent intervals (gaps and islands) by grouping on the cumulative gap time that precedes them."""
    cumulative_duration = F.sum(micros_between("started_at", "ended_at")).over(
        Window.partitionBy(*keys).orderBy("started_at")
    )
    runs = intervals.withColumn(
        "run", unix_micros("ended_at") - cumulative_duration
    ).groupBy(*keys, "run")
    return runs.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.max("peak").alias("peak"),
        F.sum("total").alias("total"),
    ).drop("run")
