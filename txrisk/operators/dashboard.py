"""Per-minute operations dashboard panels, built from platform metrics and worker logs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from txrisk.functions.clock import minute_start
from txrisk.functions.numeric import is_finite
from txrisk.operators.incidents import BACKLOG_METRIC, LAG_METRIC

CPU_METRIC = "cpu_utilization"
PANEL_BY_METRIC = {
    "publish_count": "publish_rate",
    BACKLOG_METRIC: "backlog",
    LAG_METRIC: "lag",
}

# Resource type and log phrases that identify a rejected message.
FAILURE_SOURCE = "stream_step"
FAILURE_PHRASES = ("Schema validation failed", "JSON decoding failed")

SERIES_KEYS = ("panel", "environment", "resource_name", "series")
SERIES_MINUTE_KEYS = (*SERIES_KEYS, "minute_start")
FAILURE_COUNT_KEYS = ("environment", "job_name", "minute_start")


def is_panel_metric() -> Column:
    """Return whether a sample is a finite reading of a panel metric."""
    return col("metric_type").isin(*PANEL_BY_METRIC) & is_finite("reading")


def panel_name() -> Column:
    """Map a sample's metric type to its panel name."""
    return coalesce(
        *(
            when(col("metric_type") == metric, panel)
            for metric, panel in PANEL_BY_METRIC.items()
        )
    )


def panel_value() -> Column:
    """Aggregate a minute's readings to messages published per second, mean backlog or maximum lag."""
    return (
        when(col("panel") == "publish_rate", F.sum("reading") / 60)
        .when(col("panel") == "backlog", avg("reading"))
        .otherwise(F.max("reading"))
        .alias("panel_value")
    )


def build_metric_panels(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and aggregate them to one data point per series and minute."""
    keyed_df = samples.withColumns(
        {"panel": panel_name(), "minute_start": minute_start("sample_ts")}
    )
    readings_df = (
        keyed_df.filter(is_panel_metric())
        .select("sample_id", *SERIES_MINUTE_KEYS, "reading")
        .distinct()
    )
    return readings_df.groupBy(*SERIES_MINUTE_KEYS).agg(panel_value())


def build_cpu_panel(samples: DataFrame) -> DataFrame:
    """Compute the worker count and the mean and maximum per-worker CPU utilization for each job and minute."""
    group_keys = "environment", "job_name", "minute_start"
    readings_df = samples.filter(
        (col("metric_type") == CPU_METRIC) & is_finite("reading")
    ).withColumns(
        {"job_name": col("resource_name"), "minute_start": minute_start("sample_ts")}
    )
    grouped_by_worker = (
        readings_df.select("sample_id", *group_keys, "series", "reading")
        .distinct()
        .groupBy(*group_keys, "series")
    )
    return (
        grouped_by_worker.agg(avg("reading").alias("cpu"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("workers"),
            avg("cpu").alias("cpu_mean"),
            F.max("cpu").alias("cpu_busiest"),
        )
    )


def count_failures(logs: DataFrame) -> DataFrame:
    """Count rejected messages per job and minute. Log entries are deduplicated, and matching ignores ASCII case."""
    failure_pattern = "(?i)" + "|".join(map(re.escape, FAILURE_PHRASES))
    failures_df = logs.filter(
        (col("resource_type") == FAILURE_SOURCE)
        & col("text_payload").rlike(failure_pattern)
    )
    job_name = coalesce("job_name", lit("")).alias("job_name")
    deduplicated_df = failures_df.select(
        "log_id", "environment", job_name, minute_start("log_ts")
    ).distinct()
    return deduplicated_df.groupBy(*FAILURE_COUNT_KEYS).agg(
        count("*").alias("failures")
    )


def build_failure_panel(logs: DataFrame) -> DataFrame:
    """Return the output of :func:`count_failures` in the metric panel schema."""
    return count_failures(logs).select(
        lit("validation_failures").alias("panel"),
        "environment",
        col("job_name").alias("resource_name"),
        lit("").alias("series"),
        "minute_start",
        col("failures").cast("double").alias("panel_value"),
    )
