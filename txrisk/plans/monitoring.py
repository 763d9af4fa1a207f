"""Queries that monitor the health of the queue, the job and the hosted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import (
    archive_reports,
    dashboard,
    endpoint_health,
    incidents,
    queue_health,
)
from txrisk.sources.datasets import load


def operations_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four per-minute panels: publish rate, backlog, lag and validation failures."""
    metrics = dashboard.build_metric_panels(load(spark, data_dir, "metric_samples"))
    return metrics.unionByName(
        dashboard.build_failure_panel(load(spark, data_dir, "worker_logs"))
    )


def worker_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report worker count and CPU utilization by job and minute. A worker far above the mean suggests skew from a hot card."""
    return dashboard.build_cpu_panel(load(spark, data_dir, "metric_samples"))


def lag_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents where a job's lag exceeded 60 seconds for at least one minute."""
    lag_by_minute = incidents.compute_lag_by_minute(
        load(spark, data_dir, "metric_samples")
    )
    return incidents.find_sustained_breaches(
        lag_by_minute, "job_name", incidents.LAG_POLICY
    )


def backlog_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents where a subscription's backlog exceeded 10,000 messages for at least two minutes."""
    backlog_by_minute = incidents.compute_backlog_by_minute(
        load(spark, data_dir, "metric_samples")
    )
    return incidents.find_sustained_breaches(
        backlog_by_minute, "subscription", incidents.BACKLOG_POLICY
    )


def fraud_volume_alert(
    spark: SparkSession, data_dir: str, limit: int = incidents.FRAUD_VOLUME_LIMIT
) -> DataFrame:
    """Find periods with more than ``limit`` flagged transactions per minute."""
    return incidents.find_fraud_surges(load(spark, data_dir, "tx_archive"), limit)


def scoring_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive write rate and the fraction of rows scored by the fallback rules for each minute."""
    return archive_reports.compute_write_rate(load(spark, data_dir, "tx_archive"))


def ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the publish rate for each minute."""
    return queue_health.publish_rate(load(spark, data_dir, "messages"))


def ingestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event-to-ingestion delay against the one-second target."""
    return queue_health.compute_daily_ingestion_delay(
        load(spark, data_dir, "transactions")
    )


def peak_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's peak one-second and one-minute throughput, to size the job for bursts."""
    return queue_health.compute_hourly_peaks(load(spark, data_dir, "transactions"))


def backlog_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and peak number of unacknowledged messages for each minute."""
    return queue_health.compute_backlog(_load_messages_with_acks(spark, data_dir))


def lag_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum lag between publishing and processing for each minute."""
    return queue_health.compute_max_lag(_load_messages_with_acks(spark, data_dir))


def latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily end-to-end latency percentiles and the fractions of messages within the limit and the target."""
    return queue_health.compute_daily_latency(_load_messages_with_acks(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile messages with acknowledgements to find missing, duplicate, premature and orphaned acks."""
    return queue_health.reconcile_acks(
        load(spark, data_dir, "messages"), load(spark, data_dir, "message_acks")
    )


def endpoint_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hosted model's hourly success rate and throttling against its availability target."""
    return endpoint_health.compute_hourly_availability(
        load(spark, data_dir, "endpoint_calls")
    )


def approx_endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hosted model's daily p50 and p99 latency and compare against its target."""
    return endpoint_health.estimate_daily_call_latency(
        load(spark, data_dir, "endpoint_calls")
    )


def _load_messages_with_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_health.join_earliest_acks(
        load(spark, data_dir, "messages"), load(spark, data_dir, "message_acks")
    )
