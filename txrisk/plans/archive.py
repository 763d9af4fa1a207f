"""Queries that read the archive or maintain a date-partitioned copy of it."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit, zeroifnull

from txrisk.jobs import archive as jobs
from txrisk.models.scorers import predict_with_ensemble
from txrisk.models.trees import TreeEnsemble
from txrisk.operators import archive_reports
from txrisk.operators.cases import group_alerts_into_cases
from txrisk.operators.rings import find_card_rings
from txrisk.operators.skew import salted_join
from txrisk.plans.scoring import LATEST_MODEL
from txrisk.plans.scratch import create_scratch_table
from txrisk.schemas import ARCHIVE_ROW, SCORE
from txrisk.session import create_scratch_dir
from txrisk.sources.datasets import load, load_transactions
from txrisk.sources.layouts import (
    ALERTS,
    ALERTS_NAME,
    ARCHIVE,
    ARCHIVE_NAME,
    QUARANTINE,
    open_alerts,
    open_archive,
)
from txrisk.sources.tables import Table

SCAN_START = datetime(2025, 2, 27, 18, tzinfo=UTC)
SCAN_END = datetime(2025, 3, 2, 6, tzinfo=UTC)


def throughput_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived transaction count and the first and last processing timestamps."""
    return archive_reports.compute_throughput(load(spark, data_dir, "tx_archive"))


def feature_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored features of the first 100 archived rows, ordered by card and descending event time."""
    return archive_reports.preview_features(load(spark, data_dir, "tx_archive"))


def fraud_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flagged transactions with their features and scores, by descending fraud probability."""
    return archive_reports.get_flagged_transactions(load(spark, data_dir, "tx_archive"))


def monthly_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and flagged spend by month and merchant category."""
    return archive_reports.compute_monthly_volume(load(spark, data_dir, "tx_archive"))


def archive_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's duplicates, missing values and inconsistent scores per day."""
    return archive_reports.check_daily_integrity(load(spark, data_dir, "tx_archive"))


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct card counts, for sizing card state."""
    return archive_reports.estimate_active_cards(load(spark, data_dir, "tx_archive"))


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's alerts into one case per attack."""
    return group_alerts_into_cases(load(spark, data_dir, "tx_archive"))


def linked_card_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards whose flagged transactions are connected through shared devices."""
    return find_card_rings(load(spark, data_dir, "tx_archive"))


def scan_archive(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SCAN_START,
    end: datetime = SCAN_END,
) -> DataFrame:
    """Read the archived rows in an event-time range, pruning date partitions outside it."""
    return (
        _open_partitioned_archive(spark, data_dir)
        .read_between(start, end)
        .select(*ARCHIVE_ROW.names)
    )


def write_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly scored transactions to the archive, as ``append`` does, and return the updated daily row counts."""
    archive = _open_partitioned_archive(spark, data_dir)
    scored = jobs.score_table(load_transactions(spark, data_dir))
    appended_files = jobs.append_scored(
        scored, archive, create_scratch_table(spark, QUARANTINE)
    )
    new_counts = archive.read(appended_files).groupBy("event_date").count()
    totals = count("*").alias("total_rows"), count_if("is_fraud").alias("flagged_rows")
    daily_counts = (
        archive.read()
        .groupBy("event_date")
        .agg(*totals)
        .join(new_counts, "event_date", "left")
    )
    return daily_counts.select(
        "event_date",
        "total_rows",
        zeroifnull("count").alias("new_rows"),
        "flagged_rows",
    )


def write_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the alerts table from the archive's flagged rows, as ``raise-alerts`` does, and return it."""
    warehouse = create_scratch_dir(spark, "tables")
    alerts = Table.create(spark, f"{warehouse}/{ALERTS_NAME}", ALERTS)
    jobs.append_alerts(
        load(spark, data_dir, "tx_archive"),
        open_alerts(spark, f"{warehouse}/{ARCHIVE_NAME}"),
    )
    return alerts.read()


def merge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scored transactions by id, as ``merge`` does, and return the archive with each row's outcome."""
    archive = _open_partitioned_archive(spark, data_dir)
    scored = jobs.score_table(load_transactions(spark, data_dir))
    outcomes = jobs.upsert_scored(
        scored, archive, create_scratch_table(spark, QUARANTINE)
    )
    merged = archive.read().select(
        "transaction_id", "event_ts", "card_id", "amount", *SCORE.names
    )
    return salted_join(merged, outcomes, ["transaction_id"], "left").fillna(
        {"outcome": "kept"}
    )


def rescore_fallback_rows(
    spark: SparkSession, data_dir: str, version: str = LATEST_MODEL
) -> DataFrame:
    """Backfill model scores for unscored and fallback-scored rows after a model outage, and return the archive."""
    prediction = predict_with_ensemble(
        TreeEnsemble.load(load(spark, data_dir, "model_trees"), version), version
    )
    archive = _open_partitioned_archive(spark, data_dir)
    files = jobs.rescore(archive, create_scratch_table(spark, ALERTS), prediction)
    rescored = archive.read(files).withColumn("rescored", lit(True))
    unchanged = archive.read(sorted(set(archive.files()) - set(files))).withColumn(
        "rescored", lit(False)
    )
    return rescored.union(unchanged).select(
        "transaction_id", "event_ts", *SCORE.names, "rescored"
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, keeping each transaction's earliest scored row, and return it."""
    archive = _open_partitioned_archive(spark, data_dir)
    jobs.compact(archive)
    return archive.read().select(*ARCHIVE_ROW.names)


def _open_partitioned_archive(spark: SparkSession, data_dir: str) -> Table:
    scratch_table = create_scratch_table(
        spark, ARCHIVE, load(spark, data_dir, "tx_archive")
    )
    return open_archive(spark, str(scratch_table.folder))
