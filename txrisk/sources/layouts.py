"""Schemas and partitioning of the jobs' output tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, current_timestamp, lit

from txrisk import schemas
from txrisk.schemas import LONG, TIMESTAMP, build_schema
from txrisk.sources.tables import Layout, Partitioning, Table

# Default names of the archive and alerts tables.
ARCHIVE_NAME = "raw_transactions"
ALERTS_NAME = "fraud_alerts"

EVENT_DAY = Partitioning.by_day("event_date", "event_ts")
INGEST_DAY = Partitioning.by_day("ingest_date", "ingest_ts")

ARCHIVE = Layout(
    schemas.ARCHIVE_ROW,
    EVENT_DAY,
    required=(
        *(name for name in schemas.TRANSACTION_FIELDS.names if name != "device_id"),
        "processed_timestamp",
    ),
)
ALERTS = Layout(schemas.ALERT, EVENT_DAY, required=tuple(schemas.ALERT.names))

# The same layouts with a leading ``seq`` column, which traces each row back to its source delivery.
TRACED_ARCHIVE = replace(
    ARCHIVE, schema=build_schema(build_schema(seq=LONG), schemas.ARCHIVE_ROW)
)
TRACED_ALERTS = replace(
    ALERTS, schema=build_schema(build_schema(seq=LONG), schemas.ALERT)
)

QUARANTINE = Layout(TRACED_ARCHIVE.schema)
MESSAGES = Layout(schemas.MESSAGE, INGEST_DAY)
DEAD_LETTERS = Layout(schemas.DEAD_LETTER, INGEST_DAY)
TRANSACTIONS = Layout(schemas.TRANSACTION, INGEST_DAY)
FIRST_DELIVERIES = Layout(
    build_schema(schemas.TRANSACTION, deliveries=LONG, variants=LONG), INGEST_DAY
)
FEATURES = Layout(schemas.FEATURE_ROW, EVENT_DAY)
LIVE_SCORES = Layout(
    build_schema(
        schemas.FEATURE_ROW, schemas.SCORE, prev_seq=LONG, ingest_ts=TIMESTAMP
    ),
    INGEST_DAY,
)
CARD_STATES = Layout(schemas.CARD_STATE)
CURRENT_LABELS = Layout(schemas.LABEL_EVENT)
TRAINING_ROWS = Layout(schemas.LABELLED_TRANSACTION)


def open_archive(spark: SparkSession, path: str) -> Table:
    """Open the archive table, failing if it is missing or its schema does not match."""
    return Table.open(spark, path, ARCHIVE, TRACED_ARCHIVE)


def open_alerts(
    spark: SparkSession, archive_path: str, path: str | None = None
) -> Table:
    """Open the alerts table (by default next to the archive), failing if it is missing or its schema does not match."""
    return Table.open(
        spark, path or default_alerts_path(archive_path), ALERTS, TRACED_ALERTS
    )


def default_alerts_path(archive_path: str) -> str:
    """Return the alerts path as a sibling of the archive.

    ``ALERTS_NAME`` replaces ``ARCHIVE_NAME`` in the table name if present, or else the last dot-separated segment.
    """
    folder, slash, name = archive_path.rstrip("/").rpartition("/")
    if ARCHIVE_NAME not in name:
        dataset, dot, _ = name.rpartition(".")
        name = dataset + dot + ARCHIVE_NAME
    return folder + slash + name.replace(ARCHIVE_NAME, ALERTS_NAME)


def with_processed_timestamp(df: DataFrame) -> DataFrame:
    """Set ``processed_timestamp`` to the current timestamp."""
    return df.withColumn("processed_timestamp", current_timestamp())


def build_alert_rows(scored_df: DataFrame) -> DataFrame:
    """Return the flagged rows for the alerts table. Rows with a null flag are dropped; a null probability becomes 0."""
    return scored_df.filter("is_fraud").withColumn(
        "fraud_probability", coalesce("fraud_probability", lit(0.0))
    )


@dataclass(frozen=True)
class ScoringOutputs:
    """The three output tables of a scoring job."""

    archive: Table
    alerts: Table
    dead_letters: Table

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        archive: str,
        dead_letters: str,
        alerts: str | None = None,
    ) -> ScoringOutputs:
        """Open existing tables, failing if one is missing or its schema does not match."""
        return cls(
            open_archive(spark, archive),
            open_alerts(spark, archive, alerts),
            Table.open(spark, dead_letters, DEAD_LETTERS),
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        archive: str,
        dead_letters: str,
        alerts: str | None = None,
    ) -> ScoringOutputs:
        """Create the tables if they do not exist, each with a ``seq`` column."""
        return cls(
            Table.create(spark, archive, TRACED_ARCHIVE),
            Table.create(spark, alerts or default_alerts_path(archive), TRACED_ALERTS),
            Table.create(spark, dead_letters, DEAD_LETTERS),
        )
