"""CLI commands for the streaming jobs. Each runs until stopped or, without ``--interval``, until it has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk import schemas
from txrisk.models.choice import choose_scorer
from txrisk.models.scorers import PLACEHOLDER
from txrisk.operators.arrival import build_state_from_archive, explode_card_states
from txrisk.operators.contract import Contract
from txrisk.operators.features import filter_usable
from txrisk.operators.incidents import FRAUD_VOLUME_LIMIT
from txrisk.operators.scoring import FRAUD_THRESHOLD
from txrisk.sources import kafka, layouts
from txrisk.sources.datasets import stream_transactions
from txrisk.sources.feed import FILES_PER_BATCH, Feed, read_feed
from txrisk.sources.tables import Table
from txrisk.streaming import alerts as alert_jobs
from txrisk.streaming import (
    dashboard,
    dedup,
    event_order,
    incidents,
    labels,
    overdue,
    scoring,
    topics,
)
from txrisk.streaming.runner import StreamOptions


def score_stream(
    spark: SparkSession,
    *,
    source: str,
    archive: str,
    dead_letters: str,
    contract: str,
    checkpoint: str,
    alerts: str | None = None,
    model: str = PLACEHOLDER,
    models: str | None = None,
    threshold: float = FRAUD_THRESHOLD,
    warm_start: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    any_order: bool = False,
) -> None:
    """Run the main job: validate, enrich and score messages, writing to the archive, alerts and dead-letter tables."""
    data_contract = Contract.load(spark, contract)
    outputs = layouts.ScoringOutputs.open(spark, archive, dead_letters, alerts)
    scoring.start_scoring(
        _read_message_stream(spark, source, files_per_batch),
        data_contract,
        outputs,
        StreamOptions(checkpoint, interval, check_order=not any_order),
        choose_scorer(spark, model, models),
        threshold,
        (lambda: _memory(spark, warm_start)) if warm_start else None,
    ).awaitTermination()


def notify(
    spark: SparkSession,
    *,
    source: str,
    alerts_topic: str,
    dead_letters_topic: str,
    contract: str,
    checkpoint: str,
    model: str = PLACEHOLDER,
    models: str | None = None,
    threshold: float = FRAUD_THRESHOLD,
    interval: str | None = None,
    any_order: bool = False,
) -> None:
    """Score messages and publish fraud alerts and dead letters to separate topics."""
    topics.start_publishing(
        _read_message_stream(spark, source),
        Contract.load(spark, contract),
        alerts_topic,
        dead_letters_topic,
        StreamOptions(checkpoint, interval, check_order=not any_order),
        choose_scorer(spark, model, models),
        threshold,
    ).awaitTermination()


def land(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Write every raw message to a landing table for replay."""
    table = Table.create(spark, target, layouts.MESSAGES)
    scoring.start_landing(
        _read_message_stream(spark, source), table, StreamOptions(checkpoint, interval)
    ).awaitTermination()


def enrich(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    checkpoint: str,
    ordered_by: str | None = None,
    model: str = PLACEHOLDER,
    models: str | None = None,
    warm_start: str | None = None,
    interval: str | None = None,
    any_order: bool = False,
) -> None:
    """Add card features and scores to a feed of typed transactions."""
    scoring.start_enriching(
        stream_transactions(spark, source),
        Table.create(spark, target, layouts.LIVE_SCORES),
        StreamOptions(checkpoint, interval, check_order=not any_order),
        choose_scorer(spark, model, models),
        (lambda: _memory(spark, warm_start)) if warm_start else None,
        ordered_by,
    ).awaitTermination()


def dedup_stream(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    checkpoint: str,
    seconds: int = dedup.DEDUP_TTL_S,
    interval: str | None = None,
    any_order: bool = False,
) -> None:
    """Write deduplicated transactions to another feed. Read it with enrich --ordered-by ingest_ts."""
    transactions = filter_usable(stream_transactions(spark, source))
    options = StreamOptions(checkpoint, interval, check_order=not any_order)
    output_feed = Feed.at(spark, target, schemas.TRANSACTION, dedup.INGEST_ORDER)
    dedup.start_deduplicating(
        transactions, output_feed, options, seconds
    ).awaitTermination()


def reorder(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    set_aside: str,
    checkpoint: str,
    seconds: int = event_order.ALLOWED_LATENESS_S,
    interval: str | None = None,
    any_order: bool = False,
) -> None:
    """Write transactions to another feed in event order. Read it with enrich --ordered-by event_ts."""
    event_order.start_reordering(
        stream_transactions(spark, source),
        Feed.at(spark, target, schemas.TRANSACTION, event_order.EVENT_ORDER),
        Table.create(spark, set_aside, layouts.TRANSACTIONS),
        StreamOptions(checkpoint, interval, check_order=not any_order),
        seconds,
    ).awaitTermination()


def watch_fraud(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    checkpoint: str,
    limit: int = FRAUD_VOLUME_LIMIT,
    interval: str | None = None,
    any_order: bool = False,
) -> None:
    """Record a notification for each minute in which the number of flagged transactions exceeds the limit."""
    alert_jobs.start_fraud_volume_monitor(
        stream_transactions(spark, source),
        Table.create(spark, target, alert_jobs.NOTIFICATIONS),
        StreamOptions(checkpoint, interval, check_order=not any_order),
        limit,
    ).awaitTermination()


def watch_lag(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Maintain a table of lag incidents from a feed of metric samples."""
    samples = read_feed(spark, source, schemas.METRIC_SAMPLE)
    table = Table.create(spark, target, incidents.LAG_INCIDENTS)
    incidents.start_lag_watch(
        samples, table, StreamOptions(checkpoint, interval)
    ).awaitTermination()


def watch_backlog(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Maintain a table of backlog incidents from a feed of metric samples."""
    samples = read_feed(spark, source, schemas.METRIC_SAMPLE)
    table = Table.create(spark, target, incidents.BACKLOG_INCIDENTS)
    incidents.start_backlog_watch(
        samples, table, StreamOptions(checkpoint, interval)
    ).awaitTermination()


def watch_metrics(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Update the dashboard's per-minute metrics from a feed of metric samples."""
    samples = read_feed(spark, source, schemas.METRIC_SAMPLE)
    panels = Table.create(spark, target, dashboard.PANELS)
    dashboard.start_metric_panels(
        samples, panels, StreamOptions(checkpoint, interval)
    ).awaitTermination()


def watch_failures(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Update the dashboard's per-minute validation failure counts from a feed of worker logs."""
    logs = read_feed(spark, source, schemas.LOG_ENTRY)
    failures = Table.create(spark, target, dashboard.FAILURES)
    dashboard.start_failure_panel(
        logs, failures, StreamOptions(checkpoint, interval)
    ).awaitTermination()


def watch_acks(
    spark: SparkSession,
    *,
    source: str,
    acks: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    any_order: bool = False,
) -> None:
    """Report messages that miss their acknowledgement deadline."""
    overdue.start_overdue_monitor(
        _read_message_stream(spark, source),
        read_feed(spark, acks, schemas.ACKNOWLEDGEMENT),
        Table.create(spark, target, overdue.OVERDUE),
        StreamOptions(checkpoint, interval, check_order=not any_order),
    ).awaitTermination()


def upsert_labels(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Upsert each transaction's current label into a table from a feed of label events."""
    label_events = read_feed(spark, source, schemas.LABEL_EVENT)
    table = Table.create(spark, target, layouts.CURRENT_LABELS)
    labels.start_label_upserts(
        label_events, table, StreamOptions(checkpoint, interval)
    ).awaitTermination()


def compact_labels(spark: SparkSession, *, target: str) -> None:
    """Drop superseded labels from the table maintained by upsert-labels."""
    labels.compact_labels(Table.open(spark, target, layouts.CURRENT_LABELS))


def _read_message_stream(
    spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    if kafka.is_topic(source):
        return kafka.read_topic(spark, source)
    return read_feed(spark, source, schemas.MESSAGE, files_per_batch)


def _memory(spark: SparkSession, path: str) -> DataFrame:
    table = Table.open(
        spark, path, layouts.CARD_STATES, layouts.ARCHIVE, layouts.TRACED_ARCHIVE
    )
    if table.layout is layouts.CARD_STATES:
        return explode_card_states(table.read())
    return build_state_from_archive(filter_usable(table.read()))


COMMANDS = (
    score_stream,
    notify,
    land,
    enrich,
    dedup_stream,
    reorder,
    watch_fraud,
    watch_lag,
    watch_backlog,
    watch_metrics,
    watch_failures,
    watch_acks,
    upsert_labels,
    compact_labels,
)
