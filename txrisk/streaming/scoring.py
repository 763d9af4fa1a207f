"""Streaming jobs for scoring transactions, landing raw messages and storing dead letters."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.clock import timestamp_literal
from txrisk.models.scorers import Scorer, rules_only
from txrisk.operators.contract import Contract
from txrisk.operators.features import filter_usable
from txrisk.operators.messages import (
    dead_letters,
    decode,
    is_valid,
    clear_valid_payloads,
)
from txrisk.operators.scoring import FRAUD_THRESHOLD, with_scores
from txrisk.session import run_concurrently
from txrisk.sources.feed import drop_heartbeats
from txrisk.sources.layouts import (
    ScoringOutputs,
    build_alert_rows,
    with_processed_timestamp,
)
from txrisk.sources.tables import Table
from txrisk.sources.writes import Staging
from txrisk.streaming.card_state import InitialStateLoader, start_feature_job
from txrisk.streaming.runner import StreamOptions, start_appending


def start_scoring(
    messages: DataFrame,
    contract: Contract,
    outputs: ScoringOutputs,
    options: StreamOptions,
    scorer: Scorer = rules_only,
    threshold: float = FRAUD_THRESHOLD,
    memory: InitialStateLoader | None = None,
) -> StreamingQuery:
    """Validate, enrich and score a stream of messages, writing to the archive, alerts and dead-letter tables.

    Each payload is parsed once and each micro-batch is a single commit, so the three tables are eventually consistent.
    """

    def write_batch(batch: DataFrame, staging: Staging) -> None:
        valid_rows = batch.filter(is_valid())
        prediction = scorer(valid_rows)
        scored = with_scores(valid_rows, prediction, threshold).withColumn(
            "processed_timestamp", timestamp_literal(datetime.now(UTC))
        )

        def write_if_not_empty(table: Table, df: DataFrame) -> None:
            if not df.isEmpty():
                staging.add(table, df)

        def write_scored() -> None:
            staged_archive = staging.add(outputs.archive, scored)
            # Model inference is expensive and may be non-deterministic, so build its alerts from the written rows.
            if prediction and staged_archive.files:
                staging.add(
                    outputs.alerts, build_alert_rows(staged_archive.table.read())
                )

        writers = [
            write_scored,
            partial(write_if_not_empty, outputs.dead_letters, dead_letters(batch)),
        ]
        if prediction is None:
            writers.append(
                partial(write_if_not_empty, outputs.alerts, build_alert_rows(scored))
            )
        run_concurrently(batch.sparkSession, *writers)

    decoded = clear_valid_payloads(decode(messages, contract))
    return start_feature_job(decoded, outputs.archive, write_batch, options, memory)


def start_enriching(
    transactions: DataFrame,
    target: Table,
    options: StreamOptions,
    scorer: Scorer = rules_only,
    memory: InitialStateLoader | None = None,
    ordered_by: str | None = None,
) -> StreamingQuery:
    """Add features and scores to a stream of typed transactions, and write the columns in the ``target`` schema."""

    def write_batch(batch: DataFrame, staging: Staging) -> None:
        staging.add(target, with_processed_timestamp(with_scores(batch, scorer(batch))))

    return start_feature_job(
        filter_usable(transactions), target, write_batch, options, memory, ordered_by
    )


def start_landing(
    messages: DataFrame, landing_table: Table, options: StreamOptions
) -> StreamingQuery:
    """Append raw messages to the landing table so they can be replayed after the queue's retention period."""
    return start_appending(drop_heartbeats(messages), landing_table, options)


def start_dead_lettering(
    messages: DataFrame, contract: Contract, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Append only the rejected messages, with their rejection reasons, to the dead-letter table."""
    return start_appending(
        dead_letters(decode(drop_heartbeats(messages), contract)), target, options
    )
