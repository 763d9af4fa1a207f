"""CLI commands for the batch jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from txrisk.jobs import archive as archive_jobs
from txrisk.jobs import features as feature_jobs
from txrisk.jobs import messages as message_jobs
from txrisk.models.choice import choose_scorer
from txrisk.models.scorers import PLACEHOLDER
from txrisk.operators.arrival import build_card_states
from txrisk.operators.contract import Contract
from txrisk.operators.deliveries import count_deliveries
from txrisk.operators.features import filter_usable
from txrisk.operators.scoring import FRAUD_THRESHOLD
from txrisk.schemas import MESSAGE
from txrisk.sources import layouts
from txrisk.sources.datasets import read_input, read_transactions
from txrisk.sources.layouts import ScoringOutputs, open_alerts, open_archive
from txrisk.sources.tables import Table
from txrisk.sources.writes import replace


def init(
    spark: SparkSession, *, archive: str, dead_letters: str, alerts: str | None = None
) -> None:
    """Create the archive, alerts and dead-letter tables. No other command creates them."""
    ScoringOutputs.create(spark, archive, dead_letters, alerts)


def publish(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    contract: str,
    producer: str = message_jobs.PRODUCER,
    write_id: str | None = None,
) -> None:
    """Publish a table of transactions to a feed or topic, discarding rows that violate the contract."""
    data_contract = Contract.load(spark, contract)
    transactions = read_transactions(spark, source)
    counts = message_jobs.publish(
        transactions, target, data_contract, producer, write_id
    )
    print(f"published {counts.published}, discarded {counts.discarded}")


def route(
    spark: SparkSession, *, source: str, target: str, dead_letters: str, contract: str
) -> None:
    """Validate stored messages and route them to a transactions table or the dead-letter table."""
    data_contract = Contract.load(spark, contract)
    dlq_table = Table.open(spark, dead_letters, layouts.DEAD_LETTERS)
    messages = read_input(spark, source, MESSAGE)
    message_jobs.route(
        messages,
        data_contract,
        Table.create(spark, target, layouts.TRANSACTIONS),
        dlq_table,
    )


def rebuild(
    spark: SparkSession,
    *,
    source: str,
    archive: str,
    dead_letters: str,
    contract: str,
    alerts: str | None = None,
    model: str = PLACEHOLDER,
    models: str | None = None,
) -> None:
    """Rebuild the archive, alerts and dead-letter tables from retained messages, deduplicated and in event order."""
    data_contract = Contract.load(spark, contract)
    outputs = ScoringOutputs.open(spark, archive, dead_letters, alerts)
    messages = read_input(spark, source, MESSAGE)
    message_jobs.rebuild(
        messages, data_contract, outputs, choose_scorer(spark, model, models)(messages)
    )


def recover(
    spark: SparkSession, *, dead_letters: str, target: str, contract: str
) -> None:
    """Move dead letters that satisfy a relaxed contract into a transactions table."""
    data_contract = Contract.load(spark, contract)
    dlq_table = Table.open(spark, dead_letters, layouts.DEAD_LETTERS)
    message_jobs.recover_dead_letters(
        dlq_table, data_contract, Table.create(spark, target, layouts.TRANSACTIONS)
    )


def dedup(spark: SparkSession, *, source: str, target: str) -> None:
    """Deduplicate by transaction ID, writing the first delivery of each with its delivery count."""
    deduplicated_df = count_deliveries(read_transactions(spark, source))
    replace(Table.create(spark, target, layouts.FIRST_DELIVERIES), deduplicated_df)


def append(
    spark: SparkSession,
    *,
    source: str,
    archive: str,
    set_aside: str,
    write_id: str | None = None,
    model: str = PLACEHOLDER,
    models: str | None = None,
) -> None:
    """Score a table of transactions and append it to the archive."""
    table = open_archive(spark, archive)
    transactions = read_transactions(spark, source)
    scored = archive_jobs.score_table(
        transactions, choose_scorer(spark, model, models)(transactions)
    )
    archive_jobs.append_scored(
        scored, table, Table.create(spark, set_aside, layouts.QUARANTINE), write_id
    )


def merge(
    spark: SparkSession,
    *,
    source: str,
    archive: str,
    set_aside: str,
    model: str = PLACEHOLDER,
    models: str | None = None,
) -> None:
    """Score a table of transactions and upsert it into the archive by transaction ID."""
    table = open_archive(spark, archive)
    transactions = read_transactions(spark, source)
    scored = archive_jobs.score_table(
        transactions, choose_scorer(spark, model, models)(transactions)
    )
    archive_jobs.upsert_scored(
        scored, table, Table.create(spark, set_aside, layouts.QUARANTINE)
    )


def raise_alerts(
    spark: SparkSession,
    *,
    archive: str,
    alerts: str | None = None,
    days: list[date] | None = None,
    write_id: str | None = None,
) -> None:
    """Append an alert for each flagged row of the archive."""
    archive_table = open_archive(spark, archive)
    alerts_table = open_alerts(spark, archive, alerts)
    archive_jobs.append_alerts(
        archive_table.read(archive_table.files(days)), alerts_table, write_id
    )


def rescore(
    spark: SparkSession,
    *,
    archive: str,
    model: str,
    models: str | None = None,
    alerts: str | None = None,
    threshold: float = FRAUD_THRESHOLD,
) -> None:
    """Use a model to rescore archived rows that are unscored or were scored by the fallback rules."""
    tables = open_archive(spark, archive), open_alerts(spark, archive, alerts)
    prediction = choose_scorer(
        spark, model, models, arrival_time="processed_timestamp"
    )(tables[0].read())
    if prediction is None:
        raise ValueError(f"{model} names no model that can score")
    archive_jobs.rescore(*tables, prediction, threshold)


def compact(
    spark: SparkSession, *, archive: str, days: list[date] | None = None
) -> None:
    """Compact daily archive partitions, keeping the earliest scored record of each transaction."""
    archive_jobs.compact(open_archive(spark, archive), days)


def backfill(
    spark: SparkSession, *, source: str, target: str, first_day: date, last_day: date
) -> None:
    """Backfill the feature table for a date range."""
    transactions = read_transactions(spark, source)
    feature_jobs.backfill(
        transactions, Table.create(spark, target, layouts.FEATURES), first_day, last_day
    )


def snapshot(spark: SparkSession, *, source: str, target: str) -> None:
    """Snapshot each card's final state from a table of transactions, for warm-starting a stream."""
    states = build_card_states(filter_usable(read_transactions(spark, source)))
    replace(Table.create(spark, target, layouts.CARD_STATES), states)


COMMANDS = (
    init,
    publish,
    route,
    rebuild,
    recover,
    dedup,
    append,
    merge,
    raise_alerts,
    rescore,
    compact,
    backfill,
    snapshot,
)
