"""Batch jobs that publish, route, score and recover messages."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from txrisk.jobs.archive import score_table
from txrisk.operators import messages as ops
from txrisk.operators.contract import Contract
from txrisk.operators.deliveries import deduplicate_keep_first
from txrisk.operators.scoring import Prediction
from txrisk.schemas import DELIVERY, MESSAGE
from txrisk.session import materialize, release, run_concurrently, short_lived_scratch
from txrisk.sources import kafka
from txrisk.sources.feed import Feed
from txrisk.sources.layouts import (
    ScoringOutputs,
    build_alert_rows,
    with_processed_timestamp,
)
from txrisk.sources.tables import Table
from txrisk.sources.writes import Staging, write_once

log = logging.getLogger(__name__)

PRODUCER = "batch-publisher"


class PublishResult(NamedTuple):
    """Counts of rows published and rows discarded for violating the contract."""

    published: int
    discarded: int


def publish(
    transactions: DataFrame,
    target: str,
    contract: Contract,
    producer: str = PRODUCER,
    write_id: str | None = None,
) -> PublishResult:
    """Publish transactions to a feed or Kafka topic in a single pass, discarding payloads that violate the contract.

    Feed writes are idempotent per ``write_id``: repeating one publishes nothing and returns zero counts.
    """
    observation = Observation()
    encoded_df = ops.with_message(transactions.orderBy("seq"), producer)
    metrics = count_if("accepted").alias("published"), count_if(~col("accepted")).alias(
        "discarded"
    )
    accepted_df = (
        encoded_df.withColumn("accepted", ops.satisfies_contract(contract))
        .observe(observation, *metrics)
        .filter("accepted")
    )
    if kafka.is_topic(target):
        kafka.write_topic(kafka.to_records(accepted_df), target)
    else:
        feed = Feed.at(transactions.sparkSession, target, MESSAGE, order=())
        if not write_once(
            feed, lambda staging: staging.add(feed, accepted_df), write_id
        ):
            return PublishResult(0, 0)
    result = PublishResult(**observation.get)
    log.info("published %d transactions and discarded %d", *result)
    return result


@short_lived_scratch()
def route(
    messages: DataFrame, contract: Contract, transactions: Table, dead_letters: Table
) -> None:
    """Route each message to either the transactions or the dead-letter table. A rerun replaces its previous row."""
    decoded_df = _decode_once(messages, contract)

    def stage_writes(staging: Staging) -> None:
        partitions = dead_letters.partitions_of(decoded_df)
        keys_df = decoded_df.select("seq")
        run_concurrently(
            messages.sparkSession,
            lambda: staging.upsert(
                transactions,
                ops.get_valid_transactions(decoded_df),
                keys_df,
                transactions.files(partitions),
            ),
            lambda: staging.upsert(
                dead_letters,
                ops.dead_letters(decoded_df),
                keys_df,
                dead_letters.files(partitions),
            ),
        )

    write_once(dead_letters, stage_writes)


@short_lived_scratch()
def rebuild(
    messages: DataFrame,
    contract: Contract,
    outputs: ScoringOutputs,
    prediction: Prediction | None = None,
) -> None:
    """Deduplicate retained messages, score them in event order and upsert into the three output tables.

    Existing rows for the same transactions and messages are replaced; other rows are preserved. Transaction ids can be
    reused, so their upsert key also includes the card id and event time. Only the affected date partitions are read.
    """
    decoded_df = _decode_once(messages, contract)
    deduplicated_df = materialize(
        deduplicate_keep_first(ops.get_valid_transactions(decoded_df))
    )
    scored_df = materialize(
        with_processed_timestamp(score_table(deduplicated_df, prediction))
    )
    release(deduplicated_df)
    transaction_keys_df = scored_df.select("transaction_id", "card_id", "event_ts")
    delivery_keys_df = decoded_df.select(*DELIVERY.names)

    def stage_writes(staging: Staging) -> None:
        def upsert(table: Table, updates_df: DataFrame, keys_df: DataFrame) -> None:
            staging.upsert(
                table,
                updates_df,
                keys_df,
                among=table.files(table.partitions_of(keys_df)),
            )

        run_concurrently(
            messages.sparkSession,
            lambda: upsert(outputs.archive, scored_df, transaction_keys_df),
            lambda: upsert(
                outputs.alerts, build_alert_rows(scored_df), transaction_keys_df
            ),
            lambda: upsert(
                outputs.dead_letters, ops.dead_letters(decoded_df), delivery_keys_df
            ),
        )

    write_once(outputs.archive, stage_writes)


@short_lived_scratch()
def recover_dead_letters(
    dead_letters: Table, contract: Contract, recovered: Table
) -> None:
    """Move dead letters that satisfy ``contract`` to the ``recovered`` transactions table, leaving the rest unchanged."""

    def stage_writes(staging: Staging) -> None:
        files = dead_letters.files()
        decoded_df = _decode_once(
            dead_letters.read(files).withColumnRenamed("violations", "as_found"),
            contract,
        )
        invalid_df = decoded_df.filter(~ops.is_valid()).withColumn(
            "violations", col("as_found")
        )
        run_concurrently(
            dead_letters.spark,
            lambda: staging.add(recovered, ops.get_valid_transactions(decoded_df)),
            lambda: staging.add(dead_letters, invalid_df, replacing=files),
        )

    write_once(dead_letters, stage_writes)


def _decode_once(messages: DataFrame, contract: Contract) -> DataFrame:
    return materialize(ops.clear_valid_payloads(ops.decode(messages, contract)))
