"""Queries on raw messages and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, get_json_object, lit

from txrisk.jobs import messages as jobs
from txrisk.operators import message_reports, messages
from txrisk.operators.contract import Contract
from txrisk.operators.deliveries import count_deliveries
from txrisk.plans.scratch import create_scratch_outputs, create_scratch_table
from txrisk.schemas import MESSAGE, TRANSACTION_FIELDS
from txrisk.session import create_scratch_dir
from txrisk.sources.datasets import load, load_transactions
from txrisk.sources.feed import Feed
from txrisk.sources.layouts import DEAD_LETTERS, FIRST_DELIVERIES, TRANSACTIONS


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message to the transactions table or the dead-letter table and return its route."""
    valid_table = create_scratch_table(spark, TRANSACTIONS)
    dead_letter_table = create_scratch_table(spark, DEAD_LETTERS)
    jobs.route(
        load(spark, data_dir, "messages"),
        Contract.bundled(),
        valid_table,
        dead_letter_table,
    )
    valid_df = valid_table.read().select("seq", lit(messages.VALID).alias("route"))
    return valid_df.union(dead_letter_table.read().select("seq", "reason"))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid message into a typed, flattened transaction."""
    return messages.get_valid_transactions(_load_decoded_messages(spark, data_dir))


def report_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all contract violations per message so that producers can fix them."""
    invalid_df = _load_decoded_messages(spark, data_dir).filter("route = 'schema'")
    return invalid_df.select(
        "seq", "violations", array_join("violations", "; ").alias("error_msg")
    )


def dead_letter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by producer, day and reason."""
    return message_reports.count_rejections_by_producer(
        _load_decoded_messages(spark, data_dir)
    )


def validation_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by minute and reason, including those with invalid UTF-8."""
    return message_reports.count_rejections_by_minute(
        _load_decoded_messages(spark, data_dir)
    )


def detection_by_fraud_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw messages end to end and compute the detection rate for each producer-labelled fraud type."""
    return message_reports.compute_detection_rates(
        _load_decoded_messages(spark, data_dir)
    )


def contract_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that the current and proposed contracts route differently."""
    current = Contract.bundled()
    proposed = Contract.bundled("transaction_proposed")
    return messages.find_route_changes(
        load(spark, data_dir, "messages"), current, proposed
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead letters under the relaxed contract and return the recovered transactions."""
    dead_letter_table = create_scratch_table(
        spark,
        DEAD_LETTERS,
        messages.dead_letters(_load_decoded_messages(spark, data_dir)),
    )
    recovered_table = create_scratch_table(spark, TRANSACTIONS)
    jobs.recover_dead_letters(
        dead_letter_table, Contract.bundled("transaction_relaxed"), recovered_table
    )
    return recovered_table.read().select("seq", *TRANSACTION_FIELDS.names)


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``publish`` to write transactions that satisfy the contract to a feed, and return the messages."""
    feed = Feed.at(spark, create_scratch_dir(spark, "feed"), MESSAGE)
    jobs.publish(
        load_transactions(spark, data_dir), str(feed.folder), Contract.bundled()
    )
    payload_json = col("payload").cast("string")
    transaction_id = get_json_object(payload_json, "$.transaction_id").alias(
        "transaction_id"
    )
    return feed.read().select(
        "seq", transaction_id, payload_json.alias("payload"), "attributes.*"
    )


def batch_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore all three outputs from retained messages with the ``rebuild`` outage recovery job, and return the archive."""
    outputs = create_scratch_outputs(spark)
    jobs.rebuild(load(spark, data_dir, "messages"), Contract.bundled(), outputs)
    return outputs.archive.read().drop("event_date")


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction ID, storing the first delivery with counts of deliveries and distinct variants."""
    deduplicated_table = create_scratch_table(
        spark, FIRST_DELIVERIES, count_deliveries(load_transactions(spark, data_dir))
    )
    return deduplicated_table.read().select(
        "seq", "transaction_id", "event_ts", "card_id", "deliveries", "variants"
    )


def _load_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode(load(spark, data_dir, "messages"), Contract.bundled())
