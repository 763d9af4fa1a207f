"""Publish fraud alerts and dead letters to dedicated topics for low-latency consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from txrisk.models.scorers import Scorer, rules_only
from txrisk.operators.contract import Contract
from txrisk.operators.messages import (
    JSON_WRITE_OPTIONS,
    dead_letters,
    decode,
    is_valid,
    clear_valid_payloads,
)
from txrisk.operators.scoring import FRAUD_THRESHOLD, with_scores
from txrisk.schemas import ALERT, BINARY, LONG, STRING, build_schema
from txrisk.session import materialize, run_concurrently
from txrisk.sources import kafka
from txrisk.sources.feed import Feed
from txrisk.sources.layouts import build_alert_rows, with_processed_timestamp
from txrisk.sources.tables import Layout, Table
from txrisk.sources.writes import Staging
from txrisk.streaming.card_state import start_feature_job
from txrisk.streaming.runner import StreamOptions

# ``seq`` is the source message's sequence number. ``reason`` is only set for dead letters.
TOPIC_RECORD = build_schema(seq=LONG, payload=BINARY, reason=STRING)


def build_alert_records(scored_df: DataFrame) -> DataFrame:
    """Build one record per flagged transaction, with the alert as its JSON payload."""
    fields = [
        col(name).alias("timestamp" if name == "event_ts" else name)
        for name in ALERT.names
    ]
    payload = (
        to_json(struct(*fields), JSON_WRITE_OPTIONS).cast("binary").alias("payload")
    )
    return build_alert_rows(with_processed_timestamp(scored_df)).select(
        "seq", payload, lit(None).cast("string").alias("reason")
    )


def start_publishing(
    messages: DataFrame,
    contract: Contract,
    alerts_topic: str,
    dead_letters_topic: str,
    options: StreamOptions,
    scorer: Scorer = rules_only,
    threshold: float = FRAUD_THRESHOLD,
) -> StreamingQuery:
    """Validate, enrich and score a stream of messages, and publish a record for each flagged or rejected one.

    Each topic is a Kafka address or a feed directory. Delivery is exactly-once for feeds and at-least-once for Kafka,
    where a record may be resent after a restart with the same key, its ``seq``.
    """
    spark = messages.sparkSession
    topics = (alerts_topic, dead_letters_topic)
    if alerts_topic == dead_letters_topic:
        raise ValueError("alerts and dead letters need a topic each")
    feeds = {
        topic: Feed.at(spark, topic, TOPIC_RECORD)
        for topic in topics
        if not kafka.is_topic(topic)
    }
    journal = Table.create(
        spark, f"{options.checkpoint}/published", Layout(TOPIC_RECORD)
    )

    def write_batch(batch_df: DataFrame, staging: Staging) -> None:
        def publish(topic: str, records: DataFrame) -> None:
            if topic in feeds:
                staging.add(feeds[topic], records)
            else:
                kafka.write_topic(kafka.to_records_keyed_by_seq(records), topic)

        valid_df = batch_df.filter(is_valid())
        run_concurrently(
            batch_df.sparkSession,
            lambda: publish(
                alerts_topic,
                materialize(
                    build_alert_records(
                        with_scores(valid_df, scorer(valid_df), threshold)
                    )
                ),
            ),
            lambda: publish(dead_letters_topic, dead_letters(batch_df)),
        )

    return start_feature_job(
        clear_valid_payloads(decode(messages, contract)), journal, write_batch, options
    )
