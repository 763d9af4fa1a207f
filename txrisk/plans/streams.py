"""Queries that replay full tables through the streaming jobs and return their output tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txrisk.functions.clock import timestamp_literal
from txrisk.jobs.training import train_on_messages
from txrisk.models.endpoint import RetryPolicy, Transport, predict_with_endpoint
from txrisk.models.scorers import (
    Scorer,
    make_version_scorer,
    make_release_scorer,
    rules_only,
)
from txrisk.models.store import MIN_EFFECTIVE_FROM, ModelStore
from txrisk.operators.arrival import build_state_from_archive
from txrisk.operators.contract import Contract
from txrisk.operators.features import FEATURE_INPUT_COLUMNS, filter_usable
from txrisk.operators.incidents import FRAUD_VOLUME_LIMIT
from txrisk.operators.messages import VALID
from txrisk.operators.scoring import FRAUD_THRESHOLD
from txrisk.plans.scoring import CURRENT_MODEL, LATEST_MODEL
from txrisk.plans.scratch import (
    create_scratch_outputs,
    create_scratch_store,
    create_scratch_table,
)
from txrisk.schemas import CARD_FEATURES, SCORE
from txrisk.session import create_scratch_dir
from txrisk.sources.datasets import load, load_transactions
from txrisk.sources.feed import Feed
from txrisk.sources.layouts import (
    CURRENT_LABELS,
    DEAD_LETTERS,
    LIVE_SCORES,
    MESSAGES,
    TRANSACTIONS,
    ScoringOutputs,
)
from txrisk.sources.tables import Layout, Table
from txrisk.streaming import (
    alerts,
    dashboard,
    dedup,
    event_order,
    incidents,
    overdue,
    scoring,
    topics,
)
from txrisk.streaming.card_state import InitialStateLoader
from txrisk.streaming.dedup import INGEST_ORDER
from txrisk.streaming.labels import current_labels, start_label_upserts
from txrisk.streaming.replay import Replay

ANY_ORDER = ()
TRANSACTION_ID = ("transaction_id",)
SERVE_FROM = datetime(2025, 3, 12, tzinfo=UTC)
ROLLOUT = {
    MIN_EFFECTIVE_FROM: CURRENT_MODEL,
    datetime(2025, 3, 11, 12, tzinfo=UTC): LATEST_MODEL,
    datetime(2025, 3, 12, 6, tzinfo=UTC): CURRENT_MODEL,
}


def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job, which the ``score-stream`` command runs, with the rules as its scorer. Returns the archive."""
    return (
        _replay_scoring(load(spark, data_dir, "messages"))
        .archive.read()
        .drop("event_date")
    )


def stream_score_with_model(
    spark: SparkSession,
    data_dir: str,
    version: str = LATEST_MODEL,
    threshold: float = FRAUD_THRESHOLD,
) -> DataFrame:
    """Run the scoring job with a deployed tree model and return the alerts."""
    scorer = make_version_scorer(lambda: load(spark, data_dir, "model_trees"), version)
    return (
        _replay_scoring(load(spark, data_dir, "messages"), scorer, threshold)
        .alerts.read()
        .drop("event_date")
    )


def score_with_endpoint(
    messages: DataFrame,
    transport: Transport,
    version: str,
    retry_policy: RetryPolicy | None = None,
) -> DataFrame:
    """Run the scoring job against a model endpoint and return each message's route, archive row and alert flag."""
    outputs = _replay_scoring(
        messages, lambda df: predict_with_endpoint(transport, version, retry_policy)
    )
    alerts_df = outputs.alerts.read().select("seq", lit(True).alias("alerted"))
    rejected_df = outputs.dead_letters.read().select(
        "seq", col("reason").alias("route")
    )
    archive_df = (
        outputs.archive.read().drop("event_date").join(alerts_df, "seq", "left")
    )
    return rejected_df.unionByName(archive_df, allowMissingColumns=True).fillna(
        {"route": VALID, "alerted": False}
    )


def stream_publish_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream, publish alerts and dead letters to two file-backed topics, and return the records of both."""
    replay = Replay(load(spark, data_dir, "messages"))
    topics_dir = create_scratch_dir(spark, "topics")
    paths = {
        topic: f"{topics_dir}/{topic}" for topic in ("fraud_alerts", "dead_letters")
    }
    topics.start_publishing(
        replay.stream(), Contract.bundled(), *paths.values(), replay.options()
    ).awaitTermination()
    alerts_df, rejected_df = (
        Feed.at(spark, path, topics.TOPIC_RECORD)
        .read()
        .select("seq", lit(topic).alias("topic"), "payload", "reason")
        for topic, path in paths.items()
    )
    return alerts_df.union(rejected_df)


def train_and_serve(
    spark: SparkSession,
    data_dir: str,
    serve_from: datetime = SERVE_FROM,
    store: ModelStore | None = None,
) -> DataFrame:
    """Train on messages before ``serve_from``, score the stream with that model, and return the scores from then on."""
    messages_df = load(spark, data_dir, "messages")
    store = store or create_scratch_store(spark)
    version = train_on_messages(messages_df, Contract.bundled(), store, serve_from)
    archive_df = _replay_scoring(
        messages_df, make_version_scorer(store.trees.read, version)
    ).archive.read()
    served_df = archive_df.join(
        messages_df.filter(col("ingest_ts") >= timestamp_literal(serve_from)),
        "seq",
        "left_semi",
    )
    return served_df.select(
        "seq", *CARD_FEATURES.names, "fraud_probability", "is_fraud"
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw stream to a durable landing table and return its rows."""
    replay = Replay(load(spark, data_dir, "messages"), ANY_ORDER)
    landing_table = create_scratch_table(spark, MESSAGES)
    scoring.start_landing(
        replay.stream(), landing_table, replay.options()
    ).awaitTermination()
    return landing_table.read().select("seq", "ingest_ts", "payload", "attributes.*")


def write_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream's rejected payloads to the dead-letter table and return its rows."""
    replay = Replay(load(spark, data_dir, "messages"), ANY_ORDER)
    table = create_scratch_table(spark, DEAD_LETTERS)
    scoring.start_dead_lettering(
        replay.stream(), Contract.bundled(), table, replay.options()
    ).awaitTermination()
    return table.read().select("seq", "ingest_ts", "ingest_date", "payload", "reason")


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's rolling ten-minute count and spend, computed from card state on arrival."""
    return _replay_enriching(spark, data_dir).select(
        "seq", "card_id", "tx_count_10m", "tx_sum_10m"
    )


def stream_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag impossible travel between each card's consecutive transactions, in arrival order."""
    return _replay_enriching(spark, data_dir).select(
        "seq", "card_id", "prev_seq", "impossible_travel"
    )


def stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for a new stream whose card state is bootstrapped from the archive."""
    history_df = filter_usable(load(spark, data_dir, "tx_archive"))
    history_count = history_df.count()
    features_df = _replay_enriching(
        spark,
        data_dir,
        memory=lambda: build_state_from_archive(history_df),
        remembered=history_count,
    )
    return features_df.select("seq", "card_id", *CARD_FEATURES.names)


def stream_model_swap(
    spark: SparkSession, data_dir: str, rollout: Mapping[datetime, str] = ROLLOUT
) -> DataFrame:
    """Score a single running stream while model versions are rolled out and back on the ``rollout`` schedule."""
    store = create_scratch_store(spark)
    store.add(load(spark, data_dir, "model_trees"))
    for effective_from, version in rollout.items():
        store.release(version, effective_from)
    return _replay_enriching(
        spark, data_dir, make_release_scorer(store), ids=()
    ).select("seq", *SCORE.names)


def stream_dedup_transactions(
    spark: SparkSession, data_dir: str, memory_s: int = dedup.DEDUP_TTL_S
) -> DataFrame:
    """Deduplicate the stream and compute features. One job holds the deduplication state, another the card state."""
    replay = _replay_transactions(spark, data_dir, INGEST_ORDER, ids=TRANSACTION_ID)
    stream_df = filter_usable(replay.stream())
    deduplicated_feed = Feed.at(
        spark, create_scratch_dir(spark, "feed"), stream_df.schema, INGEST_ORDER
    )
    dedup.start_deduplicating(
        stream_df, deduplicated_feed, replay.options(), memory_s
    ).awaitTermination()
    return _replay_features_from_feed(deduplicated_feed, replay, TRANSACTION_ID).select(
        "seq", "transaction_id", *CARD_FEATURES.names
    )


def stream_event_order_features(
    spark: SparkSession,
    data_dir: str,
    allowance_s: int = event_order.ALLOWED_LATENESS_S,
) -> DataFrame:
    """Compute features in event-time order, flagging rows that exceed the allowed lateness ``allowance_s``."""
    replay = _replay_transactions(
        spark, data_dir, INGEST_ORDER, closed=True, ids=TRANSACTION_ID
    )
    late_table = create_scratch_table(spark, TRANSACTIONS)
    stream_df = replay.stream()
    feed_schema = stream_df.drop(*TRANSACTION_ID).schema
    ordered_feed = Feed.at(
        spark, create_scratch_dir(spark, "feed"), feed_schema, event_order.EVENT_ORDER
    )
    event_order.start_reordering(
        stream_df, ordered_feed, late_table, replay.options(), allowance_s
    ).awaitTermination()
    features_df = _replay_features_from_feed(ordered_feed, replay).select(
        "seq", lit(False).alias("too_late"), *CARD_FEATURES.names
    )
    return features_df.unionByName(
        late_table.read().select("seq", lit(True).alias("too_late")),
        allowMissingColumns=True,
    )


def stream_fraud_volume_alert(
    spark: SparkSession, data_dir: str, limit: int = FRAUD_VOLUME_LIMIT
) -> DataFrame:
    """Return a notification for each minute in which the stream flagged more than ``limit`` transactions."""
    replay = _replay_transactions(spark, data_dir)
    notifications_table = create_scratch_table(spark, alerts.NOTIFICATIONS)
    alerts.start_fraud_volume_monitor(
        replay.stream(), notifications_table, replay.options(), limit
    ).awaitTermination()
    return notifications_table.read().select(
        "minute_start", "flagged_rows", "flagged_cards"
    )


def stream_lag_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all metric samples and return the resulting lag incidents."""
    samples_df = load(spark, data_dir, "metric_samples")
    return _replay_to_table(
        samples_df, incidents.start_lag_watch, incidents.LAG_INCIDENTS
    )


def stream_backlog_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all metric samples and return the resulting backlog incidents."""
    samples_df = load(spark, data_dir, "metric_samples")
    return _replay_to_table(
        samples_df, incidents.start_backlog_watch, incidents.BACKLOG_INCIDENTS
    )


def stream_metric_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all metric samples and return the dashboard's publish-rate, backlog and lag data points."""
    return _replay_to_table(
        load(spark, data_dir, "metric_samples"),
        dashboard.start_metric_panels,
        dashboard.PANELS,
    )


def stream_failure_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all log entries and return the dashboard's validation failure counts per job and minute."""
    return _replay_to_table(
        load(spark, data_dir, "worker_logs"),
        dashboard.start_failure_panel,
        dashboard.FAILURES,
    )


def stream_overdue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that missed their acknowledgement deadline."""
    message_replay = Replay(
        load(spark, data_dir, "messages").select("seq", "ingest_ts"), INGEST_ORDER
    )
    ack_replay = Replay(
        load(spark, data_dir, "message_acks").select("seq", "ack_ts"),
        ("ack_ts", "seq"),
        closed=True,
    )
    table = create_scratch_table(spark, overdue.OVERDUE)
    overdue.start_overdue_monitor(
        message_replay.stream(), ack_replay.stream(), table, message_replay.options()
    ).awaitTermination()
    return table.read().select(*overdue.OVERDUE.schema.names)


def stream_upsert_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all label events and return the current label of each transaction."""
    replay = Replay(load(spark, data_dir, "fraud_labels"), ANY_ORDER)
    labels_table = create_scratch_table(spark, CURRENT_LABELS)
    start_label_upserts(
        replay.stream(), labels_table, replay.options()
    ).awaitTermination()
    return current_labels(labels_table)


def _replay_to_table(
    rows: DataFrame, start: Callable[..., StreamingQuery], layout: Layout
) -> DataFrame:
    """Replay ``rows`` through a streaming job in arbitrary order and return the contents of its sink table."""
    replay = Replay(rows, ANY_ORDER)
    table = create_scratch_table(rows.sparkSession, layout)
    start(replay.stream(), table, replay.options()).awaitTermination()
    return table.read().select(*layout.schema.names)


def _replay_scoring(
    messages: DataFrame, scorer: Scorer = rules_only, threshold: float = FRAUD_THRESHOLD
) -> ScoringOutputs:
    """Replay ``messages`` through the scoring job, writing to new scratch output tables."""
    contract = Contract.bundled()
    replay = Replay(messages)
    outputs = create_scratch_outputs(messages.sparkSession)
    scoring.start_scoring(
        replay.stream(), contract, outputs, replay.options(), scorer, threshold
    ).awaitTermination()
    return outputs


def _replay_transactions(
    spark: SparkSession,
    data_dir: str,
    order: tuple[str, ...] = ("seq",),
    closed: bool = False,
    ids: tuple[str, ...] = (),
) -> Replay:
    """Build a transaction replay projected to feature inputs and ``ids``, as Spark cannot prune columns across a stream."""
    transactions_df = load_transactions(spark, data_dir).select(
        "ingest_ts", *ids, *FEATURE_INPUT_COLUMNS
    )
    return Replay(transactions_df, order, closed)


def _replay_enriching(
    spark: SparkSession,
    data_dir: str,
    scorer: Scorer = rules_only,
    memory: InitialStateLoader | None = None,
    remembered: int = 0,
    ids: tuple[str, ...] = ("card_id",),
) -> DataFrame:
    replay = _replay_transactions(spark, data_dir)
    scores_table = _create_scratch_scores_table(spark, ids)
    scoring.start_enriching(
        replay.stream(), scores_table, replay.options(remembered), scorer, memory
    ).awaitTermination()
    return scores_table.read()


def _replay_features_from_feed(
    feed: Feed, origin: Replay, ids: tuple[str, ...] = ()
) -> DataFrame:
    """Run the feature job over the output feed of an upstream job in the same replay, preserving the feed's order."""
    scores_table = _create_scratch_scores_table(feed.spark, ids)
    stream_df = origin.read(feed)
    scoring.start_enriching(
        stream_df, scores_table, origin.options(), ordered_by=feed.order[0]
    ).awaitTermination()
    return scores_table.read()


def _create_scratch_scores_table(spark: SparkSession, ids: tuple[str, ...]) -> Table:
    """Create a table for ``ids`` and the feature job's output. It is read in full, so it is not partitioned by date."""
    column_names = ("seq", *ids, "prev_seq", *CARD_FEATURES.names, *SCORE.names)
    return create_scratch_table(
        spark, Layout(StructType([LIVE_SCORES.schema[name] for name in column_names]))
    )
