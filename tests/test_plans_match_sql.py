"""Verify that each built-in query matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql
from tests.rough_dataset import write_dataset
from txrisk.plans import (
    archive,
    archive_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    scoring,
    scoring_sql,
    shared_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)

QUERY_SQL_PAIRS = [
    (ingest.route_messages, ingest_sql.MESSAGE_ROUTES),
    (ingest.parse_messages, ingest_sql.VALID_TRANSACTIONS),
    (ingest.report_violations, ingest_sql.VIOLATIONS),
    (ingest.dead_letter_audit, ingest_sql.REJECTIONS_BY_PRODUCER),
    (ingest.validation_failures, ingest_sql.REJECTIONS_BY_MINUTE),
    (ingest.detection_by_fraud_type, ingest_sql.DETECTION_RATES),
    (ingest.contract_change_impact, ingest_sql.ROUTE_CHANGES),
    (ingest.replay_dead_letters, ingest_sql.RECOVERED_DEAD_LETTERS),
    (ingest.dedup_transactions, ingest_sql.FIRST_DELIVERIES),
    (features.rolling_spend, features_sql.ROLLING_SPEND),
    (features.multi_window_spend, features_sql.MULTI_WINDOW_SPEND),
    (features.travel_hops, features_sql.TRAVEL_FEATURES),
    (features.feature_vectors, features_sql.FEATURE_VECTORS),
    (features.replay_arrival_features, features_sql.ARRIVAL_FEATURES),
    (features.order_skew_report, features_sql.ONLINE_OFFLINE_SKEW),
    (features.backfill_features, features_sql.BACKFILLED_DAY),
    (features.card_state_snapshot, features_sql.CARD_STATES),
    (features.late_arrival_profile, features_sql.LATENESS_PROFILE),
    (features.heavy_hitter_cards, features_sql.HOT_CARDS),
    (scoring.rule_score, scoring_sql.RULE_SCORES),
    (scoring.score_transactions, scoring_sql.SCORED_TRANSACTIONS),
    (scoring.model_score, scoring_sql.MODEL_SCORES),
    (scoring.score_with_fallback, scoring_sql.SCORES_FROM_RESPONSES),
    (scoring.score_with_own_predictor, scoring_sql.CUSTOM_MODEL_SCORES),
    (scoring.evaluate_own_model, scoring_sql.CUSTOM_MODEL_SUMMARY),
    (scoring.compare_model_versions, scoring_sql.DECISION_CHANGES),
    (scoring.rule_hit_report, scoring_sql.RULE_HITS),
    (archive.throughput_summary, archive_sql.THROUGHPUT),
    (archive.feature_review, archive_sql.FEATURE_PREVIEW),
    (archive.fraud_audit, archive_sql.FLAGGED_TRANSACTIONS),
    (archive.monthly_volume_report, archive_sql.MONTHLY_VOLUME),
    (archive.archive_integrity_audit, archive_sql.INTEGRITY_BY_DAY),
    (archive.alert_cases, archive_sql.ALERT_CASES),
    (archive.linked_card_rings, archive_sql.CARD_RINGS),
    (archive.scan_archive, archive_sql.TIME_RANGE),
    (archive.write_archive, archive_sql.DAYS_AFTER_APPEND),
    (archive.merge_archive, archive_sql.MERGED_ARCHIVE),
    (archive.rescore_fallback_rows, archive_sql.RESCORED_ARCHIVE),
    (archive.compact_archive, archive_sql.FIRST_SCORED_ROWS),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX),
    (evaluation.classification_report, evaluation_sql.CLASSIFICATION_REPORT),
    (evaluation.roc_auc, evaluation_sql.ROC_AUC),
    (evaluation.log_loss, evaluation_sql.LOG_LOSS),
    (evaluation.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP),
    (evaluation.daily_model_quality, evaluation_sql.DAILY_QUALITY),
    (evaluation.feature_drift, evaluation_sql.FEATURE_DRIFT),
    (monitoring.operations_dashboard, monitoring_sql.DASHBOARD),
    (monitoring.worker_utilization, monitoring_sql.WORKER_CPU),
    (monitoring.lag_alert, monitoring_sql.LAG_INCIDENTS),
    (monitoring.backlog_alert, monitoring_sql.BACKLOG_INCIDENTS),
    (monitoring.fraud_volume_alert, monitoring_sql.FRAUD_SURGES),
    (monitoring.scoring_health, monitoring_sql.WRITE_RATE),
    (monitoring.ingest_rate, monitoring_sql.PUBLISH_RATE),
    (monitoring.ingestion_delay, monitoring_sql.INGESTION_DELAY),
    (monitoring.peak_throughput, monitoring_sql.HOURLY_PEAKS),
    (monitoring.backlog_mean, monitoring_sql.MEAN_BACKLOG),
    (monitoring.lag_max, monitoring_sql.MAX_LAG),
    (monitoring.latency_report, monitoring_sql.DAILY_LATENCY),
    (monitoring.delivery_audit, monitoring_sql.ACK_RECONCILIATION),
    (monitoring.endpoint_availability, monitoring_sql.HOURLY_AVAILABILITY),
    (streams.read_messages, streams_sql.LANDED_MESSAGES),
    (streams.write_dead_letters, streams_sql.DEAD_LETTERS),
    (streams.stream_rolling_features, streams_sql.LIVE_SPEND),
    (streams.stream_impossible_travel, streams_sql.LIVE_TRAVEL),
    (streams.stream_warm_start, streams_sql.WARM_START_FEATURES),
    (streams.stream_model_swap, streams_sql.SCORES_DURING_ROLLOUT),
    (streams.stream_dedup_transactions, streams_sql.DEDUPLICATED_FEATURES),
    (streams.stream_event_order_features, streams_sql.REORDERED_FEATURES),
    (streams.stream_fraud_volume_alert, streams_sql.FRAUD_NOTIFICATIONS),
    (streams.stream_lag_alert, streams_sql.LIVE_LAG_INCIDENTS),
    (streams.stream_backlog_alert, streams_sql.LIVE_BACKLOG_INCIDENTS),
    (streams.stream_failure_panel, streams_sql.FAILURE_PANEL),
    (streams.stream_metric_panels, streams_sql.METRIC_PANELS),
    (streams.stream_overdue_messages, streams_sql.OVERDUE_MESSAGES),
    (streams.stream_upsert_labels, shared_sql.CURRENT_LABELS),
    (training.class_balance, training_sql.CLASS_BALANCE),
    (training.feature_profile, training_sql.FEATURE_PROFILE),
    (training.retraining_set, training_sql.TRAINING_ROWS),
]

QUERY_SQL_PAIRS_IGNORING_WRITE_TIME = [
    (ingest.batch_score_messages, ingest_sql.REBUILT_ARCHIVE),
    (archive.write_alerts, archive_sql.ALERTS),
    (streams.stream_score_transactions, streams_sql.RULE_SCORED_ARCHIVE),
    (streams.stream_score_with_model, streams_sql.MODEL_ALERTS),
]


@pytest.fixture(scope="module", params=["given", "rough"])
def data_dir(request, data_dir, tmp_path_factory):
    return (
        data_dir
        if request.param == "given"
        else write_dataset(tmp_path_factory.mktemp("rough"))
    )


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
        yield lambda query: futures[query].result()
        pool.shutdown(cancel_futures=True)


def parametrize_queries(pairs):
    return pytest.mark.parametrize(
        ("query", "sql"), pairs, ids=[query.__name__ for query, _ in pairs]
    )


@parametrize_queries(QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(result_of, data_dir, query, sql):
    assert_matches_sql(result_of(query), sql, data_dir)


@parametrize_queries(QUERY_SQL_PAIRS_IGNORING_WRITE_TIME)
def test_written_table_matches_reference_sql(result_of, data_dir, query, sql):
    written_table = result_of(query)
    assert written_table["processed_timestamp"].null_count == 0
    assert_matches_sql(written_table.drop_columns("processed_timestamp"), sql, data_dir)
