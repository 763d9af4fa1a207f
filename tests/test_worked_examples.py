"""Tests for reports, using boundary values and inputs small enough to verify by hand."""

import math

import numpy as np
import pytest

from tests.builders import (
    make_archive_df,
    make_archive_row,
    at,
    make_event_json,
    make_df,
    make_log_entry,
    make_message,
    micros,
    sample,
    transaction,
    make_label_row,
)
from tests.helpers import assert_same_rows, collect_sorted_rows
from txrisk import schemas
from txrisk.models.explanation import (
    explain_alerts,
    compute_genuine_medians,
    compute_shapley_values,
)
from txrisk.models.trees import Tree, TreeEnsemble
from txrisk.operators import (
    archive_reports,
    dashboard,
    drift,
    evaluation,
    incidents,
    message_reports,
    queue_health,
)
from txrisk.operators.contract import Contract
from txrisk.operators.labels import build_training_examples
from txrisk.operators.messages import decode
from txrisk.plans import scoring


@pytest.fixture
def scores(spark):
    pairs = [(0.1, 0), (0.5, 0), (0.6, 0), (0.5, 1), (0.79, 1), (0.8, 1), (1.0, 1)]
    rows = [
        {"fraud_probability": probability, "label": label}
        for probability, label in pairs
    ]
    return make_df(
        spark,
        rows,
        schemas.build_schema(fraud_probability=schemas.DOUBLE, label=schemas.INT),
    )


def make_deliveries_df(spark, *intervals):
    rows = [
        {"ingest_ts": at(start), "ack_ts": None if end is None else at(end)}
        for start, end in intervals
    ]
    return make_df(
        spark, rows, schemas.build_schema(schemas.DELIVERY, ack_ts=schemas.TIMESTAMP)
    )


def test_prediction_cutoff_is_exclusive_and_alert_threshold_is_inclusive(scores):
    counts = [
        row[-1] for row in collect_sorted_rows(evaluation.confusion_matrix(scores))
    ]
    assert counts == [2, 1, 1, 3] + [3, 0, 2, 2]


def test_classification_report(scores):
    expected = [
        ("0", 2 / 3, 2 / 3, 2 / 3, 3),
        ("1", 3 / 4, 3 / 4, 3 / 4, 4),
        ("accuracy", None, None, 5 / 7, 7),
        ("macro avg", 17 / 24, 17 / 24, 17 / 24, 7),
        ("weighted avg", 5 / 7, 5 / 7, 5 / 7, 7),
    ]
    assert_same_rows(
        collect_sorted_rows(evaluation.classification_report(scores)), expected
    )


def test_log_loss(scores):
    assert_same_rows(
        collect_sorted_rows(evaluation.log_loss(scores)),
        [(7, -math.log(0.9 * 0.5 * 0.4 * 0.5 * 0.79 * 0.8) / 7)],
    )


def test_model_summary_counts_invalid_scores_separately(spark, scores):
    invalid_df = make_df(
        spark,
        [
            {"fraud_probability": probability, "label": 1}
            for probability in (None, 1.5, math.nan)
        ],
        scores.schema,
    )
    summary_df = evaluation.summarize_model(scores.union(invalid_df))
    assert_same_rows(
        collect_sorted_rows(summary_df), [(3, 3, 1, 1, 2, 0.75, 0.75, 0.75, 10.5 / 12)]
    )


def test_backlog_incident_requires_over_ten_thousand_for_three_minutes(spark):
    levels = {
        "on the limit": [5_000] * 3,
        "brief": [5_001, 5_001, 0],
        "fires": [5_001, 6_000, 5_001],
    }
    rows = [
        sample(
            0,
            "undelivered_messages",
            60 * minute,
            reading,
            resource_name=name,
            series=series,
        )
        for name, readings in levels.items()
        for minute, level in enumerate(readings)
        for series, reading in (
            ("steady", 5_000),
            ("moving", level - 10),
            ("moving", level + 10),
        )
    ]
    rows = [{**row, "sample_id": sample_id} for sample_id, row in enumerate(rows)]
    backlog_df = incidents.compute_backlog_by_minute(
        make_df(spark, rows + rows[2::3], schemas.METRIC_SAMPLE)
    )
    breaches_df = incidents.find_sustained_breaches(
        backlog_df, "subscription", incidents.BACKLOG_POLICY
    )
    assert collect_sorted_rows(breaches_df) == [
        ("fires", micros(0), micros(120), micros(180), 11_000.0)
    ]


def test_lag_is_grouped_by_acknowledgement_minute(spark):
    lag_df = queue_health.compute_max_lag(
        make_deliveries_df(spark, (0, 2), (10, 59.5), (30, 60), (40, None))
    )
    assert collect_sorted_rows(lag_df) == [(micros(0), 2, 49.5), (micros(60), 1, 30.0)]


def test_latency_targets_are_exclusive(spark):
    deliveries_df = make_deliveries_df(
        spark, (0, 0.199), (0, 0.2), (0, 0.499), (0, 0.5), (0, None)
    )
    assert collect_sorted_rows(queue_health.compute_daily_latency(deliveries_df)) == [
        (at(0).date(), 5, 4, 200.0, 500.0, 500.0, 0.75, 0.25)
    ]


def test_one_second_ingestion_delay_is_late_and_negative_delay_is_zero(spark):
    rows = [transaction(10, 10 - delay) for delay in (-5, 0.5, 1, 3)]
    delays_df = queue_health.compute_daily_ingestion_delay(
        make_df(spark, rows, schemas.TRANSACTION)
    )
    assert collect_sorted_rows(delays_df) == [(at(0).date(), 4, 500.0, 3_000.0, 0.5)]


def test_publish_rate_and_rejections_by_minute(spark):
    # All payloads except the first are intentionally invalid.
    messages = [
        make_message(0, make_event_json()),
        make_message(1, b"\xff"),
        make_message(59, "{"),
        make_message(60, "{"),
        make_message(181, "{}"),
    ]
    messages_df = make_df(spark, messages, schemas.MESSAGE)
    expected_rates = [
        (micros(0), 3, 3 / 60),
        (micros(60), 1, 1 / 60),
        (micros(180), 1, 1 / 60),
    ]
    assert collect_sorted_rows(queue_health.publish_rate(messages_df)) == expected_rates
    rejections = collect_sorted_rows(
        message_reports.count_rejections_by_minute(
            decode(messages_df, Contract.bundled())
        )
    )
    expected = [(0, "bad_json"), (0, "bad_utf8"), (60, "bad_json"), (180, "schema")]
    assert rejections == [(micros(second), reason, 1) for second, reason in expected]


def test_archive_reports(spark):
    flagged_fields = {"model_version": "gbt", "is_fraud": True}
    archive_df = make_archive_df(
        spark,
        [
            make_archive_row(1, 0, card_id="b"),
            make_archive_row(
                2, 10, card_id="a", fraud_probability=0.8, **flagged_fields
            ),
            make_archive_row(
                3, 20, card_id="a", fraud_probability=0.9, **flagged_fields
            ),
            make_archive_row(
                4,
                59,
                card_id="c",
                fraud_probability=None,
                is_fraud=None,
                model_version=None,
            ),
        ],
    )
    assert collect_sorted_rows(archive_reports.compute_throughput(archive_df)) == [
        (4, micros(1), micros(60))
    ]
    preview_rows = archive_reports.preview_features(archive_df, 3).toArrow().to_pylist()
    assert [(row["card_id"], row["event_ts"]) for row in preview_rows] == [
        ("a", at(20)),
        ("a", at(10)),
        ("b", at(0)),
    ]
    assert [
        row.transaction_id
        for row in archive_reports.get_flagged_transactions(archive_df).collect()
    ] == ["t3", "t2"]
    expected_rates = [
        (micros(0), 3, 3 / 60, 1, 1 / 3, 0),
        (micros(60), 1, 1 / 60, 0, 0.0, 1),
    ]
    assert (
        collect_sorted_rows(archive_reports.compute_write_rate(archive_df))
        == expected_rates
    )


def test_fraud_surge_requires_more_than_two_flagged_transactions_per_minute(spark):
    rows = [
        make_archive_row(0, 60 * minute, is_fraud=True)
        for minute, count in enumerate([2, 3, 4, 2])
        for _ in range(count)
    ]
    assert collect_sorted_rows(
        incidents.find_fraud_surges(make_archive_df(spark, rows))
    ) == [(micros(60), micros(180), 4, 7)]


def test_training_examples_use_earliest_features_and_latest_label(spark):
    archive_df = make_archive_df(
        spark,
        [
            make_archive_row(1, 9, amount=2.0),
            make_archive_row(1, 0, amount=1.0),
            make_archive_row(2),
            make_archive_row(3),
        ],
    )
    label_rows = [
        make_label_row(1, "t1", 0),
        make_label_row(2, "t1", 1),
        make_label_row(3, "t1", None, 99),
        make_label_row(4, "t2", None),
    ]
    examples_df = build_training_examples(
        archive_df, make_df(spark, label_rows, schemas.LABEL_EVENT)
    )
    assert collect_sorted_rows(examples_df, "transaction_id", "amount", "label") == [
        ("t1", 1.0, 1)
    ]


def test_dashboard_panels(spark):
    readings = {
        "publish_count": (60, 120),
        "undelivered_messages": (10, 30),
        "system_lag": (5, 7),
    }
    rows = [
        sample(0, metric, 5, value)
        for metric, values in readings.items()
        for value in values
    ]
    rows += [
        sample(0, "cpu_utilization", 5, utilization, series=name)
        for name, utilization in zip("aab", (0, 0.5, 1), strict=True)
    ]
    rows = [{**row, "sample_id": sample_id} for sample_id, row in enumerate(rows)]
    samples_df = make_df(spark, rows + rows[::2], schemas.METRIC_SAMPLE)
    logs_df = make_df(
        spark,
        [make_log_entry(entry_id, 5, "JSON decoding failed") for entry_id in (1, 1, 2)],
        schemas.LOG_ENTRY,
    )
    panels_df = dashboard.build_metric_panels(samples_df).union(
        dashboard.build_failure_panel(logs_df)
    )
    expected = [
        ("backlog", 20.0),
        ("lag", 7.0),
        ("publish_rate", 3.0),
        ("validation_failures", 2.0),
    ]
    assert collect_sorted_rows(panels_df, "panel", "panel_value") == expected
    assert collect_sorted_rows(
        dashboard.build_cpu_panel(samples_df), "workers", "cpu_mean", "cpu_busiest"
    ) == [(2, 0.625, 1.0)]


def test_drift_assigns_bin_edge_value_to_upper_bin(spark):
    serving_df, training_df = (
        make_archive_df(
            spark, [make_archive_row(0, amount=amount) for amount in amounts]
        )
        for amounts in ([10.0] * 3, [9.0] * 3)
    )
    drift_df = drift.compute_daily_drift(serving_df, training_df, {"amount": (10,)})
    assert_same_rows(
        collect_sorted_rows(drift_df, "feature", "psi"),
        [("amount", 2 * (7 / 8 - 1 / 8) * math.log(7))],
    )


def test_shapley_values_split_interactions_equally_and_are_zero_for_unused_features(
    spark,
):
    # The first tree outputs 4 only for a large amount with impossible travel. The second outputs 1 for a high count.
    model = TreeEnsemble(
        [Tree([0, 3, 3], [100, 0.5, 0.5], [0, 0, 0, 4]), Tree([1], [5], [-1, 1])]
    )
    examples = [
        {**dict.fromkeys(schemas.MODEL_INPUT.names, value), "label": int(value > 1)}
        for value in (0, 1, 900)
    ]
    baseline = compute_genuine_medians(make_df(spark, examples, schemas.EXAMPLE))
    archive_df = make_archive_df(
        spark,
        [
            make_archive_row(1, amount=500.0, impossible_travel=1, tx_count_10m=9),
            make_archive_row(2),
        ],
    )
    explanations_df = explain_alerts(archive_df, model, baseline).drop(
        *archive_df.columns
    )
    assert_same_rows(collect_sorted_rows(explanations_df), [(-1.0, 2.0, 2.0, 0.0, 2.0)])


def test_shapley_values_are_nan_if_any_feature_subset_has_no_prediction():
    model = TreeEnsemble([Tree([0, 3, 3], [100, 0.5, 0.5], [0, None, 0, 4])])
    assert np.isnan(
        compute_shapley_values(model, np.array([[500.0, 1, 1, 1]]), np.zeros(4))
    ).all()


def test_contributions_sum_to_log_odds_for_each_flagged_row(spark, small_data_dir):
    rows = scoring.explain_model_alerts(spark, small_data_dir).collect()
    assert [1 / (1 + math.exp(-sum(row[3:]))) for row in rows] == pytest.approx(
        [row.fraud_probability for row in rows]
    )
    assert min(row.fraud_probability for row in rows) >= 0.8
