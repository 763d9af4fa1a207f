"""Tests for report edge cases and the error bounds of approximate reports."""

import bisect
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct

from tests.builders import (
    make_archive_df,
    make_archive_row,
    at,
    make_df,
    make_lag_sample,
    micros,
    transaction,
    transactions,
)
from tests.helpers import arrow_to_tuples, collect_sorted_rows, run_sql
from txrisk import schemas
from txrisk.operators import (
    calibration,
    deliveries,
    evaluation,
    incidents,
    queue_health,
)
from txrisk.operators.cases import group_alerts_into_cases
from txrisk.operators.rings import find_card_rings
from txrisk.plans import archive, archive_sql, evaluation_sql, monitoring
from txrisk.plans import evaluation as evaluation_plans

SCORES_SCHEMA = "model_version string, fraud_probability double, label int"


def test_only_sustained_breach_opens_incident(spark):
    lags_by_job = {
        "at the limit": [60, 60],
        "recovers": [61, 10, 61],
        "goes silent": [61, None, 61],
        "stays": [61, 90, 61],
    }
    before_midnight = 18 * 3600 - 60
    samples = [
        make_lag_sample(job, before_midnight + 60 * minute, lag)
        for job, lags in lags_by_job.items()
        for minute, lag in enumerate([*lags, math.nan])
    ]
    lag_df = incidents.compute_lag_by_minute(
        make_df(spark, samples, schemas.METRIC_SAMPLE)
    )
    expected_times = (micros(before_midnight + seconds) for seconds in (0, 60, 180))
    assert collect_sorted_rows(
        incidents.find_sustained_breaches(lag_df, "job_name", incidents.LAG_POLICY)
    ) == [("stays", *expected_times, 90.0)]


def test_backlog_includes_idle_minutes_and_ignores_acks_before_ingest(spark):
    intervals = [(0, 20), (5, None), (30, 25), (125, 130)]
    rows = [
        {"ingest_ts": at(start), "ack_ts": end and at(end)} for start, end in intervals
    ]
    backlog_df = queue_health.compute_backlog(
        make_df(
            spark,
            rows,
            schemas.build_schema(schemas.DELIVERY, ack_ts=schemas.TIMESTAMP),
        )
    )
    assert collect_sorted_rows(backlog_df) == [
        (micros(0), 7 / 6, 2),
        (micros(60), 1.0, 1),
        (micros(120), 1.0, 1),
    ]


def test_peak_load_window_spans_hour_boundary_and_excludes_lower_bound(spark):
    arrivals = [{"ingest_ts": at(second)} for second in (-60, -59.5, -1, 0, 0, 0.5, 70)]
    peaks_df = queue_health.compute_hourly_peaks(
        make_df(spark, arrivals, schemas.DELIVERY)
    )
    assert collect_sorted_rows(peaks_df) == [
        (micros(-3600), 3, 2, 3, micros(-1)),
        (micros(0), 4, 3, 4, micros(0)),
    ]


def test_counts_deliveries_per_id_and_keeps_all_null_id_rows(spark):
    id_amount_pairs = (
        [("a", math.nan), ("a", math.nan), ("a", None), ("A", 1.0)]
        + [("", 1.0)] * 2
        + [(None, 1.0)] * 2
    )
    rows = [
        transaction(seq, transaction_id=tx_id, amount=amount)
        for seq, (tx_id, amount) in enumerate(id_amount_pairs)
    ]
    delivery_counts = collect_sorted_rows(
        deliveries.count_deliveries(transactions(spark, rows)),
        "seq",
        "deliveries",
        "variants",
    )
    assert delivery_counts == [(0, 3, 2), (3, 1, 1), (4, 2, 1), (6, 1, 1), (7, 1, 1)]


@pytest.mark.usefixtures("any_slicing")
def test_gap_over_ten_minutes_starts_new_case(spark):
    seconds = [0] * 50 + [599, 1199, 1799.000001]
    alerts = [
        make_archive_row(i % 7, second, is_fraud=True, fraud_probability=1.5)
        for i, second in enumerate(seconds)
    ]
    cases = collect_sorted_rows(
        group_alerts_into_cases(make_archive_df(spark, alerts)).drop(
            "card_id", "merchant_count"
        )
    )
    assert cases == [
        (micros(0), micros(1199), 52, 7, None),
        (micros(1799.000001), micros(1799.000001), 1, 1, None),
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_ring_detection_handles_long_chains_and_high_degree_devices(spark):
    chain = [f"chain-{i:03}" for i in range(120)]
    random.Random(0).shuffle(chain)
    edges = [
        (card, f"link-{i + offset}")
        for i, card in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(f"crowd-{i:03}", "kiosk") for i in range(200)]
    edges += [
        ("kiosk", "own"),
        ("loner", ""),
        ("other loner", ""),
        ("third loner", None),
    ]
    flagged_rows = [
        make_archive_row(0, card_id=card, device_id=device, is_fraud=True)
        for card, device in edges
    ]
    rings_df = find_card_rings(
        make_archive_df(
            spark,
            [*flagged_rows, make_archive_row(0, card_id=chain[0], device_id="kiosk")],
        )
    )
    sizes_df = rings_df.groupBy("ring_id", "ring_cards", "ring_devices").agg(
        count_distinct("card_id"), count("*")
    )
    assert collect_sorted_rows(sizes_df) == [
        ("chain-000", 120, 121, 120, 120),
        ("crowd-000", 200, 1, 200, 200),
    ]


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    rows = [("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.1, 0), ("b", 0.9, 1)]
    auc_df = evaluation.roc_auc(
        spark.createDataFrame(rows, SCORES_SCHEMA), ["model_version"]
    )
    assert collect_sorted_rows(auc_df) == [("a", 1, 2, 0.75), ("b", 1, 0, None)]


def test_sweep_thresholds_are_inclusive(spark):
    at_threshold = [pct / 100 for pct in range(1, 100)]
    below_threshold = [math.nextafter(pct / 100, 0) for pct in range(1, 100)]
    rows = [("a", p, 1) for p in at_threshold] + [("a", p, 0) for p in below_threshold]
    sweep_df = evaluation.sweep_thresholds(spark.createDataFrame(rows, SCORES_SCHEMA))
    actual = collect_sorted_rows(sweep_df, "threshold_pct", "alerts", "missed")
    assert actual == [(pct, 2 * (100 - pct) - 1, pct - 1) for pct in range(1, 100)]


def assert_optimal(fits, scores):
    """Assert that each fit has zero gradient, which identifies the unique minimum of the strictly convex loss."""
    assert sorted(fit.model_version for fit in fits) == sorted(
        {row[0] for row in scores}
    )
    for fit in fits:
        p, labels = np.array(
            [row[1:] for row in scores if row[0] == fit.model_version]
        ).T
        p = p.clip(1e-6, 1 - 1e-6)
        logits = np.log(p / (1 - p))
        residuals = 1 / (1 + np.exp(-(fit.slope * logits + fit.intercept))) - labels
        assert fit.row_count == len(logits)
        assert (
            residuals @ logits + fit.slope,
            residuals.sum() + fit.intercept,
        ) == pytest.approx((0, 0), abs=1e-7)


def test_calibration_minimizes_loss_per_model_version(spark, data_dir):
    scores = arrow_to_tuples(run_sql(evaluation_sql.LABELLED_SCORES, data_dir))
    assert_optimal(evaluation_plans.calibrate_scores(spark, data_dir).collect(), scores)


def test_calibration_handles_single_class_and_extreme_probabilities(spark):
    scores = (
        [("one class", 0.3, 0)] * 5
        + [("right", 0.0, 0), ("right", 1.0, 1)] * 500
        + [("wrong", 1.0, 0)]
    )
    assert_optimal(
        calibration.fit_calibration(
            spark.createDataFrame(scores, SCORES_SCHEMA)
        ).collect(),
        scores,
    )


def test_calibrated_scores_match_observed_fraud_rate(spark):
    rows = [
        ("inflated", p, int(i < fraud_count))
        for p, fraud_count in [(0.5, 20), (0.9, 200)]
        for i in range(1000)
    ]
    scores_df = spark.createDataFrame(rows, SCORES_SCHEMA)
    calibrated_df = calibration.with_calibrated_probability(
        scores_df, calibration.fit_calibration(scores_df)
    )
    actual = dict(
        collect_sorted_rows(
            calibrated_df, "fraud_probability", "calibrated_probability"
        )
    )
    assert actual == pytest.approx({0.5: 0.02, 0.9: 0.2}, abs=0.005)


def assert_near_quantile(estimate, sorted_values, quantile):
    min_rank = bisect.bisect_left(sorted_values, estimate) + 1
    max_rank = bisect.bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_alert_budget_thresholds_are_within_rank_tolerance(spark, data_dir):
    sql = """SELECT coalesce(model_version, 'unknown'), list(fraud_probability ORDER BY fraud_probability)
             FROM tx_archive WHERE fraud_probability BETWEEN 0 AND 1 GROUP BY 1"""
    scores_by_version = dict(arrow_to_tuples(run_sql(sql, data_dir)))
    estimates = collect_sorted_rows(
        evaluation_plans.alert_budget_threshold(spark, data_dir)
    )
    expected_counts = [
        (version, budget, len(scores_by_version[version]))
        for version in sorted(scores_by_version)
        for budget in (1, 2, 5)
    ]
    assert [row[:3] for row in estimates] == expected_counts
    for version, budget, _, threshold in estimates:
        assert_near_quantile(threshold, scores_by_version[version], 1 - budget / 100)


def test_endpoint_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    sql = """SELECT called_ts::DATE, model_version, list(latency_ms ORDER BY latency_ms)
             FROM (SELECT DISTINCT * FROM endpoint_calls) WHERE isfinite(latency_ms) GROUP BY 1, 2 ORDER BY 1, 2"""
    estimates = collect_sorted_rows(monitoring.approx_endpoint_latency(spark, data_dir))
    exact_rows = arrow_to_tuples(run_sql(sql, data_dir))
    for (*key, call_count, p50, p99, meets_target), (*exact_key, latencies) in zip(
        estimates, exact_rows, strict=True
    ):
        assert (key, call_count, meets_target) == (exact_key, len(latencies), p99 < 50)
        assert_near_quantile(p50, latencies, 0.5)
        assert_near_quantile(p99, latencies, 0.99)


def test_approx_active_cards_are_within_five_percent(spark, data_dir):
    exact_rows = sorted(
        arrow_to_tuples(run_sql(archive_sql.EXACT_ACTIVE_CARDS, data_dir))
    )
    for estimate, expected in zip(
        collect_sorted_rows(archive.approx_active_cards(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_sorted_reports_match_reference_order(spark, data_dir):
    preview_rows = arrow_to_tuples(archive.feature_review(spark, data_dir).toArrow())
    assert preview_rows == arrow_to_tuples(
        run_sql(archive_sql.FEATURE_PREVIEW, data_dir)
    )
    probabilities = archive.fraud_audit(spark, data_dir).toArrow()["fraud_probability"]
    assert (
        probabilities
        == run_sql(archive_sql.FLAGGED_TRANSACTIONS, data_dir)["fraud_probability"]
    )
