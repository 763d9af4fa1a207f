"""Queries that evaluate archived scores against ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import drift, evaluation
from txrisk.operators.calibration import fit_calibration
from txrisk.operators.labels import get_labelled_scores
from txrisk.sources.datasets import load


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by true and predicted class at the evaluation and serving thresholds."""
    return evaluation.confusion_matrix(_load_labelled_scores(spark, data_dir))


def classification_report(
    spark: SparkSession, data_dir: str, cut: float = evaluation.EVALUATION_THRESHOLD
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages and accuracy."""
    return evaluation.classification_report(_load_labelled_scores(spark, data_dir), cut)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return evaluation.roc_auc(_load_labelled_scores(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss for each model version in the archive."""
    return evaluation.log_loss(
        _load_labelled_scores(spark, data_dir), by=["model_version"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall at each candidate threshold."""
    return evaluation.sweep_thresholds(_load_labelled_scores(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mapping from raw scores to calibrated probabilities for each model version."""
    return fit_calibration(_load_labelled_scores(spark, data_dir))


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily precision, recall and label coverage per model version, to detect model degradation."""
    return evaluation.compute_daily_quality(
        load(spark, data_dir, "tx_archive"), load(spark, data_dir, "fraud_labels")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift (PSI) of served features relative to the training examples."""
    return drift.compute_daily_drift(
        load(spark, data_dir, "tx_archive"), load(spark, data_dir, "training_examples")
    )


def alert_budget_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds at which each model version would flag 1, 2 and 5 percent of transactions."""
    return evaluation.estimate_budget_thresholds(load(spark, data_dir, "tx_archive"))


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_scores(
        load(spark, data_dir, "tx_archive"), load(spark, data_dir, "fraud_labels")
    )
