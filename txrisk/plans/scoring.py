"""Queries that score rows using rules, a tree model, hosted model responses or a custom predictor."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from txrisk.jobs.archive import score_table
from txrisk.models.explanation import (
    EXPLANATION_SCHEMA,
    explain_alerts,
    compute_genuine_medians,
)
from txrisk.models.scorers import (
    Predictor,
    predict_with_ensemble,
    predict_with_custom_model,
)
from txrisk.models.trees import TreeEnsemble
from txrisk.operators.evaluation import summarize_model
from txrisk.operators.features import filter_usable, with_card_features
from txrisk.operators.labels import filter_complete_examples
from txrisk.operators.rules import backtest
from txrisk.operators.scoring import (
    FRAUD_THRESHOLD,
    compare_decisions,
    with_logged_scores,
    with_scores,
)
from txrisk.schemas import MODEL_INPUT, SCORE
from txrisk.sources.datasets import load, load_transactions

CURRENT_MODEL = "gbt-3"
LATEST_MODEL = "gbt-4"


def rule_score(
    spark: SparkSession, data_dir: str, threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Score and classify each example with the fallback rules."""
    scored_df = with_scores(
        load(spark, data_dir, "training_examples"), threshold=threshold
    )
    return scored_df.select("example_id", *SCORE.names)


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-order features, rule scores and decisions for a full transactions table."""
    scored_df = score_table(load_transactions(spark, data_dir))
    return scored_df.select(
        "seq", "transaction_id", "card_id", *MODEL_INPUT.names, *SCORE.names
    )


def model_score(
    spark: SparkSession, data_dir: str, version: str = LATEST_MODEL
) -> DataFrame:
    """Score and classify each example with a tree model, returning nulls where it has no prediction."""
    probability = _model_probability(spark, data_dir, version).alias(
        "fraud_probability"
    )
    scored_df = load(spark, data_dir, "training_examples").select(
        "example_id", probability
    )
    return scored_df.withColumn("is_fraud", col("fraud_probability") >= FRAUD_THRESHOLD)


def score_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions from a hosted model's logged responses, falling back to the rules for missing or invalid ones."""
    features_df = with_card_features(filter_usable(load_transactions(spark, data_dir)))
    return with_logged_scores(
        features_df, load(spark, data_dir, "endpoint_calls")
    ).select("seq", *SCORE.names)


def example_predictor(features: np.ndarray) -> np.ndarray:
    """Return heuristic fraud scores. As with many predictors, one out-of-range row fails the whole batch."""
    amount, tx_count, _, impossible_travel = features.T
    if not np.isfinite(features).all() or (tx_count > 8).any():
        raise ValueError("features out of range")
    return amount / 2048 + impossible_travel / 2


def example_classifier(features: np.ndarray) -> np.ndarray:
    """Return heuristic probabilities for both classes. Any amount above 4000 fails the whole batch."""
    amount, _, spend, impossible_travel = features.T
    if (amount > 4000).any():
        raise ValueError("amount out of range")
    fraud_probability = np.minimum(spend / 2048 + impossible_travel / 2, 1)
    return np.column_stack([1 - fraud_probability, fraud_probability])


def score_with_own_predictor(
    spark: SparkSession,
    data_dir: str,
    predictor: Predictor = example_predictor,
    version: str = "own-1",
) -> DataFrame:
    """Score examples with a custom predictor that takes a feature matrix, falling back to the rules where it fails."""
    scored_df = with_scores(
        load(spark, data_dir, "training_examples"),
        predict_with_custom_model(predictor, version),
    )
    return scored_df.select("example_id", *SCORE.names)


def evaluate_own_model(
    spark: SparkSession, data_dir: str, predictor: Predictor = example_classifier
) -> DataFrame:
    """Evaluate a custom predictor on the complete labelled examples, using the same metrics as training."""
    examples = filter_complete_examples(load(spark, data_dir, "training_examples"))
    return summarize_model(
        examples.withColumn(
            "fraud_probability", predict_with_custom_model(predictor, "own").probability
        )
    )


def explain_model_alerts(
    spark: SparkSession, data_dir: str, version: str = LATEST_MODEL
) -> DataFrame:
    """Compute feature contributions for archived rows that the model flags, relative to genuine transaction medians."""
    model = TreeEnsemble.load(load(spark, data_dir, "model_trees"), version)
    baseline = compute_genuine_medians(load(spark, data_dir, "training_examples"))
    explanations = explain_alerts(load(spark, data_dir, "tx_archive"), model, baseline)
    return explanations.select(
        "transaction_id", "event_ts", "fraud_probability", *EXPLANATION_SCHEMA.names
    )


def compare_model_versions(
    spark: SparkSession,
    data_dir: str,
    current: str = CURRENT_MODEL,
    candidate: str = LATEST_MODEL,
) -> DataFrame:
    """Compare the current and candidate models' decisions on the archive before a rollout."""
    probabilities = (
        _model_probability(spark, data_dir, version) for version in (current, candidate)
    )
    return compare_decisions(load(spark, data_dir, "tx_archive"), *probabilities)


def rule_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each fallback rule on the labelled examples."""
    return backtest(
        filter_complete_examples(load(spark, data_dir, "training_examples"))
    )


def _model_probability(spark: SparkSession, data_dir: str, version: str) -> Column:
    return predict_with_ensemble(
        TreeEnsemble.load(load(spark, data_dir, "model_trees"), version), version
    ).probability
