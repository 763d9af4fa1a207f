"""Queries that prepare training examples and train the classifier."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, unix_micros

from txrisk.functions.clock import from_micros
from txrisk.jobs import training
from txrisk.jobs.promotion import DECISION_LOG_LAYOUT, PromotionCycle, PromotionPolicy
from txrisk.models.boosting import BoostingConfig
from txrisk.operators import drift, splits
from txrisk.operators.evaluation import predicted_fraud
from txrisk.operators.labels import filter_complete_examples, build_training_examples
from txrisk.operators.scoring import FRAUD_THRESHOLD
from txrisk.plans.scoring import CURRENT_MODEL, LATEST_MODEL
from txrisk.plans.scratch import create_scratch_store, create_scratch_table
from txrisk.schemas import BOOLEAN, DOUBLE, INT, build_schema
from txrisk.session import create_literal_df, run_concurrently
from txrisk.sources.datasets import load
from txrisk.sources.layouts import TRAINING_ROWS

TEST_START_DATE = date(2025, 3, 3)
PARAM_GRID = tuple(
    BoostingConfig(trees=10, max_depth=depth, fraud_weight=weight)
    for depth in (3, 5)
    for weight in (1, 15)
)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete examples 80/20 into train and test sets, stratified by label."""
    return _split_examples(spark, data_dir).select("example_id", "label", "split")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and fraud rate of the train and test splits."""
    return splits.compute_split_balance(_split_examples(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's distribution separately for legitimate and fraudulent examples."""
    return drift.profile_by_label(load(spark, data_dir, "training_examples"))


def retraining_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archived features and their ground-truth labels to a training table and return its rows."""
    examples_df = build_training_examples(
        load(spark, data_dir, "tx_archive"), load(spark, data_dir, "fraud_labels")
    )
    return create_scratch_table(spark, TRAINING_ROWS, examples_df).read()


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the classifier, as ``train`` does, and return predictions for all complete examples."""
    scored_df = training.train(
        load(spark, data_dir, "training_examples"), create_scratch_store(spark)
    ).scored
    prediction = predicted_fraud().cast("int").alias("prediction")
    return scored_df.select(
        "example_id", "label", "split", "fraud_probability", prediction
    )


def retrain_from_archive(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Train on the labelled archive before ``test_from`` and return predictions for the holdout set."""
    archive_df = load(spark, data_dir, "tx_archive")
    labels_df = load(spark, data_dir, "fraud_labels")
    test_df = training.retrain(
        archive_df, labels_df, create_scratch_store(spark), test_from
    ).scored.filter("split = 'test'")
    is_fraud = (col("fraud_probability") >= FRAUD_THRESHOLD).alias("is_fraud")
    return test_df.select("transaction_id", "label", "fraud_probability", is_fraud)


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate tree depth and fraud class weight, and save a model with the best combination."""
    tuning_result = training.tune(
        load(spark, data_dir, "training_examples"),
        create_scratch_store(spark),
        PARAM_GRID,
    )
    rows = [
        {**asdict(config), "mean_auc": auc, "is_best": config == tuning_result.best}
        for config, auc in tuning_result.mean_auc.items()
    ]
    return create_literal_df(
        spark,
        rows,
        build_schema(max_depth=INT, fraud_weight=INT, mean_auc=DOUBLE, is_best=BOOLEAN),
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, cycles: int = 2
) -> DataFrame:
    """Replay label events through promotion cycles and return each cycle's decision.

    The latest deployed model serves initially, with the previous one as the rollback target. Fraud labels are split into
    quantile buckets by ``labeled_ts``: the first bucket is the initial history, and a cycle runs after each later one.
    """
    archive_df = load(spark, data_dir, "tx_archive")
    labels_df = load(spark, data_dir, "fraud_labels")
    store = create_scratch_store(spark)
    decision_log = create_scratch_table(spark, DECISION_LOG_LAYOUT)
    store.add(load(spark, data_dir, "model_trees"))
    store.release(CURRENT_MODEL)
    store.release(LATEST_MODEL)

    quantiles = [(index + 1) / (cycles + 1) for index in range(cycles + 1)]
    fraud_df = labels_df.filter(col("label") == 1)
    cutoffs = (
        fraud_df.agg(percentile_approx(unix_micros("labeled_ts"), quantiles)).first()[0]
        or []
    )
    periods = pairwise(from_micros(micros + 1) for micros in sorted(set(cutoffs)))
    schedule = [
        PromotionCycle(archive_df, labels_df, store, end, PromotionPolicy(end - start))
        for start, end in periods
    ]
    run_concurrently(spark, *(cycle.prepare for cycle in schedule))
    for cycle in schedule:
        cycle.run(decision_log)
    return decision_log.read().orderBy("decided_at")


def _split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.with_split(
        filter_complete_examples(load(spark, data_dir, "training_examples"))
    )
