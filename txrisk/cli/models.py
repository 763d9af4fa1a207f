"""CLI commands for training and releasing models."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from txrisk.jobs import promotion, training
from txrisk.models.boosting import BoostingConfig
from txrisk.models.store import ModelStore
from txrisk.operators.contract import Contract
from txrisk.operators.labels import build_training_examples
from txrisk.operators.rules import FALLBACK_VERSION
from txrisk.schemas import ARCHIVE_ROW, MESSAGE, TREE, LABEL_EVENT
from txrisk.sources.datasets import read_input
from txrisk.sources.layouts import TRAINING_ROWS
from txrisk.sources.tables import Table
from txrisk.sources.writes import replace


def training_set(
    spark: SparkSession, *, archive: str, verdicts: str, target: str
) -> None:
    """Write archived features joined with ground-truth labels. Train on them with --id-column transaction_id."""
    df = build_training_examples(
        read_input(spark, archive, ARCHIVE_ROW),
        read_input(spark, verdicts, LABEL_EVENT),
    )
    replace(Table.create(spark, target, TRAINING_ROWS), df)


def train(
    spark: SparkSession,
    *,
    source: str,
    models: str,
    version: str | None = None,
    id_column: str = "example_id",
    trees: int = BoostingConfig.trees,
    max_depth: int = BoostingConfig.max_depth,
    fraud_weight: int = BoostingConfig.fraud_weight,
) -> None:
    """Train the classifier on a labelled table, evaluate it using an 80/20 train/test split, and save it."""
    examples = spark.read.parquet(source)
    config = BoostingConfig(trees, max_depth, fraud_weight=fraud_weight)
    _print_report(
        training.train(
            examples, ModelStore.create(spark, models), config, id_column, version
        )
    )


def retrain(
    spark: SparkSession,
    *,
    archive: str,
    verdicts: str,
    models: str,
    test_from: datetime,
    version: str | None = None,
    trees: int = BoostingConfig.trees,
) -> None:
    """Train on the labelled archive, evaluate on a holdout of the latest data, and save a new model version."""
    inputs = read_input(spark, archive, ARCHIVE_ROW), read_input(
        spark, verdicts, LABEL_EVENT
    )
    _print_report(
        training.retrain(
            *inputs,
            ModelStore.create(spark, models),
            test_from,
            BoostingConfig(trees),
            version,
        )
    )


def train_on_messages(
    spark: SparkSession,
    *,
    source: str,
    contract: str,
    models: str,
    test_from: datetime,
    trees: int = BoostingConfig.trees,
) -> None:
    """Train on raw, producer-labelled messages using the streaming job's features, and save the model."""
    inputs = read_input(spark, source, MESSAGE), Contract.load(spark, contract)
    print(
        training.train_on_messages(
            *inputs, ModelStore.create(spark, models), test_from, BoostingConfig(trees)
        )
    )


def tune(
    spark: SparkSession,
    *,
    source: str,
    models: str,
    id_column: str = "example_id",
    trees: int = BoostingConfig.trees,
    max_depths: Sequence[int] = (3, 5),
    fraud_weights: Sequence[int] = (1, 15),
) -> None:
    """Tune tree depth and fraud weight with a cross-validated grid search, and save the best model."""
    param_grid = [
        BoostingConfig(trees, depth, fraud_weight=weight)
        for depth in max_depths
        for weight in fraud_weights
    ]
    examples = spark.read.parquet(source)
    result = training.tune(
        examples, ModelStore.create(spark, models), param_grid, id_column=id_column
    )
    for config, auc in result.mean_auc.items():
        print(
            f"depth {config.max_depth}, weight {config.fraud_weight}: mean ROC AUC {auc}"
        )
    print(f"saved {result.best} as {result.version}")


def promote(
    spark: SparkSession,
    *,
    archive: str,
    verdicts: str,
    models: str,
    at: datetime | None = None,
    test_days: float = 7,
    trees: int = BoostingConfig.trees,
) -> None:
    """Retrain, then promote the new model, keep the serving model or roll it back. Intended to run on a schedule."""
    inputs = read_input(spark, archive, ARCHIVE_ROW), read_input(
        spark, verdicts, LABEL_EVENT
    )
    store = ModelStore.create(spark, models)
    decision_log = Table.create(
        spark, f"{models}/decisions", promotion.DECISION_LOG_LAYOUT
    )
    policy = promotion.PromotionPolicy(
        timedelta(days=test_days), boosting=BoostingConfig(trees)
    )
    promotion.PromotionCycle(*inputs, store, at or datetime.now(UTC), policy).run(
        decision_log
    )


def import_models(spark: SparkSession, *, source: str, models: str) -> None:
    """Import a table of decision trees into a model store."""
    ModelStore.create(spark, models).add(read_input(spark, source, TREE))


def release(
    spark: SparkSession, *, models: str, version: str, at: datetime | None = None
) -> None:
    """Release a model version to the streams that run with --model released."""
    store = ModelStore.open(spark, models)
    if version not in (*store.versions(), FALLBACK_VERSION):
        raise ValueError(f"{models} has no version {version}")
    store.release(version, at or datetime.now(UTC))


def _print_report(result: training.TrainingResult) -> None:
    print(json.dumps({"version": result.version, **result.report}, indent=2))


COMMANDS = (
    training_set,
    train,
    retrain,
    train_on_messages,
    tune,
    promote,
    import_models,
    release,
)
