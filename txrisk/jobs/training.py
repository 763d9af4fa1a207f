"""Jobs that train, evaluate and save the classifier."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode, when

from txrisk.functions.clock import timestamp_literal
from txrisk.models.boosting import BoostingConfig, bin_examples, fit
from txrisk.models.scorers import predict_with_ensemble, routed_prediction
from txrisk.models.store import ModelStore
from txrisk.models.trees import TreeEnsemble
from txrisk.operators import evaluation
from txrisk.operators.arrival import with_arrival_features
from txrisk.operators.contract import Contract
from txrisk.operators.features import FEATURE_INPUT_COLUMNS
from txrisk.operators.labels import filter_complete_examples, build_training_examples
from txrisk.operators.messages import decode, is_valid
from txrisk.operators.splits import compute_split_balance, with_folds, with_split
from txrisk.schemas import MODEL_INPUT
from txrisk.session import job_defaults, materialize, run_concurrently

log = logging.getLogger(__name__)

DEFAULT_SETTINGS = BoostingConfig()
GENUINE = "none"


@dataclass(frozen=True)
class TrainingResult:
    """The saved model version, the scored examples with ``split`` and ``fraud_probability``, and the test report."""

    version: str
    scored: DataFrame
    report: dict[str, list[dict]]


@dataclass(frozen=True)
class TuningResult:
    """The mean cross-validated ROC AUC of each candidate, the best config and its saved model version."""

    mean_auc: dict[BoostingConfig, float | None]
    best: BoostingConfig
    version: str


def train(
    examples: DataFrame,
    store: ModelStore,
    config: BoostingConfig = DEFAULT_SETTINGS,
    id_column: str = "example_id",
    version: str | None = None,
) -> TrainingResult:
    """Train and evaluate on a random 80/20 train/test split, stratified by label."""
    split_df = with_split(
        filter_complete_examples(examples), id_column, seed=config.seed
    )
    return _train_and_test(split_df, store, config, version)


def retrain(
    archive: DataFrame,
    labels: DataFrame,
    store: ModelStore,
    test_start: datetime | date,
    config: BoostingConfig = DEFAULT_SETTINGS,
    version: str | None = None,
) -> TrainingResult:
    """Train on archived features and ground-truth labels, and test on transactions from ``test_start`` onwards."""
    split = when(col("event_ts") < timestamp_literal(test_start), "train").otherwise(
        "test"
    )
    examples_df = materialize(
        build_training_examples(archive, labels).withColumn("split", split)
    )
    return _train_and_test(examples_df, store, config, version)


def train_on_messages(
    messages: DataFrame,
    contract: Contract,
    store: ModelStore,
    cutoff: datetime | date,
    config: BoostingConfig = DEFAULT_SETTINGS,
) -> str:
    """Train on producer-labelled messages ingested before ``cutoff``, and return the saved version.

    Features are replayed in arrival order to match the live job exactly and avoid training/serving skew.
    """
    is_fraud = col("attributes.fraud_type") != GENUINE
    label = when(
        col("ingest_ts") < timestamp_literal(cutoff), is_fraud.cast("int")
    ).alias("label")
    with job_defaults(messages.sparkSession):
        valid_df = materialize(
            decode(messages, contract)
            .filter(is_valid())
            .select(*FEATURE_INPUT_COLUMNS, label)
        )
        examples_df = materialize(
            filter_complete_examples(with_arrival_features(valid_df)).select(
                *MODEL_INPUT.names, "label"
            )
        )
    return store.save(fit(bin_examples(examples_df), config))


def tune(
    examples: DataFrame,
    store: ModelStore,
    candidates: Sequence[BoostingConfig],
    num_folds: int = 3,
    id_column: str = "example_id",
) -> TuningResult:
    """Cross-validate candidates on the same folds, then refit the best on all examples. Ties go to the earlier one."""
    spark, fold = examples.sparkSession, col("fold")
    folds_df = with_folds(filter_complete_examples(examples), num_folds, id_column)
    train_dfs = [
        folds_df,
        *(folds_df.filter(fold != held_out) for held_out in range(num_folds)),
    ]
    full_set, *cv_train_sets = run_concurrently(
        spark, *(partial(bin_examples, df) for df in train_dfs)
    )
    fitted_models = iter(
        run_concurrently(
            spark,
            *(
                partial(fit, binned, config)
                for config in candidates
                for binned in cv_train_sets
            ),
        )
    )

    # Compute out-of-fold predictions for all candidates in a single scan.
    fold_models = [
        {
            str(held_out): TreeEnsemble(next(fitted_models))
            for held_out in range(num_folds)
        }
        for _ in candidates
    ]
    probabilities = array(
        *(
            routed_prediction(models, fold.cast("string")).probability
            for models in fold_models
        )
    )
    scored_df = folds_df.select("fold", "label", probabilities.alias("answers"))
    scored_df = scored_df.select(
        "fold", "label", posexplode("answers").alias("candidate", "fraud_probability")
    )
    auc_by_index = dict(
        evaluation.roc_auc(scored_df, ["candidate", "fold"])
        .groupBy("candidate")
        .avg("auc")
        .collect()
    )

    mean_auc = {
        candidate: auc_by_index.get(index) for index, candidate in enumerate(candidates)
    }
    best_config = max(candidates, key=lambda candidate: mean_auc[candidate] or 0.0)
    return TuningResult(mean_auc, best_config, store.save(fit(full_set, best_config)))


def _train_and_test(
    examples: DataFrame, store: ModelStore, config: BoostingConfig, version: str | None
) -> TrainingResult:
    version = store.save(
        fit(bin_examples(examples.filter("split = 'train'")), config), version
    )
    # Reload the saved model so that evaluation covers the artifact that scoring jobs will load.
    probability = predict_with_ensemble(store.load(version), version).probability
    scored_df = materialize(examples.withColumn("fraud_probability", probability))
    test_df = scored_df.filter("split = 'test'")
    sections = {
        "splits": lambda: compute_split_balance(scored_df).collect(),
        "classes": lambda: evaluation.classification_report(test_df).collect(),
        "roc_auc": lambda: evaluation.roc_auc(test_df).collect(),
        "confusion_matrix": lambda: evaluation.confusion_matrix(test_df).collect(),
    }
    results = run_concurrently(examples.sparkSession, *sections.values())
    report = {
        name: [row.asDict() for row in rows]
        for name, rows in zip(sections, results, strict=True)
    }
    store.add_report(version, report)
    log.info("saved model %s: %s", version, json.dumps(report))
    return TrainingResult(version, scored_df, report)
