"""Scorers that build a :class:`~txrisk.operators.scoring.Prediction` for rows containing the model features."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping
from decimal import Decimal
from numbers import Real

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when

from txrisk.functions.clock import timestamp_literal
from txrisk.models.store import ModelStore
from txrisk.models.trees import MAX_NODES, ModelTooLargeError, TreeEnsemble
from txrisk.operators.features import model_input_columns
from txrisk.operators.scoring import Prediction

log = logging.getLogger(__name__)

# A model name containing this word means "no model yet".
PLACEHOLDER = "placeholder"

# Called once per DataFrame, such as a micro-batch. Returning ``None`` falls back to rule-based scoring for all rows.
Scorer = Callable[[DataFrame], Prediction | None]

# Takes a feature matrix with the columns amount, tx_count_10m, tx_sum_10m and impossible_travel, with NaN for null.
# Returns either the fraud probability or the (genuine, fraud) probabilities for each row.
Predictor = Callable[[np.ndarray], ArrayLike]


def rules_only(rows: DataFrame) -> None:
    """Return no prediction, so that all rows fall back to rule-based scoring."""


def is_placeholder(name: str) -> bool:
    """Return whether a model name is a placeholder rather than a real model."""
    return PLACEHOLDER in name.lower()


def predict_with_ensemble(model: TreeEnsemble, version: str) -> Prediction:
    """Score with one tree model, in Arrow batches. The probability is null for rows the model cannot score."""

    @arrow_udf("double")
    def predict(*features: pa.Array) -> pa.Array:
        return pa.array(model.predict(build_feature_matrix(features)), from_pandas=True)

    return Prediction(predict(*model_input_columns()), lit(version))


def routed_prediction(
    models: Mapping[str, TreeEnsemble], version: Column
) -> Prediction:
    """Score each row with the model selected by its ``version`` value."""

    @arrow_udf("double")
    def predict(versions: pa.Array, *features: pa.Array) -> pa.Array:
        matrix = build_feature_matrix(features)
        probabilities = np.full(len(versions), np.nan)
        for name in models.keys() & set(versions.unique().to_pylist()):
            mask = (
                pc.equal(versions, name).fill_null(False).to_numpy(zero_copy_only=False)
            )
            probabilities[mask] = models[name].predict(matrix[mask])
        return pa.array(probabilities, from_pandas=True)

    return Prediction(predict(version, *model_input_columns()), version)


def predict_with_custom_model(predictor: Predictor, version: str) -> Prediction:
    """Score with any function of a feature matrix, such as a model's ``predict_proba``, one Arrow batch per call.

    If a call raises or returns an invalid shape or dtype, the batch is bisected and retried. Only rows that fail
    individually get no prediction.
    """

    @arrow_udf("double")
    def predict(*features: pa.Array) -> pa.Array:
        return pa.array(
            predict_with_bisection(predictor, build_feature_matrix(features)),
            from_pandas=True,
        )

    return Prediction(
        predict.asNondeterministic()(*model_input_columns()), lit(version)
    )


def predict_with_bisection(predictor: Predictor, matrix: np.ndarray) -> np.ndarray:
    """Return each row's fraud probability, bisecting failed batches to isolate the failing rows, which get NaN."""
    try:
        predictions = np.asarray(predictor(matrix.copy()))
        if predictions.dtype.kind in "fiu" and predictions.shape in (
            (len(matrix),),
            (len(matrix), 1),
            (len(matrix), 2),
        ):
            return predictions.reshape(len(matrix), -1)[:, -1].astype(float)
    except Exception:
        log.debug("the predictor failed on %d rows", len(matrix), exc_info=True)
    if len(matrix) <= 1:
        return np.full(len(matrix), np.nan)
    return np.concatenate(
        [predict_with_bisection(predictor, half) for half in np.array_split(matrix, 2)]
    )


def make_batch_predictor(predict_fn: Callable[..., object]) -> Predictor:
    """Wrap a function of one row's four features (``None`` if missing). Errors and non-numeric results become NaN."""

    def predict_row(features: list[float]) -> float:
        try:
            result = predict_fn(
                *(None if math.isnan(value) else value for value in features)
            )
            return (
                float(result)
                if isinstance(result, Real | Decimal) and not isinstance(result, bool)
                else math.nan
            )
        except Exception:
            return math.nan

    return lambda matrix: [predict_row(features) for features in matrix.tolist()]


def make_version_scorer(read_trees: Callable[[], DataFrame], version: str) -> Scorer:
    """Build a scorer for one model version, falling back to the rules if it is a placeholder or cannot be loaded.

    A valid model that is too large to serve raises instead, so that model size never silently changes a score.
    """
    if is_placeholder(version):
        return rules_only
    try:
        model = TreeEnsemble.load(read_trees(), version)
    except ModelTooLargeError:
        raise
    except Exception:
        log.exception(
            "model %s could not be loaded, so the rules will score everything", version
        )
        return rules_only
    if not model:
        log.warning(
            "model %s has no trees, so the rules will score everything", version
        )
        return rules_only
    return lambda rows: predict_with_ensemble(model, version)


def make_release_scorer(store: ModelStore, arrival_time: str = "ingest_ts") -> Scorer:
    """Build a scorer that routes each row to the model version in effect at its ``arrival_time``.

    The release log is reread for each batch. Only the versions that batch needs are cached and sent to the executors.
    """
    model_cache: dict[str, TreeEnsemble] = {}

    def score_batch(rows: DataFrame) -> Prediction | None:
        nonlocal model_cache
        releases = store.releases()
        if not releases:
            return None
        version = coalesce(
            *(
                when(col(arrival_time) >= timestamp_literal(start), name)
                for start, name, _ in reversed(releases)
            )
        )
        required_versions = [
            row[0]
            for row in rows.select(version.alias("version"))
            .dropna()
            .distinct()
            .collect()
        ]
        model_cache = {
            name: model_cache.get(name) or store.load(name)
            for name in required_versions
        }
        if sum(model.nodes for model in model_cache.values()) > MAX_NODES:
            raise ModelTooLargeError(
                f"the models {', '.join(sorted(required_versions))} are too large to be served together"
            )
        return routed_prediction(model_cache, version)

    return score_batch


def build_feature_matrix(columns: tuple[pa.Array, ...]) -> np.ndarray:
    """Stack Arrow feature columns into a matrix with one row per transaction and NaN for null."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )
