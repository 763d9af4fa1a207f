"""Explain why a tree model flags a transaction, using the exact Shapley value of each feature in log-odds."""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from txrisk.functions.reuse import with_pushdown_barrier
from txrisk.models.scorers import predict_with_ensemble, build_feature_matrix
from txrisk.models.trees import FEATURE_COUNT, TreeEnsemble
from txrisk.operators.drift import profile_by_label
from txrisk.operators.features import model_input_columns
from txrisk.operators.scoring import FRAUD_THRESHOLD
from txrisk.schemas import DOUBLE, MODEL_INPUT, build_schema

EXPLANATION_SCHEMA = build_schema(
    base_score=DOUBLE,
    amount_effect=DOUBLE,
    count_effect=DOUBLE,
    sum_effect=DOUBLE,
    travel_effect=DOUBLE,
)


def compute_genuine_medians(examples: DataFrame) -> np.ndarray:
    """Return each feature's exact median over genuine transactions, or NaN if the feature has no values."""
    medians = dict(
        profile_by_label(examples.where("label = 0"))
        .select("feature", "median_value")
        .collect()
    )
    return np.array([medians.get(name) for name in MODEL_INPUT.names], float)


def compute_shapley_values(
    model: TreeEnsemble, features: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    """For each row, return the log-odds at the ``baseline`` followed by each feature's Shapley value.

    A coalition's value is the log-odds with its features set to the row's values and the rest set to the baseline.
    A row is all NaN if the model cannot score one of its coalitions.
    """
    coalitions = range(2**FEATURE_COUNT)
    feature_bits = 1 << np.arange(FEATURE_COUNT)
    values = np.array(
        [
            model.log_odds(np.where(mask & feature_bits, features, baseline))
            for mask in coalitions
        ]
    )
    effects = [
        sum(
            (values[mask | feature_bit] - values[mask])
            / (FEATURE_COUNT * comb(FEATURE_COUNT - 1, mask.bit_count()))
            for mask in coalitions
            if not mask & feature_bit
        )
        for feature_bit in feature_bits
    ]
    return np.where(np.isnan(values).any(axis=0), np.nan, [values[0], *effects]).T


def explain_alerts(
    df: DataFrame,
    model: TreeEnsemble,
    baseline: np.ndarray,
    threshold: float = FRAUD_THRESHOLD,
) -> DataFrame:
    """Return the flagged rows with ``fraud_probability`` and the ``EXPLANATION_SCHEMA`` columns, without a shuffle."""

    @arrow_udf(EXPLANATION_SCHEMA)
    def explain(*features: pa.Array) -> pa.Array:
        columns = compute_shapley_values(
            model, build_feature_matrix(features), baseline
        ).T
        return pa.StructArray.from_arrays(
            [pa.array(col, from_pandas=True) for col in columns],
            EXPLANATION_SCHEMA.names,
        )

    scored = with_pushdown_barrier(
        df, "fraud_probability", predict_with_ensemble(model, "").probability
    )
    explanation = explain(*model_input_columns())
    flagged = scored.where(F.col("fraud_probability") >= threshold)
    return flagged.withColumns(
        {name: explanation[name] for name in EXPLANATION_SCHEMA.names}
    )
