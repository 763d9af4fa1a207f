"""Platt scaling: convert the inflated scores of a class-weighted model into calibrated probabilities.

For each model version, fit a logistic regression of the label on the log-odds of the score. A unit ridge penalty on
both coefficients guarantees that a solution exists. A bounded-size histogram provides a close initial estimate, which
Newton steps over all distinct scores then refine to convergence in two or three iterations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, hypot, lit, log, when

from txrisk.functions.numeric import sigmoid
from txrisk.operators.skew import salted_join
from txrisk.session import cached, materialize

CLIP_EPSILON = 1e-6
BINS_PER_UNIT = 512
TOLERANCE = 1e-6
MAX_PASSES = 50
FIT_SCHEMA = "model_version string, slope double, intercept double"


def log_odds(probability: Column) -> Column:
    """Return the log-odds, clipping the probability away from 0 and 1 to keep the result finite."""
    clipped = (
        when(probability < CLIP_EPSILON, CLIP_EPSILON)
        .when(probability > 1 - CLIP_EPSILON, 1 - CLIP_EPSILON)
        .otherwise(probability)
    )
    return log(clipped / (1 - clipped))


def with_calibrated_probability(
    scores: DataFrame, coefficients: DataFrame
) -> DataFrame:
    """Add ``calibrated_probability``, which is null for model versions not fitted by :func:`fit_calibration`."""
    calibrated = sigmoid(
        col("slope") * log_odds(col("fraud_probability")) + col("intercept")
    )
    joined_df = salted_join(
        scores,
        coefficients.select("model_version", "slope", "intercept"),
        ["model_version"],
        "left",
    )
    return joined_df.select(*scores.columns, calibrated.alias("calibrated_probability"))


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit ``slope`` and ``intercept`` for each ``model_version`` from labelled scores."""
    count_aggs = count("*").alias("rows"), F.sum("label").alias("frauds")
    distinct_scores_df = scores.groupBy(
        "model_version", log_odds(col("fraud_probability")).alias("x")
    ).agg(*count_aggs)
    with cached(distinct_scores_df) as score_counts_df:
        histogram_df = score_counts_df.groupBy(
            "model_version", floor(col("x") * BINS_PER_UNIT).alias("bin")
        ).agg(
            (F.sum(col("x") * col("rows")) / F.sum("rows")).alias("x"),
            F.sum("rows").alias("rows"),
            F.sum("frauds").alias("frauds"),
        )
        coefficients_df = histogram_df.groupBy("model_version").applyInPandas(
            _fit_histogram, FIT_SCHEMA
        )
        for iteration in range(1, MAX_PASSES + 1):
            coefficients_df = materialize(
                _newton_step(score_counts_df, coefficients_df)
            )
            if coefficients_df.where(col("moved") > TOLERANCE).isEmpty():
                return coefficients_df.drop("moved").withColumn(
                    "iterations", lit(iteration)
                )
    raise RuntimeError(f"calibration did not converge in {MAX_PASSES} passes")


def _newton_step(score_counts: DataFrame, coefficients: DataFrame) -> DataFrame:
    x = col("x")
    slope = col("slope")
    intercept = col("intercept")
    predicted = sigmoid(slope * x + intercept)
    residual = col("rows") * predicted - col("frauds")
    curvature = col("rows") * predicted * (1 - predicted)
    # The gradient is (g, h) and the Hessian is ((a, b), (b, c)). Both include the ridge penalty.
    g = F.sum(residual * x) + slope
    h = F.sum(residual) + intercept
    a = F.sum(curvature * x * x) + 1
    b = F.sum(curvature * x)
    c = F.sum(curvature) + 1
    slope_step = (c * g - b * h) / (a * c - b * b)
    intercept_step = (a * h - b * g) / (a * c - b * b)
    joined_df = salted_join(
        score_counts,
        coefficients.select("model_version", "slope", "intercept"),
        ["model_version"],
    )
    steps_df = joined_df.groupBy("model_version", "slope", "intercept").agg(
        F.sum("rows").alias("row_count"),
        slope_step.alias("slope_step"),
        intercept_step.alias("intercept_step"),
    )
    return steps_df.select(
        "model_version",
        "row_count",
        (slope - col("slope_step")).alias("slope"),
        (intercept - col("intercept_step")).alias("intercept"),
        hypot("slope_step", "intercept_step").alias("moved"),
    )


def _fit_histogram(bins: pd.DataFrame) -> pd.DataFrame:
    """Fit one model version's histogram with Newton's method, halving any step that would increase the loss."""
    design = np.column_stack([bins["x"], np.ones(len(bins))])
    row_counts = bins["rows"].to_numpy(float)
    fraud_counts = bins["frauds"].to_numpy(float)

    def compute_loss(coef: np.ndarray) -> float:
        margin = design @ coef
        return (
            fraud_counts @ np.logaddexp(0, -margin)
            + (row_counts - fraud_counts) @ np.logaddexp(0, margin)
            + coef @ coef / 2
        )

    coef = np.zeros(2)
    for _ in range(10 * MAX_PASSES):
        predicted = np.exp(-np.logaddexp(0, -design @ coef))
        hessian = design.T @ (
            design * (row_counts * predicted * (1 - predicted))[:, None]
        ) + np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (row_counts * predicted - fraud_counts) + coef
        )
        while compute_loss(coef - step) > compute_loss(coef):
            step /= 2
        coef -= step
        if np.hypot(*step) < TOLERANCE:
            break
    return pd.DataFrame(
        [(bins["model_version"].iloc[0], *coef)],
        columns=["model_version", "slope", "intercept"],
    )
