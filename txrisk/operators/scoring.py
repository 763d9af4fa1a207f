"""Fraud scoring: use the model's prediction when it is valid, and fall back to the rules otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from txrisk.functions.numeric import is_probability
from txrisk.functions.reuse import evaluate_once
from txrisk.functions.strict_json import get_json_field, number, with_json
from txrisk.operators.rules import FALLBACK_VERSION, RULES, Rule, rule_probability

# Transactions at or above this probability are flagged as fraud.
FRAUD_THRESHOLD = 0.80
HTTP_OK = 200


class Prediction(NamedTuple):
    """A model's per-row probability and version. An invalid probability is treated as a missing prediction."""

    probability: Column
    version: Column


def with_scores(
    df: DataFrame,
    prediction: Prediction | None = None,
    threshold: float = FRAUD_THRESHOLD,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``fraud_probability``, ``is_fraud`` and ``model_version``, which identifies the scorer used."""
    model_score, version = prediction or (
        lit(None).cast("double"),
        lit(None).cast("string"),
    )
    has_valid_score = is_probability("_answer")
    probability = when(has_valid_score, col("_answer")).otherwise(
        rule_probability(rules)
    )
    scored = df.withColumn("_answer", model_score).withColumn(
        "fraud_probability", probability
    )
    decision_columns = {
        "is_fraud": col("fraud_probability") >= threshold,
        "model_version": when(has_valid_score, version).otherwise(FALLBACK_VERSION),
    }
    return scored.withColumns(decision_columns).drop("_answer")


def reply_probability(prediction: Column) -> Column:
    """Extract the fraud probability from a JSON number, or from the second (or only) element of a per-class array."""
    return evaluate_once(
        coalesce(
            get_json_field(prediction, 1), get_json_field(prediction, 0), prediction
        ),
        number,
    )


def with_logged_scores(
    df: DataFrame, calls: DataFrame, threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Score rows from a hosted model's call log, using only the latest call for each ``seq``."""
    ok_response = when(col("http_status") == HTTP_OK, col("response")).alias("response")
    latest_call = F.max(
        struct("called_ts", "call_id", ok_response, "model_version")
    ).alias("call")
    latest_calls = (
        calls.groupBy("seq").agg(latest_call).filter(col("call.response").isNotNull())
    )
    probability = reply_probability(get_json_field(col("reply"), "predictions", 0))
    logged_scores = with_json(latest_calls, "reply", col("call.response")).select(
        "seq",
        probability.alias("_probability"),
        col("call.model_version").alias("_version"),
    )
    prediction = Prediction(col("_probability"), col("_version"))
    # Force a sort-merge join: Spark underestimates the size of data extracted from a variant and would broadcast it.
    joined = df.join(logged_scores.hint("merge"), "seq", "left")
    return with_scores(joined, prediction, threshold).drop("_probability", "_version")


def compare_decisions(
    df: DataFrame,
    current: Column,
    candidate: Column,
    threshold: float = FRAUD_THRESHOLD,
) -> DataFrame:
    """Cross-tabulate the decisions of two models over the rows that both can score. Always returns four rows."""
    scored = df.select("amount", current.alias("current"), candidate.alias("candidate"))
    abs_change = F.abs(col("current") - col("candidate"))

    def aggregate_cell(current_flag: bool, candidate_flag: bool) -> Column:
        in_cell = ((col("current") >= threshold) == current_flag) & (
            (col("candidate") >= threshold) == candidate_flag
        )
        return struct(
            lit(current_flag).alias("current_flag"),
            lit(candidate_flag).alias("candidate_flag"),
            count_if(in_cell).alias("row_count"),
            coalesce(F.sum(when(in_cell, col("amount"))), lit(0.0)).alias("amount_sum"),
            avg(when(in_cell, abs_change)).alias("mean_abs_change"),
        )

    cells = (
        aggregate_cell(before, after)
        for before in (False, True)
        for after in (False, True)
    )
    return scored.agg(array(*cells).alias("cells")).select(inline("cells"))
