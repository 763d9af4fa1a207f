"""Ground-truth labels and their joins to archived rows. The archive's ``is_fraud`` is a prediction, never a label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from txrisk.functions.numeric import is_probability
from txrisk.operators.features import has_model_input
from txrisk.operators.skew import salted_join
from txrisk.schemas import LABELLED_TRANSACTION, MODEL_INPUT


def has_valid_label() -> Column:
    """Return whether ``label`` is 0 (genuine) or 1 (fraud)."""
    return col("label").isin(0, 1)


def filter_complete_examples(examples: DataFrame) -> DataFrame:
    """Keep examples with a valid label and finite model features."""
    return examples.filter(has_valid_label() & has_model_input())


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest validly labelled verdict per transaction by ``labeled_ts``, then highest ``label_id``."""
    latest_verdict = F.max(struct("labeled_ts", "label_id", "label", "origin"))
    latest = (
        verdicts.filter(has_valid_label())
        .groupBy("transaction_id")
        .agg(latest_verdict.alias("verdict"))
    )
    return latest.select(
        "transaction_id",
        "verdict.label_id",
        "verdict.label",
        "verdict.origin",
        "verdict.labeled_ts",
    )


def with_labels(df: DataFrame, verdicts: DataFrame, how: str = "inner") -> DataFrame:
    """Join the latest ``label`` to each row on ``transaction_id``."""
    return salted_join(
        df,
        latest_verdicts(verdicts).select("transaction_id", "label"),
        ["transaction_id"],
        how,
    )


def scorer_name() -> Column:
    """Return ``model_version``, defaulting to ``unknown`` when null."""
    return coalesce("model_version", lit("unknown")).alias("model_version")


def get_labelled_scores(archive: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the model version, probability and label of each archived row that has a valid score and a label."""
    scores = archive.filter(is_probability("fraud_probability"))
    return with_labels(
        scores.select("transaction_id", scorer_name(), "fraud_probability"), verdicts
    )


def build_training_examples(archive: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Build one example per labelled transaction from its earliest scored record with complete features."""
    earliest_record = F.min(
        struct("processed_timestamp", "event_ts", *MODEL_INPUT.names)
    )
    deduplicated = (
        archive.filter(has_model_input())
        .groupBy("transaction_id")
        .agg(earliest_record.alias("row"))
    )
    labelled = deduplicated.select("transaction_id", "row.*").join(
        latest_verdicts(verdicts), "transaction_id"
    )
    return labelled.select(*LABELLED_TRANSACTION.names)
