"""Model evaluation metrics. Unless stated otherwise, the input has a ``fraud_probability`` and a ``label`` of 0 or 1."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    rint,
    sequence,
    struct,
    when,
)

from txrisk.functions.clock import utc_date
from txrisk.functions.numeric import is_probability, safe_divide, total
from txrisk.operators.labels import scorer_name, with_labels
from txrisk.operators.running import RunningSum, with_running_aggregates
from txrisk.operators.scoring import FRAUD_THRESHOLD
from txrisk.session import materialize

# Evaluation treats probabilities strictly above this threshold as fraud, regardless of the serving threshold.
EVALUATION_THRESHOLD = 0.5
MIN_LIKELIHOOD = 1e-15
QUANTILE_ACCURACY = 10_000


def predicted_fraud(threshold: float = EVALUATION_THRESHOLD) -> Column:
    """Return whether the fraud probability is strictly above ``threshold``."""
    return col("fraud_probability") > threshold


def confusion_matrix(
    scores: DataFrame, decision_rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute a confusion matrix per named decision rule, defaulting to the evaluation and serving thresholds."""
    decision_rules = decision_rules or {
        "evaluation": predicted_fraud(),
        "serving": col("fraud_probability") >= FRAUD_THRESHOLD,
    }
    cells = (
        struct(
            lit(name).alias("cut"),
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            _cell_count(label, prediction, decision).alias("row_count"),
        )
        for name, decision in decision_rules.items()
        for label in (0, 1)
        for prediction in (0, 1)
    )
    return scores.agg(array(*cells).alias("cells")).select(inline("cells"))


def classification_report(
    scores: DataFrame, threshold: float = EVALUATION_THRESHOLD
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages and accuracy."""
    classes = (0, 1)
    metric_names = ("precision_score", "recall_score", "f1_score")
    counts = scores.agg(
        *(
            _cell_count(label, label, predicted_fraud(threshold)).alias(
                f"right_{label}"
            )
            for label in classes
        ),
        *(
            count_if(predicted_fraud(threshold).cast("int") == label).alias(
                f"predicted_{label}"
            )
            for label in classes
        ),
        *(
            count_if(col("label") == label).alias(f"support_{label}")
            for label in classes
        ),
    )
    correct, predicted, support = (
        [col(f"{name}_{c}") for c in classes]
        for name in ("right", "predicted", "support")
    )
    total_support = support[0] + support[1]
    genuine_metrics, fraud_metrics = (
        (
            safe_divide(tp, n_pred, 0.0),
            safe_divide(tp, n_true, 0.0),
            safe_divide(2 * tp, n_pred + n_true, 0.0),
        )
        for tp, n_pred, n_true in zip(correct, predicted, support, strict=True)
    )
    metric_pairs = list(zip(genuine_metrics, fraud_metrics, strict=True))
    null_metric = lit(None).cast("double")

    def build_entry(name: str, values: Sequence[Column], row_count: Column) -> Column:
        metric_columns = (
            value.alias(metric)
            for metric, value in zip(metric_names, values, strict=True)
        )
        return struct(
            lit(name).alias("entry"), *metric_columns, row_count.alias("support")
        )

    entries = array(
        build_entry("0", genuine_metrics, support[0]),
        build_entry("1", fraud_metrics, support[1]),
        build_entry(
            "accuracy",
            (
                null_metric,
                null_metric,
                safe_divide(correct[0] + correct[1], total_support, 0.0),
            ),
            total_support,
        ),
        build_entry("macro avg", [(a + b) / 2 for a, b in metric_pairs], total_support),
        build_entry(
            "weighted avg",
            [
                safe_divide(a * support[0] + b * support[1], total_support, 0.0)
                for a, b in metric_pairs
            ],
            total_support,
        ),
    )
    return counts.select(inline(entries))


def roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half. The AUC is null unless both classes are present."""
    is_fraud = col("label") == 1
    class_counts = count_if(is_fraud).alias("frauds"), count_if(~is_fraud).alias(
        "genuines"
    )
    counts_by_score = materialize(
        scores.groupBy(*by, "fraud_probability").agg(*class_counts)
    )
    ranked = with_running_aggregates(
        counts_by_score,
        by,
        ["fraud_probability"],
        outranked=RunningSum(col("genuines")),
    )
    u_statistic = F.sum(col("frauds") * (col("outranked") + col("genuines") / 2))
    return ranked.groupBy(*by).agg(
        total("frauds").alias("positives"),
        total("genuines").alias("negatives"),
        safe_divide(
            u_statistic, F.sum("frauds").cast("double") * F.sum("genuines")
        ).alias("auc"),
    )


def summarize_model(
    predictions: DataFrame, threshold: float = EVALUATION_THRESHOLD
) -> DataFrame:
    """Return one row with the unscored count and, for scored examples, the confusion counts, fraud metrics and AUC.

    ``predictions`` is materialized so that potentially expensive inference runs only once.
    """
    predictions = materialize(predictions.select("label", "fraud_probability"))
    is_scored = coalesce(is_probability("fraud_probability"), lit(False))
    cells = {
        "true_positives": (1, 1),
        "false_positives": (0, 1),
        "false_negatives": (1, 0),
        "true_negatives": (0, 0),
    }
    decision = when(is_scored, predicted_fraud(threshold))
    counts = predictions.agg(
        count_if(~is_scored).alias("unanswered"),
        *(_cell_count(*cell, decision).alias(name) for name, cell in cells.items()),
    )
    tp, fp, fn, _ = map(col, cells)
    metrics = {
        "precision_score": safe_divide(tp, tp + fp, 0.0),
        "recall_score": safe_divide(tp, tp + fn, 0.0),
        "f1_score": safe_divide(2 * tp, 2 * tp + fp + fn, 0.0),
        "auc": roc_auc(predictions.filter(is_scored)).select("auc").scalar(),
    }
    return counts.withColumns(metrics)


def log_loss(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean negative log-likelihood of the labels, clipped to stay finite for scores of exactly 0 or 1."""
    probability = col("fraud_probability")
    likelihood = when(col("label") == 1, probability).otherwise(1 - probability)
    loss = -log(greatest(likelihood, lit(MIN_LIKELIHOOD)))
    return scores.groupBy(*by).agg(
        count("*").alias("row_count"), avg(loss).alias("log_loss")
    )


def sweep_thresholds(scores: DataFrame) -> DataFrame:
    """Compute alert volume, precision and recall at each whole-percent threshold from 1 to 99."""
    probability = col("fraud_probability")
    # 0.29 * 100 is just under 29 in floating point, so find the highest threshold met by comparing, not flooring.
    nearest_pct = rint(probability * 100)
    bucket_pct = when(probability >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    buckets = scores.groupBy(bucket_pct.alias("reached")).agg(
        count("*").alias("rows"), F.sum("label").alias("frauds")
    )
    histogram = buckets.agg(
        collect_list(struct("reached", "rows", "frauds")).alias("steps")
    )

    def sum_at_or_above(min_pct: Column | int, field: str) -> Column:
        matching_buckets = F.filter(
            "steps", lambda bucket: bucket["reached"] >= min_pct
        )
        return aggregate(
            matching_buckets,
            lit(0).cast("long"),
            lambda acc, bucket: acc + bucket[field],
        )

    threshold = col("threshold_pct")
    alerts = sum_at_or_above(threshold, "rows")
    true_alerts = sum_at_or_above(threshold, "frauds")
    frauds = sum_at_or_above(0, "frauds")
    return histogram.withColumn(
        "threshold_pct", explode(sequence(lit(1), lit(99)))
    ).select(
        threshold,
        alerts.alias("alerts"),
        true_alerts.alias("true_alerts"),
        (frauds - true_alerts).alias("missed"),
        safe_divide(true_alerts, alerts, 0.0).alias("precision_score"),
        safe_divide(true_alerts, frauds, 0.0).alias("recall_score"),
    )


def compute_daily_quality(archive: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute precision, recall and label coverage of archived predictions by event date and model version."""
    predictions = archive.select(
        "transaction_id",
        utc_date("event_ts").alias("event_date"),
        scorer_name(),
        coalesce("is_fraud", lit(False)).alias("flagged"),
    )
    flagged, label = col("flagged"), col("label")
    tp = count_if(flagged & (label == 1))
    fp = count_if(flagged & (label == 0))
    fn = count_if(~flagged & (label == 1))
    return (
        with_labels(predictions, verdicts, "left")
        .groupBy("event_date", "model_version")
        .agg(
            count("*").alias("row_count"),
            count(label).alias("labelled_rows"),
            tp.alias("true_alerts"),
            fp.alias("false_alerts"),
            fn.alias("missed"),
            safe_divide(tp, tp + fp).alias("precision_score"),
            safe_divide(tp, tp + fn).alias("recall_score"),
        )
    )


def estimate_budget_thresholds(
    archive: DataFrame, budgets_pct: Sequence[int] = (1, 2, 5)
) -> DataFrame:
    """Estimate the threshold at which each model version would flag a given percentage of its archived rows."""
    quantiles = [1 - budget / 100 for budget in budgets_pct]
    by_model = archive.filter(is_probability("fraud_probability")).groupBy(
        scorer_name()
    )
    approx_thresholds = by_model.agg(
        count("*").alias("row_count"),
        percentile_approx("fraud_probability", quantiles, QUANTILE_ACCURACY).alias(
            "threshold"
        ),
    )
    budget_threshold_pairs = arrays_zip(
        lit(list(budgets_pct)).alias("budget_pct"), "threshold"
    )
    by_budget = approx_thresholds.select(
        "model_version", "row_count", inline(budget_threshold_pairs)
    )
    return by_budget.select("model_version", "budget_pct", "row_count", "threshold")


def _cell_count(label: int, prediction: int, decision: Column) -> Column:
    return count_if((col("label") == label) & (decision.cast("int") == prediction))
