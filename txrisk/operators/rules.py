"""Fallback rules that score a transaction when no model prediction is available."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from txrisk.functions.numeric import finite_or_null, safe_divide
from txrisk.schemas import MODEL_INPUT


@dataclass(frozen=True)
class Rule:
    """A condition on the model features and the fraud probability assigned when it matches."""

    name: str
    score: float
    condition: Callable[[Mapping[str, Column]], Column]

    def applies(self) -> Column:
        """Return a non-null match flag, which is false if a required feature is null or non-finite."""
        features = {name: finite_or_null(name) for name in MODEL_INPUT.names}
        return coalesce(self.condition(features), lit(False))


# The model version recorded for rule-based scores, the default score when no rule matches, and the rule definitions.
FALLBACK_VERSION = "local-heuristic-fallback"
BASELINE_SCORE = 0.01
RULES = (
    Rule("high_amount", 0.85, lambda row: row["amount"] > 1000),
    Rule("travel", 0.95, lambda row: row["impossible_travel"] == 1),
    Rule(
        "burst",
        0.92,
        lambda row: (row["tx_count_10m"] >= 6) & (row["tx_sum_10m"] > 500),
    ),
    Rule(
        "medium_spend",
        0.82,
        lambda row: (row["tx_count_10m"] >= 3) & (row["amount"] > 300),
    ),
)


def rule_probability(rules: Sequence[Rule] = RULES) -> Column:
    """Return the highest score among the matching rules, with ``BASELINE_SCORE`` as a lower bound."""
    scores = [when(rule.applies(), rule.score) for rule in rules]
    return greatest(lit(BASELINE_SCORE), *scores) if scores else lit(BASELINE_SCORE)


def backtest(examples: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each rule's total, exclusive and fraud hit counts, precision and recall on labelled examples."""
    hit_flags = [col(f"fired_{index}") for index in range(len(rules))]
    evaluated = examples.withColumns(
        {f"fired_{index}": rule.applies() for index, rule in enumerate(rules)}
    )
    is_sole_hit = sum(hit.cast("int") for hit in hit_flags) == 1
    is_fraud = col("label") == 1
    rule_metrics = (
        struct(
            lit(rule.name).alias("rule_name"),
            count_if(hit).alias("hits"),
            count_if(hit & is_sole_hit).alias("sole_hits"),
            count_if(hit & is_fraud).alias("fraud_hits"),
            safe_divide(count_if(hit & is_fraud), count_if(hit), 0.0).alias(
                "precision_score"
            ),
            safe_divide(count_if(hit & is_fraud), count_if(is_fraud), 0.0).alias(
                "recall_score"
            ),
        )
        for rule, hit in zip(rules, hit_flags, strict=True)
    )
    return evaluated.agg(array(*rule_metrics).alias("entries")).select(
        inline("entries")
    )
