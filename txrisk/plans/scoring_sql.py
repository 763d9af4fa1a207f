"""DuckDB SQL equivalents of the queries in :mod:`txrisk.plans.scoring`."""

from txrisk.plans.features_sql import BATCH_FEATURES
from txrisk.plans.shared_sql import (
    COMPLETE_EXAMPLES,
    FEATURE_COLUMNS,
    FINITE_FEATURES,
    RULE_CONDITIONS,
    SCORE_COLUMNS,
    model_predictions,
    scored,
    strict_json,
)

RULE_SCORES = (
    f"SELECT example_id, {SCORE_COLUMNS} FROM ({scored('FROM training_examples')})"
)

SCORED_TRANSACTIONS = f"""
SELECT seq, transaction_id, card_id, amount, {FEATURE_COLUMNS}, {SCORE_COLUMNS} FROM ({scored(BATCH_FEATURES)})
"""

MODEL_SCORES = f"""
SELECT example_id, answer AS fraud_probability, answer >= 0.8 AS is_fraud
FROM ({model_predictions("FROM training_examples", "'gbt-4'")})
"""

LAST_VALID_RESPONSES = f"""
WITH last_calls AS (
  SELECT seq, http_status, model_version AS called_version, ({strict_json("response")}) -> '$.predictions[0]' AS head
  FROM endpoint_calls QUALIFY row_number() OVER (PARTITION BY seq ORDER BY called_ts DESC, call_id DESC) = 1),
answers AS (
  SELECT *, CASE WHEN json_type(head) != 'ARRAY' THEN head WHEN json_array_length(head) > 1 THEN head -> '$[1]'
                 ELSE head -> '$[0]' END AS value
  FROM last_calls)
SELECT seq, called_version, try_cast(value ->> '$' AS DOUBLE) AS answer
FROM answers
WHERE http_status = 200 AND json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND answer BETWEEN 0 AND 1
"""

SCORES_FROM_RESPONSES = f"""
SELECT seq, {SCORE_COLUMNS}
FROM ({scored(f"FROM ({BATCH_FEATURES}) LEFT JOIN ({LAST_VALID_RESPONSES}) USING (seq)", "answer", "called_version")})
"""

EXAMPLE_PREDICTIONS = f"""
SELECT *, amount / 2048 + impossible_travel / 2 AS raw,
       CASE WHEN {FINITE_FEATURES} AND tx_count_10m <= 8 AND raw BETWEEN 0 AND 1 THEN raw END AS answer
FROM training_examples
"""

CUSTOM_MODEL_SCORES = f"""
SELECT example_id, {SCORE_COLUMNS} FROM ({scored(EXAMPLE_PREDICTIONS, "answer", "'own-1'")})
"""

CUSTOM_MODEL_SUMMARY = f"""
WITH answers AS (
  SELECT label, least(tx_sum_10m / 2048 + impossible_travel / 2, 1) AS raw,
         CASE WHEN amount <= 4000 AND raw >= 0 THEN raw END AS p
  FROM ({COMPLETE_EXAMPLES}))
SELECT count(*) - count(p) AS unanswered,
       count(*) FILTER (label = 1 AND p > 0.5) AS true_positives,
       count(*) FILTER (label = 0 AND p > 0.5) AS false_positives,
       count(*) FILTER (label = 1 AND p <= 0.5) AS false_negatives,
       count(*) FILTER (label = 0 AND p <= 0.5) AS true_negatives,
       true_positives / greatest(true_positives + false_positives, 1) AS precision_score,
       true_positives / greatest(true_positives + false_negatives, 1) AS recall_score,
       2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1) AS f1_score,
       (SELECT coalesce(sum(if(fraud.p = genuine.p, 1, 2)), 0) / 2
        FROM answers fraud JOIN answers genuine ON fraud.p >= genuine.p WHERE fraud.label = 1 AND genuine.label = 0)
         / nullif((true_positives + false_negatives) * (false_positives + true_negatives), 0) AS auc
FROM answers
"""

DECISION_CHANGES = f"""
WITH both_scores AS ({model_predictions(model_predictions("FROM tx_archive", "'gbt-3'", "before"), "'gbt-4'", "after")})
SELECT current_flag, candidate_flag, count(before) AS row_count, coalesce(sum(amount), 0) AS amount_sum,
       avg(abs(before - after)) AS mean_abs_change
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) flags(current_flag, candidate_flag)
LEFT JOIN both_scores ON current_flag = (before >= 0.8) AND candidate_flag = (after >= 0.8)
GROUP BY ALL
"""

MATCHED_RULES = ", ".join(
    f"CASE WHEN {condition} THEN '{name}' END"
    for name, condition in RULE_CONDITIONS.items()
)

RULE_HITS = f"""
WITH examples AS (SELECT label, list_distinct([{MATCHED_RULES}]) AS met FROM ({COMPLETE_EXAMPLES}))
SELECT rule_name, count(label) AS hits, count(*) FILTER (len(met) = 1) AS sole_hits,
       count(*) FILTER (label = 1) AS fraud_hits, coalesce(avg(label), 0) AS precision_score,
       fraud_hits / (SELECT greatest(sum(label), 1) FROM examples) AS recall_score
FROM (SELECT unnest({list(RULE_CONDITIONS)}) AS rule_name)
LEFT JOIN (SELECT *, unnest(met) AS rule_name FROM examples) USING (rule_name)
GROUP BY rule_name
"""
