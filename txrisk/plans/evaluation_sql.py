"""DuckDB reference SQL for the queries in :mod:`txrisk.plans.evaluation`."""

from txrisk.plans.shared_sql import CURRENT_LABELS
from txrisk.plans.training_sql import FEATURE_VALUES

LABELLED_SCORES = f"""
SELECT coalesce(model_version, 'unknown') AS model_version, fraud_probability AS p, label
FROM tx_archive JOIN ({CURRENT_LABELS}) USING (transaction_id)
WHERE fraud_probability BETWEEN 0 AND 1
"""

CONFUSION_MATRIX = f"""
WITH scores AS ({LABELLED_SCORES})
SELECT cut, cells.label, prediction,
       (SELECT count(*) FROM scores
        WHERE scores.label = cells.label AND if(cut = 'serving', p >= 0.8, p > 0.5)::INT = prediction) AS row_count
FROM (SELECT unnest(['evaluation', 'serving']) AS cut, *
      FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) pairs(label, prediction)) cells
"""

CLASSIFICATION_REPORT = f"""
WITH scores AS (SELECT label, (p > 0.5)::INT AS prediction FROM ({LABELLED_SCORES})),
measured AS (
  SELECT class::VARCHAR AS entry,
         (SELECT coalesce(avg((label = prediction)::INT), 0) FROM scores WHERE prediction = class) AS p,
         (SELECT coalesce(avg((label = prediction)::INT), 0) FROM scores WHERE label = class) AS r,
         (SELECT count(*) FROM scores WHERE label = class) AS n
  FROM (VALUES (0), (1)) both_classes(class)),
classes AS (
  SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f, n / greatest(sum(n) OVER (), 1) AS share FROM measured)
SELECT entry, p AS precision_score, r AS recall_score, f AS f1_score, n AS support FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(avg((label = prediction)::INT), 0), count(*) FROM scores
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(p * share), sum(r * share), sum(f * share), sum(n)::BIGINT FROM classes
"""

ROC_AUC = f"""
WITH scores AS ({LABELLED_SCORES})
SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (SELECT coalesce(sum(if(fraud.p = genuine.p, 1, 2)), 0) / 2
        FROM scores fraud JOIN scores genuine ON fraud.p >= genuine.p
        WHERE fraud.label = 1 AND genuine.label = 0) / nullif(positives * negatives, 0) AS auc
FROM scores
"""

LOG_LOSS = f"""
SELECT model_version, count(*) AS row_count, avg(-ln(greatest(if(label = 1, p, 1 - p), 1e-15))) AS log_loss
FROM ({LABELLED_SCORES}) GROUP BY model_version
"""

THRESHOLD_SWEEP = f"""
WITH scores AS ({LABELLED_SCORES})
SELECT threshold_pct, alerts, true_alerts, frauds - true_alerts AS missed,
       true_alerts / greatest(alerts, 1) AS precision_score, true_alerts / greatest(frauds, 1) AS recall_score
FROM (SELECT range::INT AS threshold_pct, count(label) AS alerts, count(*) FILTER (label = 1) AS true_alerts,
             (SELECT count(*) FROM scores WHERE label = 1) AS frauds
      FROM range(1, 100) LEFT JOIN scores ON p >= range / 100 GROUP BY range)
"""

DAILY_QUALITY = f"""
SELECT *, true_alerts / nullif(true_alerts + false_alerts, 0) AS precision_score,
       true_alerts / nullif(true_alerts + missed, 0) AS recall_score
FROM (SELECT event_ts::DATE AS event_date, coalesce(model_version, 'unknown') AS model_version, count(*) AS row_count,
             count(label) AS labelled_rows, count(*) FILTER (is_fraud AND label = 1) AS true_alerts,
             count(*) FILTER (is_fraud AND label = 0) AS false_alerts,
             count(*) FILTER (is_fraud IS NOT TRUE AND label = 1) AS missed
      FROM tx_archive LEFT JOIN ({CURRENT_LABELS}) USING (transaction_id) GROUP BY 1, 2)
"""

FEATURE_DRIFT = f"""
WITH edges(feature, inner_edges) AS (VALUES
  ('amount', [10, 25, 50, 100, 300, 1000]), ('tx_count_10m', [2, 3, 6]),
  ('tx_sum_10m', [10, 25, 50, 100, 300, 1000]), ('impossible_travel', [1])),
observed AS (
  SELECT event_ts::DATE AS event_date, {FEATURE_VALUES} FROM tx_archive
  UNION ALL SELECT NULL, {FEATURE_VALUES} FROM training_examples),
tested AS (
  SELECT event_date, feature, value, len(inner_edges) + 1 AS bins, unnest(range(len(inner_edges) + 1)) AS bin,
         len([edge FOR edge IN inner_edges IF edge <= value]) AS own_bin
  FROM observed JOIN edges USING (feature)),
shares AS (
  SELECT event_date, feature, bin, count(value) AS n,
         (count(value) FILTER (own_bin = bin) + 0.5) / (n + 0.5 * bins) AS share
  FROM tested GROUP BY event_date, feature, bin, bins)
SELECT served.event_date, feature, served.n AS value_count,
       sum((served.share - trained.share) * ln(served.share / trained.share))
         FILTER (served.n > 0 AND trained.n > 0) AS psi
FROM (FROM shares WHERE event_date IS NOT NULL) served
LEFT JOIN (FROM shares WHERE event_date IS NULL) trained USING (feature, bin)
GROUP BY ALL
"""
