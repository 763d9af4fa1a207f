"""DuckDB reference SQL for the queries in :mod:`txrisk.plans.training` that do not fit a model."""

from txrisk.plans.shared_sql import (
    COMPLETE_EXAMPLES,
    CURRENT_LABELS,
    FEATURE_COLUMNS,
    FINITE_FEATURES,
)

# Unpivot the features into (feature, value) rows, replacing non-finite values with null.
FEATURE_VALUES = f"""
unnest(['amount', 'tx_count_10m', 'tx_sum_10m', 'impossible_travel']) AS feature,
unnest([CASE WHEN isfinite(x) THEN x END FOR x IN [amount, {FEATURE_COLUMNS}]::DOUBLE[]]) AS value
"""

CLASS_BALANCE = f"""
WITH classes AS (
  SELECT label, count(*) AS size, round(count(*) / 5) AS held_out FROM ({COMPLETE_EXAMPLES}) GROUP BY label),
parts AS (
  SELECT 'test' AS split, label, held_out AS size FROM classes
  UNION ALL SELECT 'train', label, size - held_out FROM classes
  UNION ALL VALUES ('test', 1, 0), ('train', 1, 0))
SELECT split, sum(size)::BIGINT AS row_count, sum(size * label)::BIGINT AS fraud_rows,
       100 * fraud_rows / nullif(row_count, 0) AS fraud_pct
FROM parts GROUP BY split
"""

FEATURE_PROFILE = f"""
SELECT label, feature, count(value) AS value_count, count(*) - count(value) AS missing_count, avg(value) AS mean_value,
       stddev_pop(value) AS stddev_value, min(value) AS min_value,
       list(value ORDER BY value NULLS LAST)[(count(value) + 1) // 2] AS median_value, max(value) AS max_value
FROM (SELECT label, {FEATURE_VALUES} FROM training_examples WHERE label IN (0, 1))
GROUP BY label, feature
"""

TRAINING_ROWS = f"""
SELECT transaction_id, event_ts, amount, {FEATURE_COLUMNS}, label
FROM tx_archive JOIN ({CURRENT_LABELS}) USING (transaction_id)
WHERE {FINITE_FEATURES}
QUALIFY row_number() OVER (
  PARTITION BY transaction_id ORDER BY processed_timestamp, event_ts, amount, {FEATURE_COLUMNS}) = 1
"""
