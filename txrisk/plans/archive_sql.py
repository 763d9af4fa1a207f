"""DuckDB reference SQL for the queries in :mod:`txrisk.plans.archive`."""

from txrisk.plans.features_sql import BATCH_FEATURES
from txrisk.plans.shared_sql import (
    FEATURE_COLUMNS,
    FINITE_FEATURES,
    RULE_PROBABILITY,
    SCORE_COLUMNS,
    model_predictions,
    scored,
)

THROUGHPUT = """
SELECT count(*) AS total_transactions, min(processed_timestamp) AS stream_start, max(processed_timestamp) AS stream_end
FROM tx_archive
"""

FEATURE_PREVIEW = f"""
SELECT card_id, event_ts, amount, {FEATURE_COLUMNS}
FROM tx_archive
ORDER BY card_id, event_ts DESC, transaction_id, amount,
         tx_count_10m NULLS FIRST, tx_sum_10m NULLS FIRST, impossible_travel NULLS FIRST
LIMIT 100
"""

FLAGGED_TRANSACTIONS = f"""
SELECT transaction_id, card_id, amount, {FEATURE_COLUMNS}, {SCORE_COLUMNS}
FROM tx_archive WHERE is_fraud ORDER BY fraud_probability DESC NULLS LAST
"""

MONTHLY_VOLUME = """
SELECT date_trunc('month', event_ts)::DATE AS month_start, merchant_category, count(*) AS row_count,
       count(DISTINCT card_id) AS card_count, sum(amount) AS amount_sum, count(*) FILTER (is_fraud) AS flagged_rows,
       coalesce(sum(amount) FILTER (is_fraud), 0) AS flagged_amount, flagged_rows / row_count AS flagged_share
FROM tx_archive WHERE isfinite(amount) GROUP BY month_start, merchant_category
"""

INTEGRITY_BY_DAY = f"""
SELECT event_ts::DATE AS event_date, count(*) AS total_rows, count(*) - count(DISTINCT transaction_id) AS extra_copies,
       count(*) FILTER (fraud_probability IS NULL OR is_fraud IS NULL OR model_version IS NULL) AS missing_score,
       count(*) FILTER (tx_count_10m IS NULL OR tx_sum_10m IS NULL OR impossible_travel IS NULL) AS missing_features,
       count(*) FILTER (NOT sound) AS bad_probability,
       count(*) FILTER (sound AND is_fraud != (fraud_probability >= 0.8)) AS wrong_decision,
       count(*) FILTER (sound AND model_version = 'local-heuristic-fallback' AND {FINITE_FEATURES}
                        AND fraud_probability != {RULE_PROBABILITY}) AS wrong_fallback
FROM (SELECT *, fraud_probability BETWEEN 0 AND 1 AS sound FROM tx_archive)
GROUP BY event_date
"""

EXACT_ACTIVE_CARDS = """
SELECT event_date, count(*) FILTER (age = 0) AS row_count, count(DISTINCT card_id) FILTER (age = 0) AS cards_day,
       count(DISTINCT card_id) FILTER (age < 7) AS cards_7d, count(DISTINCT card_id) AS cards_total
FROM (SELECT event_date, card_id, event_date - event_ts::DATE AS age
      FROM (SELECT DISTINCT event_ts::DATE AS event_date FROM tx_archive)
      JOIN tx_archive ON event_ts::DATE <= event_date)
GROUP BY event_date
"""

ALERT_CASES = """
WITH alerts AS (
  SELECT *, coalesce(epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER card > 600000000, true) AS opens
  FROM tx_archive WHERE is_fraud WINDOW card AS (PARTITION BY card_id ORDER BY event_ts))
SELECT card_id, min(event_ts) AS opened_at, max(event_ts) AS closed_at, count(*) AS alerts,
       count(DISTINCT transaction_id) AS transaction_count, count(DISTINCT merchant_id) AS merchant_count,
       max(fraud_probability) FILTER (fraud_probability BETWEEN 0 AND 1) AS top_probability
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY card_id ORDER BY event_ts) AS case_number FROM alerts)
GROUP BY card_id, case_number
"""

CARD_RINGS = """
WITH RECURSIVE uses AS (SELECT DISTINCT card_id, device_id FROM tx_archive WHERE is_fraud AND device_id != ''),
reached(card_id, other) AS (
  SELECT card_id, card_id FROM uses
  UNION
  SELECT reached.card_id, there.card_id
  FROM reached JOIN uses here ON here.card_id = reached.other JOIN uses there USING (device_id)),
members AS (SELECT card_id, min(other) AS ring_id FROM reached GROUP BY card_id),
rings AS (
  SELECT ring_id, count(DISTINCT card_id) AS ring_cards, count(DISTINCT device_id) AS ring_devices
  FROM members JOIN uses USING (card_id) GROUP BY ring_id)
SELECT card_id, ring_id, ring_cards, ring_devices FROM members JOIN rings USING (ring_id) WHERE ring_cards > 1
"""

TIME_RANGE = """
FROM tx_archive WHERE event_ts >= TIMESTAMPTZ '2025-02-27 18:00:00Z' AND event_ts < TIMESTAMPTZ '2025-03-02 06:00:00Z'
"""

ARCHIVABLE_ROWS = f"""
FROM ({scored(BATCH_FEATURES)}) WHERE transaction_id IS NOT NULL AND merchant_id IS NOT NULL AND merchant_category IS NOT NULL
"""

DAYS_AFTER_APPEND = f"""
SELECT event_ts::DATE AS event_date, count(*) AS total_rows, count(seq) AS new_rows,
       count(*) FILTER (is_fraud) AS flagged_rows
FROM (FROM tx_archive UNION ALL BY NAME {ARCHIVABLE_ROWS})
GROUP BY event_date
"""

# Omits the write timestamp, which is non-deterministic.
ALERTS = """
SELECT transaction_id, event_ts, card_id, amount, merchant_id, coalesce(fraud_probability, 0) AS fraud_probability,
       event_ts::DATE AS event_date
FROM tx_archive WHERE is_fraud
"""

MERGED_ARCHIVE = f"""
WITH newest AS (FROM ({ARCHIVABLE_ROWS}) QUALIFY seq = max(seq) OVER (PARTITION BY transaction_id))
SELECT transaction_id, event_ts, card_id, amount, {SCORE_COLUMNS}, outcome
FROM (SELECT *, 'kept' AS outcome FROM tx_archive ANTI JOIN newest USING (transaction_id)
      UNION ALL BY NAME SELECT *, 'updated' AS outcome FROM newest SEMI JOIN tx_archive USING (transaction_id)
      UNION ALL BY NAME SELECT *, 'inserted' AS outcome FROM newest ANTI JOIN tx_archive USING (transaction_id))
"""

RESCORED_ARCHIVE = f"""
SELECT transaction_id, event_ts, if(due, answer, fraud_probability) AS fraud_probability,
       if(due, answer >= 0.8, is_fraud) AS is_fraud, if(due, 'gbt-4', model_version) AS model_version, due AS rescored
FROM (SELECT *, answer IS NOT NULL
                AND (fraud_probability IS NULL OR model_version IS NOT DISTINCT FROM 'local-heuristic-fallback') AS due
      FROM ({model_predictions("FROM tx_archive", "'gbt-4'")}))
"""

FIRST_SCORED_ROWS = """
FROM tx_archive
QUALIFY row_number() OVER (
  PARTITION BY transaction_id, event_ts
  ORDER BY processed_timestamp, card_id, amount, merchant_id, merchant_category, location_latitude, location_longitude,
           device_id NULLS FIRST, fraud_probability NULLS FIRST, is_fraud NULLS FIRST, model_version NULLS FIRST,
           tx_count_10m NULLS FIRST, tx_sum_10m NULLS FIRST, impossible_travel NULLS FIRST) = 1
"""
