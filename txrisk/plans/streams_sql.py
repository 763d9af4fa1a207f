"""DuckDB reference SQL for the final output of the streaming queries in :mod:`txrisk.plans.streams`."""

from txrisk.plans.features_sql import LIVE_FEATURES
from txrisk.plans.ingest_sql import ROUTED_MESSAGES, VALID_TRANSACTIONS
from txrisk.plans.monitoring_sql import (
    BACKLOG_BY_MINUTE,
    BACKLOG_INCIDENTS,
    DASHBOARD,
    LAG_BY_MINUTE,
    LAG_INCIDENTS,
)
from txrisk.plans.shared_sql import (
    FEATURE_COLUMNS,
    SCORE_COLUMNS,
    TRANSACTION_COLUMNS,
    USABLE_TRANSACTIONS,
    arrival_order_features,
    build_event_order_features_sql,
    model_predictions,
    scored,
)

MESSAGES_WITH_FEATURES = arrival_order_features(VALID_TRANSACTIONS)

# The next two queries omit the processing timestamp, which is non-deterministic.
RULE_SCORED_ARCHIVE = f"""
SELECT seq, {TRANSACTION_COLUMNS}, {SCORE_COLUMNS}, {FEATURE_COLUMNS} FROM ({scored(MESSAGES_WITH_FEATURES)})
"""

MODEL_ALERTS = f"""
SELECT seq, transaction_id, event_ts, card_id, amount, merchant_id, fraud_probability
FROM ({scored(model_predictions(MESSAGES_WITH_FEATURES, "'gbt-4'"), "answer", "'gbt-4'")}) WHERE is_fraud
"""

LANDED_MESSAGES = "SELECT seq, ingest_ts, payload, attributes.fraud_type, attributes.producer FROM messages"

DEAD_LETTERS = f"""
SELECT seq, ingest_ts, ingest_ts::DATE AS ingest_date, payload, route AS reason FROM ({ROUTED_MESSAGES}) WHERE route != 'valid'
"""

LIVE_SPEND = f"SELECT seq, card_id, tx_count_10m, tx_sum_10m FROM ({LIVE_FEATURES})"

LIVE_TRAVEL = f"SELECT seq, card_id, prev_seq, impossible_travel FROM ({LIVE_FEATURES})"

HISTORY_THEN_LIVE = f"""
SELECT card_id, event_ts, amount, location_latitude, location_longitude, processed_timestamp
FROM tx_archive WHERE isfinite(amount) AND isfinite(location_latitude) AND isfinite(location_longitude)
UNION ALL BY NAME {USABLE_TRANSACTIONS}
"""
HISTORY_FIRST_ORDER = "seq NULLS FIRST, processed_timestamp, event_ts, location_latitude, location_longitude"

WARM_START_FEATURES = f"""
SELECT seq, card_id, {FEATURE_COLUMNS}
FROM ({arrival_order_features(HISTORY_THEN_LIVE, HISTORY_FIRST_ORDER)}) WHERE seq IS NOT NULL
"""

SCHEDULED_VERSION = """
if(ingest_ts >= TIMESTAMPTZ '2025-03-11 12:00:00Z' AND ingest_ts < TIMESTAMPTZ '2025-03-12 06:00:00Z', 'gbt-4', 'gbt-3')
"""

SCORES_DURING_ROLLOUT = f"""
SELECT seq, {SCORE_COLUMNS} FROM ({scored(model_predictions(LIVE_FEATURES, SCHEDULED_VERSION), "answer", SCHEDULED_VERSION)})
"""

DEDUPLICATED_TRANSACTIONS = f"""
FROM ({USABLE_TRANSACTIONS})
QUALIFY transaction_id IS NULL OR coalesce(
  epoch_us(ingest_ts) - lag(epoch_us(ingest_ts)) OVER (PARTITION BY transaction_id ORDER BY ingest_ts, seq)
    > 3600000000,
  true)
"""

DEDUPLICATED_FEATURES = f"""
SELECT seq, transaction_id, {FEATURE_COLUMNS} FROM ({arrival_order_features(DEDUPLICATED_TRANSACTIONS, "ingest_ts, seq")})
"""

WITH_LATE_FLAG = f"SELECT *, epoch_us(ingest_ts) - epoch_us(event_ts) > 900000000 AS too_late FROM ({USABLE_TRANSACTIONS})"

REORDERED_FEATURES = f"""
SELECT seq, timed.too_late, {FEATURE_COLUMNS}
FROM ({WITH_LATE_FLAG}) timed LEFT JOIN ({build_event_order_features_sql(f"FROM ({WITH_LATE_FLAG}) WHERE NOT too_late")}) USING (seq)
"""

FRAUD_NOTIFICATIONS = f"""
SELECT date_trunc('minute', ingest_ts) AS minute_start, count(*) AS flagged_rows,
       count(DISTINCT card_id) AS flagged_cards
FROM ({scored(LIVE_FEATURES)}) WHERE is_fraud GROUP BY minute_start HAVING count(*) > 2
"""

LIVE_LAG_INCIDENTS = f"""
SELECT *, NOT EXISTS (FROM ({LAG_BY_MINUTE}) WHERE subject = job_name AND minute_start >= ended_at) AS is_open
FROM ({LAG_INCIDENTS})
"""

LIVE_BACKLOG_INCIDENTS = f"""
SELECT *, NOT EXISTS (FROM ({BACKLOG_BY_MINUTE}) WHERE subject = subscription AND minute_start >= ended_at) AS is_open
FROM ({BACKLOG_INCIDENTS})
"""

FAILURE_PANEL = f"""
SELECT environment, resource_name AS job_name, minute_start, panel_value::BIGINT AS failures
FROM ({DASHBOARD}) WHERE panel = 'validation_failures'
"""

METRIC_PANELS = f"FROM ({DASHBOARD}) WHERE panel != 'validation_failures'"

OVERDUE_MESSAGES = """
SELECT seq, ingest_ts, deadline_ts
FROM (SELECT *, ingest_ts + INTERVAL 60 SECONDS AS deadline_ts FROM messages) sent
WHERE NOT EXISTS (FROM message_acks WHERE message_acks.seq = sent.seq AND ack_ts <= deadline_ts)
"""
