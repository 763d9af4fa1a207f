"""DuckDB SQL equivalents of the queries in :mod:`txrisk.plans.features`."""

from txrisk.plans.shared_sql import (
    FEATURE_COLUMNS,
    USABLE_TRANSACTIONS,
    arrival_order_features,
    build_event_order_features_sql,
    build_travel_features_sql,
    state_retention_ctes,
    scored,
    build_trailing_spend_sql,
)

BATCH_FEATURES = build_event_order_features_sql(USABLE_TRANSACTIONS)
LIVE_FEATURES = arrival_order_features(USABLE_TRANSACTIONS)

ROLLING_SPEND = (
    f"SELECT seq, card_id, event_ts, tx_count_10m, tx_sum_10m FROM ({BATCH_FEATURES})"
)

MULTI_WINDOW_SPEND = f"""
FROM ({build_trailing_spend_sql(USABLE_TRANSACTIONS, "1m", 60)})
JOIN ({build_trailing_spend_sql(USABLE_TRANSACTIONS, "1h", 3600)}) USING (seq)
JOIN ({build_trailing_spend_sql(USABLE_TRANSACTIONS, "24h", 86_400)}) USING (seq)
"""

TRAVEL_FEATURES = f"""
SELECT seq, card_id, prev_seq, distance_km, elapsed_s, speed_kmh, impossible_travel
FROM ({build_travel_features_sql(USABLE_TRANSACTIONS, "event_ts, seq")})
"""

FEATURE_VECTORS = f"SELECT seq, transaction_id, [amount, {FEATURE_COLUMNS}]::DOUBLE[] AS features FROM ({BATCH_FEATURES})"

ARRIVAL_FEATURES = f"SELECT seq, card_id, {FEATURE_COLUMNS} FROM ({LIVE_FEATURES})"

ONLINE_OFFLINE_SKEW = f"""
SELECT seq, live.card_id, live.tx_count_10m AS live_count, batch.tx_count_10m AS batch_count,
       live.tx_sum_10m AS live_sum, batch.tx_sum_10m AS batch_sum,
       live.impossible_travel AS live_travel, batch.impossible_travel AS batch_travel,
       live.is_fraud AS live_flag, batch.is_fraud AS batch_flag
FROM ({scored(LIVE_FEATURES)}) live JOIN ({scored(BATCH_FEATURES)}) batch USING (seq)
WHERE (live_count, live_sum, live_travel) != (batch_count, batch_sum, batch_travel)
"""

BACKFILLED_DAY = f"""
SELECT seq, event_ts::DATE AS event_date, card_id, {FEATURE_COLUMNS} FROM ({BATCH_FEATURES}) WHERE event_date = DATE '2025-03-11'
"""

CARD_STATES = f"""
WITH {state_retention_ctes(USABLE_TRANSACTIONS, "seq")}
SELECT card_id, list(epoch_us(event_ts) ORDER BY seq) AS times, list(amount ORDER BY seq) AS amounts,
       arg_max(location_latitude, seq) AS last_lat, arg_max(location_longitude, seq) AS last_lon,
       arg_max(epoch_us(event_ts), seq) AS last_time
FROM arrivals
WHERE turn IN (SELECT turn FROM lifetimes WHERE forgotten IS NULL)
GROUP BY card_id
"""

LATENESS_PROFILE = """
WITH lags AS (
  SELECT card_id, (max(epoch_us(event_ts)) OVER earlier - epoch_us(event_ts)) / 1e6 AS seconds
  FROM transactions
  WHERE card_id IS NOT NULL AND event_ts IS NOT NULL
  WINDOW earlier AS (PARTITION BY card_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
bucketed AS (
  SELECT card_id, CASE WHEN seconds > 93600 THEN 'longer' WHEN seconds > 3600 THEN 'up_to_26h'
                       WHEN seconds > 600 THEN 'up_to_1h' WHEN seconds > 60 THEN 'up_to_10m'
                       WHEN seconds > 0 THEN 'up_to_1m' ELSE 'in_order' END AS bucket
  FROM lags)
SELECT bucket, count(card_id) AS row_count, count(DISTINCT card_id) AS card_count,
       count(card_id) / (SELECT greatest(count(*), 1) FROM lags) AS row_share
FROM (SELECT unnest(['in_order', 'up_to_1m', 'up_to_10m', 'up_to_1h', 'up_to_26h', 'longer']) AS bucket)
LEFT JOIN bucketed USING (bucket)
GROUP BY bucket
"""

HOT_CARDS = """
SELECT card_id, count(*) AS estimated_rows, (SELECT count(card_id) FROM transactions) AS total_rows
FROM transactions WHERE card_id IS NOT NULL GROUP BY card_id
HAVING 100 * count(*) >= (SELECT count(card_id) FROM transactions)
"""
