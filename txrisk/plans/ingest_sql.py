"""DuckDB SQL equivalents of the queries in :mod:`txrisk.plans.ingest`."""

from __future__ import annotations

from txrisk.plans.shared_sql import (
    FEATURE_COLUMNS,
    SCORE_COLUMNS,
    TRANSACTION_COLUMNS,
    arrival_order_features,
    build_event_order_features_sql,
    scored,
    strict_json,
)

# Card ID format and allowed merchant categories.
UUID_PATTERN = (
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)
CATEGORIES = "'retail', 'grocery', 'entertainment', 'travel', 'dining', 'gas_station', 'online_shopping', 'other'"


def build_routing_sql(relaxed: bool = False, proposed: bool = False) -> str:
    """Build SQL that returns each message's route, violations and fields under the current contract or a variant."""
    return rf"""
    WITH texts AS (SELECT *, try(decode(payload)) AS body FROM messages),
    documents AS MATERIALIZED (SELECT *, ({strict_json("body")})::JSON AS document FROM texts),
    top AS MATERIALIZED (
      SELECT seq, 'root' AS parent, key, arg_max(value, id) AS value
      FROM (FROM documents WHERE json_type(document) = 'OBJECT'), json_each(document) GROUP BY ALL),
    nested AS (
      SELECT seq, 'location' AS parent, key, arg_max(value, id) AS value
      FROM (SELECT seq, value AS place FROM top WHERE key = 'location' AND json_type(value) = 'OBJECT'),
           json_each(place) GROUP BY ALL),
    found AS MATERIALIZED (
      SELECT seq, parent, key, value ->> '$' AS text, try_cast(text AS DOUBLE) AS number,
             CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'NUMBER'
                  ELSE json_type(value) END AS kind
      FROM (SELECT seq, '' AS parent, 'root' AS key, document AS value FROM documents WHERE document IS NOT NULL
            UNION ALL FROM top UNION ALL FROM nested)),
    fields(parent, key, field, wanted, required) AS (VALUES
      ('', 'root', 'root', 'OBJECT', true),
      ('root', 'transaction_id', 'transaction_id', 'VARCHAR', true),
      ('root', 'timestamp', 'timestamp', 'VARCHAR', true),
      ('root', 'card_id', 'card_id', 'VARCHAR', true),
      ('root', 'amount', 'amount', 'NUMBER', true),
      ('root', 'merchant_id', 'merchant_id', 'VARCHAR', true),
      ('root', 'merchant_category', 'merchant_category', 'VARCHAR', true),
      ('root', 'location', 'location', 'OBJECT', true),
      ('root', 'device_id', 'device_id', 'VARCHAR', {proposed}),
      ('location', 'latitude', 'location.latitude', 'NUMBER', true),
      ('location', 'longitude', 'location.longitude', 'NUMBER', true)),
    codes AS (
      SELECT seq, field || ':' || CASE
          WHEN kind != wanted AND NOT ({relaxed} AND field = 'device_id' AND kind = 'NULL') THEN 'type'
          WHEN (field = 'card_id' OR {proposed} AND field = 'transaction_id')
               AND NOT regexp_full_match(text, '{UUID_PATTERN}') THEN 'pattern'
          WHEN field = 'merchant_category' AND NOT (text IN ({CATEGORIES}) OR {proposed} AND text = 'pharmacy')
               THEN 'enum'
          WHEN field = 'amount' AND (NOT isfinite(number) OR number < 0.01 OR {proposed} AND number > 10000)
            OR field = 'location.latitude' AND abs(number) > 90
            OR field = 'location.longitude' AND abs(number) > 180 THEN 'range' END AS code
      FROM found JOIN fields USING (parent, key)
      UNION
      SELECT seq, parent || ':unknown' FROM found ANTI JOIN fields USING (parent, key) WHERE NOT {relaxed}
      UNION
      SELECT seq, field || ':required'
      FROM (SELECT seq, key AS parent FROM found SEMI JOIN fields USING (parent, key) WHERE kind = 'OBJECT')
      JOIN fields USING (parent) ANTI JOIN found USING (seq, parent, key)
      WHERE required),
    broken AS (SELECT seq, list(code ORDER BY code) AS violations FROM codes WHERE code IS NOT NULL GROUP BY seq),
    contents AS (
      SELECT seq, map(list(field), list(text)) AS content FROM found JOIN fields USING (parent, key) GROUP BY seq)
    SELECT seq, ingest_ts, payload, attributes, violations,
           content['transaction_id'] AS transaction_id,
           CASE WHEN regexp_full_match(content['timestamp'],
                       '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
                THEN try_cast(content['timestamp'] AS TIMESTAMPTZ) END AS event_ts,
           content['card_id'] AS card_id,
           try_cast(content['amount'] AS DOUBLE) AS amount,
           content['merchant_id'] AS merchant_id,
           content['merchant_category'] AS merchant_category,
           try_cast(content['location.latitude'] AS DOUBLE) AS location_latitude,
           try_cast(content['location.longitude'] AS DOUBLE) AS location_longitude,
           content['device_id'] AS device_id,
           CASE WHEN body IS NULL THEN 'bad_utf8' WHEN document IS NULL THEN 'bad_json'
                WHEN violations IS NOT NULL THEN 'schema' WHEN event_ts IS NULL THEN 'bad_timestamp'
                ELSE 'valid' END AS route
    FROM documents LEFT JOIN broken USING (seq) LEFT JOIN contents USING (seq)
    """


ROUTED_MESSAGES = build_routing_sql()

MESSAGE_ROUTES = f"SELECT seq, route FROM ({ROUTED_MESSAGES})"

VALID_TRANSACTIONS = f"SELECT seq, ingest_ts, {TRANSACTION_COLUMNS} FROM ({ROUTED_MESSAGES}) WHERE route = 'valid'"

VIOLATIONS = f"""
SELECT seq, violations, array_to_string(violations, '; ') AS error_msg FROM ({ROUTED_MESSAGES}) WHERE route = 'schema'
"""

REJECTIONS_BY_PRODUCER = f"""
WITH labelled AS (
  SELECT *, ingest_ts::DATE AS ingest_date, coalesce(attributes.producer, 'unknown') AS producer FROM ({ROUTED_MESSAGES}))
SELECT ingest_date, producer, route AS reason, count(*) AS rejected,
       sum(octet_length(payload))::BIGINT AS rejected_bytes, min(seq) AS first_seq, sent,
       count(*) / sent AS rejected_share
FROM labelled
JOIN (SELECT ingest_date, producer, count(*) AS sent FROM labelled GROUP BY ALL) USING (ingest_date, producer)
WHERE route != 'valid'
GROUP BY ingest_date, producer, route, sent
"""

REJECTIONS_BY_MINUTE = f"""
SELECT date_trunc('minute', ingest_ts) AS minute_start, route AS reason, count(*) AS failures
FROM ({ROUTED_MESSAGES}) WHERE route != 'valid' GROUP BY ALL
"""

DETECTION_RATES = f"""
SELECT coalesce(attributes.fraud_type, 'unknown') AS fraud_type, count(*) AS sent, count(is_fraud) AS scored,
       count(*) FILTER (is_fraud) AS flagged, avg(is_fraud::INT) AS flagged_share
FROM messages LEFT JOIN ({scored(arrival_order_features(VALID_TRANSACTIONS))}) USING (seq)
GROUP BY ALL
"""

ROUTE_CHANGES = f"""
SELECT seq, before.route AS old_route, after.route AS new_route
FROM ({ROUTED_MESSAGES}) before JOIN ({build_routing_sql(proposed=True)}) after USING (seq)
WHERE before.route != after.route
"""

RECOVERED_DEAD_LETTERS = f"""
SELECT seq, {TRANSACTION_COLUMNS}
FROM ({build_routing_sql(relaxed=True)}) ANTI JOIN ({VALID_TRANSACTIONS}) USING (seq)
WHERE route = 'valid'
"""

PUBLISHABLE_TRANSACTIONS = f"""
SELECT seq, ingest_ts, {TRANSACTION_COLUMNS}
FROM (SELECT *, location.latitude AS location_latitude, location.longitude AS location_longitude FROM transactions)
WHERE transaction_id IS NOT NULL AND event_ts IS NOT NULL AND merchant_id IS NOT NULL
  AND regexp_full_match(card_id, '{UUID_PATTERN}') AND isfinite(amount) AND amount >= 0.01
  AND merchant_category IN ({CATEGORIES}) AND abs(location_latitude) <= 90 AND abs(location_longitude) <= 180
"""

FIRST_VALID_DELIVERIES = f"FROM ({VALID_TRANSACTIONS}) QUALIFY seq = min(seq) OVER (PARTITION BY transaction_id)"

# Omits the write timestamp, which is nondeterministic.
REBUILT_ARCHIVE = f"""
SELECT seq, {TRANSACTION_COLUMNS}, {SCORE_COLUMNS}, {FEATURE_COLUMNS}
FROM ({scored(build_event_order_features_sql(FIRST_VALID_DELIVERIES))})
"""

FIRST_DELIVERIES = """
SELECT seq, transaction_id, event_ts, card_id, coalesce(deliveries, 1) AS deliveries, coalesce(variants, 1) AS variants
FROM transactions
LEFT JOIN (SELECT transaction_id, min(seq) AS first_seq, count(*) AS deliveries,
                  count(DISTINCT (event_ts, card_id, amount, merchant_id)) AS variants
           FROM transactions GROUP BY ALL) USING (transaction_id)
WHERE transaction_id IS NULL OR seq = first_seq
"""
