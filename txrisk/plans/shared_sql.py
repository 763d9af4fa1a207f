"""Shared DuckDB SQL fragments. They favour readability over performance and assume a UTC session time zone."""

from __future__ import annotations

USABLE_TRANSACTIONS = """
SELECT * EXCLUDE (location), location.latitude AS location_latitude, location.longitude AS location_longitude
FROM transactions
WHERE card_id IS NOT NULL AND event_ts IS NOT NULL
  AND isfinite(amount) AND isfinite(location.latitude) AND isfinite(location.longitude)
"""

FINITE_FEATURES = "isfinite(amount) AND isfinite(tx_count_10m) AND isfinite(tx_sum_10m) AND isfinite(impossible_travel)"

COMPLETE_EXAMPLES = (
    f"SELECT * FROM training_examples WHERE label IN (0, 1) AND {FINITE_FEATURES}"
)

CURRENT_LABELS = """
SELECT transaction_id, label_id, label, origin, labeled_ts
FROM fraud_labels
WHERE label IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labeled_ts DESC, label_id DESC) = 1
"""

RULE_CONDITIONS = {
    "travel": "impossible_travel = 1",
    "burst": "tx_count_10m >= 6 AND tx_sum_10m > 500 AND isfinite(tx_sum_10m)",
    "high_amount": "amount > 1000 AND isfinite(amount)",
    "medium_spend": "tx_count_10m >= 3 AND amount > 300 AND isfinite(amount)",
}

RULE_PROBABILITY = """
(CASE WHEN {travel} THEN 0.95 WHEN {burst} THEN 0.92 WHEN {high_amount} THEN 0.85 WHEN {medium_spend} THEN 0.82
      ELSE 0.01 END)::DOUBLE
""".format(**RULE_CONDITIONS)

TRANSACTION_COLUMNS = """
transaction_id, event_ts, card_id, amount, merchant_id, merchant_category, location_latitude, location_longitude,
device_id
"""
FEATURE_COLUMNS = "tx_count_10m, tx_sum_10m, impossible_travel"
SCORE_COLUMNS = "fraud_probability, is_fraud, model_version"


def build_spend_sql(amount_expr: str) -> str:
    """Build an expression for the exact decimal sum of ``amount_expr``, rounded to cents."""
    return f"round(sum(({amount_expr})::DECIMAL(38, 9)), 2)::DOUBLE"


def build_travel_features_sql(source_sql: str, order_by: str) -> str:
    """Build a query that adds travel features relative to each card's previous row, ordered by ``order_by``."""
    return f"""
    SELECT * EXCLUDE (before, chord),
           before.seq AS prev_seq,
           2 * 6371 * asin(sqrt(CASE WHEN chord > 1 THEN 1 WHEN chord < 0 THEN 0 ELSE chord END)) AS distance_km,
           abs(epoch_us(event_ts) - epoch_us(before.ts)) / 1e6 AS elapsed_s,
           distance_km / nullif(elapsed_s / 3600, 0) AS speed_kmh,
           coalesce(CASE WHEN elapsed_s < 1 THEN distance_km > 0.5 ELSE speed_kmh > 800 END, false)::BIGINT
             AS impossible_travel
    FROM (SELECT *, pow(sin(radians(location_latitude - before.lat) / 2), 2)
                    + cos(radians(before.lat)) * cos(radians(location_latitude))
                      * pow(sin(radians(location_longitude - before.lon) / 2), 2) AS chord
          FROM (SELECT *, lag({{seq: seq, ts: event_ts, lat: location_latitude, lon: location_longitude}})
                            OVER (PARTITION BY card_id ORDER BY {order_by}) AS before
                FROM ({source_sql})))
    """


def build_trailing_spend_sql(source_sql: str, suffix: str, window_s: int) -> str:
    """Build a self-join that computes the count and spend in the trailing event-time window of each ``seq``."""
    return f"""
    SELECT this.seq, count(*) AS tx_count_{suffix}, {build_spend_sql("other.amount")} AS tx_sum_{suffix}
    FROM ({source_sql}) this
    JOIN ({source_sql}) other
      ON other.card_id = this.card_id
     AND epoch_us(this.event_ts) - epoch_us(other.event_ts) BETWEEN 0 AND {window_s * 1_000_000}
     AND (other.event_ts < this.event_ts OR other.seq <= this.seq)
    GROUP BY this.seq
    """


def build_event_order_features_sql(source_sql: str) -> str:
    """Build a query that adds card features computed in event-time order."""
    return f"""
    WITH used AS MATERIALIZED ({source_sql})
    SELECT * FROM ({build_travel_features_sql("FROM used", "event_ts, seq")}) JOIN ({build_trailing_spend_sql("FROM used", "10m", 600)}) USING (seq)
    """


def state_retention_ctes(source_sql: str, order_by: str) -> str:
    """Build CTEs for each row's arrival index (``turn``) and the index of its eviction from state (``forgotten``)."""
    return f"""
    arrivals AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY {order_by}) AS turn FROM ({source_sql})),
    lifetimes AS (
      SELECT this.turn, this.card_id, this.event_ts, this.amount, min(later.turn) AS forgotten
      FROM arrivals this
      LEFT JOIN arrivals later
        ON later.card_id = this.card_id AND later.turn > this.turn
       AND epoch_us(later.event_ts) > epoch_us(this.event_ts) + 600000000
      GROUP BY ALL)
    """


def arrival_order_features(source_sql: str, order_by: str = "seq") -> str:
    """Build a query that adds card features computed in arrival order."""
    return f"""
    WITH {state_retention_ctes(source_sql, order_by)},
    recalled AS (
      SELECT this.turn, count(*) AS tx_count_10m, {build_spend_sql("other.amount")} AS tx_sum_10m
      FROM arrivals this
      JOIN lifetimes other
        ON other.card_id = this.card_id AND other.turn <= this.turn AND coalesce(this.turn < other.forgotten, true)
      GROUP BY this.turn)
    SELECT * FROM ({build_travel_features_sql("FROM arrivals", "turn")}) JOIN recalled USING (turn)
    """


def model_predictions(
    source_sql: str, version_expr: str, prediction_col: str = "answer"
) -> str:
    """Build a query that adds the probability predicted by the tree model that ``version_expr`` selects."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS input_id FROM ({source_sql})),
    walk AS (
      SELECT input_id, tree_id, [amount, tx_count_10m, tx_sum_10m, impossible_travel]::DOUBLE[] AS features, 0 AS node
      FROM inputs JOIN (SELECT tree_id, model_version AS tree_version FROM model_trees) ON tree_version = {version_expr}
      WHERE {FINITE_FEATURES}
      UNION ALL
      SELECT input_id, tree_id, features,
             2 * node + 1 + (features[split_features[node + 1] + 1] >= thresholds[node + 1])::INT
      FROM walk JOIN model_trees USING (tree_id)
      WHERE node < len(thresholds)),
    answers AS (
      SELECT input_id, 1 / (1 + exp(-sum(leaf_values[node - len(thresholds) + 1] ORDER BY tree_id))) AS {prediction_col}
      FROM walk JOIN model_trees USING (tree_id)
      WHERE node >= len(thresholds)
      GROUP BY input_id)
    SELECT * EXCLUDE (input_id) FROM inputs LEFT JOIN answers USING (input_id)
    """


def scored(
    source_sql: str, prediction_expr: str = "NULL", version_expr: str = "NULL"
) -> str:
    """Build a query that adds score columns from the model prediction, falling back to the rules when it is null."""
    return f"""
    SELECT *, coalesce({prediction_expr}, {RULE_PROBABILITY}) AS fraud_probability, fraud_probability >= 0.8 AS is_fraud,
           CASE WHEN {prediction_expr} IS NULL THEN 'local-heuristic-fallback' ELSE {version_expr} END AS model_version
    FROM ({source_sql})
    """


def strict_json(json_expr: str) -> str:
    """Build an expression that nulls out invalid JSON. DuckDB alone accepts NaN, infinities and trailing commas."""
    return rf"""
    CASE WHEN json_valid({json_expr})
          AND NOT regexp_matches(regexp_replace({json_expr}, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
         THEN {json_expr} END
    """
