"""DuckDB SQL equivalents of the queries in :mod:`txrisk.plans.monitoring`."""

from __future__ import annotations


def build_breach_intervals_sql(per_minute_sql: str, threshold: int) -> str:
    """Build SQL that finds runs of consecutive minutes where ``value`` exceeds ``threshold`` for each ``subject``."""
    return f"""
    SELECT subject, min(minute_start) AS started_at, max(minute_start) + INTERVAL 1 MINUTE AS ended_at,
           max(value) AS peak, sum(value) AS total, count(*) AS length
    FROM (SELECT *, epoch(minute_start) - 60 * row_number() OVER (PARTITION BY subject ORDER BY minute_start) AS run
          FROM ({per_minute_sql}) WHERE value > {threshold})
    GROUP BY subject, run
    """


READINGS = """
SELECT DISTINCT *, date_trunc('minute', sample_ts) AS minute_start FROM metric_samples WHERE isfinite(reading)
"""

DASHBOARD = f"""
SELECT CASE metric_type WHEN 'publish_count' THEN 'publish_rate' WHEN 'system_lag' THEN 'lag'
            ELSE 'backlog' END AS panel,
       environment, resource_name, series, minute_start,
       CASE metric_type WHEN 'publish_count' THEN sum(reading) / 60 WHEN 'system_lag' THEN max(reading)
            ELSE avg(reading) END AS panel_value
FROM ({READINGS})
WHERE metric_type IN ('publish_count', 'undelivered_messages', 'system_lag')
GROUP BY metric_type, environment, resource_name, series, minute_start
UNION ALL
SELECT 'validation_failures', environment, coalesce(job_name, ''), '', date_trunc('minute', log_ts),
       count(DISTINCT log_id)
FROM (SELECT *, translate(text_payload, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
      FROM worker_logs)
WHERE resource_type = 'stream_step' AND (text LIKE '%schema validation failed%' OR text LIKE '%json decoding failed%')
GROUP BY ALL
"""

WORKER_CPU = f"""
SELECT environment, job_name, minute_start, count(*) AS workers, avg(cpu) AS cpu_mean, max(cpu) AS cpu_busiest
FROM (SELECT environment, resource_name AS job_name, minute_start, series, avg(reading) AS cpu
      FROM ({READINGS}) WHERE metric_type = 'cpu_utilization' GROUP BY ALL)
GROUP BY ALL
"""

LAG_BY_MINUTE = f"""
SELECT resource_name AS subject, minute_start, max(reading) AS value
FROM ({READINGS}) WHERE metric_type = 'system_lag' GROUP BY ALL
"""

LAG_INCIDENTS = f"""
SELECT subject AS job_name, started_at, started_at + INTERVAL 60 SECONDS AS fired_at, ended_at, peak
FROM ({build_breach_intervals_sql(LAG_BY_MINUTE, 60)}) WHERE length >= 2
"""

BACKLOG_BY_MINUTE = f"""
SELECT resource_name AS subject, minute_start, sum(mean) AS value
FROM (SELECT resource_name, environment, series, minute_start, avg(reading) AS mean
      FROM ({READINGS}) WHERE metric_type = 'undelivered_messages' GROUP BY ALL)
GROUP BY ALL
"""

BACKLOG_INCIDENTS = f"""
SELECT subject AS subscription, started_at, started_at + INTERVAL 120 SECONDS AS fired_at, ended_at, peak
FROM ({build_breach_intervals_sql(BACKLOG_BY_MINUTE, 10_000)}) WHERE length >= 3
"""

FLAGS_BY_MINUTE = """
SELECT 'all' AS subject, date_trunc('minute', processed_timestamp) AS minute_start, count(*) AS value
FROM tx_archive WHERE is_fraud GROUP BY ALL
"""

FRAUD_SURGES = f"SELECT started_at, ended_at, peak, total::BIGINT AS flagged_rows FROM ({build_breach_intervals_sql(FLAGS_BY_MINUTE, 2)})"

WRITE_RATE = """
SELECT date_trunc('minute', processed_timestamp) AS minute_start, count(*) AS row_count, row_count / 60 AS rows_per_s,
       count(*) FILTER (model_version = 'local-heuristic-fallback') AS fallback_rows,
       fallback_rows / row_count AS fallback_share, row_count - count(fraud_probability) AS unscored_rows
FROM tx_archive GROUP BY minute_start
"""

PUBLISH_RATE = """
SELECT date_trunc('minute', ingest_ts) AS minute_start, count(*) AS message_count, count(*) / 60 AS rate_per_s
FROM messages GROUP BY minute_start
"""

INGESTION_DELAY = """
SELECT ingest_ts::DATE AS ingest_date, count(*) AS row_count,
       list(ms ORDER BY ms)[(count(*) * 50 + 99) // 100] AS p50_ms,
       list(ms ORDER BY ms)[(count(*) * 99 + 99) // 100] AS p99_ms, avg((ms < 1000)::INT) AS share_under_1s
FROM (SELECT ingest_ts, greatest(epoch_us(ingest_ts) - epoch_us(event_ts), 0) / 1000 AS ms
      FROM transactions WHERE event_ts IS NOT NULL)
GROUP BY ingest_date
"""

HOURLY_PEAKS = """
WITH arrivals AS (SELECT seq, ingest_ts, epoch_us(ingest_ts) AS us FROM transactions),
loads AS (
  SELECT this.ingest_ts, count(*) FILTER (other.us > this.us - 1000000) AS load_1s, count(*) AS load_60s
  FROM arrivals this JOIN arrivals other ON other.us <= this.us AND other.us > this.us - 60000000
  GROUP BY this.seq, this.ingest_ts)
SELECT date_trunc('hour', ingest_ts) AS hour_start, count(*) AS row_count, max(load_1s) AS peak_1s,
       max(load_60s) AS peak_60s, first(ingest_ts ORDER BY load_60s DESC, ingest_ts) AS peak_60s_at
FROM loads GROUP BY hour_start
"""

MESSAGES_WITH_ACKS = """
SELECT seq, ingest_ts, min(ack_ts) AS acked_ts,
       CASE WHEN acked_ts < ingest_ts THEN 0 ELSE epoch_us(acked_ts) - epoch_us(ingest_ts) END AS wait_us
FROM messages LEFT JOIN message_acks USING (seq) GROUP BY seq, ingest_ts
"""

MEAN_BACKLOG = f"""
WITH ticks AS (
  SELECT unnest(generate_series(date_trunc('minute', min(ingest_ts)),
                                date_trunc('minute', max(ingest_ts)) + INTERVAL 50 SECONDS,
                                INTERVAL 10 SECONDS)) AS tick
  FROM messages),
levels AS (
  SELECT tick, count(seq) AS waiting
  FROM ticks LEFT JOIN ({MESSAGES_WITH_ACKS}) ON ingest_ts <= tick AND tick < coalesce(acked_ts, 'infinity') GROUP BY tick)
SELECT date_trunc('minute', tick) AS minute_start, avg(waiting) AS backlog_mean, max(waiting) AS backlog_peak
FROM levels GROUP BY minute_start
"""

MAX_LAG = f"""
SELECT date_trunc('minute', acked_ts) AS minute_start, count(*) AS processed, max(wait_us) / 1e6 AS lag_max_s
FROM ({MESSAGES_WITH_ACKS}) WHERE acked_ts IS NOT NULL GROUP BY minute_start
"""

DAILY_LATENCY = f"""
SELECT ingest_date, message_count, acked, sorted[(acked * 50 + 99) // 100] AS p50_ms,
       sorted[(acked * 95 + 99) // 100] AS p95_ms, sorted[(acked * 99 + 99) // 100] AS p99_ms,
       share_under_500, share_under_200
FROM (SELECT ingest_ts::DATE AS ingest_date, count(*) AS message_count, count(wait_us) AS acked,
             list(wait_us / 1000 ORDER BY wait_us NULLS LAST) AS sorted,
             avg((wait_us < 500000)::INT) AS share_under_500, avg((wait_us < 200000)::INT) AS share_under_200
      FROM ({MESSAGES_WITH_ACKS}) GROUP BY ingest_date)
"""

ACK_RECONCILIATION = """
SELECT seq, CASE WHEN ingest_ts IS NULL THEN 'unknown_message' WHEN acks = 0 THEN 'never_acked'
                 WHEN acks > 1 THEN 'acked_again' WHEN first_ack_ts < ingest_ts THEN 'acked_early' END AS finding,
       acks, first_ack_ts
FROM (SELECT seq, ingest_ts, count(DISTINCT ack_ts) AS acks, min(ack_ts) AS first_ack_ts
      FROM messages FULL JOIN message_acks USING (seq) GROUP BY ALL)
WHERE finding IS NOT NULL
"""

HOURLY_AVAILABILITY = """
SELECT date_trunc('hour', called_ts) AS hour_start, model_version, count(*) AS calls,
       count(*) FILTER (http_status = 200) AS ok_calls, count(*) FILTER (http_status = 429) AS throttled,
       calls - count(http_status) AS no_reply, ok_calls / calls AS availability,
       1000 * ok_calls >= 999 * calls AS meets_target
FROM (SELECT DISTINCT * FROM endpoint_calls) GROUP BY hour_start, model_version
"""
