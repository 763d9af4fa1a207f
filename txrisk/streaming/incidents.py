"""Maintain lag and backlog incident tables. Late samples may open, merge, split, shorten or retract incidents.

Spark's state store holds per-minute running aggregates without a watermark and emits those updated by each
micro-batch. The updates are appended to a changelog. Only incidents that overlap or are adjacent to an updated minute
are recomputed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    max_by,
    sequence,
    timestamp_micros,
    to_json,
    transform,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.clock import MINUTE, SECOND, minute_start, utc_date
from txrisk.operators.incidents import (
    BACKLOG_METRIC,
    BACKLOG_POLICY,
    LAG_METRIC,
    LAG_POLICY,
    AlertPolicy,
    filter_metric_readings,
    find_sustained_breaches,
)
from txrisk.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from txrisk.session import materialize, run_concurrently
from txrisk.sources.tables import Layout, Partitioning, Table
from txrisk.sources.writes import Staging
from txrisk.streaming.runner import StreamOptions, start_job

INCIDENT = build_schema(
    started_at=TIMESTAMP,
    fired_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    peak=DOUBLE,
    is_open=BOOLEAN,
)
END_DAY = Partitioning.by_day("end_date", "ended_at")
LAG_INCIDENTS = Layout(build_schema(build_schema(job_name=STRING), INCIDENT), END_DAY)
BACKLOG_INCIDENTS = Layout(
    build_schema(build_schema(subscription=STRING), INCIDENT), END_DAY
)

# A subject's per-minute value is the sum of its parts. A part's latest version is the row with the highest sample count.
POINT = build_schema(subject=STRING, minute_start=TIMESTAMP)
MINUTE_AGGREGATES = Layout(
    build_schema(POINT, part=STRING, value=DOUBLE, samples=LONG),
    Partitioning.by_hour("hour", "minute_start"),
)
LATEST_MINUTES = Layout(POINT)


def start_lag_watch(
    samples: DataFrame,
    incidents: Table,
    options: StreamOptions,
    policy: AlertPolicy = LAG_POLICY,
) -> StreamingQuery:
    """Maintain each job's lag incidents from unordered samples. An incident stays open until a later sample follows it."""
    aggregates = _aggregate_by_minute(
        filter_metric_readings(samples, LAG_METRIC), lit(""), F.max("reading")
    )
    return _start_incident_monitor(aggregates, incidents, policy, options)


def start_backlog_watch(
    samples: DataFrame,
    incidents: Table,
    options: StreamOptions,
    policy: AlertPolicy = BACKLOG_POLICY,
) -> StreamingQuery:
    """Maintain each subscription's backlog incidents from deduplicated samples. Backlog is the sum of per-series means."""
    deduplicated = filter_metric_readings(samples, BACKLOG_METRIC).dropDuplicates(
        ["sample_id"]
    )
    aggregates = _aggregate_by_minute(
        deduplicated, to_json(array("environment", "series")), avg("reading")
    )
    return _start_incident_monitor(aggregates, incidents, policy, options)


def _aggregate_by_minute(
    readings: DataFrame, part_key: Column, agg_expr: Column
) -> DataFrame:
    grouped = readings.groupBy(
        col("resource_name").alias("subject"),
        minute_start("sample_ts"),
        part_key.alias("part"),
    )
    return grouped.agg(agg_expr.alias("value"), count("*").alias("samples"))


def _start_incident_monitor(
    aggregates: DataFrame, incidents: Table, policy: AlertPolicy, options: StreamOptions
) -> StreamingQuery:
    spark = aggregates.sparkSession
    key_columns = POINT.names
    subject_column = incidents.layout.schema.names[0]
    changelog = Table.create(spark, f"{options.checkpoint}/values", MINUTE_AGGREGATES)
    latest_minutes_table = Table.create(
        spark, f"{options.checkpoint}/newest-minutes", LATEST_MINUTES
    )

    def write_batch(updates: DataFrame, staging: Staging) -> None:
        subjects = updates.select("subject").distinct()
        # An open incident ends at its subject's latest minute, so re-evaluate that minute too.
        affected_minutes = materialize(
            updates.select(*key_columns)
            .union(latest_minutes_table.read().join(subjects, "subject"))
            .distinct()
        )
        min_date = affected_minutes.agg(F.min(utc_date("minute_start"))).first()[0]
        stored_incidents = (
            incidents.read()
            .filter(col(END_DAY.name) >= min_date)
            .withColumnRenamed(subject_column, "subject")
        )
        stale_incidents = materialize(
            _filter_overlapping_or_adjacent_runs(stored_incidents, affected_minutes)
        )

        # An affected run consists only of updated minutes, existing incidents and runs too short to fire an alert.
        margin_micros = math.ceil(policy.duration_s * SECOND / MINUTE) * MINUTE
        nearby_minutes = _explode_minutes(
            affected_minutes, "minute_start", "minute_start", margin_micros
        )
        required_minutes = materialize(
            nearby_minutes.union(
                _explode_minutes(stale_incidents, "started_at", "ended_at", 0).select(
                    *key_columns
                )
            ).distinct()
        )
        history = changelog.read(
            changelog.files(changelog.partitions_of(required_minutes))
        ).join(required_minutes, key_columns, "left_semi")
        grouped_by_part = updates.unionByName(history.select(*updates.columns)).groupBy(
            *key_columns, "part"
        )
        current_values = grouped_by_part.agg(max_by("value", "samples").alias("value"))
        totals = current_values.groupBy(*key_columns).agg(F.sum("value").alias("value"))

        latest_minutes = affected_minutes.groupBy("subject").agg(
            F.max("minute_start").alias("minute_start")
        )
        recomputed = _filter_overlapping_or_adjacent_runs(
            find_sustained_breaches(totals, "subject", policy), affected_minutes
        ).join(latest_minutes, "subject")
        recomputed = recomputed.withColumns(
            {
                subject_column: col("subject"),
                "is_open": col("minute_start") < col("ended_at"),
            }
        )
        stale_keys = stale_incidents.select(
            col("subject").alias(subject_column), "started_at"
        )
        run_concurrently(
            updates.sparkSession,
            lambda: staging.upsert(
                incidents,
                recomputed,
                stale_keys,
                among=incidents.files(incidents.partitions_of(stale_incidents)),
            ),
            lambda: staging.upsert(latest_minutes_table, latest_minutes, subjects),
            lambda: staging.add(changelog, updates),
        )

    return start_job(aggregates, incidents, write_batch, options, mode="update")


def _explode_minutes(
    df: DataFrame, start_column: str, end_column: str, margin_micros: int
) -> DataFrame:
    """Explode each row into one per minute from ``start_column`` to ``end_column``, padded by ``margin_micros`` at each end."""
    minute_starts = sequence(
        unix_micros(start_column) - margin_micros,
        unix_micros(end_column) + margin_micros,
        lit(MINUTE),
    )
    return df.withColumn(
        "minute_start",
        explode(transform(minute_starts, lambda micros: timestamp_micros(micros))),
    )


def _filter_overlapping_or_adjacent_runs(
    runs: DataFrame, minutes: DataFrame
) -> DataFrame:
    """Return the runs that contain or are adjacent to any of the given minutes."""
    exploded = _explode_minutes(runs, "started_at", "ended_at", MINUTE).filter(
        "minute_start <= ended_at"
    )
    return (
        exploded.join(minutes, POINT.names, "left_semi").drop("minute_start").distinct()
    )
