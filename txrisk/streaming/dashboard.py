"""Incrementally update dashboard panels from streams of metric samples and log entries that may arrive out of order.

Spark's state store holds the seen ids and each data point's running aggregate. There is no watermark, so late rows
update their data point and duplicates are dropped however late they arrive. Each micro-batch upserts the changed points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators.dashboard import (
    FAILURE_COUNT_KEYS,
    SERIES_MINUTE_KEYS,
    SERIES_KEYS,
    count_failures,
    build_metric_panels,
)
from txrisk.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from txrisk.sources.tables import Layout, Partitioning, Table
from txrisk.sources.writes import Staging
from txrisk.streaming.runner import StreamOptions, start_job

POINT_HOUR = Partitioning.by_hour("hour", "minute_start")
PANELS = Layout(
    build_schema(
        **dict.fromkeys(SERIES_KEYS, STRING), minute_start=TIMESTAMP, panel_value=DOUBLE
    ),
    POINT_HOUR,
)
FAILURES = Layout(
    build_schema(
        environment=STRING, job_name=STRING, minute_start=TIMESTAMP, failures=LONG
    ),
    POINT_HOUR,
)


def start_metric_panels(
    samples: DataFrame, panels: Table, options: StreamOptions
) -> StreamingQuery:
    """Start a query that upserts the per-minute publish rate, backlog or lag of each series."""
    return _start_upserting(
        build_metric_panels(samples), SERIES_MINUTE_KEYS, panels, options
    )


def start_failure_panel(
    logs: DataFrame, failures: Table, options: StreamOptions
) -> StreamingQuery:
    """Start a query that upserts the per-minute count of logged validation failures for each job."""
    return _start_upserting(count_failures(logs), FAILURE_COUNT_KEYS, failures, options)


def _start_upserting(
    aggregates: DataFrame,
    key_columns: Sequence[str],
    table: Table,
    options: StreamOptions,
) -> StreamingQuery:
    def write_batch(updates: DataFrame, staging: Staging) -> None:
        staging.upsert(
            table,
            updates,
            updates.select(*key_columns),
            among=table.files(table.partitions_of(updates)),
        )

    return start_job(aggregates, table, write_batch, options, mode="update")
