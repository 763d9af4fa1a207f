"""Buffer transactions and emit them in event-time order, so that streaming features match batch features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.clock import SECOND, micros_between, to_micros
from txrisk.operators.features import filter_usable
from txrisk.session import run_concurrently
from txrisk.sources.feed import END_OF_STREAM_TS, Feed
from txrisk.sources.tables import Table
from txrisk.sources.writes import Staging
from txrisk.streaming.runner import StreamOptions, start_job
from txrisk.streaming.upkeep import HighWaterMark

ALLOWED_LATENESS_S = 900
EVENT_ORDER = ("event_ts", "seq")


def start_reordering(
    transactions: DataFrame,
    target: Feed,
    late_table: Table,
    options: StreamOptions,
    allowance_s: int = ALLOWED_LATENESS_S,
) -> StreamingQuery:
    """Write the usable rows of a stream sorted by ``ingest_ts`` to a feed in ``EVENT_ORDER``.

    Rows ingested more than ``allowance_s`` seconds after their event time go to ``late_table`` instead. Other rows are
    buffered until the high-water mark exceeds their event time plus the allowed lateness, after which no earlier event
    can be accepted. Heartbeats advance the high-water mark while the stream is idle.

    The buffer files are sorted by event time rather than by card, so a hot card causes no task skew and only the
    files containing rows ready to emit are rewritten.
    """
    if target.order != EVENT_ORDER:
        raise ValueError(f"the feed of released rows must be ordered by {EVENT_ORDER}")
    allowed_lateness_micros = allowance_s * SECOND
    buffer = Feed.at(
        transactions.sparkSession,
        f"{options.checkpoint}/held",
        transactions.schema,
        EVENT_ORDER,
    )
    high_water_mark = HighWaterMark(transactions.sparkSession, "ingest_ts", options)
    is_late = micros_between("event_ts", "ingest_ts") > allowed_lateness_micros

    def write_batch(batch: DataFrame, staging: Staging) -> None:
        stream_time = high_water_mark.advance(batch, staging)
        is_end_of_stream = stream_time >= to_micros(END_OF_STREAM_TS)
        is_ready = (
            lit(True)
            if is_end_of_stream
            else col("event_ts")
            < timestamp_micros(lit(stream_time - allowed_lateness_micros))
        )
        ready_files = buffer.files_where(is_ready)
        candidates = (
            filter_usable(batch).filter(~is_late).unionByName(buffer.read(ready_files))
        )
        run_concurrently(
            batch.sparkSession,
            lambda: staging.add(target, candidates.filter(is_ready)),
            lambda: staging.add(
                buffer, candidates.filter(~is_ready), replacing=ready_files
            ),
            lambda: staging.add(late_table, filter_usable(batch).filter(is_late)),
        )

    return start_job(transactions, target, write_batch, options)
