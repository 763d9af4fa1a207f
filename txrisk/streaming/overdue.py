"""Detect messages that miss their acknowledgement (ack) deadline.

A stream-stream join would send all duplicates of an ack to a single task, drop acks behind its watermark, and lose
each stream's time progress on restart. Instead, messages are matched to their acks with a regular aggregation.
Each micro-batch appends its unresolved rows to state, and a message is rechecked only once its deadline has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.clock import SECOND, add_micros
from txrisk.schemas import DELIVERY, LONG, TIMESTAMP, build_schema
from txrisk.session import cached, run_concurrently
from txrisk.sources.feed import drop_heartbeats
from txrisk.sources.layouts import INGEST_DAY
from txrisk.sources.tables import Layout, Table
from txrisk.sources.writes import Staging
from txrisk.streaming.runner import StreamOptions, start_job
from txrisk.streaming.upkeep import HighWaterMark, append_with_compaction

# How long a worker has to acknowledge a message.
ACK_DEADLINE_S = 60

OVERDUE = Layout(build_schema(DELIVERY, deadline_ts=TIMESTAMP), INGEST_DAY)
PENDING_MESSAGES = Layout(DELIVERY, INGEST_DAY)
UNMATCHED_ACKS = Layout(build_schema(seq=LONG, ack_ts=TIMESTAMP))


def start_overdue_monitor(
    messages: DataFrame,
    acks: DataFrame,
    overdue_table: Table,
    options: StreamOptions,
    deadline_s: int = ACK_DEADLINE_S,
) -> StreamingQuery:
    """Report a message as overdue once the ack stream passes its deadline without acknowledging it.

    Acks must arrive in time order, and heartbeats advance the ack stream while it is idle. An ack that arrives before
    its message is retained indefinitely, so the result never depends on micro-batch boundaries.
    """
    spark = messages.sparkSession
    high_water_mark = HighWaterMark(spark, "ack_ts", options)
    pending_table = Table.create(
        spark, f"{options.checkpoint}/waiting", PENDING_MESSAGES
    )
    unmatched_acks_table = Table.create(
        spark, f"{options.checkpoint}/unmatched-acks", UNMATCHED_ACKS
    )
    deadline = add_micros("ingest_ts", deadline_s * SECOND)
    is_unresolved = coalesce(col("ack_ts") > deadline, lit(True))

    def write_batch(batch: DataFrame, staging: Staging) -> None:
        stream_time = lit(high_water_mark.advance(batch, staging)).cast("long")
        is_due = stream_time.isNotNull() & (
            col("ingest_ts") < timestamp_micros(stream_time - deadline_s * SECOND)
        )
        due_files = pending_table.files_where(is_due)
        with cached(
            _match_messages_to_acks(drop_heartbeats(batch)).filter(is_unresolved)
        ) as unresolved:
            new_messages = unresolved.dropna(subset="ingest_ts")
            new_acks = unresolved.filter(isnull("ingest_ts"))
            pending_messages = new_messages.select(*DELIVERY.names).union(
                pending_table.read(due_files).select(*DELIVERY.names)
            )
            due_messages = pending_messages.filter(is_due)
            # The range predicate lets the scan skip old files.
            in_seq_range = col("seq").between(
                *due_messages.agg(F.min("seq"), F.max("seq")).first()
            )
            known_acks = (
                new_acks.drop("ingest_ts")
                .union(unmatched_acks_table.read())
                .filter(in_seq_range)
            )
            due_with_acks = _match_messages_to_acks(
                due_messages.unionByName(known_acks, allowMissingColumns=True)
            ).dropna(subset="ingest_ts")
            overdue_messages = due_with_acks.filter(is_unresolved).withColumn(
                "deadline_ts", deadline
            )
            run_concurrently(
                batch.sparkSession,
                lambda: staging.add(overdue_table, overdue_messages),
                lambda: staging.add(
                    pending_table, pending_messages.filter(~is_due), replacing=due_files
                ),
                lambda: append_with_compaction(staging, unmatched_acks_table, new_acks),
            )

    events = messages.select("seq", "ingest_ts").unionByName(
        acks.select("seq", "ack_ts"), allowMissingColumns=True
    )
    return start_job(events, overdue_table, write_batch, options)


def _match_messages_to_acks(events: DataFrame) -> DataFrame:
    """Return one row per ``seq`` with its ingest time and earliest ack time, either of which may be null."""
    return events.groupBy("seq").agg(
        F.min("ingest_ts").alias("ingest_ts"), F.min("ack_ts").alias("ack_ts")
    )
