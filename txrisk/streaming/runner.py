"""Start streaming queries that write to tables with exactly-once semantics."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.session import cached, job_defaults, short_lived_scratch
from txrisk.sources.storage import Location
from txrisk.sources.tables import Table
from txrisk.sources.writes import Staging, write_once

IDENTITY_FILE = "job.json"
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_query_start_lock = threading.Lock()

# Callback that stages the changes for one micro-batch.
BatchWriter = Callable[[DataFrame, Staging], object]


class OutOfOrderError(Exception):
    """Raised when a stream delivers a row out of order."""


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Without a trigger ``interval``, such as ``"1 second"``, the job processes all available data and stops.
    ``partitions`` sets the number of state partitions for the lifetime of the checkpoint and defaults to the session's
    shuffle partition count. A job that requires ordered input fails on an out-of-order micro-batch unless
    ``check_order`` is disabled.

    By default each card has its own state row, which suits a live job. ``card_groups`` buckets cards into that many
    state rows, also for the lifetime of the checkpoint. This is several times faster when each micro-batch updates
    most cards.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None
    check_order: bool = True
    card_groups: int | None = None


def state_partitions(spark: SparkSession, options: StreamOptions) -> int:
    """Return the number of state partitions for a job started with these options."""
    return options.partitions or int(spark.conf.get(PARTITIONS_SETTING))


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    options: StreamOptions,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` with each cached micro-batch and a write id that is stable across retries.

    The handler must consume all rows even on a retry, since stateful operators commit state only when fully evaluated.
    """
    spark = stream.sparkSession
    job_id = _get_or_create_job_id(spark, options)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A streaming query's session has AQE disabled. Enable it, or every task would write a small file.
        with cached(batch) as cached_batch, short_lived_scratch(), _override_conf(
            cached_batch.sparkSession, ADAPTIVE_SETTING, "true"
        ):
            batch_handler(cached_batch, f"{job_id}-{batch_id}")

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A streaming query copies the session config at startup.
    with _query_start_lock, job_defaults(spark), _override_conf(
        spark, PARTITIONS_SETTING, str(state_partitions(spark, options))
    ):
        return writer.option("checkpointLocation", options.checkpoint).start()


def start_job(
    stream: DataFrame,
    commit_table: Table,
    batch_writer: BatchWriter,
    options: StreamOptions,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``batch_writer`` on each micro-batch and commit its changes exactly once, tracking commits in ``commit_table``.

    In ``update`` output mode, a micro-batch contains the changed rows of a streaming aggregation.
    """

    def commit_batch(batch: DataFrame, write_id: str) -> None:
        if batch.count():
            write_once(
                commit_table, lambda staging: batch_writer(batch, staging), write_id
            )

    return start_foreach_batch(stream, commit_batch, options, mode)


def start_appending(
    stream: DataFrame, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Append every row of a stream to a table."""
    return start_job(
        stream, target, lambda batch, staging: staging.add(target, batch), options
    )


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def _get_or_create_job_id(spark: SparkSession, options: StreamOptions) -> str:
    """Return a job id scoped to the checkpoint, since batch ids restart with each new checkpoint.

    Raise ``ValueError`` if ``card_groups`` differs from the checkpoint's value, as cards would no longer map to their state.
    """
    checkpoint_dir = Location.of(spark, options.checkpoint)
    if not (checkpoint_dir / IDENTITY_FILE).exists():
        checkpoint_dir.add_text(
            IDENTITY_FILE,
            json.dumps({"id": uuid.uuid4().hex, "card_groups": options.card_groups}),
        )
    job_metadata = json.loads((checkpoint_dir / IDENTITY_FILE).read_text())
    if job_metadata.get("card_groups") != options.card_groups:
        raise ValueError(
            f"{checkpoint_dir} was started with card_groups={job_metadata.get('card_groups')}, not {options.card_groups}"
        )
    return job_metadata["id"]
