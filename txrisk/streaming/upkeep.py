"""Maintenance helpers for append jobs: high-water mark tracking and small-file compaction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from txrisk.schemas import LONG, build_schema
from txrisk.session import create_literal_df
from txrisk.sources.tables import Layout, Table
from txrisk.sources.writes import Staging
from txrisk.streaming.runner import OutOfOrderError, StreamOptions

PROGRESS = Layout(build_schema(reached=LONG))
SMALL_FILE_BYTES = 2**23
SMALL_FILES_TO_FOLD = 64


class HighWaterMark:
    """The maximum ``time`` seen in a time-ordered stream, committed with each micro-batch's outputs."""

    def __init__(self, spark: SparkSession, time: str, options: StreamOptions):
        self._table = Table.create(spark, f"{options.checkpoint}/clock", PROGRESS)
        self._time = time
        self._check_order = options.check_order

    def advance(self, batch: DataFrame, staging: Staging) -> int | None:
        """Update the high-water mark and return it in microseconds, or ``None`` if no timestamp has been seen yet."""
        files = self._table.files()
        time_us = unix_micros(self._time)
        combined_df = batch.select(self._time).unionByName(
            self._table.read(files), allowMissingColumns=True
        )
        previous_mark, batch_min, batch_max = combined_df.agg(
            F.max("reached"), F.min(time_us), F.max(time_us)
        ).first()
        if (
            self._check_order
            and None not in (previous_mark, batch_min)
            and batch_min < previous_mark
        ):
            raise OutOfOrderError(
                f"{self._time} went back by {(previous_mark - batch_min) / 1e6} s between two micro-batches"
            )
        new_mark = max(
            (ts for ts in (previous_mark, batch_max) if ts is not None), default=None
        )
        if new_mark != previous_mark:
            staging.add(
                self._table,
                create_literal_df(
                    batch.sparkSession, [{"reached": new_mark}], PROGRESS.schema
                ),
                files,
            )
        return new_mark


def append_with_compaction(
    staging: Staging,
    table: Table,
    rows: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Reduce ``rows`` and append them to an unpartitioned table, compacting its small files once enough accumulate.

    Large files are never rewritten, so the cost of a micro-batch does not grow with the table.
    """
    small_files = [
        name for name, size in table.folder.sizes().items() if size < SMALL_FILE_BYTES
    ]
    files_to_compact = small_files if len(small_files) >= SMALL_FILES_TO_FOLD else []
    staging.add(
        table,
        reduce_fn(table.layout.conform(rows).union(table.read(files_to_compact))),
        replacing=files_to_compact,
    )
