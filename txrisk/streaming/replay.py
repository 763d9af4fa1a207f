"""Replay stored tables through streaming jobs to dry-run a deployment or reproduce a live job's results."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from txrisk.operators.skew import compute_task_count
from txrisk.session import job_defaults, create_scratch_dir
from txrisk.sources.feed import ROWS_PER_FILE, Feed
from txrisk.sources.writes import append
from txrisk.streaming.runner import StreamOptions

# Split even small tables so that state is carried across micro-batches. Large tables get more tasks rather than more
# micro-batches, because each micro-batch accesses the state of nearly every key and key cardinality grows with the table.
BATCHES = 2
MAX_FILES = 100_000
ROWS_PER_CARD_GROUP = 2_000


class Replay:
    """Replay a full table as a stream sorted by ``order`` and split into ``BATCHES`` micro-batches.

    ``closed`` signals end of stream to consumers of a time-ordered stream after the table's last row.
    """

    def __init__(
        self, rows: DataFrame, order: Sequence[str] = ("seq",), closed: bool = False
    ):
        self._rows = rows
        self._order = order
        self._closed = closed
        self._spark = rows.sparkSession
        self._size = max(rows.count(), 1)
        self._rows_per_file = max(
            self._size // MAX_FILES, min(ROWS_PER_FILE, math.ceil(self._size / BATCHES))
        )

    def stream(self) -> DataFrame:
        """Copy the table to a new scratch feed and read it as a stream."""
        feed_dir = create_scratch_dir(self._spark, "feed")
        feed = Feed.at(
            self._spark, feed_dir, self._rows.schema, self._order, self._rows_per_file
        )
        with job_defaults(self._spark):
            append(feed, self._rows)
        if self._closed:
            feed.close()
        return self.read(feed)

    def read(self, feed: Feed) -> DataFrame:
        """Stream a fully written feed, such as the output of an upstream job in this replay."""
        return feed.stream(max(1, math.ceil(len(feed.files()) / BATCHES)))

    def options(self, remembered: int = 0) -> StreamOptions:
        """Return stream options with a new checkpoint and state partitioning sized for this replay.

        Each state partition gets at most one file's worth of rows per micro-batch. Cards share state rows in groups,
        and the group count scales with the table to keep group size bounded. Up to ``remembered`` rows of initial
        state are loaded with the first micro-batch and count towards both the partition and group counts.
        """
        batch_size = self._size // BATCHES + remembered
        return StreamOptions(
            create_scratch_dir(self._spark, "checkpoint"),
            partitions=compute_task_count(
                self._spark, batch_size, max(self._rows_per_file, ROWS_PER_FILE)
            ),
            card_groups=compute_task_count(
                self._spark, batch_size, ROWS_PER_CARD_GROUP
            ),
        )
