"""A directory of Parquet files used as a streaming source.

Spark's file source reads the oldest files first, but not every file system keeps modification times distinct. Jobs
therefore sort each micro-batch by its own columns instead, and fail if a later micro-batch arrives out of order.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from txrisk.functions.clock import timestamp_literal
from txrisk.operators.skew import sort_balanced
from txrisk.sources.storage import Location
from txrisk.sources.tables import Layout, Table
from txrisk.sources.writes import MAX_CONCURRENT_MOVES, append

# Together these cap the micro-batch size, and therefore the work per task in a streaming job.
ROWS_PER_FILE = 100_000
FILES_PER_BATCH = 64

END_OF_STREAM_TS = datetime(2200, 1, 1, tzinfo=UTC)


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving files from a directory, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def drop_heartbeats(df: DataFrame) -> DataFrame:
    """Drop heartbeat rows, which are identified by a null ``seq``."""
    return df.filter(col("seq").isNotNull())


@dataclass(frozen=True, eq=False)
class Feed(Table):
    """A table whose files are written sorted by ``order``, so that a stream reads its rows in that order."""

    order: tuple[str, ...] = ("seq",)
    rows_per_file: int = ROWS_PER_FILE

    is_ordered: ClassVar[bool] = True

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order: Sequence[str] = ("seq",),
        rows_per_file: int = ROWS_PER_FILE,
    ) -> Feed:
        """Open or create the feed at ``path``. An empty ``order`` disables sorting."""
        table = Table.create(spark, path, Layout(schema))
        return cls(spark, table.folder, table.layout, tuple(order), rows_per_file)

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the feed from the beginning, picking up new files as they arrive."""
        return read_feed(
            self.spark, str(self.folder), self.layout.schema, files_per_batch
        )

    def heartbeat(self, timestamp: datetime) -> None:
        """Append a timestamp-only row to a time-ordered feed, signalling that no earlier rows will follow."""
        append(
            self,
            self.spark.range(1, numPartitions=1).select(
                timestamp_literal(timestamp).alias(self.order[0])
            ),
        )

    def close(self) -> None:
        """Signal end of stream on a time-ordered feed, so that readers flush their buffered rows."""
        self.heartbeat(END_OF_STREAM_TS)

    def write_files(self, df: DataFrame, folder: Location) -> Table:
        """Write sorted rows to files of bounded size, with modification times in the same order."""
        df = self.layout.conform(df)
        sorted_df = sort_balanced(df, *self.order) if self.order else df
        # Files this small repeat few IDs or timestamps, so dictionary encoding would mostly fall back to plain anyway.
        options = {
            "maxRecordsPerFile": self.rows_per_file,
            "parquet.enable.dictionary": False,
        }
        sorted_df.write.options(**options).parquet(str(folder))
        output_table = Table(self.spark, folder, self.layout)
        # The file source orders files by modification time, with millisecond precision.
        files = [folder / name for name in output_table.files()]
        now_ms = time.time_ns() // 1_000_000
        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(Location.set_modified, files, count(now_ms)))
        return output_table
