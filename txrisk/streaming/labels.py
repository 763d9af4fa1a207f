"""Maintain each transaction's current label from a stream of verdicts.

Verdicts affect transactions across the whole table, so copy-on-write would rewrite most of it in every micro-batch.
The table is merge-on-read instead: each batch appends its latest verdicts, and reads select the latest across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators.labels import has_valid_label, latest_verdicts
from txrisk.sources.tables import Table
from txrisk.sources.writes import Staging, write_once
from txrisk.streaming.runner import StreamOptions, start_job
from txrisk.streaming.upkeep import append_with_compaction


def start_label_upserts(
    verdicts: DataFrame, labels: Table, options: StreamOptions
) -> StreamingQuery:
    """Upsert verdicts that may arrive out of order. An older verdict never overrides a newer one."""

    def write_batch(batch: DataFrame, staging: Staging) -> None:
        append_with_compaction(staging, labels, batch, latest_verdicts)

    return start_job(verdicts.filter(has_valid_label()), labels, write_batch, options)


def current_labels(labels: Table) -> DataFrame:
    """Return the latest verdict for each transaction."""
    return latest_verdicts(labels.read())


def compact_labels(labels: Table) -> None:
    """Rewrite the table without superseded verdicts. Run only while the stream is stopped."""

    def stage_compaction(staging: Staging) -> None:
        files = labels.files()
        staging.add(labels, latest_verdicts(labels.read(files)), replacing=files)

    write_once(labels, stage_compaction)
