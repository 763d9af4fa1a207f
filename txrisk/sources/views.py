"""SQL views that expose the output tables under the names analysts use."""

from __future__ import annotations

from pyspark.sql.functions import col

from txrisk.sources.layouts import ALERTS_NAME, ARCHIVE_NAME
from txrisk.sources.tables import Table


def register_views(archive: Table, alerts: Table) -> None:
    """Register the ``raw_transactions`` and ``fraud_alerts`` temp views, also exposing event time as ``timestamp``."""
    for name, table in ((ARCHIVE_NAME, archive), (ALERTS_NAME, alerts)):
        table.read().withColumn("timestamp", col("event_ts")).createOrReplaceTempView(
            name
        )
