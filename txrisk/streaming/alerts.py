"""Streaming monitor that notifies operations when too many transactions are flagged.

Per-minute counts are stored in a table rather than in watermarked state, so a late row is never dropped and simply
updates the notification for its minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.clock import HOUR, from_micros, minute_start
from txrisk.models.scorers import Scorer, rules_only
from txrisk.operators.features import FEATURE_INPUT_COLUMNS, filter_usable
from txrisk.operators.incidents import FRAUD_VOLUME_LIMIT
from txrisk.operators.scoring import with_scores
from txrisk.schemas import LONG, STRING, TIMESTAMP, build_schema
from txrisk.session import cached
from txrisk.sources.tables import Layout, Partitioning, Table
from txrisk.sources.writes import Staging
from txrisk.streaming.card_state import start_feature_job
from txrisk.streaming.runner import StreamOptions

FLAG_COUNTS = Layout(
    build_schema(minute_start=TIMESTAMP, card_id=STRING, flagged_rows=LONG),
    Partitioning.by_hour("hour", "minute_start"),
)
NOTIFICATIONS = Layout(
    build_schema(
        minute_start=TIMESTAMP,
        flagged_rows=LONG,
        flagged_cards=LONG,
        notified_at=TIMESTAMP,
    ),
    Partitioning.by_day("ingest_date", "minute_start"),
)


def start_fraud_volume_monitor(
    transactions: DataFrame,
    notifications: Table,
    options: StreamOptions,
    threshold: int = FRAUD_VOLUME_LIMIT,
    scorer: Scorer = rules_only,
) -> StreamingQuery:
    """Write one notification for each minute of ingest time with more than ``threshold`` flagged transactions.

    The notification is written as soon as the threshold is exceeded. Later rows for the same minute update its counts
    but not ``notified_at``.
    """
    counts_table = Table.create(
        transactions.sparkSession, f"{options.checkpoint}/tallies", FLAG_COUNTS
    )
    flagged_rows_sum = F.sum("flagged_rows").alias("flagged_rows")

    def write_batch(batch_df: DataFrame, staging: Staging) -> None:
        flagged_df = with_scores(batch_df, scorer(batch_df)).filter("is_fraud")
        with cached(
            flagged_df.select(
                minute_start("ingest_ts"), "card_id", lit(1).alias("flagged_rows")
            )
        ) as increments_df:
            hours = counts_table.partitions_of(increments_df)
            if not hours:
                return
            files = counts_table.files(hours)
            by_card = increments_df.unionByName(
                counts_table.read(files).drop("hour")
            ).groupBy("minute_start", "card_id")
            card_counts_df = staging.add(
                counts_table, by_card.agg(flagged_rows_sum), replacing=files
            ).table.read()

        minute_counts_df = card_counts_df.groupBy("minute_start").agg(
            flagged_rows_sum, count("*").alias("flagged_cards")
        )
        breaches_df = minute_counts_df.filter(
            col("flagged_rows") > threshold
        ).withColumn("notified_at", current_timestamp())
        files = notifications.files(
            {from_micros(int(hour) * HOUR).date() for hour in hours}
        )
        by_minute = breaches_df.unionByName(
            notifications.read(files).drop("ingest_date")
        ).groupBy("minute_start")
        max_counts = (
            F.max(name).alias(name) for name in ("flagged_rows", "flagged_cards")
        )
        staging.add(
            notifications,
            by_minute.agg(*max_counts, F.min("notified_at").alias("notified_at")),
            replacing=files,
        )

    return start_feature_job(
        filter_usable(transactions).select("ingest_ts", *FEATURE_INPUT_COLUMNS),
        notifications,
        write_batch,
        options,
    )
