"""Deduplicate a stream so that redeliveries do not inflate card features.

Every occurrence of an id resets its TTL, even if the row is dropped. ``dropDuplicatesWithinWatermark`` cannot guarantee
that: its output near the TTL depends on micro-batch boundaries. It would also send all rows of a placeholder id to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.clock import SECOND
from txrisk.operators.running import RunningMax, with_running_aggregates
from txrisk.schemas import STRING, TIMESTAMP, build_schema
from txrisk.session import cached, materialize, run_concurrently
from txrisk.sources.feed import Feed, drop_heartbeats
from txrisk.sources.tables import Layout, Partitioning, Table
from txrisk.sources.writes import Staging
from txrisk.streaming.runner import StreamOptions, start_job
from txrisk.streaming.upkeep import HighWaterMark

DEDUP_TTL_S = 3600
INGEST_ORDER = ("ingest_ts", "seq")
RETAINED_BLOCKS = 2
SEEN_ID = build_schema(transaction_id=STRING, ingest_ts=TIMESTAMP)


def drop_redeliveries(
    transactions: DataFrame, seen_ids: DataFrame, memory_s: int = DEDUP_TTL_S
) -> DataFrame:
    """Drop rows whose id last occurred at most ``memory_s`` seconds earlier, in ``transactions`` or ``seen_ids``.

    Requires one shuffle and one sort by id. The rows of a hot id are split across several tasks.
    """
    ttl_micros = memory_s * SECOND
    has_id = col("transaction_id").isNotNull()
    incoming = transactions.filter(has_id).withColumn("_is_new", lit(1))
    history = seen_ids.withColumn("_is_new", lit(0))
    timeline = incoming.unionByName(history, allowMissingColumns=True).withColumn(
        "_at", unix_micros("ingest_ts")
    )
    with_last_seen = with_running_aggregates(
        timeline,
        ["transaction_id"],
        ["_at", "_is_new", "seq"],
        _last_seen=RunningMax(col("_at")),
    )
    is_first_delivery = (col("_is_new") == 1) & coalesce(
        col("_at") - col("_last_seen") > ttl_micros, lit(True)
    )
    return (
        with_last_seen.filter(is_first_delivery)
        .select(*transactions.columns)
        .unionByName(transactions.filter(~has_id))
    )


def start_deduplicating(
    transactions: DataFrame,
    target: Feed,
    options: StreamOptions,
    memory_s: int = DEDUP_TTL_S,
) -> StreamingQuery:
    """Deduplicate a stream sorted by ``INGEST_ORDER`` into a feed, evicting expired ids from state.

    Each micro-batch appends its ids to a time-partitioned state table and looks up only those ids in earlier state.
    Expired partitions are dropped whole, so no files are ever rewritten.
    """
    spark = transactions.sparkSession
    ttl_micros = memory_s * SECOND
    block_micros = ttl_micros // RETAINED_BLOCKS + 1
    layout = Layout(SEEN_ID, Partitioning.by_period("block", "ingest_ts", block_micros))
    state_table = Table.create(spark, f"{options.checkpoint}/sightings", layout)
    high_water_mark = HighWaterMark(spark, "ingest_ts", options)

    def write_batch(batch: DataFrame, staging: Staging) -> None:
        cutoff = high_water_mark.advance(batch, staging) - ttl_micros
        state_files = state_table.files()
        stored_ids = state_table.read(state_files).select(*SEEN_ID.names)
        # A row ingested after all stored ids have expired cannot be a duplicate of any of them.
        max_expiry = lit(
            stored_ids.agg(F.max(unix_micros("ingest_ts")) + ttl_micros).first()[0]
        )
        lookup_ids = (
            batch.filter(unix_micros("ingest_ts") <= max_expiry)
            .select("transaction_id")
            .distinct()
        )
        seen_ids = materialize(
            stored_ids.join(lookup_ids, "transaction_id", "left_semi")
        )
        unexpired_ids = (
            batch.select(*SEEN_ID.names)
            .dropna()
            .filter(unix_micros("ingest_ts") >= cutoff)
        )
        latest_per_id = unexpired_ids.groupBy("transaction_id").agg(
            F.max("ingest_ts").alias("ingest_ts")
        )
        retained_files = state_table.files(
            range(cutoff // block_micros, (cutoff + ttl_micros) // block_micros + 1)
        )

        def write_deduplicated() -> None:
            # Cache the rows because a feed reads them twice to sort them.
            with cached(drop_redeliveries(batch, seen_ids, memory_s)) as deduplicated:
                staging.add(target, deduplicated)

        run_concurrently(
            batch.sparkSession,
            write_deduplicated,
            lambda: staging.add(
                state_table,
                latest_per_id,
                replacing=sorted(set(state_files) - set(retained_files)),
            ),
        )

    return start_job(drop_heartbeats(transactions), target, write_batch, options)
