"""Streaming card features, computed in arrival order with the semantics defined in :mod:`txrisk.operators.arrival`.

There is no watermark: a late row is never dropped, and a card's last location never expires.

State for regular cards is kept in Spark's state store. There, a hot card would skew a single task with its share of
every micro-batch and its last ten minutes of history. From the micro-batch in which a card becomes hot, its rows go
through the sliced batch operator instead, and its state is spilled to a table that is also distributed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators.arrival import get_retained_transactions, with_arrival_features
from txrisk.operators.features import is_usable
from txrisk.operators.skew import salted_join
from txrisk.schemas import CARD_FEATURES, CARD_HISTORY, LONG, STRING, build_schema
from txrisk.session import materialize, run_concurrently
from txrisk.sources.feed import drop_heartbeats
from txrisk.sources.tables import Layout, Table
from txrisk.sources.writes import Staging, recover_pending_writes, write_once
from txrisk.streaming.runner import (
    BatchWriter,
    OutOfOrderError,
    StreamOptions,
    start_foreach_batch,
)
from txrisk.streaming.state import (
    LAST_REMEMBERED,
    LIVE,
    ORDER,
    REMEMBERED,
    SERVED,
    with_stateful_features,
)

# Returns the ``CARD_HISTORY`` rows that seed each card's state before the stream starts.
InitialStateLoader = Callable[[], DataFrame]

# ``turn`` and ``seq`` give a row's position in the stream, if any; ``write_id`` is the micro-batch that stored it.
SPILLED_STATE = Layout(build_schema(CARD_HISTORY, turn=LONG, seq=LONG, write_id=STRING))
# Base offset for the arrival order of history rows, so that they sort before any live row.
MIN_ARRIVAL_ORDER = -(2**62)


def start_feature_job(
    transactions: DataFrame,
    journal: Table,
    write_batch: BatchWriter,
    options: StreamOptions,
    memory: InitialStateLoader | None = None,
    order_col: str | None = None,
) -> StreamingQuery:
    """Start a query that adds the card features and ``prev_seq`` to each micro-batch and passes it to ``write_batch``.

    Arrival order is defined by ``seq``, or by the timestamp column ``order_col`` and then ``seq``. If a micro-batch is
    out of order for any card, the job fails rather than produce incorrect features. Unusable rows pass through with
    null features.

    ``memory`` loads the initial state and is called only on the first start. Its result is stored with the checkpoint
    and read like any other input, so a restart does not reapply it.
    """
    spark = transactions.sparkSession
    output_columns = [*transactions.columns, "prev_seq", *CARD_FEATURES.names]
    arrival_order = unix_micros(order_col) if order_col else lit(0).cast("long")
    input_df = drop_heartbeats(transactions).withColumns(
        {"_role": lit(LIVE), "_turn": arrival_order}
    )
    if memory is not None:
        seed_table = Table.create(
            spark, f"{options.checkpoint}/starting-memory", SPILLED_STATE
        )
        write_once(
            seed_table,
            lambda staging: staging.add(seed_table, memory()),
            write_id="first-start",
        )
        seed_stream = spark.readStream.schema(SPILLED_STATE.schema).parquet(
            str(seed_table.folder)
        )
        input_df = input_df.unionByName(
            _history_to_arrivals(seed_stream).drop("turn"), allowMissingColumns=True
        )
    spill_table = Table.create(
        spark, f"{options.checkpoint}/heavy-cards", SPILLED_STATE
    )
    is_hot = coalesce(is_usable() & (col("_outcome") != SERVED), lit(False))

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        row_count, hot_row_count = batch_df.agg(count("*"), count_if(is_hot)).first()
        regular_df = batch_df.filter(~is_hot).select(*output_columns)
        hot_batch = hot_row_count and _HotKeyBatch(
            batch_df.filter(is_hot).select(*input_df.columns), spill_table, write_id
        )

        def stage_outputs(staging: Staging) -> None:
            write_batch(
                (
                    regular_df.union(
                        hot_batch.featured(options.check_order).select(*output_columns)
                    )
                    if hot_batch
                    else regular_df
                ),
                staging,
            )

        write_outputs = partial(write_once, journal, stage_outputs, write_id)
        if hot_batch:
            _, new_state_df = run_concurrently(
                batch_df.sparkSession, write_outputs, hot_batch.kept
            )
            write_once(spill_table, partial(hot_batch.keep_memory, new_state_df))
        elif row_count:
            write_outputs()

    return start_foreach_batch(
        with_stateful_features(input_df, options), process_batch, options
    )


def _history_to_arrivals(memory: DataFrame) -> DataFrame:
    """Convert history rows to arrivals, ordered newest first so that none evicts another from its card's state."""
    role = when(col("is_last"), LAST_REMEMBERED).otherwise(REMEMBERED)
    arrival_columns = {
        "_role": role,
        "_turn": MIN_ARRIVAL_ORDER - unix_micros("event_ts"),
        "seq": coalesce("seq", lit(0)),
    }
    return memory.filter(is_usable()).withColumns(arrival_columns).drop("is_last")


class _HotKeyBatch:
    """The hot-card rows that the stateful operator passed through in one micro-batch, preceded by their cards' history.

    The updated state is committed after the outputs, at most once per card and ``write_id``. This holds even if a
    retried batch is split differently and marks a card as hot that was not hot on the first attempt.
    """

    def __init__(self, hot_df: DataFrame, memory: Table, write_id: str):
        recover_pending_writes(memory)
        is_live = col("_role") == LIVE
        state_columns = SPILLED_STATE.schema.names
        hot_df = materialize(
            hot_df.withColumns({"turn": col("_turn"), "write_id": lit("")})
        )
        cards_df = materialize(
            hot_df.groupBy("card_id").agg(bool_and(is_live).alias("continues"))
        )
        self._memory, self._write_id = memory, write_id
        self._files = memory.files_holding(cards_df.select("card_id"))
        self._stored = salted_join(
            memory.read(self._files), cards_df, ["card_id"], "left"
        )
        spilled_df = hot_df.filter(~is_live).withColumn(
            "is_last", col("_role") == LAST_REMEMBERED
        )
        history_df = _history_to_arrivals(
            spilled_df.select(*state_columns).union(
                self._stored.filter("continues").select(*state_columns)
            )
        )
        self._timeline = materialize(
            hot_df.filter(is_live).unionByName(history_df, allowMissingColumns=True)
        )

    def featured(self, check_order: bool) -> DataFrame:
        """Return the live rows with their features."""

        def compute_features() -> DataFrame:
            return materialize(
                with_arrival_features(self._timeline, ORDER).filter(
                    col("_role") == LIVE
                )
            )

        return (
            run_concurrently(
                self._timeline.sparkSession, compute_features, self._check_order
            )[0]
            if check_order
            else compute_features()
        )

    def _check_order(self) -> None:
        is_live = col("_role") == LIVE
        position = struct("turn", "seq")
        bounds = F.max(when(~is_live, position)).alias("last"), F.min(
            when(is_live, position)
        ).alias("next")
        violation = (
            self._timeline.groupBy("card_id").agg(*bounds).filter("next < last").first()
        )
        if violation:
            raise OutOfOrderError(
                f"card {violation.card_id} got seq {violation.next.seq} after seq {violation.last.seq}"
            )

    def kept(self) -> DataFrame:
        """Compute the cards' state after this batch. Nothing is committed, so it can run alongside the output write."""
        timeline_df = self._timeline
        committed_cards_df = (
            timeline_df.filter(col("write_id") == self._write_id)
            .select("card_id")
            .distinct()
        )
        if not committed_cards_df.isEmpty():
            timeline_df = materialize(
                salted_join(timeline_df, committed_cards_df, ["card_id"], "left_anti")
            )
        return materialize(
            SPILLED_STATE.conform(
                get_retained_transactions(timeline_df, ORDER).withColumn(
                    "write_id", lit(self._write_id)
                )
            )
        )

    def keep_memory(self, new_state_df: DataFrame, staging: Staging) -> None:
        """Stage the updated state of this batch's cards. Other cards in the same files are rewritten separately."""
        is_committed = col("write_id") == self._write_id
        staging.add(self._memory, new_state_df, replacing=self._files)
        unchanged_df = self._stored.filter(
            isnull("continues") | (col("continues") & is_committed)
        )
        if not unchanged_df.isEmpty():
            staging.add(self._memory, unchanged_df)
