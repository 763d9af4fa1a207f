"""Queue throughput, backlog and latency, reconstructed from publish and acknowledgement times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from txrisk.functions.clock import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    micros_between,
    minute_start,
    period_index,
    period_start,
    utc_date,
)
from txrisk.functions.numeric import safe_divide, total
from txrisk.operators.quantiles import count_where, compute_distribution, percentile
from txrisk.operators.running import RunningSum, with_running_aggregates
from txrisk.session import materialize

# End-to-end latency must stay under the limit and should stay under the goal. Ingestion delay has its own limit.
LATENCY_LIMIT_MS = 500
LATENCY_GOAL_MS = 200
INGESTION_LIMIT_MS = 1000
BACKLOG_TICK = 10 * SECOND


def publish_rate(messages: DataFrame) -> DataFrame:
    """Compute the message count and per-second rate for each minute. Minutes with no messages are omitted."""
    counts = messages.groupBy(minute_start("ingest_ts")).agg(
        F.count("*").alias("message_count")
    )
    return counts.withColumn("rate_per_s", col("message_count") / 60)


def join_earliest_acks(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Return each message's ``ingest_ts`` and earliest ``ack_ts``, which is null if it was never acknowledged."""
    earliest_acks = acks.groupBy("seq").agg(F.min("ack_ts").alias("ack_ts"))
    return messages.select("seq", "ingest_ts").join(earliest_acks, "seq", "left")


def compute_max_lag(deliveries: DataFrame) -> DataFrame:
    """Compute the processed count and maximum lag per ack minute from :func:`join_earliest_acks` output."""
    by_minute = deliveries.filter(col("ack_ts").isNotNull()).groupBy(
        minute_start("ack_ts")
    )
    return by_minute.agg(
        F.count("*").alias("processed"),
        (F.max(_ack_latency_us()) / SECOND).alias("lag_max_s"),
    )


def compute_daily_latency(deliveries: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and SLO compliance by ingest date from :func:`join_earliest_acks` output."""
    latencies = deliveries.select(
        utc_date("ingest_ts").alias("ingest_date"), _ack_latency_us().alias("wait")
    )
    acked_count = count_where(col("wait").isNotNull())
    return (
        compute_distribution(latencies, ["ingest_date"], "wait")
        .groupBy("ingest_date")
        .agg(
            F.sum("count").alias("message_count"),
            acked_count.alias("acked"),
            *(
                (percentile("wait", percent) / MILLISECOND).alias(f"p{percent}_ms")
                for percent in (50, 95, 99)
            ),
            *(
                safe_divide(
                    count_where(col("wait") < target * MILLISECOND), acked_count
                ).alias(f"share_under_{target}")
                for target in (LATENCY_LIMIT_MS, LATENCY_GOAL_MS)
            ),
        )
    )


def compute_daily_ingestion_delay(transactions: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-ingest delay and the share under the limit, by ingest date."""
    delay = greatest(micros_between("event_ts", "ingest_ts"), lit(0)).alias("delay")
    delays = transactions.filter(col("event_ts").isNotNull()).select(
        utc_date("ingest_ts").alias("ingest_date"), delay
    )
    on_time_count = count_where(col("delay") < INGESTION_LIMIT_MS * MILLISECOND)
    return (
        compute_distribution(delays, ["ingest_date"], "delay")
        .groupBy("ingest_date")
        .agg(
            F.sum("count").alias("row_count"),
            *(
                (percentile("delay", percent) / MILLISECOND).alias(f"p{percent}_ms")
                for percent in (50, 99)
            ),
            (on_time_count / F.sum("count")).alias("share_under_1s"),
        )
    )


def compute_backlog(deliveries: DataFrame) -> DataFrame:
    """Compute the mean and peak backlog, sampled every ten seconds, for each minute from first to last publish."""
    minute = period_index(unix_micros("ingest_ts"), MINUTE)
    first, last = deliveries.agg(F.min(minute), F.max(minute)).first()
    ticks_per_minute = MINUTE // BACKLOG_TICK
    start, stop = (
        (0, 0)
        if first is None
        else (first * ticks_per_minute, (last + 1) * ticks_per_minute)
    )
    num_partitions = 1 + (stop - start) // (30 * DAY // BACKLOG_TICK)
    ticks = (
        deliveries.sparkSession.range(start, stop, numPartitions=num_partitions)
        .toDF("tick")
        .withColumn("change", lit(0))
    )

    def build_delta(timestamp_col: str, change: int) -> Column:
        next_tick = period_index(unix_micros(timestamp_col) - 1, BACKLOG_TICK) + 1
        return struct(next_tick.alias("tick"), lit(change).alias("change"))

    queued = deliveries.filter(
        col("ack_ts").isNull() | (col("ack_ts") > col("ingest_ts"))
    )
    deltas = queued.select(
        inline(array(build_delta("ingest_ts", 1), build_delta("ack_ts", -1)))
    ).filter(col("tick") < stop)
    net_changes = materialize(
        deltas.unionByName(ticks).groupBy("tick").agg(F.sum("change").alias("change"))
    )
    running_totals = with_running_aggregates(
        net_changes, [], ["tick"], before=RunningSum(col("change"))
    )
    backlog = col("before") + col("change")
    by_minute = running_totals.groupBy(
        minute_start(timestamp_micros(col("tick") * BACKLOG_TICK))
    )
    return by_minute.agg(
        avg(backlog).alias("backlog_mean"), F.max(backlog).alias("backlog_peak")
    )


def reconcile_acks(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Reconcile messages with acknowledgements and list each ``seq`` with an orphaned, missing, repeated or early ack."""
    ack_stats = acks.groupBy("seq").agg(
        count_distinct("ack_ts").alias("acks"), F.min("ack_ts").alias("first_ack_ts")
    )
    finding = (
        when(col("ingest_ts").isNull(), "unknown_message")
        .when(col("acks").isNull(), "never_acked")
        .when(col("acks") > 1, "acked_again")
        .when(col("first_ack_ts") < col("ingest_ts"), "acked_early")
    )
    joined = messages.select("seq", "ingest_ts").join(ack_stats, "seq", "full")
    findings = joined.select(
        "seq",
        finding.alias("finding"),
        zeroifnull("acks").alias("acks"),
        "first_ack_ts",
    )
    return findings.filter(col("finding").isNotNull())


def compute_hourly_peaks(deliveries: DataFrame) -> DataFrame:
    """Compute each hour's peak arrival counts over 1-second and 60-second sliding windows that end at an arrival.

    Uses a sweep line: an arrival increments both counts and decrements each on leaving its window. Each second is a
    separate partition, seeded with the counts carried over, and has at most a million distinct timestamps at any load.
    """
    time_us = col("at")
    count = col("count")
    zero = lit(0)
    arrival_counts = deliveries.groupBy(unix_micros("ingest_ts").alias("at")).count()

    def build_delta(
        delay: int, arrivals: Column, change_1s: Column, change_60s: Column
    ) -> Column:
        changes = change_1s.alias("change_1s"), change_60s.alias("change_60s")
        return struct(
            (time_us + delay).alias("at"), arrivals.alias("arrivals"), *changes
        )

    sweep_events = array(
        build_delta(0, count, count, count),
        build_delta(SECOND, zero, -count, zero),
        build_delta(MINUTE, zero, zero, -count),
    )
    counts_by_second = arrival_counts.groupBy(
        period_index(time_us, SECOND).alias("second")
    ).agg(F.sum(count).alias("count"))
    initial_loads = (
        counts_by_second.withColumn("age", explode(sequence(lit(1), lit(60))))
        .groupBy(((col("second") + col("age")) * SECOND).alias("at"))
        .agg(
            total(when(col("age") == 1, count)).alias("change_1s"),
            F.sum(count).alias("change_60s"),
        )
    )
    deltas = arrival_counts.select(inline(sweep_events)).unionByName(
        initial_loads, allowMissingColumns=True
    )

    per_second_window = Window.partitionBy(period_index(time_us, SECOND)).orderBy(
        time_us
    )
    loads = deltas.withColumns(
        {
            f"load_{span}": F.sum(f"change_{span}").over(per_second_window)
            for span in ("1s", "60s")
        }
    )
    peak = F.max(struct("load_60s", (-time_us).alias("earliness")))
    return (
        loads.filter("arrivals > 0")
        .groupBy(period_start(timestamp_micros(time_us), HOUR).alias("hour_start"))
        .agg(
            F.sum("arrivals").alias("row_count"),
            F.max("load_1s").alias("peak_1s"),
            peak["load_60s"].alias("peak_60s"),
            timestamp_micros(-peak["earliness"]).alias("peak_60s_at"),
        )
    )


def _ack_latency_us() -> Column:
    """Return the ingest-to-ack latency in microseconds. Negative values caused by clock skew are clamped to 0."""
    latency = micros_between("ingest_ts", "ack_ts")
    return when(latency < 0, 0).otherwise(latency)
