"""Verify that a replay updates each card's state a fixed number of times, regardless of table size."""

from dataclasses import replace

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tests.brute_force import features_as_listed
from tests.builders import CARD, make_feed, append_to_feed, transaction, transactions
from tests.helpers import assert_matches_sql, collect_sorted_rows
from txrisk.operators.skew import SLICE_ROWS_CONF_KEY
from txrisk.plans import streams, streams_sql
from txrisk.plans.scratch import create_scratch_table
from txrisk.schemas import CARD_FEATURES
from txrisk.sources.layouts import LIVE_SCORES
from txrisk.streaming import replay
from txrisk.streaming.scoring import start_enriching

ROWS_PER_FILE = 20
SQL_BY_QUERY = {
    "stream_impossible_travel": streams_sql.LIVE_TRAVEL,
    "stream_model_swap": streams_sql.SCORES_DURING_ROLLOUT,
    "stream_dedup_transactions": streams_sql.DEDUPLICATED_FEATURES,
    "stream_fraud_volume_alert": streams_sql.FRAUD_NOTIFICATIONS,
    "stream_warm_start": streams_sql.WARM_START_FEATURES,
    "stream_event_order_features": streams_sql.REORDERED_FEATURES,
    "stream_rolling_features": streams_sql.LIVE_SPEND,
}
CARD_STATE_QUERIES = [
    "stream_model_swap",
    "stream_dedup_transactions",
    "stream_fraud_volume_alert",
    "stream_warm_start",
    "stream_event_order_features",
    "stream_rolling_features",
]


@pytest.fixture
def tiny_files(monkeypatch):
    """Lower the rows per file so that a small table produces as many files as a large one."""
    monkeypatch.setattr(replay, "ROWS_PER_FILE", ROWS_PER_FILE)


@pytest.fixture
def jobs(monkeypatch):
    """Record the streaming jobs started by the test."""
    jobs, original_start = [], DataStreamWriter.start

    def start_spy(writer):
        jobs.append(original_start(writer))
        return jobs[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_spy)
    return jobs


@pytest.fixture
def batch_counts(jobs):
    """Return a callable that counts the non-empty micro-batches of each job started by the test."""
    return lambda: [
        sum(progress.numInputRows > 0 for progress in job.recentProgress)
        for job in jobs
    ]


@pytest.fixture
def state_visits(jobs):
    """Return a callable that counts the state rows updated in each micro-batch of the test's last job."""
    return lambda: [
        progress.stateOperators[0].numRowsUpdated
        for progress in jobs[-1].recentProgress
    ]


@pytest.mark.usefixtures("tiny_files")
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_micro_batch_count_is_independent_of_file_count(
    spark, small_data_dir, batch_counts, name
):
    assert_matches_sql(
        getattr(streams, name)(spark, small_data_dir),
        SQL_BY_QUERY[name],
        small_data_dir,
    )
    assert set(batch_counts()) == {2}


@pytest.mark.usefixtures("tiny_files")
def test_state_partitions_scale_with_table_size(spark):
    dfs = (
        transactions(spark, map(transaction, range(size))) for size in (10, 320, 960)
    )
    assert [replay.Replay(df).options().partitions for df in dfs] == [4, 8, 24]


@pytest.mark.usefixtures("tiny_slices")
def test_hot_card_threshold_depends_on_state_partition_count(spark, options):
    spark.conf.set(SLICE_ROWS_CONF_KEY, "400")
    rows = [
        transaction(seq, seq, card_id=str(seq % 50) if seq % 10 else CARD)
        for seq in range(400)
    ]
    feed = make_feed(spark)
    scores_table = create_scratch_table(spark, LIVE_SCORES)
    append_to_feed(feed, rows)
    start_enriching(
        feed.stream(), scores_table, replace(options, partitions=24)
    ).awaitTermination()
    assert collect_sorted_rows(
        scores_table.read(), "seq", *CARD_FEATURES.names
    ) == features_as_listed(rows)
    assert set(
        collect_sorted_rows(
            spark.read.parquet(f"{options.checkpoint}/heavy-cards"), "card_id"
        )
    ) == {(CARD,)}


@pytest.mark.usefixtures("tiny_files")
def test_train_and_serve_processes_many_files_in_two_micro_batches(
    spark, small_data_dir, batch_counts, state_visits
):
    columns = ["seq", *CARD_FEATURES.names]
    sql = f"SELECT {', '.join(columns)} FROM ({streams_sql.MESSAGES_WITH_FEATURES}) WHERE ingest_ts >= '2025-03-12'"
    assert_matches_sql(
        streams.train_and_serve(spark, small_data_dir).select(columns),
        sql,
        small_data_dir,
    )
    assert batch_counts() == [2]
    assert 0 < max(state_visits()) <= 4


def test_card_groups_scale_with_table_size(spark):
    assert [
        replay.Replay(spark.range(size)).options().card_groups
        for size in (10, 160_000, 1_600_000)
    ] == [4, 40, 400]


@pytest.mark.parametrize("name", CARD_STATE_QUERIES)
def test_state_is_updated_once_per_card_group(
    spark, small_data_dir, state_visits, name
):
    assert_matches_sql(
        getattr(streams, name)(spark, small_data_dir),
        SQL_BY_QUERY[name],
        small_data_dir,
    )
    assert 0 < max(state_visits()) <= 4


def test_partitions_and_card_groups_scale_with_history_size(spark):
    options = replay.Replay(spark.range(10)).options(remembered=2_000_000 - 5)
    assert (options.partitions, options.card_groups) == (20, 1_000)
