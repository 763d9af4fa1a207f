"""Tests that batch jobs write the expected rows, preserve unrelated data and are idempotent on rerun."""

from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from tests.brute_force import features_in_event_order
from tests.builders import (
    START,
    TOKYO,
    make_archive_df,
    make_archive_row,
    at,
    generate_skewed_transactions,
    make_event_json,
    make_df,
    messages,
    transaction,
    transactions,
)
from tests.helpers import collect_sorted_rows
from txrisk.jobs import archive as archive_jobs
from txrisk.jobs import messages as message_jobs
from txrisk.jobs.features import backfill
from txrisk.operators.contract import Contract
from txrisk.operators.scoring import Prediction
from txrisk.plans.scratch import create_scratch_outputs, create_scratch_table
from txrisk.schemas import CARD_FEATURES, MESSAGE
from txrisk.session import checkpoint_root, materialize
from txrisk.sources import layouts
from txrisk.sources.feed import Feed
from txrisk.sources.storage import Location, generate_unique_name
from txrisk.sources.writes import append

DAY = 86_400


def read_table_rows(table):
    return collect_sorted_rows(table.read().drop("processed_timestamp"))


@pytest.mark.parametrize(
    ("archive", "alerts"),
    [
        ("s3a://lake/cards/raw_transactions", "s3a://lake/cards/fraud_alerts"),
        ("/raw_transactions/raw_transactions_v2/", "/raw_transactions/fraud_alerts_v2"),
        ("/lake/bank.cards.history", "/lake/bank.cards.fraud_alerts"),
        ("/my.lake/history", "/my.lake/fraud_alerts"),
    ],
)
def test_default_alerts_path(archive, alerts):
    assert layouts.default_alerts_path(archive) == alerts


def test_alerts_use_stored_fraud_flag_and_default_null_probability_to_zero(spark):
    rows = [
        make_archive_row(1, is_fraud=True, fraud_probability=None),
        make_archive_row(2, is_fraud=None, fraud_probability=0.99),
    ]
    alerts = create_scratch_table(spark, layouts.ALERTS)
    archive_jobs.append_alerts(
        make_archive_df(spark, [*rows, rows[0], make_archive_row(3)]), alerts
    )
    assert collect_sorted_rows(
        alerts.read(), "transaction_id", "fraud_probability"
    ) == [("t1", 0.0), ("t1", 0.0)]


def test_incomplete_rows_are_quarantined_but_count_toward_features(spark):
    archive = create_scratch_table(spark, layouts.ARCHIVE)
    quarantine = create_scratch_table(spark, layouts.QUARANTINE)
    scored_df = archive_jobs.score_table(
        transactions(spark, [transaction(1, merchant_id=None), transaction(2, 5)])
    )
    for _ in range(2):
        archive_jobs.append_scored(scored_df, archive, quarantine, write_id="monday")
    assert collect_sorted_rows(archive.read(), "transaction_id", "tx_count_10m") == [
        ("t2", 2)
    ]
    assert collect_sorted_rows(quarantine.read(), "seq") == [(1,)]


def test_upsert_moves_rows_across_partitions_and_recovers_from_interruption(
    spark, stop_after_moves
):
    existing_rows = [
        make_archive_row(1),
        make_archive_row(1),
        make_archive_row(2, DAY),
        make_archive_row(3, DAY),
        make_archive_row(3, DAY),
        make_archive_row(4, 2 * DAY),
    ]
    archive = create_scratch_table(
        spark, layouts.ARCHIVE, make_archive_df(spark, existing_rows)
    )
    quarantine = create_scratch_table(spark, layouts.QUARANTINE)
    unaffected_dates = [START.date() + timedelta(2)]
    files_before = archive.files(unaffected_dates)
    source_rows = [
        transaction(10, 3 * DAY, 1.0, transaction_id="t1"),
        transaction(11, 3 * DAY, 2.0, transaction_id="t1"),
        transaction(12, DAY, 3.0, transaction_id="t2"),
        transaction(13, 4 * DAY, 4.0),
        transaction(14, 4 * DAY, 5.0, transaction_id="t4", merchant_id=None),
    ]
    scored_df = archive_jobs.score_table(transactions(spark, source_rows))

    stop_after_moves(1)
    with pytest.raises(InterruptedError):
        archive_jobs.upsert_scored(scored_df, archive, quarantine)
    archive_jobs.upsert_scored(scored_df, archive, quarantine)

    expected = [
        ("t1", 2.0),
        ("t13", 4.0),
        ("t2", 3.0),
        ("t3", 10.0),
        ("t3", 10.0),
        ("t4", 10.0),
    ]
    assert collect_sorted_rows(archive.read(), "transaction_id", "amount") == expected
    assert archive.files(unaffected_dates) == files_before
    assert archive.files([START.date()]) == []
    assert collect_sorted_rows(quarantine.read(), "seq") == [(14,)]


def test_rescore_alerts_exactly_once_on_newly_flagged_rows(spark, stop_after_moves):
    existing_rows = [
        make_archive_row(1, amount=90.0),
        make_archive_row(
            2, amount=20.0, fraud_probability=None, is_fraud=None, model_version=None
        ),
        make_archive_row(3, amount=95.0, is_fraud=True),
        make_archive_row(4, amount=500.0),
        make_archive_row(5, amount=90.0, tx_sum_10m=None),
        make_archive_row(6, DAY, amount=90.0, model_version="older"),
    ]
    archive = create_scratch_table(
        spark, layouts.ARCHIVE, make_archive_df(spark, existing_rows)
    )
    alerts = create_scratch_table(spark, layouts.ALERTS)
    files_before = archive.files([at(DAY).date()])
    prediction = Prediction(col("amount") / 100, lit("newer"))

    stop_after_moves(1)
    with pytest.raises(InterruptedError):
        archive_jobs.rescore(archive, alerts, prediction)
    assert archive_jobs.rescore(archive, alerts, prediction) == []

    assert collect_sorted_rows(
        archive.read(),
        "transaction_id",
        "fraud_probability",
        "is_fraud",
        "model_version",
    ) == [
        ("t1", 0.9, True, "newer"),
        ("t2", 0.2, False, "newer"),
        ("t3", 0.95, True, "newer"),
        ("t4", 0.01, False, "local-heuristic-fallback"),
        ("t5", 0.01, False, "local-heuristic-fallback"),
        ("t6", 0.01, False, "older"),
    ]
    assert collect_sorted_rows(alerts.read(), "transaction_id") == [("t1",)]
    assert archive.files([at(DAY).date()]) == files_before


def test_compaction_keeps_earliest_scores_and_writes_one_file_per_partition(
    spark, stop_after_moves
):
    archive = create_scratch_table(spark, layouts.ARCHIVE)
    batches = [
        [
            make_archive_row(1, amount=2.0, processed_timestamp=at(9)),
            make_archive_row(2, device_id="b"),
        ],
        [
            make_archive_row(1, amount=3.0, processed_timestamp=at(5)),
            make_archive_row(2, device_id=None),
        ],
        [make_archive_row(1, DAY, amount=4.0)],
    ]
    for rows in batches:
        append(archive, make_archive_df(spark, rows))
    stop_after_moves(1)
    with pytest.raises(InterruptedError):
        archive_jobs.compact(archive)
    assert archive.read().select("transaction_id", "event_ts").distinct().count() == 3

    archive_jobs.compact(archive)
    expected = [("t1", 3.0, "till-1"), ("t1", 4.0, "till-1"), ("t2", 10.0, None)]
    assert (
        collect_sorted_rows(archive.read(), "transaction_id", "amount", "device_id")
        == expected
    )
    assert len(archive.files()) == 2


def test_backfill_uses_full_history_and_overwrites_only_target_partitions(spark):
    midnight = 18 * 3600
    rows = [
        transaction(1, midnight - 600),
        transaction(2, midnight),
        transaction(3, midnight - 3 * 3600, card_id="traveller"),
        transaction(4, midnight + 60, card_id="traveller", place=TOKYO),
        transaction(5, midnight + DAY),
    ]
    target_date = START.date() + timedelta(1)
    table = create_scratch_table(spark, layouts.FEATURES)
    backfill(
        transactions(spark, [*rows, transaction(6, midnight + 5)]),
        table,
        target_date - timedelta(1),
        target_date + timedelta(1),
    )
    unaffected_dates = [target_date - timedelta(1), target_date + timedelta(1)]
    files_before = table.files(unaffected_dates)

    backfill(transactions(spark, rows), table, target_date, target_date)
    actual = collect_sorted_rows(
        table.read(), "seq", "tx_count_10m", "tx_sum_10m", "impossible_travel"
    )
    assert actual == sorted(features_in_event_order(rows))
    assert table.files(unaffected_dates) == files_before


@pytest.mark.usefixtures("tiny_slices")
def test_retried_tasks_leave_no_partial_output(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost, as made up by the test")

    rows = generate_skewed_transactions(300, seed=10)
    table = create_scratch_table(spark, layouts.FEATURES)
    source_df = transactions(spark, rows)
    flaky_df = source_df.mapInArrow(fail_on_first_attempt, source_df.schema)
    backfill(flaky_df, table, START.date(), START.date())
    assert collect_sorted_rows(table.read(), "seq", *CARD_FEATURES.names) == sorted(
        features_in_event_order(rows)
    )
    assert collect_sorted_rows(materialize(flaky_df)) == collect_sorted_rows(source_df)


def test_rebuild_replaces_only_its_previous_output(spark):
    # The first and last payloads are intentionally invalid.
    payloads = [
        make_event_json(amount=0),
        make_event_json(amount=2000),
        make_event_json(amount=5),
        make_event_json(transaction_id="t-2"),
        b"\xff",
    ]
    outputs = create_scratch_outputs(spark)
    append(outputs.archive, make_archive_df(spark, [make_archive_row(77)]))
    for _ in range(2):
        message_jobs.rebuild(messages(spark, payloads), Contract.bundled(), outputs)
        expected = [("t-1", 1, 1), ("t-2", 3, 2), ("t77", None, 1)]
        assert (
            collect_sorted_rows(
                outputs.archive.read(), "transaction_id", "seq", "tx_count_10m"
            )
            == expected
        )
        assert collect_sorted_rows(
            outputs.alerts.read(), "seq", "fraud_probability"
        ) == [(1, 0.85)]
        assert collect_sorted_rows(outputs.dead_letters.read(), "seq", "payload") == [
            (0, payloads[0].encode()),
            (4, b"\xff"),
        ]


def test_rebuild_preserves_other_transactions_with_same_id_and_prunes_partitions(spark):
    outputs = create_scratch_outputs(spark)
    shared_fields = {"transaction_id": "t-1", "fraud_probability": 0.9}
    unrelated_rows = [
        make_archive_row(7, -20 * DAY, **shared_fields),
        make_archive_row(8, 0, card_id="another", **shared_fields),
    ]
    corrupt_files = []
    for table in (outputs.archive, outputs.alerts):
        append(table, make_df(spark, unrelated_rows, table.layout.schema))
        # Add a corrupt file to an unrelated date partition so that any scan of it fails.
        corrupt_files.append(
            table.folder
            / "event_date=2020-01-01"
            / generate_unique_name("broken", ".parquet")
        )
        (table.folder / "event_date=2020-01-01").add_text(
            corrupt_files[-1].path.getName(), "not Parquet"
        )
    message_jobs.rebuild(
        messages(spark, [make_event_json()]), Contract.bundled(), outputs
    )
    for file in corrupt_files:
        file.discard()
    assert collect_sorted_rows(outputs.archive.read(), "seq") == [(0,), (7,), (8,)]
    assert collect_sorted_rows(outputs.alerts.read(), "seq") == [(7,), (8,)]


def test_dead_letter_recovery_is_idempotent_and_preserves_invalid_messages(spark):
    # All payloads except the first are intentionally invalid.
    payloads = [
        make_event_json(),
        make_event_json(tip=1),
        make_event_json(device_id=None),
        make_event_json(tip=1, amount=0),
        b"\xff",
    ]
    valid_table = create_scratch_table(spark, layouts.TRANSACTIONS)
    dead_letter_table = create_scratch_table(spark, layouts.DEAD_LETTERS)
    for _ in range(2):
        message_jobs.route(
            messages(spark, payloads),
            Contract.bundled(),
            valid_table,
            dead_letter_table,
        )
    rows_before = read_table_rows(dead_letter_table)
    assert [row[0] for row in rows_before] == [1, 2, 3, 4]
    for _ in range(2):
        message_jobs.recover_dead_letters(
            dead_letter_table, Contract.bundled("transaction_relaxed"), valid_table
        )
        assert collect_sorted_rows(valid_table.read(), "seq", "device_id") == [
            (0, "till-1"),
            (1, "till-1"),
            (2, None),
        ]
        assert read_table_rows(dead_letter_table) == rows_before[2:]


def test_completed_jobs_clean_up_their_checkpoint_data(spark):
    outputs = create_scratch_outputs(spark)
    valid_table = create_scratch_table(spark, layouts.TRANSACTIONS)
    messages_df = materialize(messages(spark, [make_event_json()]))
    checkpoint_dir = Location.of(spark, checkpoint_root(spark))
    entries_before = checkpoint_dir.names()
    message_jobs.route(
        messages_df, Contract.bundled(), valid_table, outputs.dead_letters
    )
    message_jobs.rebuild(messages_df, Contract.bundled(), outputs)
    assert checkpoint_dir.names() == entries_before
    assert (
        messages_df.count()
        == valid_table.read().count()
        == outputs.archive.read().count()
        == 1
    )


def test_publish_returns_published_and_discarded_counts(spark, tmp_path):
    feed = Feed.at(spark, tmp_path / "feed", MESSAGE)
    source_df = transactions(
        spark, [transaction(1), transaction(2, amount=0.0), transaction(3)]
    )
    assert message_jobs.publish(
        source_df, str(feed.folder), Contract.bundled(), write_id="once"
    ) == (2, 1)
    assert message_jobs.publish(
        source_df, str(feed.folder), Contract.bundled(), write_id="once"
    ) == (0, 0)
    assert message_jobs.publish(
        source_df.limit(0), str(feed.folder), Contract.bundled()
    ) == (0, 0)
    assert collect_sorted_rows(feed.read(), "seq") == [(1,), (3,)]
