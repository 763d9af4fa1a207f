"""Tests that streaming panels, incidents and labels match batch results in any arrival order and write incrementally."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.builders import (
    at,
    make_lag_sample,
    make_log_entry,
    make_message,
    micros,
    make_feed,
    sample,
    append_to_feed,
    transaction,
    make_label_row,
)
from tests.helpers import assert_same_rows, collect_sorted_rows
from txrisk import schemas
from txrisk.operators.dashboard import build_metric_panels
from txrisk.operators.incidents import (
    BACKLOG_POLICY,
    compute_backlog_by_minute,
    find_sustained_breaches,
)
from txrisk.plans.scratch import create_scratch_table
from txrisk.sources import layouts
from txrisk.sources.writes import Staging
from txrisk.streaming import dashboard, dedup, incidents, labels, overdue, upkeep

DAY = 86_400


@pytest.fixture
def rows_written(monkeypatch):
    """Return a function that runs a job and counts the rows it writes across all tables."""

    def count_rows_written(start_job):
        original_add, row_counts = Staging.add, []

        def add_and_count(*args, **kwargs):
            staged = original_add(*args, **kwargs)
            row_counts.append(staged.table.read().count())
            return staged

        monkeypatch.setattr(Staging, "add", add_and_count)
        start_job().awaitTermination()
        return sum(row_counts)

    return count_rows_written


def spans(table):
    """Return (start minute, exclusive end minute, peak, is_open) for each incident."""
    rows = collect_sorted_rows(
        table.read(), "started_at", "ended_at", "peak", "is_open"
    )
    return [
        ((start - micros(0)) / 6e7, (end - micros(0)) / 6e7, *rest)
        for start, end, *rest in rows
    ]


def test_late_sample_merges_two_lag_incidents(spark, options):
    def make_sample(minute, lag_seconds):
        return make_lag_sample("job", 60 * minute + 5, lag_seconds)

    feed = make_feed(spark, schemas.METRIC_SAMPLE, ())
    table = create_scratch_table(spark, incidents.LAG_INCIDENTS)
    steps = [
        (
            map(make_sample, range(5), [61, 70, 60, 80, 61]),
            [(0, 2, 70, False), (3, 5, 80, True)],
        ),
        ([make_sample(2, 99), make_sample(0, 61)], [(0, 5, 99, True)]),
        ([make_sample(9_000, 1), make_sample(5, None)], [(0, 5, 99, False)]),
    ]
    for samples, expected in steps:
        append_to_feed(feed, samples)
        incidents.start_lag_watch(feed.stream(), table, options).awaitTermination()
        assert spans(table) == expected


def test_late_samples_split_and_retract_backlog_incidents(spark, options):
    breach_samples = [
        sample(minute, "undelivered_messages", 60 * minute, 10_002)
        for minute in range(7)
    ]
    feed = make_feed(spark, schemas.METRIC_SAMPLE, ())
    table = create_scratch_table(spark, incidents.BACKLOG_INCIDENTS)
    steps = [
        (breach_samples, [(0, 7, 10_002, True)]),
        (
            [sample(10, "undelivered_messages", 190, 9_998), breach_samples[3]],
            [(0, 3, 10_002, False), (4, 7, 10_002, True)],
        ),
        (
            [sample(11, "undelivered_messages", 5, 0), breach_samples[3]],
            [(4, 7, 10_002, True)],
        ),
    ]
    for samples, expected in steps:
        append_to_feed(feed, samples)
        incidents.start_backlog_watch(feed.stream(), table, options).awaitTermination()
        assert spans(table) == expected


def shuffled_samples(metrics):
    """Return three batches of shuffled metric samples that span midnight and include duplicates."""
    rng = random.Random(0)
    rows = [
        sample(
            sample_id,
            rng.choice(metrics),
            rng.uniform(17.5, 18.5) * 3600,
            rng.choice([0, 8_000, 12_000]),
            **dimensions,
        )
        for sample_id in range(700)
        for dimensions in [
            {"resource_name": rng.choice("ab"), "series": rng.choice("xy")}
        ]
    ]
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    return rows[:600], rows[600:780], rows[780:]


def test_backlog_incidents_match_batch_results_for_shuffled_samples(spark, options):
    feed = make_feed(spark, schemas.METRIC_SAMPLE, ())
    table = create_scratch_table(spark, incidents.BACKLOG_INCIDENTS)
    for batch in shuffled_samples(["undelivered_messages"]):
        append_to_feed(feed, batch)
        incidents.start_backlog_watch(feed.stream(), table, options).awaitTermination()
        expected_df = find_sustained_breaches(
            compute_backlog_by_minute(feed.read()), "subscription", BACKLOG_POLICY
        )
        assert_same_rows(
            collect_sorted_rows(table.read(), *expected_df.columns),
            collect_sorted_rows(expected_df),
        )
    assert expected_df.count() > 5


def test_metric_panels_match_batch_results_for_shuffled_samples(spark, options):
    feed = make_feed(spark, schemas.METRIC_SAMPLE, ())
    table = create_scratch_table(spark, dashboard.PANELS)
    for batch in shuffled_samples(
        ["undelivered_messages", "publish_count", "system_lag"]
    ):
        append_to_feed(feed, batch)
        dashboard.start_metric_panels(feed.stream(), table, options).awaitTermination()
    assert_same_rows(
        collect_sorted_rows(table.read().drop("hour")),
        collect_sorted_rows(build_metric_panels(feed.read())),
    )


def test_failure_panel_counts_late_log_entries_and_ignores_duplicates(spark, options):
    multi_error_entry = make_log_entry(
        1, 5, "schema VALIDATION failed; JSON decoding failed", job_name=None
    )
    feed = make_feed(spark, schemas.LOG_ENTRY, ())
    table = create_scratch_table(spark, dashboard.FAILURES)
    steps = [
        (
            [
                multi_error_entry,
                make_log_entry(2, 9 * DAY, "JSON decoding failed"),
                make_log_entry(3, 5, "JSON  decoding failed"),
            ],
            1,
        ),
        (
            [
                multi_error_entry,
                make_log_entry(4, 59, "JSON decoding failed", job_name=""),
                make_log_entry(5, 5, None),
            ],
            2,
        ),
    ]
    for entries, failure_count in steps:
        append_to_feed(feed, entries)
        dashboard.start_failure_panel(feed.stream(), table, options).awaitTermination()
        expected = [
            ("prod", "", micros(0), failure_count),
            ("prod", "job", micros(9 * DAY), 1),
        ]
        assert collect_sorted_rows(table.read().drop("hour")) == expected


def test_label_upserts_keep_latest_non_null_label_in_any_arrival_order(
    spark, options, monkeypatch
):
    monkeypatch.setattr(upkeep, "SMALL_FILES_TO_FOLD", 2)
    feed = make_feed(spark, schemas.LABEL_EVENT, ())
    table = create_scratch_table(spark, layouts.CURRENT_LABELS)
    batches = [
        [
            make_label_row(1, "a", 0),
            make_label_row(5, "b", 1, 3 * DAY),
            make_label_row(7, "c", 0, 5 * DAY),
        ],
        [
            make_label_row(2, "a", 1, DAY, None),
            make_label_row(9, "b", 0),
            make_label_row(3, "d", None),
        ],
        [make_label_row(4, "a", None, 9 * DAY), make_label_row(4, "b", 0, 3 * DAY)],
        [make_label_row(1, "a", 0)],
    ]
    for batch in batches:
        append_to_feed(feed, batch)
        labels.start_label_upserts(feed.stream(), table, options).awaitTermination()
    expected = [("a", 2, 1, None), ("b", 5, 1, "review"), ("c", 7, 0, "review")]
    assert (
        collect_sorted_rows(
            labels.current_labels(table),
            "transaction_id",
            "label_id",
            "label",
            "origin",
        )
        == expected
    )
    assert len(table.files()) == 2
    labels.compact_labels(table)
    assert (
        collect_sorted_rows(
            table.read(), "transaction_id", "label_id", "label", "origin"
        )
        == expected
    )


def test_label_upserts_do_not_rewrite_existing_rows(spark, options, rows_written):
    feed = make_feed(spark, schemas.LABEL_EVENT, ())
    table = create_scratch_table(spark, layouts.CURRENT_LABELS)
    append_to_feed(
        feed, [make_label_row(index, str(index), 0) for index in range(3_000)]
    )
    labels.start_label_upserts(feed.stream(), table, options).awaitTermination()
    append_to_feed(
        feed,
        [
            make_label_row(5_000 + index, str(index), 1)
            for index in range(0, 3_000, 300)
        ],
    )
    assert (
        rows_written(lambda: labels.start_label_upserts(feed.stream(), table, options))
        == 10
    )
    assert collect_sorted_rows(
        labels.current_labels(table).groupBy("label").count()
    ) == [(0, 2_990), (1, 10)]


def test_deduplication_does_not_rewrite_existing_rows(spark, options, rows_written):
    feed = make_feed(spark, order=dedup.INGEST_ORDER)
    deduplicated_feed = make_feed(spark, order=dedup.INGEST_ORDER)
    append_to_feed(feed, map(transaction, range(3_000)))
    dedup.start_deduplicating(
        feed.stream(), deduplicated_feed, options
    ).awaitTermination()
    append_to_feed(feed, [transaction(3_000), transaction(3_001, transaction_id="t5")])
    assert (
        rows_written(
            lambda: dedup.start_deduplicating(feed.stream(), deduplicated_feed, options)
        )
        <= 4
    )
    assert collect_sorted_rows(
        deduplicated_feed.read().agg(count("*"), F.max("seq"))
    ) == [(3_001, 3_000)]


def test_overdue_monitor_writes_incrementally_and_retains_early_acks(
    spark, options, rows_written
):
    message_feed = make_feed(spark, schemas.MESSAGE)
    ack_feed = make_feed(spark, schemas.ACKNOWLEDGEMENT, ("ack_ts",))
    table = create_scratch_table(spark, overdue.OVERDUE)

    def start_monitor():
        return overdue.start_overdue_monitor(
            message_feed.stream(), ack_feed.stream(), table, options
        )

    # These acknowledgements are timestamped days before their messages, which arrive only after the restart.
    append_to_feed(
        ack_feed,
        [{"seq": 9 * DAY + index, "ack_ts": at(index)} for index in range(3_000)],
    )
    append_to_feed(message_feed, [make_message(5 * DAY, "")])
    start_monitor().awaitTermination()
    append_to_feed(message_feed, [make_message(9 * DAY, "")])
    ack_feed.close()
    assert rows_written(start_monitor) <= 3
    assert collect_sorted_rows(table.read(), "seq") == [(5 * DAY,)]


def test_new_lag_sample_rewrites_only_its_date_partition(spark, options, rows_written):
    feed = make_feed(spark, schemas.METRIC_SAMPLE, ())
    table = create_scratch_table(spark, incidents.LAG_INCIDENTS)
    history = [
        make_lag_sample("job", 60 * minute, 99 if minute % 3 else 1)
        for minute in range(300)
    ]
    append_to_feed(feed, [*history, make_lag_sample("job", DAY, 99)])
    incidents.start_lag_watch(feed.stream(), table, options).awaitTermination()
    append_to_feed(feed, [make_lag_sample("job", DAY + 60, 99)])
    assert (
        rows_written(lambda: incidents.start_lag_watch(feed.stream(), table, options))
        == 3
    )
    assert collect_sorted_rows(table.read().groupBy("is_open").count()) == [
        (False, 100),
        (True, 1),
    ]
