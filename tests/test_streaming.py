"""Tests for the streaming jobs, using incremental input and checkpoint restarts between batches."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import features_as_listed, features_in_event_order
from tests.builders import (
    CARD,
    TOKYO,
    make_archive_df,
    make_archive_row,
    at,
    generate_skewed_transactions,
    make_event_json,
    make_message,
    message_for,
    micros,
    make_feed,
    append_to_feed,
    transaction,
    transactions,
)
from tests.helpers import assert_matches_sql, collect_sorted_rows
from txrisk import schemas
from txrisk.jobs.messages import rebuild
from txrisk.models.endpoint import RetryPolicy, predict_with_endpoint
from txrisk.models.scorers import make_release_scorer
from txrisk.models.trees import Tree
from txrisk.operators.arrival import (
    build_card_states,
    build_state_from_archive,
    explode_card_states,
)
from txrisk.operators.contract import Contract
from txrisk.operators.rules import FALLBACK_VERSION
from txrisk.operators.skew import SLICE_ROWS_CONF_KEY
from txrisk.plans import streams, streams_sql
from txrisk.plans.scratch import (
    create_scratch_outputs,
    create_scratch_store,
    create_scratch_table,
)
from txrisk.sources import layouts
from txrisk.streaming import alerts, dedup, event_order, overdue, scoring, topics
from txrisk.streaming.runner import StreamOptions

FEATURE_COLUMNS = ("seq", "tx_count_10m", "tx_sum_10m", "impossible_travel")


def test_scoring_is_exactly_once_after_crash_between_table_writes(
    spark, options, stop_after_moves
):
    rows = generate_skewed_transactions(240, seed=5)
    # Replace every twentieth payload with synthetic invalid bytes.
    invalid_payloads = {row["seq"]: b"\xfe junk %d" % row["seq"] for row in rows[::20]}
    messages = [
        (
            make_message(row["seq"], invalid_payloads[row["seq"]])
            if row["seq"] in invalid_payloads
            else message_for(row)
        )
        for row in rows
    ]
    feed = make_feed(spark, schemas.MESSAGE)
    outputs = create_scratch_outputs(spark)

    def run():
        scoring.start_scoring(
            feed.stream(), Contract.bundled(), outputs, options
        ).awaitTermination()

    append_to_feed(feed, messages[:80])
    run()
    append_to_feed(feed, messages[80:160])
    stop_after_moves(2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run()
    append_to_feed(feed, messages[160:])
    run()

    archive_df = outputs.archive.read()
    assert collect_sorted_rows(archive_df, *FEATURE_COLUMNS) == features_as_listed(
        row for row in rows if row["seq"] not in invalid_payloads
    )
    assert collect_sorted_rows(outputs.dead_letters.read(), "seq", "payload") == list(
        invalid_payloads.items()
    )
    flagged_rows = collect_sorted_rows(
        archive_df.filter("is_fraud"), *outputs.alerts.read().columns
    )
    assert collect_sorted_rows(outputs.alerts.read()) == flagged_rows != []


def test_scoring_and_rebuild_handle_extreme_values(spark, options):
    # Synthetic messages with the boundary values allowed by the contract.
    timestamps = [
        "0001-01-01T00:00:00+23:59",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-23:59",
    ] * 2
    payloads = [
        make_event_json(transaction_id=str(i), timestamp=ts, amount=1.7e308)
        for i, ts in enumerate(timestamps)
    ]
    feed = make_feed(spark, schemas.MESSAGE)
    outputs = create_scratch_outputs(spark)
    append_to_feed(
        feed, [make_message(seq, payload) for seq, payload in enumerate(payloads)]
    )
    scoring.start_scoring(
        feed.stream(), Contract.bundled(), outputs, options
    ).awaitTermination()
    assert outputs.alerts.read().count() == len(payloads)
    rebuild(feed.read(), Contract.bundled(), outputs)
    assert (
        outputs.archive.read().count() == outputs.alerts.read().count() == len(payloads)
    )


def test_scoring_falls_back_to_rules_during_endpoint_outage(spark, options):
    feed = make_feed(spark, schemas.MESSAGE)
    outputs = create_scratch_outputs(spark)
    for seq, statuses in enumerate([[429, 429, 200], [503] * 5, [200]]):

        def fake_endpoint(body, statuses=statuses):
            return statuses.pop(0), json.dumps(
                {"predictions": [[0.1, 0.9]] * len(json.loads(body)["instances"])}
            )

        def scorer(df, endpoint=fake_endpoint):
            return predict_with_endpoint(
                endpoint, "hosted", RetryPolicy(first_wait_s=0)
            )

        append_to_feed(feed, [message_for(transaction(seq, seq))])
        scoring.start_scoring(
            feed.stream(), Contract.bundled(), outputs, options, scorer
        ).awaitTermination()
    scored_rows = collect_sorted_rows(
        outputs.archive.read(), "tx_count_10m", "model_version"
    )
    assert scored_rows == [(1, "hosted"), (2, FALLBACK_VERSION), (3, "hosted")]
    assert collect_sorted_rows(outputs.alerts.read(), "seq") == [(0,), (2,)]


@pytest.mark.usefixtures("any_slicing")
def test_card_state_persists_across_batches_and_restarts(spark, options):
    rows = generate_skewed_transactions(300, seed=6)
    rows[40]["event_ts"], rows[41]["event_ts"] = datetime(
        9999, 1, 1, tzinfo=UTC
    ), datetime(1, 2, 3, tzinfo=UTC)
    rows[50]["card_id"], rows[51]["card_id"], rows[52]["card_id"] = "a\0b", "a\0c", ""
    rows[60]["amount"] = 1e300
    feed = make_feed(spark)
    scores = create_scratch_table(spark, layouts.LIVE_SCORES)
    for batch in (rows[:149], rows[149:150], rows[150:]):
        append_to_feed(feed, batch)
        scoring.start_enriching(feed.stream(), scores, options).awaitTermination()
    assert collect_sorted_rows(scores.read(), *FEATURE_COLUMNS) == features_as_listed(
        rows
    )


@pytest.mark.usefixtures("any_slicing")
def test_state_snapshot_is_applied_once_and_resumes_previous_stream(spark, options):
    rows = generate_skewed_transactions(200, seed=7)
    rows[149] = transaction(149, -9000, place=TOKYO)
    snapshot_df = build_card_states(transactions(spark, rows[:150]))
    feed = make_feed(spark)
    scores = create_scratch_table(spark, layouts.LIVE_SCORES)
    for batch in (rows[150:155], rows[155:]):
        append_to_feed(feed, batch)
        query = scoring.start_enriching(
            feed.stream(),
            scores,
            options,
            memory=lambda: explode_card_states(snapshot_df),
        )
        query.awaitTermination()
    assert (
        collect_sorted_rows(scores.read(), *FEATURE_COLUMNS)
        == features_as_listed(rows)[150:]
    )


@pytest.mark.usefixtures("any_slicing")
def test_warm_start_from_archive_survives_restart(spark, options):
    history_df = make_archive_df(
        spark,
        [make_archive_row(1, -500, amount=1.0), make_archive_row(2, -50, amount=2.0)],
    )
    feed = make_feed(spark)
    scores = create_scratch_table(spark, layouts.LIVE_SCORES)
    for batch in (
        [transaction(seq, seq, place=TOKYO) for seq in range(-3, 0)],
        [transaction(9, 200, place=TOKYO)],
    ):
        append_to_feed(feed, batch)
        query = scoring.start_enriching(
            feed.stream(),
            scores,
            options,
            memory=lambda: build_state_from_archive(history_df),
        )
        query.awaitTermination()
    assert collect_sorted_rows(scores.read(), *FEATURE_COLUMNS) == [
        (-3, 3, 13.0, 1),
        (-2, 4, 23.0, 0),
        (-1, 5, 33.0, 0),
        (9, 5, 42.0, 0),
    ]


def test_small_batch_updates_state_only_for_its_cards(spark, options):
    feed = make_feed(spark)
    scores = create_scratch_table(spark, layouts.LIVE_SCORES)
    update_counts = []
    for seqs in (range(2_000), range(2_000, 2_010)):
        append_to_feed(
            feed, [transaction(seq, seq, card_id=str(seq % 2_000)) for seq in seqs]
        )
        query = scoring.start_enriching(feed.stream(), scores, options)
        query.awaitTermination()
        update_counts.append(query.lastProgress.stateOperators[0].numRowsUpdated)
    assert update_counts == [2_000, 10]


@pytest.mark.usefixtures("tiny_slices")
def test_card_that_becomes_hot_key_is_sliced_mid_stream(spark, options):
    baseline = [
        transaction(seq, seq, card_id=card)
        for seq, card in enumerate([CARD, "a", "b", CARD])
    ]
    burst = [transaction(seq, 5 * seq, place=TOKYO) for seq in range(10, 150)] + [
        transaction(150, 20, card_id="a")
    ]
    batches = baseline, burst, [transaction(151, 800), transaction(152, 9, card_id="b")]
    feed = make_feed(spark)
    scores = create_scratch_table(spark, layouts.LIVE_SCORES)
    query = scoring.start_enriching(
        feed.stream(), scores, replace(options, interval="50 milliseconds")
    )
    try:
        for batch in batches:
            append_to_feed(feed, batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(scores.read(), *FEATURE_COLUMNS) == features_as_listed(
        row for batch in batches for row in batch
    )
    assert set(
        collect_sorted_rows(
            spark.read.parquet(f"{options.checkpoint}/heavy-cards"), "card_id"
        )
    ) == {(CARD,)}


@pytest.mark.parametrize(
    "slices", [("16", "100000"), ("100000", "16"), ("16", "16")], ids="-".join
)
def test_replayed_batch_is_correct_when_hot_keys_change(
    spark, options, tiny_slices, slices
):
    rows = [transaction(seq, 10 * seq) for seq in range(90)]
    feed = make_feed(spark)
    scores = create_scratch_table(spark, layouts.LIVE_SCORES)

    def run(rows_per_slice):
        spark.conf.set(SLICE_ROWS_CONF_KEY, rows_per_slice)
        scoring.start_enriching(feed.stream(), scores, options).awaitTermination()

    append_to_feed(feed, rows[:45])
    run(slices[0])
    # Delete the commit so Spark replays the batch, simulating a crash between writing the outputs and committing.
    for commit in Path(options.checkpoint, "commits").iterdir():
        commit.unlink()
    run(slices[1])
    append_to_feed(feed, rows[45:])
    run("16")
    assert collect_sorted_rows(scores.read(), *FEATURE_COLUMNS) == features_as_listed(
        rows
    )


@pytest.mark.usefixtures("any_slicing")
def test_out_of_order_files_fail_the_query(spark, options):
    feed = make_feed(spark, order=())
    scores = create_scratch_table(spark, layouts.LIVE_SCORES)
    append_to_feed(feed, map(transaction, range(10, 50)))
    scoring.start_enriching(feed.stream(), scores, options).awaitTermination()
    append_to_feed(feed, [transaction(3)])
    with pytest.raises(StreamingQueryException, match="got seq 3 after seq 49"):
        scoring.start_enriching(feed.stream(), scores, options).awaitTermination()
    scoring.start_enriching(
        feed.stream(), scores, replace(options, check_order=False)
    ).awaitTermination()
    assert collect_sorted_rows(scores.read().filter("seq = 3"), "tx_count_10m") == [
        (41,)
    ]


def test_decreasing_ingest_time_fails_the_query(spark, options):
    feed = make_feed(spark)
    deduplicated_feed = make_feed(spark)
    append_to_feed(feed, [transaction(9)])
    dedup.start_deduplicating(
        feed.stream(), deduplicated_feed, options
    ).awaitTermination()
    append_to_feed(feed, [transaction(3)])
    with pytest.raises(StreamingQueryException, match="ingest_ts went back by 6.0 s"):
        dedup.start_deduplicating(
            feed.stream(), deduplicated_feed, options
        ).awaitTermination()


def test_dead_letters_are_written_exactly_once_after_crash(
    spark, options, stop_after_moves
):
    feed = make_feed(spark, schemas.MESSAGE)
    table = create_scratch_table(spark, layouts.DEAD_LETTERS)
    # The first and last payloads are intentionally malformed.
    append_to_feed(
        feed,
        [
            make_message(1, b"\xff"),
            make_message(2, make_event_json()),
            make_message(100_000, ""),
        ],
    )
    stop_after_moves(1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        scoring.start_dead_lettering(
            feed.stream(), Contract.bundled(), table, options
        ).awaitTermination()
    scoring.start_dead_lettering(
        feed.stream(), Contract.bundled(), table, options
    ).awaitTermination()
    assert collect_sorted_rows(table.read(), "seq", "payload", "reason") == [
        (1, b"\xff", "bad_utf8"),
        (100_000, b"", "bad_json"),
    ]


def test_alerts_and_dead_letters_are_published_exactly_once(
    spark, options, tmp_path, stop_after_moves
):
    feed = make_feed(spark, schemas.MESSAGE)
    paths = [str(tmp_path / name) for name in ("alerts", "dead")]

    def run():
        topics.start_publishing(
            feed.stream(), Contract.bundled(), *paths, options
        ).awaitTermination()

    # Two payloads are intentionally malformed.
    append_to_feed(feed, [make_message(1, make_event_json()), make_message(2, b"")])
    run()
    distant_location = {"latitude": TOKYO[0], "longitude": TOKYO[1]}
    impossible_travel_event = make_event_json(
        location=distant_location,
        merchant_id='寿司 "1"',
        timestamp="2026-06-14T15:01:00.000007+09:00",
    )
    append_to_feed(
        feed, [make_message(3, impossible_travel_event), make_message(4, b"\xfe")]
    )
    stop_after_moves(1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run()
    run()

    [(seq, payload, reason)], dead_letters = (
        collect_sorted_rows(spark.read.parquet(path)) for path in paths
    )
    alert = json.loads(payload)
    assert datetime.fromisoformat(alert.pop("processed_timestamp")) <= datetime.now(UTC)
    input_fields = {
        "transaction_id": "t-1",
        "card_id": CARD,
        "amount": 12.5,
        "merchant_id": '寿司 "1"',
    }
    assert alert == {
        **input_fields,
        "timestamp": "2026-06-14T06:01:00.000007Z",
        "fraud_probability": 0.95,
    }
    assert (seq, reason, dead_letters) == (
        3,
        None,
        [(2, b"", "bad_json"), (4, b"\xfe", "bad_utf8")],
    )


def test_topics_contain_all_flagged_and_rejected_messages(spark, small_data_dir):
    published_df = streams.stream_publish_to_topics(spark, small_data_dir)
    flagged_sql = f"SELECT seq FROM ({streams_sql.RULE_SCORED_ARCHIVE}) WHERE is_fraud"
    assert_matches_sql(
        published_df.filter("topic = 'fraud_alerts'").select("seq"),
        flagged_sql,
        small_data_dir,
    )
    rejected_sql = f"SELECT seq, payload, reason FROM ({streams_sql.DEAD_LETTERS})"
    assert_matches_sql(
        published_df.filter("topic = 'dead_letters'").drop("topic"),
        rejected_sql,
        small_data_dir,
    )


def test_models_are_hot_swapped_mid_stream(spark, options):
    store = create_scratch_store(spark)
    feed = make_feed(spark)
    scores = create_scratch_table(spark, layouts.LIVE_SCORES)
    store.save([Tree([], [], [-2.0])], "calm")
    options = replace(options, interval="50 milliseconds")
    query = scoring.start_enriching(
        feed.stream(), scores, options, make_release_scorer(store)
    )
    try:
        for seq, version in enumerate([None, "calm", "jumpy", "calm"]):
            if version == "jumpy":
                store.save([Tree([], [], [2.0])], version)
            if version:
                store.release(version, at(seq))
            append_to_feed(feed, [transaction(seq, seq)])
            query.processAllAvailable()
    finally:
        query.stop()
    scored_rows = collect_sorted_rows(
        scores.read(), "tx_count_10m", "model_version", "is_fraud"
    )
    assert scored_rows == [
        (1, FALLBACK_VERSION, False),
        (2, "calm", False),
        (3, "jumpy", True),
        (4, "calm", False),
    ]


def test_landing_writes_each_message_once_even_with_new_checkpoint(
    spark, options, tmp_path
):
    feed = make_feed(spark, schemas.MESSAGE)
    landing_table = create_scratch_table(spark, layouts.MESSAGES)
    # Synthetic payloads that are not transactions.
    for batch in (
        [
            make_message(1, b""),
            {**make_message(2, b"\xff" * 70_000), "attributes": None},
        ],
        [],
        [make_message(3, "x")],
    ):
        append_to_feed(feed, batch)
        scoring.start_landing(feed.stream(), landing_table, options).awaitTermination()
    assert collect_sorted_rows(
        landing_table.read(), *schemas.MESSAGE.names
    ) == collect_sorted_rows(feed.read())

    other_feed = make_feed(spark, schemas.MESSAGE)
    append_to_feed(other_feed, [make_message(4, "y")])
    scoring.start_landing(
        other_feed.stream(), landing_table, StreamOptions(str(tmp_path / "other"))
    ).awaitTermination()
    assert landing_table.read().count() == 4


def test_dedup_ttl_refreshes_on_each_occurrence_then_expires(spark, options):
    ids = ["a", "b", "a", None, None, "a", "b", "a", "c"]
    seconds = [0, 0, 0, 1, 1, 100, 100.000001, 200, 900]
    rows = [
        transaction(seq, -99_999, transaction_id=tx_id, ingest_ts=at(seconds[seq]))
        for seq, tx_id in enumerate(ids)
    ]
    feed = make_feed(spark, order=dedup.INGEST_ORDER)
    deduplicated_feed = make_feed(spark, order=dedup.INGEST_ORDER)
    for batch in (rows[:4], rows[4:5], rows[5:7], rows[7:]):
        append_to_feed(feed, batch)
        dedup.start_deduplicating(
            feed.stream(), deduplicated_feed, options, memory_s=100
        ).awaitTermination()
    assert collect_sorted_rows(deduplicated_feed.read(), "seq") == [
        (0,),
        (1,),
        (3,),
        (4,),
        (6,),
        (8,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{options.checkpoint}/sightings"), "transaction_id"
    ) == [("c",)]


def test_buffered_rows_are_emitted_in_event_order_as_watermark_advances(
    spark, options, tmp_path
):
    rows = generate_skewed_transactions(400, seed=9)
    rows[10]["event_ts"] = datetime(9999, 1, 1, tzinfo=UTC)
    on_time_rows = [
        row
        for row in rows
        if (row["ingest_ts"] - row["event_ts"]).total_seconds() <= 600
    ]
    feed = make_feed(spark, order=dedup.INGEST_ORDER)
    ordered_feed = make_feed(spark, order=event_order.EVENT_ORDER)
    late_table = create_scratch_table(spark, layouts.TRANSACTIONS)
    scores = create_scratch_table(spark, layouts.LIVE_SCORES)

    def run():
        event_order.start_reordering(
            feed.stream(), ordered_feed, late_table, options, allowance_s=600
        ).awaitTermination()
        enrich_options = replace(options, checkpoint=str(tmp_path / "features"))
        scoring.start_enriching(
            ordered_feed.stream(), scores, enrich_options, ordered_by="event_ts"
        ).awaitTermination()

    for batch in (rows[:200], rows[200:]):
        append_to_feed(feed, batch)
        run()
        expected_rows = [
            row
            for row in on_time_rows
            if (batch[-1]["ingest_ts"] - row["event_ts"]).total_seconds() > 600
        ]
        assert (
            collect_sorted_rows(scores.read(), "seq")
            == [(row["seq"],) for row in expected_rows]
            != []
        )
    feed.close()
    run()
    assert collect_sorted_rows(scores.read(), *FEATURE_COLUMNS) == sorted(
        features_in_event_order(on_time_rows)
    )
    assert (
        collect_sorted_rows(late_table.read(), "seq")
        == [(row["seq"],) for row in rows if row not in on_time_rows]
        != []
    )


def test_fraud_volume_monitor_notifies_once_per_minute_and_updates_counts(
    spark, options
):
    def make_flagged_transaction(seq, second, card):
        return transaction(
            seq, second, amount=2000.0, card_id=card, ingest_ts=at(second)
        )

    feed = make_feed(spark)
    notifications = create_scratch_table(spark, alerts.NOTIFICATIONS)
    batches = [
        [
            make_flagged_transaction(1, 1, "a"),
            make_flagged_transaction(2, 2, "a"),
            transaction(3, 3),
        ],
        [make_flagged_transaction(4, 4, "b"), make_flagged_transaction(5, 70, "b")],
        [make_flagged_transaction(6, 59, "a")],
    ]
    snapshots = []
    for batch in batches:
        append_to_feed(feed, batch)
        alerts.start_fraud_volume_monitor(
            feed.stream(), notifications, options
        ).awaitTermination()
        snapshots.append(
            collect_sorted_rows(
                notifications.read(), *alerts.NOTIFICATIONS.schema.names
            )
        )
    notified_at = snapshots[1][0][-1]
    assert snapshots == [
        [],
        [(micros(0), 3, 2, notified_at)],
        [(micros(0), 4, 2, notified_at)],
    ]


def test_overdue_messages_are_reported_after_both_streams_pass_deadline(spark, options):
    published = make_feed(spark, schemas.MESSAGE, dedup.INGEST_ORDER)
    acks = make_feed(spark, schemas.ACKNOWLEDGEMENT, ("ack_ts",))
    table = create_scratch_table(spark, overdue.OVERDUE)

    def run_and_collect_overdue():
        overdue.start_overdue_monitor(
            published.stream(), acks.stream(), table, options
        ).awaitTermination()
        return [row[0] for row in collect_sorted_rows(table.read(), "seq")]

    def acknowledge(*pairs):
        append_to_feed(
            acks, [{"seq": seq, "ack_ts": at(second)} for seq, second in pairs]
        )

    append_to_feed(published, [make_message(seq, "") for seq in (1, 2, 3, 4, 500)])
    assert run_and_collect_overdue() == []
    acknowledge((9000, 0), (1, 61), (2, 62.000001), (4, 10), (4, 300), (777, 400))
    assert run_and_collect_overdue() == [2, 3]
    append_to_feed(published, [make_message(9000, ""), make_message(9001, "")])
    acknowledge((500, 560))
    published.close()
    acks.close()
    assert run_and_collect_overdue() == [2, 3, 9001]
