"""End-to-end tests that invoke the CLI as a deployment would."""

import json
from importlib import resources

import pytest

from tests.brute_force import features_as_listed
from tests.builders import CARD, generate_skewed_transactions, make_df, message_for
from tests.helpers import assert_matches_sql, collect_sorted_rows
from txrisk.cli import main as cli
from txrisk.cli.options import OPTIONS
from txrisk.plans import (
    features_sql,
    ingest_sql,
    monitoring_sql,
    shared_sql,
    streams_sql,
)
from txrisk.schemas import MESSAGE
from txrisk.sources.datasets import load
from txrisk.sources.feed import Feed
from txrisk.sources.layouts import open_archive
from txrisk.sources.writes import append

OUTPUT_ARGS = "--archive {out}/raw_transactions --dead-letters {out}/dead"
SCORE_STREAM_COMMAND = (
    f"score-stream {OUTPUT_ARGS} --source {{out}}/feed --checkpoint {{out}}/main"
)
CONTRACT_ARGS = "--contract {schemas}/transaction.json"
FEATURE_COLUMNS = ("seq", "card_id", "tx_count_10m", "tx_sum_10m", "impossible_travel")


@pytest.fixture
def run(spark, small_data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    paths = {
        "out": tmp_path,
        "data": small_data_dir,
        "schemas": resources.files("txrisk") / "event_schemas",
    }

    def run_command(command_line, status=0):
        assert cli.main([arg.format(**paths) for arg in command_line.split()]) == status

    return run_command


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.fixture
def check(small_data_dir):
    return lambda result_df, sql: assert_matches_sql(result_df, sql, small_data_dir)


@pytest.fixture
def feed_of(spark, small_data_dir, tmp_path):
    def publish(name, order_columns):
        df = load(spark, small_data_dir, name)
        feed = Feed.at(spark, tmp_path / name, df.schema, order_columns)
        append(feed, df)
        return feed

    return publish


def test_every_documented_option_is_used():
    assert {name for command in cli.COMMANDS for name in command.__annotations__} == {
        *OPTIONS,
        "spark",
        "return",
    }


def test_score_stream_fails_without_contract_or_tables(run, tmp_path, capsys):
    run(f"{SCORE_STREAM_COMMAND} {CONTRACT_ARGS}", status=1)
    assert "no table" in capsys.readouterr().err
    run(f"init {OUTPUT_ARGS}")
    run(f"{SCORE_STREAM_COMMAND} --contract {{out}}/missing.json", status=1)
    assert "missing.json" in capsys.readouterr().err
    assert not (tmp_path / "main").exists()


def test_publish_score_rescore_and_compact_end_to_end(run, read, capsys):
    run(f"init {OUTPUT_ARGS}")
    run(
        f"publish --source {{data}}/transactions.parquet --target {{out}}/feed {CONTRACT_ARGS}"
    )
    published_count = read("feed").count()
    assert f"published {published_count}, discarded" in capsys.readouterr().out

    run(f"{SCORE_STREAM_COMMAND} {CONTRACT_ARGS} --model gbt-4 --models {{out}}/models")
    assert (
        collect_sorted_rows(read("raw_transactions"), "model_version")
        == [("local-heuristic-fallback",)] * published_count
    )
    assert (
        read("fraud_alerts").count()
        == read("raw_transactions").filter("is_fraud").count()
        > 0
    )

    run("import-models --source {data}/model_trees.parquet --models {out}/models")
    run("release --models {out}/models --version gbt-9", status=1)
    run("release --models {out}/models --version gbt-4 --at 2020-01-01")
    run(
        "rescore --archive {out}/raw_transactions --model released --models {out}/models"
    )
    run("compact --archive {out}/raw_transactions")
    distinct_count = (
        read("raw_transactions").select("transaction_id", "event_ts").distinct().count()
    )
    assert collect_sorted_rows(
        read("raw_transactions").groupBy("model_version").count()
    ) == [("gbt-4", distinct_count)]


@pytest.mark.usefixtures("tiny_slices")
def test_score_stream_detects_hot_cards_automatically(run, read, spark, tmp_path):
    rows = generate_skewed_transactions(300, seed=11)
    feed = Feed.at(spark, tmp_path / "feed", MESSAGE)
    run(f"init {OUTPUT_ARGS}")
    for batch in (rows[:200], rows[200:]):
        append(feed, make_df(spark, map(message_for, batch), MESSAGE))
        run(f"{SCORE_STREAM_COMMAND} {CONTRACT_ARGS}")
        assert (CARD,) in collect_sorted_rows(read("main/heavy-cards"), "card_id")
    assert collect_sorted_rows(
        read("raw_transactions"), "seq", *FEATURE_COLUMNS[2:]
    ) == features_as_listed(rows)


def test_rebuild_route_recover_and_merge_end_to_end(run, read, check):
    run(f"init {OUTPUT_ARGS}")
    run(f"rebuild --source {{data}}/messages.parquet {OUTPUT_ARGS} {CONTRACT_ARGS}")
    check(
        read("raw_transactions").drop("processed_timestamp", "event_date"),
        ingest_sql.REBUILT_ARCHIVE,
    )
    run(
        f"route --source {{data}}/messages.parquet --target {{out}}/valid --dead-letters {{out}}/dead {CONTRACT_ARGS}"
    )
    run(
        "recover --dead-letters {out}/dead --target {out}/valid --contract {schemas}/transaction_relaxed.json"
    )
    check(
        read("valid").select("seq").union(read("dead").select("seq")),
        "SELECT seq FROM messages",
    )
    run(
        "merge --source {out}/valid --archive {out}/raw_transactions --set-aside {out}/aside"
    )
    valid_ids_df = read("valid").select("transaction_id").distinct()
    assert collect_sorted_rows(
        read("raw_transactions"), "transaction_id"
    ) == collect_sorted_rows(valid_ids_df)


def test_table_jobs_on_typed_transactions(run, read, check):
    source_args = "--source {data}/transactions.parquet"
    run(f"init {OUTPUT_ARGS}")
    run(
        f"append {source_args} --archive {{out}}/raw_transactions --set-aside {{out}}/aside"
    )
    run("raise-alerts --archive {out}/raw_transactions --days 2025-03-11")
    flagged_df = read("raw_transactions").filter(
        "is_fraud AND event_date = '2025-03-11'"
    )
    assert (
        collect_sorted_rows(read("fraud_alerts"), "seq")
        == collect_sorted_rows(flagged_df, "seq")
        != []
    )
    run(
        f"backfill {source_args} --target {{out}}/features --first-day 2025-03-11 --last-day 2025-03-11"
    )
    check(
        read("features").select("seq", "event_date", *FEATURE_COLUMNS[1:]),
        features_sql.BACKFILLED_DAY,
    )
    run(f"snapshot {source_args} --target {{out}}/states")
    check(read("states"), features_sql.CARD_STATES)
    run(f"dedup {source_args} --target {{out}}/first")
    check(
        read("first").select("seq"), f"SELECT seq FROM ({ingest_sql.FIRST_DELIVERIES})"
    )
    run("dedup --source {data}/messages.parquet --target {out}/first", status=1)


def test_stream_jobs_can_be_chained(run, read, feed_of, check):
    feed = feed_of("transactions", ("ingest_ts", "seq"))
    run(
        "dedup-stream --source {out}/transactions --target {out}/kept --checkpoint {out}/c1"
    )
    run(
        "enrich --source {out}/kept --ordered-by ingest_ts --target {out}/live --checkpoint {out}/c2"
    )
    enriched_df = read("live").select("seq", "transaction_id", *FEATURE_COLUMNS[2:])
    check(enriched_df, streams_sql.DEDUPLICATED_FEATURES)

    feed.close()
    run(
        "reorder --source {out}/transactions --target {out}/ordered --set-aside {out}/late --checkpoint {out}/c3"
    )
    check(
        read("ordered").select("seq"),
        f"SELECT seq FROM ({streams_sql.WITH_LATE_FLAG}) WHERE NOT too_late",
    )
    run(
        "watch-fraud --source {out}/transactions --target {out}/notes --checkpoint {out}/c4"
    )
    check(
        read("notes").drop("notified_at", "ingest_date"),
        streams_sql.FRAUD_NOTIFICATIONS,
    )


def test_monitoring_jobs(run, read, feed_of, check):
    feed_of("metric_samples", ())
    run(
        "watch-metrics --source {out}/metric_samples --target {out}/panels --checkpoint {out}/c0"
    )
    check(read("panels").drop("hour"), streams_sql.METRIC_PANELS)
    run(
        "watch-lag --source {out}/metric_samples --target {out}/incidents --checkpoint {out}/c1"
    )
    check(read("incidents").drop("end_date"), streams_sql.LIVE_LAG_INCIDENTS)
    run(
        "watch-backlog --source {out}/metric_samples --target {out}/backlogs --checkpoint {out}/c5"
    )
    check(read("backlogs").drop("end_date"), streams_sql.LIVE_BACKLOG_INCIDENTS)
    feed_of("worker_logs", ())
    run(
        "watch-failures --source {out}/worker_logs --target {out}/failures --checkpoint {out}/c6"
    )
    check(read("failures").drop("hour"), streams_sql.FAILURE_PANEL)

    feed_of("fraud_labels", ())
    run(
        "upsert-labels --source {out}/fraud_labels --target {out}/labels --checkpoint {out}/c2"
    )
    run("compact-labels --target {out}/labels")
    check(
        read("labels").select("label_id"),
        f"SELECT label_id FROM ({shared_sql.CURRENT_LABELS})",
    )

    feed_of("messages", ("ingest_ts", "seq")).close()
    feed_of("message_acks", ("ack_ts",)).close()
    run(
        "watch-acks --source {out}/messages --acks {out}/message_acks --target {out}/overdue --checkpoint {out}/c3"
    )
    check(read("overdue").drop("ingest_date"), streams_sql.OVERDUE_MESSAGES)
    run("land --source {out}/messages --target {out}/landed --checkpoint {out}/c4")
    check(read("landed").select("seq"), "SELECT seq FROM messages")
    topic_args = "--alerts-topic {out}/alerted --dead-letters-topic {out}/rejected"
    run(
        f"notify --source {{out}}/messages {topic_args} {CONTRACT_ARGS} --checkpoint {{out}}/c7"
    )
    check(
        read("rejected").select("seq"), f"SELECT seq FROM ({streams_sql.DEAD_LETTERS})"
    )


def test_training_commands(run, read, capsys):
    history_args = (
        "--archive {data}/tx_archive.parquet --verdicts {data}/fraud_labels.parquet"
    )
    small_model_args = "--models {out}/models --trees 2"
    run(f"training-set {history_args} --target {{out}}/rows")
    run(
        f"train --source {{out}}/rows --id-column transaction_id --version first {small_model_args}"
    )
    report = json.loads(capsys.readouterr().out)
    assert sum(split["row_count"] for split in report["splits"]) == read("rows").count()
    run(f"retrain {history_args} --test-from 2025-03-03 {small_model_args}")
    run(
        f"train-on-messages --source {{data}}/messages.parquet {CONTRACT_ARGS} --test-from 2025-03-12 {small_model_args}"
    )
    run(
        f"tune --source {{data}}/training_examples.parquet --max-depths 2 {small_model_args}"
    )
    assert read("models/trees").select("model_version").distinct().count() == 4
    run(f"promote {history_args} {small_model_args}")
    assert collect_sorted_rows(read("models/decisions"), "action") == [("postponed",)]


def test_queries_are_listed_and_run_by_name(run, read, check, capsys):
    run("query")
    assert "fraud_audit" in capsys.readouterr().out
    run("query --name ingest_rate --data {data} --target {out}/rates")
    check(read("rates"), monitoring_sql.PUBLISH_RATE)
    run("query --name nonsense", status=1)


def test_sql_command_queries_archive_and_alert_tables(
    run, read, check, spark, small_data_dir, tmp_path
):
    run(f"init {OUTPUT_ARGS}")
    archive_path = str(tmp_path / "raw_transactions")
    append(open_archive(spark, archive_path), load(spark, small_data_dir, "tx_archive"))
    run("raise-alerts --archive {out}/raw_transactions")
    statement = "SELECT max(timestamp) AS newest, (SELECT count(*) FROM fraud_alerts) AS alerts FROM raw_transactions"
    assert (
        cli.main(
            [
                "sql",
                "--archive",
                archive_path,
                "--statement",
                statement,
                "--target",
                str(tmp_path / "answer"),
            ]
        )
        == 0
    )
    check(
        read("answer"),
        "SELECT max(event_ts) AS newest, count(*) FILTER (is_fraud) AS alerts FROM tx_archive",
    )
