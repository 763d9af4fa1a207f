"""Tests for tables, feeds and exactly-once writes."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    START,
    make_archive_df,
    make_archive_row,
    at,
    transaction,
    transactions,
)
from tests.helpers import get_query_plan, collect_sorted_rows
from txrisk import schemas, session
from txrisk.sources import storage
from txrisk.sources.feed import Feed
from txrisk.sources.layouts import ALERTS, ARCHIVE, open_archive
from txrisk.sources.storage import Location
from txrisk.sources.tables import Table, TableError
from txrisk.sources.writes import append, recover_pending_writes, replace, write_once

DAY = 86_400


@pytest.fixture
def three_days(spark, tmp_path):
    table = Table.create(spark, tmp_path / "an archive", ARCHIVE)
    append(
        table,
        make_archive_df(spark, [make_archive_row(seq, seq * DAY) for seq in range(3)]),
    )
    return table


def ids(table):
    return [row[0] for row in collect_sorted_rows(table.read(), "transaction_id")]


def test_table_is_plain_parquet_partitioned_by_utc_date(spark, three_days):
    stored_rows = collect_sorted_rows(
        spark.read.parquet(str(three_days.folder)), "transaction_id", "event_date"
    )
    assert stored_rows == [
        (f"t{day}", START.date() + timedelta(day)) for day in range(3)
    ]


def test_open_rejects_missing_table_and_schema_mismatch(spark, tmp_path):
    with pytest.raises(TableError, match="no table"):
        open_archive(spark, tmp_path / "missing")
    Table.create(spark, tmp_path / "alerts", ALERTS)
    with pytest.raises(TableError, match="columns"):
        open_archive(spark, tmp_path / "alerts")


def test_externally_written_table_can_be_opened(spark, three_days, tmp_path):
    three_days.read().write.partitionBy("event_date").parquet(str(tmp_path / "foreign"))
    assert ids(open_archive(spark, tmp_path / "foreign")) == ids(three_days)


def test_null_in_required_column_fails_entire_write(spark, three_days):
    with pytest.raises(PySparkException, match="merchant_id is required"):
        append(
            three_days,
            make_archive_df(
                spark, [make_archive_row(7), make_archive_row(8, merchant_id=None)]
            ),
        )
    assert ids(three_days) == ["t0", "t1", "t2"]


def test_missing_optional_columns_default_to_null(spark, three_days):
    append(
        three_days,
        make_archive_df(spark, [make_archive_row(7)]).drop(
            "device_id", *schemas.SCORE.names
        ),
    )
    appended_df = three_days.read().filter("transaction_id = 't7'")
    assert collect_sorted_rows(appended_df, "device_id", *schemas.SCORE.names) == [
        (None, None, None, None)
    ]


def test_time_range_read_prunes_partitions(three_days, tmp_path):
    # Corrupt the other partitions so the query fails if it opens their files.
    for name in three_days.files([START.date(), START.date() + timedelta(2)]):
        (tmp_path / "an archive" / name).write_bytes(b"damaged")
    result_df = three_days.read_between(at(DAY), START.date() + timedelta(2))
    assert collect_sorted_rows(result_df, "transaction_id") == [("t1",)]
    assert "PartitionFilters: [isnotnull(event_date" in get_query_plan(result_df)
    assert three_days.read_between(at(DAY - 1), at(DAY)).isEmpty()


def test_append_is_idempotent_per_write_id(spark, three_days):
    for seq in (7, 8):
        append(three_days, make_archive_df(spark, [make_archive_row(seq)]), "nightly-1")
    assert ids(three_days) == ["t0", "t1", "t2", "t7"]
    with pytest.raises(ValueError, match="write id"):
        append(three_days, make_archive_df(spark, []), "../elsewhere")


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_interrupted_replace_recovers_without_data_loss(
    spark, three_days, stop_after_moves, monkeypatch, moves
):
    monkeypatch.setattr(storage, "RUN_ID", "a-later-run")
    stop_after_moves(moves)
    with pytest.raises(InterruptedError):
        replace(three_days, three_days.read().filter("transaction_id != 't1'"))
    assert {"t0", "t2"} <= set(ids(three_days))
    recover_pending_writes(three_days)
    assert ids(three_days) == ["t0", "t2"]


def test_pending_write_recovers_after_secondary_table_is_rewritten(
    spark, three_days, tmp_path, stop_after_moves
):
    other_table = Table.create(spark, tmp_path / "other", ARCHIVE)
    append(other_table, make_archive_df(spark, [make_archive_row(5)]))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "RUN_ID", "a-later-run")
        stop_after_moves(1)
        write_once(
            three_days,
            lambda staging: staging.add(
                other_table,
                make_archive_df(spark, [make_archive_row(6)]),
                other_table.files(),
            ),
        )
    replace(other_table, other_table.read().filter("transaction_id = 't6'"))
    recover_pending_writes(three_days)
    assert ids(other_table) == ["t6"]


def test_replace_retains_files_from_earlier_runs(
    spark, three_days, tmp_path, monkeypatch
):
    original_files = {
        path.name: path.read_bytes() for path in tmp_path.glob("*/*/*.parquet")
    }
    monkeypatch.setattr(storage, "RUN_ID", "a-later-run")
    replace(three_days, make_archive_df(spark, []))
    assert ids(three_days) == []
    assert (
        {
            path.name: path.read_bytes()
            for path in tmp_path.glob("*/_replaced/*/*/*.parquet")
        }
        == original_files
        != {}
    )


def test_user_supplied_path_cannot_be_discarded(spark, tmp_path):
    with pytest.raises(PermissionError):
        Location.of(spark, tmp_path).discard()


def test_rewrite_preserves_concurrent_appends(spark, three_days):
    def rewrite(staging):
        files = three_days.files()
        staging.add(three_days, three_days.read(files), replacing=files)
        append(three_days, make_archive_df(spark, [make_archive_row(7)]))

    write_once(three_days, rewrite)
    assert ids(three_days) == ["t0", "t1", "t2", "t7"]


def test_feed_is_read_in_order_across_files_and_writes(spark, tmp_path):
    feed = Feed.at(spark, tmp_path / "feed", schemas.TRANSACTION, rows_per_file=2)
    for seqs in ([5, 3, 0, 4, 1, 2], [9, 6, 8, 7]):
        append(feed, transactions(spark, map(transaction, seqs)))
    received_rows = []
    writer = feed.stream(files_per_batch=1).writeStream.foreachBatch(
        lambda batch_df, _: received_rows.extend(collect_sorted_rows(batch_df, "seq"))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert received_rows == [(seq,) for seq in range(10)]


def test_scratch_dirs_are_created_under_checkpoint_root(spark):
    assert session.create_scratch_dir(spark, "test").startswith(
        str(Location.of(spark, session.checkpoint_root(spark)))
    )


def test_cluster_requires_configured_checkpoint_root():
    checkpoint_dirs = []
    cluster_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    configured_spark = SimpleNamespace(
        conf={session.CHECKPOINT_SETTING: "hdfs:///shared"},
        sparkContext=cluster_context,
    )
    assert (
        session.checkpoint_root(configured_spark)
        == checkpoint_dirs[0]
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.checkpoint_root(SimpleNamespace(conf={}, sparkContext=cluster_context))
