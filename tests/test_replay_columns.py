"""Verify that a replay copies every row to its feeds and prunes columns that downstream jobs do not use."""

import pytest

from tests.helpers import assert_matches_sql
from txrisk.operators.features import FEATURE_INPUT_COLUMNS
from txrisk.plans import streams, streams_sql
from txrisk.sources.feed import Feed

REQUIRED_COLUMNS = {"ingest_ts", *FEATURE_INPUT_COLUMNS}


@pytest.fixture
def streamed(monkeypatch):
    """Record the column names of each feed streamed by the test."""
    feed_columns, original_stream = [], Feed.stream

    def stream_spy(feed, *args):
        feed_columns.append(set(feed.layout.schema.names))
        return original_stream(feed, *args)

    monkeypatch.setattr(Feed, "stream", stream_spy)
    return feed_columns


def test_event_order_features_prune_transaction_id_after_first_job(
    spark, small_data_dir, streamed
):
    features_df = streams.stream_event_order_features(spark, small_data_dir)
    assert_matches_sql(features_df, streams_sql.REORDERED_FEATURES, small_data_dir)
    assert streamed == [REQUIRED_COLUMNS | {"transaction_id"}, REQUIRED_COLUMNS]


def test_rolling_features_prune_transaction_id(spark, small_data_dir, streamed):
    assert_matches_sql(
        streams.stream_rolling_features(spark, small_data_dir),
        streams_sql.LIVE_SPEND,
        small_data_dir,
    )
    assert streamed == [REQUIRED_COLUMNS]
