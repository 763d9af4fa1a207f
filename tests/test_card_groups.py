"""Tests that cards sharing a state row get the same features as they would with per-card state."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import features_as_listed
from tests.builders import (
    CARD,
    TOKYO,
    generate_skewed_transactions,
    make_feed,
    append_to_feed,
    transaction,
)
from tests.helpers import collect_sorted_rows
from txrisk.operators.skew import SLICE_ROWS_CONF_KEY
from txrisk.plans.scratch import create_scratch_table
from txrisk.schemas import CARD_FEATURES
from txrisk.sources.layouts import LIVE_SCORES
from txrisk.streaming.scoring import start_enriching


@pytest.fixture
def enrich(spark, options):
    """Provide a function that appends rows, restarts the job (one card group by default) and returns all features so far."""
    feed = make_feed(spark)
    scores = create_scratch_table(spark, LIVE_SCORES)

    def run(rows, **overrides):
        append_to_feed(feed, rows)
        start_enriching(
            feed.stream(), scores, replace(options, **{"card_groups": 1, **overrides})
        ).awaitTermination()
        return collect_sorted_rows(scores.read(), "seq", *CARD_FEATURES.names)

    return run


def test_card_state_stays_isolated_within_group_across_restarts(enrich):
    rows = generate_skewed_transactions(300, seed=6)
    rows[40]["event_ts"], rows[41]["event_ts"] = datetime(
        9999, 1, 1, tzinfo=UTC
    ), datetime(1, 2, 3, tzinfo=UTC)
    for offset, card_id in enumerate(["a\0b", "a\0c", "", "A\0b", "寿司\U0001f363"]):
        rows[144 + offset]["card_id"] = rows[150 + offset]["card_id"] = card_id
    rows[60]["amount"] = 1e300
    enrich(rows[:149])
    enrich(rows[149:150])
    assert enrich(rows[150:]) == features_as_listed(rows)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    ("calm", "burst"), [(4, 140), (80, 1)], ids=["busy", "long memory"]
)
def test_only_hot_card_migrates_out_of_group_and_retains_state(
    spark, options, enrich, calm, burst
):
    first_batch = [
        transaction(seq, seq, card_id=CARD if seq % 4 else "a") for seq in range(calm)
    ]
    second_batch = [
        transaction(seq, seq, place=TOKYO) for seq in range(100, 100 + burst)
    ]
    third_batch = [transaction(300, 300), transaction(301, 301, card_id="a")]
    spark.conf.set(SLICE_ROWS_CONF_KEY, "100000")
    enrich(first_batch)
    spark.conf.set(SLICE_ROWS_CONF_KEY, "16")
    enrich(second_batch)
    spark.conf.set(SLICE_ROWS_CONF_KEY, "100000")
    assert enrich(third_batch) == features_as_listed(
        first_batch + second_batch + third_batch
    )
    assert set(
        collect_sorted_rows(
            spark.read.parquet(f"{options.checkpoint}/heavy-cards"), "card_id"
        )
    ) == {(CARD,)}


def test_seq_order_is_validated_per_card_within_group(enrich):
    enrich([transaction(1, card_id="a"), transaction(9)])
    enrich([transaction(2, card_id="a"), transaction(4, card_id="b")])
    with pytest.raises(
        StreamingQueryException, match=f"card {CARD} got seq 3 after seq 9"
    ):
        enrich([transaction(3)])


def test_restart_from_checkpoint_rejects_changed_card_groups(enrich):
    enrich([transaction(1)])
    for seq, n_groups in enumerate([None, 2], 2):
        with pytest.raises(ValueError, match="was started with card_groups=1"):
            enrich([transaction(seq)], card_groups=n_groups)
