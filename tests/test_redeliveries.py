"""Verify that redeliveries are deduplicated in a single shuffle, regardless of how often an ID repeats."""

import random

import pytest

from tests.builders import at, make_df, transaction, transactions
from tests.helpers import collect_sorted_rows
from txrisk.streaming.dedup import SEEN_ID, drop_redeliveries


def test_deduplication_uses_single_shuffle(spark, capsys):
    drop_redeliveries(
        transactions(spark, map(transaction, range(9))), make_df(spark, [], SEEN_ID)
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


@pytest.mark.usefixtures("any_slicing")
def test_each_delivery_refreshes_id_ttl(spark):
    rng = random.Random(3)
    last_seen = {"pending": -10, "a": -11, "": 0}
    now = 0
    rows = []
    expected = []
    seen_df = make_df(
        spark,
        [
            {"transaction_id": tx_id, "ingest_ts": at(seconds)}
            for tx_id, seconds in last_seen.items()
        ],
        SEEN_ID,
    )
    for seq, tx_id in enumerate(
        [*last_seen, *rng.choices(["pending"] * 6 + ["a", "A", "", None], k=300)]
    ):
        now += rng.choice([0, 0, 1, 10, 11]) if seq > 2 else 0
        rows.append(transaction(seq, transaction_id=tx_id, ingest_ts=at(now)))
        if tx_id is None or tx_id not in last_seen or now - last_seen[tx_id] > 10:
            expected.append((seq,))
        last_seen[tx_id] = now
    assert (
        collect_sorted_rows(
            drop_redeliveries(transactions(spark, rows), seen_df, 10), "seq"
        )
        == expected
    )
