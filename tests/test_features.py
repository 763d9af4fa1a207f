"""Tests for card features computed in event-time order and in arrival order."""

import math
import random
from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.brute_force import (
    features_as_listed,
    features_in_event_order,
    retained_history,
)
from tests.builders import (
    CARD,
    LISBON,
    TOKYO,
    generate_skewed_transactions,
    micros,
    transaction,
    transactions,
)
from tests.helpers import assert_same_rows, collect_sorted_rows
from txrisk.functions.clock import to_micros
from txrisk.operators import recall
from txrisk.operators.arrival import build_card_states, with_arrival_features
from txrisk.operators.deliveries import find_online_offline_skew
from txrisk.operators.features import (
    filter_usable,
    with_card_features,
    with_travel_features,
    with_trailing_spend,
)

FEATURE_COLUMNS = ("seq", "tx_count_10m", "tx_sum_10m", "impossible_travel")
parametrize_feature_order = pytest.mark.parametrize(
    "add_features", [with_card_features, with_arrival_features]
)

# (one card's event times in seconds, listed in arrival order; arrival-order counts; event-time-order counts)
WINDOW_COUNT_CASES = [
    ((0, 120, 240), (1, 2, 3), (1, 2, 3)),
    ((0, 660), (1, 1), (1, 1)),
    ((0, 600), (1, 2), (1, 2)),
    ((0, 600.000001), (1, 1), (1, 1)),
    ((0, 0), (1, 2), (1, 2)),
    ((1000, 0), (1, 2), (1, 1)),
    ((0, 10, 700, 100), (1, 2, 1, 2), (1, 2, 2, 3)),
]

# (origin, destination, elapsed seconds, expected impossible_travel flag)
TRAVEL_CASES = [
    (LISBON, TOKYO, 60, 1),
    ((0, 0), (0.004, 0), 0.5, 0),
    ((0, 0), (0.004, 0), 1, 1),
    ((0, 0), (0.005, 0), 0, 1),
    ((0, 0), (7.19, 0), 3600, 0),
    ((0, 0), (7.2, 0), 3600, 1),
    ((0, 179.999), (0, -179.999), 60, 0),
    ((90, 0), (90, 120), 0, 0),
    ((0, 0), (0, 180), 25 * 3600, 1),
    ((12.3, 45.6), (-12.3, -134.4), 26 * 3600, 0),
]


@pytest.mark.parametrize(
    ("add_features", "column"), [(with_arrival_features, 1), (with_card_features, 2)]
)
def test_window_boundaries_ties_and_late_rows(spark, add_features, column):
    rows = [
        transaction(
            10 * case_index + arrival_index, seconds, card_id=f"card-{case_index}"
        )
        for case_index, (times, *_) in enumerate(WINDOW_COUNT_CASES)
        for arrival_index, seconds in enumerate(times)
    ]
    counts = [
        count
        for _, count in collect_sorted_rows(
            add_features(transactions(spark, rows)), "seq", "tx_count_10m"
        )
    ]
    assert counts == [count for case in WINDOW_COUNT_CASES for count in case[column]]


@parametrize_feature_order
def test_impossible_travel(spark, add_features):
    rows = []
    for case_index, (origin, destination, seconds, _) in enumerate(TRAVEL_CASES):
        rows.append(
            transaction(2 * case_index, 0, place=origin, card_id=f"card-{case_index}")
        )
        rows.append(
            transaction(
                2 * case_index + 1,
                seconds,
                place=destination,
                card_id=f"card-{case_index}",
            )
        )
    flags = [
        flag
        for _, flag in collect_sorted_rows(
            add_features(transactions(spark, rows)), "seq", "impossible_travel"
        )
    ]
    assert flags == [flag for *_, expected in TRAVEL_CASES for flag in (0, expected)]


def test_travel_features_are_null_for_first_row_and_speed_is_null_for_zero_elapsed_time(
    spark,
):
    rows = [
        transaction(1, 0, place=(0, 0)),
        transaction(2, 0, place=(0, 180)),
        transaction(3, 7200, place=(0, 90)),
    ]
    actual = collect_sorted_rows(
        with_travel_features(transactions(spark, rows)),
        "seq",
        "prev_seq",
        "distance_km",
        "elapsed_s",
        "speed_kmh",
    )
    half_equator_km = math.pi * 6371
    expected = [
        (1, None, None, None, None),
        (2, 1, half_equator_km, 0.0, None),
        (3, 2, half_equator_km / 2, 7200.0, half_equator_km / 4),
    ]
    assert_same_rows(actual, expected)


@pytest.mark.usefixtures("any_slicing")
@pytest.mark.parametrize(
    ("add_features", "by_definition"),
    [
        (with_card_features, features_in_event_order),
        (with_arrival_features, features_as_listed),
    ],
)
def test_features_match_reference_implementation(spark, add_features, by_definition):
    rows = generate_skewed_transactions(1500, seed=1)
    assert collect_sorted_rows(
        add_features(transactions(spark, rows)), *FEATURE_COLUMNS
    ) == sorted(by_definition(rows))


@pytest.mark.usefixtures("tiny_slices")
def test_sliced_arrival_features_match_reference_for_out_of_order_events(spark):
    rng = random.Random(0)
    time_patterns = {
        "backwards": lambda index: -7 * index,
        "shuffled": lambda index: rng.randrange(700),
        "rare jumps": lambda index: 700 * rng.random() ** 40,
        "saw": lambda index: index % 90 * 7,
        "one far ahead": lambda index: 10**8 if index == 3 else 5 * index,
        "burst, then sparse": lambda index: (
            index / 10 if index < 280 else 600 + index - 280
        ),
    }
    events = [
        (card_id, time_fn(index))
        for index in range(300)
        for card_id, time_fn in time_patterns.items()
    ]
    rows = [
        transaction(seq, seconds, seq / 100, card_id=card_id)
        for seq, (card_id, seconds) in enumerate(events)
    ]
    assert collect_sorted_rows(
        with_arrival_features(transactions(spark, rows)), *FEATURE_COLUMNS
    ) == features_as_listed(rows)


@pytest.mark.usefixtures("tiny_slices")
@parametrize_feature_order
def test_rows_with_identical_timestamps_are_counted_individually(spark, add_features):
    rows = [transaction(seq, 0, amount=0.1) for seq in range(300)] + [
        transaction(300, 600),
        transaction(301, 601),
    ]
    assert collect_sorted_rows(
        add_features(transactions(spark, rows)), *FEATURE_COLUMNS
    ) == features_as_listed(rows)


@parametrize_feature_order
def test_extreme_amounts_and_dates_do_not_affect_other_windows(spark, add_features):
    amounts = [1e300, 0.07, 1e20, 0.01, -3.5, 0.004, 0.004, 19.99]
    rows = [transaction(seq, 400 * seq, amount) for seq, amount in enumerate(amounts)]
    rows.insert(0, transaction(-1, event_ts=datetime(1, 1, 2, tzinfo=UTC)))
    rows.append(transaction(99, event_ts=datetime(9999, 12, 31, tzinfo=UTC)))
    assert collect_sorted_rows(
        add_features(transactions(spark, rows)), *FEATURE_COLUMNS
    ) == features_as_listed(rows)


@pytest.mark.usefixtures("any_slicing")
def test_trailing_spend_supports_multiple_windows(spark):
    rows = generate_skewed_transactions(400, seed=2)
    window_seconds = {"short": 45, "long": 3600, "again": 45}
    result_df = with_trailing_spend(transactions(spark, rows), window_seconds)

    def count_in_window(row, seconds):
        history = (
            other
            for other in rows
            if other["card_id"] == row["card_id"] and sort_key(other) <= sort_key(row)
        )
        return sum(
            (row["event_ts"] - other["event_ts"]).total_seconds() <= seconds
            for other in history
        )

    def sort_key(row):
        return row["event_ts"], row["seq"]

    expected = [
        (
            row["seq"],
            *(count_in_window(row, seconds) for seconds in window_seconds.values()),
        )
        for row in rows
    ]
    assert (
        collect_sorted_rows(
            result_df, "seq", *(f"tx_count_{name}" for name in window_seconds)
        )
        == expected
    )


def test_only_complete_and_finite_rows_are_usable(spark):
    unusable_cases = [
        {"card_id": None},
        {"event_ts": None},
        {"amount": math.nan},
        {"amount": None},
        {"place": (math.inf, 0)},
    ]
    usable_cases = [
        {"card_id": ""},
        {"amount": -5.0},
        {"place": (-999, 400)},
        {"transaction_id": None},
    ]
    rows = [
        transaction(seq, **overrides)
        for seq, overrides in enumerate(usable_cases + unusable_cases)
    ]
    assert collect_sorted_rows(filter_usable(transactions(spark, rows)), "seq") == [
        (seq,) for seq in range(len(usable_cases))
    ]


def test_in_order_arrivals_have_no_online_offline_skew(spark):
    sorted_rows = sorted(
        generate_skewed_transactions(300, seed=3), key=lambda row: row["event_ts"]
    )
    rows = [
        {**row, "seq": seq, "amount": 0.005 * seq}
        for seq, row in enumerate(sorted_rows)
    ]
    assert find_online_offline_skew(transactions(spark, rows)).isEmpty()


@pytest.mark.usefixtures("any_slicing")
def test_card_state_contains_retained_history_and_last_arrival(spark):
    rows = [
        row
        for row in generate_skewed_transactions(400, seed=4)
        if row["card_id"] == CARD
    ] + [transaction(999, -50, place=TOKYO)]
    retained_rows = list(retained_history(rows))[::-1]
    times = [to_micros(row["event_ts"]) for row in retained_rows]
    amounts = [row["amount"] for row in retained_rows]
    assert collect_sorted_rows(build_card_states(transactions(spark, rows))) == [
        (CARD, times, amounts, *TOKYO, micros(-50))
    ]


@given(
    st.lists(
        st.tuples(st.booleans(), st.integers(0, 30), st.integers(-9, 9)), max_size=70
    )
)
def test_array_helpers_match_linear_search(rows):
    starts = np.array([index == 0 or row[0] for index, row in enumerate(rows)], bool)
    times = np.array([row[1] for row in rows], int)
    values = np.array([row[2] for row in rows], float)
    ends = recall.find_group_ends(starts)
    eviction_indices = recall.find_first_above(
        times, np.arange(1, len(rows) + 1), ends, times + 10
    )
    for i, eviction_index in enumerate(eviction_indices):
        candidates = (
            j for j in range(i + 1, len(rows)) if starts[j] or times[j] > times[i] + 10
        )
        assert eviction_index == next(candidates, len(rows))
    expected = [
        sum(values[j] for j in range(i + 1) if i < eviction_indices[j])
        for i in range(len(rows))
    ]
    (sums,), is_retained = recall.recall(starts, times, 10, [values])
    assert sums.tolist() == expected
    assert is_retained.tolist() == [
        eviction_index == len(rows) or starts[eviction_index]
        for eviction_index in eviction_indices
    ]


@pytest.mark.parametrize(
    "size", [1, 2, 40, recall.SMALL_INPUT_ROWS, recall.SMALL_INPUT_ROWS + 1]
)
def test_single_card_window_sums_match_grouped_implementation(size):
    rng = np.random.default_rng(size)
    times = np.arange(size) + rng.integers(-15, 15, size)
    values = rng.integers(0, 99, (size, 3)) * 1.0
    values[0, 1] = 1e300
    expected_sums, expected_retained = recall.recall(
        np.arange(size) == 0, times, 10, values.T
    )
    sums, is_retained = recall.compute_card_window_sums(times, 10, values)
    assert (sums.tolist(), is_retained.tolist()) == (
        np.column_stack(expected_sums).tolist(),
        expected_retained.tolist(),
    )
