"""NumPy helpers for per-card window state over rows in arrival order.

A row is evicted from state when another arrives with an event time more than one window length later. The eviction
point depends on the row's own event time, which no window frame can express. These helpers compute it for many cards
at once in O(log n) array passes, where n is the largest row count of any card.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Up to this many rows per card, pairwise comparison is faster than the multi-pass algorithm.
SMALL_INPUT_ROWS = 128


def find_group_ends(is_group_start: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's group."""
    ends = np.append(np.flatnonzero(is_group_start)[1:], len(is_group_start))
    return ends[np.cumsum(is_group_start) - 1]


def find_first_above(
    values: np.ndarray, start: np.ndarray, stop: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """For each query, return the first index in ``[start, stop)`` whose value exceeds ``limit``, or ``stop`` if none."""
    sparse_table = [values]
    for level in range(1, int((stop - start).max(initial=0)).bit_length()):
        half = 1 << (level - 1)
        sparse_table.append(
            np.maximum(sparse_table[-1][:-half], sparse_table[-1][half:])
        )
    position = start.astype(np.int64)
    while sparse_table:
        stride_maxima = sparse_table.pop()
        stride = 1 << len(sparse_table)
        in_bounds = np.flatnonzero(position + stride <= stop)
        position[
            in_bounds[stride_maxima[position[in_bounds]] <= limit[in_bounds]]
        ] += stride
    return position


def sum_covering_ranges(
    start: np.ndarray, stop: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """For each index below ``size``, sum the ``values`` whose range ``[start, stop)`` contains it.

    Each range is decomposed into power-of-two strides, which are then repeatedly halved down to single indexes.
    No subtraction is used, so a very large value cannot cause precision loss outside its range.
    """
    position = start.astype(np.int64)
    length = stop - start
    sums = np.zeros(size)
    for level in reversed(range(int(length.max(initial=0)).bit_length())):
        stride = 1 << level
        sums[stride:] += sums[:-stride].copy()
        active_ranges = np.flatnonzero(length & stride)
        sums += np.bincount(
            position[active_ranges], values[active_ranges], minlength=size
        )
        position[active_ranges] += stride
    return sums


def recall(
    is_card_start: np.ndarray,
    event_times: np.ndarray,
    window_length: int,
    values: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-row sums of each of ``values`` over the card's window state, and a mask of the rows never evicted."""
    indexes = np.arange(len(event_times))
    group_ends = find_group_ends(is_card_start)
    eviction_indexes = find_first_above(
        event_times, indexes + 1, group_ends, event_times + window_length
    )
    return [
        sum_covering_ranges(indexes, eviction_indexes, column, len(indexes))
        for column in values
    ], eviction_indexes == group_ends


def compute_card_window_sums(
    event_times: np.ndarray, window_length: int, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute :func:`recall` for a single card. ``values`` must be finite; it and the sums have one row per event."""
    indexes = np.arange(len(event_times))
    if len(indexes) > SMALL_INPUT_ROWS:
        sums, is_retained = recall(indexes == 0, event_times, window_length, values.T)
        return np.column_stack(sums), is_retained
    has_arrived = indexes[:, None] >= indexes
    in_state = has_arrived & ~np.logical_or.accumulate(
        has_arrived & (event_times[:, None] > event_times + window_length)
    )
    return np.einsum("ij,jk->ik", in_state, values), in_state[-1]
