"""Find maximal repeats among strings that share an anchor, using the LCP interval tree of an enhanced suffix array.

The traversal follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def find_maximal_repeats(
    strings: Sequence[bytes],
    anchors: Sequence[int],
    copies: Sequence[int],
    min_length: int,
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield the length and all ``(string_id, offset)`` occurrences of each maximal repeat that spans the anchors.

    String ``i`` represents ``copies[i]`` identical strings. Its anchor is at offset ``anchors[i]``, which must be less
    than ``min_length`` so that any repeat starting before the anchor also covers it.

    Each LCP interval of the suffix array is a right-maximal repeat. It is maximal if it is also left-maximal: the bytes
    preceding its occurrences differ, or one occurrence is at the start of its string.
    """
    suffixes = sorted(
        (strings[string_id][offset:], string_id, offset)
        for string_id, offset in _candidate_starts(strings, anchors, min_length)
    )
    # The suffixes in an interval all have the same preceding byte if and only if they belong to the same run.
    run_starts, prev_left_byte = [], None
    for index, (_, string_id, offset) in enumerate(suffixes):
        left_byte = strings[string_id][offset - 1] if offset else None
        run_starts.append(
            run_starts[-1]
            if left_byte is not None and left_byte == prev_left_byte
            else index
        )
        prev_left_byte = left_byte
    for length, start, end in lcp_intervals([suffix for suffix, _, _ in suffixes]):
        _, string_id, offset = suffixes[start]
        is_left_maximal = (
            run_starts[end - 1] > start
            if end - start > 1
            else offset == 0 and copies[string_id] > 1
        )
        if length >= min_length and is_left_maximal:
            yield length, [
                (string_id, offset) for _, string_id, offset in suffixes[start:end]
            ]


def lcp_intervals(strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Yield the nodes of the LCP interval tree of sorted strings in post-order, including leaves.

    Each node is ``(length, start, end)``: a common prefix length and the half-open range of strings with that prefix.
    """
    stack: list[tuple[int, int]] = []
    for index, string in enumerate(strings):
        if not stack or stack[-1][0] < len(string):
            stack.append((len(string), index))
        lcp = (
            _common_prefix_length(string, strings[index + 1])
            if index + 1 < len(strings)
            else -1
        )
        start = index
        while stack and stack[-1][0] > lcp:
            length, start = stack.pop()
            yield length, start, index + 1
        if not stack or stack[-1][0] < lcp:
            stack.append((lcp, start))


def _candidate_starts(
    strings: Sequence[bytes], anchors: Sequence[int], min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the only possible repeat starts: positions where strings diverge or end, scanning left from the anchor."""
    reversed_prefixes = sorted(
        (strings[string_id][:anchor][::-1], string_id)
        for string_id, anchor in enumerate(anchors)
    )
    for left_length, start, end in lcp_intervals(
        [prefix for prefix, _ in reversed_prefixes]
    ):
        for _, string_id in reversed_prefixes[start:end]:
            if len(strings[string_id]) - anchors[string_id] + left_length >= min_length:
                yield string_id, anchors[string_id] - left_length


def _common_prefix_length(first: bytes, second: bytes) -> int:
    length = min(len(first), len(second))
    difference = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (difference.bit_length() + 7) // 8
