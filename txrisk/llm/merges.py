"""Apply byte-pair encoding (BPE) merges to batches of words."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from txrisk.llm.arrays import lengths_to_offsets, concat_ranges

# Scanning for the lowest rank is quadratic in word length, so words longer than this use a heap.
MAX_SHORT_WORD_LENGTH = 64
NO_RANK = np.iinfo(np.int32).max
WORD_END = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: sorted token id ``pairs``, their ``ranks``, and the merged token id per rank (``products``)."""

    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> MergeTable:
        """Build a table from ``(left, right, merged)`` token ids, ordered from highest to lowest priority."""
        left, right, merged_ids = np.array(rules, np.int32).reshape(-1, 3).T
        pairs = _pack_pair(left, right)
        ranks = np.argsort(pairs, kind="stable").astype(np.int32)
        return cls(
            np.append(pairs[ranks], np.iinfo(np.int64).max),
            np.append(ranks, np.int32(NO_RANK)),
            merged_ids,
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each word, lowest rank first and leftmost on ties. Return the tokens and the count per word."""
        starts = lengths_to_offsets(lengths)[:-1]
        tokens, counts = self._merge_short_words(symbols, starts, lengths)
        long_words = np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH)
        ranks = (
            dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))
            if len(long_words)
            else {}
        )
        for word_idx in long_words:
            merged = self._merge_long_word(
                symbols[starts[word_idx] :][: lengths[word_idx]].tolist(), ranks
            )
            tokens[starts[word_idx] :][: len(merged)], counts[word_idx] = merged, len(
                merged
            )
        return tokens[concat_ranges(starts, counts)], counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pack_pair(left, right)
        indices = np.searchsorted(self.pairs, keys)
        return np.where(
            self.pairs[indices] == keys, self.ranks[indices], np.int32(NO_RANK)
        )

    def _merge_short_words(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply vectorized merges, storing each word as a row of ``parts`` and a row of adjacent-pair ``ranks``.

        Each iteration merges the lowest-ranked pair in every row and updates the two adjacent ranks. All rows shrink by
        one per iteration, so a word enters the batch when the row width reaches its length, which avoids padding.
        """
        tokens, counts = symbols.copy(), lengths.copy()
        max_length = int(lengths[lengths <= MAX_SHORT_WORD_LENGTH].max(initial=0))
        words = np.empty(0, np.int64)
        parts = np.empty((0, max_length + 1), np.int32)
        ranks = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_parts = np.full((len(new_words), width + 1), WORD_END, np.int32)
            new_parts[:, :width] = symbols[starts[new_words, None] + np.arange(width)]
            words = np.concatenate([words, new_words])
            parts = np.concatenate([parts, new_parts])
            ranks = np.concatenate(
                [ranks, self._rank(new_parts[:, :-1], new_parts[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(words)), merge_pos]
            done = min_ranks == NO_RANK
            (
                tokens[starts[words[done], None] + np.arange(width)],
                counts[words[done]],
            ) = (parts[done, :width], width)

            keep = ~done[:, None] & (np.arange(width + 1) != merge_pos[:, None])
            words = words[~done]
            merge_pos = merge_pos[~done]
            rows = np.arange(np.count_nonzero(~done))
            parts = parts[keep].reshape(len(rows), width)
            ranks = ranks[keep[:, :-1]].reshape(len(rows), width - 1)
            if len(rows):
                parts[rows, merge_pos] = self.products[min_ranks[~done]]
                ranks[rows, merge_pos] = self._rank(
                    parts[rows, merge_pos], parts[rows, merge_pos + 1]
                )
                # At position 0, index -1 wraps to the WORD_END sentinel, which never has a rank.
                ranks[rows, merge_pos - 1] = self._rank(
                    parts[rows, merge_pos - 1], parts[rows, merge_pos]
                )
        return tokens, counts

    def _merge_long_word(self, symbols: list[int], ranks: dict[int, int]) -> list[int]:
        parts = [WORD_END, *symbols, WORD_END]
        prev_pos = list(range(-1, len(parts)))
        next_pos = list(range(1, len(parts) + 1))

        def rank_at(pos: int) -> int:
            return ranks.get(parts[pos] << 32 | parts[next_pos[pos]], NO_RANK)

        heap = [(rank_at(pos), pos) for pos in range(len(parts) - 1)]
        heapq.heapify(heap)
        while heap[0][0] != NO_RANK:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                parts[pos], parts[next_pos[pos]] = int(self.products[rank]), WORD_END
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
        return [part for part in parts if part != WORD_END]


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
