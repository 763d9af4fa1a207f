"""Exact substring deduplication using a content-partitioned suffix array.

Every window of ``min_length`` bytes has an anchor (minimizer): its substring with the lowest hash. Identical windows
have the same anchor, so partitioning suffixes by anchor keeps all their occurrences together. Adjacent windows usually
share an anchor and are shuffled together as one segment.

1. Count anchors across the corpus. A segment whose anchor is unique contains no repeat and is not shuffled.
2. For each remaining anchor, :mod:`txrisk.llm.suffix_intervals` sorts the suffixes of its segments and scans them for
   maximal repeats. Matching compares bytes, so hashes only affect partitioning.
3. Send the repeats back to the shards, giving each occurrence its group and the position of the first occurrence.

Segments are deduplicated within each shard before the shuffle. A hot anchor that is too frequent for one task, such as
part of a licence line, is split by keying each of its windows on the window's own hash.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count_if, struct, xxhash64
from pyspark.sql.types import ArrayType

from txrisk.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from txrisk.llm.shards import Shard, ShardedCorpus, totals_by_key
from txrisk.llm.suffix_intervals import find_maximal_repeats
from txrisk.llm.text import HASH_BASE, Columns, TextBatch
from txrisk.operators.skew import salted_join
from txrisk.schemas import BINARY, LONG, build_schema
from txrisk.session import materialize

MIN_LENGTH = 100
MAX_GROUP_SIZE = 2**15

# Hash windows in batches small enough to fit the CPU cache and to pack a position into the low 16 bits of a key.
WINDOWS_PER_BATCH = 2**15
POSITION_MASK = np.uint64(2**16 - 1)

GROUP_COLUMNS = ("first_doc_id", "first_start", "length", "occurrences")
OCCURRENCE_SCHEMA = build_schema(
    **dict.fromkeys((*GROUP_COLUMNS, "doc_id", "start"), LONG)
)
CLEANED_SCHEMA = build_schema(
    doc_id=LONG,
    n_bytes=LONG,
    removed=ArrayType(build_schema(start=LONG, end=LONG)),
    kept=BINARY,
)


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier.

    Occurrences are ordered by document id, then by offset. Substrings never cross document boundaries, may overlap
    their earlier occurrence, and are matched against the original input. For each ``doc_id``, returns its UTF-8 size
    ``n_bytes``, the merged ``removed`` spans, and the ``kept`` bytes, which may be cut mid-character. Anchors with more
    than ``max_group`` segments are split to limit skew, which does not affect the result.
    """
    search = _RepeatSearch(min_length, max_group)
    corpus, responses = _run_repeat_search(docs, search)
    return corpus.map(partial(_clean_shard, search), CLEANED_SCHEMA, *responses)


def find_repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Return every occurrence (``doc_id``, ``start``) of each maximal repeat of at least ``min_length`` bytes.

    A group is identified by ``first_doc_id``, ``first_start`` and ``length``, and ``occurrences`` is its size. A long
    repeat may be split where part of it also occurs elsewhere, because that part forms a separate group.
    """
    search = _RepeatSearch(min_length, max_group)
    corpus, responses = _run_repeat_search(docs, search)
    occurrences = materialize(
        corpus.map(search.occurrences, OCCURRENCE_SCHEMA, *responses)
    )
    # A long repeat yields one overlapping fragment per anchor. Merge those with the same documents and relative offsets.
    pattern_hash = bit_xor(xxhash64("doc_id", col("start") - col("first_start")))
    fragments = occurrences.groupBy(*GROUP_COLUMNS).agg(pattern_hash.alias("pattern"))
    pattern_window = Window.partitionBy(
        "first_doc_id", "pattern", "occurrences"
    ).orderBy("first_start", "length")
    end = col("first_start") + col("length")
    prev_max_end = F.max(end).over(
        pattern_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_repeats = (
        fragments.withColumn("is_apart", col("first_start") > prev_max_end)
        .withColumn("chain", count_if("is_apart").over(pattern_window))
        .groupBy("first_doc_id", "pattern", "occurrences", "chain")
        .agg(
            F.min(struct(*GROUP_COLUMNS)).alias("head"),
            (F.max(end) - F.min("first_start")).alias("whole_length"),
        )
        .select("head.*", "whole_length")
    )
    return (
        salted_join(occurrences, merged_repeats, GROUP_COLUMNS)
        .withColumn("length", col("whole_length"))
        .drop("whole_length")
    )


def _run_repeat_search(
    docs: DataFrame, search: _RepeatSearch
) -> tuple[ShardedCorpus, tuple[DataFrame, DataFrame]]:
    corpus = ShardedCorpus.of(docs)
    counts = corpus.consult(search.count_anchors, totals_by_key)
    return corpus, (
        counts,
        corpus.consult(search.offer_segments, search.find_repeats, counts),
    )


@dataclass(frozen=True)
class _Segments:
    """Byte ranges within a shard, with their partition keys in ``keys`` and their anchor offsets in ``leads``."""

    starts: np.ndarray
    lengths: np.ndarray
    leads: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side steps of the search. Each recomputes a shard's segments, which is cheaper than storing them."""

    min_length: int
    max_group: int

    def __post_init__(self) -> None:
        if not 1 <= self.min_length <= WINDOWS_PER_BATCH:
            raise ValueError(f"min_length must lie between 1 and {WINDOWS_PER_BATCH}")

    def count_anchors(self, shard: Shard) -> Columns:
        keys, counts = np.unique(
            _anchored_segments(shard.texts, self.min_length).keys, return_counts=True
        )
        return {"key": keys, "segments": counts.astype(np.int32)}

    def offer_segments(self, shard: Shard, counts: pa.Table) -> Columns:
        """Return each distinct candidate segment with its first position and occurrence count in this shard."""
        segments, strings, string_ids = self._shared_segments(shard, counts)
        _, first_indices, copies = np.unique(
            string_ids, return_index=True, return_counts=True
        )
        doc_ids, starts = _to_doc_offsets(shard, segments.starts[first_indices])
        return {
            "key": segments.keys[first_indices],
            "string": pa.array(strings, pa.binary()),
            "doc_id": doc_ids,
            "start": starts,
            "lead": segments.leads[first_indices],
            "copies": copies,
        }

    def find_repeats(self, candidates: pa.Table) -> Columns:
        """Return one flat list per candidate segment with the offset and ``GROUP_COLUMNS`` of each maximal repeat."""
        columns = (
            candidates[name].to_numpy().tolist()
            for name in ("key", "string", "doc_id", "start", "lead", "copies")
        )
        rows = sorted(zip(*columns, range(len(candidates)), strict=True))
        responses: list[list[int]] = [[]] * len(candidates)
        for _, anchor_rows in groupby(rows, key=lambda row: row[0]):
            strings, positions, anchor_offsets, copies, repeats = [], [], [], [], []
            for (
                _,
                string,
                doc_id,
                start,
                anchor_offset,
                count,
                row_index,
            ) in anchor_rows:
                if not strings or string != strings[-1]:
                    strings.append(string)
                    positions.append((doc_id, start))
                    anchor_offsets.append(anchor_offset)
                    copies.append(0)
                    repeats.append([])
                copies[-1] += count
                responses[row_index] = repeats[-1]
            for length, matches in find_maximal_repeats(
                strings, anchor_offsets, copies, self.min_length
            ):
                first_position = min(
                    (positions[string_id][0], positions[string_id][1] + offset)
                    for string_id, offset in matches
                )
                n_occurrences = sum(copies[string_id] for string_id, _ in matches)
                for string_id, offset in matches:
                    repeats[string_id].extend(
                        (offset, *first_position, length, n_occurrences)
                    )
        return {"repeats": pa.array(responses, pa.list_(pa.int64()))}

    def occurrences(self, shard: Shard, counts: pa.Table, found: pa.Table) -> Columns:
        segments, _, string_ids = self._shared_segments(shard, counts)
        repeats = found["repeats"].combine_chunks().take(string_ids)
        offsets, *group_values = (
            repeats.flatten().to_numpy().reshape(-1, 1 + len(GROUP_COLUMNS)).T
        )
        segment_indices = parent_indices(
            repeats.value_lengths().to_numpy() // (1 + len(GROUP_COLUMNS))
        )
        return dict(
            zip(
                OCCURRENCE_SCHEMA.names,
                (
                    *group_values,
                    *_to_doc_offsets(shard, segments.starts[segment_indices] + offsets),
                ),
                strict=True,
            )
        )

    def _shared_segments(
        self, shard: Shard, counts: pa.Table
    ) -> tuple[_Segments, list[bytes], np.ndarray]:
        """Return segments with a repeated anchor, their distinct strings sorted by key, and each segment's string id."""
        all_segments = _anchored_segments(shard.texts, self.min_length)
        data = shard.texts.data.tobytes()
        frequency = counts["segments"].to_numpy()[
            np.unique(all_segments.keys, return_inverse=True)[1]
        ]
        is_regular = (frequency > 1) & (frequency <= self.max_group)
        is_hot = frequency > self.max_group
        window_starts = concat_ranges(
            all_segments.starts[is_hot],
            all_segments.lengths[is_hot] - self.min_length + 1,
        )
        window_keys = (
            xxhash.xxh3_64_intdigest(data[start : start + self.min_length])
            for start in window_starts
        )
        segments = _Segments(
            np.concatenate([all_segments.starts[is_regular], window_starts]),
            np.concatenate(
                [
                    all_segments.lengths[is_regular],
                    np.full_like(window_starts, self.min_length),
                ]
            ),
            np.concatenate(
                [all_segments.leads[is_regular], np.zeros_like(window_starts)]
            ),
            np.concatenate(
                [
                    all_segments.keys[is_regular],
                    np.fromiter(window_keys, np.uint64, len(window_starts)),
                ]
            ),
        )
        string_to_id: dict[bytes, int] = {}
        bounds = zip(segments.starts, segments.starts + segments.lengths, strict=True)
        string_ids = np.fromiter(
            (
                string_to_id.setdefault(data[start:end], len(string_to_id))
                for start, end in bounds
            ),
            np.int64,
        )
        strings = list(string_to_id)
        keys = np.empty(len(string_to_id), np.uint64)
        keys[string_ids] = segments.keys
        order = np.argsort(keys, kind="stable")
        return (
            segments,
            [strings[string_id] for string_id in order],
            np.argsort(order)[string_ids],
        )


def _anchored_segments(texts: TextBatch, min_length: int) -> _Segments:
    """Group each text's consecutive windows into segments by anchor, the leftmost substring with the lowest hash."""
    anchor_length = max(1, 2 * min_length // 5)
    candidates_per_window = min_length - anchor_length + 1
    # Powers of the base and its modular inverse give the polynomial hash of any substring from prefix sums.
    powers = np.cumprod(np.full(WINDOWS_PER_BATCH + min_length, HASH_BASE))
    inverse_powers = (
        np.cumprod(
            np.full(
                WINDOWS_PER_BATCH + min_length,
                np.uint64(pow(int(HASH_BASE), -1, 2**64)),
            )
        )
        * powers[1]
    )

    window_counts = np.maximum(texts.lengths - min_length + 1, 0)
    mask_values = np.tile([True, False], len(texts))
    is_window_start = np.repeat(
        mask_values,
        np.column_stack([window_counts, texts.lengths - window_counts]).ravel(),
    )
    starts, anchors, keys = (
        [np.empty(0, np.int64)],
        [np.empty(0, np.int64)],
        [np.empty(0, np.uint64)],
    )
    for batch_start in range(0, len(texts.data) - min_length + 1, WINDOWS_PER_BATCH):
        data = texts.data[
            batch_start : batch_start + WINDOWS_PER_BATCH + min_length - 1
        ]
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        hashes *= inverse_powers[: len(hashes)]
        minimizers = _sliding_minimum(
            hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            candidates_per_window,
        )
        is_valid = is_window_start[batch_start : batch_start + len(minimizers)]
        local_starts = np.flatnonzero(
            is_valid & (run_start_mask(minimizers) | run_start_mask(is_valid))
        )
        starts.append(batch_start + local_starts)
        anchors.append(
            batch_start + (minimizers[local_starts] & POSITION_MASK).astype(np.int64)
        )
        keys.append(minimizers[local_starts] & ~POSITION_MASK)
    is_new_anchor = run_start_mask(np.concatenate(anchors))
    starts, anchors, keys = (
        np.concatenate(parts)[is_new_anchor] for parts in (starts, anchors, keys)
    )
    text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, "right")]
    ends = np.minimum(
        np.append(starts[1:], len(texts.data))[: len(starts)] + min_length - 1,
        text_ends,
    )
    # Minimum hashes are skewed towards small values. Multiply to spread them across all key ranges.
    return _Segments(starts, ends - starts, anchors - starts, keys * HASH_BASE)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    widths = [2**power for power in range((width - 1).bit_length())] + [width]
    for prev_width, next_width in pairwise(widths):
        values = np.minimum(
            values[: prev_width - next_width], values[next_width - prev_width :]
        )
    return values


def _to_doc_offsets(
    shard: Shard, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert byte positions in the shard to document ids and offsets within those documents."""
    text_indices = np.searchsorted(shard.texts.offsets, positions, "right") - 1
    return shard.ids[text_indices], positions - shard.texts.offsets[text_indices]


def _clean_shard(
    search: _RepeatSearch, shard: Shard, counts: pa.Table, found: pa.Table
) -> Columns:
    repeats = search.occurrences(shard, counts, found)
    offsets = shard.texts.offsets
    is_duplicate = (repeats["doc_id"] != repeats["first_doc_id"]) | (
        repeats["start"] != repeats["first_start"]
    )
    text_indices = np.searchsorted(shard.ids, repeats["doc_id"][is_duplicate])
    starts = offsets[text_indices] + repeats["start"][is_duplicate]
    # Sorting starts and ends independently preserves the union of the spans.
    text_indices, starts, ends = (
        np.sort(text_indices),
        np.sort(starts),
        np.sort(starts + repeats["length"][is_duplicate]),
    )
    is_new_span = run_start_mask(text_indices) | (starts > np.roll(ends, 1))
    text_indices = text_indices[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]

    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), offsets[-1:]]
    )
    is_kept = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    span_counts = np.bincount(text_indices, minlength=len(shard.ids))
    kept_lengths = shard.texts.lengths - segment_sums(
        ends - starts, lengths_to_offsets(span_counts)
    )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - offsets[text_indices]], ["start", "end"]
    )
    return {
        "doc_id": shard.ids,
        "n_bytes": shard.texts.lengths,
        "removed": list_array(span_counts, spans),
        "kept": TextBatch(shard.texts.data[is_kept], lengths_to_offsets(kept_lengths))
        .to_arrow()
        .cast(pa.binary()),
    }
