"""Tests for repeated passage detection and removal against a brute-force sliding-window reference."""

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import get_query_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.corpus import load
from txrisk.llm.repeats import remove_repeats, find_repeat_groups
from txrisk.llm.suffix_intervals import find_maximal_repeats


def reference_remove_repeats(texts, min_length):
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        repeat_mask = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                repeat_mask[start : start + min_length] = [True] * min_length
            seen.add(data[start : start + min_length])
        runs = [
            list(offsets)
            for is_repeat, offsets in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeat
        ]
        retained_bytes = bytes(
            byte
            for byte, is_repeat in zip(data, repeat_mask, strict=True)
            if not is_repeat
        )
        rows.append(
            (
                doc_id,
                len(data),
                [{"start": run[0], "end": run[-1] + 1} for run in runs],
                retained_bytes,
            )
        )
    return rows


@given(
    st.dictionaries(
        st.tuples(st.text("ab", max_size=4), st.text("ab", max_size=4)),
        st.integers(1, 2),
        max_size=8,
    )
)
def test_maximal_repeats_match_brute_force(contexts):
    strings, anchors = [f"{left}#{right}".encode() for left, right in contexts], [
        len(left) for left, _ in contexts
    ]
    counts = list(contexts.values())
    occurrences_by_substring = defaultdict(list)
    for index, (string, anchor) in enumerate(zip(strings, anchors, strict=True)):
        for start in range(anchor + 1):
            for end in range(max(anchor + 1, start + 5), len(string) + 1):
                occurrences_by_substring[string[start:end]].append((index, start))

    def is_maximal(repeat, occurrences):
        preceding_bytes = {strings[index][:start][-1:] for index, start in occurrences}
        following_bytes = {
            strings[index][start + len(repeat) :][:1] for index, start in occurrences
        }
        is_repeated = sum(counts[index] for index, _ in occurrences) > 1
        return is_repeated and all(
            len(neighbors) > 1 or b"" in neighbors
            for neighbors in (preceding_bytes, following_bytes)
        )

    expected = sorted(
        (len(repeat), occurrences)
        for repeat, occurrences in occurrences_by_substring.items()
        if is_maximal(repeat, occurrences)
    )
    assert (
        sorted(
            (length, sorted(occurrences))
            for length, occurrences in find_maximal_repeats(strings, anchors, counts, 5)
        )
        == expected
    )


@pytest.mark.parametrize("max_group", [3, 10_000])
def test_remove_repeats_matches_reference(spark, tiny_shards, max_group):
    passage = generate_text("passage", 60)
    original = generate_text("original", 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        original,
        original,
        *(apply_random_edits(original, seed, 5) for seed in range(8)),
    ]
    texts += [
        f"{generate_text(seed, 30)} {passage[seed : 100 + 3 * seed]} {generate_text(-seed, 9)}"
        for seed in range(1, 40)
    ]
    texts += [passage[:99], passage[:100]] * 2 + [
        "é" * 200,
        passage[150:],
        passage[:50],
        "ab" * 90,
    ]
    texts += [generate_text("long", 20_000) + generate_text("long", 9_000)]
    assert collect_sorted_rows(
        remove_repeats(make_documents_df(spark, texts), max_group=max_group)
    ) == reference_remove_repeats(texts, 100)


@pytest.mark.parametrize("length", [1, 7, 12])
def test_remove_repeats_matches_reference_on_highly_repetitive_text(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    assert collect_sorted_rows(
        remove_repeats(make_documents_df(spark, texts), length, max_group=200)
    ) == reference_remove_repeats(texts, length)


def test_repeat_group_contains_all_occurrences_of_maximal_repeat(spark):
    passage = generate_text("passage", 150)
    texts = [
        f"A{passage}B",
        "unrelated",
        f"CC{passage}D and again E{passage}F",
        passage,
    ]
    occurrences = [(0, 1), (2, 2), (2, texts[2].rindex(passage)), (3, 0)]
    assert collect_sorted_rows(find_repeat_groups(make_documents_df(spark, texts))) == [
        (0, 1, len(passage), 4, *occurrence) for occurrence in occurrences
    ]


def test_remove_repeats_deduplicates_by_id_and_drops_null_ids(spark):
    text = generate_text(0, 80)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [text, text, text, None], ids=[0, 0, None, 0])
    )
    assert collect_sorted_rows(remove_repeats(docs_df)) == reference_remove_repeats(
        [text], 100
    )
    assert remove_repeats(docs_df.limit(0)).isEmpty()


def test_query_matches_reference_and_scans_corpus_once(spark, data_dir):
    texts = [
        text for _, text in collect_sorted_rows(load(spark, data_dir), "doc_id", "text")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_remove_repeats(texts, 100)
    ]
    result_df = queries.repeated_passages(spark, data_dir)
    assert sorted(map(tuple, result_df.collect())) == expected
    assert (
        get_query_plan(result_df).split("== Initial Plan ==")[0].count("Scan parquet")
        == 1
    )
