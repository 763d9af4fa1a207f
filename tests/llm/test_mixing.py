"""Test that source mixing meets each source's word budget exactly."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tests.helpers import get_query_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from txrisk.llm import queries
from txrisk.llm.mixing import allocate_tokens, cyclic_weights, mix
from txrisk.llm.text import word_count


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "a", "Z", "src10", "src2", "🙂", "￿", "a"]
    weights = dict(
        cyclic_weights(
            make_documents_df(spark, ["x"] * len(sources), sources), (5, 2, 1)
        ).collect()
    )
    assert weights == {
        "Z": 5,
        "a": 2,
        "b": 1,
        "src10": 5,
        "src2": 2,
        "￿": 1,
        "🙂": 5,
        None: 2,
    }


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    # Of 1,000 words, a's share of 625 is capped at 30. Then b's share of 647 is capped at 300, and c gets the rest.
    sizes = [
        ("a", 10),
        ("b", 60),
        ("b", 40),
        ("c", 445),
        ("c", 445),
        ("c", None),
        ("empty", 0),
    ]
    sizes_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(sizes)],
        "doc_id long, source string, size long",
    )
    allocations = allocate_tokens(
        sizes_df, make_weights_df(spark, a=5, b=2, c=1, empty=9)
    )
    by_source = allocations.groupBy("source", "source_size", "target").agg(
        F.sum("taken")
    )
    assert collect_sorted_rows(by_source) == [
        ("a", 10, 30.0, 30),
        ("b", 100, 300.0, 300),
        ("c", 890, 670.0, 670),
        ("empty", 0, 0.0, 0),
    ]
    assert collect_sorted_rows(allocations.where("source = 'c'"), "taken") == [
        (0,),
        (225,),
        (445,),
    ]


def test_allocation_matches_sequential_scan_in_hash_order(spark):
    texts = [
        generate_text(seed, 1 + seed % 40) for seed in range(3_000)
    ] + EDGE_CASE_TEXTS
    docs = make_documents_df(
        spark,
        texts,
        [("hot", "hot", "a", "b", None, "hot")[i % 6] for i in range(len(texts))],
    )
    sizes_df = docs.select("doc_id", "source", word_count("text").alias("size"))
    allocations = allocate_tokens(
        sizes_df.repartition(5), cyclic_weights(docs, (5, 2, 1)), seed=7
    )
    rows = allocations.orderBy(xxhash64(lit(7), "doc_id")).collect()
    expected = Counter()
    for source, target in {(row.source, row.target) for row in rows}:
        remaining_budget = int(target + 0.5)
        for row in [row for row in rows if row.source == source] * 3:
            expected[row.doc_id] += min(remaining_budget, row.size)
            remaining_budget -= min(remaining_budget, row.size)
        assert remaining_budget == 0
    assert {row.doc_id: row.taken for row in rows} == expected
    assert all(row.size == len(split_words(texts[row.doc_id])) for row in rows)


def test_mix_meets_exact_budgets_with_duplicate_rows(spark):
    texts = (
        [generate_text(1, 30)] * 10
        + [generate_text(seed, 50) for seed in range(10)]
        + ["unweighted " * 200, None, ""]
    )
    sources = ["small"] * 10 + ["large"] * 10 + [None, "large", "small"]
    ids = [1] * 10 + [None, *range(2, 14)]
    docs = with_conflicting_columns(make_documents_df(spark, texts, sources, ids))
    mixed = mix(docs, make_weights_df(spark, small=7, large=1))
    rows = mixed.collect()
    assert mixed.dtypes == docs.dtypes
    assert Counter(row.source for row in rows for _ in split_words(row.text)) == {
        "small": 875,
        "large": 125,
    }
    assert all(
        row.n_chars == len(row.text) and row.taken == row.epoch == "mine"
        for row in rows
    )
    truncated = [row.text for row in rows if row.text not in texts]
    assert len(truncated) == 2 and all(
        any(text.startswith(prefix) for text in texts[:20]) for prefix in truncated
    )


def test_mix_returns_empty_result_for_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert mix(docs, cyclic_weights(docs, (1,))).isEmpty()


def test_source_mix_query_allocates_full_budget_without_python_udfs(
    spark, small_data_dir
):
    mixed = queries.source_mix(spark, small_data_dir)
    assert not any(
        keyword in get_query_plan(mixed) for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = mixed.collect()
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(
        0 <= row.taken <= 3 * row.size and row.target <= 3 * row.source_size
        for row in rows
    )
