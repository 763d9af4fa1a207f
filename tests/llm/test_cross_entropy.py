"""Test the distributed n-gram language models against an in-memory reference implementation."""

import math
import string
from collections import Counter

import pytest

from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from txrisk.llm import queries
from txrisk.llm.corpus import load
from txrisk.llm.cross_entropy import NGramModelConfig, cross_entropy_difference

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_scores(texts, target_ids, config):
    words = [split_words((text or "").translate(LOWER)) for text in texts]
    vocabulary = {
        word
        for word, count in Counter(w for doc in words for w in doc).items()
        if count >= config.min_count
    }
    tokens = [
        [word if word in vocabulary else "unknown " for word in doc] for doc in words
    ]
    padded = [["start "] * (config.order - 1) + doc + ["end "] for doc in tokens]
    ngrams = [
        [tuple(doc[i : i + config.order]) for i in range(len(doc) - config.order + 1)]
        for doc in padded
    ]

    def fit_and_score(train_ids):
        ngram_counts = Counter(
            ngram[start:]
            for i in train_ids
            for ngram in ngrams[i]
            for start in range(config.order)
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())

        def loss(ngram, in_train):
            prob = (ngram_counts[ngram[-1:]] - in_train + 1) / (
                context_counts[()] - in_train + len(vocabulary) + 2
            )
            for size in range(2, config.order + 1):
                n_seen = ngram_counts[ngram[-size:]] - in_train
                n_context = context_counts[ngram[-size:-1]] - in_train
                prob = (n_seen + config.prior_tokens * prob) / (
                    n_context + config.prior_tokens
                )
            return -math.log2(prob)

        return [
            sum(loss(ngram, i in train_ids) for ngram in doc) / len(doc)
            for i, doc in enumerate(ngrams)
        ]

    losses = enumerate(
        zip(fit_and_score(target_ids), fit_and_score(range(len(texts))), strict=True)
    )
    return [
        (i, i in target_ids, len(ngrams[i]), target, general, target - general)
        for i, (target, general) in losses
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_in_memory_reference(spark, tiny_shards, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed, 200, 40 + 300 * (seed % 2)).title()
            for seed in range(40)
        ),
        generate_text(0, 20_000),
    ]
    target_ids = set(range(1, len(texts), 3))
    config = NGramModelConfig(order, prior_tokens=5.0)
    target_df = spark.createDataFrame(
        [(i,) for i in [*target_ids, 1, 1, None, *range(900, 990)]], "doc_id long"
    )
    scored = cross_entropy_difference(
        make_documents_df(spark, texts), target_df, config
    )
    assert_same_rows(
        collect_sorted_rows(scored), reference_scores(texts, target_ids, config)
    )


def test_deduplicates_rows_and_allows_empty_target(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["a b", "a b", "c", None], ids=[0, 0, None, 1])
    )
    scored = cross_entropy_difference(docs, docs.limit(0))
    assert_same_rows(
        collect_sorted_rows(scored),
        reference_scores(["a b", None], set(), NGramModelConfig()),
    )
    assert cross_entropy_difference(docs.limit(0), docs).isEmpty()


def test_held_out_good_documents_score_better_than_bad_ones(spark, data_dir):
    labels = load(spark, data_dir, "labels")
    scored = cross_entropy_difference(
        load(spark, data_dir), labels.filter("quality = 1 AND doc_id % 3 > 0")
    )
    rows = scored.filter("NOT in_target").join(labels, "doc_id").collect()
    good_scores, bad_scores = (
        [row.difference for row in rows if row.quality == quality] for quality in (1, 0)
    )
    assert sum(good < bad for good in good_scores for bad in bad_scores) >= 0.9 * len(
        good_scores
    ) * len(bad_scores)


def test_target_likeness_query_uses_good_documents_as_target(spark, small_data_dir):
    texts = [
        text
        for _, text in collect_sorted_rows(
            load(spark, small_data_dir), "doc_id", "text"
        )
    ]
    target_ids = {
        row.doc_id
        for row in load(spark, small_data_dir, "labels").filter("quality = 1").collect()
    }
    assert_same_rows(
        collect_sorted_rows(queries.target_likeness(spark, small_data_dir)),
        reference_scores(texts, target_ids, NGramModelConfig()),
    )
