"""Tests for document quality metrics and host rejection based on smoothed failure rates."""

from collections import Counter

import numpy as np
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from txrisk.llm import queries
from txrisk.llm.corpus import load
from txrisk.llm.quality_rules import (
    BetaPrior,
    extract_host,
    evaluate_documents,
    filter_by_quality,
    with_rule_checks,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n a\na\r\n \n \n\na",
        "<b>#1 & *2* | 50% $</b>",
        generate_text(0, 600_000),
    ]
    texts += [generate_text(seed, seed, vocabulary=2) for seed in range(60)] * 2
    assert collect_sorted_rows(
        with_rule_checks(make_documents_df(spark, texts)), *METRIC_COLUMNS
    ) == [reference_metrics(*row) for row in enumerate(texts)]


def test_documents_exactly_at_thresholds_pass(spark):
    repeated_phrase = generate_text(1, 15, 10**6) + " "
    texts = [
        generate_text(0, 19),
        generate_text(0, 20),
        2 * repeated_phrase + generate_text(2, 70, 10**6),
        2 * repeated_phrase + generate_text(2, 69, 10**6),
    ]
    failed_rules = [
        rules
        for _, rules in collect_sorted_rows(
            with_rule_checks(make_documents_df(spark, texts)), "doc_id", "failed_rules"
        )
    ]
    assert failed_rules == [["too_short"], [], [], ["repeated_words"]]


def test_rejects_high_failure_host_only_with_large_sample(spark):
    counts_by_host = {"spam": (90, 10), "unlucky": (2, 1), None: (30, 1)} | {
        f"fine{n}": (n % 4, 30) for n in range(30)
    }
    rows = [
        (host, text)
        for host, (n_failed, n_passed) in counts_by_host.items()
        for text in ["short"] * n_failed + [generate_text(0, 40)] * n_passed
    ]
    verdicts = evaluate_documents(
        make_documents_df(spark, [text for _, text in rows], [host for host, _ in rows])
    ).collect()
    assert len(verdicts) == len(rows)
    assert {row.host for row in verdicts if row.host_rejected} == {"spam"}
    expected_counts = {
        host: n_passed
        for host, (_, n_passed) in counts_by_host.items()
        if host != "spam"
    }
    assert Counter(row.host for row in verdicts if row.kept) == expected_counts


def test_prior_estimate_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    host_stats = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
        strict=True,
    )
    prior = BetaPrior.estimate(
        spark.createDataFrame(list(host_stats), "n_docs long, n_failed long")
    )
    assert (prior.failures, prior.passes) == pytest.approx((2, 8), rel=0.1)


def test_extracts_normalized_host_from_url(spark):
    urls = [
        "https://WWW.Example.com:8080/a?b",
        "http://blog.example.com./",
        "not a url",
        None,
    ]
    hosts_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        extract_host("url")
    )
    assert [row[0] for row in hosts_df.collect()] == [
        "example.com",
        "blog.example.com",
        None,
        None,
    ]


def test_filter_leaves_passing_rows_unchanged(spark):
    valid_text = generate_text(0, 50)
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [valid_text, valid_text, valid_text, None],
            ["a", "a", None, "a"],
            [1, 1, None, 2],
        )
    )
    assert collect_sorted_rows(filter_by_quality(docs_df)) == collect_sorted_rows(
        docs_df.filter("text IS NOT NULL")
    )
    assert filter_by_quality(docs_df.limit(0)).isEmpty()


def test_query_matches_reference_metrics_and_quality_labels(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert collect_sorted_rows(verdicts_df, *METRIC_COLUMNS) == [
        reference_metrics(*row)
        for row in collect_sorted_rows(load(spark, data_dir), "doc_id", "text")
    ]
    labelled_df = verdicts_df.join(load(spark, data_dir, "labels"), "doc_id").filter(
        "n_words >= 20"
    )
    assert (
        labelled_df.filter("kept != (quality = 1)").count() < 0.02 * labelled_df.count()
    )
