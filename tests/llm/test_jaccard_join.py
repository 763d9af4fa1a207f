"""Test the Jaccard similarity join (block matrix multiplication) against a brute-force pairwise comparison."""

import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_components,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from txrisk.llm import queries
from txrisk.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_duplicates,
    overlap_counts,
    similarity_classes,
)
from txrisk.llm.queries_sql import SHINGLE_CLASSES

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(texts, width, threshold):
    words = [split_words((text or "").translate(LOWER)) for text in texts]
    shingles = [
        {tuple(doc[i : i + width]) for i in range(max(len(doc) - width + 1, bool(doc)))}
        for doc in words
    ]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingles)), 2)
        if shingles[i]
        and len(shingles[i] & shingles[j])
        >= Fraction(str(threshold)) * len(shingles[i] | shingles[j])
    ]
    components = reference_components(range(len(shingles)), edges)
    return [
        (i, len(shingles[i]), degree, min_id, i == min_id)
        for i, (degree, min_id) in components.items()
    ]


def generate_similar_texts():
    """Generate edge cases, exact and near duplicates, overlapping excerpts, extended copies and short similar texts."""
    original = generate_text("original", 120)
    words = split_words(generate_text("run", 400, 10**6))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "ünï",
        "Ünï",
        *[original] * 20,
    ]
    texts += [apply_random_edits(original, seed, seed % 4) for seed in range(60)]
    texts += [" ".join(words[start : start + 150]) for start in range(240, 0, -6)]
    texts += [f"{original} {generate_text(seed, seed)}" for seed in range(1, 40, 2)]
    return texts + [
        generate_text(seed, 4 + seed % 9, vocabulary=12) for seed in range(80)
    ]


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(0)
    density = np.where(np.arange(9_000) % 3, 0.004, 0.4)
    left, right = (rng.random((n_rows, len(density))) < density for n_rows in (150, 90))
    product = overlap_counts(
        np.nonzero(left)[1], left.sum(axis=1), np.nonzero(right)[1], right.sum(axis=1)
    )
    assert np.array_equal(product, left.astype(float) @ right.T)


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_clusters_and_link_counts_match_brute_force(
    spark, tiny_shards, width, threshold
):
    texts = generate_similar_texts()
    clusters = similarity_classes(
        make_documents_df(spark, texts), width, threshold, block_rows=16
    )
    assert collect_sorted_rows(clusters) == brute_force_clusters(
        texts, width, threshold
    )


def test_clusters_without_link_counts_match_brute_force(spark):
    texts = generate_similar_texts()
    clusters = cluster_duplicates(make_documents_df(spark, texts), 5, 0.8, block_rows=4)
    assert collect_sorted_rows(clusters) == [
        (i, size, min_id, is_canonical)
        for i, size, _, min_id, is_canonical in brute_force_clusters(texts, 5, 0.8)
    ]


def test_threshold_is_inclusive_and_long_texts_are_clustered(spark):
    words = split_words(generate_text(0, 102, 10**9))
    long_text = generate_text(1, 600_000, 10**5)
    texts = [
        " ".join(words),
        " ".join(words[:92]),
        " ".join(words[11:]),
        long_text,
        apply_random_edits(long_text, 0, 50),
    ]
    clusters = similarity_classes(make_documents_df(spark, texts), 3, 0.9)
    assert collect_sorted_rows(clusters, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 3),
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 200)
    texts = [
        apply_random_edits(text, 0, 1),
        text,
        text,
        text,
        None,
        None,
        generate_text(1, 50),
    ]
    ids = [7, 3, 3, None, 1, 2, 9]
    docs = with_conflicting_columns(make_documents_df(spark, texts, ids=ids))
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.filter("NOT doc_id <=> 7").distinct()
    )
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_shingle_classes_query_matches_brute_force(spark, data_dir):
    assert_matches_sql(
        queries.shingle_classes(spark, data_dir),
        SHINGLE_CLASSES,
        data_dir,
        ["documents"],
    )
