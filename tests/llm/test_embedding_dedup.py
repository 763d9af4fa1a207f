"""Test embedding deduplication (LSH collision counting) against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import reference_components, with_conflicting_columns
from txrisk.llm import queries
from txrisk.llm.embedding_dedup import LshSearch, cluster_by_similarity
from txrisk.llm.queries_sql import EMBEDDING_CLASSES

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - np.sum(noise * vectors, axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_finds_clusters_and_chains_across_cells_and_tiles(spark):
    rng = np.random.default_rng(0)
    centers = normalize(rng.normal(size=(150, 32)))
    chain = [centers[1]]
    for _ in range(20):
        chain.append(rotate_to_cosine(chain[-1], 0.955, rng))
    cluster = rotate_to_cosine(np.tile(centers[0], (90, 1)), 0.99, rng)
    near_misses = rotate_to_cosine(centers[2:30], 0.929, rng)
    duplicates = np.tile(cluster[0], (20, 1))
    vectors = rng.permutation(
        np.vstack([centers, chain, cluster, near_misses, duplicates, 3 * centers[:5]])
    )
    edges = np.argwhere(
        np.triu(normalize(vectors) @ normalize(vectors).T >= 0.93, 1)
    ).tolist()
    df = spark.createDataFrame(
        [(i, vector.tolist(), 1) for i, vector in enumerate(vectors)], SCHEMA
    )
    components = reference_components(range(len(vectors)), edges)
    expected = [
        (i, degree, component_id, i == component_id)
        for i, (degree, component_id) in components.items()
    ]
    assert (
        collect_sorted_rows(cluster_by_similarity(df, LshSearch(cell_rows=16)))
        == expected
    )


@pytest.mark.parametrize("recall", [0.9, 0.998])
def test_meets_target_recall_at_similarity_threshold(spark, recall):
    rng = np.random.default_rng(1)
    anchors = normalize(rng.normal(size=(2_000, 64)))
    vectors = np.vstack([anchors, rotate_to_cosine(anchors, 0.9301, rng)])
    df = spark.createDataFrame(
        [(i, vector.tolist(), 1) for i, vector in enumerate(vectors)], SCHEMA
    )
    actual_recall = cluster_by_similarity(df, LshSearch(recall=recall)).filter(
        "n_links = 1"
    ).count() / len(vectors)
    assert actual_recall >= recall - 3 * math.sqrt(recall * (1 - recall) / len(anchors))


def test_invalid_vectors_and_mismatched_labels_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2]
    singletons += [([1.0, 2.0], None)] * 2 + [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1)]
    duplicates = [
        (100, [1.0, 2.0], 1),
        (100, [1.0, 2.0], 1),
        (101, [1e300, 2e300], 1),
        (102, [1e-300, 2e-300], 1),
    ]
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(singletons)]
        + duplicates
        + [(None, [1.0, 2.0], 1)],
        SCHEMA,
    )
    df = (
        with_conflicting_columns(df.withColumnRenamed("label", "own"))
        .drop("label")
        .withColumnRenamed("own", "label")
    )
    expected = [(i, 0, i, True) for i in range(len(singletons))] + [
        (i, 2, 100, i == 100) for i in (100, 101, 102)
    ]
    assert collect_sorted_rows(cluster_by_similarity(df)) == expected
    assert cluster_by_similarity(df.limit(0)).isEmpty()


def test_embedding_classes_query_matches_brute_force(spark, data_dir):
    assert_matches_sql(
        queries.embedding_classes(spark, data_dir),
        EMBEDDING_CLASSES,
        data_dir,
        ["embeddings"],
    )
