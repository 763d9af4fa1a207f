"""Test the quality classifier's forward pass, gradients and accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    PADDING,
    STRIDE,
    ByteNetwork,
)
from txrisk.llm.corpus import load
from txrisk.llm.quality_classifier import train, with_scores
from txrisk.llm.text import TextBatch


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    return ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in ByteNetwork.untrained(rng))
    )


def reference_probability(network, text):
    data = list((text or "").encode())
    data += [PADDING] * (CHUNK_BYTES - len(data))
    logits = []
    for start in [*range(0, len(data) - CHUNK_BYTES, STRIDE), len(data) - CHUNK_BYTES]:
        windows = [
            network.embeddings[data[i : i + FILTER_WIDTH]].ravel()
            for i in range(start, start + STRIDE)
        ]
        hidden = np.maximum(
            (windows @ network.filters).max(axis=0) @ network.hidden
            + network.hidden_bias,
            0,
        )
        logits.append(hidden @ network.output + network.output_bias)
    return 1 / (1 + np.exp(-np.mean(logits)))


def test_scores_match_chunk_by_chunk_reference(network):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(0, 3_000)[:length]
            for length in (127, 128, 129, 252, 253, 9_000)
        ),
    ]
    expected = [reference_probability(network, text) for text in texts]
    assert network.probabilities(TextBatch.of(pa.array(texts))) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    data = rng.integers(256, size=(3, CHUNK_BYTES), dtype=np.uint8)
    labels = np.array([1, 0, 1])
    texts = TextBatch.of(pa.array([row.tobytes() for row in data]))

    def loss(name, delta):
        probs = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(texts)
        return -np.mean(np.log(np.where(labels, probs, 1 - probs)))

    for name, grad in network.gradient(data.T.astype(int), labels)._asdict().items():
        step = 1e-7 * rng.normal(size=grad.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            np.sum(grad * step), rel=1e-4
        ), name


def test_training_is_deterministic_and_handles_edge_cases(spark):
    texts = [
        generate_text(seed, 80) if seed % 2 else generate_text(seed, 80).upper()
        for seed in range(40)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS, generate_text(0, 200_000)])
    )
    docs = docs.union(docs.filter("doc_id < 3"))
    label_rows = [(i, i % 2) for i in range(30)] + [
        (0, 0),
        (30, None),
        (31, 7),
        (None, 1),
        (40, 0),
        (999, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    model, retrained_model = (
        train(df, labels, max_examples=20, steps=60)
        for df in (docs, docs.repartition(3))
    )
    assert all(map(np.array_equal, model, retrained_model))
    scores = collect_sorted_rows(with_scores(docs, model), "doc_id", "score")
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert all(round(score) == doc_id % 2 for doc_id, score in scores if doc_id < 40)


def test_scores_default_to_one_half_without_training_data(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    network = train(
        docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, label int")
    )
    assert set(collect_sorted_rows(with_scores(docs, network), "score")) == {(0.5,)}
    assert with_scores(docs.limit(0), network).isEmpty()


def test_held_out_recall_is_high_for_both_classes(spark, data_dir):
    rows = (
        queries.quality_scores(spark, data_dir)
        .join(load(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            >= 0.9
        )
