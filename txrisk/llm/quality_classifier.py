"""Train a byte-level convolutional network on labelled documents, and score a corpus with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from txrisk.llm.byte_network import ByteNetwork
from txrisk.llm.text import TextBatch, with_text_columns
from txrisk.schemas import DOUBLE, build_schema

MAX_EXAMPLES = 4_096
MAX_EXAMPLE_BYTES = 8_192
TRAINING_STEPS = 1_000


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Fit the network on a deterministic sample of the documents in ``labels`` (``doc_id``, ``label``).

    Up to ``max_examples`` documents are sampled by hash. Documents longer than ``max_example_bytes`` are cropped at a
    random offset, so at most 32 MB are collected by default. Labels other than 0 and 1 are ignored, and multiple
    labels for one document are averaged. With no training examples, every score is 0.5.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sample_hash = xxhash64(lit(seed), "doc_id")
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = broadcast(
        matched_labels.orderBy(sample_hash, "doc_id").limit(max_examples)
    )

    text = coalesce("text", lit("")).cast("binary")
    start = 1 + pmod(
        sample_hash, greatest(length(text) - max_example_bytes, lit(0)) + 1
    ).cast("int")
    excerpts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(substring(text, start, max_example_bytes)).alias("excerpt"))
    )
    sample = excerpts.toArrow().sort_by("doc_id")
    return ByteNetwork.fit(
        TextBatch.of(sample["excerpt"]), sample["label"].to_numpy(), steps, seed
    )


def with_scores(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability of label 1 predicted from the full text alone. Requires no shuffle."""
    return with_text_columns(
        docs,
        lambda texts: {"score": network.probabilities(texts)},
        build_schema(score=DOUBLE),
    )
