"""Predefined corpus queries that take ``(spark, data_dir)``. Each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from txrisk.llm import (
    bpe,
    cross_entropy,
    embedding_dedup,
    jaccard_join,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    repeats,
)
from txrisk.llm.corpus import load
from txrisk.llm.text import word_count

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
GOOD_QUALITY_THRESHOLD = 0.7


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mixture, cycling source weights through 5, 2, 1."""
    docs = load(spark, data_dir)
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    allocations = mixing.allocate_tokens(
        doc_sizes, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its document and host check results, using ``source`` as the host."""
    evaluated_docs = quality_rules.evaluate_documents(
        load(spark, data_dir), host="source"
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    reason_cols = (
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )
    return evaluated_docs.select(
        "doc_id", *metric_cols, "base_failed", "kept", *reason_cols
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 25% of documents from training."""
    docs = load(spark, data_dir)
    labels = load(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    network = quality_classifier.train(
        docs, labels.filter(~held_out).select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    scored_docs = quality_classifier.with_scores(docs, network)
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with a cosine similarity of at least 0.93."""
    search = embedding_dedup.LshSearch(threshold=0.93)
    return embedding_dedup.cluster_by_similarity(
        load(spark, data_dir, "embeddings"), search
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(TOKENIZER_FILE)
    encoded_docs = bpe.encode(
        load(spark, data_dir), vocabulary, ("n_tokens", "packed_ids", "decoded")
    )
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded_docs.select("doc_id", "n_tokens", *digests)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and return removal statistics per document."""
    return repeats.remove_repeats(load(spark, data_dir), min_length=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy under a model of high-quality documents minus that under a corpus model."""
    positive_labels = load(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy.cross_entropy_difference(
        load(spark, data_dir), positive_labels
    )


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    clusters = jaccard_join.similarity_classes(
        load(spark, data_dir), words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans in ``pii.BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return pii.with_spans(load(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )
