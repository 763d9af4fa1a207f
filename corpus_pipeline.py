"""From raw documents to a tokenized training mix: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the output of the previous stage, and the dataset directory. All stages except the
last preserve the input columns.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from txrisk.llm import bpe, jaccard_join, mixing, pii, quality_rules
from txrisk.llm.corpus import load
from txrisk.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILE
from txrisk.session import build_session, materialize_step, release


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a rejected source."""
    return quality_rules.filter_by_quality(docs, host="source")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the lowest id per cluster (5-word shingles, Jaccard similarity >= 0.8)."""
    return jaccard_join.drop_near_duplicates(docs, words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows with no PII or no text are unchanged."""
    return pii.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source, including null, meets its word budget."""
    return mixing.mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and add a SHA-256 digest of the decoded text. Null text yields no tokens."""
    encoded = bpe.encode(
        docs, bpe.Vocabulary.load(TOKENIZER_FILE), ("n_tokens", "token_ids", "decoded")
    )
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", digest)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output to shared storage and releasing the previous one."""
    docs = load(spark, sf_dir)
    for _, stage in STAGES:
        previous = docs
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        release(previous)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("target", help="new folder for the tokenized mix")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.target
    )
