"""Score documents by how much better a target language model predicts them than a background model does.

This is the cross-entropy difference of Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010).
Both n-gram models share the same order, smoothing and vocabulary (the words that meet a minimum corpus frequency).
Their counts are exact, cover every document and remain partitioned across the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txrisk.llm.arrays import lengths_to_offsets, parent_indices, batch_slices
from txrisk.llm.shards import Shard, ShardedCorpus, totals_by_key
from txrisk.llm.text import HASH_BASE, SLICE_BYTES, Columns, HashedWords
from txrisk.schemas import BOOLEAN, DOUBLE, LONG, build_schema

# Sentinel keys counted alongside the word and n-gram hashes.
UNKNOWN, START, END, ALL_TOKENS, ALL_WORDS = np.random.default_rng(0).integers(
    2**64, size=5, dtype=np.uint64
)

LOSS_SCHEMA = build_schema(
    doc_id=LONG,
    in_target=BOOLEAN,
    n_tokens=LONG,
    target_loss=DOUBLE,
    background_loss=DOUBLE,
)


@dataclass(frozen=True)
class NGramModelConfig:
    """Configuration shared by the target and background models.

    Words are lowercased (ASCII only), and those with a corpus frequency below ``min_count`` are out of vocabulary for
    both models. Each order is interpolated with the next lower one using a pseudo-count of ``prior_tokens`` (Dirichlet
    smoothing). Unigrams are interpolated with the uniform distribution over the vocabulary (add-one smoothing).
    """

    order: int = 2
    min_count: int = 2
    prior_tokens: float = 1_000.0

    def count_words(self, shard: Shard) -> Columns:
        keys, counts = np.unique(_words(shard).hashes, return_counts=True)
        return {
            "key": keys,
            "count": np.minimum(counts, self.min_count).astype(np.int32),
        }

    def choose_vocabulary(self, word_counts: pa.Table) -> Columns:
        """Flag each shard's in-vocabulary words. Only a word's first row counts towards the vocabulary size."""
        _, first_indices, inverse = np.unique(
            word_counts["key"].to_numpy(), return_index=True, return_inverse=True
        )
        is_known = (
            np.bincount(inverse, word_counts["count"].to_numpy())[inverse]
            >= self.min_count
        )
        return {
            "is_known": is_known,
            "is_counted": is_known
            & (first_indices[inverse] == np.arange(len(word_counts))),
        }

    def count_ngrams(self, shard: Shard, vocabulary: pa.Table) -> Columns:
        ngrams = _NGrams(shard, vocabulary, self.order)
        counts = {
            "target": ngrams.counts(shard.marked),
            "background": ngrams.counts(np.ones_like(shard.marked)),
        }
        for column in counts.values():
            column[ngrams.row(ALL_WORDS)] = np.count_nonzero(
                vocabulary["is_counted"].to_numpy()
            )
        return {"key": ngrams.keys, **counts}

    def losses(self, shard: Shard, vocabulary: pa.Table, totals: pa.Table) -> Columns:
        ngrams = _NGrams(shard, vocabulary, self.order)
        positions = np.flatnonzero(~ngrams.is_padding)
        text_indices = ngrams.texts[positions]
        n_tokens = np.bincount(text_indices)

        def compute_mean_loss(
            counts: np.ndarray, held_out: np.ndarray | int
        ) -> np.ndarray:
            vocab_size = counts[ngrams.row(ALL_WORDS)] + len((UNKNOWN, END))
            probability = (counts[ngrams.rows[0][positions]] - held_out + 1) / (
                counts[ngrams.row(ALL_TOKENS)] - held_out + vocab_size
            )
            for context_rows, ngram_rows in zip(
                ngrams.rows, ngrams.rows[1:], strict=False
            ):
                ngram_counts = counts[ngram_rows[positions]] - held_out
                context_counts = counts[context_rows[positions - 1]] - held_out
                probability = (ngram_counts + self.prior_tokens * probability) / (
                    context_counts + self.prior_tokens
                )
            return np.bincount(text_indices, -np.log2(probability)) / n_tokens

        return {
            "doc_id": shard.ids,
            "in_target": shard.marked,
            "n_tokens": n_tokens,
            "target_loss": compute_mean_loss(
                totals["target"].to_numpy(), shard.marked[text_indices]
            ),
            "background_loss": compute_mean_loss(totals["background"].to_numpy(), 1),
        }


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    config: NGramModelConfig = NGramModelConfig(),
) -> DataFrame:
    """Score every document against the target set, the documents whose ``doc_id`` is in ``target_ids``.

    The background set is all of ``docs``. Returns one row per ``doc_id`` with ``in_target``, ``n_tokens``, both losses
    in bits per token, and their ``difference`` (lower means more similar to the target). Each token is scored with
    leave-one-out counts, so a document gains no advantage from being in the target set.

    Every text has an end-of-text token, so null and empty texts are scored too. An empty target set gives a uniform
    distribution over tokens.
    """
    corpus = ShardedCorpus.of(docs, marked_ids=target_ids)
    vocabulary = corpus.consult(config.count_words, config.choose_vocabulary)
    totals = corpus.consult(config.count_ngrams, totals_by_key, vocabulary)
    losses_df = corpus.map(config.losses, LOSS_SCHEMA, vocabulary, totals)
    return losses_df.withColumn(
        "difference", col("target_loss") - col("background_loss")
    )


def _words(shard: Shard) -> HashedWords:
    batches = [
        HashedWords.of(shard.texts[text_slice].lowered())
        for text_slice in batch_slices(shard.texts.lengths, SLICE_BYTES)
    ]
    counts = np.concatenate([batch.counts for batch in batches])
    return HashedWords(
        np.concatenate([batch.hashes for batch in batches]), lengths_to_offsets(counts)
    )


class _NGrams:
    """A shard's distinct n-grams as sorted ``keys``. ``rows[n - 1]`` indexes the n-gram ending at each position.

    Each text is left-padded with start tokens, so a token's context is the (n-1)-gram ending at the previous position.
    """

    def __init__(self, shard: Shard, vocabulary: pa.Table, order: int):
        words = _words(shard)
        is_known = vocabulary["is_known"].to_numpy()[
            np.unique(words.hashes, return_inverse=True)[1]
        ]
        lengths = words.counts + order
        self.texts = parent_indices(lengths).astype(np.int32)
        self.places = (
            np.arange(len(self.texts)) - lengths_to_offsets(lengths)[self.texts]
        ).astype(np.int32)
        self.is_padding = self.places < order - 1
        tokens = np.where(self.is_padding, START, END)
        tokens[~self.is_padding & (self.places < lengths[self.texts] - 1)] = np.where(
            is_known, words.hashes, UNKNOWN
        )

        ngram_hashes = tokens
        unique_by_order = [np.unique(tokens, return_inverse=True)]
        for _ in range(1, order):
            ngram_hashes = np.roll(ngram_hashes, 1) * HASH_BASE + tokens
            unique_by_order.append(np.unique(ngram_hashes, return_inverse=True))
        self.keys = np.sort(
            np.concatenate(
                [[ALL_TOKENS, ALL_WORDS], *(keys for keys, _ in unique_by_order)]
            )
        )
        self.rows = [
            self.row(keys).astype(np.int32)[inverse]
            for keys, inverse in unique_by_order
        ]

    def row(self, key: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, key)

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each key in the selected texts. Padding is counted only as the context of a text's first token."""
        token_mask = text_mask[self.texts]
        count_mask = token_mask & (self.places >= len(self.rows) - 2)
        counts = sum(
            np.bincount(rows[count_mask], minlength=len(self.keys))
            for rows in self.rows
        ).astype(np.int32)
        counts[self.row(ALL_TOKENS)] = np.count_nonzero(token_mask & ~self.is_padding)
        return counts
