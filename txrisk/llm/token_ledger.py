"""Incrementally maintain token totals by source, language and tokenizer version, without rescanning the corpus.

Every change is a signed delta: an insert adds a document's counts, a delete subtracts them, and an update does both.
Totals are sums, so batches can be committed in any order. Commits are idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from txrisk.llm import bpe
from txrisk.llm.text import word_count
from txrisk.schemas import LONG, STRING, build_schema
from txrisk.sources.tables import Layout, Table
from txrisk.sources.writes import append, recover_pending_writes, replace

WORD_TOKENIZER_VERSION = "words-1"
GROUP_COLUMNS = ("source", "lang", "tokenizer")
TOTALS_LAYOUT = Layout(
    build_schema(
        source=STRING, lang=STRING, tokenizer=STRING, n_docs=LONG, n_tokens=LONG
    )
)


def count_tokens(
    docs: DataFrame, vocabulary: bpe.Vocabulary | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``lang``, ``tokenizer`` version and ``n_tokens`` (0 for null text).

    Counts words if no vocabulary is given. Store the result: deleting or updating a document requires its old counts.
    """
    docs = docs.select("doc_id", "source", "lang", "text")
    if vocabulary:
        counts = bpe.encode(docs, vocabulary, ("n_tokens",))
        version = vocabulary.version
    else:
        counts = docs.withColumn("n_tokens", word_count("text"))
        version = WORD_TOKENIZER_VERSION
    return counts.select(
        "doc_id", "source", "lang", lit(version).alias("tokenizer"), "n_tokens"
    )


def deltas_for_inserts(counts: DataFrame) -> DataFrame:
    """Return the deltas for new documents. Rows are not deduplicated, and a null count is treated as 0."""
    return _to_signed_deltas(counts, 1)


def deltas_for_deletes(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def deltas_for_updates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose count, source, language or tokenizer version has changed."""
    return deltas_for_deletes(before).union(deltas_for_inserts(after))


@dataclass(frozen=True)
class TokenLedger:
    """A Parquet table of aggregated deltas. A null source or language forms its own group."""

    table: Table

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> TokenLedger:
        """Open the ledger at ``path``, creating an empty one if it does not exist."""
        return cls(Table.create(spark, path, TOTALS_LAYOUT))

    def commit(self, batch_id: str, deltas: DataFrame) -> None:
        """Apply a batch of deltas. Cost depends only on the batch size, and recommitting a ``batch_id`` is a no-op."""
        append(self.table, _sum_deltas(deltas), write_id=f"batch-{batch_id}")

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-zero group, after recovering any interrupted commit."""
        recover_pending_writes(self.table)
        return _sum_deltas(self.table.read())

    def compact(self) -> None:
        """Compact all batches into one row per group, retaining their batch ids. Do not commit concurrently."""
        replace(self.table, self.totals())


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    n_tokens = coalesce(col("n_tokens").cast("long"), lit(0))
    return counts.select(
        *GROUP_COLUMNS,
        lit(sign).cast("long").alias("n_docs"),
        (sign * n_tokens).alias("n_tokens"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy(*GROUP_COLUMNS).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter("n_docs != 0 OR n_tokens != 0")
