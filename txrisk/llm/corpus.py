"""Read corpus tables and filter them by id without shuffling the full corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    max_by,
    pmod,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

# Maximum number of rows (two longs each) in the id bitmap, which limits its broadcast size to a few megabytes.
BITMAP_WORDS = 2**18


def load(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a dataset directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``content_column`` per non-null id. Skips the full-row shuffle if ids are unique.

    Ties are broken by the greatest JSON serialization of the other columns, so task retries pick the same row.
    """
    df = df.filter(col(id_column).isNotNull())
    if not df.groupBy(id_column).count().agg(F.max("count") > 1).first()[0]:
        return df
    max_row = max_by(
        struct("*"),
        struct(content_column, to_json(struct("*").dropFields(content_column))),
    )
    return df.groupBy(id_column).agg(max_row.alias("best")).select("best.*")


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for ``ids`` and definite non-matches.

    Uses a fixed-size bitmap as a single-hash Bloom filter, so neither output is shuffled and only the first needs an
    exact join. With very many ids the bitmap saturates, and every document becomes a possible match.
    """
    id_hash = xxhash64(col("doc_id").cast("long"))
    word_index = pmod(id_hash, lit(BITMAP_WORDS))
    bit_index = shiftrightunsigned(id_hash, 58).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap_df = broadcast(
        ids.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    packed_df = docs.select("doc_id", struct("*").alias("row"))
    join_condition = (word_index == col("word")) & (bit_get("bits", bit_index) == 1)
    candidates_df, unmatched_df = (
        packed_df.join(bitmap_df, join_condition, how).select("row.*")
        for how in ("left_semi", "left_anti")
    )
    return candidates_df, unmatched_df


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``."""
    candidates_df, unmatched_df = split_by_ids(docs, ids)
    return unmatched_df.unionByName(
        candidates_df.join(ids.select("doc_id"), "doc_id", "left_anti")
    )
