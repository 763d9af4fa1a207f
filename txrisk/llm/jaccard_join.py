"""An exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

Multiplying the document-by-shingle incidence matrix by its transpose gives every pairwise overlap. Only the blocks of
that product that can contain a similar pair are computed:

1. Prefix filtering: shingles are ordered by document frequency. Two sets can only meet the threshold if their prefixes
   (their rarest shingles, with a length derived from the set size) intersect. This prunes most documents.
2. Bucketing: identical sets are deduplicated. Each set's primary bucket (``home``) is its most frequent prefix shingle.
   It is also replicated to more frequent buckets that have one of its prefix shingles and sets of a compatible size.
3. Verification: the rows of each bucket are multiplied in tiles of bounded size. Overlaps are accumulated, and pairs
   below the minimum overlap for their set sizes are discarded.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType

from txrisk.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    batch_slices,
)
from txrisk.llm.corpus import deduplicate_by_id, split_by_ids, exclude_ids
from txrisk.llm.shards import Shard, ShardedCorpus, totals_by_key
from txrisk.llm.text import (
    SLICE_BYTES,
    Columns,
    TextBatch,
    HashedWords,
    with_text_columns,
)
from txrisk.llm.tiles import (
    find_components,
    link_tiles,
    assign_tiles,
    with_clusters,
    with_components,
)
from txrisk.operators.skew import salted_join
from txrisk.schemas import BINARY, LONG, build_schema
from txrisk.session import materialize, release

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_ROWS = 1_024
BLOCK_SHINGLES = 2**19

# Frequencies only order the shingles, so they are keyed by 48 bits of the hash. Collisions cause no false negatives.
COUNT_KEY_MASK = np.uint64(2**64 - 2**16)
# Columns that add to more than 1 / DENSE_THRESHOLD of the output cells are multiplied densely, PANEL_COLUMNS at a time.
PANEL_COLUMNS = 2_048
DENSE_THRESHOLD = 512
PRODUCTS_PER_BATCH = 2**20

PROFILE_SCHEMA = build_schema(
    doc_id=LONG, n_shingles=LONG, digest=BINARY, prefix=ArrayType(LONG)
)


def similarity_classes(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster documents by linking all pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is an n-gram of ``words`` ASCII-lowercased words, identified by a 64-bit hash. A shorter text is a
    single shingle. A text that is null or has no words is never linked, even to an identical one.

    Returns, per ``doc_id``: ``n_shingles``, ``n_links`` (number of directly linked documents), ``component_id``
    (lowest id in its connected component) and ``kept`` (whether it has that id).
    """
    join = _JaccardSelfJoin(docs, words, threshold, block_rows)
    edges = join.link(assign_tiles(join.members, ["home"], join.load))
    return with_clusters(
        join.profiles, ["digest"], join.originals, edges, "doc_id"
    ).drop("digest")


def cluster_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the same clusters as :func:`similarity_classes`, without ``n_links``.

    Counting links compares every pair of near-duplicates, whereas finding components needs only a few tiles per block.
    """
    join = _JaccardSelfJoin(docs, words, threshold, block_rows)
    components = find_components(join.members, ["home"], join.load, join.link)
    unique_sets = join.originals.select("digest", "id")
    return with_components(
        join.profiles, ["digest"], unique_sets, components, "doc_id"
    ).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the lowest id in each cluster, with all its columns. Rows with a null id are always kept."""
    duplicate_ids = materialize(
        cluster_duplicates(docs, words, threshold).filter(~col("kept")).select("doc_id")
    )
    return exclude_ids(deduplicate_by_id(docs), duplicate_ids).unionByName(
        docs.filter(col("doc_id").isNull())
    )


class _JaccardSelfJoin:
    """Intermediate join state: document ``profiles``, distinct shingle sets (``originals``) and bucket ``members``.

    ``load`` is the fraction of a block's capacity that a member uses.
    """

    def __init__(self, docs: DataFrame, words: int, threshold: float, block_rows: int):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )
        corpus = ShardedCorpus.of(docs)
        self._docs = corpus.docs
        self._words = words
        self._ratio = Fraction(threshold).limit_denominator(10**6)
        frequencies = corpus.consult(partial(_count_shingles, words), totals_by_key)
        profiles = materialize(
            corpus.map(
                partial(_profile_documents, words, self._ratio),
                PROFILE_SCHEMA,
                frequencies,
            )
        )
        self.profiles = profiles.drop("prefix")
        self.originals = materialize(
            profiles.filter(F.size("prefix") > 0)
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("doc_id").alias("id"),
                count("*").alias("copies"),
                first("prefix").alias("prefix"),
            )
        )
        primaries = materialize(_assign_primary_buckets(self.originals))
        self.members = materialize(_expand_bucket_members(primaries, self._ratio))
        release(primaries)
        self.load = least(
            lit(1.0), greatest(lit(1 / block_rows), col("n_shingles") / BLOCK_SHINGLES)
        )

    def link(self, tiles: DataFrame) -> DataFrame:
        """Join the members in ``tiles`` to their shingle sets and link similar pairs across each tile's two blocks."""
        member_docs, _ = split_by_ids(
            self._docs, tiles.select(col("id").alias("doc_id"))
        )
        sets = with_text_columns(
            member_docs,
            partial(_pack_shingle_sets, self._words),
            build_schema(shingles=BINARY),
        )
        tiles_with_shingles = tiles.join(
            sets.select(col("doc_id").alias("id"), "shingles"), "id"
        )
        return link_tiles(
            tiles_with_shingles, ["home"], partial(_similar_pair_mask, self._ratio)
        )


def _shingle_sets(texts: TextBatch, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    sets = []
    for batch in batch_slices(texts.lengths, SLICE_BYTES):
        words = HashedWords.of(texts[batch].lowered())
        _, starts, hashes = words.windows(width)
        for text_idx, shingles in enumerate(
            np.split(hashes, np.searchsorted(starts, words.offsets[1:-1]))
        ):
            word_hashes = words.hashes[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            if 0 < len(word_hashes) < width:
                shingles = np.array([xxhash.xxh3_64_intdigest(word_hashes)], np.uint64)
            shingles.sort()
            sets.append(shingles[run_start_mask(shingles)])
    return sets


def _pack_shingle_sets(width: int, texts: TextBatch) -> Columns:
    return {
        "shingles": [shingles.tobytes() for shingles in _shingle_sets(texts, width)]
    }


def _count_shingles(width: int, shard: Shard) -> Columns:
    keys, counts = np.unique(
        np.concatenate(_shingle_sets(shard.texts, width)) & COUNT_KEY_MASK,
        return_counts=True,
    )
    return {"key": keys, "documents": counts.astype(np.int32)}


def _profile_documents(
    width: int, ratio: Fraction, shard: Shard, counted: pa.Table
) -> Columns:
    """Return each document's shingle count, set digest, and the prefix shingles that also occur in other documents."""
    sets = _shingle_sets(shard.texts, width)
    sizes = np.array([len(shingles) for shingles in sets])
    _, key_indices = np.unique(
        np.concatenate(sets) & COUNT_KEY_MASK, return_inverse=True
    )
    frequencies = np.split(
        counted["documents"].to_numpy()[key_indices], lengths_to_offsets(sizes)[1:-1]
    )
    # A similar set can miss at most this many of a document's shingles, so it must intersect any longer prefix.
    max_missing_counts = (
        sizes * (ratio.denominator - ratio.numerator) // ratio.denominator
    )
    prefixes = []
    for shingles, frequency, max_missing in zip(
        sets, frequencies, max_missing_counts, strict=True
    ):
        rarest = np.argsort(frequency, kind="stable")[: max_missing + 1]
        prefixes.append(shingles[rarest[frequency[rarest] > 1]])
    return {
        "doc_id": shard.ids,
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "prefix": list_array(
            [len(prefix) for prefix in prefixes],
            np.concatenate(prefixes).view(np.int64),
        ),
    }


def _assign_primary_buckets(unique_sets: DataFrame) -> DataFrame:
    """Set ``home`` to each set's most frequent shared prefix shingle, dropping sets whose prefix overlaps no other."""
    postings = unique_sets.select(
        "id", "copies", "n_shingles", explode("prefix").alias("shingle")
    )
    shared = salted_join(
        postings, postings.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )
    return shared.groupBy("id", "copies", "n_shingles").agg(
        F.max(struct("count", "shingle")).alias("home"),
        collect_list("shingle").alias("prefix"),
    )


def _expand_bucket_members(primaries: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each set's primary and replica bucket memberships. Sets are only replicated to more frequent buckets."""
    postings = primaries.withColumn("shingle", explode("prefix")).drop("prefix")
    buckets = postings.groupBy("shingle", col("home").alias("host")).agg(
        F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
    )
    size = col("n_shingles")
    large_enough = size * ratio.denominator >= col("smallest") * ratio.numerator
    small_enough = size * ratio.numerator <= col("largest") * ratio.denominator
    replicas = salted_join(postings, buckets, ["shingle"]).filter(
        (col("host") > col("home")) & large_enough & small_enough
    )

    def select_members(sets: DataFrame, bucket_col: str, is_primary: bool) -> DataFrame:
        bucket_key = col(bucket_col)["shingle"].alias("home")
        return sets.select(
            "id", "copies", "n_shingles", bucket_key, lit(is_primary).alias("resident")
        )

    return select_members(primaries, "home", True).union(
        select_members(replicas, "host", False).distinct()
    )


def _similar_pair_mask(ratio: Fraction, left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return a mask of pairs that meet the threshold. Replica-replica pairs are skipped; other buckets cover them."""
    sizes = [block["n_shingles"].to_numpy() for block in (left, right)]
    shingles = [
        TextBatch.of(block["shingles"]).data.view(np.uint64) for block in (left, right)
    ]
    overlap = overlap_counts(shingles[0], sizes[0], shingles[1], sizes[1])
    is_similar = (
        overlap * (ratio.denominator + ratio.numerator)
        >= np.add.outer(*sizes) * ratio.numerator
    )
    return is_similar & np.logical_or.outer(
        left["resident"].to_numpy(), right["resident"].to_numpy()
    )


def overlap_counts(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Multiply one sparse incidence matrix by the transpose of another, each given as its rows' flattened shingles."""
    shape = len(left_sizes), len(right_sizes)
    vocabulary, columns = np.unique(np.concatenate([left, right]), return_inverse=True)
    matrices = (
        _CscMatrix(columns[: len(left)], left_sizes, len(vocabulary)),
        _CscMatrix(columns[len(left) :], right_sizes, len(vocabulary)),
    )
    product_counts = matrices[0].counts * matrices[1].counts
    is_dense = product_counts * DENSE_THRESHOLD > shape[0] * shape[1]
    dense_cols = np.flatnonzero(is_dense)
    sparse_cols = np.flatnonzero(~is_dense & (product_counts > 0))

    overlap = np.zeros(shape, np.int64)
    for batch in batch_slices(product_counts[sparse_cols], PRODUCTS_PER_BATCH):
        entry_cols, left_rows = matrices[0].entries(sparse_cols[batch])
        entry_idx, right_rows = matrices[1].entries(sparse_cols[batch][entry_cols])
        overlap += np.bincount(
            left_rows[entry_idx] * shape[1] + right_rows, minlength=overlap.size
        ).reshape(shape)
    for start in range(0, len(dense_cols), PANEL_COLUMNS):
        left_panel, right_panel = (
            matrix.panel(dense_cols[start : start + PANEL_COLUMNS])
            for matrix in matrices
        )
        overlap += (left_panel.T @ right_panel).astype(np.int64)
    return overlap


class _CscMatrix:
    """An incidence matrix in compressed sparse column (CSC) format."""

    def __init__(self, columns: np.ndarray, row_sizes: np.ndarray, width: int):
        self.height = len(row_sizes)
        self.rows = parent_indices(row_sizes)[np.argsort(columns)]
        self.counts = np.bincount(columns, minlength=width)
        self.starts = lengths_to_offsets(self.counts)

    def entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``columns`` and the row index of each nonzero entry in those columns."""
        return (
            parent_indices(self.counts[columns]),
            self.rows[concat_ranges(self.starts[columns], self.counts[columns])],
        )

    def panel(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as the rows of a dense matrix."""
        dense = np.zeros((len(columns), self.height), np.float32)
        dense[self.entries(columns)] = 1
        return dense
