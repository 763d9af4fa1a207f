"""Find near-duplicate embeddings with collision-counting LSH over sorted one-dimensional projections.

Each random projection is sorted, and every query vector searches a window centred on its own projected value. Similar
vectors collide in many windows and dissimilar ones in few, so only pairs with a minimum collision count are verified,
as in Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015). That minimum is calibrated to the target recall.

A window covers a fixed fraction of all vectors, which alone would make the search quadratic. Large label groups are
therefore first partitioned into cells by random hyperplanes, and windows are searched within each cell. Each such
partitioning (a ``cut``) is one LSH hash table, and the number of tables is derived from the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    exists,
    forall,
    greatest,
    lit,
    log1p,
    log2,
    posexplode,
    size,
    when,
)

from txrisk.llm.arrays import list_array, lengths_to_offsets
from txrisk.llm.corpus import deduplicate_by_id
from txrisk.llm.tiles import link_tiles, assign_tiles, with_clusters
from txrisk.operators.skew import salted_join
from txrisk.session import materialize

CELL_KEYS = ("label", "dimension", "cut", "code")


@dataclass(frozen=True)
class LshSearch:
    """LSH search that finds pairs at or above the cosine ``threshold`` with probability at least ``recall``.

    The false-negative budget is split evenly between partitioning into cells of about ``cell_rows`` vectors and
    collision counting. A window's half-width is ``reach`` times the distance of a pair exactly at the threshold.
    """

    threshold: float = 0.93
    recall: float = 0.998
    projections: int = 64
    reach: float = 0.55
    cell_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold and the recall must lie strictly between 0 and 1"
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff within the false-negative budget, from the binomial CDF at the threshold."""
        prob = math.erf(self.reach / math.sqrt(2))
        trials = self.projections
        pmf = [
            math.comb(trials, hits) * prob**hits * (1 - prob) ** (trials - hits)
            for hits in range(trials)
        ]
        return int(np.searchsorted(np.cumsum(pmf), (1 - self.recall) / 2, "right"))

    def layout(self, row_count: Column) -> dict[str, Column]:
        """Return the hyperplanes per table (``planes``) and the number of tables (``cuts``) for the target recall."""
        num_planes = greatest(ceil(log2(row_count / self.cell_rows)), lit(0))
        p_same_cell = F.pow(lit(1 - math.acos(self.threshold) / math.pi), num_planes)
        num_tables = when(
            num_planes > 0, ceil(math.log((1 - self.recall) / 2) / log1p(-p_same_cell))
        ).otherwise(1)
        return {"planes": num_planes, "cuts": num_tables}

    def cell_codes(
        self, embeddings: pa.Array, num_planes: pa.Array, num_tables: pa.Array
    ) -> pa.Array:
        """Compute each vector's hash code in each table, with one sign bit per hyperplane."""
        shapes = np.column_stack([embeddings.value_lengths(), num_planes, num_tables])
        offsets = lengths_to_offsets(shapes[:, 2])
        codes = np.zeros(offsets[-1], np.int64)
        for shape in np.unique(shapes, axis=0):
            rows = np.flatnonzero((shapes == shape).all(axis=1))
            vectors = _normalize_embeddings(embeddings.take(rows))
            for table_idx in range(shape[2]):
                normals = np.random.default_rng(
                    [self.seed, 1 + table_idx]
                ).standard_normal(shape[:2])
                codes[offsets[rows] + table_idx] = (vectors @ normals > 0) @ (
                    1 << np.arange(shape[1])
                )
        return list_array(shapes[:, 2], codes)

    def close_pairs(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Return a mask of similar left/right pairs, skipping pairs that already shared a cell in an earlier table."""
        queries, points = (
            _normalize_embeddings(block["embedding"].combine_chunks())
            for block in (left, right)
        )
        query_codes, point_codes = (
            _to_matrix(block["earlier_codes"].combine_chunks())
            for block in (left, right)
        )
        directions = np.random.default_rng([self.seed, 0]).standard_normal(
            (self.projections, points.shape[1])
        )
        projected = directions @ points.T
        centres = directions @ queries.T
        order = np.argsort(projected, axis=1)
        margins = np.array([[-self.reach], [self.reach]]) * math.sqrt(
            2 - 2 * self.threshold
        )
        projections = zip(
            np.take_along_axis(projected, order, axis=1), centres, strict=True
        )
        windows = np.array(
            [
                np.searchsorted(values, centre + margins)
                for values, centre in projections
            ]
        )

        is_similar = np.zeros((len(queries), len(points)), bool)
        min_collisions = self.min_collisions
        for query_idx, (starts, ends) in enumerate(windows.T.tolist()):
            collisions = np.concatenate(
                [
                    ids[start:end]
                    for ids, start, end in zip(order, starts, ends, strict=True)
                ]
            )
            candidates = np.flatnonzero(
                np.bincount(collisions, minlength=len(points)) >= min_collisions
            )
            candidates = candidates[
                (point_codes[candidates] != query_codes[query_idx]).all(axis=1)
            ]
            is_similar[query_idx, candidates] = (
                points[candidates] @ queries[query_idx] >= self.threshold
            )
        return is_similar


def cluster_by_similarity(
    vectors: DataFrame, search: LshSearch = LshSearch()
) -> DataFrame:
    """Cluster rows with the same ``label`` whose ``embedding`` cosine similarity, in float64, meets the threshold.

    Returns, per ``vec_id``: ``n_links`` (number of directly linked vectors), ``component_id`` (lowest id in its
    connected component) and ``kept`` (whether it has that id). Pairs below the threshold are never linked, and
    identical vectors always are. A row is never linked if its label is null, or if its vector is null, empty, all zero
    or contains a null or non-finite value. Vectors of different dimensions are not compared.
    """
    df = deduplicate_by_id(
        vectors.select(col("vec_id").cast("long"), "label", "embedding"),
        "vec_id",
        "embedding",
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    unique_df = materialize(
        df.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
        .withColumn("dimension", size("embedding"))
    )
    layouts = (
        unique_df.groupBy("label", "dimension")
        .count()
        .withColumns(search.layout(col("count")))
        .drop("count")
    )

    @arrow_udf("array<long>")
    def hash_udf(
        embeddings: pa.Array, num_planes: pa.Array, num_tables: pa.Array
    ) -> pa.Array:
        return search.cell_codes(embeddings, num_planes, num_tables)

    joined = salted_join(unique_df, layouts, ["label", "dimension"])
    hashed = materialize(
        joined.select(
            *unique_df.columns, hash_udf("embedding", "planes", "cuts").alias("codes")
        )
    )
    members = (
        hashed.select("*", posexplode("codes").alias("cut", "code"))
        .withColumn("earlier_codes", F.slice("codes", 1, col("cut")))
        .drop("codes")
    )
    edges = link_tiles(
        assign_tiles(members, CELL_KEYS, lit(0.5 / search.cell_rows)),
        CELL_KEYS,
        search.close_pairs,
    )
    clustered = with_clusters(df, ["label", "embedding"], unique_df, edges, "vec_id")
    return clustered.drop("label", "embedding")


def _to_matrix(lists: pa.Array) -> np.ndarray:
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize each vector, scaling by its largest absolute value first to avoid overflow and underflow."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
