"""Shared helpers for similarity joins: split candidate groups into bounded tasks and cluster links into components.

A large group of near-duplicates has a quadratic number of links, so links are aggregated within each task and never
materialized as rows. For each record, a task emits its link count and the lowest id reachable through those links. When
only the components are needed, :func:`find_components` also skips comparisons between records it has already connected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from txrisk.operators.rings import find_connected_components
from txrisk.operators.skew import salted_join
from txrisk.schemas import LONG, build_schema
from txrisk.session import materialize

LINK_SUMMARY_SCHEMA = build_schema(id=LONG, n_links=LONG, root=LONG)
# Up to this many blocks, comparing all of a group's tiles in one pass is cheaper than two passes. Results are unaffected.
SMALL_GROUP_BLOCKS = 8


def assign_tiles(df: DataFrame, group_cols: Sequence[str], load: Column) -> DataFrame:
    """Hash each group into blocks with a total ``load`` of about 1, and replicate each row to its block's tiles.

    A tile is a pair of blocks, ``low`` and ``high``. Any two records in a group are compared in exactly one tile, and
    a group that fits in one block is not replicated. ``df`` is read more than once.
    """
    return _replicate_to_tiles(
        _assign_blocks(df, group_cols, load), sequence(lit(0), col("blocks") - 1)
    )


def find_components(
    df: DataFrame,
    group_cols: Sequence[str],
    load: Column,
    link_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``component_id`` of each linked ``id``, exactly as if all :func:`assign_tiles` tiles were compared.

    ``link_fn`` maps tiles to the output of :func:`link_tiles`. In a large group, the first pass compares each block
    only with itself and its two neighbours in a ring, which connects near-duplicates in linear time. The second pass
    compares only the records still outside their group's largest component against all other records.
    """
    blocked = _assign_blocks(df, group_cols, load)
    is_large = col("blocks") > SMALL_GROUP_BLOCKS
    ring_blocks = array(
        *(pmod(col("block") + offset, col("blocks")) for offset in (-1, 0, 1))
    )
    paired_blocks = when(is_large, ring_blocks).otherwise(
        sequence(lit(0), col("blocks") - 1)
    )
    components = _components_from_links(
        link_fn(_replicate_to_tiles(blocked, paired_blocks))
    )

    large = blocked.filter(is_large).select(*df.columns)
    if large.isEmpty():
        return components
    labeled = materialize(
        large.join(components, "id", "left").withColumn(
            "component_id", coalesce("component_id", "id")
        )
    )
    remaining_tiles = _tiles_outside_largest_component(labeled, group_cols, load)
    if remaining_tiles.isEmpty():
        return components
    return _components_from_links(
        link_fn(remaining_tiles).select("id", "root").union(components)
    )


def link_tiles(
    tiles: DataFrame,
    group_cols: Sequence[str],
    compare_fn: Callable[[pa.Table, pa.Table], np.ndarray],
) -> DataFrame:
    """Summarize the links in each tile. ``compare_fn`` returns a boolean match matrix for the tile's two blocks.

    Each record must have an ``id`` and a ``copies`` count of the exact duplicates it represents.
    """

    def summarize_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids, copies, block, low, high = (
            tile[name].to_numpy() for name in ("id", "copies", "block", "low", "high")
        )
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        matches = (
            compare_fn(tile.take(left), tile.take(right))
            if len(left) and len(right)
            else np.zeros((0, 0), bool)
        )
        rows, columns = np.nonzero(
            np.triu(matches, 1) if low[0] == high[0] else matches
        )
        src, dst = left[rows], right[columns]
        n_links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
            dst, copies[src], len(ids)
        )
        roots = ids[_union_find_roots(len(ids), src, dst)]
        return pa.table(
            {"id": ids, "n_links": n_links.astype(np.int64), "root": roots}
        ).filter(n_links > 0)

    # Repartition explicitly, or Spark would reuse an earlier partitioning by group and run a large group in one task.
    tile_cols = [*group_cols, "low", "high"]
    return (
        tiles.repartition(*tile_cols)
        .groupBy(*tile_cols)
        .applyInArrow(summarize_tile, LINK_SUMMARY_SCHEMA)
    )


def with_clusters(
    df: DataFrame,
    key_cols: Sequence[str],
    deduped: DataFrame,
    links: DataFrame,
    id_col: str,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to ``df``, in which exact duplicates share the same ``key_cols``.

    ``deduped`` holds the lowest ``id`` and the number of ``copies`` for each key eligible for linking, and ``links``
    is the output of :func:`link_tiles` for those ids. Any other row forms a singleton component.
    """
    links = materialize(links)
    counts = deduped.join(
        links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
    )
    counts = counts.select(
        *key_cols,
        "id",
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    return with_components(
        df, key_cols, counts, _components_from_links(links), id_col
    ).fillna({"n_links": 0})


def with_components(
    df: DataFrame,
    key_cols: Sequence[str],
    deduped: DataFrame,
    components: DataFrame,
    id_col: str,
) -> DataFrame:
    """Add ``component_id``, ``kept`` and the extra columns of ``deduped``, given the ``components`` of its ids."""
    lookup = deduped.join(components, "id", "left").withColumn(
        "component_id", coalesce("component_id", "id")
    )
    labeled = salted_join(df, lookup.drop("id"), key_cols, "left")
    labeled = labeled.withColumn("component_id", coalesce("component_id", id_col))
    return labeled.withColumn("kept", col(id_col) == col("component_id"))


def _assign_blocks(df: DataFrame, group_cols: Sequence[str], load: Column) -> DataFrame:
    """Add each record's ``block`` and the number of ``blocks`` in its group."""
    # Sum as decimals: unlike a sum of doubles, the result is deterministic regardless of evaluation order.
    num_blocks = ceil(F.sum(load.cast("decimal(11, 10)"))).cast("long")
    block_counts = (
        df.groupBy(*group_cols).agg(num_blocks.alias("blocks")).filter("blocks > 1")
    )
    joined = salted_join(df, block_counts, group_cols, "left").fillna({"blocks": 1})
    return joined.withColumn("block", pmod(xxhash64("id"), col("blocks")))


def _replicate_to_tiles(blocked: DataFrame, paired_blocks: Column) -> DataFrame:
    """Replicate each record to the tiles that pair its block with each of ``paired_blocks``."""
    tile_exprs = {"low": least("block", "other"), "high": greatest("block", "other")}
    return (
        blocked.withColumn("other", explode(paired_blocks))
        .withColumns(tile_exprs)
        .drop("blocks", "other")
    )


def _tiles_outside_largest_component(
    labeled: DataFrame, group_cols: Sequence[str], load: Column
) -> DataFrame:
    """Tile all pairs in a group except those within its largest component (``core``), which takes the last blocks."""
    component_loads = labeled.groupBy(*group_cols, "component_id").agg(
        F.sum(load).alias("load")
    )
    group_stats = component_loads.groupBy(*group_cols).agg(
        count("*").alias("components"),
        F.max(struct("load", "component_id"))["component_id"].alias("core"),
        ceil(F.max("load")).alias("core_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("loose_blocks"),
    )
    joined = salted_join(
        labeled,
        materialize(group_stats.filter("components > 1").drop("components")),
        group_cols,
    )
    in_core = col("component_id") == col("core")
    n_core = col("core_blocks")
    n_noncore = col("loose_blocks")
    block = when(in_core, n_noncore + pmod(xxhash64("id"), n_core)).otherwise(
        pmod(xxhash64("id"), n_noncore)
    )
    paired_blocks = sequence(
        lit(0), when(in_core, n_noncore).otherwise(n_noncore + n_core) - 1
    )
    tiles = _replicate_to_tiles(joined.withColumn("block", block), paired_blocks)
    return tiles.drop("component_id", "core", "core_blocks", "loose_blocks")


def _components_from_links(links: DataFrame) -> DataFrame:
    edges = links.filter("id != root").select(
        col("id").alias("high"), col("root").alias("low")
    )
    return find_connected_components(edges).toDF("id", "component_id")


def _union_find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's component, using vectorized union-find with path compression."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
