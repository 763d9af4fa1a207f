"""Boosted-tree models stored as table rows, with vectorized inference on feature batches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from txrisk.schemas import MODEL_INPUT

FEATURE_COUNT = len(MODEL_INPUT)

# A model is serialized to every executor, so its size is checked first. This limit allows about 100 MB.
MAX_NODES = 3_000_000
# Up to this depth and with at least this many rows, evaluating every node column-wise is faster than per-row traversal.
SHALLOW_DEPTH = 6
LARGE_BATCH_ROWS = 2_000


class ModelTooLargeError(ValueError):
    """Raised when the trees to be served are too large to serialize with a task."""


class Tree(NamedTuple):
    """A complete binary tree: node ``i`` leads to ``2i + 1`` if its feature is below its threshold, else ``2i + 2``."""

    split_features: Sequence[int | None]
    thresholds: Sequence[float | None]
    leaf_values: Sequence[float | None]


class TreeEnsemble:
    """An ensemble of trees whose leaf values sum to the log-odds of fraud."""

    def __init__(self, trees: Sequence[Tree]):
        self._walks = [_FlatTree(tree) for tree in trees]
        self.nodes = sum(sum(map(len, tree)) + 1 for tree in trees)

    @classmethod
    def load(cls, trees: DataFrame, version: str) -> TreeEnsemble:
        """Load one version from a table of trees. An unknown version returns an empty model that always predicts NaN."""
        version_trees = trees.filter(col("model_version") == version)
        num_nodes = (
            version_trees.agg(
                F.sum(sum(size(name) for name in Tree._fields) + 1)
            ).first()[0]
            or 0
        )
        if num_nodes > MAX_NODES:
            raise ModelTooLargeError(
                f"model {version} has {num_nodes} entries, and at most {MAX_NODES} can be served"
            )
        rows = sorted(
            version_trees.select("tree_id", *Tree._fields).collect(),
            key=lambda row: row.tree_id,
        )
        return cls([Tree(*row[1:]) for row in rows])

    def __len__(self) -> int:
        return len(self._walks)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's fraud probability, or NaN if it has a non-finite feature or reaches an invalid node."""
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-self.log_odds(features)))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return each row's summed leaf values, which :meth:`predict` converts to a probability."""
        columns = np.ascontiguousarray(np.transpose(features), dtype=float)
        is_scorable = np.isfinite(features).all(axis=1) & bool(self._walks)
        log_odds = np.where(is_scorable, 0.0, np.nan)
        for tree in self._walks:
            log_odds += tree.leaves(columns)
        return log_odds


class _FlatTree:
    """A tree stored as arrays indexed by node. Leaves and invalid nodes point to themselves."""

    def __init__(self, tree: Tree):
        num_splits = len(tree.thresholds)
        self._depth = num_splits.bit_length()
        self._left = np.arange(2 * num_splits + 1)
        self._feature = np.zeros_like(self._left)
        self._threshold = np.full(len(self._left), np.nan)
        self._value = np.full(len(self._left), np.nan)
        for node, (feature, threshold) in enumerate(
            zip(tree.split_features, tree.thresholds, strict=False)
        ):
            if (
                feature in range(FEATURE_COUNT)
                and threshold is not None
                and not math.isnan(threshold)
            ):
                self._left[node], self._feature[node], self._threshold[node] = (
                    2 * node + 1,
                    feature,
                    threshold,
                )
        for leaf, value in enumerate(tree.leaf_values[: num_splits + 1]):
            if value is not None and math.isfinite(value):
                self._value[num_splits + leaf] = value

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row. ``columns`` has shape ``(n_features, n_rows)``."""
        use_columnar = (
            self._depth <= SHALLOW_DEPTH and columns.shape[1] >= LARGE_BATCH_ROWS
        )
        return self._value.take(
            self._ends_below(0, columns) if use_columnar else self._walked(columns)
        )

    def _ends_below(self, node: int, columns: np.ndarray) -> np.ndarray | np.int8:
        if self._left[node] == node:
            return np.int8(node)
        left = self._ends_below(2 * node + 1, columns)
        right = self._ends_below(2 * node + 2, columns)
        return left + (columns[self._feature[node]] >= self._threshold[node]).view(
            np.int8
        ) * (right - left)

    def _walked(self, columns: np.ndarray) -> np.ndarray:
        row_indices = np.arange(columns.shape[1])
        node = np.zeros_like(row_indices)
        column_offsets = self._feature * len(row_indices)
        for _ in range(self._depth):
            goes_right = columns.take(
                column_offsets.take(node) + row_indices
            ) >= self._threshold.take(node)
            node = self._left.take(node) + goes_right
        return node
