"""Class-weighted gradient boosting with MLlib.

Boosting scans its input once per level of every tree, several hundred times in total. Tree learners only use the bin
that each feature falls into, so examples are pre-aggregated by label and bin combination. MLlib then trains on these
weighted cells, whose count is bounded by the number of bin combinations regardless of the data size.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, percentile_approx, when

from txrisk.models.trees import Tree
from txrisk.operators.features import model_input_columns
from txrisk.operators.splits import SEED
from txrisk.schemas import MODEL_INPUT
from txrisk.session import materialize, create_scratch_dir

log = logging.getLogger(__name__)

MAX_BINS = 256
CELLS_PER_TASK = 100_000
# Every pass waits for its slowest task, so parallelism ramps up well before a task reaches CELLS_PER_TASK.
EARLY_TASKS = 12
CELLS_PER_EARLY_TASK = 10_000


@dataclass(frozen=True)
class BoostingConfig:
    """Classifier hyperparameters. Fraud examples are weighted by ``fraud_weight`` to offset class imbalance.

    MLlib does not regularize leaf values, so each leaf must hold ``min_leaf_share`` of the weight to limit overfitting.
    """

    trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    fraud_weight: int = 15
    min_leaf_share: float = 0.005
    seed: int = SEED


@dataclass(frozen=True)
class BinnedExamples:
    """Example counts by label and bin combination. A feature's bin ``k`` spans its ``edges[k]`` up to the next edge."""

    cells: DataFrame
    cell_count: int
    edges: list[list[float]]


def bin_examples(examples: DataFrame) -> BinnedExamples:
    """Bin and count complete examples. Each label supplies half of the bin edges, so fraud gets equal resolution."""
    names = MODEL_INPUT.names
    inputs = examples.select(*model_input_columns(), "label")
    probs = expr(
        f"array({', '.join(f'{step / (MAX_BINS // 2)}D' for step in range(1, MAX_BINS // 2))})"
    )
    quantiles = (
        inputs.groupBy("label")
        .agg(*(percentile_approx(name, probs).alias(name) for name in names))
        .collect()
    )
    edges = [
        [
            -math.inf,
            *sorted({0.0, *(edge for row in quantiles for edge in row[name])}),
            math.inf,
        ]
        for name in names
    ]

    bin_cols = [f"{name}_bin" for name in names]
    binned = Bucketizer(
        splitsArray=edges, inputCols=names, outputCols=bin_cols
    ).transform(inputs)
    # Override Bucketizer's metadata, which marks bins as categorical and would make the learner ignore their order.
    ordinal = binned.select(
        *(col(name).alias(name, metadata={"ordered": True}) for name in bin_cols),
        "label",
    )
    cells = materialize(ordinal.groupBy(*bin_cols, "label").count())
    cell_count = cells.count()
    num_partitions = max(
        1 + cell_count // CELLS_PER_TASK,
        min(1 + cell_count // CELLS_PER_EARLY_TASK, EARLY_TASKS),
    )
    partitioned = cells.repartition(num_partitions, *bin_cols).sortWithinPartitions(
        *bin_cols, "label"
    )
    return BinnedExamples(
        VectorAssembler(inputCols=bin_cols, outputCol="features").transform(
            partitioned
        ),
        cell_count,
        edges,
    )


def fit(binned: BinnedExamples, settings: BoostingConfig) -> list[Tree]:
    """Train gradient-boosted trees with log loss and return them with thresholds on the original feature scale."""
    if not binned.cell_count:
        log.warning(
            "there is nothing to learn from, so the model gives even odds for everything"
        )
        return [Tree([], [], [0.0])]
    weight = col("count") * when(col("label") == 1, settings.fraud_weight).otherwise(1)
    classifier = GBTClassifier(
        lossType="logistic",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        minWeightFractionPerNode=settings.min_leaf_share,
        seed=settings.seed,
        maxBins=MAX_BINS,
        weightCol="weight",
    )
    model = classifier.fit(binned.cells.withColumn("weight", weight))
    nodes = _read_nodes_by_tree(binned.cells.sparkSession, model)
    # MLlib's margin is half of the log-odds.
    return [
        _build_complete_tree(nodes[i], 2 * tree_weight, binned.edges)
        for i, tree_weight in enumerate(model.treeWeights)
    ]


def _read_nodes_by_tree(
    spark: SparkSession, model: GBTClassificationModel
) -> dict[int, dict[int, Row]]:
    """Save the model and read back its nodes by tree and node id, since MLlib exposes them only in the saved model."""
    model_path = f"{create_scratch_dir(spark, 'boosting')}/model"
    model.save(model_path)
    nodes: dict[int, dict[int, Row]] = defaultdict(dict)
    for tree_id, node in (
        spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData").collect()
    ):
        nodes[tree_id][node.id] = node
    return nodes


def _build_complete_tree(
    nodes: dict[int, Row], scale: float, edges: list[list[float]]
) -> Tree:
    """Build a complete binary tree in level order, padding shallow leaves with splits that have identical children."""
    features, thresholds, level = [], [], [nodes[0]]
    while any(node.leftChild >= 0 for node in level):
        next_level = []
        for node in level:
            if node.leftChild < 0:
                feature = 0
                threshold = 0.0
                children = (node, node)
            else:
                feature = node.split.featureIndex
                children = (nodes[node.leftChild], nodes[node.rightChild])
                threshold = edges[feature][
                    math.floor(node.split.leftCategoriesOrThreshold[0]) + 1
                ]
            features.append(feature)
            thresholds.append(threshold)
            next_level.extend(children)
        level = next_level
    return Tree(features, thresholds, [scale * node.prediction for node in level])
