"""Squared-error gradient boosting on blocks of examples, for histories too large for Spark ML.

Training follows `GBTRegressor` semantics and returns the same model type. Each tree level is one
Spark job, whose tasks build histograms of weights and residuals by node, feature and bin. Only the
smaller child of a split is aggregated; its sibling's histogram is derived by subtraction from the
parent's. The driver collects the histograms, whose size depends on the settings and not on the row
count. Executors cache the blocks with the current tree's residuals, and recompute lost partitions
from the last checkpoint table.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.blocks import (
    BLOCK_SCHEMA,
    BLOCK_WRITE_OPTIONS,
    TARGET_UNIT,
    Binning,
    Block,
    with_shared_days,
)
from tillcast.models.histograms import (
    Sample,
    compute_residuals,
    sample_block,
    build_node_masks,
    sum_by_bin,
)
from tillcast.sources import files
from tillcast.workspace import Scratch, make_scratch_path, create_small_dataframe

# Checkpoint the residuals to a table after this many trees to truncate their lineage.
TREES_PER_TABLE = 16

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


@dataclass
class _Node:
    """A tree node. `allows` is a feature-by-bin mask of the values that can reach it."""

    allows: np.ndarray
    weight: int
    total: int
    feature: int = -1
    cut: int = -1
    gain: float = 0.0
    children: tuple["_Node", ...] = ()

    @property
    def mean(self) -> float:
        return self.total / max(self.weight, 1)

    def walk(self) -> Iterator["_Node"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def split(self, histogram: np.ndarray, features: np.ndarray) -> None:
        """Apply the split among `features` with the largest variance reduction, if positive."""
        left_weights, left_totals = histogram[:, features].cumsum(axis=2)
        right_weights = self.weight - left_weights
        right_totals = self.total - left_totals
        mean_diffs = left_totals / np.maximum(
            left_weights, 1
        ) - right_totals / np.maximum(right_weights, 1)
        gains = (mean_diffs / max(self.weight, 1)) ** 2 * left_weights * right_weights
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] > 0:
            self.feature, self.cut, self.gain = (
                int(features[best[0]]),
                int(best[1]),
                gains[best],
            )
            left = _Node(
                self.allows.copy(), int(left_weights[best]), int(left_totals[best])
            )
            right = _Node(
                self.allows.copy(), int(right_weights[best]), int(right_totals[best])
            )
            left.allows[self.feature, self.cut + 1 :] = False
            right.allows[self.feature, : self.cut + 1] = False
            self.children = left, right


def boost(
    blocks: DataFrame, binning: Binning, regressor: GBTRegressor, scratch: Scratch
) -> tuple[GBTRegressionModel, float, float]:
    """Fit gradient-boosted trees to `blocks` using the settings of `regressor`.

    `blocks` is a table in `scratch` that may be released during training, so it cannot be reused.
    Returns the model and the RMSE over individual reports before and after boosting.
    """
    spark, trees = blocks.sparkSession, []
    seed = regressor.getSeed() % 2**64
    subsampling_rate = regressor.getSubsamplingRate()

    def sample_and_persist(block_rdd: RDD[Block], tree_id: int) -> RDD[Sample]:
        # At any other storage level, executors would decompress the blocks on every pass.
        samples = block_rdd.map(
            lambda block: sample_block(block, subsampling_rate, (seed, tree_id))
        )
        return samples.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    loaded_blocks = _load_blocks(blocks)
    previous_samples = current_samples = sample_and_persist(loaded_blocks, 0)
    try:
        residual_blocks = current_samples.keys()
        initial_rmse = _compute_rmse(residual_blocks)
        for tree_id in range(regressor.getMaxIter()):
            if tree_id and tree_id % TREES_PER_TABLE == 0:
                checkpoint = spark.createDataFrame(
                    residual_blocks.map(Block.as_row), BLOCK_SCHEMA
                )
                stale_blocks, blocks = blocks, scratch.store(
                    checkpoint, **BLOCK_WRITE_OPTIONS
                )
                scratch.release(stale_blocks)
                loaded_blocks.cleanShuffleDependencies()
                residual_blocks = loaded_blocks = _load_blocks(blocks)
            if tree_id:
                previous_samples, current_samples = current_samples, sample_and_persist(
                    residual_blocks, tree_id
                )
            trees.append(
                _grow_tree(current_samples, binning, regressor, (seed, tree_id))
            )
            if tree_id:
                previous_samples.unpersist()
            learning_rate = 2 * regressor.getStepSize() if tree_id else 1
            residual_blocks = _update_residuals(
                current_samples.keys(), binning, trees[-1], learning_rate
            )
        final_rmse = _compute_rmse(residual_blocks)
    finally:
        previous_samples.unpersist()
        current_samples.unpersist()
        loaded_blocks.cleanShuffleDependencies()
    return _to_spark_model(spark, trees, binning, regressor), initial_rmse, final_rmse


def _load_blocks(blocks: DataFrame) -> RDD[Block]:
    """Load blocks balanced across cores, because every tree level waits for its slowest task."""
    num_partitions = blocks.sparkSession.sparkContext.defaultParallelism
    return (
        blocks.repartition(num_partitions)
        .rdd.map(Block.of_row)
        .mapPartitions(with_shared_days)
    )


def _grow_tree(
    samples: RDD[Sample],
    binning: Binning,
    regressor: GBTRegressor,
    seed: tuple[int, int],
) -> _Node:
    rng = np.random.default_rng(seed)
    feature_count = len(binning.edges)
    subset_size = math.ceil(float(regressor.getFeatureSubsetStrategy()) * feature_count)

    def compute_histograms(masks: list[np.ndarray]) -> np.ndarray:
        return sum_by_bin(samples, binning, masks)

    root_mask = np.ones(binning.shape, bool)
    (histogram,) = compute_histograms([root_mask])
    root = _Node(root_mask, *histogram[:, 0].sum(axis=1).tolist())
    level = [(root, histogram)]
    for depth in range(1, regressor.getMaxDepth() + 1):
        splits = []
        for node, histogram in level:
            node.split(histogram, np.sort(rng.permutation(feature_count)[:subset_size]))
            if node.children:
                splits.append(
                    (*sorted(node.children, key=lambda child: child.weight), histogram)
                )
        if not splits or depth == regressor.getMaxDepth():
            break
        level = []
        for (smaller, larger, histogram), child_histogram in zip(
            splits, compute_histograms([s[0].allows for s in splits])
        ):
            level += [(smaller, child_histogram), (larger, histogram - child_histogram)]
    return root


def _update_residuals(
    blocks: RDD[Block], binning: Binning, tree: _Node, learning_rate: float
) -> RDD[Block]:
    """Subtract the tree's predictions, scaled by `learning_rate`, from each block's residuals."""
    leaves = [node for node in tree.walk() if not node.children]
    masks = build_node_masks([leaf.allows for leaf in leaves])
    leaf_updates = np.rint([learning_rate * leaf.mean for leaf in leaves]).astype(
        np.int32
    )
    broadcast = blocks.context.broadcast((binning, masks, leaf_updates))
    return blocks.map(
        lambda block: replace(
            block, residuals=compute_residuals(block, *broadcast.value)
        )
    )


def _compute_rmse(blocks: RDD[Block]) -> float:
    def sum_squares(block: Block) -> np.ndarray:
        weights = block.weights.astype(float)
        squared_error = (
            weights * block.residuals * block.residuals
        ).sum() + block.scatter
        return np.array([squared_error, weights.sum()])

    squared_error, total_weight = blocks.map(sum_squares).sum()
    return TARGET_UNIT * math.sqrt(squared_error / total_weight)


def _to_spark_model(
    spark: SparkSession, trees: list[_Node], binning: Binning, regressor: GBTRegressor
) -> GBTRegressionModel:
    """Write the trees in Spark ML's persistence format and load them back as a model."""

    def build_metadata(class_name: str, uid: str, **overrides: object) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": uid,
            "timestamp": 0,
        }
        defaults = {
            "sparkVersion": spark.version,
            "paramMap": {},
            "defaultParamMap": {},
        }
        return json.dumps(header | defaults | overrides)

    model_metadata = build_metadata(
        "GBTRegressionModel",
        regressor.uid,
        paramMap={
            param.name: value for param, value in regressor.extractParamMap().items()
        },
        numFeatures=len(binning.edges),
        numTrees=len(trees),
    )
    tree_records = [
        {
            "treeID": tree_id,
            "metadata": build_metadata(
                "DecisionTreeRegressionModel", f"{regressor.uid}_{tree_id}"
            ),
            "weights": regressor.getStepSize() if tree_id else 1.0,
        }
        for tree_id in range(len(trees))
    ]
    # After the first tree, Spark ML's trees predict the gradient, which is twice the residual.
    nodes = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, tree in enumerate(trees)
        for node in _node_records(
            tree, binning, 2 * TARGET_UNIT if tree_id else TARGET_UNIT
        )
    ]
    model_path = make_scratch_path(spark, "trees")
    try:
        create_small_dataframe(
            spark, [{"value": model_metadata}], "value string"
        ).write.text(f"{model_path}/metadata")
        trees_metadata = create_small_dataframe(
            spark, tree_records, "treeID int, metadata string, weights double"
        )
        trees_metadata.write.parquet(f"{model_path}/treesMetadata")
        create_small_dataframe(spark, nodes, _NODE_SCHEMA).write.parquet(
            f"{model_path}/data"
        )
        return GBTRegressionModel.load(model_path)
    finally:
        files.remove_folder(spark, model_path)


def _node_records(tree: _Node, binning: Binning, unit: float) -> Iterator[dict]:
    """Yield a Spark ML record for each node of the tree.

    Impurity is set to 0 because neither predictions nor feature importances use it.
    """
    node_ids = {id(node): i for i, node in enumerate(tree.walk())}
    for node in tree.walk():
        left, right = [node_ids[id(child)] for child in node.children] or (-1, -1)
        mean = node.mean * unit
        has_children = bool(node.children)
        yield {
            "id": node_ids[id(node)],
            "prediction": mean,
            "impurity": 0.0,
            "impurityStats": [
                float(node.weight),
                node.weight * mean,
                node.weight * mean**2,
            ],
            "rawCount": node.weight,
            "gain": node.gain * unit**2 if has_children else -1.0,
            "leftChild": left,
            "rightChild": right,
            "split": {
                "featureIndex": node.feature,
                "leftCategoriesOrThreshold": (
                    [binning.edges[node.feature][node.cut]] if has_children else []
                ),
                "numCategories": -1,
            },
        }
