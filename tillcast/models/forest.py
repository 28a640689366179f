"""Array representation of boosted trees for vectorized batch inference.

Spark ML builds and unpacks a vector per row, which costs several times more than tree traversal.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillcast.sources import files
from tillcast.workspace import make_scratch_path


@dataclass(frozen=True)
class _Tree:
    """A decision tree stored as flat arrays, where node `n` occupies slots `2n` and `2n + 1`.

    In `children`, these hold the slots of the right and left child. A leaf points to itself.
    """

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    outputs: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: pa.Table, weight: float) -> "_Tree":
        features, thresholds, outputs, *child_ids = (
            column.to_numpy() for column in nodes.columns
        )
        child_pairs = np.column_stack(child_ids)
        depth, level = 0, child_pairs[:1]
        while len(level := child_pairs[level[level >= 0]]):
            depth += 1
        children = (
            2
            * np.where(
                child_pairs < 0, np.arange(len(child_pairs))[:, None], child_pairs
            ).ravel()
        )
        split_arrays = features.clip(0).repeat(2), thresholds.repeat(2)
        return cls(*split_arrays, children, weight * outputs, depth)

    def output(self, values: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        slots = np.zeros(1, np.intp)
        for _ in range(self.depth):
            feature_values = values.take(
                row_offsets + self.features.take(slots, mode="clip"), mode="clip"
            )
            goes_left = feature_values <= self.thresholds.take(slots, mode="clip")
            slots = self.children.take(slots + goes_left, mode="clip")
        return np.broadcast_to(self.outputs.take(slots >> 1), row_offsets.shape)


@dataclass(frozen=True)
class Forest:
    """The trees of a `GBTRegressionModel`, evaluated on one array of doubles per row."""

    trees: list[_Tree]

    @classmethod
    def of(cls, spark: SparkSession, model: GBTRegressionModel) -> "Forest":
        """Convert `model` via a temporary save, since only saved models expose their nodes."""
        folder = make_scratch_path(spark, "trees")
        try:
            model.write().save(folder)
            return cls.read(spark, folder, model.treeWeights)
        finally:
            files.remove_folder(spark, folder)

    @classmethod
    def read(cls, spark: SparkSession, folder: str, weights: list[float]) -> "Forest":
        """Read the trees that Spark ML saved in `folder`, given the model's `treeWeights`."""
        nodes_df = spark.read.parquet(files.escape_glob(f"{folder}/data")).select(
            "treeID", "nodeData.*"
        )
        threshold = F.get("split.leftCategoriesOrThreshold", 0)
        node_cols = (
            "split.featureIndex",
            threshold,
            "prediction",
            "rightChild",
            "leftChild",
        )
        nodes = nodes_df.select("treeID", "id", *node_cols).toArrow()
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        bounds = np.searchsorted(
            nodes["treeID"].to_numpy(), np.arange(len(weights) + 1)
        )
        nodes = nodes.drop_columns(["treeID", "id"])
        return cls(
            [
                _Tree.of(nodes[bounds[n] : bounds[n + 1]], w)
                for n, w in enumerate(weights)
            ]
        )

    def steps(self, rows: pa.Array) -> Iterator[np.ndarray]:
        """Yield each tree's contribution to the predictions for `rows`. Runs on executors."""
        values = rows.flatten().fill_null(0).to_numpy()
        offsets = rows.offsets.to_numpy()
        row_offsets = (offsets[:-1] - offsets[0]).astype(np.intp)
        return (tree.output(values, row_offsets) for tree in self.trees)

    def output(self, features: Column) -> Column:
        """Return the sum of all tree predictions."""

        @F.arrow_udf("double")
        def predict_batch(rows: pa.Array) -> pa.Array:
            return pa.array(sum(self.steps(rows)))

        return predict_batch(features)

    def output_with_table(
        self,
        keyed_features: Column,
        keys: np.ndarray,
        lookup_table: np.ndarray,
        feature_indices: list[int],
    ) -> Column:
        """Compute `output` using a lookup table for features shared by many rows.

        `keyed_features` is an array of one of the sorted `keys` followed by the features at
        `feature_indices`. The remaining features come from that key's row in `lookup_table`, which
        avoids serializing them with every row.
        """

        @F.arrow_udf("double")
        def predict_batch(rows: pa.Array) -> pa.Array:
            inputs = (
                rows.flatten()
                .fill_null(0)
                .to_numpy()
                .reshape(len(rows), len(feature_indices) + 1)
            )
            values = lookup_table.take(np.searchsorted(keys, inputs[:, 0]), axis=0)
            values[:, feature_indices] = inputs[:, 1:]
            row_offsets = np.arange(len(rows)) * lookup_table.shape[1]
            return pa.array(
                sum(tree.output(values, row_offsets) for tree in self.trees)
            )

        return predict_batch(keyed_features)
