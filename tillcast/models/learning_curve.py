"""Learning curves: the error of a saved forecaster after each boosting iteration."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.batches import Batches
from tillcast.functions.metrics import rmse, rmspe
from tillcast.functions.retail import from_target, to_target
from tillcast.models.forecaster import Forecaster
from tillcast.models.forest import Forest
from tillcast.operators.joins import join_lookup
from tillcast.sources import files
from tillcast.sources.outputs import Version


def compute_staged_rmse(
    model: Forecaster, reports: DataFrame, stores: DataFrame
) -> list[float]:
    """Compute the RMSE on the target after each tree, in one pass over `reports`."""
    label = to_target(F.col("sales_amount")) - F.col("start")
    if model.forest is not None:
        labelled_df = _build_feature_arrays(model, reports, stores).select(
            "features", label.alias("label")
        )
        return _compute_batch_errors(model.forest, labelled_df)
    examples_df = _build_feature_vectors(model, reports, stores).withColumns(
        {"label": label, "weight": F.lit(1.0)}
    )
    return [
        mse**0.5 for mse in model.trees.evaluateEachIteration(examples_df, "squared")
    ]


def compute_staged_errors(
    model: Forecaster, model_version: Version, reports: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute `test_error` and `rmspe` on `reports` for each `tree_count`.

    This explodes to one row per report and tree, so use it on a test period, not the full history.
    """
    staged_df = _compute_staged_outputs(model, model_version, reports, stores)
    actual = F.col("sales_amount")
    prediction = F.col("start") + F.col("so_far")
    return staged_df.groupBy((F.col("tree") + 1).alias("tree_count")).agg(
        rmse(to_target(actual), prediction).alias("test_error"),
        rmspe(actual, from_target(prediction)).alias("rmspe"),
    )


def _compute_batch_errors(forest: Forest, examples_df: DataFrame) -> list[float]:
    def sum_squared_errors(batches: Batches) -> Batches:
        for batch in batches:
            labels, staged_predictions = batch["label"].to_numpy(), accumulate(
                forest.steps(batch["features"])
            )
            sse = [
                np.square(labels - predictions).sum()
                for predictions in staged_predictions
            ]
            row_counts = [len(batch)] * len(sse)
            yield pa.record_batch(
                {"tree": range(len(sse)), "squares": sse, "rows": row_counts}
            )

    sse_df = examples_df.mapInArrow(
        sum_squared_errors, "tree long, squares double, rows long"
    )
    errors_df = sse_df.groupBy("tree").agg(F.sqrt(F.sum("squares") / F.sum("rows")))
    return [error for _, error in sorted(errors_df.collect())]


def _compute_staged_outputs(
    model: Forecaster, model_version: Version, reports: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute `so_far`, the cumulative tree output excluding `start`, per report and `tree`."""
    if (forest := model.forest) is not None:

        @F.arrow_udf("array<double>")
        def predict_staged(rows: pa.Array) -> pa.Array:
            cumulative_output = np.column_stack(list(accumulate(forest.steps(rows))))
            offsets = np.arange(len(rows) + 1) * len(forest.trees)
            return pa.ListArray.from_arrays(offsets, cumulative_output.ravel())

        exploded_outputs = F.posexplode(predict_staged("features")).alias(
            "tree", "so_far"
        )
        return _build_feature_arrays(model, reports, stores).select(
            "sales_amount", "start", exploded_outputs
        )

    leaf_model = model.trees.copy().setLeafCol("leaves")
    exploded_leaves = F.posexplode(vector_to_array("leaves")).alias("tree", "leaf")
    scored_df = leaf_model.transform(_build_feature_vectors(model, reports, stores))
    leaf_indices_df = scored_df.select(
        "row_id", "sales_amount", "start", exploded_leaves
    )
    leaf_values_df = _read_leaf_values(reports.sparkSession, model, model_version)
    joined_df = join_lookup(
        leaf_indices_df,
        leaf_values_df,
        ["tree", "leaf"],
        spread_by="row_id",
        copy_all=False,
    )
    cumulative_output = F.sum("value").over(
        Window.partitionBy("row_id").orderBy("tree")
    )
    return joined_df.withColumn("so_far", cumulative_output)


def _build_feature_arrays(
    model: Forecaster, reports: DataFrame, stores: DataFrame
) -> DataFrame:
    return model.preparation.with_array(
        model.preparation.look_up(reports, stores, "row_id")
    )


def _build_feature_vectors(
    model: Forecaster, reports: DataFrame, stores: DataFrame
) -> DataFrame:
    return model.preparation.vectorize(
        model.preparation.look_up(reports, stores, "row_id")
    )


def _read_leaf_values(
    spark: SparkSession, model: Forecaster, model_version: Version
) -> DataFrame:
    """Read the weighted value of each `tree` and `leaf`. Only saved models expose their nodes."""
    nodes_df = spark.read.parquet(
        files.escape_glob(f"{model_version.folder}/trees/data")
    )
    leaf_index = (
        F.row_number().over(Window.partitionBy("treeID").orderBy("nodeData.id")) - 1
    )
    weight = F.get(F.lit(model.trees.treeWeights), "treeID")
    return nodes_df.filter(F.col("nodeData.leftChild") < 0).select(
        F.col("treeID").alias("tree"),
        leaf_index.cast("double").alias("leaf"),
        (weight * F.col("nodeData.prediction")).alias("value"),
    )
