"""Sales forecasting model: gradient-boosted trees trained on log sales.

By default the trees fit the target directly. They can only split `store_id` into ranges, so it
takes hundreds of trees to learn each store's sales level. With `store_levels` enabled, boosting is
initialized from each store's mean, and the trees only need to learn day-to-day variation.
"""

import math
import threading
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import MissingModelError, NoTrainingRowsError
from tillcast.functions.numbers import weighted_mean
from tillcast.functions.retail import from_target, to_target
from tillcast.models.blocks import (
    count_reports_by_profile,
    examples_until,
    gathered_examples,
    pack_examples,
)
from tillcast.models.boosting import boost
from tillcast.models.forest import Forest
from tillcast.operators.encoding import CATEGORIES, CategoryCodes, Scaling
from tillcast.operators.features import (
    DATE_FEATURES,
    DAY_FEATURES,
    FULL_FEATURES,
    with_model_features,
)
from tillcast.operators.joins import with_stores
from tillcast.operators.selection import SEED
from tillcast.sizing import with_known_size
from tillcast.sources import files
from tillcast.sources.outputs import Version, new_staging_folder, find_version, publish
from tillcast.workers import configure_workers
from tillcast.workspace import Scratch, cached, materialize

MODEL_TYPE = "boosted_trees"

# Input columns required to forecast a store-day.
DAY_COLUMNS = ("store_id", "sale_date", "promo", "state_holiday", "school_holiday")

# Spark ML stores a few hundred bytes per example and scans all its features at every tree level.
# Above this row count, the training data is packed into blocks for boosting, and the resulting
# model uses batch inference.
MOST_UNPACKED_ROWS = 1_000_000

# Smoothing prior: shrinks each store's level as if it had this many extra days at the global mean.
_PRIOR_DAYS = 3

# Each tree level runs one task per partition, so n partitions hold n * n * _PARTITION_STEP_ROWS
# rows, up to _MAX_PARTITION_ROWS each. Spark samples rows per partition, so the partition count
# must not depend on the cluster size.
_PARTITION_STEP_ROWS = 15_000
_MAX_PARTITION_ROWS = 1_000_000

# A packed fit uses every core, so concurrent fits would only multiply disk usage.
_packed_fit_lock = threading.Lock()

# Takes store-days and their row count, and returns a context manager like `gathered_examples`.
GatherFn = Callable[[DataFrame, int], AbstractContextManager[DataFrame]]


@dataclass(frozen=True)
class ModelSettings:
    """Training hyperparameters. The defaults match the production model."""

    trees: int = 1000
    max_depth: int = 10
    learning_rate: float = 0.05
    row_share: float = 0.8
    column_share: float = 0.8
    seed: int = SEED
    max_bins: int = 64
    store_levels: bool = False
    any_year_easter: bool = False

    def regressor(self) -> GBTRegressor:
        """Build the Spark ML estimator for these settings."""
        return GBTRegressor(
            lossType="squared",
            weightCol="weight",
            maxIter=self.trees,
            maxDepth=self.max_depth,
            # Spark's gradient of the squared error is twice the residual.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.column_share)),
            maxBins=self.max_bins,
            seed=self.seed,
        )


PRODUCTION_SETTINGS = ModelSettings()


@dataclass(frozen=True)
class FitSummary:
    """Training row count and the training RMSE on the target after each stage."""

    rows: int
    target_std: float
    start_error: float
    fit_error: float


@dataclass(frozen=True)
class Preparation:
    """Preprocessing state fitted before the trees, which scoring must apply identically."""

    features: tuple[str, ...]
    any_year_easter: bool
    target_mean: float
    store_levels: DataFrame | None = None
    codes: CategoryCodes | None = None
    scaling: Scaling | None = None

    def only(self, features: Sequence[str]) -> "Preparation":
        """Return a copy restricted to the given features."""
        scaling = self.scaling.only(features) if self.scaling and features else None
        return replace(self, features=tuple(features), scaling=scaling)

    def look_up(self, days: DataFrame, stores: DataFrame, spread_by: str) -> DataFrame:
        """Join store attributes and category codes, and add the initial prediction `start`."""
        base_prediction = F.lit(self.target_mean)
        if self.store_levels is not None:
            stores = with_known_size(stores.join(self.store_levels, "store_id", "full"))
            base_prediction += F.coalesce("store_level", F.lit(0.0))
        join_stores = with_stores if self.codes is None else self.codes.with_stores
        return join_stores(days, stores, spread_by).withColumn("start", base_prediction)

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Add the feature columns, scaled if configured, to the output of `look_up`."""
        rows = with_model_features(rows, self.any_year_easter)
        return rows if self.scaling is None else self.scaling.apply(rows)

    def describe(self, days: DataFrame, stores: DataFrame) -> DataFrame:
        """Apply `look_up` and `with_features` to training days."""
        return self.with_features(self.look_up(days, stores, "sale_date"))

    def with_array(self, rows: DataFrame) -> DataFrame:
        """Add the `features` array that `Forest` expects to the output of `look_up`."""
        configure_workers(rows.sparkSession)
        return self.with_features(rows).withColumn("features", self._values())

    def vectorize(self, rows: DataFrame) -> DataFrame:
        """Add the `features` vector to the output of `look_up`."""
        return self.with_features(rows).withColumn(
            "features", array_to_vector(self._values())
        )

    def _values(self) -> Column:
        return F.array(*(F.col(name).cast("double") for name in self.features))


@dataclass(frozen=True)
class Forecaster:
    """A fitted model together with everything needed to score raw store-days."""

    settings: ModelSettings
    preparation: Preparation
    trees: GBTRegressionModel
    summary: FitSummary
    forest: Forest | None = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        stores: DataFrame,
        settings: ModelSettings = PRODUCTION_SETTINGS,
        features: Sequence[str] = FULL_FEATURES,
        *,
        standardize: bool = False,
        gather: GatherFn = gathered_examples,
        stored: bool = False,
    ) -> "Forecaster":
        """Train on `rows`, which must be reports with a positive `sales_amount`.

        Multiple fits on the same reports can get their `gather` from one `SharedExamples`. Set
        `stored` if `rows` is materialized and cheap to count, so large inputs can skip the
        per-store aggregation.
        """
        days = _select_training_columns(rows)
        preparation, row_count = _fit_preparation(
            days, stores, settings, tuple(features), stored
        )
        if row_count > MOST_UNPACKED_ROWS:
            preparation, trees, summary = _fit_packed(
                gather, days, stores, settings, preparation, row_count, standardize
            )
            return cls(
                settings,
                preparation,
                trees,
                summary,
                Forest.of(rows.sparkSession, trees),
            )

        if standardize:
            unscaled_df = preparation.describe(days, stores)
            preparation = replace(
                preparation, scaling=Scaling.fit(unscaled_df, features)
            )
        trees, summary = _fit_unpacked(days, stores, settings, preparation, row_count)
        return cls(settings, preparation, trees, summary)

    def predict(
        self,
        days: DataFrame,
        stores: DataFrame,
        spread_by: str = "row_id",
        *,
        stored: bool = False,
    ) -> DataFrame:
        """Append `predicted`, the expected sales if the store opens, to rows with `DAY_COLUMNS`.

        `spread_by` names a column that varies within a store, such as a row ID.
        Set `stored` if `days` is materialized and cheap to scan twice. A model that uses batch
        inference then computes date features once per distinct date instead of once per row.
        """
        aliases = {name: f"given_{name}" for name in days.columns}
        input_df = days.select(
            *DAY_COLUMNS, *(F.col(name).alias(alias) for name, alias in aliases.items())
        )
        enriched_df = self.preparation.look_up(input_df, stores, aliases[spread_by])
        if self.forest is None:
            vectors_df = self.preparation.vectorize(enriched_df)
            scored_df = self.trees.transform(
                vectors_df.select(*aliases.values(), "start", "features")
            )
        elif stored:
            scored_df = self._scored_by_date(
                enriched_df, days.select("sale_date").distinct()
            )
        else:
            prediction = self.forest.output(F.col("features"))
            scored_df = self.preparation.with_array(enriched_df).withColumn(
                "prediction", prediction
            )
        return scored_df.select(
            *(F.col(alias).alias(name) for name, alias in aliases.items()),
            from_target(_model_output()).alias("predicted"),
        )

    def _scored_by_date(self, enriched_df: DataFrame, dates_df: DataFrame) -> DataFrame:
        feature_names = self.preparation.features
        date_indices = [
            i for i, name in enumerate(feature_names) if name in DATE_FEATURES
        ]
        non_date_indices = [
            i for i, name in enumerate(feature_names) if name not in DATE_FEATURES
        ]
        date_key = F.coalesce(
            F.unix_date(F.col("sale_date").cast("date")), F.lit(math.inf)
        )
        keyed_features = F.concat(
            F.array(date_key), F.col("features").cast("array<double>")
        )

        def with_feature_array(rows: DataFrame, indices: list[int]) -> DataFrame:
            return self.preparation.only(
                [feature_names[i] for i in indices]
            ).with_array(rows)

        calendar_df = dates_df.withColumns(
            {"promo": F.lit(0), "school_holiday": F.lit(0)}
        )
        date_rows = (
            with_feature_array(calendar_df, date_indices)
            .select(keyed_features)
            .toArrow()[0]
            .combine_chunks()
        )
        calendar = (
            date_rows.flatten()
            .fill_null(0)
            .to_numpy()
            .reshape(len(date_rows), len(date_indices) + 1)
        )
        calendar = calendar[np.argsort(calendar[:, 0])]
        lookup_table = np.zeros((len(calendar), len(feature_names)))
        lookup_table[:, date_indices] = calendar[:, 1:]
        prediction = self.forest.output_with_table(
            keyed_features, calendar[:, 0].copy(), lookup_table, non_date_indices
        )
        return with_feature_array(enriched_df, non_date_indices).withColumn(
            "prediction", prediction
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain, in feature order."""
        return dict(
            zip(
                self.preparation.features,
                self.trees.featureImportances.toArray().tolist(),
            )
        )

    def run_record(self, run_name: str, **metrics: float | None) -> dict[str, Any]:
        """Build a run log record for this fit, including any evaluation `metrics`."""
        return {
            "run_name": run_name,
            "feature_count": len(self.preparation.features),
            "data_size": self.summary.rows,
            "model_type": MODEL_TYPE,
            "status": "success",
            "mae": metrics.get("mae"),
            "rmspe": metrics.get("rmspe"),
            "params": {
                name: str(value) for name, value in asdict(self.settings).items()
            },
            "metrics": {"fit_error": self.summary.fit_error, **metrics},
        }

    def save(self, spark: SparkSession, model_dir: str) -> Version:
        """Publish this as the current model in `model_dir`. Earlier versions stay loadable."""
        return publish(spark, self.write_draft(spark, model_dir))

    def write_draft(self, spark: SparkSession, model_dir: str) -> str:
        """Write the model to a new staging folder in `model_dir` without publishing it."""
        folder = new_staging_folder(model_dir)
        preparation = self.preparation
        self.trees.write().save(f"{folder}/trees")
        if preparation.store_levels is not None:
            preparation.store_levels.write.parquet(f"{folder}/store_levels")
        if preparation.codes is not None:
            preparation.codes.save(f"{folder}/category_codes")
        metadata = {
            "features": preparation.features,
            "target_mean": preparation.target_mean,
            "scaling": preparation.scaling and asdict(preparation.scaling),
            "settings": asdict(self.settings),
            "summary": asdict(self.summary),
        }
        files.write_json(spark, f"{folder}/model.json", metadata)
        return folder

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> "Forecaster":
        """Load the current model from `model_dir`, or the given `version`."""
        model_version = find_version(spark, model_dir, version)
        if model_version is None:
            raise MissingModelError(f"No saved model at {model_dir}; train one first")
        metadata = files.read_json(spark, f"{model_version.folder}/model.json")
        settings = ModelSettings(**metadata["settings"])
        levels_df = codes = None
        if files.exists(spark, folder := f"{model_version.folder}/store_levels"):
            levels_df = spark.read.schema(
                "store_id bigint, store_level double"
            ).parquet(folder)
        if files.exists(spark, folder := f"{model_version.folder}/category_codes"):
            codes = CategoryCodes.load(spark, folder)
        preparation = Preparation(
            tuple(metadata["features"]),
            settings.any_year_easter,
            metadata["target_mean"],
            levels_df,
            codes,
            metadata["scaling"] and Scaling(**metadata["scaling"]),
        )
        trees = GBTRegressionModel.load(f"{model_version.folder}/trees")
        summary = FitSummary(**metadata["summary"])
        forest = None
        if summary.rows > MOST_UNPACKED_ROWS:
            forest = Forest.read(
                spark, f"{model_version.folder}/trees", trees.treeWeights
            )
        return cls(settings, preparation, trees, summary, forest)


class SharedExamples(ExitStack):
    """Context manager that lets multiple fits reuse one shuffle of a large `reports` DataFrame."""

    def __init__(self, reports: DataFrame) -> None:
        super().__init__()
        self._days = _select_training_columns(reports)
        self._gathered = None

    def whole(self) -> GatherFn:
        """Return a `GatherFn` for fitting on all reports."""
        return lambda _, row_count: nullcontext(self._examples(row_count))

    def until(self, cutoff: date) -> GatherFn:
        """Return a `GatherFn` for fitting on reports dated on or before `cutoff`."""
        return lambda *_: examples_until(self._examples(), cutoff)

    def _examples(self, row_count: int | None = None) -> DataFrame:
        # `_packed_fit_lock` serializes packed fits, so only one thread runs this at a time.
        if self._gathered is None:
            row_count = row_count or self._days.count()
            self._gathered = self.enter_context(
                gathered_examples(self._days, row_count)
            )
        return self._gathered


def _select_training_columns(reports: DataFrame) -> DataFrame:
    return reports.select(
        *DAY_COLUMNS, to_target(F.col("sales_amount")).alias("target")
    )


def _fit_preparation(
    days: DataFrame,
    stores: DataFrame,
    settings: ModelSettings,
    features: tuple[str, ...],
    stored: bool,
) -> tuple[Preparation, int]:
    """Fit the store levels and category codes, and count the rows, in one scan of `days`.

    For large `stored` inputs, fitting the codes is deferred to `_fit_packed`, whose blocks already
    list the stores.
    """
    if stored and not settings.store_levels:
        row_count, target_mean = days.agg(F.count("*"), F.avg("target")).first()
        if row_count > MOST_UNPACKED_ROWS:
            return (
                Preparation(features, settings.any_year_easter, target_mean),
                row_count,
            )
    stats_df = days.groupBy("store_id").agg(
        F.count("*").alias("days"), F.avg("target").alias("mean")
    )
    weight, store_mean = F.col("days"), F.col("mean")
    levels_df = codes = None
    with cached(stats_df) as store_stats_df:
        global_stats_df = store_stats_df.agg(
            F.sum(weight), weighted_mean(store_mean, weight)
        )
        row_count, target_mean = global_stats_df.first()
        if not row_count:
            raise NoTrainingRowsError("There are no trading days to train on")
        if settings.store_levels and "store_id" in features:
            level = (store_mean - target_mean) * weight / (weight + _PRIOR_DAYS)
            levels_df = materialize(
                store_stats_df.select("store_id", level.alias("store_level"))
            )
        if set(CATEGORIES).intersection(features):
            codes = CategoryCodes.fit(store_stats_df, stores, weight="days")
    return (
        Preparation(features, settings.any_year_easter, target_mean, levels_df, codes),
        row_count,
    )


def _fit_unpacked(
    days: DataFrame,
    stores: DataFrame,
    settings: ModelSettings,
    preparation: Preparation,
    rows: int,
) -> tuple[GBTRegressionModel, FitSummary]:
    train_df = _build_training_examples(days, stores, preparation, rows)
    trees = settings.regressor().fit(train_df)
    stage_predictions = (
        F.lit(preparation.target_mean),
        F.col("start"),
        _model_output(),
    )
    errors = (
        trees.transform(train_df).agg(*map(_training_rmse, stage_predictions)).first()
    )
    return trees, FitSummary(rows, *errors)


def _fit_packed(
    gather: GatherFn,
    days: DataFrame,
    stores: DataFrame,
    settings: ModelSettings,
    preparation: Preparation,
    rows: int,
    standardize: bool,
) -> tuple[Preparation, GBTRegressionModel, FitSummary]:
    with _packed_fit_lock, Scratch(days.sparkSession) as scratch:
        features = preparation.features
        max_bins = settings.max_bins
        with gather(days, rows) as gathered:
            if preparation.codes is None and set(CATEGORIES).intersection(features):
                store_months_df = count_reports_by_profile(gathered, of_day=False)
                codes = CategoryCodes.fit(store_months_df, stores, weight="reports")
                preparation = replace(preparation, codes=codes)
            if standardize:
                preparation = replace(
                    preparation, scaling=_fit_scaling(gathered, stores, preparation)
                )
            featurize = partial(preparation.describe, stores=stores)
            blocks, binning = pack_examples(
                gathered, featurize, features, max_bins, scratch
            )
        trees, start_error, fit_error = boost(
            blocks, binning, settings.regressor(), scratch
        )
    target_std = start_error
    if preparation.store_levels is not None:
        (target_std,) = days.agg(F.stddev_pop("target")).first()
    return preparation, trees, FitSummary(rows, target_std, start_error, fit_error)


def _fit_scaling(
    gathered: DataFrame, stores: DataFrame, preparation: Preparation
) -> Scaling:
    """Fit feature scaling on the day and store-month profiles, weighted by report count."""
    means, deviations = {}, {}
    for is_day_profile in (True, False):
        if feature_names := [
            name
            for name in preparation.features
            if (name in DAY_FEATURES) == is_day_profile
        ]:
            profiles_df = preparation.describe(
                count_reports_by_profile(gathered, is_day_profile), stores
            )
            scaling = Scaling.fit(profiles_df, feature_names, weight="reports")
            means = means | scaling.means
            deviations = deviations | scaling.deviations
    return Scaling(means, deviations).only(preparation.features)


def _build_training_examples(
    days: DataFrame, stores: DataFrame, preparation: Preparation, row_count: int
) -> DataFrame:
    """Build the training DataFrame with `features`, `label` and `weight` columns.

    Reports with identical inputs are aggregated into one example with their mean target, weighted
    by their count. This is equivalent under squared error, so restated days add no training cost.
    """
    aggregated_df = days.groupBy(*DAY_COLUMNS).agg(
        F.count("*").cast("double").alias("weight"),
        F.avg("target").alias("target"),
        F.var_pop("target").alias("variance"),
    )
    # Rows are sampled by position, so sort to get the same model for any input partitioning.
    sorted_df = (
        preparation.look_up(aggregated_df, stores, "sale_date")
        .repartition(_num_training_partitions(row_count), "store_id", "sale_date")
        .sortWithinPartitions(*DAY_COLUMNS)
    )
    # Round so that floating-point noise from summation order cannot affect a split.
    label = F.round(F.col("target") - F.col("start"), 7).alias("label")
    train_df = preparation.vectorize(sorted_df)
    # Checkpoint because boosting rereads its input and serializes the lineage at every tree level.
    return train_df.select(
        "features", label, "weight", "target", "variance", "start"
    ).checkpoint()


def _training_rmse(estimate: Column) -> Column:
    """Return the report-level RMSE as an aggregate over `_build_training_examples` output."""
    residual = F.col("target") - estimate
    return F.sqrt(
        weighted_mean(residual * residual + F.col("variance"), F.col("weight"))
    )


def _num_training_partitions(row_count: int) -> int:
    sqrt_partitions = math.sqrt(row_count / _PARTITION_STEP_ROWS)
    return math.ceil(max(sqrt_partitions, row_count / _MAX_PARTITION_ROWS))


def _model_output() -> Column:
    return F.col("start") + F.col("prediction")
