"""Evaluation of the historical-mean benchmark, the baseline for all models.

Except for the submission, each job forecasts the trading days in the last 30 days of history
using the store's mean over earlier days with the same promotion status.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.metrics import error_metrics, mae, pooled_error_metrics, rmspe
from tillcast.functions.retail import CORRECTION_FACTOR
from tillcast.models.benchmark import (
    forecast_with_benchmark,
    split_recent_history,
    with_benchmark,
)
from tillcast.operators.accuracy import daily_accuracy, residual_distribution
from tillcast.sources.inputs import DAILY_SALES, SCORING_DAYS, STORE_PROFILES
from tillcast.sources.outputs import Table, write_submission
from tillcast.workspace import materialize, make_scratch_path

logger = logging.getLogger(__name__)


def benchmark_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent sales record with its benchmark forecast, residual and percentage error."""
    actual = F.col("sales_amount")
    residual = actual - F.col("forecast")
    return _recent_forecasts(spark, data_dir).select(
        "row_id",
        "store_id",
        "sale_date",
        actual,
        "forecast",
        residual.alias("residual"),
        (100 * residual / actual).alias("pct_error"),
    )


def benchmark_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the benchmark's MAE, MSE and RMSPE for the chain, each store type and each store."""
    metrics = error_metrics(F.col("sales_amount"), F.col("forecast"))
    per_store = _recent_forecasts(spark, data_dir).groupBy("store_id").agg(*metrics)
    scopes = [
        F.lit("all").alias("chain"),
        F.col("store_type"),
        F.col("store_id").cast("string").alias("store"),
    ]
    return (
        per_store.join(STORE_PROFILES.read(spark, data_dir), "store_id", "left")
        .unpivot(per_store.drop("store_id").columns, scopes, "scope", "group_value")
        .filter(F.isnotnull("group_value"))
        .groupBy("scope", "group_value")
        .agg(*pooled_error_metrics())
    )


def daily_forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily mean sales with the mean benchmark forecast and flag days within 10%."""
    in_band = F.col("actual_mean").between(F.col("band_low"), F.col("band_high"))
    daily = daily_accuracy(_recent_forecasts(spark, data_dir), "forecast")
    return daily.drop("mae", "mse", "rmspe").withColumn("in_band", in_band)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the benchmark residuals."""
    residuals = residual_distribution(_recent_forecasts(spark, data_dir), "forecast")
    return residuals.histogram().drop(*residuals.keys)


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed density estimate of the benchmark residuals."""
    residuals = residual_distribution(_recent_forecasts(spark, data_dir), "forecast")
    return residuals.density().drop(*residuals.keys)


def correction_factor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare benchmark errors with no correction, the standard factor and the optimal factor.

    With r = forecast / actual, the factor sum(r) / sum(r^2) minimizes RMSPE.
    """
    scored = materialize(
        _recent_forecasts(spark, data_dir).select("sales_amount", "forecast")
    )
    actual = F.col("sales_amount")
    ratio = F.col("forecast") / F.col("sales_amount")
    (best_factor,) = scored.agg(F.sum(ratio) / F.sum(ratio * ratio)).first()
    factors = {"none": 1.0, "standard": CORRECTION_FACTOR, "best": best_factor}
    factor_cols = [
        F.lit(factor).cast("double").alias(name) for name, factor in factors.items()
    ]
    corrected = F.col("factor") * F.col("forecast")
    return (
        scored.unpivot(scored.columns, factor_cols, "choice", "factor")
        .groupBy("choice", "factor")
        .agg(
            F.count("*").alias("row_count"),
            rmspe(actual, corrected).alias("rmspe"),
            mae(actual, corrected).alias("mae"),
        )
    )


def benchmark_submission(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Forecast every future store-day using historical means.

    Overwrites the `forecasts` table (returned) and the `submission` CSV under `output`.
    """
    output = output or make_scratch_path(spark, "benchmark-submission")
    scored = forecast_with_benchmark(
        SCORING_DAYS.read(spark, data_dir), DAILY_SALES.read(spark, data_dir)
    )
    table = Table(spark, f"{output}/forecasts")
    forecasts = table.replace(scored.select("scoring_id", "predicted", "basis"))
    submission_dir = write_submission(forecasts, f"{output}/submission")
    logger.info("Wrote the benchmark submission to %s", submission_dir)
    return forecasts


def _recent_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, test_df = split_recent_history(DAILY_SALES.read(spark, data_dir))
    return with_benchmark(test_df, train_df)
