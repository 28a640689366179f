"""Jobs that train the forecaster on the full history and evaluate the saved model."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.metrics import pooled_error_metrics
from tillcast.functions.retail import (
    CORRECTION_FACTOR,
    forecast_band,
    is_confirmed_trading,
    is_trading,
)
from tillcast.models.benchmark import split_recent_history
from tillcast.models.evaluation import evaluate_period
from tillcast.models.forecaster import PRODUCTION_SETTINGS, Forecaster, ModelSettings
from tillcast.operators.accuracy import daily_accuracy, residual_distribution
from tillcast.sizing import repartition_if_small
from tillcast.sources.inputs import DAILY_SALES, SALES_FILE_LINES, STORE_PROFILES
from tillcast.sources.outputs import Version, publish_tables
from tillcast.sources.run_log import log_runs
from tillcast.sources.sales_files import parse_sales_lines
from tillcast.workspace import cached, make_scratch_path, create_small_dataframe

logger = logging.getLogger(__name__)

TOP_FEATURES = 20


def publish_production_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    run_log: str | None = None,
) -> Version:
    """Train on all trading days and publish the result as the current model in `model_dir`.

    The run is logged to `run_log`, which defaults to `<model_dir>/run_log`.
    """
    trading_days = DAILY_SALES.read(spark, data_dir).filter(is_trading())
    model = Forecaster.fit(
        trading_days, STORE_PROFILES.read(spark, data_dir), settings, stored=True
    )
    version = model.save(spark, model_dir)
    record = model.run_record("production_training_run")
    log_runs(spark, run_log or f"{model_dir}/run_log", [record])
    logger.info(
        "Trained on %d rows and saved to %s", model.summary.rows, version.folder
    )
    return version


def train_production_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    run_log: str | None = None,
) -> DataFrame:
    """Train, save and log the production model.

    Returns the training rows with predictions from the reloaded model.
    """
    version = publish_production_model(
        spark, data_dir, model_dir, settings=settings, run_log=run_log
    )
    model = Forecaster.load(spark, model_dir, version.number)
    trading_days = DAILY_SALES.read(spark, data_dir).filter(is_trading())
    return _score_training_days(
        model, trading_days, STORE_PROFILES.read(spark, data_dir)
    )


def train_scaled_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    model_dir: str | None = None,
    run_log: str | None = None,
) -> DataFrame:
    """Train the strict variant, using only confirmed open days and standardised features.

    The means and standard deviations are part of the model, so it accepts unscaled input like any
    other model. It is saved if `model_dir` is given, and the run is logged to `run_log`. Returns
    the training rows with their predictions.
    """
    confirmed_days = DAILY_SALES.read(spark, data_dir).filter(is_confirmed_trading())
    stores = STORE_PROFILES.read(spark, data_dir)
    model = Forecaster.fit(confirmed_days, stores, settings, standardize=True)
    if model_dir:
        model.save(spark, model_dir)
    run_log = run_log or f"{model_dir or make_scratch_path(spark, 'scaled')}/run_log"
    log_runs(spark, run_log, [model.run_record("scaled_training_run")])
    return _score_training_days(model, confirmed_days, stores)


def train_store_level_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    settings: ModelSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Train, save and log a model that uses each store's mean as its base prediction.

    It needs far fewer trees to reach the same error and works with every scoring job. Returns the
    training rows with their predictions.
    """
    store_level_settings = replace(settings, store_levels=True)
    return train_production_model(
        spark, data_dir, model_dir, settings=store_level_settings
    )


def evaluate_production_model(
    spark: SparkSession, data_dir: str, model_dir: str, *, output: str | None = None
) -> DataFrame:
    """Evaluate the saved model on the trading days in the last 30 days of history.

    Overwrites the `daily` (returned), `overall`, `residual_histogram`, `residual_density` and
    `importances` tables under `output`. These metrics are in-sample for a model trained on the
    full history; use `rolling_backtest` to measure out-of-sample error.
    """
    model = Forecaster.load(spark, model_dir)
    _, recent_sales = split_recent_history(DAILY_SALES.read(spark, data_dir))
    forecasts = model.predict(recent_sales, STORE_PROFILES.read(spark, data_dir))
    with cached(forecasts.select("sale_date", "sales_amount", "predicted")) as scored:
        daily_metrics = daily_accuracy(scored, "predicted")
        residuals = residual_distribution(scored, "predicted")
        tables = {
            "daily": daily_metrics,
            "overall": daily_metrics.agg(*pooled_error_metrics()),
            "residual_histogram": residuals.histogram(),
            "residual_density": residuals.density(),
            "importances": _build_importance_table(spark, model),
        }
        report = publish_tables(
            spark, output or make_scratch_path(spark, "evaluation"), tables
        )
    logger.info("Errors over the last 30 days: %s", report["overall"].first().asDict())
    return report["daily"]


def evaluate_on_deliveries(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Evaluate the saved model on the delivered sales files: overall, by month and by store.

    Only dates from `start` (inclusive) to `end` (exclusive) are evaluated. The sales history is
    assumed to be the model's training data and is used to count out-of-sample rows.
    """
    model = Forecaster.load(spark, model_dir)
    parsed_lines = parse_sales_lines(SALES_FILE_LINES.read(spark, data_dir))
    valid_lines = parsed_lines.filter(F.col("verdict") == "good")
    history = DAILY_SALES.read(spark, data_dir)
    stores = STORE_PROFILES.read(spark, data_dir)
    return evaluate_period(model, valid_lines, stores, history, start, end)


def forecast_band_coverage(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    correction: float = CORRECTION_FACTOR,
) -> DataFrame:
    """Measure how often sales in the last 30 days fell within the forecast band shown to planners.

    The band is a fixed +/-10% around the corrected forecast, not a confidence interval, so its
    `coverage` must be measured empirically. Returns one row per weekday (Monday = 0), plus a
    grand total row with a null weekday.
    """
    model = Forecaster.load(spark, model_dir)
    _, recent_sales = split_recent_history(DAILY_SALES.read(spark, data_dir))
    actual = F.col("sales_amount")
    n_rows = F.count("*")
    n_below = F.count_if(actual < F.col("band_low"))
    n_above = F.count_if(actual > F.col("band_high"))
    return (
        model.predict(recent_sales, STORE_PROFILES.read(spark, data_dir), stored=True)
        .select(
            F.weekday("sale_date").alias("day_of_week"),
            actual,
            *forecast_band(F.col("predicted") * correction),
        )
        .rollup("day_of_week")
        .agg(
            n_rows.alias("row_count"),
            n_below.alias("below_count"),
            n_above.alias("above_count"),
            ((n_rows - n_below - n_above) / n_rows).alias("coverage"),
        )
    )


def feature_importance(spark: SparkSession, model_dir: str) -> DataFrame:
    """Rank the saved model's features by their share of the total split gain."""
    return _build_importance_table(spark, Forecaster.load(spark, model_dir))


def _score_training_days(
    model: Forecaster, reports: DataFrame, stores: DataFrame
) -> DataFrame:
    scored = model.predict(repartition_if_small(reports), stores, stored=True)
    return scored.select("row_id", "store_id", "sale_date", "sales_amount", "predicted")


def _build_importance_table(spark: SparkSession, model: Forecaster) -> DataFrame:
    importances = model.importances()
    features = model.preparation.features
    records = [
        {
            "feature": name,
            "feature_no": features.index(name) + 1,
            "importance": importances[name],
            "importance_rank": rank,
            "in_top_20": rank <= TOP_FEATURES,
        }
        for rank, name in enumerate(
            sorted(features, key=lambda name: -importances[name]), start=1
        )
    ]
    return create_small_dataframe(
        spark,
        records,
        "feature string, feature_no int, importance double, importance_rank int, in_top_20 boolean",
    )
