"""Convenience wrappers for the training and scoring jobs that only require a data directory.

Intended for notebooks and exploration. They train far fewer trees and store their models in the
application's scratch directory. The scoring jobs share one production model per data directory,
which is trained on first use and retrained when the sales history or store profiles change.
"""

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.forecaster import ModelSettings
from tillcast.plans import experiments, forecasting, refresh, retraining, training
from tillcast.sources.inputs import DAILY_SALES, LIVE_REQUESTS, STORE_PROFILES
from tillcast.sources.outputs import find_version
from tillcast.streaming import live_loop, serving
from tillcast.workspace import get_application_folder, make_scratch_path

QUICK = ModelSettings(trees=12, max_depth=8, max_bins=128)

# A model directory does not support concurrent writers.
_shared_model_lock = threading.Lock()


def train_production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the shared model and return its predictions for all trading days."""
    model_dir = _shared_model_dir(spark, data_dir)
    with _shared_model_lock:
        return training.train_production_model(
            spark, data_dir, model_dir, settings=QUICK
        )


def production_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Return the shared model's directory, training the model first if it does not exist."""
    model_dir = _shared_model_dir(spark, data_dir)
    with _shared_model_lock:
        if find_version(spark, model_dir) is None:
            training.publish_production_model(
                spark, data_dir, model_dir, settings=QUICK
            )
    return model_dir


def train_scaled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on confirmed open days with standardised features and return their predictions."""
    return training.train_scaled_model(spark, data_dir, settings=QUICK)


def train_store_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with each store's mean as the base prediction and score all trading days."""
    model_dir = make_scratch_path(spark, "store-levels")
    return training.train_store_level_model(spark, data_dir, model_dir, settings=QUICK)


def refresh_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the history and the delivered sales files, then forecast all future store-days."""
    model_dir = make_scratch_path(spark, "refreshed")
    return refresh.refresh_forecasts(spark, data_dir, model_dir, settings=QUICK)


def evaluate_on_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the shared model on the delivered sales files."""
    return training.evaluate_on_deliveries(
        spark, data_dir, production_model_dir(spark, data_dir)
    )


def evaluate_production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily actuals, forecasts and errors for the shared model over the last 30 days."""
    model_dir = production_model_dir(spark, data_dir)
    return training.evaluate_production_model(spark, data_dir, model_dir)


def forecast_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often recent sales fell within 10% of the shared model's corrected forecast."""
    return training.forecast_band_coverage(
        spark, data_dir, production_model_dir(spark, data_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the shared model's features by split gain."""
    return training.feature_importance(spark, production_model_dir(spark, data_dir))


def generate_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast all future store-days with the shared model."""
    return forecasting.generate_submission(
        spark, data_dir, production_model_dir(spark, data_dir)
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all logged requests with the shared model."""
    return forecasting.score_requests(
        spark, data_dir, production_model_dir(spark, data_dir)
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log as a stream and score it with the shared model."""
    return serving.stream_score_requests(
        spark, data_dir, production_model_dir(spark, data_dir)
    )


def what_if_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared model's corrected forecast and forecast band for each what-if scenario."""
    return forecasting.what_if_forecasts(
        spark, data_dir, production_model_dir(spark, data_dir)
    )


def forecast_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the seven-day window around each scenario with the shared model."""
    return forecasting.forecast_strip(
        spark, data_dir, production_model_dir(spark, data_dir)
    )


def forecast_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the shared model's forecast for each scenario into the effects of its inputs."""
    return forecasting.forecast_breakdown(
        spark, data_dir, production_model_dir(spark, data_dir)
    )


def promo_scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week per store using the shared model, with and without a promotion."""
    return forecasting.promo_scenario_grid(
        spark, data_dir, production_model_dir(spark, data_dir)
    )


def random_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with a random 20% holdout and return predictions for all trading days."""
    return experiments.random_holdout_evaluation(spark, data_dir, settings=QUICK)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last three 30-day periods, each with a model trained on the preceding data."""
    return experiments.rolling_backtest(spark, data_dir, settings=QUICK)


def model_versus_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model with the historical mean benchmark per store on a 30-day holdout."""
    return experiments.model_versus_benchmark(spark, data_dir, settings=QUICK)


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each named feature set on a 30-day holdout."""
    return experiments.feature_set_comparison(spark, data_dir, settings=QUICK)


def tree_depth_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three tree depths on a 30-day holdout."""
    model_dir = make_scratch_path(spark, "best-depth")
    return experiments.tree_depth_trials(spark, data_dir, model_dir, settings=QUICK)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one model's errors on a 30-day holdout after each boosting iteration."""
    model_dir = make_scratch_path(spark, "learning-curve")
    return experiments.learning_curve(spark, data_dir, model_dir, settings=QUICK)


def replay_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history and return each week's drift status and resulting refit, if any."""
    model_dir = make_scratch_path(spark, "replay")
    return retraining.replay_and_retrain(spark, data_dir, model_dir, settings=QUICK)


def drift_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the monitoring loop, first on unmodified data and then with forced promotions."""
    return retraining.drift_drill(
        spark, data_dir, make_scratch_path(spark, "drill"), settings=QUICK
    )


def stream_retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live loop's response to each logged request and the model that served it."""
    return live_loop.stream_retrain_on_drift(spark, data_dir, settings=QUICK)


def served_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live loop on the live requests and evaluate its forecasts by model and week."""
    output = make_scratch_path(spark, "live-loop")
    live_loop.stream_retrain_on_drift(
        spark, data_dir, request_table=LIVE_REQUESTS.name, settings=QUICK, output=output
    )
    return live_loop.evaluate_served_forecasts(spark, data_dir, output)


def _shared_model_dir(spark: SparkSession, data_dir: str) -> str:
    cache_key = " ".join(
        table.fingerprint(spark, data_dir) for table in (DAILY_SALES, STORE_PROFILES)
    )
    return f"{get_application_folder(spark)}/model-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"
