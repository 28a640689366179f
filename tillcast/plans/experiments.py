"""Jobs that evaluate the forecaster on held-out data and compare training configurations."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import NoTrainingRowsError
from tillcast.functions.dates import date_literal
from tillcast.functions.metrics import error_metrics, mae, rmse, rmspe
from tillcast.functions.numbers import weighted_mean
from tillcast.functions.retail import is_trading, to_target
from tillcast.models.benchmark import split_recent_history, with_benchmark
from tillcast.models.forecaster import (
    PRODUCTION_SETTINGS,
    Forecaster,
    ModelSettings,
    SharedExamples,
)
from tillcast.models.learning_curve import compute_staged_errors, compute_staged_rmse
from tillcast.operators.features import FEATURE_SETS, FULL_FEATURES
from tillcast.operators.selection import (
    RECENT_DAYS,
    TEST_FRACTION,
    get_date_range,
    split_by_date,
    with_random_split,
)
from tillcast.session import map_concurrently
from tillcast.sources.inputs import DAILY_SALES, STORE_PROFILES
from tillcast.sources.outputs import Table
from tillcast.sources.run_log import log_runs
from tillcast.workspace import make_scratch_path, create_small_dataframe

logger = logging.getLogger(__name__)

NUM_BACKTEST_FOLDS = 3
TRIAL_DEPTHS = (3, 6, 10)


def random_holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    test_share: float = TEST_FRACTION,
    output: str | None = None,
) -> DataFrame:
    """Train with a random fraction of trading days held out, then score both train and test rows.

    Under `output`, overwrites the `metrics` table with the holdout metrics and logs the training
    run to `run_log`.
    """
    trading_days = DAILY_SALES.read(spark, data_dir).filter(is_trading())
    stores = STORE_PROFILES.read(spark, data_dir)
    split = with_random_split(trading_days, test_share, settings.seed)
    model = Forecaster.fit(split.filter(~F.col("is_test")), stores, settings)
    scored = model.predict(split, stores, stored=True)
    output = output or make_scratch_path(spark, "holdout")
    log_runs(spark, f"{output}/run_log", [model.run_record("random_holdout")])
    _report_errors(scored.filter("is_test"), [], output)
    return scored.select(
        "row_id", "store_id", "sale_date", "sales_amount", "is_test", "predicted"
    )


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    folds: int = NUM_BACKTEST_FOLDS,
    horizon_days: int = RECENT_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Forecast each of the last `folds` periods with a model trained only on the days before it.

    Fold 1 is the latest period; folds with no training data are skipped. Under `output`, overwrites
    the `forecasts` (returned) and `metrics` (per fold) tables and logs the training runs to
    `run_log`.
    """
    history = DAILY_SALES.read(spark, data_dir)
    stores = STORE_PROFILES.read(spark, data_dir)
    date_range = get_date_range(history)
    empty_forecasts = create_small_dataframe(
        spark,
        [],
        "row_id bigint, fold int, cutoff date, days_ahead int, store_id bigint, "
        "sales_amount bigint, predicted double",
    )

    run_records = []
    full_train_df, _ = split_by_date(
        history.filter(is_trading()), date_range.before_last(horizon_days)
    )
    shared_examples = SharedExamples(full_train_df)

    def forecast_fold(fold: int) -> DataFrame:
        cutoff = date_range.before_last(horizon_days * fold)
        train_df, future_df = split_by_date(history.filter(is_trading()), cutoff)
        test_df, _ = split_by_date(
            future_df, date_range.before_last(horizon_days * (fold - 1))
        )
        get_examples = (
            shared_examples.whole() if fold == 1 else shared_examples.until(cutoff)
        )
        try:
            model = Forecaster.fit(train_df, stores, settings, gather=get_examples)
        except NoTrainingRowsError:
            logger.warning(
                "Skipping fold %d, which has no trading days up to %s", fold, cutoff
            )
            return empty_forecasts
        run_records.append(model.run_record(f"backtest_fold_{fold}"))
        fold_cols = {
            "fold": F.lit(fold),
            "cutoff": date_literal(cutoff),
            "days_ahead": F.datediff("sale_date", date_literal(cutoff)),
        }
        return (
            model.predict(test_df, stores)
            .withColumns(fold_cols)
            .select(empty_forecasts.columns)
        )

    output = output or make_scratch_path(spark, "backtest")
    with shared_examples:
        fold_forecasts = map_concurrently(spark, forecast_fold, range(1, folds + 1))
    log_runs(spark, f"{output}/run_log", run_records)
    table = Table(spark, f"{output}/forecasts")
    forecasts = table.replace(reduce(DataFrame.union, fold_forecasts, empty_forecasts))
    _report_errors(forecasts, ["fold"], output)
    return forecasts


def model_versus_benchmark(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    run_log: str | None = None,
) -> DataFrame:
    """Compare model and benchmark RMSPE per store on a 30-day holdout.

    The training run is logged to `run_log`.
    """
    train_df, test_df = split_recent_history(DAILY_SALES.read(spark, data_dir))
    stores = STORE_PROFILES.read(spark, data_dir)
    actual = F.col("sales_amount")
    model = Forecaster.fit(train_df, stores, settings)
    run_log = run_log or make_scratch_path(spark, "run-log")
    log_runs(spark, run_log, [model.run_record("versus_benchmark")])
    return (
        with_benchmark(model.predict(test_df, stores, stored=True), train_df)
        .groupBy("store_id")
        .agg(
            F.count("*").alias("row_count"),
            rmspe(actual, F.col("forecast")).alias("benchmark_rmspe"),
            rmspe(actual, F.col("predicted")).alias("model_rmspe"),
        )
        .withColumn("model_wins", F.col("model_rmspe") < F.col("benchmark_rmspe"))
    )


def feature_set_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    run_log: str | None = None,
) -> DataFrame:
    """Train with each named feature set, evaluate on the last 30 days, and log every trial."""
    variants = [(settings, features) for features in FEATURE_SETS.values()]
    trials = dict(zip(FEATURE_SETS, _run_trials(spark, data_dir, variants)))
    run_records = [
        trial.run_record(f"feature_set_{name}") for name, trial in trials.items()
    ]
    log_runs(spark, run_log or make_scratch_path(spark, "run-log"), run_records)
    return create_small_dataframe(
        spark,
        [{"feature_set": name, **trial.figures()} for name, trial in trials.items()],
        "feature_set string, feature_count int, train_rows bigint, test_rows bigint, "
        "constant_error double, test_error double, mae double, rmspe double",
    )


def tree_depth_trials(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    depths: Sequence[int] = TRIAL_DEPTHS,
    run_log: str | None = None,
) -> DataFrame:
    """Train at each tree depth, evaluate on the last 30 days, and save the best model to `model_dir`.

    The best model has the lowest RMSPE, with ties broken by the smaller depth. Every trial is
    logged to `run_log`, which defaults to `<model_dir>/run_log`.
    """
    variants = [
        (replace(settings, max_depth=depth), FULL_FEATURES) for depth in sorted(depths)
    ]
    trials = _run_trials(spark, data_dir, variants)
    best_trial = min(trials, key=lambda trial: trial.errors["rmspe"] or 0.0)
    best_trial.model.save(spark, model_dir)
    run_records = [trial.run_record("tree_depth_trial") for trial in trials]
    log_runs(spark, run_log or f"{model_dir}/run_log", run_records)
    return create_small_dataframe(
        spark,
        [{**trial.figures(), "is_best": trial is best_trial} for trial in trials],
        "max_depth int, train_rows bigint, test_rows bigint, constant_error double, "
        "train_error double, test_error double, rmspe double, is_best boolean",
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    run_log: str | None = None,
) -> DataFrame:
    """Compute train and test error by number of trees, holding out the last 30 days.

    Returns one row per `tree_count`; `is_best` flags the smallest count with the lowest RMSPE.
    The baselines are the per-store mean for train error and the overall mean for test error.
    The full model is saved to `model_dir` and the run is logged to `run_log`.
    """
    train_df, test_df = split_recent_history(DAILY_SALES.read(spark, data_dir))
    stores = STORE_PROFILES.read(spark, data_dir)
    (trial,) = _run_trials(spark, data_dir, [(settings, FULL_FEATURES)])
    saved_model = trial.model.save(spark, model_dir)
    log_runs(
        spark, run_log or f"{model_dir}/run_log", [trial.run_record("learning_curve")]
    )

    variance = F.var_pop(to_target(F.col("sales_amount"))).alias("variance")
    per_store = train_df.groupBy("store_id").agg(variance, F.count("*").alias("rows"))
    (store_mean_rmse,) = per_store.agg(
        F.sqrt(weighted_mean(F.col("variance"), F.col("rows")))
    ).first()
    staged_errors = compute_staged_errors(
        trial.model, saved_model, test_df, stores
    ).collect()
    test_metrics = {stage.tree_count: stage.asDict() for stage in staged_errors}
    points = [
        trial.figures()
        | test_metrics.get(tree_count, {})
        | {
            "tree_count": tree_count,
            "train_error": error,
            "store_mean_error": store_mean_rmse,
        }
        for tree_count, error in enumerate(
            compute_staged_rmse(trial.model, train_df, stores), start=1
        )
    ]
    best_point = min(points, key=lambda point: point["rmspe"] or 0.0)
    return create_small_dataframe(
        spark,
        [point | {"is_best": point is best_point} for point in points],
        "tree_count int, train_rows bigint, test_rows bigint, store_mean_error double, "
        "constant_error double, train_error double, test_error double, rmspe double, "
        "is_best boolean",
    )


@dataclass(frozen=True)
class _Trial:
    """A fitted model and its error metrics on the test set."""

    model: Forecaster
    test_rows: int
    errors: dict[str, float | None]

    def figures(self) -> dict[str, Any]:
        return {
            "max_depth": self.model.settings.max_depth,
            "feature_count": len(self.model.preparation.features),
            "train_rows": self.model.summary.rows,
            "train_error": self.model.summary.fit_error,
            "test_rows": self.test_rows,
            **self.errors,
        }

    def run_record(self, run_name: str) -> dict[str, Any]:
        return self.model.run_record(run_name, **self.errors)


def _run_trials(
    spark: SparkSession,
    data_dir: str,
    variants: Sequence[tuple[ModelSettings, Sequence[str]]],
) -> list[_Trial]:
    train_df, test_df = split_recent_history(DAILY_SALES.read(spark, data_dir))
    stores = STORE_PROFILES.read(spark, data_dir)
    shared_examples = SharedExamples(train_df)

    def run_trial(variant: tuple[ModelSettings, Sequence[str]]) -> _Trial:
        model = Forecaster.fit(
            train_df, stores, *variant, gather=shared_examples.whole()
        )
        actual = F.col("sales_amount")
        predicted = F.col("predicted")
        metrics = model.predict(test_df, stores).agg(
            F.count("*").alias("test_rows"),
            rmse(to_target(actual), F.lit(model.preparation.target_mean)).alias(
                "constant_error"
            ),
            rmse(to_target(actual), to_target(predicted)).alias("test_error"),
            mae(actual, predicted).alias("mae"),
            rmspe(actual, predicted).alias("rmspe"),
        )
        errors = metrics.first().asDict()
        return _Trial(model, errors.pop("test_rows"), errors)

    with shared_examples:
        return map_concurrently(spark, run_trial, variants)


def _report_errors(scored: DataFrame, by: Sequence[str], output: str) -> None:
    metrics = scored.groupBy(*by).agg(
        *error_metrics(F.col("sales_amount"), F.col("predicted"))
    )
    for row in sorted(
        Table(scored.sparkSession, f"{output}/metrics").replace(metrics).collect()
    ):
        logger.info("Errors on unseen rows: %s", row.asDict())
