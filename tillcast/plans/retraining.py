"""Batch replay of the monitoring loop: check each historical window and retrain on drift."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import date_literal
from tillcast.models.forecaster import PRODUCTION_SETTINGS, ModelSettings
from tillcast.models.retraining import (
    DEFAULT_REFIT_POLICY,
    REFIT_ROWS,
    FitRequest,
    RefitPolicy,
    fit_and_publish_models,
    plan_replay_steps,
)
from tillcast.operators.drift import MONITORING_START, FULL_HISTORY_REPLAY, ReplayConfig
from tillcast.operators.features import WARMUP_FEATURES
from tillcast.operators.selection import build_cutoff_filters, count_rows_per_day
from tillcast.sources.inputs import DAILY_SALES, STORE_PROFILES
from tillcast.workspace import create_small_dataframe

# Drift simulation schedule, in days from the start: two weeks of unmodified data, then five
# weekly windows with a lower threshold. Promotions are forced on starting in the third of these.
CALM_DAYS = 14
FORCED_PROMO_DAY = 31
DRILL_DAYS = 45
INJECTED_THRESHOLD = 0.1


def replay_and_retrain(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    replay: ReplayConfig = FULL_HISTORY_REPLAY,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    policy: RefitPolicy = DEFAULT_REFIT_POLICY,
) -> DataFrame:
    """Replay the history, refitting on earlier records whenever a window drifts.

    Each refit is published in order as the current model in `model_dir`. Returns one row per
    window, with the training row count and error of its refit, if any, and the window that
    produced the active model.
    """
    history = DAILY_SALES.read(spark, data_dir)
    stores = STORE_PROFILES.read(spark, data_dir)
    steps = plan_replay_steps(history, replay, policy)
    refits = fit_and_publish_models(
        [request for _, request in steps], stores, settings, model_dir
    )

    records, model_window_start = [], None
    for (window, _), refit in zip(steps, refits):
        record = {**window.asDict(), "train_rows": 0 if window.drifted else None}
        if refit:
            model_window_start = window.window_start
            record.update(
                train_rows=refit.summary.rows, fit_error=refit.summary.fit_error
            )
        records.append({**record, "model_from": model_window_start})
    return create_small_dataframe(
        spark,
        records,
        "window_start date, drifted boolean, train_rows bigint, fit_error double, model_from date",
    )


def drift_drill(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    start: date = MONITORING_START,
    settings: ModelSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Simulate chain-wide drift to verify that it is detected and triggers retraining.

    A warm-up model is fitted on the earliest records before `start` and saved to `model_dir`,
    which should not be the production directory. The 'calm' phase then replays the unmodified
    history, and the 'injected' phase continues with promotions forced on. The override exists
    only in the query plan, so no modified copy is ever persisted. Returns each phase's windows
    with the source window and training error of the active model.
    """
    history = DAILY_SALES.read(spark, data_dir)
    stores = STORE_PROFILES.read(spark, data_dir)
    control = ReplayConfig(start, start + timedelta(CALM_DAYS))
    injected = ReplayConfig(
        control.end, start + timedelta(DRILL_DAYS), threshold=INJECTED_THRESHOLD
    )
    promo_history = with_forced_promo(history, start + timedelta(FORCED_PROMO_DAY))
    daily_counts = count_rows_per_day(history, injected.end)
    is_warmup = build_cutoff_filters(
        history, [start], REFIT_ROWS, oldest=True, day_sizes=daily_counts
    )[start]
    warmup_rows = history.filter(is_warmup)
    steps = [
        (phase, *step)
        for phase, df, replay in [
            ("calm", history, control),
            ("injected", promo_history, injected),
        ]
        for step in plan_replay_steps(df, replay, day_sizes=daily_counts)
    ]
    requests = [
        FitRequest("warm-up", warmup_rows, WARMUP_FEATURES),
        *(request for *_, request in steps),
    ]
    warmup_fit, *refits = fit_and_publish_models(requests, stores, settings, model_dir)

    records = []
    active_model_info = {"fit_error": warmup_fit and warmup_fit.summary.fit_error}
    for (phase, window, _), refit in zip(steps, refits):
        if refit:
            active_model_info = {
                "model_from": window.window_start,
                "fit_error": refit.summary.fit_error,
            }
        records.append({"phase": phase, **window.asDict(), **active_model_info})
    return create_small_dataframe(
        spark,
        records,
        "phase string, window_start date, weekday_mean double, promo_mean double, "
        "drifted boolean, model_from date, fit_error double",
    )


def with_forced_promo(history: DataFrame, start: date) -> DataFrame:
    """Set `promo` to 1 for all records dated on or after `start`."""
    forced_promo = F.when(F.col("sale_date") >= date_literal(start), 1).otherwise(
        F.col("promo")
    )
    return history.withColumn("promo", forced_promo)
