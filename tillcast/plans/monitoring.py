"""Drift monitoring jobs that run over windows of the sales history without training a model."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import date_literal
from tillcast.functions.retail import is_closed, is_trading, to_target
from tillcast.models.retraining import DEFAULT_REFIT_POLICY, RefitPolicy, plan_refits
from tillcast.models.scoring import scenarios_to_store_days
from tillcast.operators import drift
from tillcast.operators.drift import FULL_HISTORY_REPLAY, ReplayConfig
from tillcast.operators.features import with_model_features
from tillcast.operators.joins import with_stores
from tillcast.operators.selection import filter_date_range
from tillcast.sources.inputs import (
    DAILY_SALES,
    FORECAST_REQUESTS,
    SCORING_DAYS,
    STORE_PROFILES,
    WHAT_IF_SCENARIOS,
)
from tillcast.sources.outputs import Table
from tillcast.sources.requests import parse_distinct_requests
from tillcast.workspace import make_scratch_path, create_small_dataframe

BASELINE_FEATURES = (
    *drift.MONITORED_FEATURES,
    "school_holiday",
    "customers",
    "sales_amount",
)

# Default baseline means for scoring inputs, used when no saved baseline is given.
EXPECTED_INPUT_MEANS = {
    "day_of_week": 2.5,
    "promo": 0.5,
    "state_holiday": 0.0,
    "school_holiday": 0.2,
    "competition_distance": 10000.0,
    "competition_open_time": 40.0,
}


def replay_window_stats(
    spark: SparkSession, data_dir: str, *, replay: ReplayConfig = FULL_HISTORY_REPLAY
) -> DataFrame:
    """Compute row counts and the mean and standard deviation of weekday and promo per window."""
    window_stats = drift.window_statistics(
        replay.windowed(DAILY_SALES.read(spark, data_dir))
    )
    window_end = F.date_add("window_start", replay.window_days).alias("window_end")
    return window_stats.select(
        "window_start", window_end, *window_stats.drop("window_start").columns
    )


def drift_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    replay: ReplayConfig = FULL_HISTORY_REPLAY,
    features: Sequence[str] = drift.MONITORED_FEATURES,
) -> DataFrame:
    """Compare each window's feature means (default: weekday and promo) with the first window's."""
    checks = drift.check_feature_drift(
        DAILY_SALES.read(spark, data_dir), replay, features=features
    )
    return drift.with_window_drift_flag(checks).select(
        "window_start",
        "feature",
        "window_mean",
        "base_mean",
        "rel_change",
        "drifted",
        "window_drifted",
    )


def drift_against_saved_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = drift.MONITORING_START,
    threshold: float = drift.DRIFT_THRESHOLD,
    features: Sequence[str] = BASELINE_FEATURES,
    saved_baseline: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compare the weekly means of `features` with a baseline, from `start` onwards.

    `saved_baseline` points to a table of `feature`, `base_mean` and `base_std`, which is never
    modified. If omitted, the baseline is computed from the trading days before `start` and
    overwrites the `baseline` table under `output`.
    """
    history = DAILY_SALES.read(spark, data_dir)
    if saved_baseline:
        baseline = drift.select_baseline_features(
            Table(spark, saved_baseline).read(), features
        )
    else:
        baseline_table = Table(
            spark, f"{output or make_scratch_path(spark, 'drift')}/baseline"
        )
        baseline = baseline_table.replace(
            drift.compute_baseline(filter_date_range(history, end=start), features)
        )

    window_stats = drift.window_statistics(
        ReplayConfig(start).windowed(history), features
    )
    feature_means = drift.unpivot_feature_statistics(window_stats, features)
    return drift.compare_to_baseline(feature_means, baseline, threshold).select(
        "window_start",
        "feature",
        "base_mean",
        "base_std",
        "window_mean",
        "rel_change",
        "drifted",
    )


def scoring_input_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = tuple(EXPECTED_INPUT_MEANS),
    saved_baseline: str | None = None,
    threshold: float = drift.DRIFT_THRESHOLD,
) -> DataFrame:
    """Check the scoring inputs for drift against the baseline feature means.

    Future store-days (excluding closed ones), accepted requests and what-if scenarios are each
    checked as a separate `batch`. `saved_baseline` may point to a table of `feature` and
    `base_mean`.
    """
    if saved_baseline:
        baseline = Table(spark, saved_baseline).read()
    else:
        default_means = [
            {"feature": name, "base_mean": mean}
            for name, mean in EXPECTED_INPUT_MEANS.items()
        ]
        baseline = create_small_dataframe(
            spark, default_means, "feature string, base_mean double"
        )
    stores = STORE_PROFILES.read(spark, data_dir)
    forecast_date = F.col("forecast_date")

    def check_batch(batch_name: str, store_days: DataFrame, id_col: str) -> DataFrame:
        inputs = with_model_features(with_stores(store_days, stores, id_col))
        checks = drift.check_batch_drift(inputs, baseline, features, threshold)
        return checks.select(F.lit(batch_name).alias("batch"), "*")

    open_days = SCORING_DAYS.read(spark, data_dir).filter(~is_closed())
    requests = parse_distinct_requests(FORECAST_REQUESTS.read(spark, data_dir))
    valid_requests = requests.filter(F.col("status") == "ok").withColumn(
        "sale_date", forecast_date
    )
    scenarios = scenarios_to_store_days(
        WHAT_IF_SCENARIOS.read(spark, data_dir), forecast_date
    )
    return (
        check_batch("scoring_days", open_days, "scoring_id")
        .union(check_batch("requests", valid_requests, "request_id"))
        .union(check_batch("scenarios", scenarios, "scenario_id"))
    )


def drift_with_rebaseline(
    spark: SparkSession, data_dir: str, *, replay: ReplayConfig = FULL_HISTORY_REPLAY
) -> DataFrame:
    """Check for drift, resetting the baseline to each drifted window to simulate retraining."""
    return drift.check_with_rebaseline(DAILY_SALES.read(spark, data_dir), replay)


def store_drift_summary(
    spark: SparkSession, data_dir: str, *, replay: ReplayConfig = FULL_HISTORY_REPLAY
) -> DataFrame:
    """Summarise how often and when each store drifts, using its first window as the baseline."""
    checks = drift.check_windows(
        DAILY_SALES.read(spark, data_dir), replay, by=["store_id"]
    )
    drift_start = F.when(F.col("drifted"), F.col("window_start"))
    return checks.groupBy("store_id").agg(
        F.min("window_start").alias("base_start"),
        F.count("*").cast("int").alias("window_count"),
        F.count(drift_start).cast("int").alias("drifted_windows"),
        F.min(drift_start).alias("first_drift"),
        F.max(drift_start).alias("last_drift"),
    )


def retrain_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    replay: ReplayConfig = FULL_HISTORY_REPLAY,
    policy: RefitPolicy = DEFAULT_REFIT_POLICY,
) -> DataFrame:
    """For each drifted window, summarise the earlier sales records that a refit would use."""
    history = DAILY_SALES.read(spark, data_dir)
    _, filters = plan_refits(history, replay, policy)
    window_starts = [
        F.when(condition, date_literal(start)) for start, condition in filters.items()
    ]
    target = F.when(is_trading(), to_target(F.col("sales_amount")))
    return (
        history.filter(reduce(or_, filters.values(), F.lit(False)))
        .withColumn(
            "window_start", F.explode(F.array(*window_starts).cast("array<date>"))
        )
        .filter(F.isnotnull("window_start"))
        .groupBy("window_start")
        .agg(
            F.count("*").alias("taken_rows"),
            F.count(target).alias("train_rows"),
            F.min("sale_date").alias("oldest_date"),
            F.max("sale_date").alias("newest_date"),
            F.avg(target).alias("mean_target"),
        )
    )
