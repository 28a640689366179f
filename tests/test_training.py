"""Tests for training jobs: holdout accuracy, saved models and run logs."""

import math
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import (
    SMALL_MODEL,
    UNSAMPLED_MODEL,
    append_parquet_file,
    consecutive_dates,
    run_reference_sql,
    read_records,
    make_sales_report,
    read_pandas_table,
    values,
)
from tillcast import quick
from tillcast.errors import MissingInputError
from tillcast.models.forecaster import Forecaster
from tillcast.models.retraining import RefitPolicy
from tillcast.operators.drift import ReplayConfig
from tillcast.operators.features import RETRAIN_FEATURES, WARMUP_FEATURES
from tillcast.plans import experiments, monitoring, retraining, training
from tillcast.sources.inputs import DAILY_SALES, STORE_PROFILES
from tillcast.sources.outputs import Table, find_version
from tillcast.sources.run_log import read_run_log


def read_trading_days(data_dir):
    return read_pandas_table(data_dir, DAILY_SALES).query(
        "sales_amount > 0 and is_open != 0"
    )


def normalized_log_error(predictions):
    """Return RMSLE divided by the standard deviation of log sales; predicting the mean scores 1."""
    actual = np.log1p(predictions.sales_amount)
    return np.sqrt(
        ((np.log1p(predictions.predicted) - actual) ** 2).mean()
    ) / actual.std(ddof=0)


def copy_with_inflated_sales(source_dir, data_dir, row_ids):
    """Copy store profiles and sales, inflating the sales of `row_ids` to detect data leakage."""
    append_parquet_file(
        data_dir, STORE_PROFILES, read_records(source_dir, STORE_PROFILES)
    )
    reports = read_records(source_dir, DAILY_SALES)
    for row in reports:
        if row["row_id"] in row_ids:
            row["sales_amount"] *= 50
    append_parquet_file(data_dir, DAILY_SALES, reports)


def test_production_training_saves_and_logs_model(spark, sample, output):
    predictions = training.train_production_model(
        spark, sample, output, settings=SMALL_MODEL
    ).toPandas()
    assert sorted(predictions.row_id) == sorted(read_trading_days(sample).row_id)
    assert normalized_log_error(predictions) < 0.6
    (run,) = read_run_log(spark, f"{output}/run_log").collect()
    assert (run.run_name, run.status) == ("production_training_run", "success")
    assert (run.feature_count, run.data_size, run.params["trees"]) == (
        26,
        len(predictions),
        "2",
    )
    target_std = np.log1p(predictions.sales_amount).std(ddof=0)
    assert run.metrics["fit_error"] == pytest.approx(
        normalized_log_error(predictions) * target_std
    )


def test_training_raises_when_sales_history_is_missing(spark, data_dir, output):
    with pytest.raises(MissingInputError, match="daily_sales"):
        training.train_production_model(spark, data_dir, output)


def test_scaled_model_trains_on_days_reported_open(spark, sample):
    predictions = training.train_scaled_model(
        spark, sample, settings=SMALL_MODEL
    ).toPandas()
    assert sorted(predictions.row_id) == sorted(
        read_trading_days(sample).query("is_open == 1").row_id
    )
    assert normalized_log_error(predictions) < 0.6


def test_holdout_predictions_are_accurate_without_data_leakage(
    spark, sample, data_dir, output
):
    def evaluate(input_dir):
        job = experiments.random_holdout_evaluation
        return (
            job(spark, input_dir, settings=SMALL_MODEL, output=output)
            .orderBy("row_id")
            .toPandas()
        )

    predictions = evaluate(sample)
    holdout = predictions[predictions.is_test]
    assert (
        len(holdout) == math.ceil(len(predictions) / 5)
        and normalized_log_error(holdout) < 0.6
    )
    mae = (holdout.sales_amount - holdout.predicted).abs().mean()
    assert Table(spark, f"{output}/metrics").read().first().mae == pytest.approx(mae)

    copy_with_inflated_sales(sample, data_dir, set(holdout.row_id))
    np.testing.assert_allclose(evaluate(data_dir).predicted, predictions.predicted)


def test_backtest_folds_train_only_on_earlier_dates(spark, sample, data_dir):
    def run_backtest(input_dir):
        result_df = experiments.rolling_backtest(spark, input_dir, settings=SMALL_MODEL)
        return result_df.orderBy("row_id").toPandas()

    predictions = run_backtest(sample)
    max_date = read_pandas_table(sample, DAILY_SALES).sale_date.max()
    assert set(predictions.fold) == {1, 2, 3}
    for fold, fold_pdf in predictions.groupby("fold"):
        assert set(fold_pdf.cutoff) == {max_date - timedelta(30 * fold)}
        assert (
            fold_pdf.days_ahead.between(1, 30).all()
            and normalized_log_error(fold_pdf) < 0.85
        )

    copy_with_inflated_sales(
        sample, data_dir, set(predictions.row_id[predictions.fold == 2])
    )
    changed_mask = ~np.isclose(run_backtest(data_dir).predicted, predictions.predicted)
    assert set(predictions.fold[changed_mask]) == {1}


def test_backtest_skips_folds_without_training_data(spark, awkward):
    result_df = experiments.rolling_backtest(
        spark, awkward, settings=SMALL_MODEL, horizon_days=100
    )
    assert set(values(result_df, "fold")) == {1}


def test_model_and_benchmark_are_compared_on_same_rows(spark, sample, output):
    job = experiments.model_versus_benchmark
    store_metrics = job(spark, sample, settings=quick.QUICK, run_log=output).toPandas()
    assert read_run_log(spark, output).first().params["trees"] == str(quick.QUICK.trees)
    accuracy = run_reference_sql("benchmark_accuracy", sample)
    expected = accuracy[accuracy.scope == "store"]
    joined_pdf = store_metrics.merge(
        expected.assign(store_id=expected.group_value.astype(int))
    )
    assert len(joined_pdf) == len(store_metrics) == len(expected)
    np.testing.assert_allclose(joined_pdf.benchmark_rmspe, joined_pdf.rmspe)
    assert store_metrics.model_wins.mean() > 0.5


def test_feature_sets_are_compared_and_logged(spark, sample, output):
    result_df = experiments.feature_set_comparison(
        spark, sample, settings=SMALL_MODEL, run_log=output
    )
    trials = {trial.feature_set: trial for trial in result_df.collect()}
    assert [trial.feature_count for trial in trials.values()] == [26, 23, 23, 16]
    assert trials["full"].train_rows + trials["full"].test_rows == len(
        read_trading_days(sample)
    )
    assert all(trial.test_error < trial.constant_error for trial in trials.values())
    logged_rmspe = dict(
        read_run_log(spark, output).select("run_name", "rmspe").collect()
    )
    assert logged_rmspe == {
        f"feature_set_{name}": trial.rmspe for name, trial in trials.items()
    }


def test_tree_depth_trials_save_best_model(spark, sample, output):
    job = experiments.tree_depth_trials
    trials = job(spark, sample, output, settings=SMALL_MODEL, depths=[5, 1]).toPandas()
    assert (
        list(trials.max_depth) == [1, 5]
        and trials.train_error[1] < trials.train_error[0]
    )
    assert trials.is_best.equals(trials.rmspe == trials.rmspe.min())
    saved_model = Forecaster.load(spark, output)
    assert saved_model.settings.max_depth == trials.max_depth[trials.is_best].item()
    assert read_run_log(spark, f"{output}/run_log").count() == 2


def test_learning_curve_matches_model_with_same_tree_count(spark, sample, output):
    four_tree_settings = replace(SMALL_MODEL, trees=4)
    curve = experiments.learning_curve(
        spark, sample, output, settings=four_tree_settings
    ).toPandas()
    assert (
        list(curve.tree_count) == [1, 2, 3, 4]
        and curve.train_error.is_monotonic_decreasing
    )
    assert curve.is_best.equals(curve.rmspe == curve.rmspe.min())
    assert curve.train_error[3] == pytest.approx(
        Forecaster.load(spark, output).summary.fit_error
    )

    job = experiments.tree_depth_trials
    depths = [SMALL_MODEL.max_depth]
    (two_tree_trial,) = job(
        spark, sample, output, settings=SMALL_MODEL, depths=depths
    ).collect()
    for metric in ("train_error", "test_error", "rmspe", "constant_error"):
        assert curve[metric][1] == pytest.approx(two_tree_trial[metric])


def test_replay_follows_retrain_plan_in_date_order(spark, sample, output):
    job_kwargs = {
        "replay": ReplayConfig(date(2013, 5, 6), date(2014, 1, 1)),
        "policy": RefitPolicy(900),
    }
    plan_df = monitoring.retrain_plan(spark, sample, **job_kwargs).orderBy(
        "window_start"
    )
    job = retraining.replay_and_retrain
    windows = job(spark, sample, output, settings=SMALL_MODEL, **job_kwargs).collect()

    refits = [window for window in windows if window.drifted]
    planned_refits = [
        tuple(row) for row in plan_df.select("window_start", "train_rows").collect()
    ]
    assert [(w.window_start, w.train_rows) for w in refits] == planned_refits and len(
        refits
    ) > 1
    for window in windows:
        refit_dates = [
            w.window_start for w in refits if w.window_start <= window.window_start
        ]
        assert window.model_from == max(refit_dates, default=None)
        assert (
            (window.fit_error is None)
            == (window.train_rows is None)
            == (not window.drifted)
        )
    assert find_version(spark, output).number == len(refits)
    assert Forecaster.load(spark, output).summary.fit_error == refits[-1].fit_error


def test_refit_is_skipped_when_training_window_has_only_closed_days(
    spark, data_dir, output
):
    append_parquet_file(data_dir, STORE_PROFILES, [])
    reports = [
        make_sales_report(1, "2014-01-07"),
        make_sales_report(2, "2014-01-08", is_open=0),
        make_sales_report(3, "2014-01-18"),
    ]
    append_parquet_file(data_dir, DAILY_SALES, reports)
    windows_df = retraining.replay_and_retrain(
        spark, data_dir, output, policy=RefitPolicy(rows=1)
    )
    assert tuple(windows_df.collect()[-1]) == (date(2014, 1, 14), True, 0, None, None)
    assert find_version(spark, output) is None


def test_drift_drill_detects_injected_promotions_and_replaces_model(
    spark, sample, output
):
    windows = retraining.drift_drill(
        spark, sample, output, settings=SMALL_MODEL
    ).collect()
    assert [window.phase for window in windows] == ["calm"] * 2 + ["injected"] * 5
    assert [window.window_start for window in windows] == consecutive_dates(
        "2014-01-01", 49
    )[::7]
    boundary_pdf = read_trading_days(sample)
    boundary_pdf = boundary_pdf[
        boundary_pdf.sale_date.isin(consecutive_dates("2014-01-29", 7))
    ]
    promos = boundary_pdf.promo.mask(boundary_pdf.sale_date >= date(2014, 2, 1), 1)
    assert windows[4].promo_mean == pytest.approx(promos.mean())

    warmup_model = Forecaster.load(spark, output, version=1)
    current_model = Forecaster.load(spark, output)
    assert warmup_model.preparation.features == WARMUP_FEATURES
    assert (windows[0].model_from, windows[0].fit_error) == (
        None,
        warmup_model.summary.fit_error,
    )
    for window in windows[-2:]:
        assert (window.promo_mean, window.model_from) == (1, window.window_start)
    assert current_model.preparation.features == RETRAIN_FEATURES
    assert (
        current_model.summary.fit_error
        == windows[-1].fit_error
        < current_model.summary.target_std
    )


def test_shared_model_is_cached_until_input_data_changes(spark, data_dir, monkeypatch):
    monkeypatch.setattr(quick, "QUICK", UNSAMPLED_MODEL)
    append_parquet_file(data_dir, STORE_PROFILES, [])
    for row_count in (1, 2):
        append_parquet_file(
            data_dir, DAILY_SALES, [make_sales_report(row_count, "2015-01-01")]
        )
        first_dir, second_dir = (
            quick.production_model_dir(spark, data_dir) for _ in range(2)
        )
        assert first_dir == second_dir and find_version(spark, first_dir).number == 1
        assert Forecaster.load(spark, first_dir).summary.rows == row_count
