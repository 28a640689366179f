"""Tests for the scoring and evaluation jobs that use a saved model."""

import logging
import math

import numpy as np
import pytest

from tests.support import (
    UNSAMPLED_MODEL,
    assert_same_rows,
    run_reference_sql,
    read_pandas_table,
    values,
)
from tillcast.errors import MissingInputError, MissingModelError
from tillcast.models.forecaster import Forecaster
from tillcast.operators.features import FULL_FEATURES
from tillcast.plans import forecasting, training
from tillcast.sources.inputs import SCORING_DAYS, STORE_PROFILES, WHAT_IF_SCENARIOS
from tillcast.sources.outputs import Table, read_submission
from tillcast.streaming.serving import stream_score_requests


@pytest.fixture(scope="module")
def trading(sample):
    return run_reference_sql("build_training_features", sample)


def assert_tracks_history(forecasts_pdf, forecast_col, trading_pdf):
    """Assert that log forecasts track the historical mean target per store and promo flag."""
    joined_pdf = forecasts_pdf.merge(
        trading_pdf.groupby(["store_id", "promo"]).target.mean().reset_index()
    )
    log_forecasts = np.log1p(joined_pdf[forecast_col])
    assert log_forecasts.corr(joined_pdf.target) > 0.8
    assert log_forecasts.mean() == pytest.approx(joined_pdf.target.mean(), abs=0.1)


@pytest.mark.parametrize(
    "job",
    [
        forecasting.generate_submission,
        forecasting.score_requests,
        forecasting.what_if_forecasts,
        forecasting.forecast_strip,
        forecasting.forecast_breakdown,
        forecasting.promo_scenario_grid,
        training.evaluate_production_model,
        training.forecast_band_coverage,
        stream_score_requests,
    ],
)
def test_job_raises_on_missing_model(spark, sample, output, job):
    with pytest.raises(MissingModelError):
        job(spark, sample, output)


def test_submission_raises_on_missing_input(spark, data_dir, model_dir):
    with pytest.raises(MissingInputError, match="scoring_days"):
        forecasting.generate_submission(spark, data_dir, model_dir)


def test_submission_covers_all_scoring_days(
    spark, sample, model_dir, output, trading, caplog
):
    with caplog.at_level(logging.INFO, "tillcast"):
        submission_df = forecasting.generate_submission(
            spark, sample, model_dir, output=output
        )
    scoring_pdf = read_pandas_table(sample, SCORING_DAYS)
    joined_pdf = submission_df.toPandas().merge(scoring_pdf, validate="one_to_one")
    assert len(joined_pdf) == len(scoring_pdf)
    assert joined_pdf.is_closed.equals(
        joined_pdf.is_open == 0
    ) and joined_pdf.is_closed.equals(joined_pdf.predicted == 0)
    assert_tracks_history(joined_pdf[~joined_pdf.is_closed], "predicted", trading)
    written_rows = read_submission(spark, f"{output}/submission").collect()
    assert list(map(tuple, written_rows)) == sorted(
        zip(joined_pdf.scoring_id, joined_pdf.predicted)
    )
    assert f"{joined_pdf.is_closed.sum()} closed" in caplog.text


def test_each_request_returns_forecast_or_error_status(
    spark, sample, model_dir, trading
):
    responses_pdf = forecasting.score_requests(spark, sample, model_dir).toPandas()
    parsed_pdf = run_reference_sql("validate_requests", sample)
    joined_pdf = responses_pdf.merge(
        parsed_pdf.replace({"status": {"ok": "success"}}), validate="one_to_one"
    )
    assert len(joined_pdf) == len(responses_pdf) == len(parsed_pdf)
    assert joined_pdf.predicted.notna().equals(joined_pdf.status == "success")
    assert_tracks_history(joined_pdf.dropna(), "predicted", trading)


def test_single_request_scoring_matches_batch_scoring(spark, awkward, model_dir):
    body = '{"Store": 1, "Date": "2015-09-01"}'
    batch_df = forecasting.score_requests(spark, awkward, model_dir).where(
        "store_id = 1"
    )
    single_df = forecasting.score_one_request(spark, awkward, model_dir, body)
    assert_same_rows(single_df, batch_df.drop("request_id"))


def test_extreme_requests_return_finite_forecasts(spark, awkward, model_dir):
    successful_df = forecasting.score_requests(spark, awkward, model_dir).where(
        "status = 'success'"
    )
    assert [math.isfinite(sales) for sales in values(successful_df, "predicted")] == [
        True,
        True,
    ]


def test_what_if_forecasts_apply_bias_correction_and_bands(
    spark, sample, model_dir, trading
):
    scenarios_pdf = read_pandas_table(sample, WHAT_IF_SCENARIOS)
    scenarios_pdf["promo"] = scenarios_pdf.promo_active.astype(int)
    forecasts_pdf = (
        forecasting.what_if_forecasts(spark, sample, model_dir)
        .toPandas()
        .merge(scenarios_pdf)
    )
    assert len(forecasts_pdf) == len(scenarios_pdf)
    assert list(forecasts_pdf.weekday_name) == [
        day.strftime("%A") for day in forecasts_pdf.forecast_date
    ]
    np.testing.assert_allclose(
        forecasts_pdf[["forecast", "band_low", "band_high"]],
        np.outer(forecasts_pdf.raw_forecast * 0.985, [1, 0.9, 1.1]),
    )
    assert_tracks_history(forecasts_pdf, "raw_forecast", trading)


def test_scenario_holiday_labels_map_to_codes(spark, awkward, model_dir):
    forecasts_df = forecasting.what_if_forecasts(spark, awkward, model_dir).orderBy(
        "scenario_id"
    )
    assert "".join(values(forecasts_df, "state_holiday")) == "0abc0000"


def test_forecast_strip_scores_week_centered_on_scenario_date(spark, sample, model_dir):
    strip_df = forecasting.forecast_strip(spark, sample, model_dir)
    what_if_df = forecasting.what_if_forecasts(spark, sample, model_dir)
    common_cols = ["scenario_id", "weekday_name", "forecast", "band_low", "band_high"]
    assert_same_rows(
        strip_df.where("day_offset = 0").select(common_cols),
        what_if_df.select(common_cols),
    )
    for _, scenario_pdf in (
        strip_df.toPandas().sort_values("strip_date").groupby("scenario_id")
    ):
        assert list(scenario_pdf.day_offset) == list(range(-3, 4))
        assert (
            scenario_pdf.weekday_name.nunique() == 7
            and scenario_pdf.forecast.nunique() > 1
        )


def test_breakdown_sums_to_forecast_and_attributes_only_active_factors(
    spark, sample, output
):
    training.train_store_level_model(spark, sample, output, settings=UNSAMPLED_MODEL)
    breakdown_df = forecasting.forecast_breakdown(spark, sample, output)
    what_if_df = forecasting.what_if_forecasts(spark, sample, output)
    assert_same_rows(
        *(df.select("scenario_id", "forecast") for df in (breakdown_df, what_if_df))
    )
    joined_pdf = breakdown_df.toPandas().merge(
        read_pandas_table(sample, WHAT_IF_SCENARIOS)
    )
    total_effect = (
        joined_pdf.holiday_effect + joined_pdf.school_effect + joined_pdf.promo_effect
    )
    np.testing.assert_allclose(
        joined_pdf.ordinary_day + total_effect, joined_pdf.forecast
    )
    assert (joined_pdf.promo_effect > 0).equals(joined_pdf.promo_active)
    assert not joined_pdf.school_effect[~joined_pdf.schools_closed].any()
    assert not joined_pdf.holiday_effect[joined_pdf.holiday_label == "None"].any()


def test_promo_grid_matches_historical_lift(spark, sample, model_dir, trading):
    grid_pdf = forecasting.promo_scenario_grid(spark, sample, model_dir).toPandas()
    assert len(grid_pdf) == 7 * len(read_pandas_table(sample, STORE_PROFILES))
    assert (str(grid_pdf.forecast_date.min()), grid_pdf.forecast_date.nunique()) == (
        "2015-09-14",
        7,
    )
    np.testing.assert_allclose(
        grid_pdf.uplift, grid_pdf.forecast_on - grid_pdf.forecast_off
    )
    mean_sales_by_promo = np.expm1(trading.target).groupby(trading.promo).mean()
    lift = grid_pdf.forecast_on.sum() / grid_pdf.forecast_off.sum()
    assert lift == pytest.approx(
        mean_sales_by_promo[1] / mean_sales_by_promo[0], abs=0.1
    )


def test_evaluation_report_is_consistent(spark, sample, model_dir, output, trading):
    daily_pdf = training.evaluate_production_model(
        spark, sample, model_dir, output=output
    ).toPandas()
    overall_pdf, histogram_pdf, density_pdf, importances_pdf = (
        Table(spark, f"{output}/{name}").read().toPandas()
        for name in ("overall", "residual_histogram", "residual_density", "importances")
    )
    recent_sales = np.expm1(
        trading.target[trading.sale_date >= daily_pdf.sale_date.min()]
    )
    assert (trading.sale_date.max() - daily_pdf.sale_date.min()).days == 29
    assert (
        daily_pdf.row_count.sum()
        == overall_pdf.row_count[0]
        == histogram_pdf.row_count.sum()
        == len(recent_sales)
    )
    assert (
        (daily_pdf.actual_mean - daily_pdf.predicted_mean).abs() <= daily_pdf.mae + 1e-6
    ).all()
    baseline_forecast = np.expm1(trading.target.mean())
    assert overall_pdf.rmspe[0] < 0.7 * 100 * np.sqrt(
        ((1 - baseline_forecast / recent_sales) ** 2).mean()
    )
    assert (len(density_pdf), len(importances_pdf)) == (200, 26)
    assert importances_pdf.importance.is_monotonic_decreasing


def test_band_coverage_totals_reconcile_and_drop_to_zero_with_extreme_correction(
    spark, sample, model_dir
):
    coverage_pdf = training.forecast_band_coverage(spark, sample, model_dir).toPandas()
    total_row = coverage_pdf[coverage_pdf.day_of_week.isna()].iloc[0]
    weekday_pdf = coverage_pdf.dropna()
    assert (
        total_row.row_count == weekday_pdf.row_count.sum() and total_row.coverage > 0.4
    )
    weighted_coverage = np.average(weekday_pdf.coverage, weights=weekday_pdf.row_count)
    assert total_row.coverage == pytest.approx(weighted_coverage)
    overcorrected_pdf = training.forecast_band_coverage(
        spark, sample, model_dir, correction=100
    ).toPandas()
    assert (
        overcorrected_pdf.below_count.equals(overcorrected_pdf.row_count)
        and not overcorrected_pdf.coverage.any()
    )


def test_feature_importances_are_normalized_and_ranked(spark, model_dir):
    ranked_pdf = training.feature_importance(spark, model_dir).toPandas()
    importances = dict(zip(ranked_pdf.feature, ranked_pdf.importance))
    assert tuple(ranked_pdf.sort_values("feature_no").feature) == FULL_FEATURES
    assert (
        sum(importances.values()) == pytest.approx(1) and min(importances.values()) == 0
    )
    assert importances["promo"] > 0 < importances["day_of_week"]
    model_importances = Forecaster.load(spark, model_dir).trees.featureImportances
    assert [importances[name] for name in FULL_FEATURES] == list(
        model_importances.toArray()
    )
    sorted_pdf = ranked_pdf.sort_values(
        ["importance", "feature_no"], ascending=[False, True]
    )
    assert list(sorted_pdf.importance_rank) == list(range(1, 27))
    assert list(sorted_pdf.in_top_20) == [True] * 20 + [False] * 6
