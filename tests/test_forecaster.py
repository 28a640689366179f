"""Tests for forecaster training, persistence and prediction."""

import math
from dataclasses import replace

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.support import (
    SMALL_MODEL,
    UNSAMPLED_MODEL,
    assert_same_rows,
    make_sales_report,
    values,
)
from tillcast.errors import MissingModelError, NoTrainingRowsError
from tillcast.functions.metrics import rmse
from tillcast.functions.retail import is_trading, to_target
from tillcast.models import forecaster
from tillcast.models.forecaster import Forecaster, ModelSettings
from tillcast.operators.features import WARMUP_FEATURES
from tillcast.plans import training
from tillcast.sources.inputs import DAILY_SALES, SCORING_DAYS, STORE_PROFILES
from tillcast.workspace import create_small_dataframe


def read_trading_and_stores(spark, data_dir):
    trading_df = DAILY_SALES.read(spark, data_dir).filter(is_trading())
    return trading_df, STORE_PROFILES.read(spark, data_dir)


@pytest.mark.usefixtures("spark")
def test_default_settings_match_production_model():
    regressor = ModelSettings().regressor()
    param_names = (
        "maxIter",
        "maxDepth",
        "stepSize",
        "subsamplingRate",
        "featureSubsetStrategy",
        "seed",
    )
    assert [regressor.getOrDefault(name) for name in param_names] == [
        1000,
        10,
        0.025,
        0.8,
        "0.8",
        42,
    ]


def test_additional_tree_reduces_error_by_learning_rate(spark, awkward):
    amounts = {(0, 0): 99, (0, 1): 199, (1, 0): 999, (1, 1): 1999}
    reports = [
        make_sales_report(
            1,
            "2015-01-05",
            promo=promo,
            school_holiday=school_holiday,
            sales_amount=amount,
        )
        for (promo, school_holiday), amount in amounts.items()
    ]
    sales_df = create_small_dataframe(spark, reports, DAILY_SALES.schema)
    stores_df = STORE_PROFILES.read(spark, awkward)
    model = Forecaster.fit(sales_df, stores_df, replace(UNSAMPLED_MODEL, max_depth=1))
    assert model.summary.fit_error == pytest.approx((1 - 0.05) * math.log(2) / 2)


@pytest.mark.parametrize("store_levels", [False, True])
def test_unused_features_have_zero_importance(spark, awkward, store_levels):
    reports = [
        make_sales_report(
            1,
            "2015-01-05",
            store_id=store_id,
            promo=promo,
            sales_amount=store_id + 9000 * promo,
        )
        for store_id in (700, 900)
        for promo in (0, 1)
    ]
    sales_df = create_small_dataframe(spark, reports, DAILY_SALES.schema)
    stores_df = STORE_PROFILES.read(spark, awkward)
    stump_settings = replace(
        UNSAMPLED_MODEL, trees=1, max_depth=1, store_levels=store_levels
    )
    importances = Forecaster.fit(sales_df, stores_df, stump_settings).importances()
    assert {
        name: importance for name, importance in importances.items() if importance
    } == {"promo": 1}


def test_fit_is_independent_of_parallelism(spark, sample, monkeypatch):
    monkeypatch.setattr(forecaster, "_PARTITION_STEP_ROWS", 500)
    trading_df, stores_df = read_trading_and_stores(spark, sample)
    assert forecaster._num_training_partitions(trading_df.count()) > 3
    forecast_dfs = []
    for num_cores in (1, 6):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        model = Forecaster.fit(
            trading_df.repartition(num_cores), stores_df, SMALL_MODEL
        )
        forecast_dfs.append(model.predict(trading_df, stores_df))
    assert_same_rows(*forecast_dfs)


def test_store_levels_and_trees_each_reduce_training_error(spark, sample, output):
    fitted_df = training.train_store_level_model(
        spark, sample, output, settings=SMALL_MODEL
    )
    summary = Forecaster.load(spark, output).summary
    rmse_expr = rmse(to_target(F.col("sales_amount")), to_target(F.col("predicted")))
    assert values(fitted_df, rmse_expr) == pytest.approx([summary.fit_error])
    assert summary.fit_error < 0.85 * summary.start_error < 0.7 * summary.target_std


def test_fit_is_independent_of_partitioning_and_row_order(spark, sample, model_dir):
    trading_df, stores_df = read_trading_and_stores(spark, sample)
    shuffled_df = trading_df.repartition(5, "sale_date").sortWithinPartitions(
        F.desc("row_id")
    )
    refitted_model = Forecaster.fit(shuffled_df, stores_df, SMALL_MODEL)
    saved_model = Forecaster.load(spark, model_dir)
    assert_same_rows(
        refitted_model.predict(trading_df, stores_df),
        saved_model.predict(trading_df, stores_df),
    )


def test_each_model_version_loads_with_its_own_preprocessing(spark, awkward, output):
    trading_df, stores_df = read_trading_and_stores(spark, awkward)
    easter_settings = replace(SMALL_MODEL, any_year_easter=True)
    models = [
        Forecaster.fit(trading_df, stores_df, SMALL_MODEL, standardize=True),
        Forecaster.fit(trading_df, stores_df, easter_settings, WARMUP_FEATURES),
    ]
    versions = [model.save(spark, output).number for model in models]
    assert Forecaster.load(spark, output).settings == easter_settings

    scoring_df = SCORING_DAYS.read(spark, awkward)
    for model, version in zip(models, versions):
        forecasts_df = Forecaster.load(spark, output, version).predict(
            scoring_df, stores_df, "scoring_id"
        )
        assert_same_rows(
            forecasts_df, model.predict(scoring_df, stores_df, "scoring_id")
        )
        assert_same_rows(forecasts_df.drop("predicted"), scoring_df)
        assert all(map(math.isfinite, values(forecasts_df, "predicted")))


def test_single_row_prediction_matches_batch_prediction(spark, sample, model_dir):
    model = Forecaster.load(spark, model_dir)
    scoring_df = SCORING_DAYS.read(spark, sample)
    stores_df = STORE_PROFILES.read(spark, sample)
    batch_rows = model.predict(scoring_df, stores_df, "scoring_id").collect()
    last_row = batch_rows[-1].asDict()
    single_df = model.predict(
        create_small_dataframe(spark, [last_row], SCORING_DAYS.schema),
        stores_df,
        "scoring_id",
    )
    assert values(single_df, "predicted") == [last_row["predicted"]]


def test_forecasts_match_with_and_without_broadcast_joins(
    spark, sample, model_dir, request
):
    model, (trading_df, stores_df) = Forecaster.load(
        spark, model_dir
    ), read_trading_and_stores(spark, sample)
    broadcast_result = model.predict(trading_df, stores_df).toArrow()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(model.predict(trading_df, stores_df), broadcast_result)


def test_default_model_fits_target_without_store_levels(spark, model_dir):
    summary = Forecaster.load(spark, model_dir).summary
    assert summary.fit_error < 0.85 * summary.start_error == 0.85 * summary.target_std


@pytest.mark.parametrize("amounts", [[700], [500, 900]])
def test_fit_handles_one_or_two_training_rows(spark, awkward, amounts):
    reports = [
        make_sales_report(n, f"2015-01-0{n}", sales_amount=x)
        for n, x in enumerate(amounts, start=1)
    ]
    sales_df = create_small_dataframe(spark, reports, DAILY_SALES.schema)
    stores_df = STORE_PROFILES.read(spark, awkward)
    model = Forecaster.fit(
        sales_df, stores_df, replace(SMALL_MODEL, trees=12, row_share=1.0)
    )
    assert values(model.predict(sales_df, stores_df), "predicted") == pytest.approx(
        amounts, rel=0.1
    )


def test_raises_on_empty_training_data_or_missing_model(spark, empty, output):
    with pytest.raises(NoTrainingRowsError):
        Forecaster.fit(*read_trading_and_stores(spark, empty), SMALL_MODEL)
    with pytest.raises(MissingModelError, match="train one first"):
        Forecaster.load(spark, output)


def test_small_training_set_uses_configured_subsampling_rate(spark, awkward):
    trading_df, stores_df = read_trading_and_stores(spark, awkward)
    model = Forecaster.fit(
        trading_df.orderBy("row_id").limit(40), stores_df, SMALL_MODEL
    )
    assert model.settings.row_share == model.trees.getSubsamplingRate() == 0.8
