"""Tests for block-based training, which the forecaster uses for long sales histories."""

import random
from dataclasses import astuple, replace
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import functions as F

from tests.support import (
    SMALL_MODEL,
    UNSAMPLED_MODEL,
    append_parquet_file,
    assert_same_rows,
    consecutive_dates,
    physical_plan,
    make_sales_report,
    values,
)
from tillcast.functions.metrics import rmse
from tillcast.functions.retail import to_target
from tillcast.models import blocks, boosting, evaluation, forecaster, histograms
from tillcast.models.forecaster import Forecaster
from tillcast.models.learning_curve import compute_staged_errors, compute_staged_rmse
from tillcast.operators.encoding import Scaling
from tillcast.plans import experiments, training
from tillcast.sources.inputs import DAILY_SALES, STORE_PROFILES
from tillcast.sources.run_log import read_run_log
from tillcast.workspace import Scratch, get_application_folder


@pytest.fixture(scope="module")
def chain(tmp_path_factory):
    """Write synthetic sales for eight stores: one has duplicate dates and one has no profile."""
    folder = tmp_path_factory.mktemp("chain")
    rng = random.Random(1)
    reports = []
    for store_id in (*range(1, 9), 3, 3):
        for day in consecutive_dates("2015-01-01", 60):
            promo = rng.choice([0, 1, 1, None])
            holiday = rng.choice(["0", "0", "a", None])
            base_amount = (
                900 * (1 + store_id * 5 % 8) + 2000 * bool(promo) + 200 * day.weekday()
            )
            fields = {"promo": promo, "state_holiday": holiday, "store_id": store_id}
            amount = base_amount + rng.randrange(500)
            reports.append(
                make_sales_report(len(reports), day, sales_amount=amount, **fields)
            )
    profiles = [
        {
            "store_id": store_id,
            "store_type": "abc"[store_id % 3],
            "competition_distance": 100.0 * (store_id * 3 % 7),
            "competition_since_year": 2014,
            "competition_since_month": store_id,
        }
        for store_id in range(1, 8)
    ]
    append_parquet_file(folder, DAILY_SALES, reports)
    append_parquet_file(folder, STORE_PROFILES, profiles)
    return str(folder)


def read_sales_and_stores(spark, folder):
    return DAILY_SALES.read(spark, folder), STORE_PROFILES.read(spark, folder)


@pytest.fixture
def as_if_long(monkeypatch):
    monkeypatch.setattr(forecaster, "MOST_UNPACKED_ROWS", 0)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 250)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("The rows were not packed")
    )


@pytest.mark.parametrize("doubled_store", [None, 2])
def test_block_training_matches_spark_ml(spark, chain, request, doubled_store):
    sales, stores = read_sales_and_stores(spark, chain)
    train_stores = stores.union(stores.filter(F.col("store_id") == doubled_store))
    settings = replace(UNSAMPLED_MODEL, trees=3, max_depth=3, learning_rate=0.5)
    expected = Forecaster.fit(sales, train_stores, settings)
    request.getfixturevalue("as_if_long")
    actual = Forecaster.fit(sales, train_stores, settings)
    actual_df, expected_df = (
        model.predict(sales, stores).orderBy("row_id") for model in (actual, expected)
    )
    assert values(actual_df, "predicted") == pytest.approx(
        values(expected_df, "predicted")
    )
    assert astuple(actual.summary) == pytest.approx(astuple(expected.summary))
    assert actual.importances()["promo"] == pytest.approx(
        expected.importances()["promo"], rel=1e-5
    )


@pytest.mark.usefixtures("as_if_long")
def test_deep_model_round_trip_preserves_fit_error_and_cleans_up_scratch(
    spark, chain, output
):
    sales, stores = read_sales_and_stores(spark, chain)
    dirs_before = set(Path(get_application_folder(spark)).glob("*/"))
    settings = replace(SMALL_MODEL, max_depth=10, store_levels=True)
    Forecaster.fit(sales, stores, settings, standardize=True).save(spark, output)
    (store_levels_dir,) = (
        set(Path(get_application_folder(spark)).glob("*/")) - dirs_before
    )
    assert spark.read.parquet(str(store_levels_dir)).count() == 8

    model = Forecaster.load(spark, output)
    assert (
        model.trees.trees[0].numNodes > 256 and model.trees.getSubsamplingRate() == 0.8
    )
    rmse_col = rmse(to_target(F.col("sales_amount")), to_target(F.col("predicted")))
    assert values(model.predict(sales, stores), rmse_col) == pytest.approx(
        [model.summary.fit_error]
    )
    assert (
        model.summary.fit_error < model.summary.start_error < model.summary.target_std
    )


@pytest.mark.usefixtures("as_if_long")
def test_block_training_is_independent_of_partitioning_and_parallelism(
    spark, chain, monkeypatch
):
    (sales, stores), settings = read_sales_and_stores(spark, chain), replace(
        SMALL_MODEL, max_depth=3
    )
    first_model = Forecaster.fit(sales, stores, settings)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(histograms, "MOST_COLLECTED_BYTES", 0)
    second_model = Forecaster.fit(sales.repartition(5), stores, settings)
    assert_same_rows(
        first_model.predict(sales, stores), second_model.predict(sales, stores)
    )


@pytest.mark.usefixtures("as_if_long")
def test_final_learning_curve_point_matches_model_errors(spark, chain, output):
    settings = replace(SMALL_MODEL, max_depth=3)
    last_row = experiments.learning_curve(
        spark, chain, output, settings=settings
    ).collect()[-1]
    model, (sales, stores) = Forecaster.load(spark, output), read_sales_and_stores(
        spark, chain
    )
    rmse_col = rmse(to_target(F.col("sales_amount")), to_target(F.col("predicted")))
    (test_rmse,) = values(
        model.predict(sales.filter("sale_date > '2015-01-30'"), stores), rmse_col
    )
    assert (last_row.train_error, last_row.test_error) == pytest.approx(
        (model.summary.fit_error, test_rmse)
    )


@pytest.mark.usefixtures("as_if_long")
def test_only_one_trial_at_a_time_keeps_blocks_on_disk(
    spark, chain, output, monkeypatch
):
    events = []
    original_pack = forecaster.pack_examples
    original_boost = forecaster.boost

    def pack_spy(*args):
        events.append("begun")
        return original_pack(*args)

    def boost_spy(*args):
        fitted = original_boost(*args)
        events.append("ended")
        return fitted

    monkeypatch.setattr(forecaster, "pack_examples", pack_spy)
    monkeypatch.setattr(forecaster, "boost", boost_spy)
    settings = replace(SMALL_MODEL, trees=1)
    experiments.tree_depth_trials(
        spark, chain, output, settings=settings, depths=[1, 2]
    )
    assert events == ["begun", "ended"] * 2


@pytest.mark.usefixtures("as_if_long")
def test_residuals_are_checkpointed_periodically_and_unpersisted(
    spark, chain, monkeypatch
):
    residual_writes = []
    original_store = Scratch.store

    def store_spy(scratch, df, **kwargs):
        residual_writes.append("residuals" in df.columns)
        return original_store(scratch, df, **kwargs)

    monkeypatch.setattr(Scratch, "store", store_spy)
    (sales, stores), settings = read_sales_and_stores(spark, chain), replace(
        SMALL_MODEL, trees=4, max_depth=2
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    first_model = Forecaster.fit(sales, stores, settings)
    assert sum(residual_writes) == 1
    monkeypatch.setattr(boosting, "TREES_PER_TABLE", 2)
    second_model = Forecaster.fit(sales, stores, settings)
    assert (
        sum(residual_writes) == 3
        and set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    )
    assert_same_rows(
        first_model.predict(sales, stores), second_model.predict(sales, stores)
    )


@pytest.mark.usefixtures("as_if_long")
@pytest.mark.parametrize("depth", [0, 6])
def test_batched_predictions_match_spark_ml(spark, chain, output, monkeypatch, depth):
    sales, stores = read_sales_and_stores(spark, chain)
    fitted = Forecaster.fit(sales, stores, replace(SMALL_MODEL, max_depth=depth))
    fitted.save(spark, output)
    stores_with_nan = stores.replace(300.0, float("nan"), "competition_distance")

    def predict(model):
        return values(
            model.predict(sales, stores_with_nan).orderBy("row_id"), "predicted"
        )

    with monkeypatch.context() as patch:
        patch.setattr(
            GBTRegressionModel, "transform", lambda *_: pytest.fail("Row by row")
        )
        direct = predict(fitted)
        reloaded = predict(Forecaster.load(spark, output))
    assert (
        direct
        == reloaded
        == pytest.approx(predict(replace(fitted, forest=None)), rel=1e-12)
    )


@pytest.mark.usefixtures("as_if_long")
def test_staged_errors_avoid_vector_conversion_and_window_sort(
    spark, chain, output, monkeypatch
):
    sales, stores = read_sales_and_stores(spark, chain)
    model = Forecaster.fit(sales, stores, replace(SMALL_MODEL, trees=3, max_depth=2))
    saved = model.save(spark, output)
    with monkeypatch.context() as patch:
        patch.setattr(
            forecaster, "array_to_vector", lambda *_: pytest.fail("Row by row")
        )
        staged_rmse = compute_staged_rmse(model, sales, stores)
        staged_df = compute_staged_errors(model, saved, sales, stores).orderBy(
            "tree_count"
        )
    assert "Window" not in physical_plan(staged_df)

    spark_ml_model = replace(model, forest=None)
    assert staged_rmse == pytest.approx(
        compute_staged_rmse(spark_ml_model, sales, stores)
    )
    expected = sorted(
        compute_staged_errors(spark_ml_model, saved, sales, stores).collect()
    )
    assert list(map(tuple, staged_df.collect())) == [
        pytest.approx(tuple(row)) for row in expected
    ]


@pytest.mark.usefixtures("as_if_long")
def test_blocks_in_a_task_share_day_bins_and_are_cached_deserialized(
    spark, chain, monkeypatch
):
    calls = []
    original_sum_by_bin = boosting.sum_by_bin

    def sum_by_bin_spy(samples, *args):
        calls.append((samples.getStorageLevel().deserialized, samples.collect()))
        return original_sum_by_bin(samples, *args)

    monkeypatch.setattr(boosting, "sum_by_bin", sum_by_bin_spy)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    Forecaster.fit(
        *read_sales_and_stores(spark, chain), replace(SMALL_MODEL, trees=1, max_depth=1)
    )
    ((is_deserialized, samples),) = calls
    assert is_deserialized and len(samples) > 1
    assert len({block.day_bins.tobytes() for block, _ in samples}) == 1
    assert sum(block.weights.sum() for block, _ in samples) == 600


@pytest.mark.usefixtures("as_if_long")
def test_production_model_fits_category_codes_from_blocks(
    spark, chain, output, monkeypatch
):
    (sales, stores), settings = read_sales_and_stores(spark, chain), replace(
        SMALL_MODEL, trees=1, max_depth=3
    )
    expected = Forecaster.fit(sales, stores, settings)
    monkeypatch.setattr(forecaster, "cached", lambda _: pytest.fail("Grouped by store"))
    training.publish_production_model(spark, chain, output, settings=settings)
    model = Forecaster.load(spark, output)
    assert_same_rows(model.preparation.codes.table, expected.preparation.codes.table)
    assert_same_rows(model.predict(sales, stores), expected.predict(sales, stores))
    assert astuple(model.summary) == pytest.approx(astuple(expected.summary))


@pytest.fixture
def gatherings(monkeypatch):
    """Record the paths of the scratch tables that hold shuffled sales reports."""
    table_paths, original_store = [], Scratch.store

    def store_spy(scratch, df, **kwargs):
        stored_df = original_store(scratch, df, **kwargs)
        if "FlatMapGroupsInArrow" in physical_plan(df):
            table_paths.append(
                Path(stored_df.inputFiles()[0].removeprefix("file:")).parent
            )
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_spy)
    return table_paths


@pytest.mark.usefixtures("as_if_long")
def test_depth_trials_shuffle_sales_once(spark, chain, output, gatherings):
    (sales, stores), settings = read_sales_and_stores(spark, chain), replace(
        SMALL_MODEL, trees=1, max_depth=2
    )
    trials = experiments.tree_depth_trials(
        spark, chain, output, settings=settings, depths=[1, 2]
    )
    assert [folder.exists() for folder in gatherings] == [False]
    reference = Forecaster.fit(
        sales.filter("sale_date <= '2015-01-30'"), stores, settings
    )
    assert values(trials, "train_error")[1] == pytest.approx(
        reference.summary.fit_error, rel=1e-12
    )


@pytest.mark.usefixtures("as_if_long")
def test_backtest_folds_share_one_shuffle_without_target_leakage(
    spark, chain, output, gatherings
):
    (sales, stores), settings = read_sales_and_stores(spark, chain), replace(
        UNSAMPLED_MODEL, trees=1, max_depth=3
    )
    forecasts = experiments.rolling_backtest(
        spark, chain, settings=settings, folds=2, horizon_days=20, output=output
    )
    assert [folder.exists() for folder in gatherings] == [False]
    reference = Forecaster.fit(
        sales.filter("sale_date <= '2015-01-20'"), stores, settings
    )
    expected = reference.predict(
        sales.filter("sale_date BETWEEN '2015-01-21' AND '2015-02-09'"), stores
    )
    columns = "row_id", "predicted"
    assert_same_rows(
        forecasts.filter("fold = 2").select(*columns), expected.select(*columns)
    )
    run = (
        read_run_log(spark, f"{output}/run_log")
        .filter("run_name = 'backtest_fold_2'")
        .first()
    )
    assert run.metrics["fit_error"] == pytest.approx(reference.summary.fit_error)


@pytest.mark.usefixtures("as_if_long")
def test_full_history_scoring_avoids_per_row_cyclical_encoding(spark, chain, output):
    forecasts = training.train_store_level_model(
        spark, chain, output, settings=SMALL_MODEL
    )
    assert "SIN(" not in physical_plan(forecasts)
    model, (sales, stores) = Forecaster.load(spark, output), read_sales_and_stores(
        spark, chain
    )
    assert_same_rows(forecasts, model.predict(sales, stores).select(forecasts.columns))
    with_null_dates = sales.withColumn(
        "sale_date", F.when(F.col("row_id") > 9, F.col("sale_date"))
    )
    for df in (with_null_dates, sales.limit(0)):
        assert_same_rows(
            model.predict(df, stores, stored=True), model.predict(df, stores)
        )


@pytest.mark.usefixtures("as_if_long")
def test_holdout_scoring_avoids_per_row_cyclical_encoding(spark, chain):
    settings = replace(SMALL_MODEL, trees=1, max_depth=2)
    scored = experiments.random_holdout_evaluation(spark, chain, settings=settings)
    assert "SIN(" not in physical_plan(scored)
    assert tuple(scored.agg(F.count("predicted"), F.count_if("is_test")).first()) == (
        600,
        120,
    )


@pytest.mark.usefixtures("as_if_long")
def test_scaling_fitted_on_fewer_rows_matches_full_dataset(spark, chain, monkeypatch):
    (sales, stores), row_counts, original_fit = (
        read_sales_and_stores(spark, chain),
        [],
        Scaling.fit,
    )

    def fit_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_fit(df, *args, **kwargs)

    monkeypatch.setattr(Scaling, "fit", fit_spy)
    settings = replace(SMALL_MODEL, trees=1, max_depth=1)
    model = Forecaster.fit(sales, stores, settings, standardize=True)
    assert max(row_counts) < sales.count()
    preparation = model.preparation
    expected = original_fit(
        replace(preparation, scaling=None).describe(sales, stores), preparation.features
    )
    assert preparation.scaling.means == pytest.approx(expected.means, rel=1e-12)
    assert preparation.scaling.deviations == pytest.approx(
        expected.deviations, rel=1e-12
    )
    assert_same_rows(
        model.predict(sales, stores, stored=True), model.predict(sales, stores)
    )


def test_evaluation_lookup_has_one_row_per_store_and_delivered_month(
    spark, chain, monkeypatch
):
    (sales, stores), lookup_counts, original_join = (
        read_sales_and_stores(spark, chain),
        [],
        evaluation.join_lookup,
    )

    def join_spy(df, lookup, *args, **kwargs):
        lookup_counts.append(lookup.count())
        return original_join(df, lookup, *args, **kwargs)

    monkeypatch.setattr(evaluation, "join_lookup", join_spy)
    train_df = sales.filter("sale_date != '2015-01-30' OR store_id > 3")
    model = Forecaster.fit(train_df, stores, replace(SMALL_MODEL, trees=1, max_depth=1))
    delivered_df = sales.filter("sale_date BETWEEN '2015-01-29' AND '2015-01-31'")
    errors = evaluation.evaluate_period(model, delivered_df, stores, train_df)
    overall = errors.filter("scope = 'chain'").first()
    assert (lookup_counts, overall.row_count, overall.unseen_rows) == ([8], 30, 5)


@pytest.mark.usefixtures("as_if_long")
def test_benchmark_comparison_avoids_per_row_cyclical_encoding(spark, chain):
    settings = replace(SMALL_MODEL, trees=1, max_depth=2)
    comparison = experiments.model_versus_benchmark(spark, chain, settings=settings)
    assert "SIN(" not in physical_plan(comparison)
    assert sum(values(comparison, "row_count")) == 300
